"""Tests comparing built-in queries to their reference SQL on sample, edge-case and empty datasets."""

from pathlib import Path

import pytest

from starsift.catalog import PACKAGES, get_all_queries, get_package_queries
from starsift.plain_sql import has_statement, statement
from tests.support import assert_same_rows, run_duckdb, values

QUERIES = get_all_queries()
SQL_STATEMENTS = {
    name: statement(package, name)
    for package in PACKAGES
    for name in get_package_queries(package)
    if has_statement(package, name)
}


@pytest.fixture(params=["awkward", "sample", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, folder, name):
    assert_same_rows(
        QUERIES[name](spark, folder), run_duckdb(folder, SQL_STATEMENTS[name])
    )


def test_bronze_ingests_all_records_with_single_source_file(spark, folder):
    bronze_df = QUERIES["bronze_ingest"](spark, folder)
    assert_same_rows(
        bronze_df.drop("source_file"),
        run_duckdb(folder, statement("plans", "bronze_records")),
    )
    assert len(set(values(bronze_df, "source_file"))) <= 1


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty, name
):
    assert QUERIES[name](spark, empty).collect() == []


def test_every_query_is_documented():
    query_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs/queries.md")
        .read_text(encoding="utf-8")
    )
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"`{name}`" not in query_docs
    ] == []
