"""Helpers for building small test tables and comparing results. All people, products and texts are synthetic."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from starsift.operators.lexicon import InlineLexicon
from starsift.plain_sql import complete
from starsift.sources import files

TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us", "UTC")
FEED_COLUMNS = {
    **dict.fromkeys(["reviewer_id", "asin", "review_text", "summary"], TEXT),
    **{
        "overall": DOUBLE,
        "helpful": pa.list_(LONG),
        "review_time": TEXT,
        "unix_review_time": LONG,
    },
    **dict.fromkeys(["verified", "title", "category"], TEXT),
}
SCHEMAS = {
    "raw_reviews": {**FEED_COLUMNS, "source_file": TEXT, "received_at": TIME},
    "review_changes": {
        "change_id": LONG,
        "change_type": TEXT,
        "changed_at": TIME,
        **FEED_COLUMNS,
    },
    "review_lines": {"line_id": LONG, "source_file": TEXT, "line_text": TEXT},
    "product_listings": {
        **{"listing_id": LONG, "asin": TEXT, "title": TEXT, "brand": TEXT},
        **{"price": pa.decimal128(10, 2), "variant_of": TEXT, "crawled_at": TIME},
    },
    "erasure_requests": {"request_id": LONG, "reviewer_id": TEXT, "requested_at": TIME},
    "sentiment_lexicon": {
        "word": TEXT,
        "polarity": pa.int32(),
        "intensity": pa.int32(),
    },
    "theme_keywords": {"theme": TEXT, "theme_rank": pa.int32(), "phrase": TEXT},
    "quality_rules": {
        **{
            "rule_id": LONG,
            "field_name": TEXT,
            "check_type": TEXT,
            "min_value": DOUBLE,
            "max_value": DOUBLE,
        },
        **{"allowed_values": pa.list_(TEXT), "max_fail_rate": DOUBLE},
    },
}

POLARITIES = {
    "good": 70,
    "great": 80,
    "okay": 10,
    "bad": -70,
    "terrible": -100,
    "pretty": 40,
    "plain": 0,
}
INTENSITIES = {"very": 130, "barely": 30, "pretty": 110}
LEXICON = InlineLexicon(POLARITIES, INTENSITIES)
LEXICON_ROWS = [
    {"word": word, "polarity": POLARITIES.get(word), "intensity": INTENSITIES.get(word)}
    for word in POLARITIES | INTENSITIES
]


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def make_record(**overrides):
    """Return a valid raw review record with the given column overrides."""
    return {
        "reviewer_id": "U1",
        "asin": "P1",
        "review_text": "Very good price.",
        "summary": "Nice",
        "overall": 5.0,
        "helpful": [2, 3],
        "review_time": "03 09, 2023",
        "unix_review_time": 1678320000,
        "verified": "true",
        "title": "Kettle",
        "category": "Kitchen",
        "source_file": "a.json",
        "received_at": utc(2023, 3, 9, 12),
    } | overrides


def arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name]))


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from the rows using the named feed table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def raw(spark, *rows):
    return make_dataframe(spark, "raw_reviews", rows)


def write_snapshot(data_dir, **tables):
    """Write all feed tables to a directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def run_duckdb(data_dir, sql):
    """Run DuckDB SQL against the tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(complete(sql)))


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted values if a single column is requested."""
    rows = sorted(
        map(tuple, df.select(*columns or "*").collect()), key=_null_safe_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that two Spark or Arrow tables contain the same multiset of rows, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sorted_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in sorted_fields]
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{dict(zip(columns, actual_row))} != {dict(zip(columns, expected_row))}"


def stored_files(path):
    """Return the Parquet files under a path. Spark never reuses file names, so equal sets mean nothing was rewritten."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


@contextmanager
def stopping_at_move(fail_on_move):
    """Simulate a crash on the given file move (1-based) and assert that the block fails."""
    original_move, attempts = files.move, count(1)

    def move_or_fail(*args):
        if next(attempts) >= fail_on_move:
            raise ConnectionError("lost the cluster")
        original_move(*args)

    with patch.object(files, "move", move_or_fail), pytest.raises(ConnectionError):
        yield


def executed_plan(df):
    """Run the query and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sorted_rows(table, columns):
    def normalize_timestamp(value):
        return (
            value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
            if isinstance(value, datetime)
            else value
        )

    return sorted(
        zip(
            *(map(normalize_timestamp, table[column].to_pylist()) for column in columns)
        ),
        key=_null_safe_sort_key,
    )


def _null_safe_sort_key(row):
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12) or repr(
            found
        ) == repr(expected)
    return found == expected
