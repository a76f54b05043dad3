"""Test every corpus query on sample, edge-case and empty tables, against a SQL or Python reference where available."""

import inspect
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers

from starsift.catalog import get_package_queries
from starsift.llm import queries
from starsift.plain_sql import has_statement, statement
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    SCHEMAS,
    edge_case_rows,
    write_tables,
)
from tests.support import assert_same_rows

QUERIES = get_package_queries("llm")
# The email and IP addresses are synthetic.
NOTICE = "é x@y.org, 10.0.0.1 or 10.0.0.2. CC BY-NC, MIT License; cc by. All rights reserved."
ROWS = [*edge_case_rows(), (200, NOTICE)]


def digest(text):
    return sha256(text.encode()).hexdigest()


def load_reference_tokenizer(vocabulary):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    )


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    """Write edge-case tables with extra columns whose names conflict with those the operators use."""
    labels = [(doc_id, n % 3 or None) for n, (doc_id, *_) in enumerate(ROWS)] + [
        (0, 0),
        (2, 0),
    ]
    embeddings = [
        (doc_id, None if text is None else [len(text), 50], 0)
        for doc_id, text, *_ in ROWS
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=ROWS,
        labels=labels,
        embeddings=embeddings,
    )
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(column, pa.repeat("mine", len(table)))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def on_odd(spark, odd):
    """Return a function that runs a query on the edge-case tables and caches the collected rows."""
    results = {}
    return lambda query: results.get(query) or results.setdefault(
        query, query(spark, odd).collect()
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_statement("llm", name)]
)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        assert_same_rows(
            QUERIES[name](spark, sample),
            pa.table(connection.sql(statement("llm", name))),
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_result_for_every_edge_case_row(on_odd, name):
    doc_rows = [
        row for row in on_odd(QUERIES[name]) if row.asDict().get("piece", 0) == 0
    ]
    assert Counter(row[0] for row in doc_rows) == Counter(doc_id for doc_id, *_ in ROWS)
    assert inspect.getdoc(QUERIES[name])


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []


def test_holds_out_one_third_by_doc_id_checksum(on_odd):
    for query in (queries.language_id, queries.quality_scores):
        for row in on_odd(query):
            assert row.held_out == (
                row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1
            )
            assert 0 <= row.score <= 1


def test_personal_data_is_counted_and_listed(on_odd):
    results_by_doc = {row.doc_id: row[1:] for row in on_odd(queries.personal_data)}
    expected_spans = "email:2:9,ip:11:19,ip:23:31"
    assert results_by_doc.pop(200) == (
        1,
        2,
        0,
        0,
        digest(expected_spans),
        expected_spans,
    )
    assert set(results_by_doc.values()) == {(0, 0, 0, 0, digest(""), "")}


def test_licenses_are_counted_and_listed(on_odd):
    results = on_odd(queries.license_scan)
    word_pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    assert Counter(row[:2] for row in results) == Counter(
        (doc_id, len(re.findall(word_pattern, text or ""))) for doc_id, text, *_ in ROWS
    )
    assert {row[2:] for row in results} == {
        (0, None, None, "", "", 0.0),
        (3, 13, 18, "cc-by,mit", "all-rights-reserved,cc-by,cc-by-nc,mit", 1.0),
    }


def test_round_trip_digests_match_reference_tokenizer(on_odd):
    tokenizer = load_reference_tokenizer(queries.WORD_VOCABULARY)
    expected = Counter()
    for doc_id, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded)
        ] += 1
    assert Counter(map(tuple, on_odd(queries.bpe_round_trip))) == expected


def test_token_counts_and_pieces_match_reference_tokenizer(on_odd):
    tokenizer = load_reference_tokenizer(queries.BYTE_VOCABULARY)
    expected_counts = Counter()
    expected_pieces = Counter()
    for doc_id, text, *_ in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected_counts[
            doc_id, len((text or "").encode()), len(ids) - 1, len(ids) - 1 > 512
        ] += 1
        ends = range(len(ids), 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected_pieces[
                doc_id, piece, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    assert Counter(row[:4] for row in on_odd(queries.token_budget)) == expected_counts
    assert Counter(row[:5] for row in on_odd(queries.packed_pieces)) == expected_pieces
