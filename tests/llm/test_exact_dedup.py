"""Test the extendible hash index against a Python reference, with buckets small enough to split and overflow."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, length, lit, sha2, xxhash64

from starsift.llm.exact_dedup import HashDirectory, TextIndex, build_index
from tests.llm.corpus import (
    documents,
    numbered,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, members in ids_by_text.items():
        keep_id = max(
            (member for member in members if member is not None), default=None
        )
        yield from (
            (n, keep_id, len(members), n == keep_id, sha256(text.encode()).hexdigest())
            for n in members
        )


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = HashDirectory.grown_for(np.array([1, 1, 1, 1, 6, 6, 2, 3]), capacity=10)
    assert directory.depth == 3
    assert np.unique(directory.buckets, return_inverse=True)[1].tolist() == [
        0,
        0,
        0,
        0,
        1,
        3,
        2,
        2,
    ]
    assert HashDirectory.grown_for(np.zeros(8, int), capacity=10).buckets.tolist() == [
        0
    ]


@pytest.mark.parametrize(
    "key_of",
    [xxhash64, lambda text: xxhash64(length(text) % 3)],
    ids=["good hash", "three keys"],
)
@pytest.mark.parametrize("bucket_bytes", [30_000, 1 << 30])
def test_deduplicates_by_exact_bytes_despite_hash_collisions(
    spark, key_of, bucket_bytes
):
    rng = Random(1)
    texts = ["é", "é", "a ", *(generate_text(rng, 10) for _ in range(100))]
    rows = edge_case_rows() + [
        (-n, rng.choice([texts[3], rng.choice(texts)])) for n in range(1, 1_000)
    ]

    index = build_index(
        documents(spark, rows), bucket_bytes=bucket_bytes, key_of=key_of
    )

    expected = list(expected_groups(rows))
    assert Counter(values(index.groups())) == Counter(expected)
    deduplicated_rows = values(
        index.documents(), "doc_id", sha2(coalesce("text", lit("")), 256)
    )
    assert Counter(deduplicated_rows) == Counter(
        {(keep_id, digest) for _, keep_id, _, _, digest in expected}
    )


def test_hot_key_is_spread_across_partitions(spark, tmp_path):
    docs_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copy', string(id)) AS text"
    )
    build_index(docs_df, str(tmp_path), bucket_bytes=40_000)
    rows_per_file_df = (
        spark.read.parquet(f"{tmp_path}/pages").groupBy("_metadata.file_name").count()
    )
    assert max(values(rows_per_file_df, "count")) < 700
    largest_group_df = (
        TextIndex(spark, str(tmp_path)).groups().where("group_size > 1 AND kept")
    )
    assert values(largest_group_df, "doc_id", "group_size") == [(5_997, 2_000)]


def test_persisted_index_finds_previously_indexed_texts(spark, tmp_path):
    build_index(
        numbered(spark, [*map(str, range(500)), "", *["copy"] * 500]),
        str(tmp_path),
        bucket_bytes=5_000,
    )
    result_df = TextIndex(spark, str(tmp_path)).find(
        numbered(spark, ["7", "499", "500", None, "copy"])
    )
    assert values(result_df) == [
        (0, True, 7),
        (1, True, 499),
        (2, False, None),
        (3, True, 500),
        (4, True, 1_000),
    ]


def test_deduplication_preserves_all_columns(spark):
    docs_df = with_conflicting_columns(numbered(spark, ["a", "a", "", None]))
    result_df = build_index(docs_df).documents()
    assert result_df.dtypes == docs_df.dtypes and values(result_df) == values(
        docs_df.where("doc_id IN (1, 3)")
    )
