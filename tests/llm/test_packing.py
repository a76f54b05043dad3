"""Test that packing preserves every token, leaves no gaps, and uses a near-minimal number of sequences."""

import os
from itertools import chain
from random import Random

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from starsift.llm import packing
from starsift.llm.packing import (
    pack_best_fit_decreasing,
    split_into_pieces,
    improve_by_swaps,
    pack_pieces,
    build_sequences,
)
from starsift.llm.queries import BYTE_VOCABULARY
from starsift.llm.tokenizer import Tokenizer
from tests.llm.corpus import numbered, generate_text
from tests.support import values


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None)
def test_swaps_preserve_lengths_and_never_add_bins(lengths):
    initial_bins = pack_best_fit_decreasing(lengths, 30)
    bins = improve_by_swaps(initial_bins, 30)
    assert sorted(chain(*bins)) == sorted(lengths)
    assert len(bins) <= len(initial_bins) and all(
        0 < sum(contents) <= 30 for contents in bins
    )


def test_best_fit_chooses_tightest_bin():
    assert pack_best_fit_decreasing([7, 5, 4, 1], 10) == [[7], [5, 4, 1]]


@pytest.mark.parametrize(
    "bins",
    [
        [[4, 4], [3, 3, 3], [3]],
        [[6, 3], [2, 2, 5], [2]],
        [[8], [7], [2, 3]],
        [[5, 2, 2], [3, 3], [5]],
    ],
    ids=["one for one", "one for two", "moves", "two for one"],
)
def test_swaps_reduce_bin_count(bins):
    assert list(map(sum, improve_by_swaps(bins, 10))) == [10, 10]


def test_swaps_outperform_best_fit_with_few_short_documents():
    rng = Random(1)
    initial_bins = pack_best_fit_decreasing(
        [rng.randint(400, 900) for _ in range(3_000)], 2048
    )
    assert len(improve_by_swaps(initial_bins, 2048)) < 0.98 * len(initial_bins)


@pytest.mark.parametrize(("shard_pieces", "spare"), [(10_000, 1), (100, 8)])
def test_documents_round_trip_through_packed_sequences(spark, shard_pieces, spare):
    rng = Random(2)
    texts = [
        None,
        "",
        "a" + " a" * 62,
        "a" + " a" * 63,
        *(generate_text(rng, rng.randint(1, 30)) for _ in range(300)),
    ]
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    )

    pieces_df = split_into_pieces(
        numbered(spark, texts), Tokenizer.from_file(BYTE_VOCABULARY), capacity=64
    )
    packed_df = pack_pieces(
        pieces_df, len(texts), capacity=64, shard_pieces=shard_pieces
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in build_sequences(packed_df).collect()
    }
    reconstructed = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in values(
        packed_df.drop("ids")
    ):
        assert start == len(reconstructed[doc_id]) and (piece == 0 or length == 64)
        reconstructed[doc_id] += sequences[sequence_id][offset : offset + length]
    assert reconstructed == [
        [*reference_tokenizer.encode(text or "").ids, 0] for text in texts
    ]
    assert values(packed_df.where("doc_id IN (2, 3)"), "doc_id", "piece", "length") == [
        (2, 0, 64),
        (3, 0, 1),
        (3, 1, 64),
    ]
    total_tokens = sum(map(len, reconstructed))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= -(-total_tokens // 64) + spare


def test_task_size_is_bounded_regardless_of_shuffle_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(packing, "TASK_PIECES", 1_000)
    packed_df = pack_pieces(
        spark.range(5_000).selectExpr("id", "id % 60 + 1 AS length"), 5_000, capacity=64
    )
    rows_per_task = values(
        packed_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert sum(rows_per_task) == 5_000 and max(rows_per_task) <= 1_000


def test_duplicate_rows_get_distinct_positions_and_preserve_columns(spark):
    pieces_df = spark.createDataFrame(
        [(3, "x", "y", "z")] * 4, "length int, number string, row string, offset string"
    )
    expected = [
        (3, "x", "y", sequence_id, offset)
        for sequence_id in (0, 1)
        for offset in (0, 3)
    ]
    assert values(pack_pieces(pieces_df, 4, capacity=6)) == expected


@pytest.mark.parametrize("length", [None, 0, 7])
def test_invalid_length_raises(spark, length):
    with pytest.raises(PythonException, match="between 1 and 6"):
        pack_pieces(
            spark.createDataFrame([(length,)], "length int"), 1, capacity=6
        ).collect()
