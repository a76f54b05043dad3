"""Test encoding, decoding and prefix token counts against the ``tokenizers`` library."""

import json
import os
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starsift.llm import chunk_reuse
from starsift.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from starsift.llm.ragged import RaggedArray
from starsift.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix,
    tokens_in_prefix,
)
from starsift.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, numbered, generate_text
from tests.support import values

TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        " ",
        "\x85",
        "\x1c",
        "\0",
        "'",
        "'re",
        "'ll",
        "'s",
        "'T",
        "r",
    ),
    *(
        "the",
        "ing",
        "aaaa",
        "x" * 30,
        "====",
        "1",
        "23",
        "!",
        "é",
        "é",
        "́",
        "İ",
        "ΑΣ",
        "中",
        "😀",
        "²",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|", "endoftext|>"),
]
TRICKY_TEXTS = st.lists(
    st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join)
)
BOTH_VOCABULARIES = pytest.mark.parametrize(
    "vocabulary", [BYTE_VOCABULARY, WORD_VOCABULARY]
)

own = cache(Tokenizer.from_file)


def read_tokenizer_definition(vocabulary):
    return Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(encoding="utf-8")


@cache
def library(vocabulary):
    return tokenizers.Tokenizer.from_str(read_tokenizer_definition(vocabulary))


def reference_token_ids(vocabulary, text):
    return library(vocabulary).encode(text or "", add_special_tokens=False).ids


def batch(texts):
    return RaggedArray.of_binary(pa.array(texts, pa.string()))


@BOTH_VOCABULARIES
@given(TRICKY_TEXTS)
@settings(deadline=None, max_examples=150)
def test_per_word_encoding_matches_reference(vocabulary, texts):
    assert own(vocabulary).wordwise
    assert own(vocabulary).encode(batch(texts)).as_lists().to_pylist() == [
        reference_token_ids(vocabulary, t) for t in texts
    ]


@BOTH_VOCABULARIES
@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "0123456789", "=-*", " \t", "中文字符串"]
)
def test_encoding_mixed_long_and_short_words_matches_reference(vocabulary, alphabet):
    rng = Random(4)
    texts = [
        f"one {''.join(rng.choices(alphabet, k=length))} two"
        for length in (48, 49, 150, 20_000)
    ]
    assert own(vocabulary).encode(batch(texts)).as_lists().to_pylist() == [
        reference_token_ids(vocabulary, t) for t in texts
    ]


@given(TRICKY_TEXTS)
@settings(deadline=None, max_examples=150)
def test_prefix_counts_match_encoding_each_prefix_separately(texts):
    prefix_tables = (
        PrefixCounter(own(BYTE_VOCABULARY)).tables(batch(texts)).as_lists().to_pylist()
    )
    assert prefix_tables == [
        [len(reference_token_ids(BYTE_VOCABULARY, t[:n])) for n in range(len(t) + 1)]
        for t in texts
    ]


def test_token_budget_lookups_in_prefix_table_match_reference(spark):
    texts = ["International understanding, naïvely", "", None]
    counts = [
        len(reference_token_ids(BYTE_VOCABULARY, texts[0][:n]))
        for n in range(len(texts[0]) + 1)
    ]
    assert counts != sorted(counts)
    max_lengths = [
        max(n for n, count in enumerate(counts) if count <= budget)
        for budget in (0, 1, 2, 99)
    ]

    counts_df = count_tokens(
        numbered(spark, texts),
        Tokenizer.from_file(BYTE_VOCABULARY),
        [0, 1, 2, 99],
        keep_table=True,
    )

    prefix_table = col("prefix_tokens")
    lookup_cols = [
        longest_prefix(prefix_table, lit(2)),
        tokens_in_prefix(prefix_table, lit(9)),
        tokens_in_prefix(prefix_table, lit(999)),
    ]
    assert values(
        counts_df, "doc_id", "n_bytes", "n_tokens", "fitting_chars", *lookup_cols
    ) == [
        (
            0,
            len(texts[0]) + 1,
            counts[-1],
            max_lengths,
            max_lengths[2],
            counts[9],
            counts[-1],
        ),
        (1, 0, 0, [0] * 4, 0, 0, 0),
        (2, 0, 0, [0] * 4, 0, 0, 0),
    ]


def test_prefix_counter_rejects_normalizing_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixCounter(own(WORD_VOCABULARY))


def test_content_defined_chunks_are_shift_invariant():
    rng = Random(1)
    passage = generate_text(rng, 500, "bb")
    chunks, text_offsets = chunk_reuse.split_content_defined_chunks(
        batch([passage, generate_text(rng, 7) + passage + "!"]), 64
    )
    standalone_chunks = chunks.as_texts()[: text_offsets[1]]
    embedded_chunks = chunks.as_texts()[text_offsets[1] :]
    assert "".join(standalone_chunks) == passage and len(standalone_chunks) > 30
    assert set(standalone_chunks[2:-1]) <= set(embedded_chunks)


@BOTH_VOCABULARIES
@pytest.mark.parametrize("table_bytes", [0, 1 << 20])
def test_chunk_reuse_matches_reference_ids_and_text(spark, vocabulary, table_bytes):
    rng = Random(2)
    passage = generate_text(rng, 80, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices([*TEXT_FRAGMENTS, passage], k=60)) for _ in range(100)),
    ]

    tokenizer = Tokenizer.from_file(vocabulary)
    encoded_df = chunk_reuse.encode(
        numbered(spark, texts), tokenizer, True, chunk_bytes=24, table_bytes=table_bytes
    )

    expected_ids = [reference_token_ids(vocabulary, text) for text in texts]
    expected_texts = library(vocabulary).decode_batch(
        expected_ids, skip_special_tokens=False
    )
    assert values(encoded_df) == list(
        zip(range(len(texts)), expected_ids, expected_texts)
    )


def test_chunk_cache_stores_shared_chunks_within_size_limit(spark):
    rng = Random(3)
    passage = generate_text(rng, 300)
    docs_df = numbered(
        spark, [f"{generate_text(rng, 50, 'cc')} {passage}" for _ in range(16)]
    )
    for max_bytes in (300, 1 << 20):
        chunks = chunk_reuse._build_chunk_cache(
            docs_df, Tokenizer.from_file(WORD_VOCABULARY), 64, max_bytes
        ).chunks.as_texts()
        assert (
            min(max_bytes, len(passage)) / 4
            < sum(len(chunk) for chunk in chunks if chunk in passage)
            <= max_bytes
        )


def test_boundary_repair_expands_until_draft_tokens_match():
    tokenizer = own(BYTE_VOCABULARY)
    texts = batch(["one two three four five six seven eight nine ten"])
    segments, text_offsets = tokenizer.segments(texts)
    expected = tokenizer.encode_segments(segments)
    # Deliberately corrupt the draft tokens for three words on either side of the chunk boundary.
    draft = RaggedArray(
        np.where(np.isin(expected.row_numbers(), range(2, 8)), 0, expected.values),
        expected.offsets,
    )
    repaired = chunk_reuse.repair_chunk_boundaries(
        tokenizer, segments, draft, np.array([5]), text_offsets
    )
    assert repaired.values.tolist() == expected.values.tolist()


def test_byte_level_ids_decode_to_original_text(spark):
    tokenizer = Tokenizer.from_file(BYTE_VOCABULARY)
    decoded_df = chunk_reuse.decode(
        chunk_reuse.encode(numbered(spark, EDGE_CASE_TEXTS), tokenizer), tokenizer
    )
    assert values(decoded_df) == [
        (n, text or "") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 999_999, 65])], "doc_id long, ids array<int>"
    )
    assert values(chunk_reuse.decode(invalid_ids_df, tokenizer)) == [(1, ""), (2, "ab")]


def test_unsupported_tokenizer_config_falls_back_to_library(spark):
    config = json.loads(read_tokenizer_definition(BYTE_VOCABULARY))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer(json.dumps(config))
    texts = [generate_text(Random(n), 60) for n in range(5)]
    expected = [
        encoding.ids
        for encoding in tokenizers.Tokenizer.from_str(json.dumps(config)).encode_batch(
            texts
        )
    ]
    assert not tokenizer.wordwise
    assert values(
        chunk_reuse.encode(numbered(spark, texts), tokenizer, chunk_bytes=24)
    ) == list(enumerate(expected))
