"""Test PII detection and masking. All addresses, numbers and tokens are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.bilstm import WINDOW_SIZE
from starsift.llm.pii import detect_pii, label_by_patterns, mask_pii, train_tagger
from starsift.llm.pii_examples import inject_synthetic_value
from starsift.llm.pii_patterns import find_pattern_spans
from starsift.llm.ragged import RaggedArray
from tests.llm.corpus import (
    SYLLABLES,
    numbered,
    generate_text,
    with_conflicting_columns,
)
from tests.support import values

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    ")",
    "0",
    "7",
    "25",
    "256",
    "1.2",
    "b.c",
    "4111",
    "1111 1111",
]


def reference_pii_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(
            digit if n % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for n, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        return {
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }.get(kind, True)

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    matches = (
        (kind, match)
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    return train_tagger(
        label_by_patterns(
            numbered(
                spark,
                [
                    generate_text(rng, 100, language)
                    for language in list(SYLLABLES) * 30
                ],
            )
        )
    )


def detect_pii_spans(spark, tagger, texts):
    return [spans for _, spans in values(detect_pii(numbered(spark, texts), tagger))]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, max_examples=1_000)
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_invalid_matches_are_dropped_without_retry():
    text = "a@b.c_d@e.f 1.2.3.256 999.1.1.1.1 001.2.3.4.5 x "
    text += "4111-1111-1111-1111, 4111111111111112, +1 234 567, +1 (234) 5678"
    assert [
        (kind, text[start:end]) for kind, start, end in find_pattern_spans(text)
    ] == [
        ("email", "a@b.c"),
        ("email", "_d@e.f"),
        ("ip", "001.2.3.4"),
        ("card", "4111-1111-1111-1111"),
        ("phone", "+1 (234) 5678"),
    ]
    assert find_pattern_spans("9" * 300_000 + ".1.1.1 @ " + "a" * 300_000) == []


def test_tagger_precision_and_recall_on_unseen_values(tagger):
    rng = Random(2)
    examples = [
        inject_synthetic_value(generate_text(rng, 40, "bb"), [], rng)
        for _ in range(1_000)
    ]
    expected = {
        (n, offset)
        for n, (_, spans) in enumerate(examples)
        for span in spans
        for offset in range(span.start, span.end)
    }
    predicted_spans = tagger.spans(
        RaggedArray.of_binary(pa.array([text for text, _ in examples]))
    )
    predicted = {
        (n, offset)
        for n, _, start, end in predicted_spans
        for offset in range(start, end)
    }
    assert len(expected & predicted) >= 0.93 * len(expected) and len(
        expected & predicted
    ) >= 0.93 * len(predicted)


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("phone", "(415) 555-0134"),
        ("email", "mira [at] example [dot] org"),
        ("secret", "9f2c4e7a1b8d3f605c9e2a7b4d1f8e63"),
    ],
)
def test_value_is_single_span_across_window_boundaries(spark, tagger, kind, value):
    context = generate_text(Random(3), 60, "cc")
    texts = [f"{context[:n]} {value} {context}" for n in range(2 * WINDOW_SIZE)]
    expected = [
        [(kind, n + 1, n + 1 + len(value), False)] for n in range(2 * WINDOW_SIZE)
    ]
    assert detect_pii_spans(spark, tagger, texts) == expected


def test_no_false_positives_on_clean_text(spark, tagger):
    rng = Random(4)
    texts = [generate_text(rng, 2_000, language) for language in SYLLABLES]
    texts += [
        "On 2024-03-09 at 12:30 we paid $1,234.56 for 17 items (version 3.11.4).",
        "7" * 5_000,
        None,
        "",
    ]
    assert detect_pii_spans(spark, tagger, texts) == [[]] * len(texts)


def test_tagger_learns_from_labelled_spans(spark):
    rng = Random(5)
    rows = [
        (
            n,
            f"{generate_text(rng, 3)[:9]} ~~{n:04}~~ {generate_text(rng, 5)}",
            [("secret", 10, 18)],
        )
        for n in range(200)
    ]
    schema = (
        "doc_id long, text string, spans array<struct<kind string, start int, end int>>"
    )
    labelled_df = spark.createDataFrame(rows, schema)
    predicted_spans = train_tagger(labelled_df, steps=80).spans(
        RaggedArray.of_binary(pa.array(["Kalo ~~0777~~ mitu"]))
    )
    assert [span[2:] for span in predicted_spans] == [(5, 13)]


def test_training_and_detection_handle_long_email_list(spark):
    docs_df = numbered(spark, ["mira@example.org " * 60_000])
    detections_df = detect_pii(
        docs_df, train_tagger(label_by_patterns(docs_df), steps=20)
    )
    assert values(detections_df.selectExpr("size(spans)")) == [(60_000,)]


def test_masking_changes_only_pii_spans(spark, tagger):
    texts = [
        "Kalo 😀 mira@example.org, tu +1.2.3.4 5678 ren 10.0.0.1",
        "Kalo mitu.",
        None,
    ]
    docs_df = with_conflicting_columns(numbered(spark, texts))
    masked_df = mask_pii(docs_df, tagger)
    assert values(masked_df, "text") == [
        None,
        "Kalo mitu.",
        "Kalo 😀 <EMAIL>, tu <PHONE> ren <IP>",
    ]
    assert values(masked_df.drop("text")) == values(docs_df.drop("text"))
