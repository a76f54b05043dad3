"""Detect and mask PII with a character-level BiLSTM-CRF.

The model scans every text in full. Regex matches are reliable for standard formats and always take precedence;
the model adds what they miss, such as obfuscated email addresses, local phone numbers and access tokens.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    flatten,
    floor,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starsift.llm.bilstm import PAD_SYMBOL, WINDOW_SIZE, BiLstmCrf, encode_symbols
from starsift.llm.pii_examples import inject_synthetic_value
from starsift.llm.pii_patterns import KINDS, Span, find_pattern_spans
from starsift.llm.ragged import RaggedArray
from starsift.llm.texts import (
    ensure_min_partitions,
    map_documents,
    text_function,
    translate_bytes,
)

SAMPLE_PASSAGES = 4000
TRAINING_STEPS = 300

_WINDOWS_PER_STEP = 48
_TRAINING_WINDOW = WINDOW_SIZE * 3 // 4
_BATCH_BYTES = 1 << 20
_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, by_pattern boolean>>"
)
_DIGIT_OR_AT = bytes(chr(byte) in "0123456789@" for byte in range(256))

# A predicted span must contain one of these patterns. Over billions of characters, even rare false positives add up.
_EVIDENCE_PATTERNS = {
    "email": re.compile(
        r"\w ?(?:@|[\[(]at[\])]) ?[\w-]+ ?(?:\.|[\[(]dot[\])]) ?\w", re.IGNORECASE
    ),
    "ip": re.compile(r"\d(?:\.\d{1,3}){3}|\w(?:::?\w{1,4}){4}"),
    "card": re.compile(r"(?<!\d)\d(?:\D?\d){12,18}(?!\d)"),
    "phone": re.compile(r"(?<!\d)\d(?:\D{0,2}\d){9,14}(?!\d)"),
    "secret": re.compile(r"(?=[A-Za-z]{0,19}\d)(?=\d{0,19}[A-Za-z])[A-Za-z\d]{20}"),
}


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Generate weak labels for an unlabelled corpus, returning ``doc_id``, ``text`` and regex-matched ``spans``."""
    detect_udf = text_function(
        docs.sparkSession, partial(_detect_spans, None), _SPANS_SCHEMA
    )
    return docs.select("doc_id", "text", detect_udf("text")["spans"].alias("spans"))


def train_tagger(
    labelled_df: DataFrame,
    sample_passages: int = SAMPLE_PASSAGES,
    steps: int = TRAINING_STEPS,
) -> BiLstmCrf:
    """Train the tagger on ``doc_id``, ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Samples at most ``sample_passages`` window-sized passages by hash and injects new synthetic PII and hard
    negatives at every step. Null spans are treated as empty, and kinds outside
    :data:`~starsift.llm.pii_patterns.KINDS` are ignored. If there is no text, trains on synthetic values only.
    """
    sample_modulus = 4 * labelled_df.count() // sample_passages + 1
    passages_df = _extract_passages(
        labelled_df.where(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    )
    examples = [
        (
            passage,
            [
                Span(s.kind, s.start - origin, s.end - origin)
                for s in spans
                if s.kind in KINDS
            ],
        )
        for passage, origin, spans in passages_df.orderBy(
            xxhash64("passage"), "origin"
        ).take(sample_passages)
    ]
    tagger = BiLstmCrf(len(KINDS) + 1, np.random.default_rng(0))
    tagger.fit(_iter_training_batches(examples or [("", [])], Random(0)), steps)
    return tagger


def detect_pii(docs: DataFrame, tagger: BiLstmCrf) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans``, each with ``kind``, ``start``, ``end`` and a ``by_pattern`` flag.

    Offsets are in code points, end-exclusive. Spans are sorted by kind, in ``KINDS`` order, and then by start.
    Regex spans of different kinds may overlap; model spans never overlap another. Null or empty texts have no spans.
    Returns one row per input row, including duplicates and null IDs. Other columns are ignored. Requires no shuffle.
    """
    return map_documents(
        docs,
        text_function(
            docs.sparkSession,
            partial(_detect_spans, tagger),
            _SPANS_SCHEMA,
            _BATCH_BYTES,
        ),
    )


def mask_pii(docs: DataFrame, tagger: BiLstmCrf) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Null texts and texts without PII are unchanged.
    """
    mask_udf = text_function(
        docs.sparkSession, partial(_mask_texts, tagger), "masked string", _BATCH_BYTES
    )
    return ensure_min_partitions(docs).withColumn(
        "text", coalesce(mask_udf("text")["masked"], "text")
    )


def _extract_passages(labelled_df: DataFrame) -> DataFrame:
    """Return each distinct ``passage``, its offset in the text (``origin``), and the ``spans`` that overlap it.

    Passages and spans are exploded separately and then grouped, to avoid copying all of a text's spans to each passage.
    """

    def make_entry(
        window_index: Column, passage: Column = lit(None), span: Column = lit(None)
    ) -> Column:
        return struct(
            (window_index * WINDOW_SIZE).alias("origin"),
            passage.alias("passage"),
            span.alias("span"),
        )

    def make_span_entries(span: Column) -> Column:
        window_indices = sequence(
            floor(span["start"] / WINDOW_SIZE), floor((span["end"] - 1) / WINDOW_SIZE)
        )
        return transform(
            window_indices, lambda window_index: make_entry(window_index, span=span)
        )

    passages = regexp_extract_all("text", lit(f"(?s).{{1,{WINDOW_SIZE}}}"), 0)
    passage_entries = transform(
        passages, lambda passage, window_index: make_entry(window_index, passage)
    )
    entries = concat(
        passage_entries,
        coalesce(flatten(transform("spans", make_span_entries)), array()),
    )
    exploded_df = labelled_df.withColumn("text_key", xxhash64("text")).select(
        "text_key", inline(entries)
    )
    grouped_df = exploded_df.groupBy("text_key", "origin").agg(
        F.max("passage").alias("passage"),
        sort_array(collect_set("span")).alias("spans"),
    )
    return (
        grouped_df.where("passage IS NOT NULL")
        .select("passage", "origin", "spans")
        .distinct()
    )


def _iter_training_batches(
    examples: Sequence[tuple[str, list[Span]]], rng: Random
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield symbols and labels for randomly cropped passages, so the model also sees truncated values."""
    padding = _TRAINING_WINDOW // 8
    while True:
        augmented_examples = []
        for example in rng.choices(examples, k=_WINDOWS_PER_STEP):
            for _ in range(rng.randrange(5)):
                example = inject_synthetic_value(*example, rng)
            augmented_examples.append(example)
        symbols = encode_symbols(
            RaggedArray.of_binary(
                pa.array([passage for passage, _ in augmented_examples])
            )
        )

        batch = np.full(
            (
                2,
                len(augmented_examples),
                symbols.lengths.max() + 2 * padding + _TRAINING_WINDOW,
            ),
            PAD_SYMBOL,
        )
        for row, (passage, spans) in enumerate(augmented_examples):
            unpadded = batch[:, row, padding : padding + len(passage)]
            unpadded[0] = symbols.values[
                symbols.offsets[row] : symbols.offsets[row + 1]
            ]
            for span in spans:
                unpadded[1, max(span.start, 0) : span.end] = KINDS.index(span.kind) + 1
            crop_start = rng.randint(
                0, max(len(passage) + 2 * padding - _TRAINING_WINDOW, 0)
            )
            batch[:, row] = np.roll(batch[:, row], -crop_start, axis=1)
        yield tuple(batch[:, :, :_TRAINING_WINDOW])


def _detect_spans(tagger: BiLstmCrf | None, texts: RaggedArray) -> tuple[list]:
    predicted_spans = defaultdict(list)
    for row, label, start, end in tagger.spans(texts) if tagger else ():
        predicted_spans[row].append(Span(KINDS[label - 1], start, end))
    candidate_rows = np.flatnonzero(
        translate_bytes(texts, _DIGIT_OR_AT).reduce(np.maximum)
    ).tolist()

    strings = texts.as_strings()
    spans_by_row = [[] for _ in range(len(texts))]
    for row in predicted_spans.keys() | candidate_rows:
        text = strings[row].as_py()
        pattern_spans = find_pattern_spans(text)
        model_spans = _filter_model_spans(text, predicted_spans[row], pattern_spans)
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in model_spans
        ]
        spans_by_row[row] = sorted(
            spans, key=lambda span: (KINDS.index(span[0]), span[1])
        )
    return (spans_by_row,)


def _filter_model_spans(
    text: str, predicted_spans: Sequence[Span], pattern_spans: Sequence[Span]
) -> Iterator[Span]:
    """Align predicted spans to word boundaries; yield those that match an evidence pattern and overlap no earlier span.

    The model locates PII more reliably than it classifies it, so the matching evidence pattern may override the kind.
    """
    covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    for kind, start, end in predicted_spans:
        min_start = max(start - WINDOW_SIZE, 0)
        max_end = min(end + WINDOW_SIZE, len(text))
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while start < end and not text[end - 1].isalnum():
            end -= 1
        while min_start < start < end and text[start - 1 : start + 1].isalnum():
            start -= 1
        while start < end < max_end and text[end].isalnum():
            end += 1
        kind = next(
            (
                name
                for name in (kind, *KINDS)
                if _EVIDENCE_PATTERNS[name].search(text[start:end])
            ),
            None,
        )
        if kind and not covered[start:end].any():
            covered[start:end] = True
            yield Span(kind, start, end)


def _mask_texts(tagger: BiLstmCrf, texts: RaggedArray) -> tuple[list]:
    """Return the masked texts, with None for texts that have no detected PII."""
    strings = texts.as_strings()
    masked = [None] * len(texts)
    for row, spans in enumerate(*_detect_spans(tagger, texts)):
        if spans:
            text, parts, cursor = strings[row].as_py(), [], 0
            for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
                if start >= cursor:
                    parts += [text[cursor:start], f"<{kind.upper()}>"]
                cursor = max(cursor, end)
            masked[row] = "".join(parts) + text[cursor:]
    return (masked,)
