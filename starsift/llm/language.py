"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are prefixes, suffixes, character n-grams and lexicon membership. Learned transition weights use context
to disambiguate words shared by several languages, and the forward-backward algorithm computes each word's posterior
over languages. The predicted language of a text is the one with the highest expected word count.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from starsift.llm import chains
from starsift.llm.ragged import (
    MemoizedFunction,
    RaggedArray,
    concat_ranges,
    lengths_to_offsets,
    splitmix64,
)
from starsift.llm.texts import (
    BATCH_BYTES,
    Words,
    code_points,
    is_code_point_start,
    map_documents,
    split_words,
    text_function,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 200
PASSAGES_PER_LANGUAGE = 1000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_PASSAGE_PATTERN = r"(?s).{1,240}\S{0,40}"
_FEATURE_BITS = 17
_AFFIX_LENGTHS = 4
_NGRAM_ORDERS = 3
_LEXICON_COUNT = 3
_STEPS = 80
_RUNS_PER_STEP = 96
_RUNS_PER_CHAIN = 3


@dataclass(eq=False)
class LanguageModel:
    """CRF parameters (``weights[language, feature]``, ``transitions``) and a hashed word-to-languages lexicon."""

    languages: list[str]
    lexicon_words: np.ndarray
    lexicon_listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: RaggedArray) -> RaggedArray:
        """Extract hashed features from non-empty words given as code points."""
        codes = words.values.astype(np.uint64)
        starts = words.offsets[:-1]
        lengths = words.lengths
        word_hashes = _hash_words(words)
        idx = np.searchsorted(self.lexicon_words, word_hashes)
        word_features = [
            word_hashes,
            np.where(
                self.lexicon_words[idx] == word_hashes, self.lexicon_listings[idx], 0
            ),
        ]
        char_features = []

        # Zero-pad past the end of each word so that n-grams never cross a word boundary.
        remaining_chars = np.repeat(words.offsets[1:], lengths) - np.arange(len(codes))
        ngrams = np.ones_like(codes)
        for order in range(1, _AFFIX_LENGTHS + 1):
            ngrams = splitmix64(
                ngrams + np.roll(codes, 1 - order) * (remaining_chars >= order)
            )
            word_features += [
                splitmix64(~ngrams[starts]),
                ~ngrams[starts + np.maximum(lengths - order, 0)],
            ]
            char_features += [ngrams][: order <= _NGRAM_ORDERS]

        stacked = RaggedArray.stacked(
            RaggedArray.of_lengths(
                _to_feature_indices(word_features),
                np.full(len(words), len(word_features)),
            ),
            RaggedArray(
                _to_feature_indices(char_features), words.offsets * len(char_features)
            ),
        )
        interleaved_indices = np.arange(len(stacked)).reshape(2, -1).T.ravel()
        return stacked.take(interleaved_indices).joined(
            np.arange(0, len(stacked) + 1, 2)
        )

    def scores(self, features: RaggedArray) -> np.ndarray:
        """Sum each word's feature weights into a ``[language, word]`` matrix of emission scores."""
        return np.array(
            [
                RaggedArray(row.take(features.values), features.offsets).reduce(np.add)
                for row in self.weights
            ]
        )

    def verdicts(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Predict each text's language and the expected fraction of its words in that language."""
        _, _, probs = self._label(texts)
        expected = probs.reduce(np.add, np.float64)
        names = np.where(
            probs.lengths > 0,
            np.array(self.languages, object)[expected.argmax(axis=1)],
            UNDETERMINED,
        )
        return names, np.round(
            expected.max(axis=1) / np.maximum(expected.sum(axis=1), 1e-9), 6
        )

    def stretches(self, texts: RaggedArray) -> tuple[pa.Array]:
        """Segment each text into spans of consecutive words with the same predicted language."""
        words, word_indices, probs = self._label(texts)
        labels = probs.values.argmax(axis=1)
        is_span_start = probs.firsts() | (labels != np.roll(labels, 1))
        first = word_indices[is_span_start]
        last = word_indices[np.roll(is_span_start, -1)]
        char_offsets = lengths_to_offsets(is_code_point_start(texts.values))
        text_starts = char_offsets[texts.offsets[probs.row_numbers()[is_span_start]]]
        columns = {
            "start": char_offsets[words.starts[first]] - text_starts,
            "end": char_offsets[words.starts[last] + words.spellings.lengths[last]]
            - text_starts,
            "lang": pa.array(self.languages).take(labels[is_span_start]),
        }
        spans = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return (
            pa.LargeListArray.from_arrays(
                lengths_to_offsets(is_span_start)[probs.offsets], spans
            ),
        )

    def _label(self, texts: RaggedArray) -> tuple[Words, np.ndarray, RaggedArray]:
        """Return all words, the indices of those with a letter, and their ``[word, language]`` posteriors per text."""
        words = split_words(texts, _SEPARATORS)
        rows = self._remembered_scores(words.spellings)
        num_languages = len(self.languages)
        scores = RaggedArray(
            rows.values.reshape(-1, num_languages),
            rows.offsets[words.by_text] // num_languages,
        )
        probs = chains.compute_posteriors(
            np.ascontiguousarray(scores.values.T), scores.firsts(), self.transitions
        )
        return words, np.flatnonzero(rows.lengths), RaggedArray(probs.T, scores.offsets)

    @cached_property
    def _remembered_scores(self) -> MemoizedFunction:
        return MemoizedFunction(self._word_scores, capacity=_compute_batch_bytes(self))

    def _word_scores(self, raw_words: RaggedArray) -> RaggedArray:
        """Compute one score per language for each word. Words without a letter get an empty row."""
        words, has_letter = _extract_letters(raw_words)
        return RaggedArray.of_lengths(
            self.scores(self.features(words)).T.ravel(),
            has_letter * len(self.languages),
        )


def train_language_model(
    labelled_docs: DataFrame, passages_per_language: int = PASSAGES_PER_LANGUAGE
) -> LanguageModel:
    """Train a language identification model on a bounded sample of the ``text`` and ``lang`` columns.

    Samples at most ``passages_per_language`` passages of up to 280 characters per language. Word runs from different
    passages are concatenated into synthetic code-switched sequences, where each word keeps its passage's label.
    Rows with a null language or no letters are ignored, and passages are deduplicated. If no data remains, the
    model has the single language ``und``. Raises ``ValueError`` if there are more than 200 distinct labels.
    """
    sample = _sample_passages(labelled_docs, passages_per_language)
    languages, passage_labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    num_languages = max(len(languages), 1)
    tokenized = split_words(
        RaggedArray.of_binary(sample["passage"].combine_chunks()), _SEPARATORS
    )
    words, has_letter = _extract_letters(tokenized.spellings)
    passages = RaggedArray(
        np.arange(len(words)), lengths_to_offsets(has_letter)[tokenized.by_text]
    )
    labels = passage_labels[passages.row_numbers()]

    model = LanguageModel(
        languages.tolist() or [UNDETERMINED],
        *_lexicon(_hash_words(words), labels),
        weights=np.zeros((num_languages, 1 << _FEATURE_BITS), np.float32),
        transitions=np.zeros((num_languages, num_languages), np.float32),
    )
    if len(words):
        _fit(
            model,
            model.features(words),
            labels,
            passages.take(np.flatnonzero(passages.lengths)),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score``, the fraction (0 to 1) of words in the predicted language.

    Predictions use only the text. Null texts and texts without letters get ``und`` with score 0. Ties go to the
    first language in sort order. Returns one row per input row, including duplicates and null ids, without a shuffle.
    """
    return map_documents(docs, _make_prediction_udf(docs.sparkSession, model))


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and ``stretches``: spans of one ``lang``, as ``[start, end)`` offsets in code points."""
    schema = "stretches array<struct<start long, end long, lang string>>"
    return map_documents(
        docs,
        text_function(
            docs.sparkSession, model.stretches, schema, _compute_batch_bytes(model)
        ),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows where one language accounts for at least ``min_score`` of the words, preserving all columns."""
    return docs.where(
        _make_prediction_udf(docs.sparkSession, model)("text")["score"] >= min_score
    )


def _make_prediction_udf(
    spark: SparkSession, model: LanguageModel
) -> Callable[[Column | str], Column]:
    return text_function(
        spark,
        model.verdicts,
        "lang_pred string, score double",
        _compute_batch_bytes(model),
    )


def _compute_batch_bytes(model: LanguageModel) -> int:
    """Scale the batch size down by language count, since memory use is proportional to words times languages."""
    return 4 * BATCH_BYTES // max(len(model.languages), 4)


def _sample_passages(labelled_docs: DataFrame, limit: int) -> pa.Table:
    """Sample up to ``limit`` passages per language by hash, from about ``limit`` documents in each language."""
    docs = labelled_docs.where("lang IS NOT NULL").select(
        "doc_id", col("lang").cast("string"), "text"
    )
    counts = docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if counts:
        moduli = create_map(
            *(
                lit(value)
                for lang, count in counts
                for value in (lang, -(-count // limit))
            )
        )
        docs = docs.where(pmod(xxhash64("doc_id"), moduli[col("lang")]) == 0)
    passages = docs.select(
        "lang",
        explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias("passage"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("passage")))
    ranked = (
        passages.where(col("passage").rlike(r"\p{L}"))
        .distinct()
        .withColumn("place", rank)
    )
    return (
        ranked.where(col("place") <= limit)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def _fit(
    model: LanguageModel,
    features: RaggedArray,
    labels: np.ndarray,
    passages: RaggedArray,
) -> None:
    rng = np.random.default_rng(0)
    optimizer = chains.Adam([model.weights, model.transitions], rate=0.06, steps=_STEPS)
    runs_per_step = _RUNS_PER_STEP * -(-len(model.languages) // 4)
    for _ in range(_STEPS):
        indices = rng.integers(len(passages), size=runs_per_step)
        starts = rng.integers(passages.lengths[indices])
        batch = RaggedArray.of_slices(
            passages.values,
            passages.offsets[indices] + starts,
            passages.offsets[indices + 1],
        )
        batch = batch.joined(np.arange(0, runs_per_step + 1, _RUNS_PER_CHAIN))

        active = features.take(batch.values)
        score_grads, transition_grads = chains.gradients(
            model.scores(active),
            batch.firsts(),
            model.transitions,
            labels[batch.values],
        )
        weight_grads = [
            np.bincount(active.values, row.repeat(active.lengths), 1 << _FEATURE_BITS)
            for row in score_grads
        ]
        optimizer.step([np.array(weight_grads, np.float32), transition_grads])


def _lexicon(
    word_hashes: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of words frequent in any language, and for each a hash of that set of languages.

    A trailing sentinel that sorts after every word keeps binary search results in bounds.
    """
    unique_hashes, word_ids = np.unique(word_hashes, return_inverse=True)
    pairs, counts = np.unique(word_ids * MAX_LANGUAGES + labels, return_counts=True)
    words, languages = np.divmod(pairs[counts >= _LEXICON_COUNT], MAX_LANGUAGES)
    language_hashes = np.zeros(len(unique_hashes), np.uint64)
    np.add.at(language_hashes, words, splitmix64(languages.astype(np.uint64) + 1))
    in_lexicon = language_hashes != 0
    return np.append(unique_hashes[in_lexicon], ~np.uint64(0)), np.append(
        language_hashes[in_lexicon], np.uint64(0)
    )


def _extract_letters(raw_words: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return the lowercased letters and marks of words that contain a letter, and a mask selecting those words."""
    words = code_points(raw_words)
    unique_codes = np.flatnonzero(np.bincount(words.values, minlength=1))
    lowercase_map = np.zeros(words.values.max(initial=0) + 1, np.uint32)
    is_letter = np.zeros(0x110000, bool)
    for code, char in zip(unique_codes, map(chr, unique_codes)):
        is_letter[code] = char.isalpha()
        lowercase_map[code] = (
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        )
    has_letter = RaggedArray(is_letter[words.values], words.offsets).reduce(
        np.logical_or
    )
    words = RaggedArray(lowercase_map[words.values], words.offsets)
    return words.where(words.values > 0).take(np.flatnonzero(has_letter)), has_letter


def _hash_words(words: RaggedArray) -> np.ndarray:
    positions = concat_ranges(np.zeros(len(words), np.int64), words.lengths).astype(
        np.uint64
    )
    return RaggedArray(
        splitmix64(positions << 32 | words.values), words.offsets
    ).reduce(np.add)


def _to_feature_indices(columns: list[np.ndarray]) -> np.ndarray:
    """Convert columns of hashes to feature indices, flattened in row-major order."""
    return np.column_stack(
        [(hashes >> (64 - _FEATURE_BITS)).astype(np.int32) for hashes in columns]
    ).ravel()
