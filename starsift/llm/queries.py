"""Predefined corpus jobs over a folder containing the ``documents``, ``labels`` and ``embeddings`` tables.

Each job runs one operator over a full table and returns one compact row per document. Large outputs are replaced
with digests so that runs can be compared. Vocabulary files are read from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from starsift.llm import chunk_reuse, language, packing, pii, quality
from starsift.llm.embedding_dedup import embedding_groups
from starsift.llm.exact_dedup import build_index
from starsift.llm.license_texts import CORE_NAMES
from starsift.llm.licenses import scan_licenses
from starsift.llm.minhash import find_near_duplicate_groups
from starsift.llm.pii_patterns import PATTERN_KINDS
from starsift.llm.token_counts import count_tokens
from starsift.llm.tokenizer import Tokenizer
from starsift.snapshot import Snapshot
from starsift.sources.scratch import Staging

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 512


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _load_documents(spark, folder)
    model = language.train_language_model(docs.where(~_is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the regex matches, and all spans as kind:start:end."""
    docs = _load_documents(spark, folder)
    pii_df = pii.detect_pii(docs, pii.train_tagger(pii.label_by_patterns(docs)))
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a third of the labels from training."""
    stats_df = Staging(spark, "statistics").stage(
        quality.compute_document_statistics(_load_documents(spark, folder))
    )
    model = quality.train_quality_model(
        stats_df, Snapshot(spark, folder).table("labels").where(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return quality.score_quality(stats_df, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicate_groups(_load_documents(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's licenses and maximum coverage. Base columns describe matches of the four core names."""
    core_spans = F.filter("spans", lambda span: span["template"] < len(CORE_NAMES))

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    return scan_licenses(_load_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        size(core_spans).cast("long").alias("n_base"),
        array_min(core_spans["start"]).alias("first_word"),
        array_max(core_spans["start"]).alias("last_word"),
        format_labels(core_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        zeroifnull(array_max("spans.coverage")).alias("score"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded_df = chunk_reuse.encode(
        _load_documents(spark, folder),
        Tokenizer.from_file(WORD_VOCABULARY),
        round_trip=True,
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 512 tokens, and how many characters fit."""
    counts_df = count_tokens(
        _load_documents(spark, folder),
        Tokenizer.from_file(BYTE_VOCABULARY),
        [TOKEN_LIMIT],
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit,
        col("fitting_chars")[0].alias("fitting_chars"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and a checksum of its token IDs."""
    docs = _load_documents(spark, folder)
    pieces_df = packing.split_into_pieces(docs, Tokenizer.from_file(BYTE_VOCABULARY))
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), docs.count()
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, choosing the one with the largest ID as the copy to keep."""
    return build_index(_load_documents(spark, folder).select("doc_id", "text")).groups()


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label using a cosine similarity threshold of 0.93."""
    return embedding_groups(Snapshot(spark, folder).table("embeddings"))


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder).table("documents")


def _is_held_out() -> Column:
    """Flag a third of the IDs by hash, so the split is stable as the corpus grows. Null IDs are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % 3)
        .eqNullSafe(1)
        .alias("held_out")
    )
