"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is checkpointed as Parquet in shared scratch storage, so losing an
executor only reruns its in-flight tasks. All stages except the last preserve their input columns.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from starsift.llm import language, packing, pii
from starsift.llm.exact_dedup import build_index
from starsift.llm.minhash import drop_near_duplicates
from starsift.llm.queries import BYTE_VOCABULARY
from starsift.llm.tokenizer import Tokenizer
from starsift.snapshot import Snapshot
from starsift.sources.scratch import IterationCheckpoint


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on ``lang`` and drop texts that are null, have no letters, or lack a dominant language.

    A row's own label is not used to filter it. If no rows are labelled, every text containing a letter is kept.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. Null text is treated as empty."""
    return build_index(docs).documents()


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and update ``n_chars``. Keeps all rows, even null texts."""
    masked = pii.mask_pii(docs, pii.train_tagger(pii.label_by_patterns(docs)))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids``, checksum and packed position. Null text counts as empty."""
    chunks = packing.split_into_pieces(docs, Tokenizer.from_file(BYTE_VOCABULARY))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), docs.count()
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the last stage's checkpoint is retained."""
    docs = Snapshot(spark, sf_dir).table("documents")
    checkpointer = IterationCheckpoint(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpointer.advance_by(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write a corpus as training sequences. Master, memory and the checkpoint directory come from the Spark config."""
    parser = ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the sequences"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    packing.build_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
