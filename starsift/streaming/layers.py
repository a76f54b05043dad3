"""Streaming ingestion into the bronze, silver and quarantine layers."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, countDistinct, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.curation import is_duplicate
from starsift.operators.joins import union_all
from starsift.operators.lexicon import Lexicon
from starsift.operators.lineage import Run
from starsift.plans.incremental import load_batch
from starsift.sources.files import require_disjoint
from starsift.sources.json_feed import parse_reviews, stream_lines
from starsift.sources.lakehouse import Lakehouse
from starsift.streaming.batches import foreach_batch_writer


def bronze_writer(
    spark: SparkSession, run: Run, bronze_path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Build a stream writer that appends JSON lines arriving under ``run.source`` to bronze, exactly once.

    Each record is tagged with the run ID, source file name and batch timestamp.
    """
    require_disjoint(
        spark, {"input": run.source, "bronze": bronze_path, "progress": checkpoint_path}
    )
    lineage_cols = {"run_id": lit(run.run_id), "ingestion_ts": current_timestamp()}
    lines_df = stream_lines(spark, run.source).withColumns(lineage_cols)
    writer = parse_reviews(lines_df).writeStream.format("parquet")
    return writer.options(path=bronze_path, checkpointLocation=checkpoint_path)


def silver_writer(
    records_df: DataFrame,
    lakehouse: Lakehouse,
    run_factory: Callable[[], Run],
    lexicon: Lexicon,
    folder: str,
) -> DataStreamWriter:
    """Build a stream writer that upserts raw records into silver and quarantine, keeping each review's best version.

    ``run_factory`` supplies each batch's lineage and clock, so the current date advances while the stream runs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with each new checkpoint location, which also gets a new query ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_batch(
            batch_df,
            lakehouse,
            replace(run_factory(), batch_no=batch_id),
            lexicon,
            f"stream-{query_id}",
        )

    return foreach_batch_writer(records_df, process_batch, folder)


def records_per_file(bronze_df: DataFrame) -> DataFrame:
    """Count records, malformed records and distinct products per source file in a streamed bronze table."""
    return bronze_df.groupBy("source_file").agg(
        count("*").alias("records"),
        count("corrupt_line").alias("malformed_records"),
        countDistinct("asin").alias("products"),
    )


def review_outcomes(silver_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Return each deduplicated review with its ``outcome`` and duplicate count (``surplus_copies``)."""
    deduplicated_df = union_all(
        [silver_df, quarantine_df.where(~is_duplicate()).drop("sentiment_label")]
    )
    duplicate_counts_df = (
        quarantine_df.where(is_duplicate()).groupBy("review_id").count()
    )
    return deduplicated_df.join(duplicate_counts_df, "review_id", "left").selectExpr(
        "review_id",
        "coalesce(rejection_reason, 'curated') AS outcome",
        "review_date",
        "star_rating",
        "helpful_votes",
        "sentiment_label",
        "coalesce(count, 0) AS surplus_copies",
    )
