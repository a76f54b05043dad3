"""Streaming updates to the daily mart, including corrections for late or revised records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from starsift.functions.numbers import MILLION, to_millionths, rounded_ratio
from starsift.operators.curation import screen
from starsift.operators.dedupe import rank_key
from starsift.operators.joins import semi_join
from starsift.operators.lexicon import InlineLexicon
from starsift.operators.marts import DAILY_GRAIN
from starsift.sources.scratch import Staging
from starsift.sources.tables import Table
from starsift.streaming.batches import (
    BatchLog,
    DoubleBufferedState,
    batch_time,
    foreach_batch_writer,
)

# A record's contribution to the mart. Null for invalid records.
_METRICS_SCHEMA = "review_date date, category string, reviews bigint, stars bigint, sentiment bigint, votes bigint"
_SUM_COLUMNS = ("reviews", "stars", "sentiment", "votes")


class LiveDailyMetrics:
    """Incrementally maintains ``mart`` from a stream of raw records, storing its state under ``folder``.

    Each review is deduplicated to its top-ranked version so far. When a better one arrives, the previous version's
    metrics are retracted and the new ones added. Spark's state store holds each review's first and best versions,
    after partial aggregation in each task. A batch reads earlier files only for reviews revised more than once, and
    only from the batches that contained them, so per-batch work does not grow with history.
    """

    def __init__(
        self,
        mart: Table,
        folder: str,
        lexicon: InlineLexicon,
        today: date | None = None,
    ):
        """Reviews dated after ``today`` (default: each batch's UTC date) are invalid."""
        self._mart = mart
        self._folder = folder
        self._lexicon = lexicon
        self._today = today
        revision_schema = (
            f"review_id string, revised_at bigint, figures struct<{_METRICS_SCHEMA}>"
        )
        self._revisions = BatchLog(mart.spark, f"{folder}/revisions", revision_schema)
        self._totals = DoubleBufferedState(
            BatchLog(mart.spark, f"{folder}/totals", _METRICS_SCHEMA)
        )

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""
        metric_cols = (
            *DAILY_GRAIN,
            lit(1),
            "star_rating",
            to_millionths(col("sentiment_score")),
            "helpful_votes",
        )
        metrics = when(
            isnull("rejection_reason"),
            struct(*metric_cols).cast(f"struct<{_METRICS_SCHEMA}>"),
        )
        scored_df = self._lexicon.score(screen(records_df, self._today))
        scored_df = scored_df.withColumns(
            {"rank": rank_key(), "seen_at": batch_time(), "figures": metrics}
        )
        reviews_df = scored_df.groupBy("review_id").agg(
            F.min(struct("rank", "seen_at", "figures")).alias("best"),
            F.min(struct("seen_at", "rank", "figures")).alias("first"),
            collect_set("seen_at").alias("seen"),
        )
        # Ties go to the earlier version, so this keeps only reviews whose best version arrived in this batch.
        updates_df = reviews_df.where(
            col("best.seen_at") == array_max("seen")
        ).withColumn("seen", sort_array("seen"))
        updates_df = updates_df.selectExpr(
            "review_id", "best.figures", "first.figures AS original", "seen"
        )
        return foreach_batch_writer(
            updates_df, self._add_batch, self._folder
        ).outputMode("update")

    def metrics(self) -> DataFrame:
        """Read the mart, or return an empty DataFrame before the first batch."""
        return (
            self._mart.read()
            if self._mart.exists()
            else _to_daily_mart(self._totals.before(0))
        )

    def _add_batch(self, updates_df: DataFrame, batch_id: int) -> None:
        with Staging(self._mart.spark, "winners") as staging:
            updates_df = staging.stage(updates_df)
            revised_df = updates_df.where("size(seen) > 1").withColumn(
                "revised_at", array_max("seen")
            )
            retractions_df = (
                self._displaced(revised_df)
                .select("figures.*")
                .withColumns({c: -col(c) for c in _SUM_COLUMNS})
            )
            combined_df = (
                updates_df.select("figures.*")
                .union(retractions_df)
                .union(self._totals.before(batch_id))
            )
            totals_df = combined_df.groupBy(*DAILY_GRAIN).agg(
                *(F.sum(c).alias(c) for c in _SUM_COLUMNS)
            )
            self._mart.overwrite(
                _to_daily_mart(
                    self._totals.write(totals_df.where("reviews > 0"), batch_id)
                )
            )

    def _displaced(self, revised_df: DataFrame) -> DataFrame:
        """Log this batch's revisions and return the superseded ``figures`` for each revised review."""
        batch_times_df = revised_df.select(
            explode(F.slice("seen", 2, size("seen")))
        ).distinct()
        batch_times = sorted(ts for (ts,) in batch_times_df.collect())
        if batch_times:
            self._revisions.write(revised_df, batch_times.pop())
        previous_df = semi_join(
            self._revisions.read_only(filter(self._revisions.has, batch_times)),
            revised_df.select("review_id"),
        )
        versions_df = previous_df.union(
            revised_df.select("review_id", array_min("seen"), "original")
        )
        return versions_df.groupBy("review_id").agg(
            max_by("figures", "revised_at").alias("figures")
        )


def _to_daily_mart(totals_df: DataFrame) -> DataFrame:
    review_count = col("reviews")
    return totals_df.select(
        *DAILY_GRAIN,
        review_count.alias("total_reviews"),
        rounded_ratio(col("stars"), review_count).alias("avg_rating"),
        rounded_ratio(col("sentiment"), review_count * MILLION).alias(
            "avg_sentiment_score"
        ),
        col("votes").alias("total_helpful_votes"),
    )
