"""Alerts for products that receive several consecutive low ratings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from starsift.concurrency import run_concurrently
from starsift.operators.curation import curated, screen
from starsift.operators.joins import anti_join
from starsift.operators.ordering import (
    sum_before,
    top_per_group,
    with_running_aggregates,
)
from starsift.sources.scratch import Staging
from starsift.streaming.batches import (
    BatchLog,
    DoubleBufferedState,
    batch_time,
    foreach_batch_writer,
)

LOW_RATING_THRESHOLD = 2
ALERT_STREAK_LENGTH = 3

_ALERTS_SCHEMA = (
    "product_id string, first_review_id string, started_at timestamp, alerted_at timestamp,"
    " last_at timestamp, streak_length bigint"
)
# Sentinel batch ID for the alerts partition that holds streaks that are still open.
_OPEN_STREAK = -1


class LowRatingAlerts:
    """Tracks streaks of low ratings in a stream of raw records whose batches arrive in ``received_at`` order.

    Only valid records count, and Spark's state store deduplicates each review to its first arrival. Each
    product's ratings are sorted in slices, so even a heavily skewed product is distributed across tasks.

    The ``alerts`` table under ``folder`` has one row per alert. Open alerts are updated by each batch; once an
    alert closes, it moves to that batch's partition and is never reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str, today: date | None = None):
        """Reviews dated after ``today`` (default: each batch's UTC date) are invalid."""
        self._spark = spark
        self._folder = folder
        self._today = today
        self._alerts = BatchLog(spark, f"{folder}/alerts", _ALERTS_SCHEMA)
        self._open_streaks = DoubleBufferedState(
            BatchLog(
                spark, f"{folder}/open_streaks", f"{_ALERTS_SCHEMA}, is_open boolean"
            )
        )

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""
        valid_df = curated(screen(records_df, self._today)).withColumn(
            "seen_at", batch_time()
        )
        reviews_df = valid_df.groupBy("product_id", "review_id").agg(
            F.min(struct("seen_at", "received_at", "star_rating")).alias("first"),
            F.max("seen_at").alias("last_seen"),
        )
        new_ratings_df = reviews_df.where("first.seen_at = last_seen").select(
            "product_id", "review_id", "first.*"
        )
        return foreach_batch_writer(
            new_ratings_df.drop("seen_at"), self._add_batch, self._folder
        ).outputMode("update")

    def alerts(self) -> DataFrame:
        """Return all streaks, open or closed, that have reached ``ALERT_STREAK_LENGTH``."""
        return self._alerts.read().drop("batch")

    def _add_batch(self, ratings_df: DataFrame, batch_id: int) -> None:
        with Staging(self._spark, "ratings") as staging:
            ratings_df, previous_df = staging.stage(
                ratings_df
            ), self._open_streaks.before(batch_id)
            unchanged_df = anti_join(
                previous_df, ratings_df.select("product_id").distinct()
            )
            streaks_df = staging.stage(
                _continue_streaks(
                    previous_df, _split_into_runs(ratings_df)
                ).unionByName(unchanged_df)
            )
            alerts_df = streaks_df.where(col("streak_length") >= ALERT_STREAK_LENGTH)
            run_concurrently(
                self._spark,
                lambda: self._open_streaks.write(streaks_df.where("is_open"), batch_id),
                lambda: self._alerts.write(alerts_df.where("is_open"), _OPEN_STREAK),
                lambda: self._alerts.write(alerts_df.where("NOT is_open"), batch_id),
            )


def _split_into_runs(ratings_df: DataFrame) -> DataFrame:
    """Split each product's ratings after every high rating into zero-indexed runs, each with its first low ratings.

    Runs with no low rating are dropped, except run 0, which may close a streak from an earlier batch.
    """
    run_keys = ["product_id", "run"]
    order_cols = ["received_at", "review_id"]
    is_low = col("star_rating") <= LOW_RATING_THRESHOLD
    numbered_df = with_running_aggregates(
        ratings_df, ["product_id"], order_cols, run=sum_before((~is_low).cast("int"))
    )
    runs_df = numbered_df.groupBy(*run_keys).agg(
        count_if(is_low).alias("lows"),
        F.max(when(is_low, col("received_at"))).alias("last_low_at"),
        bool_and(is_low).alias("stays_open"),
    )
    first_lows_df = top_per_group(
        numbered_df.where(is_low), run_keys, order_cols, ALERT_STREAK_LENGTH, "_rank"
    )
    run_starts_df = first_lows_df.groupBy(*run_keys).agg(
        sort_array(collect_list(struct(*order_cols))).alias("opening")
    )
    return runs_df.where("lows > 0 OR run = 0").join(run_starts_df, run_keys, "left")


def _continue_streaks(open_streaks_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return the new state of the streaks that these runs start, extend or close. Run 0 continues the open streak."""
    prior_length = "coalesce(streak_length, 0)"
    joined_df = runs_df.join(
        open_streaks_df.withColumn("run", lit(0)), ["product_id", "run"], "left"
    )
    return joined_df.where(
        f"is_open OR stays_open OR lows >= {ALERT_STREAK_LENGTH}"
    ).selectExpr(
        "product_id",
        "coalesce(first_review_id, get(opening, 0).review_id) AS first_review_id",
        "coalesce(started_at, get(opening, 0).received_at) AS started_at",
        f"coalesce(alerted_at, get(opening, int({ALERT_STREAK_LENGTH - 1} - {prior_length})).received_at) AS alerted_at",
        "coalesce(last_low_at, last_at) AS last_at",
        f"{prior_length} + lows AS streak_length",
        "stays_open AS is_open",
    )
