"""Monitor the feed's rejection rate over sliding windows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators import rules
from starsift.operators.curation import screen
from starsift.streaming.batches import BatchLog, foreach_batch_writer, latest_versions

WINDOW, SLIDE = "24 hours", "6 hours"

# An alert requires at least ALERT_MIN_REJECTIONS rejections and a rejection rate above 1 / ALERT_ONE_IN.
ALERT_MIN_REJECTIONS = 3
ALERT_ONE_IN = 20

_COUNTERS = {
    "missing_fields": rules.MISSING_FIELDS,
    "bad_values": rules.BAD_VALUES,
    "future_dates": rules.FUTURE_DATE,
    "null_ratings": rules.NULL_CRITICAL,
}


class QualityMonitor:
    """Counts raw records by their first failed validation rule, per ``received_at`` window.

    The counts are held in Spark's state store. State grows by only four small rows per day, so no watermark is
    needed and arbitrarily late records still update their windows. Each batch writes only the windows it changed.
    Read the input stream with a :func:`small_state_session`.
    """

    def __init__(self, spark: SparkSession, folder: str, today: date | None = None):
        """Reviews dated after ``today`` (default: each batch's UTC date) count as future-dated."""
        self._folder, self._today = folder, today
        counts_ddl = ", ".join(f"{name} bigint" for name in ("records", *_COUNTERS))
        self._windows = BatchLog(
            spark, f"{folder}/windows", f"window_start timestamp, {counts_ddl}"
        )

    def writer(self, records_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""
        failure_counts = [
            count_if(col("rejection_reason") == rule).alias(name)
            for name, rule in _COUNTERS.items()
        ]
        counts_df = (
            screen(records_df, self._today)
            .groupBy(window("received_at", WINDOW, SLIDE))
            .agg(count("*").alias("records"), *failure_counts)
            .withColumn("window_start", col("window.start"))
        )
        return foreach_batch_writer(
            counts_df, self._windows.write, self._folder
        ).outputMode("update")

    def windows(self) -> DataFrame:
        """Return every non-empty window with its ``rejection_rate`` and ``alert`` flag."""
        rejection_count = sum(map(col, _COUNTERS))
        record_count = col("records")
        should_alert = (rejection_count >= ALERT_MIN_REJECTIONS) & (
            rejection_count * ALERT_ONE_IN > record_count
        )
        latest_df = latest_versions(self._windows.read(), ["window_start"])
        return latest_df.withColumns(
            {"rejection_rate": rejection_count / record_count, "alert": should_alert}
        )


def small_state_session(spark: SparkSession, stores: int = 8) -> SparkSession:
    """Create a session with at most ``stores`` state store partitions, leaving the given session unchanged.

    A query's first run fixes its state stores at one per shuffle partition, and every batch commits all of
    them. A session tuned for large jobs would create thousands of stores for a few thousand rows.
    """
    conf_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    session.conf.set(conf_key, min(stores, int(spark.conf.get(conf_key))))
    return session
