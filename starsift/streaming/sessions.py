"""Sessionize reviewer activity using an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.joins import lookup, semi_join
from starsift.sources.scratch import Staging
from starsift.streaming.batches import (
    TimePartitionedLog,
    foreach_batch_writer,
    explode_periods,
    latest_versions,
)

SESSION_GAP = timedelta(minutes=30)

# Timestamps are stored as epoch microseconds so that Parquet data skipping can exclude files from old batches.
_ACTIVITY_SCHEMA = "user_id string, slot bigint, asin string, first_at bigint, last_at bigint, records bigint"
_SESSIONS_SCHEMA = "user_id string, session_start bigint, session_end bigint, records bigint, products bigint"
_SESSION_KEY = ["user_id", "session_start"]


class ReviewerSessions:
    """Maintains sessions from an out-of-order stream of raw records; a late record can merge two sessions.

    Time is bucketed into slots the length of the gap, so a reviewer's records in one slot always share a session.
    Pre-aggregating per slot limits skew: the time range bounds the rows that one reviewer sends to a task.
    Each micro-batch rebuilds only the sessions near its records and reads only the state partitions they overlap.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, gap: timedelta = SESSION_GAP
    ):
        self._spark = spark
        self._folder = state_dir
        self._gap = gap // timedelta(microseconds=1)
        self._activity = TimePartitionedLog(
            spark, f"{state_dir}/activity", _ACTIVITY_SCHEMA, "first_at", "first_at"
        )
        self._sessions = TimePartitionedLog(
            spark,
            f"{state_dir}/sessions",
            _SESSIONS_SCHEMA,
            "session_start",
            "session_end",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. The caller sets the trigger and starts it."""
        valid_df = stream_df.where("reviewer_id != ''")
        events_df = valid_df.selectExpr(
            "reviewer_id AS user_id", "asin", "unix_micros(received_at) AS at"
        )
        return foreach_batch_writer(events_df, self._add_batch, self._folder)

    def sessions(self) -> DataFrame:
        """Return all sessions so far with their record and distinct product counts."""
        timestamp_cols = {
            name: timestamp_micros(name) for name in ("session_start", "session_end")
        }
        return _current(self._sessions.read()).withColumns(timestamp_cols)

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        slots_df = batch_df.groupBy(
            "user_id", self._slot("at").alias("slot"), "asin"
        ).agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count("*").alias("records"),
        )
        with Staging(self._spark, "sessions") as staging:
            new_activity_df = staging.stage(slots_df)
            outdated_df = staging.stage(
                self._outdated_sessions(new_activity_df, batch_id)
            )
            rebuilt_df = self._sessionize(
                new_activity_df.unionByName(self._activity_of(outdated_df, batch_id))
            )
            # An outdated session that is not rebuilt with the same start gets a tombstone: a row with null counts.
            versions_df = rebuilt_df.join(
                outdated_df.withColumnRenamed("session_end", "former_end"),
                _SESSION_KEY,
                "full",
            )
            self._sessions.write(
                versions_df.withColumn(
                    "session_end", coalesce("session_end", "former_end")
                ),
                batch_id,
            )
            self._activity.write(new_activity_df, batch_id)

    def _slot(self, time_col: str) -> Column:
        return col(time_col) - pmod(time_col, lit(self._gap))

    def _outdated_sessions(
        self, new_activity_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Find the sessions to rebuild. Sessions only grow, so the time range filter never hides a later version."""
        ranges_df = new_activity_df.withColumns(
            {"since": col("first_at") - self._gap, "until": col("last_at") + self._gap}
        )
        candidates_df = self._sessions.during(
            ranges_df.select("since", "until"), batch_id
        )
        ranges_df = ranges_df.withColumn(
            "period", explode_periods("since", "until")
        ).groupBy("user_id", "period")
        ranges_df = ranges_df.agg(
            F.min("since").alias("since"), F.max("until").alias("until")
        )
        versions_df = lookup(candidates_df, ranges_df, ["user_id", "period"], "inner")
        overlapping_df = versions_df.where(
            "session_end >= since AND session_start <= until"
        )
        return _current(overlapping_df).select(*_SESSION_KEY, "session_end")

    def _activity_of(self, outdated_df: DataFrame, batch_id: int) -> DataFrame:
        candidates_df = self._activity.during(
            outdated_df.select("session_start", "session_end"), batch_id
        )
        slots = sequence(
            self._slot("session_start"), self._slot("session_end"), lit(self._gap)
        )
        return semi_join(
            candidates_df, outdated_df.select("user_id", explode(slots).alias("slot"))
        ).drop("period", "batch")

    def _sessionize(self, activity_df: DataFrame) -> DataFrame:
        slots_df = activity_df.groupBy("user_id", "slot").agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
        user_window = Window.partitionBy("user_id").orderBy("slot")
        idle_time = col("first_at") - lag("last_at").over(user_window)
        starts_df = slots_df.withColumn(
            "opening", when(idle_time <= self._gap, None).otherwise(col("first_at"))
        )
        starts_df = starts_df.select(
            "user_id", "slot", F.max("opening").over(user_window).alias("session_start")
        )
        return (
            lookup(activity_df, starts_df, ["user_id", "slot"])
            .groupBy(*_SESSION_KEY)
            .agg(
                F.max("last_at").alias("session_end"),
                F.sum("records").alias("records"),
                countDistinct("asin").alias("products"),
            )
        )


def _current(log_df: DataFrame) -> DataFrame:
    return (
        latest_versions(log_df, _SESSION_KEY)
        .where("records IS NOT NULL")
        .drop("period")
    )
