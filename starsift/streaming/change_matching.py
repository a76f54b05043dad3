"""Match update and delete events to the review deliveries they refer to."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnull, timestamp_micros, when
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.conform import canonicalize
from starsift.operators.joins import filter_by_batch_keys, union_all
from starsift.operators.ordering import max_before, with_running_aggregates
from starsift.sources.scratch import Staging
from starsift.streaming.batches import (
    BatchLog,
    TimePartitionedLog,
    foreach_batch_writer,
    latest_versions,
)

LOOKBACK = timedelta(hours=720)

# Store timestamps as epoch microseconds so that Parquet predicate pushdown can skip files from old batches.
_EVENTS_SCHEMA = "review_id string, at bigint, change_id bigint, change_type string"
_MATCHES_SCHEMA = (
    "change_id bigint, change_type string, review_id string, matched_received_at timestamp,"
    " delay_seconds bigint"
)


class ChangeMatcher:
    """As-of joins each change to the latest preceding delivery of its review within ``lookback``, if any.

    Either stream may be arbitrarily late: each batch rematches the changes its events can affect and reads
    only the surrounding state partitions. Deliveries and changes are unioned into one timeline per review, where each
    change takes the last preceding delivery. This avoids join fan-out for reviews with many duplicates and changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lookback: timedelta = LOOKBACK
    ):
        self._spark = spark
        self._folder = folder
        self._look_back = lookback // timedelta(microseconds=1)
        self._events = TimePartitionedLog(
            spark, f"{folder}/events", _EVENTS_SCHEMA, "at", "at"
        )
        self._matches = BatchLog(spark, f"{folder}/matches", _MATCHES_SCHEMA)

    def writer(
        self, deliveries_df: DataFrame, changes_df: DataFrame
    ) -> DataStreamWriter:
        """Build a single stream writer over both streams. The caller sets the trigger and starts it."""
        delivery_events_df = canonicalize(deliveries_df).selectExpr(
            "review_id", "unix_micros(received_at) AS at"
        )
        change_events_df = canonicalize(changes_df).selectExpr(
            "review_id", "unix_micros(changed_at) AS at", "change_id", "change_type"
        )
        return foreach_batch_writer(
            union_all([delivery_events_df, change_events_df]),
            self._add_batch,
            self._folder,
        )

    def matches(self) -> DataFrame:
        """Return all changes so far. The match and delay are null if no delivery falls in the lookback window."""
        return latest_versions(self._matches.read(), ["change_id"])

    def _add_batch(self, events_df: DataFrame, batch_id: int) -> None:
        event_time = col("at")
        with Staging(self._spark, "change-matching") as staging:
            batch_df = staging.stage(events_df)
            self._events.write(batch_df, batch_id)
            following_df = self._events.during(
                batch_df.select(event_time, event_time + self._look_back), batch_id + 1
            )
            changes_df = staging.stage(
                filter_by_batch_keys(
                    following_df.where("change_id IS NOT NULL"), batch_df, "review_id"
                )
            )
            preceding_df = self._events.during(
                changes_df.select(event_time - self._look_back, event_time),
                batch_id + 1,
            )
            deliveries_df = filter_by_batch_keys(
                preceding_df.where("change_id IS NULL"), changes_df, "review_id"
            )
            timeline_df = (
                changes_df.unionByName(deliveries_df).drop("period", "batch").distinct()
            )
            self._matches.write(self._match(timeline_df), batch_id)

    def _match(self, timeline_df: DataFrame) -> DataFrame:
        event_time = col("at")
        # Deliveries have a null change_id and nulls sort first, so they precede changes with the same timestamp.
        last_delivery = max_before(when(isnull("change_id"), event_time))
        timeline_df = with_running_aggregates(
            timeline_df, ["review_id"], ["at", "change_id"], delivered_at=last_delivery
        )

        delay_micros = event_time - col("delivered_at")
        is_within_lookback = delay_micros <= self._look_back
        return timeline_df.where("change_id IS NOT NULL").withColumns(
            {
                "matched_received_at": when(
                    is_within_lookback, timestamp_micros("delivered_at")
                ),
                "delay_seconds": when(
                    is_within_lookback, floor(delay_micros / 1_000_000)
                ),
            }
        )
