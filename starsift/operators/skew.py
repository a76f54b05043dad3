"""Detect skewed keys that have too many rows for a single task, so they can be processed separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

# Below this many sampled rows, the estimate is unreliable and the key is too small to matter.
_MIN_SAMPLED = 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions for this session."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def find_skewed_keys(df: DataFrame, key: str, fraction: float = 0.002) -> list:
    """Return the values of ``key`` with at least half as many rows as an average shuffle partition.

    The result is bounded at twice the partition count. It is estimated by sampling a ``fraction`` of the rows,
    so use it only to choose between plans that produce the same result.
    """
    max_keys = 2 * get_shuffle_partitions(df.sparkSession)
    counts_df = df.select(key).sample(fraction, seed=0).rollup(key).count()
    # The rollup's grand total sorts first.
    top_counts = counts_df.orderBy(desc("count"), key).take(max_keys + 1)
    return [
        value
        for value, count in top_counts[1:]
        if count >= max(_MIN_SAMPLED, top_counts[0]["count"] / max_keys)
    ]
