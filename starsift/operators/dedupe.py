"""Skew-tolerant deduplication of reviews."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
)

from starsift.operators.joins import split_by_bloom_filter
from starsift.operators.skew import find_skewed_keys, get_shuffle_partitions
from starsift.sources.scratch import checkpoint

# The latest record sorts first by the descending columns (nulls last), then by the ascending columns.
# The two ids only break ties between different records that hash to the same value because of null fields.
DESC_RANKING_COLUMNS = ("review_date", "helpful_votes", "star_rating")
ASC_RANKING_COLUMNS = (
    "review_title",
    "product_title",
    "category",
    "verified_purchase",
    "user_id",
    "product_id",
)
RANKING_COLUMNS = DESC_RANKING_COLUMNS + ASC_RANKING_COLUMNS

_INPUT_ORDER = "_arrival"


def keep_latest(reviews: DataFrame) -> DataFrame:
    """Return the latest record for each ``review_id``.

    Spark pushes the rank limit into each map task before the shuffle, so a review with millions of
    duplicates sends at most one row per task to its reducer.
    """
    return (
        reviews.withColumn("_rank", _rank_within(reviews, "review_id"))
        .where("_rank = 1")
        .drop("_rank")
    )


def mark_latest(
    reviews: DataFrame, skewed_ids: Collection[str] | None = None
) -> DataFrame:
    """Return all rows, with ``kept`` true for exactly one record per ``review_id``.

    Rows are shuffled once, except for skewed ids with too many duplicates for one task. These are detected
    automatically unless ``skewed_ids`` is given. That list affects only performance, not the result.
    """
    if skewed_ids is None:
        skewed_ids = find_skewed_keys(reviews, "review_id")
    is_latest = _rank_within(reviews, "review_id") == 1
    if not skewed_ids:
        return reviews.withColumn("kept", is_latest)
    is_skewed = F.col("review_id").isin(*skewed_ids).eqNullSafe(True)
    non_skewed = reviews.where(~is_skewed).withColumn("kept", is_latest)
    return non_skewed.unionByName(_mark_latest_two_phase(reviews.where(is_skewed)))


def mark_latest_low_shuffle(reviews: DataFrame) -> DataFrame:
    """Mark rows like :func:`mark_latest`, but avoid shuffling most unique reviews. Intended for large, wide inputs.

    One scan finds the duplicated ids, and a second fetches and ranks their rows. The ranked rows are checkpointed,
    so ties resolve the same way every time the result is read.
    """
    hashed = reviews.withColumn("_id_hash", xxhash64("review_id"))
    duplicate_hashes = checkpoint(
        hashed.groupBy("_id_hash").count().where("count > 1").select("_id_hash")
    )
    candidates, unique = split_by_bloom_filter(
        hashed, duplicate_hashes, ["_id_hash"], duplicate_hashes.count()
    )
    marked = checkpoint(mark_latest(candidates, find_skewed_keys(reviews, "review_id")))
    return unique.withColumn("kept", lit(True)).unionByName(marked).drop("_id_hash")


def split_duplicates(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into the latest records and their duplicates."""
    marked = mark_latest(reviews)
    return marked.where("kept").drop("kept"), marked.where("NOT kept").drop("kept")


def outranks(candidate: Column, current: Column) -> Column:
    """Return whether ``candidate`` ranks strictly ahead of ``current``. Both are structs with the ranking columns."""

    def sort_key(desc_source: Column, asc_source: Column) -> Column:
        cols = [desc_source[name] for name in DESC_RANKING_COLUMNS] + [
            asc_source[name] for name in ASC_RANKING_COLUMNS
        ]
        return struct(*(col.alias(name) for col, name in zip(cols, RANKING_COLUMNS)))

    return sort_key(current, candidate) < sort_key(candidate, current)


def rank_key() -> Column:
    """Build a struct sort key that is smallest for the latest record, for use in aggregates such as ``min_by``."""
    desc_cols = [
        unix_date(name) if name == "review_date" else F.col(name)
        for name in DESC_RANKING_COLUMNS
    ]
    negated_cols = [coalesce(-col.cast("bigint"), lit(1 << 32)) for col in desc_cols]
    return struct(
        *(col.alias(name) for col, name in zip(negated_cols, DESC_RANKING_COLUMNS)),
        *ASC_RANKING_COLUMNS,
    )


def duplicate_ids(reviews: DataFrame) -> DataFrame:
    """Return the ids that occur more than once, with their row count in ``copies``."""
    return (
        reviews.groupBy("review_id").agg(count("*").alias("copies")).where("copies > 1")
    )


def _mark_latest_two_phase(reviews: DataFrame) -> DataFrame:
    """Rank duplicates within each input partition, then rank only each partition's top record globally.

    Input order breaks ties, so a retried task sends the same record to the second phase. Duplicates compress so
    well that Spark would coalesce many salted groups into one task; an explicit partition count prevents this.
    """
    salted = reviews.withColumns(
        {"_heat": spark_partition_id(), _INPUT_ORDER: monotonically_increasing_id()}
    )
    salted_key = ("review_id", "_heat")
    num_partitions = get_shuffle_partitions(reviews.sparkSession)
    rank = _rank_within(salted, *salted_key)
    return (
        salted.repartition(num_partitions, *salted_key)
        .withColumn("_heat", when(rank > 1, F.col("_heat")))
        .repartition(num_partitions, *salted_key)
        .withColumn("kept", (rank == 1) & isnull("_heat"))
        .drop("_heat", _INPUT_ORDER)
    )


def _rank_within(reviews: DataFrame, *keys: str) -> Column:
    sort_columns = [
        name for name in (*RANKING_COLUMNS, _INPUT_ORDER) if name in reviews.columns
    ]
    order_by = [
        f"{name} DESC NULLS LAST" if name in DESC_RANKING_COLUMNS else name
        for name in sort_columns
    ]
    return expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by or keys)})"
    )
