"""Column-level and file-level feed profiling, and sampling for manual audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    datediff,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from starsift.functions.numbers import sum_or_zero
from starsift.functions.text import fingerprint, is_blank
from starsift.functions.times import utc_date
from starsift.operators.joins import lookup
from starsift.operators.ordering import top_per_group
from starsift.sources.scratch import checkpoint

LATE_AFTER_DAYS = 7

_PREFIX_LENGTH = 32


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and exact distinct counts, min/max length and the most frequent value per string column.

    Long values are grouped by prefix and fingerprint to avoid shuffling the full text. A second scan
    fetches the full text of only the candidates for the most frequent value.
    """
    value, frequency = col("value"), col("rows")
    values = df.unpivot([], list(columns), "column_name", "value").withColumns(
        {
            "opening": substring(value, 1, _PREFIX_LENGTH),
            "rest": when(length(value) > _PREFIX_LENGTH, fingerprint(value)),
        }
    )
    keys = ["column_name", "opening", "rest"]
    counts = values.groupBy(
        *keys, length(value).alias("length"), is_blank(value).alias("blank")
    )
    counts = checkpoint(counts.agg(count("*").alias("rows")))

    most_frequent = F.min(
        when(
            isnotnull("opening"), struct((-frequency).alias("negated_rows"), "opening")
        )
    )
    profile = counts.groupBy("column_name").agg(
        F.sum(when(isnull("opening"), frequency)).alias("null_count"),
        F.sum(when(col("blank"), frequency)).alias("blank_count"),
        count("opening").alias("distinct_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        most_frequent["opening"].alias("opening"),
        (-most_frequent["negated_rows"]).alias("top_count"),
    )
    top_prefixes = profile.selectExpr("column_name", "opening", "top_count AS rows")
    tied_keys = lookup(
        counts, top_prefixes, top_prefixes.columns, "left_semi", len(columns)
    ).select(*keys)
    # Deduplicate before the shuffle; otherwise all rows of a skewed value would be sorted in one task.
    candidates = lookup(
        values, top_prefixes, keys[:2], "left_semi", len(columns)
    ).distinct()
    candidates = lookup(candidates, tied_keys, keys, "inner")
    top_values = candidates.groupBy("column_name").agg(F.min(value).alias("top_value"))

    names = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    count_cols = ["null_count", "blank_count", "distinct_count", "top_count"]
    profile = (
        names.join(profile, "column_name", "left")
        .join(top_values, "column_name", "left")
        .fillna(0, count_cols)
    )
    return profile.select(
        "column_name",
        *count_cols[:3],
        "min_length",
        "max_length",
        "top_value",
        "top_count"
    )


def file_scorecard(
    screened: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count invalid, re-sent and late records per ``source_file``, and the distinct review dates of late records.

    A record is re-sent if any file delivered the same review strictly earlier.
    """
    valid_date = when(isnull("rejection_reason"), col("review_date")).alias(
        "valid_date"
    )
    deliveries = screened.groupBy(
        "review_id", "source_file", "received_at", valid_date
    ).count()
    duplicates = (
        deliveries.groupBy("review_id")
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.sum("count").alias("copies"),
        )
        .where("copies > 1")
    )
    record_count = col("count")
    delay_days = datediff(utc_date("received_at"), "valid_date")
    is_late = delay_days > late_after_days
    is_resent = col("received_at") > col("first_received_at")
    return (
        lookup(deliveries, duplicates, ["review_id"])
        .groupBy("source_file")
        .agg(
            F.sum(record_count).alias("records"),
            sum_or_zero(when(isnull("valid_date"), record_count)).alias(
                "invalid_records"
            ),
            sum_or_zero(when(is_resent, record_count)).alias("resent_records"),
            sum_or_zero(when(is_late, record_count)).alias("late_records"),
            countDistinct(when(is_late, col("valid_date"))).alias("late_dates"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def audit_sample(
    deduplicated: DataFrame, per_stratum: int = 25, seed: str = "audit-1"
) -> DataFrame:
    """Sample screened, deduplicated reviews, stratified by category and outcome, and add sampling weights.

    The sample depends only on ``seed`` and the review ids, so it is reproducible on any cluster.
    """
    strata = ["category", "outcome"]
    outcome = coalesce("rejection_reason", lit("curated")).alias("outcome")
    reviews = deduplicated.select("review_id", "category", outcome)
    sizes = reviews.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    sample = top_per_group(
        reviews,
        strata,
        [sha2(concat(lit(seed), "review_id"), 256)],
        per_stratum,
        "draw",
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return sample.join(sizes, strata).select(
        "review_id", *strata, "stratum_rows", weight.alias("sample_weight")
    )
