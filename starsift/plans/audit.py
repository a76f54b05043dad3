"""Reconcile stored gold tables against silver, for example after an interrupted refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, struct, when

from starsift.operators.joins import union_all
from starsift.operators.marts import GRAINS, MARTS
from starsift.sources.lakehouse import Lakehouse

_KEY_COLUMNS = (
    "review_id",
    "product_id",
    "product_title",
    "review_date",
    "category",
    "keyword_theme",
)


def audit_gold(lakehouse: Lakehouse) -> DataFrame:
    """Return one row per mart and key where gold differs from the result recomputed from silver. Read-only.

    ``finding`` is ``missing``, ``different`` (see ``differing_columns``) or ``surplus``, which includes
    duplicates of a correct row. Run ids are not compared. If a mart does not exist, all its rows are ``missing``.
    """
    silver_df, findings = lakehouse.silver.read(), []
    for name, build_mart in MARTS.items():
        mart = lakehouse.mart(name)
        expected_df = build_mart(silver_df)
        stored_df = mart.read() if mart.exists() else expected_df.limit(0)
        findings.append(
            _compare(stored_df, expected_df, GRAINS[name]).withColumn(
                "table_name", lit(name)
            )
        )
    return union_all(findings).select(
        "table_name", *_KEY_COLUMNS, "finding", "differing_columns"
    )


def _compare(
    stored_df: DataFrame, expected_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    compare_cols = sorted(set(expected_df.columns) - {*keys, "run_id"})
    sides = {"stored": stored_df, "expected": expected_df}
    combined_df = union_all(
        df.select(*keys, struct(*compare_cols).alias(side))
        for side, df in sides.items()
    )
    combined_df = combined_df.groupBy(*keys).agg(
        *(F.max(side).alias(side) for side in sides), count("stored").alias("copies")
    )

    mismatches = [
        when(~col("stored")[name].eqNullSafe(col("expected")[name]), name)
        for name in compare_cols
    ]
    finding = (
        when(isnull("stored"), "missing")
        .when(col("stored") != col("expected"), "different")
        .when(isnull("expected") | (col("copies") > 1), "surplus")
    )
    diff_cols = when(col("finding") == "different", concat_ws(",", *mismatches)).alias(
        "differing_columns"
    )
    return (
        combined_df.withColumn("finding", finding)
        .where("finding IS NOT NULL")
        .select(*keys, "finding", diff_cols)
    )
