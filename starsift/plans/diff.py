"""Compute row-level differences between two versions of the silver table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, struct, when

# Columns that can differ between versions of a review; the rest are determined by the id or derived.
COMPARED_COLUMNS = (
    "category",
    "helpful_votes",
    "product_title",
    "review_date",
    "review_title",
    "star_rating",
    "verified_purchase",
)


def diff_reviews(
    old_df: DataFrame, new_df: DataFrame, compare_cols: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Return the reviews that were ``added``, ``removed`` or ``changed``, with the names of the changed columns.

    The ``old`` and ``new`` structs hold each version's compared columns, or null if the review is not in that version.
    """
    values = struct(*compare_cols)
    joined_df = old_df.select("review_id", values.alias("old")).join(
        new_df.select("review_id", values.alias("new")), "review_id", "full"
    )
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    changed_cols = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in compare_cols
    ]
    return joined_df.where("NOT old <=> new").select(
        "review_id",
        change_kind.alias("change_kind"),
        when(change_kind == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
        "old",
        "new",
    )
