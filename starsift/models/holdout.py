"""A deterministic train/holdout split that remains stable as the tables grow."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import substring

# Review ids are hashes, so three of the sixteen leading hex digits give an unbiased sample of about 19%.
HELD_OUT_DIGITS = ("0", "1", "2")


def split_holdout(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into training and holdout sets."""
    is_held_out = substring("review_id", 1, 1).isin(*HELD_OUT_DIGITS)
    return reviews.where(~is_held_out), reviews.where(is_held_out)
