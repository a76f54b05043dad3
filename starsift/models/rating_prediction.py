"""Predict the star rating that a user would give a product."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import zeroifnull

from starsift.analytics.ratings import fit_rating_biases
from starsift.functions.numbers import clamp
from starsift.operators.joins import lookup

_RATING_MIDPOINT = 3.0


def predict_ratings(
    train_df: DataFrame, pairs: DataFrame, reg_param: float = 3.0
) -> DataFrame:
    """Add ``predicted_rating`` to ``pairs``: the training mean plus the product and user biases.

    Most users rate too few products to fit latent factors, so this is a bias-only model. Unseen users and
    products have zero bias. Fitting stops when the biases converge to within 0.01 stars.
    """
    biases = fit_rating_biases(train_df, reg_param, tolerance=0.01)
    with_biases = lookup(
        lookup(pairs, biases.products, ["product_id"]), biases.users, ["user_id"]
    )
    rating = (
        zeroifnull("product_offset")
        + zeroifnull("user_offset")
        + (biases.mean or _RATING_MIDPOINT)
    )
    return with_biases.select(
        *pairs.columns, clamp(rating, 1.0, 5.0).alias("predicted_rating")
    )
