"""Queries that train each model on a snapshot folder and apply it to held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.models.forecast import forecast_volume
from starsift.models.helpfulness import (
    MIN_HELPFUL_VOTES,
    FEATURE_COLUMNS,
    HelpfulnessModel,
)
from starsift.models.holdout import split_holdout
from starsift.models.rating_prediction import predict_ratings
from starsift.models.text_sentiment import SentimentModel
from starsift.models.word_polarity import learn_lexicon
from starsift.snapshot import TODAY, Snapshot
from starsift.sources.scratch import checkpoint

FORECAST_START = date(2024, 11, 1)


def learned_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a sentiment model with star ratings as labels, save it, and score the non-neutral held-out reviews."""
    snapshot = Snapshot(spark, folder)
    is_positive = (col("star_rating") >= 4).alias("is_positive")
    train_df, holdout_df = split_holdout(snapshot.curated().where("star_rating != 3"))
    model = SentimentModel(snapshot.new_table("sentiment-model"))
    model.fit(train_df, is_positive)
    return model.score(holdout_df.select("review_id", is_positive, "review_text"))


def helpfulness_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted helpfulness probability and the actual label for each held-out review."""
    is_helpful = (col("helpful_votes") >= MIN_HELPFUL_VOTES).alias("is_helpful")
    reviews = (
        Snapshot(spark, folder)
        .curated()
        .select("review_id", "helpful_votes", *FEATURE_COLUMNS)
    )
    train_df, holdout_df = split_holdout(checkpoint(reviews))
    scored = HelpfulnessModel.fit(train_df, is_helpful, TODAY).score(holdout_df)
    return scored.select("review_id", is_helpful, "helpful_probability")


def learned_sentiment_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a lexicon from star ratings, save it, and return each word's learned and reference polarity."""
    snapshot = Snapshot(spark, folder)
    learned = learn_lexicon(snapshot.curated())
    snapshot.new_table("lexicon").overwrite(learned.drop("reviews"))
    reference = snapshot.table("sentiment_lexicon").selectExpr(
        "word", "polarity AS given_polarity"
    )
    return learned.selectExpr("word", "reviews", "polarity AS learned_polarity").join(
        reference, "word", "left"
    )


def rating_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted and actual star rating for each held-out review."""
    reviews = (
        Snapshot(spark, folder)
        .curated()
        .select("review_id", "user_id", "product_id", "star_rating")
    )
    return predict_ratings(*split_holdout(checkpoint(reviews)))


def review_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return four weeks of forecast and actual daily review counts per category."""
    return forecast_volume(Snapshot(spark, folder).curated(), FORECAST_START)
