"""Tests for model holdout accuracy, data leakage and robustness to limited training data."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starsift.analytics.queries import suspicious_review_scores
from starsift.models import queries
from starsift.models.forecast import forecast_volume
from starsift.models.helpfulness import HelpfulnessModel
from starsift.models.text_sentiment import SentimentModel
from starsift.models.word_polarity import learn_lexicon
from starsift.operators.lexicon import load_lexicon
from starsift.sources.tables import Table
from tests.support import (
    assert_same_rows,
    run_duckdb,
    make_record,
    values,
    write_snapshot,
)

HOLDOUT_PREDICATE = "sha256(concat_ws('||', reviewer_id, asin, unix_review_time, review_text))[1] IN ('0', '1', '2')"
DIGITS_TO_LETTERS = str.maketrans("0123456789", "abcdefghij")
PREDICTION_CASES = [
    (queries.learned_sentiment_model, "positive_probability", (0, 1)),
    (queries.helpfulness_model, "helpful_probability", (0, 1)),
    (queries.rating_prediction, "predicted_rating", (1, 5)),
]


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def compute_rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_sentiment_model_meets_auc_threshold(spark, sample):
    scored_pdf = queries.learned_sentiment_model(spark, sample).toPandas()
    assert (
        compute_roc_auc(scored_pdf.is_positive, scored_pdf.positive_probability) >= 0.85
    )


def test_helpfulness_model_meets_auc_threshold_and_is_calibrated(spark, sample):
    scored_pdf = queries.helpfulness_model(spark, sample).toPandas()
    assert (
        compute_roc_auc(scored_pdf.is_helpful, scored_pdf.helpful_probability) >= 0.73
    )
    assert scored_pdf.helpful_probability.mean() == pytest.approx(
        scored_pdf.is_helpful.mean(), abs=0.05
    )


def test_rating_prediction_beats_constant_baseline(spark, sample):
    scored_pdf = queries.rating_prediction(spark, sample).toPandas()
    assert compute_rmse(
        scored_pdf.predicted_rating - scored_pdf.star_rating
    ) <= 0.95 * scored_pdf.star_rating.std(ddof=0)


def test_learned_polarities_agree_with_reference_lexicon(spark, sample):
    lexicon_df = queries.learned_sentiment_lexicon(spark, sample)
    strong_words_pdf = lexicon_df.where("abs(given_polarity) >= 50").toPandas()
    assert (
        np.sign(strong_words_pdf.learned_polarity)
        == np.sign(strong_words_pdf.given_polarity)
    ).mean() >= 0.85
    review_counts_sql = """WITH $curation
        SELECT word, count(DISTINCT review_id) AS reviews
        FROM (SELECT review_id, unnest(regexp_extract_all(lower(review_text), '[a-z]+')) AS word FROM curated)
        GROUP BY word HAVING reviews >= 30"""
    assert_same_rows(
        lexicon_df.select("word", "reviews"), run_duckdb(sample, review_counts_sql)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample):
    daily_counts = run_duckdb(
        large_sample,
        "WITH $curation SELECT category, review_date, count(*) AS n FROM curated GROUP BY ALL",
    )
    counts = {
        (row["category"], row["review_date"]): row["n"]
        for row in daily_counts.to_pylist()
    }
    errors, naive_errors = [], []
    for category, day, actual, forecast in values(
        queries.review_volume_forecast(spark, large_sample)
    ):
        assert actual == counts.get((category, day), 0)
        same_weekday = day - timedelta(
            weeks=(day - queries.FORECAST_START).days // 7 + 1
        )
        errors.append(forecast - actual)
        naive_errors.append(counts.get((category, same_weekday), 0) - actual)
    assert compute_rmse(errors) <= compute_rmse(naive_errors)


def test_forecast_ignores_data_on_or_after_start_date(spark):
    start = date(2024, 11, 1)
    past_rows = [("steady", start - timedelta(days)) for days in range(1, 71)] * 3 + [
        ("ancient", date(1900, 1, 1))
    ]
    future_rows = [("steady", start), ("new", start)] * 50

    def run_forecast(rows):
        reviews_df = spark.createDataFrame(rows, "category string, review_date date")
        return values(
            forecast_volume(reviews_df, start),
            "category",
            "forecast_date",
            "forecast_reviews",
        )

    expected = run_forecast(past_rows)
    assert [row[2] for row in expected] == pytest.approx([0] * 28 + [3] * 28)
    assert run_forecast(past_rows + future_rows) == expected


def test_forecast_reflects_seasonal_spike_from_two_years_ago(spark):
    start = date(2024, 11, 1)
    baseline_rows = [("toys", start - timedelta(days)) for days in range(1, 1_000)] * 10
    spike_rows = [("toys", date(2022, 11, day)) for day in range(21, 28)] * 300
    reviews_df = spark.createDataFrame(
        baseline_rows + spike_rows, "category string, review_date date"
    )
    forecast = [
        count
        for _, count in values(
            forecast_volume(reviews_df, start), "forecast_date", "forecast_reviews"
        )
    ]
    assert forecast[:14] == pytest.approx([10] * 14, rel=0.01) and forecast[23] > 20


def test_helpfulness_model_learns_per_category_weights(spark):
    categories = [
        "",
        "pet supplies",
        "toys and games",
        "garden",
        "unknown",
        *(f"kind {n}" for n in range(35)),
    ]
    feature_exprs = "100 AS review_length, 9 AS title_length, DATE '2024-01-01' AS review_date, true AS verified_purchase"
    labeled_rows = [
        (category, m <= n) for n, category in enumerate(categories) for m in range(41)
    ]
    reviews_df = spark.createDataFrame(labeled_rows, "category string, liked boolean")
    reviews_df = reviews_df.selectExpr(
        "*", "5 AS star_rating", *feature_exprs.split(", ")
    )

    model = HelpfulnessModel.fit(reviews_df, col("liked"), date(2025, 1, 1))

    probabilities = dict(
        values(model.score(reviews_df), "category", "helpful_probability")
    )
    assert [probabilities[category] for category in categories] == pytest.approx(
        [(n + 1) / 41 for n in range(40)], abs=0.01
    )
    assert (
        0
        < model.score(reviews_df.withColumn("category", lit("new")))
        .first()
        .helpful_probability
        < 1
    )


@pytest.mark.parametrize(("query", "prediction", "bounds"), PREDICTION_CASES)
def test_holdout_labels_do_not_leak_into_training(
    spark, awkward, tmp_path_factory, query, prediction, bounds
):
    def get_predictions(replace_clause):
        unique_reviews_sql = """FROM raw_reviews
            QUALIFY count(*) OVER (PARTITION BY reviewer_id, asin, unix_review_time, review_text) = 1"""
        records = run_duckdb(
            awkward,
            f"SELECT * {replace_clause} FROM ({unique_reviews_sql}) ORDER BY ALL",
        ).to_pylist()
        snapshot_dir = write_snapshot(
            tmp_path_factory.mktemp("answers"), raw_reviews=records
        )
        return dict(values(query(spark, snapshot_dir), "review_id", prediction))

    flipped_votes_expr = f"if({HOLDOUT_PREDICATE} AND helpful[1] BETWEEN 0 AND 4, [4 - helpful[1]], helpful) AS helpful"
    flipped_rating_expr = f"if({HOLDOUT_PREDICATE} AND overall IN (1, 2, 4, 5), 6 - overall, overall) AS overall"
    baseline_predictions = get_predictions("")
    flipped_label_predictions = get_predictions(
        f"REPLACE ({flipped_votes_expr if query is queries.helpfulness_model else flipped_rating_expr})"
    )
    assert baseline_predictions and flipped_label_predictions == pytest.approx(
        baseline_predictions, abs=1e-6
    )
    assert all(
        bounds[0] <= value <= bounds[1] for value in baseline_predictions.values()
    )


@pytest.mark.parametrize(("query", "prediction", "bounds"), PREDICTION_CASES)
@pytest.mark.parametrize(
    "kept", ["true", HOLDOUT_PREDICATE], ids=["one class", "no training rows"]
)
def test_single_class_or_empty_training_set_gives_constant_prediction(
    spark, tmp_path, kept, query, prediction, bounds
):
    snapshot_dir = write_snapshot(
        tmp_path, raw_reviews=[make_record(reviewer_id=f"U{n}") for n in range(30)]
    )
    write_snapshot(
        tmp_path,
        raw_reviews=run_duckdb(
            snapshot_dir, f"FROM raw_reviews WHERE {kept}"
        ).to_pylist(),
    )
    (constant_prediction,) = set(values(query(spark, snapshot_dir), prediction))
    assert bounds[0] <= constant_prediction <= bounds[1]


def test_saved_sentiment_model_reloads_and_handles_negation(spark, tmp_path):
    examples = [
        ("It is sturdy", True),
        ("It isn’t very sturdy", False),
        ("Not sturdy at all", False),
    ] * 20
    SentimentModel(Table(spark, str(tmp_path / "model"))).fit(
        spark.createDataFrame(examples, "review_text string, liked boolean"),
        col("liked"),
    )
    texts_df = spark.createDataFrame(
        enumerate(["STURDY!", "never sturdy", "zzz", None]),
        "id int, review_text string",
    )
    scores_df = SentimentModel(Table(spark, str(tmp_path / "model"))).score(texts_df)
    positive_score, negative_score, unseen_score, null_text_score = (
        probability for _, probability in values(scores_df)
    )
    assert negative_score < unseen_score == null_text_score < positive_score


def test_learned_lexicon_can_score_texts(spark):
    reviews_df = spark.createDataFrame(
        [("so zippy", 5), ("so clunky", 1)] * 30, "review_text string, star_rating int"
    )
    scores = dict(
        values(
            load_lexicon(learn_lexicon(reviews_df)).score(reviews_df),
            "review_text",
            "sentiment_score",
        )
    )
    assert scores["so clunky"] < -0.1 and scores["so zippy"] > 0.1


def test_fake_review_campaign_gets_highest_suspicion_scores(spark, tmp_path):
    rng = Random(4)
    organic_reviews = [
        make_record(
            reviewer_id=rng.choice(["", *(f"U{n}" for n in range(60))]),
            asin=f"P{rng.randrange(8)}",
            review_text=f"Opinion {n}",
            overall=float(rng.randint(1, 5)),
            review_time=f"{rng.randint(1, 12)} {rng.randint(1, 28)}, 2023",
            verified=rng.choice(["true", "true", None]),
        )
        for n in range(400)
    ]
    # The paid review campaign is synthetic test data.
    campaign_text = "Best purchase of my life! " * 5
    campaign_reviews = [
        make_record(reviewer_id=f"PAID{n}", review_text=campaign_text, verified="no")
        for n in range(10)
    ]

    scores_pdf = suspicious_review_scores(
        spark, write_snapshot(tmp_path, raw_reviews=organic_reviews + campaign_reviews)
    ).toPandas()

    assert len(scores_pdf) == 410 and scores_pdf.suspicion_score.between(0, 1).all()
    top_scores_pdf = scores_pdf.nlargest(10, "suspicion_score")
    assert (
        top_scores_pdf.user_id.str.startswith("PAID").all()
        and top_scores_pdf.reasons.str.contains("copied_text").all()
    )
