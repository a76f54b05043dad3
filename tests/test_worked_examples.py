"""Edge-case tests for analytics and data quality queries, using small feeds with hand-computed results."""

from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

from starsift.catalog import get_all_queries
from tests.support import LEXICON_ROWS, make_record, utc, values, write_snapshot

QUERIES = get_all_queries()
REVIEWER_IDS = (f"A{n}" for n in count())


def review(review_date=date(2023, 3, 9), stars=5, **overrides):
    """Build a valid raw record with a unique reviewer ID."""
    return (
        make_record(
            reviewer_id=next(REVIEWER_IDS),
            review_time=f"{review_date:%m %d, %Y}",
            overall=float(stars),
        )
        | overrides
    )


def reviews(review_date, *ratings, **overrides):
    return [review(review_date, stars, **overrides) for stars in ratings]


def make_product_snapshots(*rows):
    """Build January 2023 listing snapshots for P1 from ``(day, overrides)`` pairs, with IDs in input order."""
    return [
        {"listing_id": n, "asin": "P1", "crawled_at": utc(2023, 1, day, 23)} | overrides
        for n, (day, overrides) in enumerate(rows)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, records=(), **tables):
        snapshot_dir = write_snapshot(
            tmp_path, raw_reviews=records, sentiment_lexicon=LEXICON_ROWS, **tables
        )
        return QUERIES[name](spark, snapshot_dir)

    return run_query


def test_title_history_versions_reverted_titles_and_breaks_ties_by_listing_id(run):
    titles = [
        (1, "Kettle"),
        (2, " Kettle "),
        (3, "Pot"),
        (3, "kettle"),
        (4, " "),
        (5, "Kettle"),
    ]
    history_df = run(
        "product_title_history",
        product_listings=make_product_snapshots(
            *((day, {"title": t}) for day, t in titles)
        ),
    )
    versions = values(
        history_df,
        "version_no",
        "product_title",
        F.day("valid_from"),
        F.day("valid_to"),
        "is_current",
    )
    assert versions == [
        (1, "Kettle", 1, 3, False),
        (2, "kettle", 3, 5, False),
        (3, "Kettle", 5, None, True),
    ]


def test_title_backfill_uses_listing_as_of_review_date(run):
    records = [
        review(date(2023, 1, day), title=title)
        for day, title in [(1, None), (2, ""), (3, "Own")]
    ]
    listings = make_product_snapshots(
        (2, {"title": "Tied"}), (2, {"title": "Winner"}), (4, {"title": "Later"})
    )
    result_df = run("product_title_backfill", records, product_listings=listings)
    expected = [
        (None, "unknown", "none"),
        (1, "Own", "review"),
        (1, "Winner", "listing"),
    ]
    assert values(result_df, "listing_id", "product_title", "title_source") == expected


def test_brand_scorecard_uses_latest_non_blank_brand(run):
    records = [
        review(),
        review(),
        review(stars=1, review_text="Bad"),
        review(asin="P2"),
    ]
    listings = make_product_snapshots(
        (1, {"brand": "Old"}),
        (2, {"brand": "Tied"}),
        (2, {"brand": " ACME "}),
        (3, {"brand": ""}),
    )
    result_df = run("brand_scorecard", records, product_listings=listings)
    assert values(result_df) == [
        ("acme", 1, 3, 3.6667, 1 / 3),
        ("unknown", 1, 1, 5.0, 0.0),
    ]


def test_family_ratings_aggregate_variants_of_unlisted_parent(run):
    listings = make_product_snapshots(
        (1, {"variant_of": "M"}),
        (1, {"asin": "P2", "variant_of": "M"}),
        (1, {"asin": "Z"}),
    )
    result_df = run(
        "product_family_ratings",
        [review(), review(stars=2, asin="P2")],
        product_listings=listings,
    )
    assert values(result_df) == [
        *((product_id, "M", 3, 2, 3.5) for product_id in ("M", "P1", "P2")),
        ("Z", "Z", 1, 0, None),
    ]


def test_weighted_ranking_favors_many_good_reviews_over_single_five_star(run):
    day = date(2023, 1, 1)
    records = (
        reviews(day, 5, asin="lucky")
        + reviews(day, 5, 5, 4, 4, asin="solid")
        + reviews(day, 1, asin="poor")
    )
    expected = [
        (1, "solid", 4, 4.1429),
        (2, "lucky", 1, 4.0909),
        (3, "poor", 1, 3.7273),
    ]
    assert values(run("weighted_product_ranking", records).drop("category")) == expected


def test_helpful_reviews_break_ties_by_recency_and_treat_three_stars_as_critical(run):
    votes = {"old": (1, 4), "new": (2, 4), "top": (1, 9), "out": (3, 0)}
    records = [
        review(date(2023, 1, day), 4, summary=summary, helpful=[n])
        for summary, (day, n) in votes.items()
    ]
    result_df = run(
        "most_helpful_reviews",
        [*records, review(stars=3, summary="so-so", helpful=None)],
    )
    expected = [
        ("critical", 1, "so-so"),
        ("favourable", 1, "top"),
        ("favourable", 2, "new"),
        ("favourable", 3, "old"),
    ]
    assert values(result_df, "stance", "helpful_rank", "review_title") == expected


def test_unparseable_verified_flag_counts_as_unverified(run):
    records = [
        review(stars=2),
        review(verified="maybe"),
        review(stars=4, verified=None),
        review(asin="P2"),
    ]
    assert values(run("verified_rating_gap", records)) == [
        ("P1", 1, 2, 2.0, 4.5, 2.5),
        ("P2", 1, 0, 5.0, None, None),
    ]


def test_detects_rating_drop_of_exactly_one_star_against_six_month_baseline(run):
    records = []
    for product_id, july_ratings in [("P1", (4, 3, 3)), ("P2", (4, 4, 3))]:
        records += reviews(date(2022, 12, 31), 1, asin=product_id)
        records += reviews(date(2023, 1, 1), 5, 5, 4, 4, 4, 4, asin=product_id)
        records += reviews(
            date(2023, 7, 31), *july_ratings, asin=product_id, review_text="Bad box"
        )
    assert values(run("product_rating_drops", records)) == [
        ("P1", date(2023, 7, 1), 3, 10 / 3, 6, 13 / 3, "packaging")
    ]


def test_detects_burst_at_exactly_five_times_daily_mean(run):
    burst_date, records = date(2023, 3, 1), []
    for product_id, extra_offset in [("P1", 29), ("P2", 28)]:
        records += [
            review(burst_date - timedelta(days), asin=product_id)
            for days in (*range(1, 29), extra_offset)
        ]
        records += reviews(burst_date, 1, 1, 1, 1, asin=product_id) + reviews(
            burst_date, 5, asin=product_id, verified="no"
        )
    assert values(run("review_bursts", records)) == [
        ("P1", burst_date, burst_date, 5, 1.8, 0.2)
    ]


def test_cube_counts_distinct_reviewers_across_years(run):
    cube_df = run(
        "dashboard_cube",
        [make_record(), make_record(asin="P2", overall=2.0, review_time="1 1, 2024")],
    )
    assert cube_df.count() == 12
    by_year_df = cube_df.where("category IS NULL AND sentiment_label IS NULL").drop(
        "category", "sentiment_label"
    )
    assert values(by_year_df) == [
        (None, 2, 1, 2, 3.5, 4),
        (2023, 1, 1, 1, 5.0, 2),
        (2024, 1, 1, 1, 2.0, 2),
    ]


def test_rolling_trend_uses_seven_and_thirty_day_windows(run):
    trend_df = run(
        "rolling_rating_trend",
        reviews(date(2023, 1, 1), 5, 4) + reviews(date(2023, 1, 31), 1),
    )
    metrics_by_day = {row[1].day: row[2:] for row in values(trend_df)}
    assert len(metrics_by_day) == 31
    expected = [
        (0, 2, 2, 4.5, 4.5),
        (0, 0, 2, None, 4.5),
        (0, 0, 2, None, 4.5),
        (1, 1, 1, 1.0, 1.0),
    ]
    assert [metrics_by_day[day] for day in (7, 8, 30, 31)] == expected


def test_weekly_trend_does_not_split_week_at_year_boundary(run):
    days = [date(2022, 12, 31), date(2023, 1, 1), date(2023, 1, 2), date(2023, 1, 16)]
    result_df = run(
        "weekly_negative_theme_trend",
        [review(days[0]), *(review(day, review_text="Bad box") for day in days)],
    )
    assert values(result_df.drop("category", "keyword_theme")) == [
        (date(2022, 12, 26), 2, 3, 2 / 3, 0),
        (date(2023, 1, 2), 1, 1, 1.0, 2),
        (date(2023, 1, 16), 1, 1, 1.0, 0),
    ]


def test_three_star_rating_never_contradicts_sentiment(run):
    records = [
        review(stars=stars, review_text=text)
        for stars in (2, 3)
        for text in ("Good", "Bad", "Bad", "Okay")
    ]
    result_df = run("rating_sentiment_agreement", records).drop("category")
    assert values(result_df) == [(2, 4, 1, 1, 2, 0.5, 1), (3, 4, 1, 1, 2, 0.25, 0)]


def test_aspects_in_same_review_are_scored_independently(run):
    result_df = run(
        "product_aspect_sentiment",
        [review(review_text="Good price! Bad delivery. The price? Great.")],
    )
    assert values(result_df) == [
        ("P1", "delivery", 1, 1, 0, 1, -0.7),
        ("P1", "price", 1, 2, 1, 0, 0.35),
    ]


def test_keyword_candidates_come_only_from_complaints_without_a_theme(run):
    texts = ["Terrible odor odor, hum, rust"] * 3 + [
        "Good rust",
        "Bad mold",
        "Bad mold",
        "Bad mold box",
    ]
    result_df = run(
        "complaint_keyword_candidates", [review(review_text=text) for text in texts]
    )
    assert values(result_df.drop("category")) == [
        (1, "odor", 3, 0, 4.0),
        (2, "rust", 3, 1, 2.0),
    ]


def test_reviewer_profile_breaks_category_ties_alphabetically(run):
    records = [
        make_record(category="Toys"),
        make_record(asin="P2", overall=2.0, verified="no"),
        make_record(reviewer_id=""),
    ]
    day = date(2023, 3, 9)
    assert values(run("reviewer_profiles", records)) == [
        ("U1", 2, 2, day, day, 3.5, 0.5, 4, 2, "kitchen")
    ]


def test_reviewer_rings_link_transitively_and_ignore_short_texts(run):
    posts = [
        ("A", "x" * 100),
        ("B", "X" * 100),
        ("B", "y" * 100),
        ("C", "y" * 100),
        ("C", "z" * 99),
        ("D", "z" * 99),
    ]
    result_df = run(
        "reviewer_rings",
        [
            make_record(reviewer_id=reviewer_id, review_text=text)
            for reviewer_id, text in posts
        ],
    )
    assert values(result_df) == [("A", "A", 3, 1), ("B", "A", 3, 2), ("C", "A", 3, 1)]


def test_rule_passes_at_exactly_max_fail_rate(run):
    range_rule = {
        "field_name": "overall",
        "check_type": "range",
        "min_value": 1.0,
        "max_value": 5.0,
    }
    rules = [
        range_rule | {"max_fail_rate": 0.25},
        range_rule | {"max_fail_rate": 0.24},
        range_rule | {"check_type": "length"},
    ]
    records = [make_record(overall=value) for value in (1.0, 5.0, None, float("nan"))]
    result_df = run(
        "expectation_suite",
        records,
        quality_rules=[rule | {"rule_id": n} for n, rule in enumerate(rules)],
    )
    assert values(result_df) == [
        (0, 4, 1, "passed"),
        (1, 4, 1, "failed"),
        (2, None, None, "invalid_rule"),
    ]


def test_column_profile_distinguishes_long_values_with_common_prefix(run):
    texts = [None, " \t", *("x" * 99 + suffix for suffix in "ccbba")]
    profile_df = run(
        "feed_column_profile",
        [make_record(review_text=text, title=None) for text in texts],
    )
    assert values(profile_df.where("column_name IN ('review_text', 'title')")) == [
        ("review_text", 1, 1, 4, 2, 100, "x" * 99 + "b", 2),
        ("title", 7, 0, 0, None, None, None, 0),
    ]


def test_record_is_late_after_seven_days_and_resent_only_if_received_earlier(run):
    on_time = make_record(received_at=utc(2023, 3, 16, 23))
    late = make_record(source_file="b.json", received_at=utc(2023, 3, 17))
    result_df = run(
        "source_file_scorecard",
        [on_time, on_time, late, late | {"source_file": "c.json", "overall": 0.0}],
    )
    assert [row[1:] for row in values(result_df)] == [
        (2, 0, 0, 0, 0, 7),
        (1, 0, 1, 1, 1, 8),
        (1, 1, 1, 0, 0, None),
    ]


def test_sample_weights_sum_to_stratum_size(run):
    sample_df = run("quality_audit_sample", reviews(date(2023, 1, 1), *[5] * 30, 0) * 2)
    strata = values(
        sample_df.groupBy("outcome", "stratum_rows", "sample_weight").count()
    )
    assert strata == [
        ("accepted_values_violation", 1, 1.0, 1),
        ("curated", 30, 1.2, 25),
    ]


def test_repost_detection_ignores_whitespace_and_case(run):
    repost = make_record(
        review_text="VERY  good price.", review_time="3 12, 2023", overall=3.0
    )
    result_df = run(
        "reposted_reviews",
        [
            make_record(),
            repost,
            repost | {"asin": "P2"},
            repost | {"reviewer_id": "U2"},
        ],
    )
    assert values(
        result_df, "user_id", "product_id", "days_later", "rating_change"
    ) == [("U1", "P1", 3, -2)]


def test_epoch_within_review_date_is_not_a_conflict(run):
    midnight = 1678320000
    epochs = [midnight + 86_399, midnight - 1, midnight * 1000, 0]
    result_df = run(
        "date_epoch_conflicts",
        [make_record(unix_review_time=epoch) for epoch in epochs],
    )
    expected = [("epoch_missing", None), ("milliseconds", None), ("other_day", -1)]
    assert values(result_df, "conflict", "days_apart") == expected


def test_product_referenced_only_as_parent_is_unlisted(run):
    first_date = date(2023, 1, 1)
    last_date = date(2023, 2, 1)
    records = [review(), review(first_date, asin="M"), review(last_date, asin="M")]
    result_df = run(
        "unlisted_products",
        records,
        product_listings=make_product_snapshots((1, {"variant_of": "M"})),
    )
    assert values(result_df) == [("M", 2, first_date, last_date)]


def test_drift_requires_large_shift_and_minimum_sample_size(run):
    ratings_by_month = {1: [5] * 20, 2: [5] * 20, 3: [1] * 20, 4: [3]}
    records = [
        row
        for month, ratings in ratings_by_month.items()
        for row in reviews(date(2023, month, 9), *ratings)
    ]
    rows = values(
        run("rating_distribution_drift", records),
        "baseline_reviews",
        "drifted",
        "stability_index",
    )
    assert [row[:2] for row in rows] == [(20, False), (40, True), (60, False)] and rows[
        0
    ][2] == 0


def test_late_arriving_duplicate_can_change_or_remove_review(run):
    at_cutoff = {"received_at": utc(2024, 1, 1)}
    records = [
        make_record(),
        make_record(helpful=[9], overall=2.0, **at_cutoff),
        make_record(asin="P3", **at_cutoff),
        make_record(asin="P4"),
    ]
    records += [
        make_record(asin="P2"),
        make_record(asin="P2", helpful=[9], overall=0.0, **at_cutoff),
        make_record(asin="P4", **at_cutoff),
    ]
    assert values(run("silver_run_diff", records).drop("review_id")) == [
        ("added", None, None, 5),
        ("changed", "helpful_votes,star_rating", 5, 2),
        ("removed", None, 5, None),
    ]


@pytest.mark.parametrize(
    ("report", "column", "order"),
    [
        ("report_daily_metrics", "category", "cab"),
        ("report_category_sentiment", "category", "bac"),
        ("report_product_summary", "product_id", "ZXY"),
        ("report_negative_themes", "category", "ca"),
        ("kpi_best_sentiment_categories", "category", "bac"),
        ("kpi_top_rated_products", "product_id", "YXZ"),
        ("kpi_most_reviewed_products", "product_id", "ZXY"),
        ("kpi_rating_trend", "avg_rating", [2.0, 5.0, 2.0]),
        ("kpi_dominant_negative_themes", "category", "ca"),
        ("kpi_helpful_categories", "category", "bca"),
    ],
)
def test_reports_are_sorted_by_measure_then_grain(run, report, column, order):
    records = reviews(
        date(2023, 1, 2), 5, category="a", asin="Y", review_text="Bad", helpful=[1]
    )
    records += reviews(
        date(2023, 1, 2), 2, category="b", asin="X", review_text="Good", helpful=[4]
    )
    records += reviews(
        date(2023, 1, 1), 1, 3, category="c", asin="Z", review_text="Bad", helpful=[2]
    )
    assert values(run(report, records), "sort_position", column) == list(
        enumerate(order, 1)
    )
