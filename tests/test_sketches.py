"""Tests that sketch estimates stay within their error bounds when compared with exact results."""

import re
from collections import Counter

import pytest

from starsift.sketches import queries
from starsift.sketches.membership import IdBloomFilter
from starsift.sources.tables import Table
from tests.support import run_duckdb, values


@pytest.fixture(params=["awkward", "large_sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_duckdb_rows(folder, sql):
    return [tuple(row.values()) for row in run_duckdb(folder, sql).to_pylist()]


def test_approx_distinct_reviewers_is_within_five_percent(spark, folder):
    exact_rows = fetch_duckdb_rows(
        folder,
        """WITH $curation
        SELECT category, date_trunc('month', review_date)::DATE AS month, count(*), count(DISTINCT user_id)
        FROM curated WHERE user_id != '' GROUP BY CUBE (category, month)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in values(queries.approx_distinct_reviewers(spark, folder))
    }
    assert estimates == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact_rows
    }


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    reviews_pdf = run_duckdb(
        folder,
        "WITH $curation SELECT category, review_length, helpful_votes FROM curated",
    ).to_pandas()
    estimates = values(queries.approx_review_quantiles(spark, folder))
    assert len(estimates) == 8 * reviews_pdf.category.nunique()
    for category, measure, percentile, total, value in estimates:
        exact_values = reviews_pdf[reviews_pdf.category == category][measure]
        assert total == len(exact_values) and (exact_values == value).any()
        assert (exact_values < value).sum() <= (percentile / 100 + 0.005) * total + 1
        assert (exact_values <= value).sum() >= (percentile / 100 - 0.005) * total - 1


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_reports_all_frequent_phrases_and_excludes_rare_phrases(
    spark, folder, configure, coalesce
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalesce})
    exact_counts = Counter()
    for (text,) in fetch_duckdb_rows(
        folder, "WITH $curation SELECT review_text FROM curated WHERE star_rating <= 2"
    ):
        words = re.findall("[a-z]+", text.lower())
        exact_counts.update(map(" ".join, zip(words, words[1:], words[2:])))
    total = exact_counts.total()

    estimates = values(queries.approx_frequent_complaint_phrases(spark, folder))
    assert {row[0] for row in estimates} >= {
        phrase for phrase, count in exact_counts.items() if count >= 0.0005 * total
    }
    for phrase, count, total_phrases in estimates:
        assert total_phrases == total and exact_counts[phrase] >= 0.0004 * total
        assert abs(count - exact_counts[phrase]) <= 0.0001 * total


def test_known_id_screen_has_no_false_negatives(spark, folder):
    known_ids = {
        row[0]
        for row in fetch_duckdb_rows(
            folder, "WITH $curation SELECT review_id FROM cleaned"
        )
    }
    change_counts = fetch_duckdb_rows(
        folder,
        """WITH raw_reviews AS (FROM review_changes), $curation
        SELECT review_id, count(DISTINCT change_id) FROM cleaned GROUP BY ALL ORDER BY ALL""",
    )
    screened_rows = values(queries.approx_known_id_screen(spark, folder))
    assert [row[:2] for row in screened_rows] == change_counts
    assert all(
        maybe_known
        for review_id, _, maybe_known in screened_rows
        if review_id in known_ids
    )
    false_positive_flags = [
        maybe_known
        for review_id, _, maybe_known in screened_rows
        if review_id not in known_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    def make_ids_df(start, end):
        return spark.range(start, end).selectExpr("sha2(string(id), 256) AS review_id")

    bloom_filter = IdBloomFilter(Table(spark, str(tmp_path / "filter")))
    bloom_filter.build(make_ids_df(0, 0))
    assert not any(values(bloom_filter.screen(make_ids_df(0, 10)), "maybe_known"))
    bloom_filter.build(make_ids_df(0, 50_000))
    assert (
        bloom_filter.screen(make_ids_df(50_000, 100_000)).where("maybe_known").count()
        < 500
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 4 * 50_000
