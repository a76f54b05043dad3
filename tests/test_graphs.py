"""Tests comparing distributed graph and ordering algorithms to brute force, with thresholds the test data exceeds."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull

from starsift.analytics.co_reviews import find_co_reviewed_products, build_tile_terms
from starsift.analytics.queries import bias_adjusted_ratings, reviewer_trust_scores
from starsift.operators import joins
from starsift.operators.components import connected_components
from starsift.operators.ordering import (
    max_before,
    min_after,
    number_rows,
    sum_before,
    with_running_aggregates,
)
from tests.support import assert_same_rows, run_duckdb, values


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="module")
def ratings(awkward):
    sql = "WITH $curation SELECT user_id, product_id, star_rating FROM curated WHERE user_id != ''"
    return run_duckdb(awkward, sql).to_pandas()


def test_connected_components_of_chains_stars_and_cycles(spark, many_partitions):
    rng = Random(1)
    chain = [f"c{n}" for n in rng.sample(range(300), 300)]
    star = ["hub", *(f"s{n}" for n in range(200))]
    cycle = ["x", "y", "😀"]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, "hub") for leaf in star),
        *permutations(cycle, 2),
        ("", ""),
    ]

    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges), links_in_memory=20
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle, [""]])
    )


def test_running_aggregates_match_window_functions_across_partitions(
    spark, many_partitions
):
    df = spark.range(600).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 7 > 0 THEN id % 11 END AS key",
        "id",
        "nullif(id * 37 % 10, 3) AS n",
    )
    window = Window.partitionBy("key").orderBy("id")
    n = col("n")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = {
        "top": F.max(n).over(preceding),
        "low": F.min(n).over(following),
        "sum": zeroifnull(F.sum(n).over(preceding)),
    }
    actual_df = with_running_aggregates(
        df, ["key"], ["id"], top=max_before(n), low=min_after(n), sum=sum_before(n)
    )
    assert_same_rows(actual_df, df.withColumns(expected))


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    numbered_df = number_rows(spark.range(500).repartition(3), [desc("id")], "position")
    assert values(numbered_df) == [
        (position, 500 - position) for position in range(1, 501)
    ]


@pytest.mark.parametrize(
    ("column_products", "tile_pairs"),
    [(99, 10_000), (5, 9), (20, 9), (30, 50), (99, 50)],
)
@pytest.mark.parametrize(
    "sizes", [[40, 30, 25, 20, 20, 12] + [4] * 90, [40, 38, 30, 20] + [2] * 8]
)
def test_co_reviewed_products_are_exact_under_reviewer_skew(
    spark, sizes, column_products, tile_pairs
):
    rng = Random(2)
    products = [f"P{n}" for n in range(40)]
    baskets = {f"U{n}": rng.sample(products, size) for n, size in enumerate(sizes)}
    rows = [(user, product) for user, basket in baskets.items() for product in basket]
    rows += [
        *rows[:50],
        *(("", product) for product in products),
        *((user, "") for user in baskets),
    ]

    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    reviewer_counts = Counter(
        product for basket in baskets.values() for product in basket
    )
    expected = []
    for a in sorted(products):
        top_partners = sorted(
            (-pair_counts[a, b], b) for b in products if pair_counts[a, b] >= 3
        )[:5]
        expected += [
            (a, rank, b, -n, -n / (reviewer_counts[a] + reviewer_counts[b] + n))
            for rank, (n, b) in enumerate(top_partners, 1)
        ]

    reviews_df = spark.createDataFrame(rows, "user_id string, product_id string")
    assert (
        values(
            find_co_reviewed_products(
                reviews_df, column_products=column_products, tile_pairs=tile_pairs
            )
        )
        == expected
    )


def test_high_volume_reviewers_produce_compact_balanced_tiles_and_exact_counts(spark):
    review_matrix = np.random.default_rng(3).random((200, 600)) < 0.5
    user_products_df = spark.createDataFrame(
        np.argwhere(review_matrix).tolist(), "user_id long, product long"
    )
    total_pairs = (review_matrix.sum(axis=1) ** 2).sum() / 2
    tile_pairs = 300_000

    pair_count = F.sum(F.size("left") * F.size("right"))
    tiles = values(
        build_tile_terms(user_products_df, tile_pairs, 200)
        .groupBy("row", "column")
        .agg(count("*"), pair_count)
    )
    assert (
        sum(tile[2] for tile in tiles) < total_pairs / 1_000
        and max(tile[3] for tile in tiles) < 4 * tile_pairs
    )

    cooccurrence = (
        review_matrix.T.astype(int) @ review_matrix * (1 - np.eye(600, dtype=int))
    )
    top_partners = np.argsort(-cooccurrence, stable=True)[:, :5]
    expected = [
        (f"{a:03}", f"{b:03}", cooccurrence[a, b])
        for a in range(600)
        for b in top_partners[a]
    ]
    reviews_df = user_products_df.selectExpr(
        "string(user_id) AS user_id", "lpad(string(product), 3, '0') AS product_id"
    )
    assert values(
        find_co_reviewed_products(reviews_df),
        "product_id",
        "other_product_id",
        "shared_reviewers",
    ) == sorted(expected)


def test_reviewer_of_every_product_does_not_cause_pair_explosion(spark):
    bot_reviews_df = spark.range(100_000).selectExpr(
        "'bot' AS user_id", "string(id) AS product_id"
    )
    paired_reviews_df = spark.range(200_000).selectExpr(
        "concat(id div 4, '-', id % 2)", "string(id div 2)"
    )
    actual_df = find_co_reviewed_products(bot_reviews_df.union(paired_reviews_df))
    assert values(
        actual_df.groupBy("partner_rank", "shared_reviewers", "jaccard").count()
    ) == [(1, 3, 1.0, 100_000)]


def test_bias_adjusted_ratings_match_ridge_regression(spark, awkward, ratings):
    products, users = (
        sorted(set(ratings[column])) for column in ("product_id", "user_id")
    )
    indicators = [ratings.product_id == product for product in products] + [
        ratings.user_id == user for user in users
    ]
    design = np.column_stack(indicators).astype(float)
    mean = ratings.star_rating.mean()
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (ratings.star_rating - mean),
    )

    actual = values(bias_adjusted_ratings(spark, awkward))
    assert [row[:2] for row in actual] == sorted(Counter(ratings.product_id).items())
    assert [row[2] for row in actual] == pytest.approx(
        mean + biases[: len(products)], abs=1e-7
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_trust_scores_match_pandas_reference_after_ten_iterations(
    spark, awkward, ratings, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    trust = dict.fromkeys(ratings.user_id, 1.0)
    for _ in range(10):
        weights = ratings.user_id.map(trust)
        weighted_sum = (
            (weights * ratings.star_rating).groupby(ratings.product_id).transform("sum")
        )
        consensus = weighted_sum / weights.groupby(ratings.product_id).transform("sum")
        mean_squared_error = (
            ((ratings.star_rating - consensus) ** 2).groupby(ratings.user_id).mean()
        )
        trust = (1 / (1 + mean_squared_error)).to_dict()

    scores_df = reviewer_trust_scores(spark, awkward)
    assert dict(values(scores_df, "user_id", "trust")) == pytest.approx(
        trust, abs=1e-12
    )
    assert dict(values(scores_df, "user_id", "total_reviews")) == Counter(
        ratings.user_id
    )
