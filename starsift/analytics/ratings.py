"""Iterative algorithms on the bipartite reviewer-product rating graph.

Each iteration runs two joins and two aggregations over the reviewer-product pairs and checkpoints the result, so
neither the query plan nor the cost of recovering from executor loss grows. Only a few scalar aggregates are
collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from starsift.operators.joins import lookup, union_all
from starsift.sources.scratch import IterationCheckpoint, checkpoint


class RatingGraph:
    """The count, sum and sum of squares of star ratings for each reviewer-product pair."""

    def __init__(self, reviews: DataFrame):
        self.pairs = checkpoint(
            reviews.groupBy("user_id", "product_id").agg(
                count("*").alias("reviews"),
                F.sum("star_rating").alias("stars"),
                expr("sum(star_rating * star_rating) AS squares"),
            )
        )
        self.mean, num_users, num_products = self.pairs.selectExpr(
            "sum(stars) / sum(reviews)",
            "count(DISTINCT user_id)",
            "count(DISTINCT product_id)",
        ).first()
        self._sizes = {"user_id": num_users, "product_id": num_products}

    def pairs_with(self, values_df: DataFrame, join_key: str) -> DataFrame:
        """Join the pairs to a per-reviewer or per-product ``values_df``, broadcasting it only if it is small."""
        return lookup(
            self.pairs, values_df, [join_key], table_rows=self._sizes[join_key]
        )


def compute_trust_scores(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each reviewer's ``trust`` score from their agreement with the trust-weighted consensus.

    Trust is initialized to 1. Each iteration computes every product's trust-weighted mean rating, then sets trust to
    1 / (1 + the reviewer's mean squared error against those means).
    """
    graph = RatingGraph(reviews)
    checkpointer = IterationCheckpoint(reviews.sparkSession, "trust")
    consensus = expr("sum(trust * stars) / sum(trust * reviews) AS consensus")
    squared_error = "greatest(sum(squares - 2 * stars * consensus + reviews * consensus * consensus), 0)"
    score_aggs = expr("sum(reviews) AS total_reviews"), expr(
        f"1 / (1 + {squared_error} / sum(reviews)) AS trust"
    )

    def update_scores(weighted_pairs: DataFrame) -> DataFrame:
        products = weighted_pairs.groupBy("product_id").agg(consensus)
        return checkpointer.advance(
            graph.pairs_with(products, "product_id").groupBy("user_id").agg(*score_aggs)
        )

    user_scores = update_scores(graph.pairs.withColumn("trust", lit(1.0)))
    for _ in range(iterations - 1):
        user_scores = update_scores(graph.pairs_with(user_scores, "user_id"))
    return user_scores


@dataclass(frozen=True)
class RatingBiases:
    """Fitted rating model ``mean + product_offset + user_offset``. ``mean`` is None if there are no ratings."""

    mean: float | None
    products: DataFrame
    users: DataFrame


def fit_rating_biases(
    reviews: DataFrame,
    reg_param: float = 5.0,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> RatingBiases:
    """Fit product and reviewer offsets by least squares, with an L2 penalty weighted by ``reg_param``.

    Given the product offsets, the optimal reviewer offsets have a closed form. Substituting them leaves a positive
    definite system in the product offsets alone, solved with the Chronopoulos and Gear (1989) variant of
    preconditioned conjugate gradients, which needs one pass per iteration. The solver converges once refitting
    any single product would change its offset by at most ``tolerance``.
    """
    graph = RatingGraph(reviews)
    checkpointer = IterationCheckpoint(reviews.sparkSession, "offsets")
    centered_stars = f"(stars - reviews * {graph.mean or 0.0!r}D)"

    def fit_user_offsets(pairs: DataFrame, residual_expr: str) -> DataFrame:
        offset = expr(
            f"sum({residual_expr}) / (sum(reviews) + {reg_param!r}D) AS user_offset"
        )
        return pairs.groupBy("user_id").agg(offset)

    def apply_system_matrix(state: DataFrame) -> DataFrame:
        """Add the ``image`` column: the system matrix multiplied by the preconditioned residual."""
        steps = state.selectExpr("product_id", "residual / weight AS step")
        users = fit_user_offsets(
            graph.pairs_with(steps, "product_id"), "reviews * step"
        )
        user_terms = graph.pairs_with(users, "user_id").selectExpr(
            "product_id", "-reviews * user_offset AS image"
        )
        terms = union_all([state.withColumn("image", col("residual")), user_terms])
        sums = [
            expr(f"sum({name}) AS {name}")
            for name in terms.columns
            if name != "product_id"
        ]
        return checkpointer.advance(terms.groupBy("product_id").agg(*sums))

    state = (
        graph.pairs_with(fit_user_offsets(graph.pairs, centered_stars), "user_id")
        .groupBy("product_id")
        .agg(
            expr("sum(reviews) AS total_reviews"),
            expr(f"sum(reviews) + {reg_param!r}D AS weight"),
            expr(f"sum({centered_stars} - reviews * user_offset) AS residual"),
        )
        .selectExpr(
            "*", "0D AS product_offset", "0D AS direction", "0D AS direction_image"
        )
    )
    prev_norm = prev_step_size = float("inf")
    for _ in range(max_iterations):
        state = apply_system_matrix(state)
        norm, curvature, max_update = state.selectExpr(
            "sum(residual * residual / weight)",
            "sum(image * residual / weight)",
            "max(abs(residual / weight))",
        ).first()
        if max_update is None or max_update <= tolerance:
            products = state.select("product_id", "total_reviews", "product_offset")
            users = fit_user_offsets(
                graph.pairs_with(products, "product_id"),
                f"{centered_stars} - reviews * product_offset",
            )
            return RatingBiases(graph.mean, products, users)
        beta = norm / prev_norm
        step_size = norm / (curvature - beta * norm / prev_step_size)
        direction = f"(residual / weight + {beta!r}D * direction)"
        direction_image = f"(image + {beta!r}D * direction_image)"
        state = state.selectExpr(
            "product_id",
            "total_reviews",
            "weight",
            f"residual - {step_size!r}D * {direction_image} AS residual",
            f"product_offset + {step_size!r}D * {direction} AS product_offset",
            f"{direction} AS direction",
            f"{direction_image} AS direction_image",
        )
        prev_norm, prev_step_size = norm, step_size
    raise RuntimeError(f"The offsets did not converge in {max_iterations} iterations")


def compute_adjusted_ratings(reviews: DataFrame) -> DataFrame:
    """Compute each product's rating, adjusted for reviewers who consistently rate low or high."""
    biases = fit_rating_biases(reviews)
    rating = col("product_offset") + lit(biases.mean)
    return biases.products.select(
        "product_id", "total_reviews", rating.alias("adjusted_rating")
    )
