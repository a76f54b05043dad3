"""Train a text sentiment classifier using star ratings as labels.

The model is naive Bayes over the distinct words in a text, with the two words after a negation treated as
separate features (Das and Chen, 2001). It is stored as a table of log odds per term: training is a single
aggregation, scoring is a single join, and the vocabulary never has to fit on one machine.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    when,
)

from starsift.functions.numbers import MILLION, to_millionths, sum_or_zero
from starsift.functions.sentiment import NEGATORS
from starsift.operators.joins import lookup
from starsift.sources.scratch import checkpoint
from starsift.sources.tables import Table

_NEGATED_WORDS_PATTERN = (
    rf"(?:\b(?:{'|'.join(NEGATORS)})|n['’]t)\s+([a-z]+)(?:\s+([a-z]+))?"
)

# Added to every text. Its weight is the prior log odds of a positive review.
_BIAS_TERM = "*"

# Term counts are smoothed with this many neutral pseudo-counts. A term is kept only if its positive
# rate is at least this many standard errors from the base rate.
_PRIOR_REVIEWS = 8
_MIN_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class SentimentModel:
    """A sentiment model persisted in ``table``. Once fitted, it can be used for scoring by any later run."""

    table: Table

    def fit(self, reviews: DataFrame, is_positive: Column) -> None:
        """Train the model to predict ``is_positive`` from ``review_text``, overwriting the stored model."""
        review_terms = reviews.select(
            is_positive.alias("is_positive"), explode(_extract_terms()).alias("term")
        )
        term_counts = checkpoint(
            review_terms.groupBy("term").agg(
                count_if("is_positive").alias("yes"), count("*").alias("all")
            )
        )
        pos = col("yes")
        total = col("all")
        is_bias = col("term") == _BIAS_TERM
        positive_mentions, all_mentions = term_counts.agg(
            sum_or_zero(pos), sum_or_zero(total)
        ).first()
        prior = (positive_mentions + 1) / (all_mentions + 2)

        odds = (pos + _PRIOR_REVIEWS * prior) / (
            total - pos + _PRIOR_REVIEWS * (1 - prior)
        )
        log_odds_ratio = log(odds) - math.log(prior / (1 - prior))
        weight = when(is_bias, log((pos + 1) / (total - pos + 1))).otherwise(
            log_odds_ratio
        )
        is_significant = F.abs(pos - total * prior) >= _MIN_STANDARD_ERRORS * sqrt(
            total * prior * (1 - prior)
        )
        self.table.overwrite(
            term_counts.where(is_bias | is_significant).select(
                "term", weight.alias("log_odds")
            )
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Replace ``review_text`` with ``positive_probability``. The other columns must uniquely identify a review.

        Weights are summed as fixed-point integers, so identical texts get exactly the same probability.
        """
        weights = self.table.read()
        key_columns = [name for name in reviews.columns if name != "review_text"]
        review_terms = reviews.select(
            *key_columns, explode(_extract_terms()).alias("term")
        )
        weighted_terms = lookup(
            review_terms, weights, ["term"], table_rows=weights.count()
        )
        log_odds = sum_or_zero(to_millionths(col("log_odds"))) / MILLION
        return weighted_terms.groupBy(*key_columns).agg(
            (1 / (1 + exp(-log_odds))).alias("positive_probability")
        )


def _extract_terms() -> Column:
    tagged = regexp_replace(
        lower(coalesce("review_text", lit(""))), _NEGATED_WORDS_PATTERN, " not ~$1 ~$2"
    )
    return array_append(
        array_distinct(regexp_extract_all(tagged, lit("~?[a-z]+"), 0)), _BIAS_TERM
    )
