"""Sentiment lexicons, with UDF-based and join-based text scoring."""

from collections.abc import Mapping
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    lower,
    struct,
    transform,
)
from pyspark.sql.types import DoubleType

from starsift.functions import sentiment
from starsift.functions.expressions import bind
from starsift.functions.text import fingerprint
from starsift.operators.joins import lookup
from starsift.shipping import ship_package

MAX_INLINE_WORDS = 50_000

# A starter lexicon for English product reviews: opinion words by polarity, and intensifiers in percent.
DEFAULT_WORDS_BY_POLARITY = {
    100: "best excellent exceptional flawless magnificent outstanding perfect perfectly superb wonderful",
    80: "amazing awesome beautiful brilliant delighted fantastic great impressive love loved loves terrific",
    65: "enjoy enjoyed glad good happy impressed lovely nice pleased recommend recommended reliable",
    50: "accurate bargain better comfortable convenient durable easy helpful satisfied solid sturdy useful",
    30: "affordable clear crisp decent fast fine handy quick responsive smooth worth",
    10: "acceptable adequate fair ok okay",
    -30: "awkward bulky delayed late loose mediocre noisy slow tricky weak",
    -50: "annoying confusing difficult flimsy inaccurate missing overpriced problem uncomfortable wrong",
    -65: "bad broke broken cracked damaged disappointed disappointing failed fails poor poorly unreliable",
    -80: "avoid dead defective faulty frustrating hate hated junk regret unusable useless waste worse",
    -100: "atrocious awful dreadful garbage horrible pathetic scam terrible worst worthless",
}
DEFAULT_INTENSIFIERS = {
    "barely": 30,
    "slightly": 50,
    "somewhat": 70,
    "fairly": 90,
    "quite": 110,
    "really": 130,
    "so": 130,
    "very": 130,
    "absolutely": 150,
    "extremely": 150,
    "highly": 150,
    "totally": 150,
}


class Lexicon(Protocol):
    """Interface for scoring text sentiment."""

    def score(self, df: DataFrame, text_col: str = "review_text") -> DataFrame:
        """Add ``sentiment_score``, from -1 to 1; 0.0 for null text and text without opinion words."""


class InlineLexicon:
    """A lexicon small enough to serialize in a UDF closure. Scoring is a projection, with no join or shuffle."""

    def __init__(self, polarities: Mapping[str, int], intensities: Mapping[str, int]):
        scorer = sentiment.BatchScorer(polarities, intensities)

        def score_texts(texts: pa.Array) -> pa.Array:
            return scorer(texts) if len(texts) else pa.array([], pa.float64())

        self._score = arrow_udf(score_texts, DoubleType())

    def score(self, df: DataFrame, text_col: str = "review_text") -> DataFrame:
        ship_package(df.sparkSession)
        return df.withColumn("sentiment_score", self._score(lower(text_col)))


class JoinedLexicon:
    """A lexicon of any size. Scoring joins the tokens of each distinct text to the lexicon table."""

    def __init__(self, table: DataFrame):
        self._table = table

    def score(self, df: DataFrame, text_col: str = "review_text") -> DataFrame:
        def with_preceding_words(words: Column) -> Column:
            return transform(
                words,
                lambda word, index: struct(
                    word.alias("word"),
                    get(words, index - 1).alias("one_before"),
                    get(words, index - 2).alias("two_before"),
                ),
            )

        text_key = fingerprint(col(text_col))
        texts = df.select(text_col).distinct().withColumn("_text_key", text_key)
        words = texts.select(
            "_text_key", inline(bind(sentiment.tokens(text_col), with_preceding_words))
        )
        polarities = self._table.select("word", "polarity").dropna()
        intensities = self._table.select(
            col("word").alias("one_before"), "intensity"
        ).dropna()
        opinion_words = lookup(
            lookup(words, polarities, ["word"], "inner"), intensities, ["one_before"]
        )
        value_sql = sentiment.opinion_value_sql(
            "polarity", "intensity", "one_before", "two_before"
        )
        score = expr(sentiment.mean_score_sql(f"sum({value_sql})", "count(*)"))
        scores = opinion_words.groupBy("_text_key").agg(score.alias("_score"))
        return (
            lookup(df.withColumn("_text_key", text_key), scores, ["_text_key"])
            .withColumn("sentiment_score", coalesce("_score", lit(0.0)))
            .drop("_text_key", "_score")
        )


def load_lexicon(table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS) -> Lexicon:
    """Load a lexicon from a table of unique ``word``, ``polarity`` (-100 to 100) and ``intensity`` (percent).

    It is inlined if it has at most ``max_inline_words`` rows and joined otherwise; the scores are the same.
    """
    entries = (
        table.select("word", "polarity", "intensity")
        .where("word IS NOT NULL")
        .take(max_inline_words + 1)
    )
    if len(entries) > max_inline_words:
        return JoinedLexicon(table)
    return InlineLexicon(
        {word: polarity for word, polarity, _ in entries if polarity is not None},
        {word: intensity for word, _, intensity in entries if intensity is not None},
    )


def default_lexicon() -> Lexicon:
    """Return the built-in English lexicon, for use when no custom lexicon is available."""
    polarities = {
        word: polarity
        for polarity, words in DEFAULT_WORDS_BY_POLARITY.items()
        for word in words.split()
    }
    return InlineLexicon(polarities, DEFAULT_INTENSIFIERS)
