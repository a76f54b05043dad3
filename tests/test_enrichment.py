"""Tests for sentiment scoring, sentiment labels and theme tagging."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.functions import sentiment
from starsift.operators.curation import enrich
from starsift.operators.lexicon import (
    InlineLexicon,
    JoinedLexicon,
    load_lexicon,
    default_lexicon,
)
from starsift.operators.themes import apply_taxonomy, tag_theme
from starsift.snapshot import Snapshot
from tests.support import LEXICON_ROWS, assert_same_rows, make_dataframe, values

EXPECTED_SENTIMENTS = {
    "Great item.": (0.8, "positive"),
    "VERY\t good.": (0.91, "positive"),
    "Not good.": (-0.35, "negative"),
    "It isn't very good": (-0.455, "negative"),
    "Not, good": (0.7, "positive"),
    "Not so good": (0.7, "positive"),
    "Terrible, very bad.": (-0.955, "negative"),
    "very terrible": (-1.0, "negative"),
    "pretty good": (0.585, "positive"),
    "plain but good": (0.35, "positive"),
    "bad bad okay": (-0.433333, "negative"),
    "It is okay.": (0.1, "neutral"),
    "Bad but not very terrible.": (-0.1, "neutral"),
    "Got it today.": (0.0, "neutral"),
    "": (0.0, "neutral"),
    None: (0.0, "neutral"),
    "filler " * 20_000 + "great": (0.8, "positive"),
}


def make_review_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "review_text string")


@pytest.mark.parametrize(
    ("inline_words", "kind"), [(100, InlineLexicon), (1, JoinedLexicon)]
)
def test_scoring_applies_negators_and_intensifiers(spark, inline_words, kind):
    lexicon = load_lexicon(
        make_dataframe(spark, "sentiment_lexicon", LEXICON_ROWS), inline_words
    )
    assert isinstance(lexicon, kind)
    scored_rows = enrich(
        make_review_text_df(spark, [*EXPECTED_SENTIMENTS, *EXPECTED_SENTIMENTS]),
        lexicon,
    ).collect()
    assert len(scored_rows) == 2 * len(EXPECTED_SENTIMENTS)
    assert {
        row.review_text: (row.sentiment_score, row.sentiment_label)
        for row in scored_rows
    } == EXPECTED_SENTIMENTS


def test_joined_and_inline_lexicons_match_on_sample_data(spark, sample):
    snapshot = Snapshot(spark, sample)
    texts_df = snapshot.raw.select("review_text")
    assert_same_rows(
        JoinedLexicon(snapshot.table("sentiment_lexicon")).score(texts_df),
        snapshot.lexicon.score(texts_df),
    )


def test_default_lexicon_labels_positive_and_negative_reviews(spark):
    labels = {
        "Excellent quality, I love it": "positive",
        "Broke at once. Not worth it.": "negative",
    }
    assert (
        dict(
            values(
                enrich(make_review_text_df(spark, labels), default_lexicon()),
                "review_text",
                "sentiment_label",
            )
        )
        == labels
    )


def test_assigns_first_theme_with_substring_match(spark):
    expected_themes = {
        "The PACKAGE arrived.": "delivery",
        "The box was sealed.": "packaging",
        "Durable, and of good quality": "product_quality",
        "plastic": "durability",
        "It came broken.": "durability",
        "The price went up.": "price",
        "I asked for a refund.": "customer_service",
        "because": "usability",
        "One defect so far.": "defects",
        "The colour is blue.": "other",
        None: "other",
    }
    assert (
        dict(values(tag_theme(make_review_text_df(spark, expected_themes))))
        == expected_themes
    )


def test_custom_themes_replace_defaults(spark):
    tagged_df = tag_theme(
        make_review_text_df(spark, ["It hums.", "The box"]),
        themes=(("noise", ("HUM",)),),
    )
    assert values(tagged_df, "keyword_theme") == ["noise", "other"]


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_joined_and_inline_taxonomies_match(spark, request, tables):
    snapshot = Snapshot(spark, request.getfixturevalue(tables))
    reviews_df = snapshot.curated()
    taxonomy_df = snapshot.table("theme_keywords")
    assert_same_rows(
        apply_taxonomy(reviews_df, taxonomy_df, inline_phrases=1),
        apply_taxonomy(reviews_df, taxonomy_df),
    )


@given(st.lists(st.none() | st.text("abn't' .,!é", max_size=15), min_size=1))
@settings(deadline=None, max_examples=500)
def test_batch_tokenizer_matches_token_regex(texts):
    actual_tokens, row_indices = sentiment._tokenize(pa.array(texts, pa.string()))
    matches = [re.findall(sentiment.TOKEN_PATTERN, f".{text or ''}") for text in texts]
    expected = [(token, n) for n, tokens in enumerate(matches) for token in tokens]
    assert (
        list(zip(map(bytes.decode, actual_tokens.to_pylist()), row_indices)) == expected
    )
