"""Test language identification on synthetic languages and held-out sample documents."""

from random import Random

import pytest
from pyspark.sql.functions import avg, col, expr

from starsift.llm import queries
from starsift.llm.language import (
    identify_languages,
    filter_by_language_score,
    detect_language_spans,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    numbered,
    generate_text,
    words,
    write_tables,
)
from tests.support import values


@pytest.fixture(scope="module")
def labelled():
    rng = Random(1)
    return [
        (n, generate_text(rng, 60, language), language)
        for n, language in enumerate(list(SYLLABLES) * 40)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return train_language_model(documents(spark, labelled))


def test_held_out_accuracy_meets_threshold(spark, sample):
    predictions_df = queries.language_id(spark, sample).where("held_out")
    predictions_df = predictions_df.join(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id"
    )
    assert predictions_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_detects_language_switch_at_word_boundary(spark, model):
    rng = Random(2)
    segments = [
        " ".join(words(rng, count, language))
        for count, language in [(30, "bb"), (10, "aa"), (10, "cc")]
    ]
    text = "😀 " + "; ".join(segments)
    docs_df = numbered(spark, ["...", text])

    (_, punctuation_spans), (_, spans) = values(detect_language_spans(docs_df, model))

    assert punctuation_spans == []
    assert [(text[start:end], lang) for start, end, lang in spans] == list(
        zip(segments, ["bb", "aa", "cc"])
    )
    assert values(identify_languages(docs_df, model))[1] == (
        1,
        "bb",
        pytest.approx(0.6, abs=0.02),
    )


def test_context_disambiguates_word_shared_by_two_languages(spark, model):
    docs_df = numbered(
        spark, ["lomitu renvo kaan shami tulo", "brézo gülpi kaan eaunid zopi"]
    )
    assert [
        [lang for _, _, lang in spans]
        for _, spans in values(detect_language_spans(docs_df, model))
    ] == [["aa"], ["bb"]]


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = numbered(spark, [None, "", " 12 — ½ 😀 ́", "ЖОРА"])
    actual = values(
        identify_languages(docs_df, model), "doc_id", "lang_pred", col("score") > 0
    )
    assert actual == [
        (0, "und", False),
        (1, "und", False),
        (2, "und", False),
        (3, "cc", True),
    ]


def test_filters_out_texts_without_dominant_language(spark, model):
    rng = Random(3)
    mixed_text = " ".join(generate_text(rng, 20, language) for language in SYLLABLES)
    assert values(
        filter_by_language_score(
            numbered(spark, [mixed_text, "123", generate_text(rng, 9)]), model
        ),
        "doc_id",
    ) == [2]


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs_df = numbered(spark, ["kalo", ""])
    assert values(identify_languages(docs_df, train_language_model(docs_df))) == [
        (0, "und", 1.0),
        (1, "und", 0.0),
    ]


def test_held_out_labels_do_not_leak_into_predictions(
    spark, labelled, tmp_path_factory
):
    baseline = values(
        queries.language_id(
            spark, write_tables(tmp_path_factory.mktemp("honest"), documents=labelled)
        )
    )
    mislabelled = [
        (n, text, "zz" if row[1] else lang)
        for (n, text, lang), row in zip(labelled, baseline)
    ]
    folder = write_tables(tmp_path_factory.mktemp("spoiled"), documents=mislabelled)
    assert values(queries.language_id(spark, folder)) == baseline
