"""Tag reviews with operational themes using substring matching. Word boundaries are ignored."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    when,
)

from starsift.functions.expressions import any_of, bind, array_literal
from starsift.operators.joins import lookup

Themes = tuple[tuple[str, tuple[str, ...]], ...]

# The built-in themes and their keywords, in order of precedence.
BUILT_IN_THEMES: Themes = (
    ("delivery", ("delivery", "ship", "shipping", "arrived")),
    ("packaging", ("package", "packaging", "box", "sealed")),
    ("product_quality", ("quality", "build", "material")),
    ("durability", ("durable", "durability", "last", "broke")),
    ("price", ("price", "cost", "value", "expensive", "cheap")),
    ("customer_service", ("support", "service", "refund", "seller")),
    ("usability", ("easy", "use", "setup", "install")),
    ("defects", ("defect", "broken", "fault", "issue")),
)
OTHER_THEME = "other"

# Above roughly this many phrases, a join is faster than scanning each text for every phrase.
MAX_INLINE_PHRASES = 2_000


@lru_cache(maxsize=16)
def first_theme(text_col: str, themes: Themes = BUILT_IN_THEMES) -> Column:
    """Return the first theme with a keyword in ``text_col``, which must contain lowercase text."""
    text = col(text_col)
    matches = [
        when(any_of(text.contains(word.lower()) for word in keywords), name)
        for name, keywords in themes
    ]
    return coalesce(*matches, lit(OTHER_THEME))


def tag_theme(
    df: DataFrame, text_col: str = "review_text", themes: Themes = BUILT_IN_THEMES
) -> DataFrame:
    """Add ``keyword_theme``: the first theme with a keyword in the text, or ``other`` if none matches."""
    lowercase_df = df.withColumn("_lowered", lower(text_col))
    return lowercase_df.withColumn(
        "keyword_theme", first_theme("_lowered", themes)
    ).drop("_lowered")


def apply_taxonomy(
    reviews_df: DataFrame,
    taxonomy_df: DataFrame,
    inline_phrases: int = MAX_INLINE_PHRASES,
) -> DataFrame:
    """Match reviews against a table of ``theme``, ``theme_rank`` and literal ``phrase``, ignoring case.

    Returns one row per review with the top-ranked matching ``theme``, ``theme_count`` and ``all_themes``.
    A taxonomy of up to ``inline_phrases`` rows is inlined as an array literal; a larger one is joined.
    """
    texts_df = reviews_df.select("review_id", lower("review_text").alias("text"))
    entries_df = taxonomy_df.select(
        "theme_rank", "theme", lower("phrase").alias("phrase")
    ).where("phrase != ''")
    entries = entries_df.take(inline_phrases + 1)
    if len(entries) > inline_phrases:
        matched_df = _match_by_join(texts_df, entries_df)
    else:
        entries_array = array_literal(
            [entry.asDict() for entry in entries],
            "array<struct<theme_rank:long,theme:string,phrase:string>>",
        )
        matched_df = texts_df.withColumn(
            "matches", _filter_matching_entries(entries_array)
        )
    themes = sort_array(array_distinct("matches.theme"))
    return matched_df.select(
        "review_id",
        coalesce(array_min("matches")["theme"], lit(OTHER_THEME)).alias("theme"),
        coalesce(array_size(themes), lit(0)).alias("theme_count"),
        concat_ws(",", themes).alias("all_themes"),
    )


def _match_by_join(
    texts_df: DataFrame, entries_df: DataFrame, prefix_length: int = 8
) -> DataFrame:
    """Find candidates by joining the text's character n-grams to phrase prefixes, then check the full phrase."""
    entries_df = entries_df.distinct().withColumn(
        "anchor", substring("phrase", 1, prefix_length)
    )
    lengths = [
        length
        for (length,) in entries_df.select(F.length("anchor")).distinct().collect()
    ]
    ngrams = [
        regexp_extract_all("text", lit(f"(?s)(?=(.{{{length}}}))."))
        for length in lengths
    ]
    candidates_df = (
        texts_df.select(
            "review_id", explode(array_distinct(concat(*ngrams))).alias("anchor")
        )
        .join(entries_df, "anchor")
        .groupBy("review_id")
        .agg(collect_list(struct("theme_rank", "theme", "phrase")).alias("candidates"))
    )
    return lookup(texts_df, candidates_df, ["review_id"]).withColumn(
        "matches", _filter_matching_entries(col("candidates"))
    )


def _filter_matching_entries(entries: Column) -> Column:
    return bind(
        col("text"),
        lambda text: F.filter(entries, lambda entry: text.contains(entry["phrase"])),
    )
