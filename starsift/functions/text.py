"""Text normalization and tokenization. Whitespace means the six ASCII characters, not other Unicode spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    transform,
    trim,
    unhex,
)

from starsift.functions.expressions import bind

WHITESPACE = " \t\n\v\f\r"

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim the text; null becomes an empty string."""
    return trim(
        regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace; null for null input."""
    return ~text.rlike(r"\S")


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract words (maximal runs of a-z) of at least ``min_length`` letters from the lowercased text, in order."""
    return regexp_extract_all(lower(text), lit(f"[a-z]{{{min_length},}}"), 0)


def phrases(tokens: Column, n: int) -> Column:
    """Return all n-grams of the tokens as space-separated strings."""

    def build_ngrams(bound_tokens: Column) -> Column:
        first_tokens = F.slice(
            bound_tokens, 1, greatest(size(bound_tokens) - (n - 1), lit(0))
        )
        return transform(
            first_tokens,
            lambda token, i: concat_ws(
                " ", token, *(bound_tokens[i + j] for j in range(1, n))
            ),
        )

    return bind(tokens, build_ngrams)


def sentences(text: Column) -> Column:
    """Split text on periods, exclamation marks and question marks."""
    return split(text, "[.!?]")


def fingerprint(text: Column) -> Column:
    """Return a 32-byte SHA-256 hash to use as a grouping or join key without shuffling the full text."""
    return unhex(sha2(text, 256))
