"""Test the array helpers against plain Python equivalents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.ragged import MemoizedFunction, RaggedArray
from starsift.llm.texts import code_points, map_documents, split_words, text_function
from tests.llm.corpus import EDGE_CASE_TEXTS, numbered
from tests.support import values

TEXTS = st.lists(st.none() | st.text("ab é\n😀", max_size=12), max_size=8)


def batch(texts):
    return RaggedArray.of_binary(pa.array(texts, pa.string()))


def sizes(texts):
    return [texts.lengths]


@given(TEXTS)
@settings(deadline=None)
def test_words_and_code_points_respect_text_boundaries(texts):
    result = split_words(batch(texts))
    words = result.spellings.as_texts()
    assert [words[a:b] for a, b in zip(result.by_text, result.by_text[1:])] == [
        (t or "").split() for t in texts
    ]
    assert code_points(batch(texts)).as_lists().to_pylist() == [
        list(map(ord, text or "")) for text in texts
    ]


@given(st.lists(TEXTS, max_size=4), st.integers(0, 40))
@settings(deadline=None)
def test_memoization_preserves_results_at_any_capacity(batches, capacity):
    memoized = MemoizedFunction(code_points, capacity)
    for texts in map(batch, batches):
        assert memoized(texts).as_lists() == code_points(texts).as_lists()


def test_memoization_computes_each_text_once():
    computed = []
    memoized = MemoizedFunction(
        lambda texts: computed.extend(texts.as_texts()) or texts
    )
    memoized(batch(["a", "b", "a"]))
    memoized(batch(["c", "b"]))
    memoized(batch(["a"]))
    assert computed == ["a", "b", "c"]


def test_small_batches_do_not_split_texts(spark):
    size_fn = text_function(spark, sizes, "size long", batch_bytes=10)
    result_df = map_documents(numbered(spark, EDGE_CASE_TEXTS), size_fn)
    assert values(result_df) == [
        (n, len((text or "").encode())) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
