"""Test the suffix automaton against brute-force search, and license detection on deliberately edited notices."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.license_texts import NOTICES
from starsift.llm.licenses import scan_licenses
from starsift.llm.ragged import RaggedArray
from starsift.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import numbered, generate_text
from tests.support import values

NOTICE = dict(NOTICES)


def find_end_positions(pattern, sequences):
    """Return the (sequence index, exclusive end offset) of every occurrence of ``pattern``."""
    ends = (
        (seq_idx, end)
        for seq_idx, seq in enumerate(sequences)
        for end in range(len(pattern), len(seq) + 1)
    )
    return [
        (seq_idx, end)
        for seq_idx, end in ends
        if sequences[seq_idx][end - len(pattern) : end] == pattern
    ]


def spans(spark, *texts, **options):
    return [
        doc_spans
        for _, _, doc_spans in values(scan_licenses(numbered(spark, texts), **options))
    ]


@given(
    sequences=st.lists(st.lists(st.integers(0, 2), max_size=8), max_size=4),
    texts=st.lists(st.lists(st.integers(-1, 2)), max_size=3),
)
@settings(deadline=None, max_examples=300)
def test_matching_statistics_return_longest_matching_substrings(sequences, texts):
    vocabulary = {token for seq in sequences for token in seq}
    texts = [[token if token in vocabulary else -1 for token in text] for text in texts]
    automaton = SuffixAutomaton(sequences)
    states, lengths = automaton.matching_statistics(RaggedArray.of_rows(texts))

    full_matches = []
    for pos, prefix in enumerate(
        text[:end] for text in texts for end in range(1, len(text) + 1)
    ):
        longest = max(
            (
                n
                for n in range(1, len(prefix) + 1)
                if find_end_positions(prefix[-n:], sequences)
            ),
            default=0,
        )
        assert lengths[pos] == longest
        assert not longest or sorted(automaton.ends[states[pos]]) == find_end_positions(
            prefix[-longest:], sequences
        )
        full_matches += [
            (pos + 1 - len(seq), n)
            for n, seq in enumerate(sequences)
            if seq and prefix[-len(seq) :] == seq
        ]
    assert sorted(automaton.whole_sequences(states, lengths)) == sorted(full_matches)


def test_license_names_match_only_whole_consecutive_words(spark):
    texts = [
        "See: MIT_license, cc-BY-nc & CC\nby.",
        "submit license",
        "mit licenseé",
        "apache the license",
        "cc",
        "by",
    ]
    actual = [
        [(span.start, span.end, span.label) for span in doc_spans]
        for doc_spans in spans(spark, *texts)
    ]
    assert actual == [
        [(1, 3, "mit"), (3, 5, "cc-by"), (3, 6, "cc-by-nc"), (6, 8, "cc-by")],
        [],
        [],
        [],
        [],
        [],
    ]


def test_edited_commented_notice_matches_as_single_span(spark):
    edited = (
        NOTICE["mit"]
        .replace("any person", "anybody at all")
        .replace("sublicense, ", "")
        .replace("\n", "\n// ")
    )
    text = f"{generate_text(Random(1), 30)} {edited} {generate_text(Random(2), 300)} {NOTICE['mit']}"
    ((chained, exact),) = spans(spark, text)
    assert (chained.start, chained.label, exact.label, exact.coverage) == (
        30,
        "mit",
        "mit",
        1.0,
    )
    assert (
        0.9 < chained.coverage < 1
        and chained.end - chained.start == exact.end - exact.start
    )


def test_scattered_or_reordered_fragments_do_not_match(spark):
    words = NOTICE["bsd"].split()
    fragments = [
        " ".join(words[n * len(words) // 3 : (n + 1) * len(words) // 3])
        for n in range(3)
    ]
    assert spans(
        spark, " x ".join(reversed(fragments)), (" x" * 40 + " ").join(fragments)
    ) == [[], []]


def test_distinguishes_gpl_family_licenses(spark):
    labels = ["gpl", "lgpl", "agpl"]
    assert [
        {span.label for span in doc_spans}
        for doc_spans in spans(spark, *map(NOTICE.get, labels))
    ] == [{label} for label in labels]


def test_custom_templates_replace_defaults(spark):
    (doc_spans,) = spans(
        spark,
        "MIT License. Ours ours ours",
        templates=[("own", "ours ours"), ("blank", "")],
    )
    assert [(span.start, span.label) for span in doc_spans] == [(2, "own"), (3, "own")]
