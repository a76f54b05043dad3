"""Test the five pipeline stages end to end and in isolation. The email address is synthetic."""

from random import Random

import numpy as np
import pytest

import corpus_pipeline
from starsift.llm.queries import BYTE_VOCABULARY
from starsift.llm.ragged import RaggedArray
from starsift.llm.tokenizer import Tokenizer
from starsift.sources import scratch
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import values


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean_rows = [
        (n, generate_text(rng, 700 if n == 2 else 60, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    pii_template = generate_text(rng, 20) + " {} " + generate_text(rng, 20)
    dirty_rows = [
        (40, "12345"),
        (41, None),
        (42, clean_rows[0][1]),
        (43, clean_rows[1][1] + " kalo"),
    ]
    dirty_rows.append((44, pii_template.format("a@b.org")))

    packed_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=clean_rows + dirty_rows)
    )

    token_ids_by_doc = {}
    for doc_id, _, piece_bytes in values(packed_df, "doc_id", "piece", "ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(piece_bytes, "<u4").tolist()
        )
    texts = (
        Tokenizer.from_file(BYTE_VOCABULARY)
        .decode(RaggedArray.of_rows(ids[:-1] for ids in token_ids_by_doc.values()))
        .to_pylist()
    )
    expected = {doc_id: text for doc_id, text, _ in clean_rows[1:]} | {
        42: clean_rows[0][1],
        44: pii_template.format("<EMAIL>"),
    }
    assert dict(zip(token_ids_by_doc, texts)) == expected


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", 10),
        ("exact_dedup", 3),
        ("near_dedup", 1),
        ("pii", 0),
        ("packing", 0),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, name, dropped):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    if name == "packing":
        result_df = result_df.where("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert len(result_df.collect()) == len(edge_case_rows()) - dropped


def test_empty_corpus_returns_no_sequences_and_cleans_up_intermediate_data(
    spark, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(scratch, "scratch_root", lambda _: str(scratch_dir))
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
    assert len(list(scratch_dir.iterdir())) == 1
