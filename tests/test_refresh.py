"""Tests for the full refresh from JSON files and its downstream reports. The malformed line is synthetic test data."""

import gzip
import json
import uuid

import pytest
from pyspark.sql.functions import lit

from starsift.operators.gates import QualityGateError
from starsift.operators.lineage import Run
from starsift.plans import inspection
from starsift.plans import refresh as job
from starsift.plans.audit import audit_gold
from starsift.plans.reports import REPORTS, run_reports
from starsift.snapshot import CLOCK, RUN, Snapshot
from starsift.sources.lakehouse import Lakehouse
from tests.support import LEXICON, raw, make_record, stored_files, values

SAMPLE_REVIEW = {
    "reviewerID": "U1",
    "asin": "P1",
    "reviewText": "Terrible, the box was damaged.",
    "overall": 1,
    "reviewTime": "03 09, 2023",
    "unixReviewTime": 1678320000,
}


def feed(input_dir, *reviews):
    input_dir.mkdir()
    (input_dir / "a.json.gz").write_bytes(
        gzip.compress("".join(f"{json.dumps(row)}\n" for row in reviews).encode())
    )
    return Run(str(input_dir), input_dir.name, CLOCK)


def list_published_files(lakehouse):
    return {
        name: stored_files(table.path)
        for name, table in inspection.published_tables(lakehouse).items()
    }


def get_row_counts(lakehouse):
    return dict(
        values(
            inspection.row_counts(inspection.all_tables(lakehouse)),
            "layer",
            "row_count",
        )
    )


def test_refresh_reconciles_all_records_and_overwrites_previous_run(
    lakehouse, tmp_path
):
    job.refresh(
        lakehouse,
        feed(
            tmp_path / "old",
            SAMPLE_REVIEW | {"reviewTime": "1 1, 2020"},
            SAMPLE_REVIEW | {"asin": None},
        ),
    )
    run = feed(
        tmp_path / "new",
        SAMPLE_REVIEW,
        SAMPLE_REVIEW,
        SAMPLE_REVIEW | {"asin": "P2", "overall": 7, "colour": "red"},
    )
    (tmp_path / "new" / "b.json").write_text('{"cut off\n\n')

    summary = job.refresh(lakehouse, run, category="Toys", keep_unknown=True)

    expected_rejections = {
        "accepted_values_violation": 1,
        "duplicate_review_id": 1,
        "missing_critical_fields": 1,
    }
    assert summary == job.RunSummary(
        "new", source_rows=4, curated_rows=1, rejections=expected_rejections
    )
    assert get_row_counts(lakehouse) == dict.fromkeys(
        inspection.all_tables(lakehouse), 1
    ) | {"bronze": 4, "quarantine": 3}
    assert not any(
        values(
            inspection.stale_row_counts(inspection.all_tables(lakehouse), "new"),
            "stale_rows",
        )
    )
    columns = (
        "category",
        "sentiment_label",
        "keyword_theme",
        "source_file",
        "review_time",
    )
    assert values(lakehouse.silver.read(), *columns) == [
        ("toys", "negative", "packaging", run.source, "03 09, 2023")
    ]
    assert values(
        lakehouse.quarantine.read().where("corrupt_line IS NOT NULL"), "delivered_file"
    ) == ["b.json"]
    assert lakehouse.quarantine.read().where(
        "product_id = 'P2'"
    ).first().extra_fields == {"colour": "red"}


@pytest.mark.parametrize("run_id", ["", None])
def test_missing_run_id_defaults_to_new_uuid(run_id):
    first = Run("feed", run_id)
    second = Run("feed", run_id)
    assert uuid.UUID(first.run_id).version == 4 and first.run_id != second.run_id


def test_failure_between_silver_and_gold_is_detected_by_audit_and_fixed_by_rerun(
    spark, lakehouse, monkeypatch
):
    def raise_connection_error(*args):
        raise ConnectionError("lost the cluster")

    job.refresh_from_records(
        raw(spark, make_record(), make_record(asin="P2")), lakehouse, RUN, LEXICON
    )
    updated_df = raw(spark, make_record(helpful=[7]), make_record(asin="P3"))
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(job, "publish_gold", raise_connection_error)
        job.refresh_from_records(
            updated_df, lakehouse, Run("feed", "stopped", CLOCK), LEXICON
        )

    findings_df = audit_gold(lakehouse).where(
        "table_name IN ('product_review_summary', 'daily_review_metrics')"
    )
    assert values(findings_df, "product_id", "finding", "differing_columns") == [
        (None, "different", "total_helpful_votes"),
        ("P1", "different", "avg_helpful_votes"),
        ("P2", "surplus", None),
        ("P3", "missing", None),
    ]
    job.refresh_from_records(
        updated_df, lakehouse, Run("feed", "again", CLOCK), LEXICON
    )
    assert audit_gold(lakehouse).collect() == []
    assert not any(
        values(
            inspection.stale_row_counts(inspection.all_tables(lakehouse), "again"),
            "stale_rows",
        )
    )


def test_validated_files_are_promoted_to_silver(spark, lakehouse, monkeypatch):
    validated_files = set()
    original_pass_gates = job.pass_gates

    def spy_pass_gates(records, triaged, run):
        validated_files.update(
            "/".join(path.split("/")[-3:]) for path in triaged.inputFiles()
        )
        return original_pass_gates(records, triaged, run)

    monkeypatch.setattr(job, "pass_gates", spy_pass_gates)
    raw_df = raw(
        spark,
        make_record(),
        make_record(),
        make_record(asin="P2", review_time="1 1, 2020"),
    )
    job.build_silver(raw_df, lakehouse, RUN, LEXICON)
    assert (
        len(stored_files(lakehouse.silver_path)) == 2
        and stored_files(lakehouse.silver_path) <= validated_files
    )


def test_empty_input_produces_empty_tables(lakehouse, tmp_path):
    job.refresh(lakehouse, feed(tmp_path / "nothing"))
    assert set(get_row_counts(lakehouse).values()) == {0}


def test_missing_required_field_leaves_published_tables_unchanged(lakehouse, tmp_path):
    job.refresh(lakehouse, feed(tmp_path / "good", SAMPLE_REVIEW))
    files_before = list_published_files(lakehouse)
    invalid_review = {
        name.replace("overall", "stars"): value for name, value in SAMPLE_REVIEW.items()
    }
    with pytest.raises(QualityGateError, match="overall"):
        job.refresh(lakehouse, feed(tmp_path / "bad", invalid_review))
    assert list_published_files(lakehouse) == files_before


def test_null_required_field_is_rejected_without_failing_gates(lakehouse, tmp_path):
    summary = job.refresh(
        lakehouse, feed(tmp_path / "unrated", SAMPLE_REVIEW | {"overall": None})
    )
    assert summary.rejections == {"null_critical_columns": 1}


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.limit(1), "source_rows=2"),
        (
            lambda df: df.withColumn("category", lit(None).cast("string")),
            "silver.category",
        ),
    ],
)
def test_gate_failure_prevents_silver_and_quarantine_writes(
    spark, lakehouse, monkeypatch, damage, complaint
):
    original_triage = job.triage
    monkeypatch.setattr(job, "triage", lambda *args: damage(original_triage(*args)))
    with pytest.raises(QualityGateError, match=complaint):
        job.build_silver(
            raw(spark, make_record(), make_record(asin="P2")), lakehouse, RUN, LEXICON
        )
    assert not lakehouse.silver.exists() and not lakehouse.quarantine.exists()


def test_gold_is_not_published_from_silver_with_nulls(spark, lakehouse):
    triaged_df = job.triage(raw(spark, make_record()), RUN, LEXICON)
    lakehouse.silver.overwrite(
        triaged_df.withColumn("sentiment_score", lit(None).cast("double"))
    )
    with pytest.raises(QualityGateError, match="sentiment_score"):
        job.publish_gold(lakehouse)
    assert stored_files(lakehouse.gold_path) == set()


def test_overlapping_paths_are_rejected(spark, lakehouse, tmp_path):
    with pytest.raises(ValueError, match="input path .* overlaps"):
        job.refresh(lakehouse, Run(str(tmp_path)))
    with pytest.raises(ValueError, match="silver path .* overlaps the gold path"):
        Lakehouse(
            spark,
            f"{tmp_path}/b",
            f"{tmp_path}/s",
            f"file:{tmp_path}/x/../s/gold",
            f"{tmp_path}/q",
        )


def test_sql_reports_match_numbered_reports(spark, lakehouse, awkward):
    job.refresh_from_records(Snapshot(spark, awkward).raw, lakehouse, RUN, LEXICON)
    for name, report_df in run_reports(spark, lakehouse.gold_path).items():
        numbered_df = REPORTS[name].numbered(spark.table(REPORTS[name].mart))
        assert values(numbered_df) == [
            (position, *row) for position, row in enumerate(report_df.collect(), 1)
        ]


def test_fingerprints_depend_on_content_but_not_row_order(spark, lakehouse):
    def compute_fingerprint(df):
        lakehouse.bronze.overwrite(df)
        return values(inspection.fingerprints({"bronze": lakehouse.bronze}))

    assert (
        compute_fingerprint(spark.range(4))
        == compute_fingerprint(spark.range(3, -1, -1))
        != compute_fingerprint(spark.range(1, 5))
    )
