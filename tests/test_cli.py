"""Test the command-line interface end to end."""

import json

import pytest

from starsift.cli import main
from tests.support import values

# A synthetic review.
SAMPLE_REVIEW = {
    "reviewerID": "U1",
    "asin": "P1",
    "reviewText": "Great",
    "reviewTime": "3 9, 2023",
    "unixReviewTime": 1,
}


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_refresh_then_report_status_and_erase(spark, run, tmp_path, awkward):
    (tmp_path / "feed.json").write_text(json.dumps(SAMPLE_REVIEW | {"overall": 4}))
    layer_args = ("--lakehouse", tmp_path / "lake", "--gold-path", tmp_path / "marts")

    refresh_output = run(
        "refresh",
        "--input-path",
        tmp_path / "feed.json",
        "--run-id",
        "first",
        *layer_args,
    )
    assert json.loads(refresh_output) == {
        "run_id": "first",
        "source_rows": 1,
        "curated_rows": 1,
        "rejections": {},
    }

    run(
        "report",
        "kpi_top_rated_products",
        "--gold-path",
        tmp_path / "marts",
        "--output",
        tmp_path / "top",
    )
    assert values(spark.read.parquet(str(tmp_path / "top"))) == [("P1", "unknown", 4.0)]
    assert "negative_theme_summary" in run("status", *layer_args)

    erase_output = run(
        "erase", "--input-path", f"{awkward}/erasure_requests.parquet", *layer_args
    )
    assert json.loads(erase_output) == {"bronze": 1, "silver": 1, "quarantine": 0}


def test_load_merge_replay_and_publish(spark, run, tmp_path, awkward):
    common_args = (
        "--lakehouse",
        tmp_path,
        "--lexicon",
        f"{awkward}/sentiment_lexicon.parquet",
    )
    load_args = (
        "load",
        "--input-path",
        f"{awkward}/raw_reviews.parquet",
        "--batch-no",
        1,
        *common_args,
    )
    assert [json.loads(run(*load_args))["loaded"] for _ in range(2)] == [True, False]
    run("merge", "--input-path", f"{awkward}/review_changes.parquet", *common_args)
    assert "released" in run("replay", *common_args)
    run("publish", "--lakehouse", tmp_path)
    silver_df, fact_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("silver", "gold/fact_reviews")
    )
    assert fact_df.count() == silver_df.count() > 0


def test_preview_load_json_cycle_rescore_compact_and_audit(
    spark, run, tmp_path, awkward
):
    (tmp_path / "feed.json").write_text(
        json.dumps(SAMPLE_REVIEW | {"reviewerID": "NEW", "overall": 4, "colour": "red"})
    )
    feed_args = ("--input-path", tmp_path / "feed.json")
    lake_args = ("--lakehouse", tmp_path / "lake", "--layout", "flat")
    assert "Great" in run("preview", *feed_args)
    assert json.loads(run("refresh", *feed_args, *lake_args, "--run-id", ""))["run_id"]
    run("load", *feed_args, *lake_args, "--format", "json", "--batch-no", 1)
    tables = {
        "--input-path": "raw_reviews",
        "--erasures-path": "erasure_requests",
        "--changes-path": "review_changes",
    }
    run(
        "cycle",
        *lake_args,
        "--batch-no",
        2,
        *(f"{option}={awkward}/{name}.parquet" for option, name in tables.items()),
    )

    assert json.loads(
        run("rescore", *lake_args, "--lexicon", f"{awkward}/sentiment_lexicon.parquet")
    )["changed_reviews"]
    assert json.loads(run("compact", *lake_args))["bronze"] > 1
    run("audit", *lake_args, "--output", tmp_path / "findings")

    assert spark.read.parquet(str(tmp_path / "findings")).count() == 0
    assert (
        spark.read.parquet(f"{tmp_path}/lake/bronze")
        .where("extra_fields['colour'] = 'red'")
        .count()
        == 1
    )


def test_runs_predefined_query(run, awkward):
    assert "duplicate_review_id" in run(
        "query", "quarantine_report", "--tables", awkward
    )


def test_failed_validation_returns_exit_code_one(spark, tmp_path, capsys):
    (tmp_path / "feed.json").write_text(json.dumps(SAMPLE_REVIEW))
    assert (
        main(
            [
                "refresh",
                "--input-path",
                f"{tmp_path}/feed.json",
                "--lakehouse",
                f"{tmp_path}/lake",
            ]
        )
        == 1
    )
    assert "overall" in capsys.readouterr().err


def test_check_reports_renamed_field_and_source_file(spark, tmp_path, capsys):
    (tmp_path / "sound.json").write_text(json.dumps(SAMPLE_REVIEW | {"overall": 4}))
    (tmp_path / "new export.json").write_text(json.dumps(SAMPLE_REVIEW | {"stars": 4}))
    assert main(["check", "--input-path", str(tmp_path)]) == 1
    captured = capsys.readouterr()
    assert (
        "stars" in captured.out
        and "overall (from 1 of the files, such as new export.json)" in captured.err
    )


def test_requires_paths_for_all_four_layers():
    with pytest.raises(SystemExit):
        main(["status", "--silver-path", "silver"])
