"""Tests for JSON feed ingestion and table storage. The malformed lines are synthetic test data."""

import gzip
import sys
import zipfile
from pathlib import Path

import pytest

from starsift.operators.gates import QualityGateError
from starsift.plans.inspection import preview_feed
from starsift.quality.fields import require_fields_per_file
from starsift.shipping import ship_package
from starsift.sources import files
from starsift.sources.archive import unpack_archive
from starsift.sources.compaction import compact, list_data_files
from starsift.sources.journal import Journal
from starsift.sources.json_feed import (
    parse_reviews,
    read_lines,
    read_reviews,
    unknown_fields,
)
from starsift.sources.scratch import IterationCheckpoint, Staging, scratch_root
from starsift.sources.tables import Table
from tests.support import make_dataframe, stopping_at_move, stored_files, values


def make_review_lines_df(spark, *lines):
    rows = [
        {"line_id": line_id, "source_file": name, "line_text": line}
        for line_id, (name, line) in enumerate(lines)
    ]
    return make_dataframe(spark, "review_lines", rows)


def parse_review_line(spark, line, **options):
    return parse_reviews(
        make_review_lines_df(spark, ("a.json", line)), **options
    ).first()


@pytest.fixture
def numbers(spark, tmp_path):
    """Return a table with IDs 0 to 5 spread across partitions 0, 1 and 2."""
    table = Table(spark, str(tmp_path / "numbers"), ("part",))
    table.overwrite(spark.range(6).selectExpr("id", "int(id % 3) AS part"))
    return table


@pytest.fixture
def journal(spark, tmp_path):
    return Journal(spark, str(tmp_path / "journal"))


def test_type_mismatch_does_not_affect_other_fields(spark):
    row = parse_review_line(
        spark,
        '{"asin": 7, "overall": "4", "helpful": "many", "verified": true, "title": {"a": 1}}',
    )
    assert (row.asin, row.overall, row.verified) == ("7", 4.0, "true")
    assert (row.helpful, row.title, row.corrupt_line) == (None, None, None)


def test_helpful_array_is_not_truncated(spark):
    assert parse_review_line(
        spark, '{"helpful": [1, null, "x", 5000000000]}'
    ).helpful == [1, None, None, 5_000_000_000]


def test_record_must_be_exactly_one_json_object(spark):
    malformed_lines = [
        '{"asin": "P1"',
        '{"asin": "P1"} x',
        '[{"asin": "P1"}]',
        "{'asin': 'P1'}",
        '{"asin": "P1"},{}',
        "\t",
    ]
    parsed_df = parse_reviews(
        make_review_lines_df(
            spark, *(("a.json", line) for line in [*malformed_lines, "", "  "])
        )
    )
    assert values(parsed_df, "corrupt_line", "asin") == [
        (line, None) for line in sorted(malformed_lines)
    ]


def test_line_with_injected_end_sentinel_is_marked_corrupt(spark):
    injected_line = '{"asin":"P"},{"_end_of_line_":1}] junk'
    assert (
        parse_review_line(spark, injected_line).asin,
        parse_review_line(spark, injected_line).corrupt_line,
    ) == (None, injected_line)


def test_parses_integers_in_any_numeric_notation(spark):
    expected_epochs = {
        "1678320000.0": 1678320000,
        "1.67832e9": 1678320000,
        '" 7.0"': 7,
        "1.5": None,
        "1e30": None,
        "true": None,
    }
    expected_epochs |= {"9223372036854775807": 2**63 - 1, "9223372036854775808": None}
    lines_df = make_review_lines_df(
        spark,
        *((literal, f'{{"unixReviewTime": {literal}}}') for literal in expected_epochs),
    )
    assert (
        dict(values(parse_reviews(lines_df), "source_file", "unix_review_time"))
        == expected_epochs
    )


def test_preserves_numeric_literals_in_string_columns(spark):
    literals = ["1.10", "12345678901234567890.123", "1e3", "-0", "1e999", "0.5", "7"]
    lines_df = make_review_lines_df(
        spark,
        *(
            (n, f'{{"summary": "\\"2.50\\\\", "title": "3.0", "asin": {n}}}')
            for n in literals
        ),
    )
    expected = [(literal, literal, '"2.50\\', "3.0") for literal in sorted(literals)]
    assert (
        values(parse_reviews(lines_df), "source_file", "asin", "summary", "title")
        == expected
    )


def test_unknown_fields_keep_their_json_types(spark):
    lines_df = make_review_lines_df(
        spark,
        (
            "a.json",
            '{"vote": "5", "Vote": 5, "tags": ["a"], "gone": null, "say": "\\""}',
        ),
    )
    expected = [
        ("Vote", None, "5"),
        ("say", '"', '"\\""'),
        ("tags", None, '["a"]'),
        ("vote", "5", '"5"'),
    ]
    assert (
        values(unknown_fields(parse_reviews(lines_df, keep_unknown=True))) == expected
    )


def test_keep_unknown_populates_extra_fields(spark):
    row = parse_review_line(
        spark,
        '{"asin": "P1", "style": {"size": "L"}, "vote": 1, "vote": 2}',
        keep_unknown=True,
    )
    assert row.extra_fields == {"style": '{"size":"L"}', "vote": "2"}


def test_reads_plain_and_gzip_input_from_file_or_directory(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"asin": "P1"}\r\n\n{"asin": "P2"}')
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(b'{"asin": "P3"}\n'))
    assert values(read_reviews(spark, str(tmp_path)), "asin") == ["P1", "P2", "P3"]
    assert values(read_reviews(spark, str(tmp_path / "b.json.gz")), "asin") == ["P3"]
    assert values(read_lines(spark, str(tmp_path), large_gzip_bytes=1)) == values(
        read_lines(spark, str(tmp_path))
    )


def test_unpack_archive_restores_source_files(spark, tmp_path):
    unpack_archive(
        make_review_lines_df(
            spark, ("a b%.json", "2"), ("c.json.gz", "é"), ("a b%.json", "1")
        ),
        str(tmp_path),
    )
    assert files.list_children(spark, str(tmp_path)) == ["a b%.json", "c.json.gz"]
    assert (tmp_path / "a b%.json").read_text() == "2\n1\n"
    assert gzip.decompress((tmp_path / "c.json.gz").read_bytes()).decode() == "é\n"


def test_hidden_and_special_file_names_round_trip(spark, tmp_path):
    lines = [
        (name, "{}")
        for name in (
            "_late.json",
            ".a+b%41.json.gz",
            "escaped~_late.json",
            "12:00.json",
        )
    ]
    unpack_archive(make_review_lines_df(spark, *lines), str(tmp_path))
    assert values(read_lines(spark, str(tmp_path))) == sorted(lines)


def test_preview_preserves_line_order_across_chunks_and_input_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = [
        ("long.json", f'{{"asin": "P{n}"}}' if n % 40 == 0 else " " * 30)
        for n in range(400)
    ]
    unpack_archive(
        make_review_lines_df(spark, *lines, ("blank.json", ""), ("short.json.gz", "{")),
        str(tmp_path),
        piece_bytes=3_000,
    )
    assert values(
        preview_feed(spark, str(tmp_path)),
        "source_file",
        "record_no",
        "asin",
        "file_records",
    ) == [
        *(("long.json", n + 1, f"P{40 * n}", 10) for n in range(5)),
        ("short.json.gz", 1, None, 1),
    ]


def test_unpack_archive_chunks_large_file_and_preserves_its_name(spark, tmp_path):
    lines_df = spark.range(5_000, numPartitions=8).selectExpr(
        "id AS line_id",
        "'huge.json.gz' AS source_file",
        "sha2(string(id), 256) AS line_text",
    )
    unpack_archive(lines_df, str(tmp_path), piece_bytes=20_000)
    assert len(list(tmp_path.rglob("huge.json.gz"))) > 1
    assert values(read_lines(spark, str(tmp_path))) == values(lines_df.drop("line_id"))


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="not a plain file name"):
        unpack_archive(
            make_review_lines_df(spark, ("a/../../b.json", "{}")), str(tmp_path)
        )


def test_required_fields_check_reports_every_missing_field(spark):
    lines_df = make_review_lines_df(
        spark, ("a.json", '{"asin": null, "overall": 1}'), ("b.json", '{"Asin": 1}')
    )
    require_fields_per_file(
        lines_df.where("source_file = 'a.json'"), ["asin", "overall"]
    )
    with pytest.raises(QualityGateError, match=r"asin .*b\.json.*overall .*b\.json"):
        require_fields_per_file(lines_df, ["asin", "overall"])


@pytest.mark.parametrize("partition_by", [(), ("part",), ("name", "part")])
def test_empty_table_preserves_schema(spark, tmp_path, partition_by):
    empty_df = spark.range(0).selectExpr("id", "'x' AS name", "int(id) AS part")
    table = Table(spark, str(tmp_path / "table"), partition_by)
    assert not table.exists()
    table.overwrite(empty_df)
    assert (table.read().dtypes, table.read().count()) == (empty_df.dtypes, 0)


def test_edit_rewrites_only_files_with_deleted_rows(spark, numbers, journal):
    append_only_partition_files = stored_files(f"{numbers.path}/part=2")
    with journal.update() as update:
        added_df = spark.sql("VALUES (7L, 1), (8L, 2), (9L, 7) AS t(id, part)")
        edit = update.edit(
            numbers, remove=spark.sql("VALUES 0L, 3L, 1L AS t(id)"), add=added_df
        )
        assert values(edit.removed()) == [(0, 0), (1, 1), (3, 0)] and values(
            edit.added()
        ) == values(added_df)
    assert values(numbers.read()) == [(2, 2), (4, 1), (5, 2), (7, 1), (8, 2), (9, 7)]
    assert edit.removed_rows == 3
    assert stored_files(f"{numbers.path}/part=2") > append_only_partition_files
    assert sorted(path.name for path in Path(numbers.path).parent.iterdir()) == [
        "_retired",
        "journal",
        "numbers",
    ]


def test_partitions_with_null_or_escaped_values_can_be_emptied(
    spark, tmp_path, journal
):
    table = Table(spark, str(tmp_path / "table"), ("name",))
    table.overwrite(
        spark.sql("VALUES (0L, 'a=b/c%'), (1L, NULL), (2L, 'kept') AS t(id, name)")
    )
    with journal.update() as update:
        update.edit(table, remove=spark.range(2))
    assert values(table.read()) == [(2, "kept")]


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_schema_evolves_twice_and_persists_after_deleting_all_rows(
    spark, tmp_path, journal, partition_by
):
    table = Table(spark, str(tmp_path / "table"), partition_by)
    for columns in (
        "1L AS id",
        "2L AS id, 'x' AS a",
        "3L AS id, 0.5D AS b",
        "4L AS id",
    ):
        with journal.update() as update:
            update.edit(table, add=spark.sql(f"SELECT {columns}, 0 AS part"))
    expected = [(1, None, None), (2, "x", None), (3, None, 0.5), (4, None, None)]
    assert values(spark.read.parquet(table.path), "id", "a", "b") == expected

    with pytest.raises(
        ValueError, match="another type .*: a"
    ), journal.update() as update:
        update.edit(table, add=spark.sql("SELECT 5L AS id, 7 AS a, 0 AS part"))
    with journal.update() as update:
        update.edit(table, remove=spark.range(9))
    assert values(table.read(), "id", "a", "b", "part") == []


def test_compaction_preserves_rows_skips_compact_partitions_and_recovers_from_crash(
    spark, tmp_path, journal
):
    table = Table(spark, str(tmp_path / "table"))
    target_bytes = 40_000
    df = spark.range(3_000, numPartitions=30).selectExpr(
        "id", "sha2(string(id), 256) text", "int(id < 50) part"
    )
    df.write.partitionBy("part").parquet(table.path)
    compact_partition_files = stored_files(f"{table.path}/part=1")

    with stopping_at_move(9):
        compact(table, journal, target_bytes)
    compact(table, journal, target_bytes)

    file_sizes = values(list_data_files(table).where("part = 0"), "bytes")
    assert (
        1 < len(file_sizes) <= 2 * sum(file_sizes) / target_bytes
        and max(file_sizes) <= 2 * target_bytes
    )
    assert (
        values(table.read()) == values(df)
        and stored_files(f"{table.path}/part=1") == compact_partition_files
    )
    assert compact(table, journal, target_bytes) == 0


def test_failed_update_leaves_table_unchanged(spark, numbers, journal):
    files_before = stored_files(numbers.path)
    with pytest.raises(QualityGateError), journal.update("doomed") as update:
        update.edit(numbers, remove=spark.range(6))
        raise QualityGateError("stop")
    journal.recover()
    assert stored_files(numbers.path) == files_before
    assert not journal.is_finished("doomed")


@pytest.mark.parametrize("fatal_move", range(2, 7))
def test_recovery_completes_commit_interrupted_at_any_step(
    spark, tmp_path, numbers, journal, fatal_move
):
    other_table = Table(spark, str(tmp_path / "other"))
    with stopping_at_move(fatal_move), journal.update("both") as update:
        update.edit(
            numbers,
            remove=spark.range(1),
            add=spark.sql("VALUES (6L, 0), (7L, 1) AS t(id, part)"),
        )
        update.edit(other_table, add=spark.sql("SELECT 0L AS id"))
    assert not journal.is_finished("both")

    journal.recover()
    assert (values(numbers.read(), "id"), values(other_table.read(), "id")) == (
        list(range(1, 8)),
        [0],
    )
    with pytest.raises(ValueError, match="already been made"), journal.update("both"):
        pass


def test_move_partitions_raises_on_missing_source_directory(spark, tmp_path, numbers):
    with pytest.raises(FileNotFoundError):
        files.move_partitions(spark, str(tmp_path / "vanished"), numbers.path)


def test_staging_uses_checkpoint_directory_and_cleans_up(spark):
    with Staging(spark, "test") as staging:
        path = staging.write(spark.range(3))
        assert path.startswith(scratch_root(spark)) and files.exists(spark, path)
    assert not files.exists(spark, str(Path(path).parent))


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = IterationCheckpoint(spark, "counting")
    state_df = spark.range(1)
    entries_before = set(files.list_children(spark, scratch_root(spark)))
    for _ in range(3):
        state_df = checkpoint.advance(state_df.selectExpr("id + 1 AS id"))
    assert values(state_df, "id") == [3]
    assert (
        sum(
            "-counting-" in name
            for name in set(files.list_children(spark, scratch_root(spark)))
            - entries_before
        )
        == 1
    )


def test_package_is_shipped_to_executors_as_single_archive(spark):
    ship_package(spark)
    ship_package(spark)
    executor_sys_path = (
        spark.sparkContext.parallelize([0], 1).flatMap(lambda _: sys.path).collect()
    )
    (archive,) = [
        entry for entry in executor_sys_path if Path(entry).match("starsift-*.zip")
    ]
    assert "starsift/functions/sentiment.py" in zipfile.ZipFile(archive).namelist()
