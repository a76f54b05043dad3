"""The command line. Master, memory and ``spark.checkpoint.dir`` come from Spark's own configuration."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from starsift.catalog import get_all_queries
from starsift.operators.gates import QualityGateError
from starsift.operators.lexicon import Lexicon, load_lexicon, default_lexicon
from starsift.operators.lineage import Run
from starsift.plans import inspection
from starsift.plans.audit import audit_gold
from starsift.plans.cycle import run_update_cycle
from starsift.plans.erasure import erase_reviewers
from starsift.plans.incremental import load_batch, load_files
from starsift.plans.merge import merge_changes
from starsift.plans.refresh import DEFAULT_CATEGORY, publish_gold, refresh
from starsift.plans.replay import replay_quarantine
from starsift.plans.reports import REPORTS, run_reports
from starsift.plans.rescore import rescore
from starsift.quality.fields import require_fields_per_file, schema_drift
from starsift.sources.compaction import TARGET_BYTES, compact
from starsift.sources.json_feed import read_lines
from starsift.sources.lakehouse import FLAT_LAYOUT, MONTHLY_LAYOUT, Lakehouse

_LAYERS = ("bronze", "silver", "gold", "quarantine")
_LAYOUTS = {"flat": FLAT_LAYOUT, "monthly": MONTHLY_LAYOUT}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a quality gate failed, otherwise 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "lakehouse" in args and not all(_resolve_layer_paths(args)):
        parser.error("give --lakehouse, or a path for each of the four layers")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        args.command(SparkSession.builder.appName("starsift").getOrCreate(), args)
    except QualityGateError as error:
        print(f"Stopped at a quality gate. {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all layers from JSON files."""
    run = Run(args.input_path, args.run_id)
    summary = refresh(
        _create_lakehouse(spark, args),
        run,
        args.category,
        _lexicon(spark, args),
        args.keep_unknown,
    )
    print(json.dumps(asdict(summary)))


def _check(spark: SparkSession, args: Namespace) -> None:
    """List the unknown fields in JSON files, and fail if any file is missing a required field."""
    lines = read_lines(spark, args.input_path)
    _write_or_show(schema_drift(lines).where("NOT is_known"), args)
    require_fields_per_file(lines)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show the first records of each JSON file in the bronze schema."""
    _write_or_show(inspection.preview_feed(spark, args.input_path), args)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load a numbered batch of Parquet records or JSON files into the lakehouse."""
    run = Run(args.input_path, args.run_id, batch_no=args.batch_no)
    load_args = _create_lakehouse(spark, args), run, _lexicon(spark, args)
    if args.format == "json":
        loaded = load_files(*load_args, args.category or DEFAULT_CATEGORY)
    else:
        loaded = load_batch(
            spark.read.parquet(run.source), *load_args, category=args.category
        )
    print(json.dumps({"batch_no": run.batch_no, "loaded": loaded}))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet change feed into the lakehouse."""
    run = Run(args.input_path, args.run_id, batch_no=args.batch_no)
    merge_changes(
        spark.read.parquet(run.source),
        _create_lakehouse(spark, args),
        run,
        _lexicon(spark, args),
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Repair the dates of quarantined reviews and release those that pass validation."""
    lakehouse = _create_lakehouse(spark, args)
    outcomes = replay_quarantine(
        lakehouse, Run(lakehouse.quarantine_path, args.run_id), _lexicon(spark, args)
    )
    _write_or_show(outcomes, args)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Delete all rows for the reviewers listed in a Parquet table's reviewer_id column."""
    print(
        json.dumps(
            erase_reviewers(
                spark.read.parquet(args.input_path), _create_lakehouse(spark, args)
            )
        )
    )


def _cycle(spark: SparkSession, args: Namespace) -> None:
    """Apply erasures, load a Parquet batch and merge a change feed as one idempotent job."""
    run = Run(args.input_path, args.run_id, batch_no=args.batch_no)
    inputs = map(
        spark.read.parquet, (args.erasures_path, args.input_path, args.changes_path)
    )
    run_update_cycle(
        *inputs, _create_lakehouse(spark, args), run, _lexicon(spark, args)
    )


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore the stored reviews with another lexicon and update the gold layer."""
    print(
        json.dumps(
            {
                "changed_reviews": rescore(
                    _create_lakehouse(spark, args), _lexicon(spark, args)
                )
            }
        )
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by updates and print how many each table had."""
    lakehouse = _create_lakehouse(spark, args)
    tables = {
        name: table
        for name, table in inspection.all_tables(lakehouse).items()
        if not table.is_streamed()
    }
    print(
        json.dumps(
            {
                name: compact(table, lakehouse.journal, args.target_bytes)
                for name, table in tables.items()
            }
        )
    )


def _audit(spark: SparkSession, args: Namespace) -> None:
    """List the mart rows that are missing, extra or stale relative to the silver layer."""
    _write_or_show(audit_gold(_create_lakehouse(spark, args)), args)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six marts from the silver layer."""
    publish_gold(_create_lakehouse(spark, args))


def _status(spark: SparkSession, args: Namespace) -> None:
    """Show which tables exist and their row counts."""
    _write_or_show(
        inspection.row_counts(inspection.all_tables(_create_lakehouse(spark, args))),
        args,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined SQL report against the gold layer."""
    _write_or_show(run_reports(spark, args.gold_path)[args.name], args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a directory of Parquet feed tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.tables), args)


def _build_parser() -> ArgumentParser:
    source, layers, scoring, output = (ArgumentParser(add_help=False) for _ in range(4))
    source.add_argument("--input-path", required=True, help="a file or folder")
    layers.add_argument(
        "--lakehouse", help="the folder for layers without a path of their own"
    )
    for layer in _LAYERS:
        layers.add_argument(f"--{layer}-path")
    layers.add_argument(
        "--layout",
        choices=_LAYOUTS,
        default="monthly",
        help="of new tables (default: monthly)",
    )
    scoring.add_argument("--run-id", help="default: a fresh one")
    scoring.add_argument(
        "--lexicon",
        help="Parquet with word, polarity and intensity (default: built in)",
    )
    output.add_argument(
        "--output",
        help="a new Parquet folder for all rows (default: show the first ones)",
    )

    parser = ArgumentParser(
        prog="starsift", description="Turn noisy review feeds into trusted tables."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh_parser = add_command("refresh", _refresh, source, layers, scoring)
    refresh_parser.add_argument(
        "--category", default=DEFAULT_CATEGORY, help="given to every record"
    )
    refresh_parser.add_argument(
        "--keep-unknown",
        action="store_true",
        help="keep other JSON fields in extra_fields",
    )
    add_command("check", _check, source, output)
    add_command("preview", _preview, source, output)
    load_parser = add_command("load", _load, source, layers, scoring)
    load_parser.add_argument("--batch-no", type=int, required=True)
    load_parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    load_parser.add_argument("--category", help="given to every record")
    add_command("merge", _merge, source, layers, scoring).add_argument(
        "--batch-no", type=int, default=0
    )
    add_command("replay", _replay, layers, scoring, output)
    add_command("erase", _erase, source, layers)
    cycle_parser = add_command("cycle", _cycle, source, layers, scoring)
    cycle_parser.add_argument("--batch-no", type=int, required=True)
    cycle_parser.add_argument("--erasures-path", required=True)
    cycle_parser.add_argument("--changes-path", required=True)
    add_command("rescore", _rescore, layers).add_argument(
        "--lexicon", required=True, help="Parquet, as for refresh"
    )
    add_command("compact", _compact, layers).add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES
    )
    add_command("audit", _audit, layers, output)
    add_command("publish", _publish, layers)
    add_command("status", _status, layers, output)
    report_parser = add_command("report", _report, output)
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument("--gold-path", required=True)
    query_parser = add_command("query", _query, output)
    query_parser.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--tables",
        required=True,
        help="the folder that holds raw_reviews.parquet and the rest",
    )
    return parser


def _resolve_layer_paths(args: Namespace) -> list[str | None]:
    root = args.lakehouse
    return [
        getattr(args, f"{layer}_path") or (root and f"{root}/{layer}")
        for layer in _LAYERS
    ]


def _create_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, *_resolve_layer_paths(args), _LAYOUTS[args.layout])


def _lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    return (
        load_lexicon(spark.read.parquet(args.lexicon))
        if args.lexicon
        else default_lexicon()
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)
