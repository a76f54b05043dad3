"""Full refresh of bronze, silver, quarantine and the six gold marts from raw records.

Each stage reads the persisted output of the previous one, so JSON parsing and validation each run once.
Quality gates run before the writes they protect, so a bad feed leaves the last good tables readable.
Every stage fully overwrites its tables, so an interrupted refresh can be recovered by rerunning it.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starsift.concurrency import run_concurrently
from starsift.operators import gates, marts
from starsift.operators.conform import REQUIRED_COLUMNS
from starsift.operators.curation import classify, curated, filter_rejected, screen
from starsift.operators.joins import union_all
from starsift.operators.lexicon import Lexicon, default_lexicon
from starsift.operators.lineage import Run, add_lineage
from starsift.plans.erasure import exclude_erased
from starsift.quality.fields import require_feed_fields
from starsift.sources.edits import STAGED_FILE_ROWS, mark_in_place, split_marked
from starsift.sources.files import require_disjoint
from starsift.sources.json_feed import read_lines, read_reviews
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.scratch import Staging
from starsift.sources.tables import CODEC, NULL_PARTITION, Table

log = logging.getLogger(__name__)

DEFAULT_CATEGORY = "electronics"

# Up to this record count, a full shuffle is cheaper than finding the duplicates first.
SMALL_FEED = 100_000


@dataclass(frozen=True)
class RunSummary:
    """Row counts for a run: source, curated, and rejected by reason."""

    run_id: str
    source_rows: int
    curated_rows: int
    rejections: dict[str, int]


def refresh(
    lakehouse: Lakehouse,
    run: Run,
    category: str = DEFAULT_CATEGORY,
    lexicon: Lexicon | None = None,
    keep_unknown: bool = False,
) -> RunSummary:
    """Rebuild all layers from the JSON file or directory at ``run.source``.

    ``category`` is assigned to every record. If ``lexicon`` is omitted, the default lexicon is used for scoring.
    """
    bronze = ingest(lakehouse, run, keep_unknown)
    _require_fields_in_feed(bronze, run.source)
    summary = build_silver(
        bronze, lakehouse, run, lexicon or default_lexicon(), category
    )
    publish_gold(lakehouse)
    return summary


def refresh_from_records(
    records: DataFrame, lakehouse: Lakehouse, run: Run, lexicon: Lexicon
) -> RunSummary:
    """Rebuild all layers from parsed records that already have a category."""
    gates.require_columns(records, REQUIRED_COLUMNS)
    summary = build_silver(
        write_bronze(records, lakehouse, run), lakehouse, run, lexicon
    )
    publish_gold(lakehouse)
    return summary


def ingest(lakehouse: Lakehouse, run: Run, keep_unknown: bool = False) -> DataFrame:
    """Overwrite bronze with all lines under ``run.source``, including malformed ones, and return the stored rows."""
    require_disjoint(lakehouse.spark, {"input": run.source, **lakehouse.paths})
    return write_bronze(
        read_reviews(lakehouse.spark, run.source, keep_unknown), lakehouse, run
    )


def write_bronze(records: DataFrame, lakehouse: Lakehouse, run: Run) -> DataFrame:
    """Exclude erased reviewers, add lineage columns, overwrite bronze, and return the stored rows."""
    lakehouse.journal.recover()
    return lakehouse.bronze.overwrite(
        add_lineage(exclude_erased(records, lakehouse), run)
    )


def triage(
    records: DataFrame, run: Run, lexicon: Lexicon | None, category: str | None = None
) -> DataFrame:
    """Classify each record for silver or quarantine, adding lineage and retaining its raw fields.

    ``batch_no`` is the batch that wrote the row; ``first_batch`` is the earliest batch containing any copy of it.
    """
    classified = add_lineage(
        classify(screen(records, run.today, category), lexicon, _is_large(records)), run
    )
    return classified.withColumns(
        dict.fromkeys(("batch_no", "first_batch"), lit(run.batch_no))
    )


def pass_gates(records: DataFrame, triaged: DataFrame, run: Run) -> RunSummary:
    """Return the run summary, or raise if row counts do not reconcile or a curated row has a critical null."""
    source_rows, counts_by_reason, _ = run_concurrently(
        records.sparkSession,
        records.count,
        lambda: dict(triaged.groupBy("rejection_reason").count().collect()),
        lambda: gates.require_no_nulls({"silver": curated(triaged)}),
    )
    curated_rows = counts_by_reason.pop(None, 0)
    gates.require_balanced_counts(
        source_rows, curated_rows, sum(counts_by_reason.values())
    )
    return RunSummary(
        run.run_id, source_rows, curated_rows, dict(sorted(counts_by_reason.items()))
    )


def build_silver(
    records: DataFrame,
    lakehouse: Lakehouse,
    run: Run,
    lexicon: Lexicon | None,
    category: str | None = None,
) -> RunSummary:
    """Overwrite silver and quarantine from stored records, skipping enrichment if ``lexicon`` is None.

    Classified rows are staged next to silver, partitioned by rejection reason, so the quality gates validate the
    same files that get published. Tracking of previously applied batches and changes is reset.
    """
    spark, silver = lakehouse.spark, lakehouse.silver
    triaged = triage(records, run, lexicon, category)
    lakehouse.journal.recover()
    with Staging(spark, "triaged", CODEC) as staging:
        path = staging.path_beside(silver.path)
        partition_cols = ["rejection_reason", *silver.partition_by]
        curated_path = f"{path}/rejection_reason={NULL_PARTITION}"
        is_large = _is_large(records)
        if silver.partition_by and is_large:
            # Staged files take a third of the space of shuffle data, and can be partitioned by tasks of bounded size.
            staged = staging.stage(triaged, STAGED_FILE_ROWS)
            written = _overwrite_from_staged(
                replace(silver, path=curated_path), curated(staged)
            )
            triaged = union_all([filter_rejected(staged), written])
            publish_quarantine = partial(
                _overwrite_from_staged, lakehouse.quarantine, filter_rejected(staged)
            )
        else:
            if is_large:
                # A single write would sort each scan task's rows by rejection reason and spill to disk.
                filter_rejected(triaged).write.parquet(
                    path, partitionBy=partition_cols, compression=CODEC
                )
                curated(triaged).write.parquet(curated_path, compression=CODEC)
            else:
                to_write = (
                    triaged.hint("rebalance", *partition_cols)
                    if silver.partition_by
                    else triaged
                )
                to_write.write.parquet(
                    path, partitionBy=partition_cols, compression=CODEC
                )
            triaged = (
                spark.read.schema(triaged.schema)
                .parquet(path)
                .to(triaged.schema.toNullable())
            )
            publish_quarantine = partial(
                lakehouse.quarantine.overwrite, filter_rejected(triaged)
            )
        summary = pass_gates(records, triaged, run)

        def publish_silver() -> None:
            if summary.curated_rows:
                silver.replace_with(curated_path)
            else:
                silver.overwrite(curated(triaged))

        stale_tables = [lakehouse.applied_changes, *map(lakehouse.totals, marts.TOTALS)]
        run_concurrently(
            spark,
            publish_silver,
            publish_quarantine,
            *(table.clear for table in stale_tables),
        )
    lakehouse.journal.start_over()
    log.info("Stored silver and quarantine: %s", summary)
    return summary


def publish_gold(
    lakehouse: Lakehouse, mart_names: Collection[str] = tuple(marts.MARTS)
) -> None:
    """Rebuild the given marts (default: all) from silver; raise on critical nulls in silver or the fact table."""
    lakehouse.journal.recover()
    silver = lakehouse.silver.read()
    gates.require_no_nulls(
        {"silver": silver, "fact_reviews": marts.fact_reviews(silver)}
    )

    def publish_fact() -> None:
        if "fact_reviews" in mart_names:
            lakehouse.mart("fact_reviews").overwrite(marts.fact_reviews(silver))

    def publish_summary(name: str, totals: DataFrame) -> None:
        lakehouse.mart(name).overwrite(marts.SUMMARIES[name].of_totals(totals))

    def publish_aggregates(totals_name: str) -> None:
        if summary_names := [
            name for name in marts.get_summaries(totals_name) if name in mart_names
        ]:
            totals = lakehouse.totals(totals_name).overwrite(
                marts.totals(silver, marts.TOTALS[totals_name])
            )
            run_concurrently(
                lakehouse.spark,
                *(partial(publish_summary, name, totals) for name in summary_names),
            )

    run_concurrently(
        lakehouse.spark,
        publish_fact,
        *(partial(publish_aggregates, name) for name in marts.TOTALS),
    )


def _is_large(records: DataFrame) -> bool:
    return records.count() > SMALL_FEED


def _overwrite_from_staged(table: Table, staged: DataFrame) -> DataFrame:
    return table.overwrite(*split_marked(mark_in_place(staged, table.partition_by)))


def _require_fields_in_feed(bronze: DataFrame, input_path: str) -> None:
    """Check raw lines for required fields if no record is complete, as the schema reads missing fields as null."""
    if bronze.dropna(subset=REQUIRED_COLUMNS).isEmpty() and not bronze.isEmpty():
        require_feed_fields(read_lines(bronze.sparkSession, input_path))
