"""Load batches incrementally, producing the same result as a full refresh over all of them."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, struct

from starsift.concurrency import run_concurrently
from starsift.operators.curation import (
    curated,
    mark_as_duplicate,
    is_duplicate,
    filter_rejected,
)
from starsift.operators.dedupe import RANKING_COLUMNS, outranks
from starsift.operators.joins import (
    can_broadcast_keys,
    lookup,
    prefilter_by_keys,
    adaptive_semi_join,
    split_by_bloom_filter,
    union_all,
)
from starsift.operators.lexicon import Lexicon
from starsift.operators.lineage import Run, add_lineage
from starsift.plans.erasure import exclude_erased
from starsift.plans.merge import open_rejections
from starsift.plans.refresh import DEFAULT_CATEGORY, pass_gates, triage
from starsift.plans.restate import restate_marts
from starsift.sources.edits import IN_PLACE, STAGED_FILE_ROWS, mark_in_place
from starsift.sources.journal import Update
from starsift.sources.json_feed import read_reviews
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.scratch import Staging

log = logging.getLogger(__name__)


def load_batch(
    batch_df: DataFrame,
    lakehouse: Lakehouse,
    run: Run,
    lexicon: Lexicon,
    feed: str = "deliveries",
    category: str | None = None,
) -> bool:
    """Load batch ``run.batch_no`` into silver and quarantine; return False if already loaded since the last refresh.

    The batch is validated and deduplicated on its own, then deduplicated against the stored version of each review,
    valid or not. The lower-ranked record is marked as a duplicate. Earlier batches are never reread, and only files
    with removed rows are rewritten. Bronze and the marts are kept in sync if they exist. New source columns are added
    to the table schemas, and records from erased reviewers are excluded. ``category`` overrides the source category.
    """
    journal = lakehouse.journal
    update_name = f"{feed}-{run.batch_no}"
    journal.recover()
    if journal.is_finished(update_name):
        log.info("Skipping %s, which is already loaded", update_name)
        return False
    batch_df = exclude_erased(batch_df, lakehouse)
    with journal.update(update_name) as update:
        triaged = update.stage(
            triage(batch_df, run, lexicon, category), STAGED_FILE_ROWS
        )
        if lakehouse.bronze.exists() and not lakehouse.bronze.is_streamed():
            update.edit(lakehouse.bronze, add=add_lineage(batch_df, run))
        check_quality = partial(pass_gates, batch_df, triaged, run)
        if lakehouse.silver.exists():
            run_concurrently(
                lakehouse.spark,
                check_quality,
                partial(_merge_with_stored, update, lakehouse, triaged, run),
            )
        else:
            check_quality()
            update.edit(
                lakehouse.silver, add=curated(_mark_silver_in_place(triaged, lakehouse))
            )
            update.edit(lakehouse.quarantine, add=filter_rejected(triaged))
    return True


def load_files(
    lakehouse: Lakehouse, run: Run, lexicon: Lexicon, category: str = DEFAULT_CATEGORY
) -> bool:
    """Load the JSON files under ``run.source`` as a batch, preserving fields outside the known schema."""
    with Staging(lakehouse.spark, "delivery") as staging:
        batch_df = staging.stage(
            read_reviews(lakehouse.spark, run.source, keep_unknown=True)
        )
        return load_batch(batch_df, lakehouse, run, lexicon, category=category)


def _mark_silver_in_place(triaged: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Flag the staged rows that can be added to silver's partitions without a shuffle."""
    partition_cols = lakehouse.silver.as_stored().partition_by
    return (
        mark_in_place(triaged, ["rejection_reason", *partition_cols])
        if partition_cols
        else triaged
    )


def _merge_with_stored(
    update: Update, lakehouse: Lakehouse, triaged: DataFrame, run: Run
) -> None:
    quarantined_df = open_rejections(lakehouse)
    existing_df = union_all([lakehouse.silver.read(), quarantined_df])
    conflicts_df = update.stage(
        _resolve_conflicts(triaged.where(~is_duplicate()), existing_df).hint(
            "rebalance"
        )
    )
    superseded_df = conflicts_df.where("challenger_wins")
    conflict_count = conflicts_df.count()

    incoming_df = _join_conflict_outcomes(
        _mark_silver_in_place(triaged, lakehouse),
        conflicts_df.drop("rejection_reason"),
        conflict_count,
    )
    incoming_df = incoming_df.withColumn(
        "first_batch", least("first_batch", "holder_first_batch")
    )
    incoming_df = mark_as_duplicate(incoming_df, ~col("challenger_wins")).drop(
        "challenger_wins", "holder_first_batch"
    )

    silver_edit = update.edit(
        lakehouse.silver,
        curated(superseded_df).select("review_id"),
        curated(incoming_df),
    )
    quarantine_keys_df = filter_rejected(superseded_df).select(
        "review_id", "rejection_reason"
    )
    duplicates_df = union_all(
        [
            silver_edit.removed(),
            adaptive_semi_join(quarantined_df, quarantine_keys_df, conflict_count),
        ]
    )
    duplicates_df = mark_as_duplicate(duplicates_df, lit(True)).withColumn(
        "batch_no", lit(run.batch_no)
    )
    update.edit(
        lakehouse.quarantine,
        remove=quarantine_keys_df,
        add=union_all([filter_rejected(incoming_df).drop(IN_PLACE), duplicates_df]),
    )
    restate_marts(update, lakehouse, silver_edit)


def _join_conflict_outcomes(
    triaged: DataFrame, conflicts_df: DataFrame, conflict_count: int
) -> DataFrame:
    """Left-join conflict outcomes to the incoming rows, avoiding a shuffle for nearly all rows without a conflict."""
    if can_broadcast_keys(conflict_count):
        return lookup(triaged, conflicts_df, ["review_id"], table_rows=conflict_count)
    candidates_df, unmatched_df = split_by_bloom_filter(
        triaged, conflicts_df, ["review_id"], conflict_count
    )
    # The join shuffles co-located rows, so their in-place flag no longer applies.
    return union_all(
        [
            lookup(
                candidates_df.drop(IN_PLACE), conflicts_df.hint("merge"), ["review_id"]
            ),
            unmatched_df,
        ]
    )


def _resolve_conflicts(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """For each review in both inputs, return which record ranks higher and the existing reason and first batch."""
    ranking_key = struct(*RANKING_COLUMNS)
    incoming_count = incoming_df.count()
    existing_df = prefilter_by_keys(
        existing_df, incoming_df.select("review_id"), incoming_count
    )
    incoming_df = prefilter_by_keys(
        incoming_df, existing_df.select("review_id"), incoming_count
    )
    return (
        existing_df.select(
            "review_id", "rejection_reason", "first_batch", ranking_key.alias("holder")
        )
        .join(
            incoming_df.select("review_id", ranking_key.alias("challenger")),
            "review_id",
        )
        .select(
            "review_id",
            "rejection_reason",
            col("first_batch").alias("holder_first_batch"),
            outranks(col("challenger"), col("holder")).alias("challenger_wins"),
        )
    )
