"""Merge a change data capture (CDC) feed of upserts and deletes into the silver table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from starsift.operators.curation import (
    curated,
    enrich,
    is_duplicate,
    filter_rejected,
    screen,
)
from starsift.operators.gates import require_columns
from starsift.operators.joins import anti_join, adaptive_semi_join
from starsift.operators.lexicon import Lexicon
from starsift.operators.lineage import Run, add_lineage
from starsift.operators.ordering import top_per_group
from starsift.plans.erasure import exclude_erased
from starsift.plans.restate import restate_marts
from starsift.sources.journal import Update
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.tables import Table

CHANGE_COLUMNS = ("change_id", "change_type", "changed_at")
UNKNOWN_CHANGE_TYPE = "unknown_change_type"


def merge_changes(
    changes_df: DataFrame, lakehouse: Lakehouse, run: Run, lexicon: Lexicon
) -> None:
    """Apply each review's latest delete or valid upsert, and restate any existing marts.

    A change is a raw record with ``change_id``, ``change_type`` and ``changed_at``. Invalid upserts and
    unknown change types go to ``lakehouse.rejected_changes``. Applied changes are recorded in
    ``lakehouse.applied_changes`` with their ``row_state``, so that a late-arriving older change cannot
    overwrite them. Changes for erased reviewers are ignored. All tables are updated together, and the merge
    is idempotent: replaying a feed, under any run, modifies no files.
    """
    require_columns(changes_df, CHANGE_COLUMNS)
    with lakehouse.journal.update() as update:
        screened_df = update.stage(
            _screen_changes(exclude_erased(changes_df, lakehouse), run)
        )
        _quarantine_changes(
            update, lakehouse.rejected_changes, filter_rejected(screened_df)
        )

        valid_df = curated(screened_df)
        ids_df = valid_df.select("review_id")
        change_count = valid_df.count()
        latest_df = top_per_group(
            valid_df, ["review_id"], [desc("changed_at"), desc("change_id")], 1, "_rank"
        )
        if lakehouse.applied_changes.exists():
            latest_df = _exclude_superseded(
                latest_df,
                adaptive_semi_join(
                    lakehouse.applied_changes.read(), ids_df, change_count
                ),
            )
        existing_df = adaptive_semi_join(lakehouse.silver.read(), ids_df, change_count)
        resolved_df = update.stage(
            enrich(_with_row_state(latest_df.drop("_rank"), existing_df), lexicon)
        )

        change_log_df = resolved_df.select(
            "review_id", *CHANGE_COLUMNS, "row_state", "batch_no"
        )
        update.edit(
            lakehouse.applied_changes,
            remove=change_log_df.select("review_id"),
            add=change_log_df,
        )
        upserts_df = resolved_df.where("change_type = 'upsert'").drop(
            *CHANGE_COLUMNS, "row_state"
        )
        silver_edit = update.edit(
            lakehouse.silver, remove=resolved_df.select("review_id"), add=upserts_df
        )
        restate_marts(update, lakehouse, silver_edit)


def open_rejections(lakehouse: Lakehouse) -> DataFrame:
    """Return non-duplicate quarantined records that have not been superseded by an applied change."""
    quarantined_df = lakehouse.quarantine.read().where(~is_duplicate())
    if not lakehouse.applied_changes.exists():
        return quarantined_df
    return anti_join(
        quarantined_df, lakehouse.applied_changes.read().select("review_id")
    )


def _screen_changes(changes_df: DataFrame, run: Run) -> DataFrame:
    change_type = col("change_type")
    reason = when(change_type == "upsert", col("rejection_reason")).when(
        change_type == "delete", None
    )
    screened_df = screen(changes_df, run.today).withColumn(
        "rejection_reason", reason.otherwise(UNKNOWN_CHANGE_TYPE)
    )
    return add_lineage(screened_df, run).withColumn("batch_no", lit(run.batch_no))


def _quarantine_changes(update: Update, table: Table, rejected_df: DataFrame) -> None:
    rejected_df = rejected_df.dropDuplicates(["change_id"])
    if table.exists():
        rejected_df = anti_join(rejected_df, table.read().select("change_id"))
    update.edit(table, add=rejected_df)


def _exclude_superseded(latest_df: DataFrame, applied_df: DataFrame) -> DataFrame:
    applied_versions_df = applied_df.selectExpr(
        "review_id AS applied_id", "struct(changed_at, change_id) AS applied"
    )
    is_superseded = expr(
        "review_id = applied_id AND struct(changed_at, change_id) <= applied"
    )
    return latest_df.join(applied_versions_df.hint("merge"), is_superseded, "left_anti")


def _with_row_state(latest_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    existing_df = silver_df.select(
        "review_id", "first_batch", lit(True).alias("was_stored")
    )
    row_state = when(col("change_type") == "delete", "deleted").when(
        col("was_stored"), "updated"
    )
    columns = {
        "row_state": row_state.otherwise("inserted"),
        "first_batch": coalesce("first_batch", "batch_no"),
    }
    return (
        latest_df.join(existing_df.hint("merge"), "review_id", "left")
        .withColumns(columns)
        .drop("was_stored")
    )
