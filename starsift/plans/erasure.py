"""Process erasure requests by deleting all records for the given reviewers."""

import logging

from pyspark.sql import DataFrame

from starsift.operators.joins import anti_join
from starsift.plans.restate import restate_marts
from starsift.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


def erase_reviewers(requests_df: DataFrame, lakehouse: Lakehouse) -> dict[str, int]:
    """Delete all rows for each ``reviewer_id`` in ``requests_df`` and return the deleted row count per layer.

    Ids must match exactly, and nulls never match. All layers change in one restartable update, and only files
    with matching rows are rewritten. Existing marts also contain reviewer ids, so they are restated. The erased ids
    are persisted so that later refreshes, loads and merges exclude their records.

    Replaced files still contain the rows. The erasure is permanent only once the ``_retired`` directories are emptied.
    """
    layers = {
        "bronze": (lakehouse.bronze, "reviewer_id"),
        "silver": (lakehouse.silver, "user_id"),
        "quarantine": (lakehouse.quarantine, "user_id"),
        "rejected_changes": (lakehouse.rejected_changes, "user_id"),
    }
    with lakehouse.journal.update() as update:
        reviewers_df = update.stage(
            requests_df.select("reviewer_id").dropna().distinct()
        )
        update.edit(
            lakehouse.erased_reviewers, add=exclude_erased(reviewers_df, lakehouse)
        )
        edits = {
            layer: update.edit(table, remove=reviewers_df.toDF(id_col))
            for layer, (table, id_col) in layers.items()
            if table.exists()
        }
        if "silver" in edits:
            restate_marts(update, lakehouse, edits["silver"])
    removed_counts = {layer: edit.removed_rows for layer, edit in edits.items()}
    log.info("Erased rows per layer: %s", removed_counts)
    if any(removed_counts.values()):
        log.warning(
            "Empty the _retired folders beside the tables to make the erasure final"
        )
    return removed_counts


def exclude_erased(df: DataFrame, lakehouse: Lakehouse) -> DataFrame:
    """Drop records whose ``reviewer_id`` has been erased from this lakehouse."""
    erased_table = lakehouse.erased_reviewers
    return (
        anti_join(df, erased_table.read())
        if "reviewer_id" in df.columns and erased_table.exists()
        else df
    )
