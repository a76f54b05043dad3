"""Incrementally update the gold marts from the rows that changed in silver.

Summary marts round their averages, so the exact totals are stored separately. Each edit subtracts removed rows
from those totals and adds inserted rows, then recomputes the affected groups of each summary from the new totals.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starsift.concurrency import run_concurrently
from starsift.operators import marts
from starsift.operators.joins import adaptive_semi_join
from starsift.sources.edits import Edit
from starsift.sources.journal import Update
from starsift.sources.lakehouse import Lakehouse

_MART_INPUTS = (*marts.FACT_COLUMNS, "product_title", "keyword_theme")


def restate_marts(update: Update, lakehouse: Lakehouse, silver_edit: Edit) -> None:
    """Recompute only the groups affected by ``silver_edit`` in each existing mart.

    Groups with no remaining reviews are deleted. The marts are published in the same update as silver.
    """
    stored = [name for name in marts.MARTS if lakehouse.mart(name).exists()]
    if not stored:
        return
    removed, added = (
        df.select(*_MART_INPUTS) for df in (silver_edit.removed(), silver_edit.added())
    )
    changes = update.stage(
        removed.withColumn("sign", lit(-1)).union(added.withColumn("sign", lit(1)))
    )
    if changes.isEmpty():
        return

    def restate_fact() -> None:
        if "fact_reviews" in stored:
            old_ids = changes.where("sign < 0").select("review_id")
            new_rows = changes.where("sign > 0")
            update.edit(
                lakehouse.mart("fact_reviews"), old_ids, marts.fact_reviews(new_rows)
            )

    summary_tasks = (
        partial(_restate_summaries, update, lakehouse, name, stored, changes)
        for name in marts.TOTALS
    )
    run_concurrently(lakehouse.spark, restate_fact, *summary_tasks)


def _restate_summaries(
    update: Update,
    lakehouse: Lakehouse,
    totals: str,
    stored: list[str],
    changes: DataFrame,
) -> None:
    summaries = {
        name: summary
        for name, summary in marts.get_summaries(totals).items()
        if name in stored
    }
    if not summaries:
        return
    table = lakehouse.totals(totals)
    grain = marts.TOTALS[totals]
    deltas = update.stage(marts.totals(changes, grain, col("sign")))
    delta_count = deltas.count()
    if table.exists() and not (old_totals := table.read()).isEmpty():
        affected = adaptive_semi_join(
            old_totals, deltas.select(*grain), delta_count
        ).unionByName(deltas)
        update.edit(table, deltas.select(*grain), marts.roll_up_totals(affected, grain))
    else:
        # The mart was written without its totals, or silver has since been rebuilt. Backfill the totals once.
        old_totals = update.stage(marts.totals(lakehouse.silver.read(), grain))
        update.edit(
            table, add=marts.roll_up_totals(old_totals.unionByName(deltas), grain)
        )

    for name, summary in summaries.items():
        group_keys = deltas.select(*summary.grain).distinct()
        restated = summary.of_totals(
            adaptive_semi_join(old_totals, group_keys, delta_count).unionByName(deltas)
        )
        update.edit(lakehouse.mart(name), group_keys, restated)
