"""Backfill sentiment scores in the stored layers with an updated lexicon, without re-ingesting the feed."""

from starsift.operators.curation import score_sentiment
from starsift.operators.lexicon import Lexicon
from starsift.plans.restate import restate_marts
from starsift.sources.edits import Edit
from starsift.sources.journal import Update
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.tables import Table


def rescore(lakehouse: Lakehouse, lexicon: Lexicon) -> int:
    """Recompute sentiment scores and return the number of curated reviews that changed.

    Silver, enriched quarantine rows and existing marts are modified in one restartable update. Apart from lineage,
    the result matches a full refresh with this lexicon. Files with no score changes are not rewritten.
    """
    with lakehouse.journal.update() as update:
        if lakehouse.quarantine.exists():
            _rescore(
                update, lakehouse.quarantine, ["review_id", "rejection_reason"], lexicon
            )
        silver_edit = _rescore(update, lakehouse.silver, ["review_id"], lexicon)
        restate_marts(update, lakehouse, silver_edit)
    return silver_edit.removed_rows


def _rescore(
    update: Update, table: Table, key_cols: list[str], lexicon: Lexicon
) -> Edit:
    scored = (
        table.read()
        .where("sentiment_score IS NOT NULL")
        .withColumnRenamed("sentiment_score", "_old_score")
    )
    changed = update.stage(
        score_sentiment(scored, lexicon)
        .where("sentiment_score != _old_score")
        .drop("_old_score")
    )
    return update.edit(table, changed.select(*key_cols), changed)
