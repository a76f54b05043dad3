"""Reprocess quarantined reviews after repairing their dates."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from starsift.concurrency import run_concurrently
from starsift.functions.times import epoch_to_date, end_of_day_epoch
from starsift.operators.conform import clean_attributes
from starsift.operators.curation import curated, enrich_eligible, filter_rejected
from starsift.operators.lexicon import Lexicon
from starsift.operators.lineage import Run
from starsift.operators.rules import first_violation, review_rules
from starsift.plans.merge import open_rejections
from starsift.plans.restate import restate_marts
from starsift.sources.lakehouse import Lakehouse
from starsift.sources.scratch import checkpoint


def repair_dates(reviews: DataFrame, today: date) -> DataFrame:
    """Replace a null or future ``review_date`` with the date from ``unix_review_time``, if that is in range.

    The ``repaired`` column flags the updated rows. The review ID is unchanged.
    """
    has_valid_epoch = col("unix_review_time").between(1, end_of_day_epoch(today))
    has_invalid_date = isnull("review_date") | (col("review_date") > lit(today))
    repaired_date = when(col("repaired"), epoch_to_date(col("unix_review_time")))
    flagged = reviews.withColumn(
        "repaired", (has_invalid_date & has_valid_epoch).eqNullSafe(True)
    )
    return clean_attributes(
        flagged.withColumn("review_date", coalesce(repaired_date, "review_date"))
    )


def replay_quarantine(lakehouse: Lakehouse, run: Run, lexicon: Lexicon) -> DataFrame:
    """Repair and revalidate quarantined reviews that survived deduplication, moving valid ones to silver.

    Reviews that still fail remain in quarantine with their current rejection reason, and existing marts are
    updated. Returns the old and new rejection reason for each revalidated review.
    """
    with lakehouse.journal.update() as update:
        quarantined = open_rejections(lakehouse)
        revalidated = repair_dates(
            quarantined.withColumnRenamed("rejection_reason", "old_reason"), run.today
        )
        revalidated = revalidated.withColumn(
            "rejection_reason", first_violation(review_rules(run.today))
        )
        outcomes = revalidated.selectExpr(
            "review_id",
            "old_reason",
            "review_date",
            "repaired",
            "rejection_reason AS new_reason",
            "rejection_reason IS NULL AS released",
        )
        changed = revalidated.where("repaired OR NOT rejection_reason <=> old_reason")
        changed = enrich_eligible(changed, lexicon).withColumn(
            "run_id", lit(run.run_id)
        )
        report, changed = run_concurrently(
            lakehouse.spark,
            partial(checkpoint, outcomes),
            partial(update.stage, changed),
        )
        delete_keys = changed.selectExpr("review_id", "old_reason AS rejection_reason")
        changed = changed.drop("old_reason", "repaired")
        update.edit(
            lakehouse.quarantine, remove=delete_keys, add=filter_rejected(changed)
        )
        silver_edit = update.edit(lakehouse.silver, add=curated(changed))
        restate_marts(update, lakehouse, silver_edit)
    return report
