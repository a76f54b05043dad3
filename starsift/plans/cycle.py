"""Scheduled update that applies erasure requests, a new batch and a change feed across all layers."""

from pyspark.sql import DataFrame

from starsift.operators.lexicon import Lexicon
from starsift.operators.lineage import Run
from starsift.plans.erasure import erase_reviewers
from starsift.plans.incremental import load_batch
from starsift.plans.merge import merge_changes
from starsift.sources.lakehouse import Lakehouse


def run_update_cycle(
    requests_df: DataFrame,
    batch_df: DataFrame,
    changes_df: DataFrame,
    lakehouse: Lakehouse,
    run: Run,
    lexicon: Lexicon,
) -> None:
    """Apply erasure requests, load batch ``run.batch_no`` and merge the change feed, updating gold at each step.

    Erasure runs first so that incoming rows from erased reviewers never reach any layer. The merge runs last so that
    changes take precedence over batch records. Each step is a single restartable, idempotent update, so an
    interrupted cycle can be completed by rerunning it.
    """
    erase_reviewers(requests_df, lakehouse)
    load_batch(batch_df, lakehouse, run, lexicon)
    merge_changes(changes_df, lakehouse, run, lexicon)
