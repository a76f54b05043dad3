"""Access to a folder of Parquet feed tables for the built-in queries.

Every package has a ``queries`` module whose functions take a session and a snapshot folder. They use a
fixed clock and run id to keep results deterministic, and write intermediate data to a fresh scratch
location. Production jobs call the underlying functions with their own paths and clock.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.curation import enrich, filter_curated, screen
from starsift.operators.lexicon import Lexicon, load_lexicon
from starsift.operators.lineage import Run
from starsift.sources.archive import unpack_archive
from starsift.sources.lakehouse import FLAT_LAYOUT, Lakehouse, Layout
from starsift.sources.scratch import scratch_folder
from starsift.sources.tables import Table, ensure_parallelism

CLOCK = datetime(2025, 1, 1, tzinfo=UTC)
TODAY = CLOCK.date()
RUN = Run(source="raw_reviews", run_id="run-1", clock=CLOCK)


@dataclass
class Snapshot:
    """The ``<name>.parquet`` tables in ``folder``, with the preprocessing steps shared by most queries."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, without transformations."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def raw(self) -> DataFrame:
        """The raw review records."""
        return self.table("raw_reviews")

    @cached_property
    def lexicon(self) -> Lexicon:
        """The snapshot's sentiment lexicon."""
        return load_lexicon(self.table("sentiment_lexicon"))

    def screened(self) -> DataFrame:
        """Return all records after mapping, cleaning and validation, but before deduplication."""
        return screen(self.raw, TODAY)

    def curated(self) -> DataFrame:
        """Return the curated reviews, without sentiment and theme."""
        return filter_curated(self.screened())

    def enriched(self) -> DataFrame:
        """Return the curated reviews with sentiment and theme.

        Text is scored before deduplication, so it is not shuffled unless the query needs it.
        """
        return filter_curated(
            enrich(screen(ensure_parallelism(self.raw), TODAY), self.lexicon)
        )

    def new_folder(self, purpose: str) -> str:
        """Create an empty folder in the shared scratch space and return its path."""
        return scratch_folder(self.spark, purpose).path

    def new_table(self, purpose: str) -> Table:
        """Return a handle to a new, unwritten table in the shared scratch space."""
        return Table(self.spark, f"{self.new_folder(purpose)}/table")

    def new_lakehouse(self, layout: Layout = FLAT_LAYOUT) -> Lakehouse:
        """Create an empty lakehouse in the shared scratch space."""
        return Lakehouse.under(self.spark, self.new_folder("lakehouse"), layout)

    def json_files(self) -> str:
        """Restore the source files archived in ``review_lines`` to a new folder and return its path."""
        folder = self.new_folder("feed")
        unpack_archive(self.table("review_lines"), folder)
        return folder
