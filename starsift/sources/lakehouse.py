"""Storage paths and partitioning of the lakehouse layers."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starsift.sources.files import require_disjoint
from starsift.sources.journal import Journal
from starsift.sources.tables import Table


@dataclass(frozen=True)
class Layout:
    """Partition columns used when the large tables are created or fully overwritten."""

    silver: tuple[str, ...] = ()
    quarantine: tuple[str, ...] = ()
    fact: tuple[str, ...] = ()


# Unpartitioned and cheapest to write; for layers that always get a full refresh.
FLAT_LAYOUT = Layout()

# For incrementally updated layers: changes to recent reviews touch few files, and duplicates from earlier
# batches are never rewritten.
MONTHLY_LAYOUT = Layout(
    silver=("review_year", "review_month"), quarantine=("rejection_reason", "batch_no")
)


@dataclass(frozen=True)
class Lakehouse:
    """The four layer paths. Metadata for incremental updates is stored in sibling folders."""

    spark: SparkSession
    bronze_path: str
    silver_path: str
    gold_path: str
    quarantine_path: str
    layout: Layout = FLAT_LAYOUT

    def __post_init__(self) -> None:
        require_disjoint(self.spark, self.paths)

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, layout: Layout = FLAT_LAYOUT
    ) -> "Lakehouse":
        """Create a lakehouse with all four layers under ``root``."""
        return cls(
            spark,
            f"{root}/bronze",
            f"{root}/silver",
            f"{root}/gold",
            f"{root}/quarantine",
            layout,
        )

    @property
    def paths(self) -> dict[str, str]:
        """Mapping of layer name to path."""
        return {
            "bronze": self.bronze_path,
            "silver": self.silver_path,
            "gold": self.gold_path,
            "quarantine": self.quarantine_path,
        }

    @property
    def bronze(self) -> Table:
        """All raw records, as ingested."""
        return Table(self.spark, self.bronze_path)

    @property
    def silver(self) -> Table:
        """One valid, enriched row per review."""
        return Table(self.spark, self.silver_path, self.layout.silver)

    @property
    def quarantine(self) -> Table:
        """All records excluded from silver, with their rejection reason."""
        return Table(self.spark, self.quarantine_path, self.layout.quarantine)

    def mart(self, name: str) -> Table:
        """Return the gold table with the given name."""
        return Table(
            self.spark,
            f"{self.gold_path}/{name}",
            self.layout.fact if name == "fact_reviews" else (),
        )

    def totals(self, name: str) -> Table:
        """Return a table of exact sums used to publish and restate aggregates."""
        return Table(self.spark, f"{_sibling_path(self.gold_path, 'totals')}/{name}")

    @property
    def erased_reviewers(self) -> Table:
        """Suppression list of ``reviewer_id`` values whose records must not be reloaded into any layer."""
        return Table(self.spark, _sibling_path(self.silver_path, "erased_reviewers"))

    @property
    def applied_changes(self) -> Table:
        """The latest change applied to each review, including deletes."""
        return Table(
            self.spark,
            _sibling_path(self.silver_path, "applied_changes"),
            ("batch_no",),
        )

    @property
    def rejected_changes(self) -> Table:
        """Changes that could not be merged, with their rejection reason."""
        return Table(
            self.spark, _sibling_path(self.quarantine_path, "changes"), ("batch_no",)
        )

    @property
    def journal(self) -> Journal:
        """The journal of started and completed updates."""
        return Journal(self.spark, _sibling_path(self.silver_path, "journal"))


def _sibling_path(path: str, suffix: str) -> str:
    return f"{path.rstrip('/')}_{suffix}"
