"""Row-level lineage metadata: run id, source file and ingestion timestamp."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def new_run_id() -> str:
    """Generate a unique run id."""
    return str(uuid.uuid4())


@dataclass(frozen=True)
class Run:
    """Metadata for one job run. The timestamp is captured once, so all layers use the same time and date.

    A new run id is generated if ``run_id`` is missing or empty.
    """

    source: str
    run_id: str | None = None
    clock: datetime = field(default_factory=lambda: datetime.now(UTC))
    batch_no: int = 0

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            raise ValueError("The run's clock needs a time zone")
        object.__setattr__(self, "run_id", self.run_id or new_run_id())

    @property
    def today(self) -> date:
        """The run date in UTC. Reviews with a later date are considered future-dated."""
        return self.clock.astimezone(UTC).date()


def add_lineage(df: DataFrame, run: Run) -> DataFrame:
    """Set ``run_id``, ``source_file`` and ``ingestion_ts``.

    If the source feed has its own ``source_file`` column, it is preserved as ``delivered_file``.
    """
    if "run_id" not in df.columns:
        df = df.withColumnRenamed("source_file", "delivered_file")
    return df.withColumns(
        {
            "run_id": lit(run.run_id),
            "source_file": lit(run.source),
            "ingestion_ts": lit(run.clock),
        }
    )
