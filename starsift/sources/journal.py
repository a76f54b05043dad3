"""Recoverable multi-table updates backed by a write-ahead journal.

A job can fail between two tables or partway through one. An update therefore stages all its edits, records
the staged locations in a journal entry, and only then modifies the tables. The entry moves to the next state
folder after each step, so recovery knows which step to retry.

Only one writer at a time is supported, and readers are not isolated from a commit in progress.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from starsift.concurrency import run_concurrently
from starsift.sources import files
from starsift.sources.edits import Edit, PreparedEdit
from starsift.sources.scratch import Staging
from starsift.sources.tables import CODEC, Table

# State transitions of a journal entry: (current state folder, step to run, next state folder).
_STEPS = (
    ("retiring", PreparedEdit.retire, "appending"),
    ("appending", PreparedEdit.append, "finished"),
)


class Update:
    """A set of edits, at most one per table, that are committed together."""

    def __init__(self, spark: SparkSession, staging: Staging):
        self._spark, self._staging = spark, staging
        self._preparations: list[Callable[[], PreparedEdit]] = []

    def stage(self, df: DataFrame, file_rows: int | None = None) -> DataFrame:
        """Materialize an intermediate result until the update ends, with at most ``file_rows`` rows per file."""
        return self._staging.stage(df, file_rows)

    def edit(
        self,
        table: Table,
        remove: DataFrame | None = None,
        add: DataFrame | None = None,
    ) -> Edit:
        """Create an :class:`Edit` and add it to this update."""
        edit = Edit(self._staging, table, remove, add)
        self._preparations.append(edit.prepare)
        return edit

    def replace_files(
        self, table: Table, old_files: Collection[str], df: DataFrame
    ) -> None:
        """Replace ``old_files`` in a table with ``df``, which is written without repartitioning.

        The library's codec is used only if an old file already uses it, so that input sizes predict output sizes.
        """
        codec = (
            CODEC
            if any(file.endswith(f".{CODEC}.parquet") for file in old_files)
            else None
        )

        def prepare() -> PreparedEdit:
            incoming_path = self._staging.path_beside(table.path)
            df.write.parquet(
                incoming_path,
                partitionBy=list(table.partition_by) or None,
                compression=codec,
            )
            return PreparedEdit.of(table, old_files, incoming_path)

        self._preparations.append(prepare)

    def prepare(self) -> list[PreparedEdit]:
        """Stage the data files of all edits concurrently."""
        return run_concurrently(self._spark, *self._preparations)


@dataclass(frozen=True)
class Journal:
    """A write-ahead journal, stored as a folder with one small JSON entry per update."""

    spark: SparkSession
    path: str

    def is_finished(self, name: str) -> bool:
        """Return whether the named update has been fully committed."""
        return files.exists(
            self.spark, f"{self.path}/finished/{_entry_file_name(name)}"
        )

    def start_over(self) -> None:
        """Archive the finished entries so that their updates can be reapplied after the tables are rebuilt."""
        files.move_remaining(
            self.spark,
            self.path,
            f"{self.path}/superseded/{uuid.uuid4().hex}",
            ["finished"],
        )

    def recover(self) -> None:
        """Complete any interrupted commit. Call this before reading the tables."""
        for state, step, next_state in _STEPS:
            for name in files.list_children(self.spark, f"{self.path}/{state}"):
                entry_path = f"{self.path}/{state}/{name}"
                edits = [
                    PreparedEdit(**item)
                    for item in json.loads(files.read_text(self.spark, entry_path))
                ]
                run_concurrently(
                    self.spark, *(partial(step, edit, self.spark) for edit in edits)
                )
                files.move(self.spark, entry_path, f"{self.path}/{next_state}/{name}")

    @contextmanager
    def update(self, name: str | None = None) -> Iterator[Update]:
        """Collect edits and commit them when the block exits. If the block raises, no table is modified.

        Pass a ``name`` to check later, with :meth:`is_finished`, whether this update was committed.
        """
        self.recover()
        if name and self.is_finished(name):
            raise ValueError(f"The update {name} has already been made")
        staging = Staging(self.spark, "update", CODEC)
        update = Update(self.spark, staging)
        try:
            yield update
            edits = update.prepare()
        except Exception:
            staging.discard()
            raise
        temp_path = f"{self.path}/retiring/_{uuid.uuid4().hex}"
        files.write_text(
            self.spark, temp_path, json.dumps([asdict(edit) for edit in edits])
        )
        files.move(
            self.spark,
            temp_path,
            f"{self.path}/retiring/{_entry_file_name(name or uuid.uuid4().hex)}",
        )
        self.recover()
        staging.discard()


def _entry_file_name(name: str) -> str:
    return f"update-{quote(name, safe='')}.json"
