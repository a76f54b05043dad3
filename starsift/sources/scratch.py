"""Intermediate results, kept in the shared ``spark.checkpoint.dir`` so that they outlive any executor."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import ManagedFolder, qualify_path

_step_folders: ContextVar[list[ManagedFolder]] = ContextVar("made_in_step")


def scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="starsift-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a new, empty folder in the shared scratch space."""
    folder = ManagedFolder(spark, scratch_root(spark), f"starsift-{purpose}")
    _step_folders.get([]).append(folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


class Staging:
    """Staging area for a job's intermediate tables, in a dedicated scratch folder.

    Unlike checkpoints, staged tables support column pruning, give Spark accurate size statistics, and can be
    deleted as soon as the job finishes. Use as a context manager to delete them on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str, codec: str | None = None):
        self._spark = spark
        self._folders = [scratch_folder(spark, purpose)]
        self._codec = codec

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def write(self, rows: DataFrame, file_rows: int | None = None) -> str:
        """Write the rows to a new Parquet table, with at most ``file_rows`` per file, and return its path."""
        path = f"{self._folders[0].path}/{uuid.uuid4().hex}"
        writer = (
            rows.write.option("maxRecordsPerFile", file_rows)
            if file_rows
            else rows.write
        )
        writer.parquet(path, compression=self._codec)
        return path

    def stage(self, rows: DataFrame, file_rows: int | None = None) -> DataFrame:
        """Materialize the rows as Parquet and read them back."""
        return rows.sparkSession.read.schema(rows.schema).parquet(
            self.write(rows, file_rows)
        )

    def stage_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Stage the rows and return the staged DataFrame and its row count."""
        staged_df = self.stage(rows)
        return staged_df, staged_df.count()

    def stage_evenly(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`stage_counted`, but with one file per core. Use for narrow rows in many skewed partitions."""
        return self.stage_counted(
            rows.repartition(self._spark.sparkContext.defaultParallelism)
        )

    def path_beside(self, table_path: str) -> str:
        """Return a new hidden staging path on the table's file system, so files can be moved into the table."""
        parent = qualify_path(self._spark, table_path).rpartition("/")[0]
        folder = ManagedFolder(self._spark, parent, "_incoming")
        self._folders.append(folder)
        return f"{folder.path}/rows"

    def discard(self) -> None:
        """Delete all staged data."""
        for folder in self._folders:
            folder.discard()


class IterationCheckpoint:
    """Materializes each iteration's state to truncate its lineage, and deletes the previous state."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose = spark, purpose
        self._current: Staging | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the next state, which may be derived from the current one."""
        staging = Staging(self._spark, self._purpose)
        staged_df = staging.stage(rows)
        if self._current:
            self._current.discard()
        self._current = staging
        return staged_df

    def advance_by(self, step: Callable[[], DataFrame]) -> DataFrame:
        """Materialize the result of ``step`` as the next state, then delete any scratch folders the step created."""
        created_folders: list[ManagedFolder] = []
        token = _step_folders.set(created_folders)
        try:
            rows = step()
        finally:
            _step_folders.reset(token)
        staged_df = self.advance(rows)
        for folder in created_folders:
            folder.discard()
        return staged_df
