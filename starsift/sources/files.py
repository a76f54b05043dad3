"""File system helpers built on the Hadoop FileSystem API and Spark's Hadoop configuration."""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import combinations

from pyspark.sql import SparkSession

from starsift.concurrency import run_concurrently


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if is_visible(name))


def any_child(spark: SparkSession, folder: str) -> str | None:
    """Return the name of one non-hidden entry, if any, without listing the whole folder."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if fs.exists(hadoop_path):
        listing = fs.listStatusIterator(hadoop_path)
        while listing.hasNext():
            name = listing.next().getPath().getName()
            if is_visible(name):
                return name
    return None


def is_visible(name: str) -> bool:
    """Return whether a file with this name is visible to Spark's readers."""
    return not name.startswith(("_", "."))


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def move_remaining(
    spark: SparkSession, source: str, target: str, names: Iterable[str]
) -> None:
    """Move the named files from ``source`` to the same relative paths under ``target``, skipping missing files."""

    def move_if_exists(name: str) -> None:
        if exists(spark, f"{source}/{name}"):
            move(spark, f"{source}/{name}", f"{target}/{name}")

    run_concurrently(spark, *(partial(move_if_exists, name) for name in names))


def move_partitions(spark: SparkSession, source: str, target: str) -> None:
    """Move one table's files into the matching partitions of another. Retrying resumes an interrupted move."""

    def find_paths_to_move(folder: str) -> Iterator[str]:
        for name in list_children(spark, f"{source}/{folder}"):
            if not exists(spark, f"{target}/{folder}{name}"):
                yield f"{folder}{name}"
            elif "=" in name:
                yield from find_paths_to_move(f"{folder}{name}/")

    if not exists(spark, source):
        raise FileNotFoundError(source)
    names = list(find_paths_to_move(""))
    run_concurrently(
        spark,
        *(
            partial(move, spark, f"{source}/{name}", f"{target}/{name}")
            for name in names
        ),
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def require_disjoint(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise if one named path equals or contains another, since overwriting one would destroy both."""
    folders = {
        name: qualify_path(spark, path).rstrip("/") + "/"
        for name, path in paths.items()
    }
    for (name_a, path_a), (name_b, path_b) in combinations(folders.items(), 2):
        if path_a.startswith(path_b) or path_b.startswith(path_a):
            raise ValueError(
                f"The {name_a} path {paths[name_a]} overlaps the {name_b} path {paths[name_b]}"
            )


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. Managed folders are the only paths this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._system.delete(self._location, True)
