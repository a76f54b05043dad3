"""Copy-on-write deletes and inserts, at a cost proportional to the size of the change.

One scan of the key columns finds the files with rows to delete. Their remaining rows and the inserted rows are written
once, to a hidden folder next to the table. The table is unchanged until the commit moves the old files out and the new
ones in. Old files are never deleted: they stay in ``_retired``, next to the table, until its owner expires them.

Small key sets are broadcast. For large ones, the scan also builds a bitmap of deleted row positions, which the rewrite
uses to filter rows. In both cases, only key columns are shuffled.

Inserted rows are shuffled into the table's partitions, unless :func:`mark_in_place` finds them already co-located.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, lit
from pyspark.sql.types import NullType, StructType

from starsift.operators.joins import (
    can_broadcast_keys,
    lookup,
    adaptive_semi_join,
    union_all,
)
from starsift.sources import files
from starsift.sources.scratch import Staging
from starsift.sources.tables import Table

FILE_PATH = "_metadata.file_path"

# Parquet readers check this file first for the table schema when the data files have different schemas.
_SCHEMA_FILE = "_common_metadata"

# Each file's row position bitmap is split into blocks of this many 64-bit words.
_BLOCK_WORDS = 16
_BLOCK = ["_file_key", "_block"]
_ROW_POSITION_EXPRS = (
    f"xxhash64({FILE_PATH}) AS _file_key",
    f"_metadata.row_index div {64 * _BLOCK_WORDS} AS _block",
    f"int(_metadata.row_index div 64 % {_BLOCK_WORDS}) AS _word",
    "shiftleft(1L, int(_metadata.row_index % 64)) AS _bit",
)

# A partitioned write sorts each task's rows, which take several times their on-disk size. Spark splits each scan across
# all cores, so using multiple scans keeps each task's input near this size.
_TASK_BYTES = 24 << 20
_MAX_SCANS = 64

# A task cannot read less than a row group, so rows for a partitioned write are staged in files of about _TASK_BYTES.
STAGED_FILE_ROWS = 200_000

# Minimum number of rows from one partition that justifies a separate file.
MIN_FILE_ROWS = 4_000
IN_PLACE = "_in_place"


def mark_in_place(staged: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Set ``IN_PLACE`` on the rows of a Parquet scan whose file has at least ``MIN_FILE_ROWS`` rows of their partition.

    These rows produce well-sized files without a shuffle, which would take about three times their on-disk size. If no
    rows qualify, the column is omitted. The flag only affects how a row is written, not whether or to which partition.
    """
    if not partition_by:
        return staged
    file_expr = f"{FILE_PATH} AS _file"
    join_keys = ["_file", *partition_by]
    groups = staged.groupBy(expr(file_expr), *partition_by).agg(
        F.max("_metadata.file_size").alias("_bytes"),
        (count("*") >= MIN_FILE_ROWS).alias(IN_PLACE),
    )
    stats = (
        groups.groupBy("_file")
        .agg(F.max("_bytes").alias("bytes"), count_if(IN_PLACE).alias("large"))
        .collect()
    )
    num_large_groups = sum(row.large for row in stats)
    if not num_large_groups:
        return staged
    rows = _scan_files(
        staged, {row["_file"]: row.bytes for row in stats}, _MAX_SCANS, file_expr
    )
    return lookup(
        rows,
        groups.where(IN_PLACE).drop("_bytes"),
        join_keys,
        table_rows=num_large_groups,
    ).drop("_file")


def split_marked(rows: DataFrame) -> list[DataFrame]:
    """Split into rows to shuffle and, if any are marked, rows to write in place, as ``Table.overwrite`` expects."""
    if IN_PLACE not in rows.columns:
        return [rows]
    is_marked = col(IN_PLACE).eqNullSafe(True)
    return [
        rows.where(condition).drop(IN_PLACE) for condition in (~is_marked, is_marked)
    ]


@dataclass(frozen=True)
class PreparedEdit:
    """The files to remove from a table and the folder of files to add. Each step is idempotent until the next starts."""

    table_path: str
    leaving: list[str]
    retired_path: str
    incoming_path: str | None

    @classmethod
    def of(
        cls, table: Table, leaving: Collection[str], incoming_path: str | None
    ) -> "PreparedEdit":
        """Create a prepared edit. ``leaving`` lists the files to remove in Spark's ``_metadata.file_path`` format."""
        relative_paths = [
            unquote("/".join(file.split("/")[-1 - len(table.partition_by) :]))
            for file in leaving
        ]
        return cls(
            files.qualify_path(table.spark, table.path),
            relative_paths,
            table.new_retired_path(),
            incoming_path,
        )

    def retire(self, spark: SparkSession) -> None:
        """Move the replaced files out of the table."""
        files.move_remaining(spark, self.table_path, self.retired_path, self.leaving)

    def append(self, spark: SparkSession) -> None:
        """Move the new files into the table."""
        if self.incoming_path:
            files.move_remaining(
                spark, self.incoming_path, self.table_path, [_SCHEMA_FILE]
            )
            files.move_partitions(spark, self.incoming_path, self.table_path)


class Edit:
    """Deletes the rows that match ``remove`` on all of its columns, then inserts the rows of ``add``.

    The table is created if it does not exist. New columns in ``add`` are appended to the schema and are null in
    existing rows; column type changes are rejected. The DataFrames remain valid until the edit is committed.
    ``add`` may include the flag column from :func:`mark_in_place`, which is not written to the table.
    """

    def __init__(
        self,
        staging: Staging,
        table: Table,
        remove: DataFrame | None,
        add: DataFrame | None,
    ):
        if table.is_streamed():
            raise ValueError(
                f"{table.path} belongs to a stream, whose log would not follow an edit"
            )
        self.table = table.as_stored()
        self._is_new = not table.exists()
        self._staging = staging
        self._marked = add
        add = None if add is None else add.drop(IN_PLACE)
        self._stored = add.limit(0) if self._is_new else table.read()
        self._schema = (
            self._stored.schema
            if add is None
            else _widen_schema(self._stored.schema, add.schema, self.table)
        )
        self._remove = None if self._is_new else remove
        self._add = add

    @property
    def removed_rows(self) -> int:
        """The number of rows to delete."""
        return sum(stats.rows for stats in self._shrinking.values())

    def removed(self) -> DataFrame:
        """Return the rows to delete."""
        return self._affected(leaving=True)

    def added(self) -> DataFrame:
        """Return the rows to insert."""
        return (self._stored.limit(0) if self._add is None else self._add).to(
            self._schema
        )

    def prepare(self) -> PreparedEdit:
        """Stage the new data files without modifying the table."""
        if self._add is None and not self._shrinking:
            return PreparedEdit.of(self.table, [], None)
        staging_table = replace(
            self.table, path=self._staging.path_beside(self.table.path)
        )
        inserts = self.added() if self._marked is None else self._marked
        to_shuffle, *in_place = (
            rows.to(self._schema) for rows in split_marked(inserts)
        )
        if self._shrinking:
            in_place.append(self._affected(leaving=False))
        written = staging_table.overwrite(
            to_shuffle, union_all(in_place) if in_place else None
        )
        # Keep an empty file only if no other file would remain to preserve the table's schema.
        if written.isEmpty() and not self._leaves_nothing():
            return PreparedEdit.of(self.table, self._shrinking, None)
        prepared = PreparedEdit.of(self.table, self._shrinking, staging_table.path)
        if len(self._schema) == len(self._stored.schema):
            return prepared
        self._write_schema(staging_table.path)
        return replace(prepared, leaving=[*prepared.leaving, _SCHEMA_FILE])

    @cached_property
    def _key_rows(self) -> int:
        return 0 if self._remove is None else self._remove.count()

    @cached_property
    def _blocks(self) -> DataFrame:
        """Counts of deleted ``rows`` per ``_file`` or, for large key sets, per block with a bitmap in ``_words``."""
        file_exprs = f"{FILE_PATH} AS _file", "_metadata.file_size AS _bytes"
        if can_broadcast_keys(self._key_rows):
            return (
                self._located(*file_exprs)
                .groupBy("_file", "_bytes")
                .agg(count("*").alias("rows"))
            )
        bitmap = array(
            *(
                expr(f"bit_or(IF(_word = {word}, _bit, 0L))")
                for word in range(_BLOCK_WORDS)
            )
        )
        blocks = self._located(*file_exprs, *_ROW_POSITION_EXPRS).groupBy(
            "_file", "_bytes", *_BLOCK
        )
        return self._staging.stage(
            blocks.agg(count("*").alias("rows"), bitmap.alias("_words"))
        )

    def _located(self, *extra_exprs: str) -> DataFrame:
        keys = self._stored.select(*self._remove.columns, *map(expr, extra_exprs))
        return adaptive_semi_join(keys, self._remove, self._key_rows)

    @cached_property
    def _shrinking(self) -> dict[str, Row]:
        """Stats for each file with deletes: its size in ``bytes``, deleted ``rows`` and affected ``blocks``."""
        if not self._key_rows:
            return {}
        aggregates = (
            F.max("_bytes").alias("bytes"),
            F.sum("rows").alias("rows"),
            count("*").alias("blocks"),
        )
        return {
            stats["_file"]: stats
            for stats in self._blocks.groupBy("_file").agg(*aggregates).collect()
        }

    def _affected(self, leaving: bool) -> DataFrame:
        """Read only the affected files and return their deleted rows if ``leaving``, otherwise their retained rows."""
        if not self._shrinking:
            return self._stored.where(lit(False)).to(self._schema)
        if can_broadcast_keys(self._key_rows):
            how = "left_semi" if leaving else "left_anti"
            return lookup(
                self._scan(), self._remove, self._remove.columns, how, self._key_rows
            ).to(self._schema)
        num_blocks = sum(stats.blocks for stats in self._shrinking.values())
        rows = lookup(
            self._scan(*_ROW_POSITION_EXPRS),
            self._blocks.select(*_BLOCK, "_words"),
            _BLOCK,
            table_rows=num_blocks,
        )
        return rows.where(
            expr("(coalesce(_words[_word], 0L) & _bit) != 0") == leaving
        ).to(self._schema)

    def _scan(self, *extra_exprs: str) -> DataFrame:
        file_sizes = {path: stats.bytes for path, stats in self._shrinking.items()}
        return _scan_files(
            self._stored,
            file_sizes,
            _MAX_SCANS if self.table.partition_by else 1,
            *extra_exprs,
        )

    def _is_affected(self) -> Column:
        return col(FILE_PATH).isin(*self._shrinking) if self._shrinking else lit(False)

    def _leaves_nothing(self) -> bool:
        """Return whether the table may end up with only the files written by this edit."""
        return self._is_new or (
            bool(self._shrinking) and self._stored.where(~self._is_affected()).isEmpty()
        )

    def _write_schema(self, folder: str) -> None:
        spark = self.table.spark
        temp_path = self._staging.path_beside(self.table.path)
        self.added().limit(0).write.parquet(temp_path)
        files.move(
            spark,
            f"{temp_path}/{files.any_child(spark, temp_path)}",
            f"{folder}/{_SCHEMA_FILE}",
        )


def _scan_files(
    stored: DataFrame, file_sizes: Mapping[str, int], max_scans: int, *extra_exprs: str
) -> DataFrame:
    """Read the files in ``file_sizes``, split across up to ``max_scans`` scans to keep tasks small."""
    paths = sorted(file_sizes)
    bytes_per_scan = _TASK_BYTES * stored.sparkSession.sparkContext.defaultParallelism
    num_scans = min(
        sum(file_sizes.values()) // bytes_per_scan + 1, len(paths), max_scans
    )
    scans = (
        stored.where(col(FILE_PATH).isin(*paths[offset::num_scans]))
        for offset in range(num_scans)
    )
    return union_all(scan.selectExpr("*", *extra_exprs) for scan in scans)


def _widen_schema(stored: StructType, incoming: StructType, table: Table) -> StructType:
    """Append new columns from ``incoming`` to the stored schema, raising on type mismatches."""
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored
    }
    data_fields = [
        field
        for field in incoming
        if field.dataType != NullType() and field.name not in table.partition_by
    ]
    new_fields = [
        field for field in data_fields if field.name.lower() not in stored_types
    ]
    mismatches = [
        f.name
        for f in data_fields
        if f not in new_fields
        and f.dataType.simpleString() != stored_types[f.name.lower()]
    ]
    if mismatches:
        raise ValueError(
            f"These columns have another type in {table.path}: {', '.join(mismatches)}"
        )
    return StructType([*stored, *new_fields]).toNullable()
