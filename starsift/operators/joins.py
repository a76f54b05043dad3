"""Skew-tolerant joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# Broadcast threshold for narrow tables (an id and a few numbers): tens of megabytes at this row count.
BROADCAST_ROWS = 500_000

# Broadcast threshold for long keys, such as review ids: about one megabyte at this key count.
FEW_KEYS = 10_000

# A Bloom filter uses one of Spark's 4 KB bitmaps per 2,048 keys, capped at 32 MB.
MAX_BITMAPS = 8192
_KEYS_PER_BITMAP = 2048
_BITS_PER_KEY = 3


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which has one row per join key, using null-safe equality.

    ``table`` is broadcast if its row count (``table_rows``) is given and small enough. Otherwise adaptive query
    execution splits skewed partitions across tasks. That requires each side to have its own shuffle and
    nothing downstream to reuse the partitioning, which does not hold for a plain join next to an aggregation
    on the same key. Null-safe equality partitions on derived expressions, which guarantees both.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    table = table.withColumnsRenamed(aliases)
    if table_rows is not None and table_rows <= BROADCAST_ROWS:
        table = broadcast(table)
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table, condition, how).drop(*aliases.values())


def lookup_wide(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, table_rows: int
) -> DataFrame:
    """Run an ``inner`` or ``left_anti`` :func:`lookup` on rows that are expensive to shuffle and mostly unmatched.

    If ``table`` is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the rows that
    pass it are shuffled for the exact join. The false positive rate is 0.5% at 16 million keys, 8% at 50 million
    and nearly 100% at a billion. Join keys must have the same types on both sides. An anti join scans ``rows`` twice.
    """
    if (
        how not in ("inner", "left_anti")
        or rows.select(*keys).dtypes != table.select(*keys).dtypes
    ):
        raise ValueError(
            "A filtered lookup is an inner or left_anti join on keys of the same types"
        )
    if table_rows <= BROADCAST_ROWS:
        return lookup(rows, table, keys, how, table_rows)
    candidates, unmatched = split_by_bloom_filter(rows, table, keys, table_rows)
    joined = lookup(candidates, table, keys, how)
    return joined if how == "inner" else joined.union(unmatched)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns. ``keys`` should have few duplicates."""
    return lookup(rows, keys, keys.columns, "left_semi")


def can_broadcast_keys(num_keys: int) -> bool:
    """Return whether ``num_keys`` keys are cheap to broadcast repeatedly, even if the keys are long."""
    return num_keys <= FEW_KEYS


def adaptive_semi_join(rows: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Return the same rows as :func:`semi_join`, for up to ``num_keys`` keys that may be long, numerous or duplicated.

    Spark estimates a string at 20 bytes and a column as a fraction of the compressed file size, so it would broadcast
    ids far above its threshold. Only small key sets are broadcast here; larger ones use a Bloom filter and a shuffle.
    """
    if can_broadcast_keys(num_keys):
        return lookup(rows, keys, keys.columns, "left_semi", num_keys)
    # Use an inner join, because Spark would push a semi join down below the Bloom filter.
    return lookup(
        prefilter_by_keys(rows, keys, num_keys),
        keys.distinct().hint("merge"),
        keys.columns,
        "inner",
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Bloom-filter ``rows`` if ``keys`` is large and the key types match. Follow this with an exact join."""
    if can_broadcast_keys(num_keys) or rows.select(*keys.columns).dtypes != keys.dtypes:
        return rows
    return split_by_bloom_filter(rows, keys, keys.columns, num_keys)[0]


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of :func:`semi_join`."""
    return lookup(rows, keys, keys.columns, "left_anti")


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the stored rows whose key occurs in ``batch``. Apply this first to limit downstream processing."""
    return semi_join(stored, batch.select(*keys).distinct())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], table_rows: int
) -> list[DataFrame]:
    """Split ``rows`` into those whose key may occur in ``table`` and those whose key definitely does not."""
    num_bitmaps = min(table_rows // _KEYS_PER_BITMAP + 1, MAX_BITMAPS)
    bitmap_index = pmod(xxhash64(lit("bitmap"), *keys), lit(num_bitmaps))
    positions = [
        shiftright(xxhash64(*keys), 15 * n).bitwiseAND(0x7FFF).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    key_bits = table.select(
        bitmap_index.alias("_bitmap_number"), explode(array(*positions)).alias("place")
    )
    bloom_filter = key_bits.groupBy("_bitmap_number").agg(
        bitmap_construct_agg("place").alias("_bitmap")
    )

    def is_bit_set(position: Column) -> Column:
        byte = conv(
            F.hex(substring("_bitmap", shiftright(position, 3) + 1, 1)), 16, 10
        ).cast("int")
        return bit_get(byte, position % 8).eqNullSafe(1)

    might_contain = reduce(and_, map(is_bit_set, positions))
    probed = rows.join(
        broadcast(bloom_filter), bitmap_index == col("_bitmap_number"), "left"
    )
    return [
        probed.where(condition).drop(*bloom_filter.columns)
        for condition in (might_contain, ~might_contain)
    ]
