"""Exact co-review counts for product pairs, without materializing a row per reviewer and pair.

The counts are the Gram matrix of the sparse reviewer-by-product matrix. Products are hashed into row blocks. A
reviewer's basket is shuffled once to each block that contains one of its products, and the block's task counts
co-occurrences in chunks. Each task emits only the top-k neighbours per product.

Skew is mitigated in three ways. Each pair is counted under its less popular product, so a product that everybody
reviews has an empty matrix row. Large baskets are split into column blocks and salted across tasks in proportion to
their pair count. Finally, a pair needs ``min_shared`` reviewers, so the ``min_shared - 1`` most active accounts cannot
produce one on their own: their baskets are never shuffled to the blocks, and each account is instead encoded as one
bit in a per-product bitmask.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from starsift.operators.joins import lookup
from starsift.operators.ordering import number_rows, top_per_group
from starsift.operators.skew import get_shuffle_partitions
from starsift.shipping import ship_package
from starsift.sources.scratch import checkpoint

MAX_PAIRS_PER_TILE = 20_000_000
PRODUCTS_PER_TILE_COLUMN = 4_000

_CHUNK_PAIRS = 2_000_000

# Each product is bit-packed into one integer: log2 of its reviewer count, its index in id order, and its bitmask.
_MASK_BITS, _PLACE_BITS = 8, 48


def find_co_reviewed_products(
    reviews: DataFrame,
    top_k: int = 5,
    min_shared: int = 3,
    tile_pairs: int = MAX_PAIRS_PER_TILE,
    column_products: int = PRODUCTS_PER_TILE_COLUMN,
) -> DataFrame:
    """Return each product's ``top_k`` neighbours by shared reviewers (at least ``min_shared``), with the Jaccard index.

    ``tile_pairs`` and ``column_products`` only control partitioning and do not affect the result.
    """
    ship_package(reviews.sparkSession)
    ids = reviews.select("user_id", "product_id").where(
        "user_id != '' AND product_id != ''"
    )
    user_products = checkpoint(ids.distinct())
    users_by_activity = (
        user_products.groupBy("user_id").count().orderBy(desc("count"), "user_id")
    )
    top_user_ids = [
        row.user_id for row in users_by_activity.take(min(min_shared - 1, _MASK_BITS))
    ]
    bit_index = (
        array_position(lit(top_user_ids).cast("array<string>"), col("user_id")) - 1
    )
    user_products = user_products.withColumn("bit", bit_index.cast("int"))

    products = user_products.groupBy("product_id").agg(
        count("*").alias("reviewers"),
        expr("bit_or(IF(bit < 0, 0, shiftleft(1L, bit))) AS mask"),
    )
    products = number_rows(
        products.where(col("reviewers") >= min_shared), ["product_id"], "place"
    )
    packed_id = expr(
        f"shiftleft(shiftleft(floor(log2(reviewers)), {_PLACE_BITS}) + place, {_MASK_BITS}) + mask"
    )
    products, num_products = (
        products.select("product_id", "reviewers", packed_id.alias("product")),
        products.count(),
    )

    def compute_tile_top_k(terms: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _Tally.of(terms).best(top_k, min_shared)

    basket_items = lookup(
        user_products.where("bit < 0"), products, ["product_id"], "inner", num_products
    ).select("user_id", "product")
    tiles = build_tile_terms(
        checkpoint(basket_items), tile_pairs, column_products
    ).groupBy("row", "column")
    candidates = tiles.applyInArrow(
        compute_tile_top_k, "a bigint, b bigint, b_place bigint, shared bigint"
    )
    top_pairs = top_per_group(
        candidates, ["a"], [desc("shared"), "b_place"], top_k, "partner_rank"
    )
    for side in ("a", "b"):
        top_pairs = lookup(
            top_pairs,
            products.toDF(f"{side}_id", f"{side}_reviewers", side),
            [side],
            table_rows=num_products,
        )
    return top_pairs.selectExpr(
        "a_id AS product_id",
        "partner_rank",
        "b_id AS other_product_id",
        "shared AS shared_reviewers",
        "shared / (a_reviewers + b_reviewers - shared) AS jaccard",
    )


def build_tile_terms(
    basket_items: DataFrame, tile_pairs: int, column_products: int
) -> DataFrame:
    """Build the terms to count in each (``row``, ``column``) tile from ``user_id`` and packed ``product`` rows.

    A term means that ``weight`` reviewers co-reviewed each product in ``left`` with each greater one in ``right``.
    """
    basket_size = col("count")
    basket_sizes = checkpoint(
        basket_items.groupBy("user_id").count().where(basket_size > 1)
    )
    num_pairs, max_size, num_users = basket_sizes.agg(
        F.sum(F.pow(basket_size, 2) / 2), F.max(basket_size), count("*")
    ).first()
    num_column_blocks = (max_size or 0) // column_products + 1
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    num_row_blocks = max(
        int((num_pairs or 0) / (tile_pairs * num_column_blocks)) + 1,
        num_partitions // num_column_blocks,
    )
    num_salts = least(
        ceil(F.pow(basket_size, 2) / (2 * tile_pairs)), lit(num_row_blocks)
    )
    basket_items = lookup(
        basket_items,
        basket_sizes.select("user_id", num_salts.alias("senders")),
        ["user_id"],
        "inner",
        num_users,
    )

    def split_baskets(block_col: str, num_blocks: int, products_col: str) -> DataFrame:
        block = pmod(xxhash64(lit(block_col), "product"), lit(num_blocks)).alias(
            block_col
        )
        return basket_items.groupBy("user_id", "senders", block).agg(
            sort_array(collect_list("product")).alias(products_col)
        )

    def repartition_with_salt(baskets: DataFrame, salt: Column) -> DataFrame:
        # The join has a small input and a large output, so Spark must not coalesce its partitions by input size.
        return baskets.withColumn("sender", salt).repartition(
            num_partitions, "user_id", "sender"
        )

    left_df = repartition_with_salt(
        split_baskets("row", num_row_blocks, "left"), col("row") % col("senders")
    )
    right_df = repartition_with_salt(
        split_baskets("column", num_column_blocks, "right"),
        explode(sequence(lit(0), col("senders") - 1)),
    )
    terms = left_df.join(right_df, ["user_id", "sender"]).where(
        "left[0] < element_at(right, -1)"
    )
    left_expr = "filter(left, a -> a < element_at(right, -1)) AS left"
    right_expr = "filter(right, b -> b > left[0]) AS right"
    # Pre-aggregate identical terms, or the second most popular product's row would hold one term per reviewer.
    terms = terms.selectExpr("row", "column", left_expr, right_expr).groupBy(
        "row", "column", "left", "right"
    )
    return terms.agg(count("*").alias("weight"))


@dataclass(frozen=True)
class _Tally:
    """Product pairs ``a < b`` and their ``shared`` reviewer counts."""

    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, terms: Iterator[pa.RecordBatch]) -> "_Tally":
        """Count the pairs in a tile's terms, using time linear in total pairs and memory linear in distinct pairs.

        New pairs are buffered until they match the number already aggregated, so merging at most doubles the cost.
        """
        partials = [cls(*np.empty((3, 0), np.int64))]
        num_buffered = 0
        for batch in terms:
            left, right = (
                batch[side].flatten().to_numpy() for side in ("left", "right")
            )
            for left_idx, right_idx, weights in _iter_product_pairs(batch):
                a, b = left[left_idx], right[right_idx]
                is_ordered = a < b
                partials.append(cls(a[is_ordered], b[is_ordered], weights[is_ordered]))
                num_buffered += len(partials[-1].a)
                if num_buffered >= max(len(partials[0].a), _CHUNK_PAIRS):
                    partials, num_buffered = [cls._sum(partials)], 0
        return cls._sum(partials) if num_buffered else partials[0]

    @classmethod
    def _sum(cls, partials: list["_Tally"]) -> "_Tally":
        cell_ids, unique_a = pd.factorize(
            np.concatenate([partial.a for partial in partials])
        )
        codes, unique_b = pd.factorize(
            np.concatenate([partial.b for partial in partials])
        )
        codes, cell_ids = pd.factorize(cell_ids * len(unique_b) + codes)
        shared = np.bincount(
            codes, np.concatenate([partial.shared for partial in partials])
        ).astype(np.int64)
        return cls(
            unique_a[cell_ids // len(unique_b)],
            unique_b[cell_ids % len(unique_b)],
            shared,
        )

    def best(self, top_k: int, min_shared: int) -> pa.RecordBatch:
        """Return each product's ``top_k`` neighbours among these pairs, considering both sides of each pair."""
        shared = self.shared + np.bitwise_count(
            self.a & self.b & ((1 << _MASK_BITS) - 1)
        )
        candidates = np.stack([self.a, self.b, shared])[:, shared >= min_shared]
        a, b, shared = np.hstack([candidates, candidates[[1, 0, 2]]])
        b_ordinal = b >> _MASK_BITS & ((1 << _PLACE_BITS) - 1)
        order = np.lexsort((b_ordinal, -shared, a))
        top_idx = order[np.arange(len(a)) - np.searchsorted(a[order], a[order]) < top_k]
        return pa.record_batch(
            {
                "a": a[top_idx],
                "b": b[top_idx],
                "b_place": b_ordinal[top_idx],
                "shared": shared[top_idx],
            }
        )


def _iter_product_pairs(
    terms: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each term's left-right Cartesian product in chunks, as indices into the flattened lists plus weights."""
    left_sizes, right_sizes = (
        terms[side].value_lengths().to_numpy().astype(np.int64)
        for side in ("left", "right")
    )
    term_idx = np.repeat(np.arange(len(terms)), left_sizes)
    fanouts = right_sizes[term_idx]
    right_offsets = (np.cumsum(right_sizes) - right_sizes)[term_idx]
    weights = terms["weight"].to_numpy()[term_idx]
    split_points = np.flatnonzero(np.diff(np.cumsum(fanouts) // _CHUNK_PAIRS)) + 1
    for left_idx in np.split(np.arange(len(term_idx)), split_points):
        fanout = fanouts[left_idx]
        right_idx = np.arange(fanout.sum()) + np.repeat(
            right_offsets[left_idx] - (np.cumsum(fanout) - fanout), fanout
        )
        yield np.repeat(left_idx, fanout), right_idx, np.repeat(
            weights[left_idx], fanout
        )
