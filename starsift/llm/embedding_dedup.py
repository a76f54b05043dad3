"""Exact near-duplicate detection for embeddings, using tiled int8 dot products with rigorous error bounds.

A unit vector ``x`` is quantised as ``scale * code`` with an 8-bit code, and ``error`` is the norm of the residual.
By Cauchy-Schwarz, the cosine similarity of two vectors is within ``e1 + e2 + e1 * e2`` of their codes' scaled product.

Each label's vectors are hash-partitioned into tiles. A screening pass compares only the codes of each tile pair to
find candidates. A verification pass then fetches the candidates' full vectors and uses double precision for pairs
where the bounds are inconclusive. Tasks emit link counts and a spanning forest, never the pairs themselves.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.operators.components import connected_components, find_component_roots
from starsift.operators.joins import lookup
from starsift.operators.skew import get_shuffle_partitions
from starsift.shipping import ship_package
from starsift.sources.scratch import Staging

TILE_ROWS = 2048

_MAX_INT8_CODE = 127
# Added to every error bound to cover single-precision rounding in the bounds themselves.
_ROUNDING_TOLERANCE = 1e-6
_VALUES_PER_BATCH = 1 << 21


class QuantisedVectors(NamedTuple):
    """Unit vectors quantised to int8 ``codes``, with a scale and an error bound per vector."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> Self:
        """Quantise each unit vector with the smallest scale that can represent its largest absolute component."""
        scales = (np.abs(unit_vectors).max(axis=1) / _MAX_INT8_CODE).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None])
        errors = (
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
            + _ROUNDING_TOLERANCE
        )
        return cls(codes.astype(np.int8), scales, errors.astype(np.float32))

    def possible_pairs(
        self, other: Self, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices of pairs whose similarity may reach ``threshold``, and a mask of guaranteed matches."""
        # Integer products below 2**24 are exact in single precision, where matrix multiplication is fastest.
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_INT8_CODE**2 < 1 << 24
            else np.float64
        )
        products = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        products *= other.scales
        max_errors = self.errors + (1 + self.errors) * other.errors.max()
        rows = np.flatnonzero(
            products.max(axis=1) * self.scales + max_errors >= threshold
        )

        estimates = products[rows] * self.scales[rows, None]
        error_bounds = (
            self.errors[rows, None] + (1 + self.errors[rows, None]) * other.errors
        )
        is_candidate = estimates + error_bounds >= threshold
        left_idx, right_idx = np.nonzero(is_candidate)
        return (
            rows[left_idx],
            right_idx,
            estimates[is_candidate] - error_bounds[is_candidate] >= threshold,
        )


def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.93, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Group near-duplicates by linking rows with the same label and a cosine similarity of at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``. For each row, returns ``vec_id``, ``n_links`` (the number of other
    rows linked directly), ``component_id`` (the smallest id in its connected component) and ``kept``. The search is
    exact, so its cost is quadratic in the number of distinct vectors per label. The work is distributed over tasks
    that each hold two tiles of about ``tile_rows`` rows.

    A row has no links and is kept if its id or label is null, or its vector is null, empty, zero, or has a null or
    non-finite component. Vectors of different dimensions are not compared. Duplicate rows link to each other. Other
    columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    spark = embeddings.sparkSession
    ship_package(spark)
    df = embeddings.select("vec_id", "label", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    is_valid = is_finite & is_nonzero & expr("vec_id IS NOT NULL AND label IS NOT NULL")
    df = df.withColumn("embedding", when(is_valid, col("embedding")))

    result_staging = Staging(spark, "embedding-groups")
    points = df.where("embedding IS NOT NULL").groupBy("label", "embedding")
    points = points.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    points = result_staging.stage(
        points.withColumn("point", monotonically_increasing_id())
    )
    with Staging(spark, "embedding-tiles") as tile_staging:
        candidates = _find_candidates(
            tile_staging.stage(_build_tiles(points, tile_rows)), threshold
        )
        matches = result_staging.stage(
            _verify_candidates(candidates, points, threshold)
        )

    components = connected_components(matches.select("point", "root")).toDF(
        "point", "component"
    )
    link_counts = matches.groupBy("point").agg(F.sum("links").alias("links"))
    points = points.join(link_counts.join(components, "point"), "point", "left").where(
        "copies > 1 OR links > 0"
    )
    points = points.withColumn("component", coalesce("component", "point"))
    points = lookup(
        points,
        points.groupBy("component").agg(F.min("first_id").alias("component_id")),
        ["component"],
    )

    component_id = coalesce("component_id", "vec_id")
    return lookup(df, points, ["label", "embedding"]).select(
        "vec_id",
        zeroifnull(zeroifnull("links") + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _build_tiles(points: DataFrame, tile_rows: int) -> DataFrame:
    """Pack point ids and quantised vectors into one row per ``tile`` of each ``group`` (same label and dimension)."""
    points = points.withColumn("length", size("embedding"))
    groups = points.groupBy("label", "length").agg(
        F.min("point").alias("group"), ceil(count("*") / tile_rows).alias("tiles")
    )
    points = lookup(points, groups, ["label", "length"]).withColumn(
        "tile", pmod(xxhash64("point"), "tiles")
    )
    tiles = points.select("group", "tile", "tiles", "point", "embedding").groupBy(
        "group", "tile"
    )
    return tiles.applyInArrow(
        _pack_tile, "group long, tile long, tiles long, content array<binary>"
    )


def _pack_tile(members: pa.Table) -> pa.Table:
    content = [
        members["point"].to_numpy(),
        *QuantisedVectors.of(_normalize_embeddings(members)),
    ]
    tile_metadata = members.select(["group", "tile", "tiles"]).slice(0, 1)
    return tile_metadata.append_column(
        "content", pa.array([[values.tobytes() for values in content]])
    )


def _unpack_tile(content: list[bytes]) -> tuple[np.ndarray, QuantisedVectors]:
    point_ids, codes, scales, errors = map(
        np.frombuffer, content, (np.int64, np.int8, np.float32, np.float32)
    )
    return point_ids, QuantisedVectors(
        codes.reshape(len(point_ids), -1), scales, errors
    )


def _find_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """For each tile pair, find the points in either tile that may match a point in the other."""
    pair_keys = tiles.select(
        "group", "tile", explode(sequence("tile", col("tiles") - 1)).alias("other")
    )
    # This join replicates each tile once per pair, so Spark must not coalesce partitions based on the small input size.
    pair_keys = pair_keys.repartition(
        get_shuffle_partitions(tiles.sparkSession), "group", "tile"
    )
    left_tiles = pair_keys.join(tiles.drop("tiles").hint("merge"), ["group", "tile"])
    right_tiles = tiles.selectExpr("group", "tile AS other", "content AS other_content")
    tile_pairs = lookup(left_tiles, right_tiles, ["group", "other"], "inner")
    schema = "group long, tile long, other long, on_left boolean, point long"
    return tile_pairs.mapInArrow(partial(_screen_tile_pairs, threshold), schema)


def _screen_tile_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_struct_array():
            pair = pair.as_py()
            (left_ids, left_vectors), (right_ids, right_vectors) = map(
                _unpack_tile, (pair["content"], pair["other_content"])
            )
            left_candidates, right_candidates, _ = left_vectors.possible_pairs(
                right_vectors, threshold
            )
            left_candidates = left_ids[left_candidates]
            right_candidates = right_ids[right_candidates]
            is_unique_pair = (left_candidates < right_candidates) | (
                pair["tile"] != pair["other"]
            )
            for on_left, point_ids in (
                (True, np.unique(left_candidates[is_unique_pair])),
                (False, np.unique(right_candidates[is_unique_pair])),
            ):
                key_columns = {
                    name: np.full(len(point_ids), pair[name])
                    for name in ("group", "tile", "other")
                }
                yield pa.record_batch(
                    {
                        **key_columns,
                        "on_left": np.full(len(point_ids), on_left),
                        "point": point_ids,
                    }
                )


def _verify_candidates(
    candidates: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates per tile pair, returning each matched ``point``, its ``links`` count and component ``root``."""

    def verify_group(members: pa.Table) -> pa.Table:
        return _verify_tile_pair(members, threshold)

    members = lookup(
        candidates, points.select("point", "copies", "embedding"), ["point"], "inner"
    )
    return members.groupBy("group", "tile", "other").applyInArrow(
        verify_group, "point long, links long, root long"
    )


def _verify_tile_pair(members: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = _normalize_embeddings(members)
    copy_counts = members["copies"].to_numpy()
    point_ids, nodes = np.unique(members["point"].to_numpy(), return_inverse=True)
    left_rows, right_rows = (
        np.flatnonzero(members["on_left"].to_numpy() == side) for side in (True, False)
    )
    left_idx, right_idx, is_match = QuantisedVectors.of(
        unit_vectors[left_rows]
    ).possible_pairs(QuantisedVectors.of(unit_vectors[right_rows]), threshold)
    left_idx, right_idx = left_rows[left_idx], right_rows[right_idx]

    unresolved_idx = np.flatnonzero(~is_match)
    for batch in np.array_split(
        unresolved_idx,
        len(unresolved_idx) * unit_vectors.shape[1] // _VALUES_PER_BATCH + 1,
    ):
        is_match[batch] = (
            np.vecdot(unit_vectors[left_idx[batch]], unit_vectors[right_idx[batch]])
            >= threshold
        )
    if members["tile"][0] == members["other"][0]:
        is_match &= nodes[left_idx] < nodes[right_idx]
    left_idx, right_idx = left_idx[is_match], right_idx[is_match]

    link_counts = sum(
        np.bincount(nodes[src], copy_counts[dst], len(point_ids))
        for src, dst in ((left_idx, right_idx), (right_idx, left_idx))
    )
    roots = point_ids[
        find_component_roots(len(point_ids), nodes[left_idx], nodes[right_idx])
    ]
    return pa.table(
        {"point": point_ids, "links": link_counts.astype(np.int64), "root": roots}
    ).filter(link_counts > 0)


def _normalize_embeddings(members: pa.Table) -> np.ndarray:
    """L2-normalize embeddings in double precision. Dividing by the largest absolute component first avoids overflow."""
    vectors = (
        members["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(members), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
