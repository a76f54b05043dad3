"""Near-duplicate detection using MinHash LSH with tensored banding and exact verification.

Standard banding needs independent minhashes for every hash table. Tensoring (Andoni and Indyk, 2006; Christiani, 2019)
uses two small collections of half keys, and each (left, right) pair forms the key of one table: 400 tables of six
minhashes need 120 minhashes instead of 2,400. A key can collide only if both its halves do, so half keys are counted
first, which prunes most documents before any full key is generated.

Small buckets emit all their pairs as candidates. Documents in oversized buckets, such as large duplicate clusters or
short texts sharing a boilerplate line, go through an exact prefix filter instead, and are compared only if they are
not already in the same connected component. Every edge is verified against the full shingle sets.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starsift.llm.ragged import RaggedArray
from starsift.llm.shingles import (
    compute_minhash_bands,
    compute_parity_bitmaps,
    compute_shingle_sets,
)
from starsift.llm.texts import map_documents, text_function
from starsift.operators.components import connected_components
from starsift.operators.joins import lookup, lookup_wide, semi_join
from starsift.sources.scratch import Staging

_BATCH_BYTES = 1 << 20
_SETS_PER_SALT = 128
_BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100.
    Each of the two collections has ``halves`` half keys of ``rows`` minhashes. Buckets with more than
    ``small_bucket`` documents are treated as oversized.
    """

    percent: int = 75
    width: int = 5
    halves: int = 20
    rows: int = 3
    small_bucket: int = 8

    def miss_chance(self) -> float:
        """Return the LSH false negative rate at the threshold: 1 in 28,000 by default, and far lower above it."""
        return 1 - (1 - (1 - (self.percent / 100) ** self.rows) ** self.halves) ** 2


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` marks rows with that id.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width forms one shingle.
    Rows with a null text, no words or a null id never match and are kept. Rows that share an id are treated as one
    document, which matches if any of its texts does. Other columns are ignored.
    """
    sketches, components = _link(docs, config)
    groups = lookup(sketches, components, ["doc_id"]).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as ``kept``, preserving all columns."""
    _, components = _link(docs, config)
    duplicate_ids = components.where("doc_id != component_id").select("doc_id")
    packed = docs.select("doc_id", struct("*").alias("row"))
    return lookup_wide(
        packed, duplicate_ids, ["doc_id"], "left_anti", duplicate_ids.count()
    ).select("row.*")


def _link(docs: DataFrame, config: SimilarityConfig) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id`` and ``n_shingles`` for every row, and the ``component_id`` of each id that has a match."""
    spark = docs.sparkSession
    schema = "n_shingles long, fingerprint binary, halves array<long>"
    sketch_udf = text_function(
        spark, partial(_compute_sketches, config), schema, _BATCH_BYTES
    )
    sketches = Staging(spark, "minhashes").stage(map_documents(docs, sketch_udf))

    with Staging(spark, "minhash-steps") as staging:
        # Deduplicate identical shingle sets so each is searched once, represented by its smallest id.
        eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        canonical = eligible.groupBy("fingerprint").agg(
            F.min("doc_id").alias("original"),
            count("*").alias("copies"),
            first("halves").alias("halves"),
        )
        duplicated = canonical.where("copies > 1").select("fingerprint", "original")
        exact_edges = lookup(eligible, duplicated, ["fingerprint"], "inner").select(
            "doc_id", "original"
        )

        buckets, _ = staging.stage_evenly(
            _build_lsh_buckets(
                canonical.selectExpr("original AS doc_id", "halves"), config
            )
        )
        sets = _compute_candidate_shingles(docs, buckets, config, staging)
        prefixes, _ = staging.stage_evenly(
            _build_prefix_index(sets.where("crowded"), config)
        )
        candidates = _generate_bucket_pairs(buckets.where("NOT crowded")).union(
            prefixes.select("doc_id", "hub")
        )
        components = connected_components(
            exact_edges.union(_verified(candidates, sets, config))
        )

        candidates, num_pairs = staging.stage_evenly(
            _find_candidate_pairs(prefixes, sets, components, config)
        )
        if num_pairs:
            doc_ids = candidates.select(
                explode(array(*candidates.columns)).alias("doc_id")
            )
            new_edges = _verified(
                candidates,
                lookup(sets, doc_ids, ["doc_id"], "left_semi", 2 * num_pairs),
                config,
            )
            components = connected_components(components.union(new_edges))
    component_ids = components.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    assignments = lookup(components, component_ids, ["component"]).select(
        col("node").alias("doc_id"), "component_id"
    )
    return sketches.select("doc_id", "n_shingles"), assignments


def _build_lsh_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``members`` of each distinct small bucket, plus one ``crowded`` row per oversized bucket member."""
    halves = sketches.select("doc_id", explode("halves").alias("half"))
    collisions = semi_join(
        halves, halves.groupBy("half").count().where("count > 1").select("half")
    )
    sides = [
        collect_set(when(col("half").bitwiseAND(1) == side, col("half")))
        for side in (0, 1)
    ]
    collisions = collisions.groupBy("doc_id").agg(
        sides[0].alias("lefts"), sides[1].alias("rights")
    )
    collisions = collisions.where("size(lefts) > 0 AND size(rights) > 0")

    keys = collisions.withColumn("left", explode("lefts")).withColumn(
        "right", explode("rights")
    )
    keys = keys.select("doc_id", xxhash64("left", "right").alias("key"))
    bucket_sizes = keys.groupBy("key").count().where("count > 1")
    members = lookup(keys, bucket_sizes, ["key"], "inner").withColumn(
        "crowded", col("count") > config.small_bucket
    )
    bucket_key = when(col("crowded"), col("doc_id")).otherwise(col("key"))
    buckets = members.groupBy("crowded", bucket_key).agg(
        sort_array(collect_set("doc_id")).alias("members")
    )
    return buckets.select("crowded", "members").distinct()


def _compute_candidate_shingles(
    docs: DataFrame, buckets: DataFrame, config: SimilarityConfig, staging: Staging
) -> DataFrame:
    """Compute full ``shingles`` for bucketed documents, flagging those in any oversized bucket as ``crowded``."""
    members = buckets.select(explode("members").alias("doc_id"), "crowded")
    members, num_ids = staging.stage_evenly(
        members.groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    )
    texts = lookup_wide(
        docs.select("doc_id", "text"), members, ["doc_id"], "inner", num_ids
    )
    schema = "shingles array<long>, bitmap array<long>"
    shingle_udf = text_function(
        docs.sparkSession, partial(_compute_shingles, config), schema, _BATCH_BYTES
    )
    sets, num_rows = staging.stage_counted(
        texts.withColumn("set", shingle_udf("text")).select(
            "doc_id", "crowded", "set.*"
        )
    )
    has_duplicate_ids = num_rows > num_ids
    return staging.stage(sets.distinct()) if has_duplicate_ids else sets


def _generate_bucket_pairs(small_buckets: DataFrame) -> DataFrame:
    exploded = small_buckets.select("members", explode("members").alias("a"))
    return exploded.select("a", explode("members").alias("b")).where("a > b")


def _build_prefix_index(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index the shingles that could be the rarest one a set shares with a match (prefix filter; Xiao et al., 2008).

    ``rest`` counts the set's shingles from that one onward and bounds the overlap, so the set can only match sets of
    at most ``reach`` shingles. Each shingle is assigned a ``hub``: the set containing it with the smallest fraction of
    rarer shingles, which is the most likely to match the others.
    """
    postings = sets.withColumns(
        {"set": xxhash64("shingles"), "size": size("shingles").cast("long")}
    )
    postings = postings.select(
        "doc_id", "set", "size", explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    max_overlap = (
        row_number()
        .over(Window.partitionBy("doc_id", "set").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    postings = lookup(postings, frequencies, ["shingle"], "inner").withColumn(
        "rest", max_overlap
    )
    postings = postings.where(100 * col("rest") >= config.percent * col("size"))
    max_match_size = expr(f"{100 + config.percent} * rest div {config.percent} - size")
    postings = postings.select(
        "shingle", "doc_id", "size", max_match_size.alias("reach")
    )

    size_ratio = col("reach") / col("size")
    hubs = postings.groupBy("shingle").agg(
        F.max(struct(size_ratio, "doc_id"))["doc_id"].alias("hub"),
        F.min("size").alias("smallest"),
        count("*").alias("sets"),
    )
    postings = lookup(postings, hubs.where("sets > 1"), ["shingle"], "inner")
    return postings.where("reach >= smallest").drop("smallest")


def _find_candidate_pairs(
    prefixes: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find pairs in different components that pass both the prefix filter and the bitmap filter.

    At least one set in each pair (the ``stray`` column) is outside the component of the shingle's hub.
    """
    for key, alias in (("hub", "hub_component"), ("doc_id", "component")):
        prefixes = lookup(prefixes, components.toDF(key, alias), [key]).withColumn(
            alias, coalesce(alias, key)
        )
    prefixes = lookup(
        prefixes, sets.where("crowded").select("doc_id", "bitmap"), ["doc_id"], "inner"
    )

    # Salt the join key to spread frequent shingles across tasks, and replicate each probe row to every salt.
    num_salts = ceil(col("sets") / _SETS_PER_SALT)
    postings = prefixes.withColumn("salt", pmod(xxhash64("doc_id"), num_salts))
    probes = prefixes.where("component != hub_component").withColumn(
        "stray", struct("*")
    )
    probes = probes.select(
        "shingle", "stray", explode(sequence(lit(0), num_salts - 1)).alias("salt")
    )

    hamming_sql = " + ".join(
        f"bit_count(bitmap[{word}] ^ stray.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    pairs = postings.join(probes, ["shingle", "salt"]).where(
        "component != stray.component AND size <= stray.reach AND stray.size <= reach"
        f" AND {100 + config.percent} * ({hamming_sql}) <= {100 - config.percent} * (size + stray.size)"
    )
    return pairs.selectExpr("doc_id", "stray.doc_id AS stray").distinct()


def _verified(
    candidates: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate id pairs whose full shingle sets meet the Jaccard threshold.

    Hubs must be in the second column. Their rows are then already wide at that join, so Spark detects and splits the
    skewed partitions.
    """
    pairs = candidates.toDF("a", "b").where("a != b").distinct()
    for side in ("a", "b"):
        pairs = lookup(
            pairs,
            sets.select("doc_id", "shingles").toDF(side, f"{side}_set"),
            [side],
            "inner",
        )
    overlap = size(array_intersect("a_set", "b_set")).cast("long")
    total_size = size("a_set").cast("long") + size("b_set")
    return pairs.where(
        (100 + config.percent) * overlap >= config.percent * total_size
    ).select("a", "b")


def _compute_sketches(config: SimilarityConfig, texts: RaggedArray) -> tuple:
    sets = compute_shingle_sets(texts, config.width)
    halves = compute_minhash_bands(sets, 2 * config.halves, config.rows).view(np.int64)
    # The lowest bit encodes whether a half key belongs to the left or right collection.
    halves = halves << 1 | np.arange(halves.shape[1]) % 2
    fingerprints = list(map(xxhash.xxh3_128_digest, sets.as_bytes()))
    return sets.lengths, fingerprints, RaggedArray.of_matrix(halves).as_lists()


def _compute_shingles(config: SimilarityConfig, texts: RaggedArray) -> list[pa.Array]:
    sets = compute_shingle_sets(texts, config.width)
    bitmaps = RaggedArray.of_matrix(compute_parity_bitmaps(sets, _BITMAP_WORDS))
    return [
        RaggedArray(rows.values.view(np.int64), rows.offsets).as_lists()
        for rows in (sets, bitmaps)
    ]
