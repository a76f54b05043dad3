"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): each node is merged into
its first neighbour in a random ordering, which removes a constant fraction of the nodes per iteration regardless
of graph diameter. In this implementation, each task also merges the components within its own partition of edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from starsift.operators.joins import lookup
from starsift.shipping import ship_package
from starsift.sources.scratch import Staging

MAX_EDGES_IN_MEMORY = 500_000


def connected_components(
    edges: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in ``edges``, an undirected edge list of two same-typed columns.

    ``component`` is an arbitrary representative node shared by all nodes in a component. Each task holds at most
    about ``links_in_memory`` edges at a time, and a node's edges are never grouped into a single task.
    The result stays in the shared scratch space; intermediate results are deleted.
    """
    ship_package(edges.sparkSession)
    with Staging(edges.sparkSession, "contraction") as staging:
        edges = edges.toDF("node", "neighbour")
        mappings = []
        for iteration in count():
            edges, num_edges = staging.stage_evenly(edges)
            tasks = num_edges // links_in_memory + 1
            mapping = staging.stage(
                _contract_graph(
                    edges.coalesce(tasks), iteration, links_in_memory
                ).coalesce(tasks)
            )
            mappings.append(mapping.select("node", "component"))
            if mapping.where("NOT settled").isEmpty():
                break
            edges = _get_cross_component_edges(edges, mappings[-1])

        components = mappings.pop()
        while mappings:
            merged = lookup(
                mappings.pop(), components.toDF("component", "merged"), ["component"]
            )
            components = merged.select(
                "node", coalesce("merged", "component").alias("component")
            )
        return Staging(edges.sparkSession, "components").stage(components)


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given in-memory edges between zero-indexed nodes."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_graph(edges: DataFrame, seed: int, links_in_memory: int) -> DataFrame:
    """Map each node to its next representative. A node is ``settled`` if all tasks that saw it chose the same one."""
    node_type = edges.schema["node"].dataType.simpleString()
    priorities = {
        f"{endpoint}_turn": xxhash64(lit(seed), endpoint)
        for endpoint in ("node", "neighbour")
    }
    candidate_roots = edges.withColumns(priorities).mapInPandas(
        partial(_propose_roots, links_in_memory),
        f"node {node_type}, turn long, root {node_type}",
    )
    return candidate_roots.groupBy("node").agg(
        F.min(struct("turn", "root"))["root"].alias("component"),
        (F.min("root") == F.max("root")).alias("settled"),
    )


def _get_cross_component_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(edges, components.toDF("node", "a"), ["node"])
    joined = lookup(joined, components.toDF("neighbour", "b"), ["neighbour"])
    return (
        joined.where("a != b")
        .selectExpr("least(a, b) AS node", "greatest(a, b) AS neighbour")
        .distinct()
    )


def _propose_roots(
    limit: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _find_local_roots(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _find_local_roots(pd.concat(buffer))


def _find_local_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node in ``edges`` to the node in its component with the smallest random priority (``turn``)."""
    endpoint_codes, nodes = pd.factorize(
        np.concatenate([edges["node"], edges["neighbour"]])
    )
    priorities = np.empty(len(nodes), np.int64)
    priorities[endpoint_codes] = np.concatenate(
        [edges["node_turn"], edges["neighbour_turn"]]
    )
    sort_order = np.argsort(priorities)
    nodes = nodes[sort_order]
    priorities = priorities[sort_order]
    root = find_component_roots(
        len(nodes), *np.split(np.argsort(sort_order)[endpoint_codes], 2)
    )
    return pd.DataFrame({"node": nodes, "turn": priorities[root], "root": nodes[root]})
