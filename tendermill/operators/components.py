"""Connected components by iterative graph contraction.

Each task contracts the edges in its partition into star graphs. A node seen by several tasks links their stars, and
those links become the edges of the next, smaller graph. Star centres are chosen at random, so even a long chain
shrinks by a constant fraction per iteration, and a high-degree node's edges never have to fit in one task.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tendermill.operators.joins import lookup, force_shuffle_join
from tendermill.schemas import LONG, struct
from tendermill.workspace import materialize


def _local_components(edges: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    """For each chunk of edges, map every node to its local component's ``centre``, the node with the lowest hash."""

    def contract_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([chunk["draw_a"], chunk["draw_b"]])
        hash_order = np.argsort(hashes)
        codes = np.empty_like(hash_order)
        codes[hash_order], nodes = pd.factorize(
            np.concatenate([chunk["a"], chunk["b"]])[hash_order]
        )
        node_hashes = np.empty(len(nodes), dtype=hashes.dtype)
        node_hashes[codes] = hashes

        a, b = np.split(codes, 2)
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return pd.DataFrame(
            {"node": nodes, "centre": nodes[parent], "draw": node_hashes[parent]}
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_at_once:
                yield contract_chunk(pd.concat(buffer))
                buffer = []
        if buffer:
            yield contract_chunk(pd.concat(buffer))

    hash_cols = {
        f"draw_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
    }
    node_type = edges.schema["a"].dataType
    return edges.withColumns(hash_cols).mapInPandas(
        contract_partition, struct(node=node_type, centre=node_type, draw=LONG)
    )


def connected_components(edges: DataFrame, edges_at_once: int = 1_000_000) -> DataFrame:
    """Label each ``node`` of the non-null edges ``a, b`` with ``component``, a representative node of its component.

    Each task buffers about ``edges_at_once`` edges in memory, regardless of partition size.
    """
    levels = []
    for seed in count():
        stars = materialize(
            _local_components(
                edges.select("a", "b").distinct().hint("rebalance", "a"),
                seed,
                edges_at_once,
            )
        )
        assignments = stars.groupBy("node").agg(
            F.min(F.struct("draw", "centre"))["centre"].alias("component")
        )
        levels.append(assignments)
        cross_edges = lookup(stars, force_shuffle_join(assignments), "node").where(
            "centre != component"
        )
        edges = materialize(cross_edges.selectExpr("component AS a", "centre AS b"))
        if edges.isEmpty():
            break

    labels = levels.pop()
    for level in reversed(levels):
        parent_labels = force_shuffle_join(
            labels.selectExpr("node AS component", "component AS above")
        )
        merged = lookup(level, parent_labels, "component", "left")
        labels = materialize(
            merged.selectExpr("node", "coalesce(above, component) AS component")
        )
    return labels
