"""Connected components by randomised contraction.

Each node picks as its leader the minimum of itself and its neighbours under some ordering, and nodes
with the same leader are merged into one node of a smaller graph. A random ordering removes at least
a quarter of the nodes on average, regardless of topology, so even long chains take a logarithmic
number of passes over shrinking data (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each ordering is reused for a few passes: a hub takes the label of its minimum
neighbour in one pass, so all its other neighbours merge into it in the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64

from retail_marts.sources.paths import ScratchFolder, SharedPath, materialize

PASSES_PER_ORDER = 3
# One million edges at the default Arrow batch size.
MAX_BUFFERED_BATCHES = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the `component` of every non-isolated `node` in `edges_df`, which has two bigint columns.

    A component is labelled with its smallest node id. Self-loops and edges with a null endpoint are
    ignored. All joins use materialized tables, so that Spark can split partitions skewed by hub nodes.
    """
    with ScratchFolder(edges_df.sparkSession, "contraction") as scratch:
        roots_df = (scratch / "roots").hold(_contract(edges_df, scratch))
        labels_df = (scratch / "names").hold(
            roots_df.groupBy("leader").agg(F.min("node").alias("component"))
        )
        return materialize(
            roots_df.join(labels_df, "leader").select("node", "component"), "components"
        )


def component_labels(edges_df: DataFrame) -> DataFrame:
    """Like `connected_components`, but use an arbitrary member node as the label, saving a shuffle and a join."""
    with ScratchFolder(edges_df.sparkSession, "contraction") as scratch:
        return materialize(
            _contract(edges_df, scratch).toDF("node", "component"), "components"
        )


def contract_partition_edges(edges_df: DataFrame) -> DataFrame:
    """Replace each partition-local component with a star centred on its smallest node.

    This preserves the components and never increases the edge count. It removes cycles and chains
    from each partition without a shuffle, so fewer contraction passes are needed.
    """

    # A nested function is pickled by value, so the executors do not need this package installed.
    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, MAX_BUFFERED_BATCHES)):
            table = pa.Table.from_batches(buffered_batches)
            nodes, endpoints = np.unique(
                np.append(table["a"], table["b"]), return_inverse=True
            )
            roots = np.arange(len(nodes))
            endpoints = endpoints.reshape(2, -1)
            while (unmerged_edges := endpoints[:, endpoints[0] != endpoints[1]]).size:
                np.minimum.at(
                    roots, unmerged_edges.max(axis=0), unmerged_edges.min(axis=0)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                endpoints = roots[unmerged_edges]
            yield pa.record_batch({"a": nodes[roots], "b": nodes}).filter(
                nodes[roots] != nodes
            )

    return (
        edges_df.toDF("a", "b")
        .filter("a <> b")
        .mapInArrow(contract_to_stars, "a bigint, b bigint")
    )


def _contract(edges_df: DataFrame, scratch: SharedPath) -> DataFrame:
    """Contract the graph until no edges remain, and return the final `leader` of each non-isolated `node`."""
    edges_df = (scratch / "edges").hold(_normalize_edges(edges_df.toDF("a", "b")))
    contractions = []
    while not contractions or not edges_df.isEmpty():
        step = len(contractions)
        leaders_df = (scratch / f"leaders-{step}").hold(
            _choose_leaders(edges_df, step // PASSES_PER_ORDER)
        )
        contractions.append(leaders_df)
        joined_df = edges_df.join(leaders_df.toDF("a", "leader_a"), "a").join(
            leaders_df.toDF("b", "leader_b"), "b"
        )
        edges_df = (scratch / f"edges-{step}").hold(
            _normalize_edges(joined_df.selectExpr("leader_a AS a", "leader_b AS b"))
        )

    roots_df = contractions.pop()
    for leaders_df in reversed(contractions):
        resolved_df = leaders_df.join(roots_df.toDF("leader", "root"), "leader", "left")
        roots_df = resolved_df.selectExpr("node", "coalesce(root, leader) AS leader")
    return roots_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: the lowest-ranked of the node and its neighbours.

    Seed 0 ranks by node id instead of by hash, so stars centred on their smallest node contract in one pass.
    """

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("candidate")
    )
    return candidates_df.groupBy("node").agg(
        min_by("candidate", rank("candidate")).alias("leader")
    )
