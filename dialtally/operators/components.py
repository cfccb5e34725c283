"""Connected components of a graph represented as an edge list.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and small-star
steps alternate until every component is a star rooted at its smallest node. Long paths shrink geometrically,
the edge count never grows, and no task needs to hold an entire component.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from dialtally.operators.skew import salted_join
from dialtally.workspace import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edge_list: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` with its `component`, identified by the smallest node in that component.

    `edge_list` has two columns of the same type, numeric or string. Nodes with only self-loops are excluded.
    """
    src, dst = edge_list.columns
    edges = materialize(
        edge_list.where(col(src) != col(dst)).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        )
    )
    # Larger chunks contract more of each component locally, leaving fewer iterations.
    num_chunks = 1 + edges.count() // edges_per_chunk
    edges = materialize(_contract_chunks(edges.coalesce(num_chunks), edges_per_chunk))
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges))
        edges = materialize(_small_star(edges))
    roots = edges.select(col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = salted_join(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: attach each node and its other parents to its smallest parent."""
    joined = salted_join(edges, _find_min_parents(edges), ["node"])
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("as_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.sum("as_child").alias("parents")
    )
    return degrees.where((col("parents") > 0) & (col("edges") > 1)).isEmpty()


def _contract_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract the components within each chunk of a partition into stars to reduce later shuffles.

    The helpers are nested so that they are serialized with the task and executors don't need this package installed.
    """

    def contract(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(
            np.concatenate([chunk["node"], chunk["parent"]]), sort=True
        )
        left, right = np.split(codes, 2)
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        is_child = root != np.arange(len(nodes))
        return pd.DataFrame({"node": nodes[is_child], "parent": nodes[root[is_child]]})

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk: list[pd.DataFrame] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= edges_per_chunk:
                yield contract(pd.concat(chunk))
                chunk = []
        if chunk:
            yield contract(pd.concat(chunk))

    return edges.mapInPandas(contract_partition, edges.schema)
