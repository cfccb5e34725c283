"""Pairwise comparison within buckets of any size, using *tiles* of a few hundred rows instead of a row per pair."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from dialtally.llm.tasks import store
from dialtally.operators.skew import salted_join

_VALUES_PER_BATCH = 4096


def lay_out(
    members: DataFrame,
    payloads: DataFrame,
    *,
    bucket: Sequence[str],
    member: str,
    cluster: str,
    weight: Column
) -> DataFrame:
    """Join members to their `payloads` and replicate them across tiles so each cross-cluster pair is compared once.

    Each bucket is split into slices with a total `weight` of about 1. A tile is identified by its two slices, `left`
    and `right`, one of which is the row's `own` slice. If a bucket needs multiple slices, its largest cluster gets
    dedicated ones. These don't need to be compared with each other, so the cost stays linear for a huge cluster that
    shares its bucket with only a few other members.
    """
    total_weight = F.sum("slices")
    max_weight = F.max("slices")
    layouts = (
        members.groupBy(*bucket, cluster)
        .agg(F.sum(least(weight, lit(1))).alias("slices"))
        .groupBy(*bucket)
        .agg(
            count("*").alias("clusters"),
            when(total_weight > 1, max_by(cluster, "slices")).alias("largest"),
            ceil(total_weight - max_weight).alias("stray_slices"),
            when(total_weight > 1, ceil(max_weight)).otherwise(0).alias("other_slices"),
        )
        .filter(col("clusters") > 1)
        .drop("clusters")
    )
    is_minority = ~col(cluster).eqNullSafe(col("largest"))
    num_shared = col("stray_slices")
    num_dedicated = col("other_slices")
    slice_id = when(is_minority, pmod(xxhash64(member), num_shared)).otherwise(
        num_shared + pmod(xxhash64(member), num_dedicated)
    )
    paired_slices = sequence(
        lit(0), when(is_minority, num_shared + num_dedicated).otherwise(num_shared) - 1
    )
    return (
        salted_join(members, store(layouts), bucket)
        .join(payloads, member)
        .select("*", slice_id.alias("own"), explode(paired_slices).alias("facing"))
        .withColumns(
            {"left": least("own", "facing"), "right": greatest("own", "facing")}
        )
        .drop("largest", "stray_slices", "other_slices", "facing")
    )


def overlap_counts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of the sets delimited by `offsets`. Only off-diagonal entries are valid."""
    num_sets = len(offsets) - 1
    _, codes, counts = np.unique(
        values[offsets[0] : offsets[-1]], return_inverse=True, return_counts=True
    )
    is_shared = counts[codes] > 1
    rows = np.arange(num_sets).repeat(np.diff(offsets))[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[codes[is_shared]]

    overlaps = np.zeros((num_sets, num_sets), np.int64)
    width = np.count_nonzero(counts > 1)
    for begin in range(0, width, _VALUES_PER_BATCH):
        incidence = np.zeros(
            (num_sets, min(width - begin, _VALUES_PER_BATCH)), np.float32
        )
        in_batch = (columns >= begin) & (columns < begin + _VALUES_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - begin] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def component_representatives(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given a symmetric adjacency matrix."""
    representatives = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if representatives[root] < 0 else []
        while len(frontier):
            representatives[frontier] = root
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (representatives < 0)
            )
    return representatives
