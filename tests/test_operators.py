"""Compare the skew-handling operators with native Spark or brute-force implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, spark_partition_id

from dialtally.matching.companies import build_typo_edges
from dialtally.operators.components import connected_components
from dialtally.operators.lookups import filter_by_key
from dialtally.operators.ranking import with_first_flag
from dialtally.operators.running import MAX, SUM, with_running_aggregate
from dialtally.operators.skew import HotKeys, salted_join
from tests.support import assert_same_rows, collect_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return 600 rows in six partitions, a third with key 7 and a sixth with a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE 100 + id % 97 END AS key"
    return spark.range(600, numPartitions=6).selectExpr(
        key_expr, "id AS number", "id * 37 % 101 AS value"
    )


def brute_force_components(edges: list[tuple]) -> list[tuple]:
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def test_only_frequent_keys_are_hot(skewed):
    regular_df, hot_df = HotKeys(skewed, ["key"]).split(skewed)
    assert Counter(collect_sorted_rows(hot_df, "key")) == {(7,): 200, (None,): 100}
    assert regular_df.count() == 300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    lookup = spark.createDataFrame(
        [(7, "a"), (7, "b"), (101, "c"), (None, "d"), (5, "e")], "key int, label string"
    )
    assert collect_sorted_rows(
        salted_join(skewed, lookup, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.shuffle.partitions": 8}):
        joined = salted_join(skewed, skewed.groupBy("key").count(), ["key"])
        rows_per_partition = Counter(
            partition_id
            for key, partition_id in joined.select(
                "key", spark_partition_id()
            ).collect()
            if key == 7
        )
    assert rows_per_partition.total() == 200
    assert max(rows_per_partition.values()) <= 100


def test_salted_join_rejects_join_type_that_would_duplicate_rows(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_key_matches_native_join(spark, skewed, how):
    lookup = spark.range(300).selectExpr("id % 150 * 2 AS value")
    filtered = filter_by_key(skewed, lookup, col("value"), how)
    assert (
        collect_sorted_rows(filtered)
        == collect_sorted_rows(skewed.join(lookup, "value", how), *skewed.columns)
        != []
    )


def test_first_flag_marks_one_row_per_key_despite_duplicates(skewed):
    duplicates = skewed.select("key", (col("value") % 2).alias("value"))
    flagged = collect_sorted_rows(
        with_first_flag(duplicates, ["key"], [desc("value")], "is_first")
    )
    assert [row[:2] for row in flagged] == collect_sorted_rows(duplicates)
    assert [row[:2] for row in flagged if row[2]] == collect_sorted_rows(
        duplicates.groupBy("key").agg(F.max("value"))
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_sum_matches_window_with_null_and_non_finite_sort_keys(
    skewed, descending
):
    special_values_sql = "CASE number WHEN 0 THEN NULL WHEN 3 THEN 'NaN' WHEN 6 THEN 'Infinity' WHEN 9 THEN '-Infinity'"
    df = skewed.withColumn(
        "number", expr(f"double({special_values_sql} ELSE string(number - 300) END)")
    )
    direction = desc if descending else asc
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(direction("number"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running = with_running_aggregate(
        df,
        "total",
        SUM,
        col("value"),
        keys=["key"],
        along="number",
        descending=descending,
    )
    assert_same_rows(
        collect_sorted_rows(running),
        collect_sorted_rows(
            df.withColumn("total", F.sum("value").over(preceding_window))
        ),
    )


def test_inclusive_running_max_includes_ties(skewed):
    running = with_running_aggregate(
        skewed,
        "latest",
        MAX,
        col("number"),
        keys=["key"],
        along="value",
        inclusive=True,
    )
    inclusive_window = Window.partitionBy("key").orderBy("value")
    assert collect_sorted_rows(running) == collect_sorted_rows(
        skewed.withColumn("latest", F.max("number").over(inclusive_window))
    )


@pytest.mark.parametrize("links_per_chunk", [4, 1000])
def test_connected_components_handle_long_chain_large_star_and_degenerate_edges(
    spark, links_per_chunk
):
    chain_nodes = random.Random(0).sample(range(40), 40)
    star_edges = [(500, leaf) for leaf in range(100, 200)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (900, 900),
        (-1, 2**62),
        (2**62, -1),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        components = connected_components(
            spark.createDataFrame([*edges, (None, 1)], "a long, b long"),
            links_per_chunk,
        )
    assert collect_sorted_rows(components) == brute_force_components(edges)


def test_typo_edges_produce_same_components_as_pairwise_comparison(spark):
    def is_one_edit_apart(left: str, right: str) -> bool:
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    rng = random.Random(0)
    names = {
        prefix + "".join(rng.choices("abé\U0001f600", k=rng.randint(4, 6)))
        for prefix in ("", "x" * 58) * 150
    }
    nodes = list(enumerate(names))
    expected_edges = [
        (src, dst)
        for src, src_name in nodes
        for dst, dst_name in nodes
        if is_one_edit_apart(src_name, dst_name)
    ]
    edges = collect_sorted_rows(
        build_typo_edges(spark.createDataFrame(nodes, "node long, form string"))
    )
    assert brute_force_components(edges) == brute_force_components(expected_edges) != []
