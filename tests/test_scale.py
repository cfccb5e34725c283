"""Scalability tests covering rows per task, shuffled columns and files read per load."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from dialtally.layers.current import CurrentSales
from dialtally.layers.silver import validate_sales
from dialtally.models.anomalies import score_anomalies
from dialtally.operators.employees import join_employees
from dialtally.operators.lookups import MAX_RANGES, build_range_filter
from dialtally.operators.skew import DEFAULT_ROWS_PER_SALT, SALT_COL, HotKeys, with_salt
from dialtally.schemas import ACTIVITY, SALES
from dialtally.sources.tables import read_table
from dialtally.workspace import materialize
from tests.support import (
    NOON,
    get_physical_plan,
    collect_sorted_rows,
    make_sale,
    settings,
    create_input_df,
)


def count_rows_by(df, column) -> list[int]:
    return [count for _, count in collect_sorted_rows(df.groupBy(column).count())]


def count_shuffles_with_column(df, column: str) -> int:
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(
        f"{column}#" in inputs
        for inputs in re.findall(r"\(\d+\) Exchange\nInput (.*)", plan)
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, "10m"])
def test_skewed_join_output_is_distributed_across_tasks(spark, broadcast_bytes):
    skewed_df = materialize(
        spark.range(5000, numPartitions=1).selectExpr(
            "if(id < 4000, 7, id) AS id", "id AS number"
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        rows_per_task = count_rows_by(
            join_employees(skewed_df, skewed_df.withColumnRenamed("number", "other")),
            spark_partition_id(),
        )
    assert sum(rows_per_task) == 4000 * 4000 + 1000
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_contiguous_hot_key_in_small_file_is_detected_and_salted(spark):
    skewed_df = materialize(
        spark.range(2_000_000, numPartitions=1).select(lit(7).alias("id"))
    )
    rows_per_salt = count_rows_by(
        with_salt(HotKeys(skewed_df, ["id"]).with_slices(skewed_df)), SALT_COL
    )
    assert sum(rows_per_salt) == 2_000_000
    assert max(rows_per_salt) < 1.3 * DEFAULT_ROWS_PER_SALT


def test_sales_validation_distributes_hot_key_across_tasks(spark):
    sales_df = materialize(
        spark.range(1_500_000, numPartitions=1).select(
            *(lit(1).alias(name) for name in make_sale())
        )
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 50,
        },
    ):
        rows_per_task = count_rows_by(
            validate_sales(sales_df, create_input_df(spark, ACTIVITY, [(1,)])).dropna(),
            spark_partition_id(),
        )
    assert sum(rows_per_task) == 1_500_000 - 1
    assert max(rows_per_task) <= 2.5 * DEFAULT_ROWS_PER_SALT


def test_sales_validation_shuffles_only_rows_with_duplicate_ids(spark, sample_folder):
    validated_df = validate_sales(
        *(read_table(spark, sample_folder, name) for name in (SALES, ACTIVITY))
    )
    assert count_shuffles_with_column(validated_df, "recipient") == 1
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*BroadcastHashJoin.*LeftSemi",
        get_physical_plan(validated_df),
    )


def test_anomaly_scoring_shuffles_sales_at_most_once_by_seller_and_once_by_customer(
    spark, sample_folder
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "24k"}):
        scored_df = score_anomalies(
            *(read_table(spark, sample_folder, name) for name in (SALES, ACTIVITY))
        )
        assert 1 <= count_shuffles_with_column(scored_df, "recipient") <= 2


def test_range_filter_covers_all_values_and_excludes_largest_gaps(spark):
    values = [
        None,
        -(2**63) + 2**20,
        2**63 - 1,
        5,
        9,
        *(step**2 << 21 for step in range(1, 100)),
    ]
    condition = build_range_filter(
        spark.createDataFrame([(value,) for value in values], "id long"), "id"
    )
    gap_values = [-(2**50), (99**2 << 21) - 1, 2**50]
    filtered_df = spark.createDataFrame(
        [(value,) for value in values + gap_values], "id long"
    ).filter(condition)
    assert {row.id for row in filtered_df.collect()} == set(values)
    assert str(condition).count(">=") == MAX_RANGES


def test_compaction_limits_files_read_across_many_small_loads(spark, tmp_path):
    def make_batch(batch_id: int):
        values = {"quantity": batch_id, "received_at": NOON + timedelta(hours=batch_id)}
        return create_input_df(
            spark,
            SALES,
            [make_sale(id=sale_id, **values) for sale_id in (batch_id, batch_id // 2)],
        )

    file_counts = []
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 1, "spark.sql.codegen.wholeStage": False},
    ):
        for batch_id in range(1, 51):
            ledger = CurrentSales(spark, str(tmp_path)).ledger
            ledger.merge(make_batch(batch_id))
            file_counts.append(len(ledger.rows().inputFiles()))
            if batch_id == 31:  # Simulate a run interrupted during compaction.
                (tmp_path / "current_sales/versions=16-31/_SUCCESS").unlink()
        ledger.merge(make_batch(20).union(make_batch(50)))
    assert max(file_counts) <= 24
    assert collect_sorted_rows(ledger.changes(51)) == []
    latest_quantity_by_id = {
        sale_id: batch_id
        for batch_id in range(1, 51)
        for sale_id in (batch_id, batch_id // 2)
    }
    assert collect_sorted_rows(ledger.rows(), "id", "quantity") == sorted(
        latest_quantity_by_id.items()
    )
