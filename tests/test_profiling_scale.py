"""Profiling scales by adding tasks, keeping partition sizes bounded and counts exact as cardinality grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from dialtally.operators.skew import ROWS_PER_SALT_CONF
from dialtally.quality.profiling import profile_columns, value_counts
from tests.support import collect_sorted_rows, settings
from tests.test_scale import count_rows_by


@pytest.mark.parametrize("size", [5000, 40_000])
def test_distinct_values_per_partition_are_bounded(spark, size):
    df = spark.range(size).selectExpr(
        "id", "id / 2 AS half", "string(id) AS digits", "id % 3 AS rest"
    )
    with settings(spark, {ROWS_PER_SALT_CONF: 500}):
        rows_per_partition = count_rows_by(value_counts(df), spark_partition_id())
    assert sum(rows_per_partition) == 3 * size + 3
    assert max(rows_per_partition) < 3000


def test_frequent_values_in_high_cardinality_columns_are_not_double_counted(spark):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id < 1000 THEN 7 WHEN id >= 1500 THEN id END AS caller",
        "CASE WHEN id < 900 THEN double('0.0') WHEN id < 905 THEN double('-0.0')"
        " WHEN id < 1500 THEN double('NaN') ELSE id END AS amount",
        "if(id < 2000, '', string(id)) AS note",
    )
    with settings(spark, {ROWS_PER_SALT_CONF: 50}):
        assert collect_sorted_rows(profile_columns(df)) == [
            ("amount", 3000, 0, 1502, 905, 0.0, 2999.0, None),
            ("caller", 3000, 500, 1501, 1000, 7.0, 2999.0, None),
            ("note", 3000, 0, 1001, 2000, None, None, 4),
        ]
