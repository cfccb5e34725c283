"""Department prediction scales by adding tasks, keeping partition sizes bounded as sellers increase."""

import pytest
from pyspark.sql.functions import spark_partition_id

from dialtally.models.departments import predict_departments
from dialtally.operators.skew import ROWS_PER_SALT_CONF
from tests.support import group_by_key, collect_sorted_rows, settings


@pytest.mark.parametrize("sellers", [1000, 8000])
def test_sellers_per_partition_are_bounded(spark, sellers):
    activity = spark.range(sellers).selectExpr("id", "concat('Area ', id % 10) AS area")
    sales = activity.selectExpr(
        "id AS caller_id",
        "explode(array('Lamp', concat('Model ', id % 10))) AS product_sold",
    )
    with settings(spark, {ROWS_PER_SALT_CONF: 1000}):
        predicted = collect_sorted_rows(
            predict_departments(sales, activity).withColumn(
                "task", spark_partition_id()
            )
        )
    assert [row[:4] for row in predicted] == [
        (seller_id, 2, *[f"Area {seller_id % 10}"] * 2) for seller_id in range(sellers)
    ]
    assert max(map(len, group_by_key(predicted, lambda row: row[4]).values())) < 450
