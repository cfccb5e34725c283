"""Daily sales totals and data quality metrics from the sales stream."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    make_dt_interval,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from dialtally.functions.numbers import sum_or_zero
from dialtally.functions.times import day_of
from dialtally.operators.employees import distinct_caller_ids
from dialtally.sources.versions import SnapshotTable
from dialtally.streaming.jobs import RunningTotals, StreamingJob, append_to_parquet

log = logging.getLogger(__name__)


class DailyCountrySales(StreamingJob):
    """Aggregates sales by sale date and country, and writes late or undated rows to a side table.

    Lateness is determined by each row's `sold_at` and `received_at`. The state has one row per date and country.
    """

    SCHEMA = "sold_on date, country string, sale_count long, total_quantity long, late_count long, late_quantity long"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay: timedelta = timedelta(weeks=1),
    ):
        super().__init__(spark, folder)
        self._allowed_delay = allowed_delay
        self._totals = SnapshotTable(spark, f"{folder}/daily_sales", self.SCHEMA)
        self._side_table = f"{folder}/late_and_undated_sales"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_undated = col("sold_at").isNull()
        is_late = col("received_at") > col("sold_at") + make_dt_interval(
            secs=lit(self._allowed_delay.total_seconds())
        )
        totals = (
            stream.filter(~is_undated)
            .groupBy(day_of("sold_at").alias("sold_on"), "country")
            .agg(
                count_if(~is_late).alias("sale_count"),
                sum_or_zero(when(~is_late, col("quantity"))).alias("total_quantity"),
                count_if(is_late).alias("late_count"),
                sum_or_zero(when(is_late, col("quantity"))).alias("late_quantity"),
            )
        )
        side_df = stream.filter(is_undated | is_late).withColumn(
            "reason", when(is_undated, "undated").otherwise("late")
        )
        return {
            "daily_sales": totals.writeStream.outputMode("complete").foreachBatch(
                self.process
            ),
            "late_and_undated_sales": append_to_parquet(side_df, self._side_table),
        }

    def process(self, totals: DataFrame, batch_id: int) -> None:
        """Write a snapshot of the totals after a micro-batch."""
        if not self._totals.write(totals, batch_id):
            # A replayed batch may already be committed, but Spark saves its state only if the batch is evaluated.
            totals.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self._totals.read()

    def set_aside(self) -> DataFrame:
        """Read the late and undated rows from the side table, labelled by `reason`."""
        return self.spark.read.parquet(self._side_table)


class QualityMonitor(StreamingJob):
    """Counts invalid sales by arrival date and logs a warning when they exceed 10% of a day's rows."""

    SCHEMA = (
        "received_on date, row_count long, null_ids long, negative_ages long, negative_quantities long,"
        " unknown_callers long, bad_rows long"
    )

    def __init__(self, activity: DataFrame, folder: str):
        super().__init__(activity.sparkSession, folder)
        self._activity = activity
        self._counts = RunningTotals(self.spark, f"{folder}/daily_quality", self.SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sales = stream.select("id", "caller_id", "age", "quantity", "received_at")
        return {"daily_quality": sales.writeStream.foreachBatch(self.process)}

    def process(self, sales: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the counts and log a warning for each affected day above the alert threshold."""
        counts = self._counts.add(self._count_flaws(sales), ["received_on"], batch_id)
        prev_counts = self._counts.read(as_of=batch_id - 1)
        alerts = (
            _with_alert_flag(counts)
            .filter("alert")
            .join(prev_counts, ["received_on", "row_count"], "left_anti")
        )
        for day in sorted(alerts.collect()):  # At most one row per day.
            log.warning(
                "%d of the %d sales received on %s are flawed.",
                day.bad_rows,
                day.row_count,
                day.received_on,
            )

    def result(self) -> DataFrame:
        return _with_alert_flag(self._counts.read())

    def _count_flaws(self, sales: DataFrame) -> DataFrame:
        row_checks = {
            "null_ids": col("id").isNull(),
            "negative_ages": col("age") < 0,
            "negative_quantities": col("quantity") < 0,
        }
        pre_aggregated = (
            sales.withColumns({"received_on": day_of("received_at"), **row_checks})
            .groupBy("received_on", "caller_id", *row_checks)
            .agg(count("*").alias("rows"))
        )
        flag_cols = [*row_checks, "unknown_callers"]
        return (
            pre_aggregated.join(
                distinct_caller_ids(self._activity, "is_known"), "caller_id", "left"
            )
            .withColumn("unknown_callers", col("is_known").isNull())
            .withColumn("bad_rows", greatest(*flag_cols))
            .groupBy("received_on")
            .agg(
                F.sum("rows").alias("row_count"),
                *(
                    sum_or_zero(when(col(flag), col("rows"))).alias(flag)
                    for flag in [*flag_cols, "bad_rows"]
                ),
            )
        )


def _with_alert_flag(counts: DataFrame) -> DataFrame:
    return counts.withColumn("alert", col("bad_rows") * 10 > col("row_count"))
