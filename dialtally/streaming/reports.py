"""Incrementally updated management reports that share their definitions with the batch reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from dialtally.functions.numbers import sum_or_zero
from dialtally.layers.current import CurrentEmployees
from dialtally.operators.lookups import build_range_filter
from dialtally.operators.totals import merge_totals
from dialtally.plans import reports
from dialtally.sources.versions import AppendedTable, SnapshotTable
from dialtally.streaming.jobs import RunningTotals, StreamingJob
from dialtally.workspace import materialize, scratch_scope

_COUNTERS = ("calls_made", "calls_successful")


class LiveTopProducts(StreamingJob):
    """Maintains each department's three best-selling products in a country from the sales stream.

    Totals are kept for all products, since any of them could reach the top three later.
    """

    UNITS = "area string, product_sold string, total_quantity long"

    def __init__(
        self, activity: DataFrame, folder: str, country: str = reports.HOME_COUNTRY
    ):
        super().__init__(activity.sparkSession, folder)
        self._activity, self._country = activity, country
        self._units = RunningTotals(self.spark, f"{folder}/product_units", self.UNITS)
        self._ranking = SnapshotTable(
            self.spark, f"{folder}/top_products", f"{self.UNITS}, rank int"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sales = stream.filter(col("country") == self._country).select(
            "caller_id", "product_sold", "quantity"
        )
        return {"top_products": sales.writeStream.foreachBatch(self.process)}

    def process(self, sales: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of the country's sales to the totals and write the updated ranking."""
        units = self._units.add(
            reports.product_units(sales, self._activity),
            ["area", "product_sold"],
            batch_id,
        )
        self._ranking.write(reports.rank_products(units), batch_id)

    def result(self) -> DataFrame:
        return self._ranking.read()


class LiveBestSalespeople(StreamingJob):
    """Maintains each country's top salesperson from the sales stream.

    Each micro-batch appends only its own quantities and compares the affected sellers' totals with the previous
    leaders. A country is fully re-ranked only when returned orders have lowered its maximum total.
    """

    UNITS = "country string, name string, total_quantity long"
    KEYS = ("country", "name")

    def __init__(self, profile: DataFrame, folder: str):
        super().__init__(profile.sparkSession, folder)
        self._profile = profile
        self._units = AppendedTable(
            self.spark,
            f"{folder}/seller_units",
            f"{self.UNITS}, slot long",
            self._filed,
        )
        self._leaders = SnapshotTable(
            self.spark, f"{folder}/best_salespeople", self.UNITS
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        sales = stream.select("caller_id", "country", "quantity")
        return {"best_salespeople": sales.writeStream.foreachBatch(self.process)}

    @scratch_scope()
    def process(self, sales: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's quantities per seller and write the updated leaders."""
        self._units.write(
            self._filed(reports.seller_units(sales, self._profile)), batch_id
        )
        if self._leaders.has_version(batch_id):
            return
        batch_units = self._units.added_in(batch_id)
        all_units = self._units.read()
        prev_leaders = self._leaders.read()
        pruned_units = all_units.filter(build_range_filter(batch_units, "slot"))
        updated_totals = self._totals(
            pruned_units.join(batch_units, "slot", "left_semi")
        )
        unchanged = (
            prev_leaders.withColumn("slot", self._slot())
            .join(batch_units, "slot", "left_anti")
            .drop("slot")
        )
        leaders = materialize(
            reports.top_sellers_by_country(updated_totals.unionByName(unchanged))
        )

        def get_max_totals(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy(struct("country").alias("market")).agg(
                F.max("total_quantity").alias(output_col)
            )

        to_rerank = get_max_totals(leaders, "after").join(
            get_max_totals(prev_leaders, "before"), "market"
        )
        to_rerank = to_rerank.filter(col("after") < col("before"))
        if not to_rerank.isEmpty():
            join_cond = struct("country") == col("market")
            reranked = reports.top_sellers_by_country(
                self._totals(all_units.join(to_rerank, join_cond, "left_semi"))
            )
            leaders = leaders.join(to_rerank, join_cond, "left_anti").unionByName(
                reranked
            )
        self._leaders.write(leaders, batch_id)

    def result(self) -> DataFrame:
        return self._leaders.read()

    def _totals(self, units: DataFrame) -> DataFrame:
        return units.groupBy(*self.KEYS).agg(
            F.sum("total_quantity").alias("total_quantity")
        )

    def _slot(self) -> Column:
        """Return a seller's hash bucket for sorting and lookups. Sellers that collide are recomputed together."""
        return shiftright(xxhash64(*self.KEYS), 28)

    def _filed(self, units: DataFrame, _versions: range | None = None) -> DataFrame:
        return (
            self._totals(units)
            .withColumn("slot", self._slot())
            .sortWithinPartitions("slot")
        )


class LiveDepartmentBreakdown(StreamingJob):
    """Maintains headcount, revenue and call success rate per department from the employee change stream.

    Totals are updated from the rows each merge adds and retracts. Amounts are summed as decimals to avoid cumulative
    rounding errors. Amounts that can't be cast to decimal losslessly, such as NaN, are counted by value instead.
    """

    SCHEMA = "area string, employee_count long, total_sales_amount double, call_success_rate string"
    TOTALS = (
        "area string, odd_amount double, employees long, sales_amount decimal(38, 6), sales_amount_rows long, "
        "calls_made long, calls_made_rows long, calls_successful long, calls_successful_rows long"
    )

    def __init__(self, initial_employees: DataFrame, folder: str):
        super().__init__(initial_employees.sparkSession, folder)
        self._employees = CurrentEmployees(self.spark, folder)
        self._employees.start_from(initial_employees)
        self._totals = SnapshotTable(
            self.spark, f"{folder}/department_totals", self.TOTALS
        )
        self._breakdown = SnapshotTable(
            self.spark, f"{folder}/department_breakdown", self.SCHEMA
        )
        self._add_up_changes()

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"department_breakdown": stream.writeStream.foreachBatch(self.process)}

    def process(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of changes and write the updated breakdown."""
        self._employees.merge(changes)
        self._add_up_changes()
        self._breakdown.write(self._figures(), batch_id)

    def result(self) -> DataFrame:
        return (
            self._figures()
            if self._breakdown.latest_version() is None
            else self._breakdown.read()
        )

    @scratch_scope()
    def _add_up_changes(self) -> None:
        """Write a totals snapshot for each employee table version that hasn't been applied yet."""
        amount = col("sales_amount")
        sign = col("sign").cast("long")
        decimal_amount = amount.try_cast("decimal(18, 6)")
        is_lossless = decimal_amount.cast("double").eqNullSafe(amount)
        measures = {
            "sales_amount": when(is_lossless, decimal_amount),
            **{name: col(name) for name in _COUNTERS},
        }
        for version in self._employees.ledger.versions_from(
            self._totals.next_version()
        ):
            deltas = self._employees.changes(version).select(
                "area",
                when(~is_lossless, amount).alias("odd_amount"),
                sign.alias("employees"),
                *((sign * value).alias(name) for name, value in measures.items()),
                *(
                    when(col(name).isNotNull(), sign).alias(f"{name}_rows")
                    for name in measures
                ),
            )
            totals = merge_totals(self._totals.read(), deltas, ["area", "odd_amount"])
            self._totals.write(totals.filter(col("employees") > 0), version)

    def _figures(self) -> DataFrame:
        def null_if_no_values(name: str, total: Column) -> Column:
            return when(F.sum(f"{name}_rows") > 0, total)

        revenue = sum_or_zero("sales_amount").cast("double") + sum_or_zero(
            col("odd_amount") * col("employees")
        )
        calls_made, calls_successful = (
            null_if_no_values(name, F.sum(name)) for name in _COUNTERS
        )
        departments = self._totals.read().groupBy("area")
        return departments.agg(
            F.sum("employees").alias("employee_count"),
            *reports.department_metrics(
                null_if_no_values("sales_amount", revenue), calls_made, calls_successful
            ),
        )
