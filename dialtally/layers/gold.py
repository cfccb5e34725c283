"""Gold layer: the six reports built from clean rows, and incrementally refreshed sales totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dialtally.concurrency import map_concurrently, run_concurrently
from dialtally.functions.numbers import sum_or_zero
from dialtally.layers.current import CurrentSales
from dialtally.layers.silver import screen_employees, screen_sales
from dialtally.operators.employees import roll_up_caller_totals
from dialtally.operators.totals import merge_totals
from dialtally.plans.outputs import publish_reports, preaggregate_sales
from dialtally.schemas import ACTIVITY, PROFILE, SALES
from dialtally.sources.csv_sink import CsvOutput
from dialtally.sources.tables import Tables
from dialtally.sources.versions import SnapshotTable
from dialtally.workspace import materialize


def validate_to_silver(tables: Tables, base_dir: str) -> tuple[Tables, DataFrame]:
    """Validate the three datasets, write them to `<base_dir>/silver`, and return clean tables and rejected sales."""
    spark = tables[SALES].sparkSession
    silver_dir = f"{base_dir}/silver"
    employees, sales = run_concurrently(
        spark,
        lambda: screen_employees(tables[ACTIVITY], tables[PROFILE], silver_dir).clean,
        lambda: screen_sales(tables[SALES], tables[ACTIVITY], silver_dir),
    )
    employee_tables = {
        name: employees.select(tables[name].columns) for name in (ACTIVITY, PROFILE)
    }
    return {**employee_tables, SALES: sales.clean}, sales.quarantine


def with_sales_aggregates(
    clean: Tables, raw: Tables, rejected_sales: DataFrame
) -> tuple[Tables, Tables]:
    """Return the clean and raw datasets, each extended with its `preaggregate_sales` results.

    Raw sales are the union of clean and rejected sales, so the clean aggregates are computed once and reused.
    """
    clean_aggs, rejected_aggs = (
        preaggregate_sales({**clean, SALES: df})
        for df in (clean[SALES], rejected_sales)
    )
    materialized = map_concurrently(
        rejected_sales.sparkSession,
        lambda name: materialize(clean_aggs[name]),
        clean_aggs,
    )
    raw_aggs = {
        name: agg.unionByName(rejected_aggs[name]) for name, agg in materialized.items()
    }
    return {**clean, **materialized}, {**raw, **raw_aggs}


def publish_clean_reports(
    tables: Tables, base_dir: str, clean: Tables | None = None
) -> dict[str, CsvOutput]:
    """Validate the three datasets into `<base_dir>/silver` and publish reports on clean rows to `<base_dir>/gold`.

    Pass `clean` to skip validation if the clean tables from `validate_to_silver` are already available.
    """
    if clean is None:
        clean, _ = validate_to_silver(tables, base_dir)
    return publish_reports(clean, f"{base_dir}/gold")


class SalesTotals:
    """Materialized sale counts and quantities by country, department and product, using each sale's latest version.

    Version n of the totals corresponds to version n of the current sales and is computed by applying the delta
    to version n - 1. Corrections are retracted from the departments listed in `activity`, so the totals
    need a full rebuild if that table changes.
    """

    KEYS = ("country", "area", "product_sold")
    SCHEMA = "country string, area string, product_sold string, sale_count long, total_quantity long"

    def __init__(self, activity: DataFrame, base_dir: str):
        self._activity = activity
        self.sales = CurrentSales(activity.sparkSession, base_dir)
        self._table = SnapshotTable(
            activity.sparkSession, f"{base_dir}/sales_totals", self.SCHEMA
        )

    def apply(self, sales: DataFrame, load_no: int) -> None:
        """Upsert a load into the current sales and refresh the totals."""
        self.sales.merge(sales, load_no)
        self.catch_up()

    def catch_up(self) -> None:
        """Apply all pending sales versions to the totals. Several may be pending after an interrupted run."""
        for version in self.sales.ledger.versions_from(self._table.next_version()):
            totals = merge_totals(
                self._table.read(), self._difference(version), self.KEYS
            )
            self._table.write(totals.filter(col("sale_count") > 0), version)

    def rows(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    def _difference(self, version: int) -> DataFrame:
        group_keys = ["country", "product_sold"]
        caller_deltas = (
            self.sales.ledger.changes(version)
            .groupBy("caller_id", *group_keys)
            .agg(
                F.sum("sign").alias("sale_count"),
                sum_or_zero(col("sign") * col("quantity").cast("long")).alias(
                    "total_quantity"
                ),
            )
        )
        return roll_up_caller_totals(caller_deltas, self._activity, "area", group_keys)
