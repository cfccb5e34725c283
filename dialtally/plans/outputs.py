"""Output definitions that map each report to its file and sort order."""

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dialtally.concurrency import map_concurrently
from dialtally.operators.employees import caller_weights, units_per_caller
from dialtally.operators.ranking import Order
from dialtally.operators.sizes import fits_broadcast
from dialtally.operators.unions import union_all
from dialtally.plans import reports
from dialtally.schemas import ACTIVITY, PROFILE, SALES
from dialtally.sources.csv_sink import CsvOutput, CsvSink, SingleFileSink, StagedCsv
from dialtally.sources.tables import Tables

# Tables from `preaggregate_sales`. If one is passed with the datasets, its report reads it instead of the raw sales.
HOME_PRODUCT_UNITS = "home_product_units"
COUNTRY_UNITS = "country_units"


@dataclass(frozen=True)
class Output:
    """A published report. The sum of its `control_column` lets a recipient verify the file."""

    build: Callable[[Tables], DataFrame]
    order: Callable[[], Order]
    control_column: str | None


OUTPUTS = {
    "it_data": Output(
        lambda tables: reports.top_sellers(tables[ACTIVITY], tables[PROFILE]),
        reports.seller_order,
        "sales_amount",
    ),
    "marketing_address_info": Output(
        lambda tables: reports.mailing_list(tables[ACTIVITY], tables[PROFILE]),
        lambda: [],
        None,
    ),
    "department_breakdown": Output(
        lambda tables: reports.department_breakdown(tables[ACTIVITY], tables[PROFILE]),
        lambda: ["area"],
        "total_sales_amount",
    ),
    "top_3": Output(
        lambda tables: reports.top_performers(tables[ACTIVITY], tables[PROFILE]),
        lambda: ["area", "rank", "name"],
        "sales_amount",
    ),
    "top_3_most_sold_per_department_netherlands": Output(
        lambda tables: reports.top_products(
            tables.get(HOME_PRODUCT_UNITS, tables[SALES]), tables[ACTIVITY]
        ),
        lambda: ["area", "rank", "product_sold"],
        "total_quantity",
    ),
    "best_salesperson": Output(
        lambda tables: reports.best_salespeople(
            tables.get(COUNTRY_UNITS, tables[SALES]), tables[PROFILE]
        ),
        lambda: ["country", "name"],
        "total_quantity",
    ),
}


def preaggregate_sales(tables: Tables) -> dict[str, DataFrame]:
    """Pre-aggregate units per caller for each sales report whose employee lookup is too large to broadcast."""
    sales, aggregates = tables[SALES], {}
    if not fits_broadcast(caller_weights(tables[ACTIVITY], "area")):
        domestic_units = units_per_caller(
            sales.filter(col("country") == reports.HOME_COUNTRY), ["product_sold"]
        )
        aggregates[HOME_PRODUCT_UNITS] = domestic_units.withColumn(
            "country", lit(reports.HOME_COUNTRY)
        )
    if not fits_broadcast(caller_weights(tables[PROFILE], "name")):
        aggregates[COUNTRY_UNITS] = units_per_caller(sales, ["country"])
    return aggregates


def build_reports(tables: Tables) -> dict[str, DataFrame]:
    """Build all reports from the three datasets, keyed by output name."""
    return {name: output.build(tables) for name, output in OUTPUTS.items()}


def publish_reports(
    tables: Tables, output_dir: str, sink: CsvSink = SingleFileSink()
) -> dict[str, CsvOutput]:
    """Build each report and write it to `<output_dir>/<name>`, by default as the single file `<name>.csv`.

    All reports are computed and staged concurrently before any is committed. With single-file output, a report
    that fails to compute therefore leaves all previously published files unchanged.
    """

    def stage_report(name: str) -> StagedCsv:
        return sink.stage(
            OUTPUTS[name].build(tables),
            posixpath.join(output_dir, name),
            OUTPUTS[name].order(),
        )

    staged = map_concurrently(tables[SALES].sparkSession, stage_report, OUTPUTS)
    return {name: sink.commit(file) for name, file in staged.items()}


def read_reports(
    spark: SparkSession, files: Mapping[str, CsvOutput]
) -> dict[str, DataFrame]:
    """Read the published reports back from their files."""
    return {name: file.read(spark) for name, file in files.items()}


def compute_control_totals(report_dfs: Tables) -> DataFrame:
    """Compute the `row_count` and `control_total` of each `output`."""

    def aggregate_report(name: str) -> DataFrame:
        column = OUTPUTS[name].control_column
        total = F.sum(column) if column else lit(None)
        return report_dfs[name].agg(
            lit(name).alias("output"),
            count("*").alias("row_count"),
            total.cast("double").alias("control_total"),
        )

    return union_all(map(aggregate_report, report_dfs))
