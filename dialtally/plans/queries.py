"""Entry points for running individual reports or the full job on a directory of Parquet tables.

Files are written to a new directory under `spark.checkpoint.dir`. Use `run` or `outputs` to set the output path.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, map_from_arrays, struct

from dialtally.deliveries.consolidation import consolidate
from dialtally.operators.employees import join_employees
from dialtally.plans import reports
from dialtally.plans.journal import RunJournal
from dialtally.plans.outputs import OUTPUTS, compute_control_totals, read_reports
from dialtally.plans.run import check_and_publish, run_reports
from dialtally.quality.gate import QualityCheckFailed
from dialtally.schemas import ACTIVITY, DELIVERIES, PROFILE, SALES
from dialtally.sources.csv_sink import SingleFileSink
from dialtally.sources.filesystem import FileSystem
from dialtally.sources.tables import read_table, read_tables
from dialtally.workspace import materialize, new_scratch_path


def employee_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each employee's call activity to their profile. Four reports are based on this join."""
    return join_employees(
        read_table(spark, sf_dir, ACTIVITY), read_table(spark, sf_dir, PROFILE)
    )


def address_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each profile's address into street address and postcode."""
    return reports.split_addresses(
        read_table(spark, sf_dir, PROFILE).select("id", "address")
    )


def it_top_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the top 100 IT employees by revenue."""
    return _publish(spark, sf_dir, "it_data")


def marketing_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the mailing list of the Marketing department."""
    return _publish(spark, sf_dir, "marketing_address_info")


def department_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return revenue and call success rate per department."""
    return _publish(spark, sf_dir, "department_breakdown")


def top_performers_per_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return each department's top three employees with a call success rate above 75%."""
    return _publish(spark, sf_dir, "top_3")


def top_products_per_department(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return each department's top three products in the Netherlands."""
    return _publish(
        spark, sf_dir, "top_3_most_sold_per_department_netherlands", [SALES, ACTIVITY]
    )


def best_salesperson_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the salesperson with the most units sold in each country, grouped by name."""
    return _publish(spark, sf_dir, "best_salesperson", [SALES, PROFILE])


def best_salesperson_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's top seller by units, grouped by id so that employees who share a name stay separate."""
    return reports.best_salespeople(
        read_table(spark, sf_dir, SALES), read_table(spark, sf_dir, PROFILE), "id"
    )


def report_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job on the CSV files delivered by the branches, and return a summary of the six output files."""
    run_dir = new_scratch_path(spark, "report-run")
    inputs = consolidate(read_table(spark, sf_dir, DELIVERIES), f"{run_dir}/input")
    output_dir = f"{run_dir}/output"
    files = run_reports(
        spark, inputs[ACTIVITY], inputs[PROFILE], inputs[SALES], output_dir
    ).files

    fs = FileSystem(spark, output_dir)
    relative_paths = {
        name: file.path.removeprefix(f"{output_dir}/") for name, file in files.items()
    }
    headers = {name: fs.first_line(file.path) for name, file in files.items()}
    return compute_control_totals(read_reports(spark, files)).select(
        "output",
        per_output(relative_paths).alias("file"),
        per_output(headers).alias("header"),
        "row_count",
        "control_total",
    )


def report_run_halt_on_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job with `halt_on_failure`. Return one row with its status, first failed check and file count."""
    output_dir = new_scratch_path(spark, "strict-report-run")
    try:
        checks = check_and_publish(
            read_tables(spark, sf_dir), output_dir, halt_on_failure=True
        ).checks
        status = "completed"
    except QualityCheckFailed as exc:
        checks, status = exc.results, "halted"
    written_files = FileSystem(spark, output_dir).glob(f"{output_dir}/*/*.csv")

    check = struct("seq", "dataset", "rule", "column_name", "observed", "expected")
    first_failure = checks.filter(~col("passed")).agg(F.min(check).alias("check"))
    return first_failure.select(
        lit(status).alias("status"),
        "check.*",
        lit(len(written_files)).alias("files_written"),
    )


def report_run_skip_intermediate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job with only the basic checks, and return its warnings and each report's row count."""
    output_dir = new_scratch_path(spark, "basic-report-run")
    result = check_and_publish(
        read_tables(spark, sf_dir), output_dir, skip_intermediate=True
    )
    warnings = result.checks.filter(~col("passed")).select(
        lit("warning").alias("kind"),
        concat_ws(".", "dataset", "rule", "column_name").alias("item"),
        "observed",
    )
    row_counts = compute_control_totals(read_reports(spark, result.files)).select(
        lit("output").alias("kind"),
        col("output").alias("item"),
        col("row_count").alias("observed"),
    )
    return warnings.unionByName(row_counts)


def run_journal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the job with default options, then with `halt_on_failure`, and return both runs' journal entries."""
    run_dir = new_scratch_path(spark, "journalled-report-run")
    tables = read_tables(spark, sf_dir)
    journal = RunJournal(spark, run_dir)
    check_and_publish(tables, f"{run_dir}/output", journal=journal)
    with suppress(QualityCheckFailed):
        check_and_publish(
            tables, f"{run_dir}/output", halt_on_failure=True, journal=journal
        )
    return journal.entries()


def per_output(values: Mapping[str, str]) -> Column:
    """Look up the row's `output` column in `values`."""
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[col("output")]


def _publish(
    spark: SparkSession,
    sf_dir: str,
    name: str,
    datasets: Sequence[str] = (ACTIVITY, PROFILE),
) -> DataFrame:
    """Compute one report and write its file. The returned DataFrame is unaffected by CSV whitespace trimming."""
    report_df = materialize(OUTPUTS[name].build(read_tables(spark, sf_dir, datasets)))
    SingleFileSink().write(
        report_df, f"{new_scratch_path(spark, 'report')}/{name}", OUTPUTS[name].order()
    )
    return report_df
