"""The report job: load the three datasets, validate them, and publish the six reports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dialtally.concurrency import map_concurrently
from dialtally.plans.journal import RunJournal
from dialtally.plans.outputs import OUTPUTS, publish_reports
from dialtally.quality.gate import QualityCheckFailed, enforce_rules
from dialtally.quality.suites import EXPECTED_ROWS, basic_suite, full_suite
from dialtally.schemas import ACTIVITY, CSV_SCHEMAS, PROFILE, SALES, UNREPORTED_COLUMNS
from dialtally.sources.csv_sink import CsvOutput, CsvSink, SingleFileSink
from dialtally.sources.csv_source import read_by_header, read_inferring_types
from dialtally.sources.tables import Tables
from dialtally.workspace import materialize

log = logging.getLogger(__name__)

DEFAULT_OUTPUT = "output"


@dataclass(frozen=True)
class RunResult:
    """The result of a completed run: its input tables, one row per check, and its files keyed by output name."""

    tables: Tables
    checks: DataFrame
    files: dict[str, CsvOutput]

    def report(self, name: str) -> DataFrame:
        """Return one report in the sort order of its file, without CSV whitespace trimming."""
        report_df = OUTPUTS[name].build(self.tables)
        order = OUTPUTS[name].order()
        return report_df.orderBy(*order) if order else report_df


def run_reports(
    spark: SparkSession,
    activity_path: str,
    profile_path: str,
    sales_path: str,
    output_dir: str = DEFAULT_OUTPUT,
    *,
    halt_on_failure: bool = False,
    skip_intermediate: bool = False,
    expected_rows: Mapping[str, int] = EXPECTED_ROWS,
    sink: CsvSink = SingleFileSink(),
    journal: RunJournal | None = None,
    infer_types: bool = False,
) -> RunResult:
    """Run `check_and_publish` on three CSV inputs, each a file or a directory of files with headers.

    Each input is parsed once and materialized as Parquet, so checks and reports read only the columns they need.

    Args:
        infer_types: Infer column types from the data instead of using the standard schemas. All files of an
            input must then have the same header.
    """
    paths = {ACTIVITY: activity_path, PROFILE: profile_path, SALES: sales_path}
    log.info("Loading %s", ", ".join(paths.values()))
    read_csv = read_inferring_types if infer_types else read_by_header

    def load_dataset(dataset: str) -> DataFrame:
        return materialize(
            read_csv(spark, paths[dataset], CSV_SCHEMAS[dataset]).drop(
                *UNREPORTED_COLUMNS
            )
        )

    return check_and_publish(
        map_concurrently(spark, load_dataset, paths),
        output_dir,
        halt_on_failure=halt_on_failure,
        skip_intermediate=skip_intermediate,
        expected_rows=expected_rows,
        sink=sink,
        journal=journal,
    )


def check_and_publish(
    tables: Tables,
    output_dir: str = DEFAULT_OUTPUT,
    *,
    halt_on_failure: bool = False,
    skip_intermediate: bool = False,
    expected_rows: Mapping[str, int] = EXPECTED_ROWS,
    sink: CsvSink = SingleFileSink(),
    journal: RunJournal | None = None,
) -> RunResult:
    """Validate the three datasets, then publish the six reports under `output_dir`.

    Failed checks are logged and do not filter out any rows. To recover from an interrupted run, rerun it.

    Args:
        halt_on_failure: Raise `QualityCheckFailed` at the first failed check, before writing to `output_dir`.
        skip_intermediate: Run only the basic checks.
        expected_rows: The expected row count of each dataset.
        sink: The sink used to write the reports.
        journal: Where to record the run, whether it completes or halts.
    """
    options = {
        "halt_on_failure": halt_on_failure,
        "skip_intermediate": skip_intermediate,
    }
    log.info(
        "Reporting on %s under %s, with the options %s",
        ", ".join(tables),
        output_dir,
        options,
    )
    rules = (
        basic_suite(expected_rows) if skip_intermediate else full_suite(expected_rows)
    )
    try:
        checks = enforce_rules(tables, rules, halt_on_failure=halt_on_failure)
    except QualityCheckFailed as exc:
        if journal:
            journal.record(options, exc.results, None)
        raise
    files = publish_reports(tables, output_dir, sink)
    if journal:
        journal.record(options, checks, files)
    log.info("Published %d reports under %s", len(files), output_dir)
    return RunResult(tables, checks, files)
