"""Command-line interface for running the reports with `spark-submit` or `python -m dialtally`."""

import argparse
import logging
from collections.abc import Sequence

from dialtally.plans.journal import RunJournal
from dialtally.plans.run import DEFAULT_OUTPUT, run_reports
from dialtally.quality.gate import QualityCheckFailed
from dialtally.quality.suites import EXPECTED_ROWS
from dialtally.schemas import DATASETS
from dialtally.session import build_session, log_to_console
from dialtally.sources.csv_sink import PartFilesSink, SingleFileSink
from dialtally.workspace import scratch_scope

log = logging.getLogger(__name__)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dialtally", description="Check three CSV datasets and publish six reports."
    )
    parser.add_argument(
        "activity", help="CSV file or folder with the employees' call activity"
    )
    parser.add_argument(
        "profile", help="CSV file or folder with the employees' profiles"
    )
    parser.add_argument("sales", help="CSV file or folder with the sales")
    parser.add_argument(
        "--output", default=DEFAULT_OUTPUT, help="folder for the reports (%(default)s)"
    )
    parser.add_argument(
        "--halt-on-failure",
        action="store_true",
        help="publish nothing if a check fails",
    )
    parser.add_argument(
        "--skip-intermediate", action="store_true", help="make only the basic checks"
    )
    parser.add_argument(
        "--infer-types",
        action="store_true",
        help="take the column types from the values",
    )
    parser.add_argument(
        "--part-files",
        action="store_true",
        help="publish each report as a folder of part files",
    )
    parser.add_argument(
        "--journal",
        metavar="FOLDER",
        help="record the run in the journal that lies there",
    )
    parser.add_argument(
        "--expected-rows",
        type=int,
        nargs=3,
        default=[EXPECTED_ROWS[dataset] for dataset in DATASETS],
        metavar=("ACTIVITY", "PROFILE", "SALES"),
        help="the number of rows that each dataset should have %(default)s",
    )
    return parser


@scratch_scope()
def main(arguments: Sequence[str] | None = None) -> int:
    """Run the reports and return the exit code: 0 if they were published, 1 if a quality check halted the run."""
    options = _parser().parse_args(arguments)
    log_to_console()
    spark = build_session()
    try:
        run_reports(
            spark,
            options.activity,
            options.profile,
            options.sales,
            options.output,
            halt_on_failure=options.halt_on_failure,
            skip_intermediate=options.skip_intermediate,
            expected_rows=dict(zip(DATASETS, options.expected_rows)),
            sink=PartFilesSink() if options.part_files else SingleFileSink(),
            journal=RunJournal(spark, options.journal) if options.journal else None,
            infer_types=options.infer_types,
        )
    except QualityCheckFailed as exc:
        log.error("Halted at check %d; nothing was published.", exc.failure.seq)
        return 1
    return 0
