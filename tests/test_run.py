"""Tests for the CLI commands: the CSV-to-CSV report pipeline and the single-query runner."""

import csv
import os
from pathlib import Path

import pytest

from dialtally import cli, run_query
from dialtally.plans.journal import RunJournal
from dialtally.plans.outputs import read_reports
from dialtally.plans.run import run_reports
from dialtally.schemas import ACTIVITY, CSV_SCHEMAS, DATASETS, SALES
from dialtally.sources.csv_sink import STAGING_FOLDER, PartFilesSink
from tests.small_team import EXPECTED_REPORTS, TEAM_TABLES, TEAM_ROW_COUNTS
from tests.support import sort_rows, collect_sorted_rows, write_input_tables


def write_inputs(folder: Path, tables: dict) -> list[str]:
    for dataset, rows in tables.items():
        with open(folder / f"{dataset}.csv", "w", newline="") as file:
            csv.writer(file).writerows([CSV_SCHEMAS[dataset].names, *rows])
    return [f"{folder}/{dataset}.csv" for dataset in DATASETS]


def get_logged_warnings(caplog) -> list[str]:
    return [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a function that runs the CLI on the given tables and writes reports to `tmp_path/reports`."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(tables: dict, *options: str) -> int:
        return cli.main(
            [
                *write_inputs(tmp_path, tables),
                "--output",
                f"{tmp_path}/reports",
                *options,
            ]
        )

    return run_cli


def test_run_logs_warnings_and_overwrites_output_of_interrupted_run(
    command, tmp_path, caplog
):
    staging_folder = tmp_path / "reports" / "top_3" / STAGING_FOLDER
    staging_folder.mkdir(parents=True)
    (staging_folder / "part-00000-stale-c000.csv").write_text("stale\n")
    (staging_folder.parent / "top_3.csv").write_text("stale\n")

    assert command(TEAM_TABLES) == 0
    assert get_logged_warnings(caplog) == [
        "[employee_activity] Expected 1000 rows, found 5.",
        "[employee_profile] Expected 1000 rows, found 5.",
        "[phone_sales] Expected 10000 rows, found 6.",
    ]
    for name, expected_rows in EXPECTED_REPORTS.items():
        folder = tmp_path / "reports" / name
        assert os.listdir(folder) == [f"{name}.csv"]
        _, *actual_rows = csv.reader((folder / f"{name}.csv").read_text().splitlines())
        assert actual_rows == [list(map(str, row)) for row in expected_rows]
        assert f"Wrote {folder}/{name}.csv" in caplog.messages


def test_strict_run_halts_on_first_failure_and_writes_no_reports(
    spark, command, tmp_path, caplog
):
    invalid_tables = {
        **TEAM_TABLES,
        ACTIVITY: [*TEAM_TABLES[ACTIVITY][:4], (1, "IT", -1, 0)],
    }
    assert (
        command(
            invalid_tables,
            "--halt-on-failure",
            "--expected-rows",
            "5",
            "5",
            "6",
            "--journal",
            str(tmp_path),
        )
        == 1
    )
    assert get_logged_warnings(caplog) == [
        "[employee_activity] Column 'id' has 1 duplicate value(s)."
    ]
    assert not (tmp_path / "reports").exists()
    assert collect_sorted_rows(RunJournal(spark, str(tmp_path)).entries()) == [
        (1, 1, "option", "halt_on_failure", "true", None),
        (1, 2, "option", "skip_intermediate", "false", None),
        *(
            (1, entry_no, "input", dataset, None, TEAM_ROW_COUNTS[dataset])
            for entry_no, dataset in enumerate(DATASETS, 3)
        ),
        (1, 6, "warning", ACTIVITY, get_logged_warnings(caplog)[0], None),
        (1, 7, "end", "halted", None, None),
    ]


def test_run_with_basic_checks_schema_inference_and_part_files(spark, tmp_path):
    unknown_caller_sale = (7, 99, "Acme", "Piet", 30, "Netherlands", "Laptop", 1)
    run = run_reports(
        spark,
        *write_inputs(
            tmp_path, {**TEAM_TABLES, SALES: [*TEAM_TABLES[SALES], unknown_caller_sale]}
        ),
        f"{tmp_path}/reports",
        halt_on_failure=True,
        skip_intermediate=True,
        expected_rows={**TEAM_ROW_COUNTS, SALES: 7},
        sink=PartFilesSink(),
        infer_types=True,
    )
    assert run.checks.count() == 14
    for name, report_df in read_reports(spark, run.files).items():
        assert (tmp_path / "reports" / name / "parts" / "_SUCCESS").exists()
        assert collect_sorted_rows(report_df) == sort_rows(EXPECTED_REPORTS[name])
        assert list(map(tuple, run.report(name).collect())) == EXPECTED_REPORTS[name]


def test_run_query_executes_named_query_and_writes_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(run_query, "build_session", lambda: spark)
    input_folder = write_input_tables(tmp_path, TEAM_TABLES)
    run_query.main(["best_salesperson_by_id", input_folder, f"{tmp_path}/parquet"])
    run_query.main(["employee_join", input_folder, f"{tmp_path}/csv", "--csv"])
    best_salespeople_df = spark.read.parquet(
        f"{tmp_path}/parquet/best_salesperson_by_id"
    )
    assert collect_sorted_rows(best_salespeople_df) == [
        ("Belgium", 3, 8),
        ("Germany", 2, 3),
        ("Netherlands", 1, 30),
    ]
    assert (
        len((tmp_path / "csv/employee_join/employee_join.csv").read_text().splitlines())
        == 6
    )
