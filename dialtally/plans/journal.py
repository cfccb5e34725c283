"""A persistent audit log of report runs, recording their inputs, warnings and published outputs."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dialtally.plans.outputs import compute_control_totals, read_reports
from dialtally.quality.rules import RowCount
from dialtally.sources.csv_sink import CsvOutput
from dialtally.sources.tables import literal_table
from dialtally.sources.versions import AppendedTable


class RunJournal:
    """An append-only log of report runs. Each run's entries are committed atomically and are immutable."""

    SCHEMA = "run_no int, entry_no int, kind string, item string, detail string, row_count long"

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._schema = spark, StructType.fromDDL(self.SCHEMA)
        self._table = AppendedTable(spark, f"{base_dir}/run_journal", self._schema)

    def entries(self) -> DataFrame:
        """Return all entries. Within a run they are numbered in order: options, inputs, warnings, outputs, status."""
        return self._table.read()

    def record(
        self,
        options: Mapping[str, bool],
        checks: DataFrame,
        files: Mapping[str, CsvOutput] | None,
    ) -> None:
        """Append a run from its check results. If `files` is None, record it as halted at its first warning."""
        results = sorted(
            checks.collect(), key=lambda check: check.seq
        )  # One row per rule.
        warnings = [
            ("warning", check.dataset, check.message, None)
            for check in results
            if not check.passed
        ]
        entries = [
            ("option", name, str(value).lower(), None)
            for name, value in options.items()
        ]
        entries += [
            ("input", check.dataset, None, check.observed)
            for check in results
            if check.rule == RowCount.kind
        ]
        if files is None:
            entries += [*warnings[:1], ("end", "halted", None, None)]
        else:
            entries += [
                *warnings,
                *self._outputs(files),
                ("end", "completed", None, None),
            ]

        run_no = self._table.next_version()
        rows = [
            (run_no, entry_no, *entry)
            for entry_no, entry in enumerate(entries, start=1)
        ]
        self._table.write(
            literal_table(self._spark, rows, self._schema).coalesce(1), run_no
        )

    def _outputs(self, files: Mapping[str, CsvOutput]) -> list[tuple]:
        """Build an entry per report, with its relative output path and the row count read back from its file."""
        counts = dict(
            compute_control_totals(read_reports(self._spark, files))
            .select("output", "row_count")
            .collect()
        )
        return [
            (
                "output",
                name,
                f"{name}/{posixpath.basename(files[name].path)}",
                counts[name],
            )
            for name in files
        ]
