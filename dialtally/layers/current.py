"""Current-state tables for sales and employees, maintained by incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dialtally.layers.ledger import UpsertTable
from dialtally.schemas import (
    EMPLOYEE_VALUES,
    SALE_COLUMNS,
    SALES,
    TABLE_SCHEMAS,
    UPDATES,
)
from dialtally.sources.versions import AppendedTable


class CurrentSales:
    """The latest version of each sale, by `received_at`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.ledger = UpsertTable(
            spark, f"{base_dir}/current_sales", TABLE_SCHEMAS[SALES], ["received_at"]
        )
        self._quarantine = AppendedTable(
            spark, f"{base_dir}/sales_without_id", TABLE_SCHEMAS[SALES]
        )

    def merge(self, sales: DataFrame, load_no: int) -> None:
        """Upsert new, redelivered and corrected sales. Rows with a null id are quarantined once per `load_no`."""
        self.ledger.merge(
            sales.select(*SALE_COLUMNS),
            lambda rejected: self._quarantine.write(rejected, load_no),
        )

    def rows(self) -> DataFrame:
        """Return the current row for each sale."""
        return self.ledger.rows()

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for having a null id."""
        return self._quarantine.read()


class CurrentEmployees:
    """The joined employee table, kept up to date from the HR system's change data capture (CDC) feed.

    Deletes are retained as tombstones so that a late-arriving older change cannot restore a deleted employee.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = StructType(
            [field for field in TABLE_SCHEMAS[UPDATES] if field.name != "logged_at"]
        )
        self.ledger = UpsertTable(
            spark, f"{base_dir}/current_employees", schema, ["changed_at", "change_id"]
        )

    def start_from(self, employees: DataFrame) -> None:
        """Write the initial snapshot of joined employee rows, unless the table is already initialized."""
        self.ledger.open_with(employees)

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes, keeping the change with the latest effective time for each id."""
        self.ledger.merge(changes)

    def rows(self) -> DataFrame:
        """Return the active employees. `changed_at` is null for rows that still come from the initial snapshot."""
        return _drop_deleted(self.ledger.rows()).select(
            "id", *EMPLOYEE_VALUES, "changed_at"
        )

    def changes(self, version: int) -> DataFrame:
        """Return the employee values added (`sign` 1) and retracted (`sign` -1) in a table version."""
        return _drop_deleted(self.ledger.all_changes(version)).select(
            *EMPLOYEE_VALUES, "sign"
        )


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~col("change_kind").eqNullSafe("delete"))
