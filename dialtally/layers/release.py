"""A clean sales table and its quarantine, from which sales are released when their caller becomes known.

New hires often make sales before they appear in the personnel system. Those sales would otherwise stay quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from dialtally.layers.silver import UNKNOWN_CALLER, validate_sales
from dialtally.operators.skew import salted_join
from dialtally.schemas import SALE_COLUMNS, SALES, TABLE_SCHEMAS
from dialtally.sources.versions import PARTITION_COL, AppendedTable, SnapshotTable
from dialtally.workspace import materialize, scratch_scope

# Partitions of the validated sales: valid, rejected only for an unknown caller, and rejected for other reasons.
_CLEAN, _WAITING, _FLAWED = range(3)


class ValidatedSales:
    """Sales table in which every sale is in exactly one of `clean` and `quarantine`, even after an interrupted run.

    A release appends to the clean table and then writes a snapshot of the sales still pending. That second write
    commits the release. Clean sales and those rejected for other reasons are never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        validated_schema = StructType(
            [*TABLE_SCHEMAS[SALES], StructField("reasons", StringType())]
        )
        released_schema = StructType(
            [*validated_schema, StructField("released_in", IntegerType())]
        )
        self._screened = AppendedTable(
            spark, f"{folder}/screened_sales", validated_schema
        )
        self._released = AppendedTable(
            spark, f"{folder}/released_sales", released_schema
        )
        self._waiting = SnapshotTable(
            spark, f"{folder}/waiting_sales", validated_schema
        )

    @scratch_scope()
    def start_from(self, sales: DataFrame, activity: DataFrame) -> None:
        """Validate the sales against the currently known employees. No-op if already initialized."""
        if self._waiting.latest_version() is None:
            reasons = col("reasons")
            partition = (
                when(reasons.isNull(), _CLEAN)
                .when(reasons == UNKNOWN_CALLER, _WAITING)
                .otherwise(_FLAWED)
            )
            self._screened.write(
                validate_sales(sales, activity).withColumn(PARTITION_COL, partition), 0
            )
            self._waiting.write(self._screened.read([_WAITING]), 0)

    @scratch_scope()
    def release(self, changes: DataFrame, load_no: int) -> None:
        """Release the pending sales of employees inserted or updated by a load of personnel changes.

        Loads are numbered from 1 and must arrive in order. Replaying an applied load is a no-op.
        """
        if self._waiting.is_replay(load_no):
            return
        known_callers = (
            changes.filter(col("change_kind") != "delete")
            .select(col("id").alias("caller_id"))
            .distinct()
        )
        known_callers = materialize(
            known_callers.withColumn("released_in", lit(load_no))
        )
        pending = self._waiting.read()
        self._released.write(
            salted_join(pending, known_callers, ["caller_id"]), load_no
        )
        released_callers = materialize(
            self._released.added_in(load_no).select("caller_id").distinct()
        )
        self._waiting.write(
            salted_join(pending, released_callers, ["caller_id"], "left_anti"), load_no
        )

    def clean(self) -> DataFrame:
        """Return the sales that passed initial validation or have since been released."""
        return (
            self._screened.read([_CLEAN])
            .select(*SALE_COLUMNS)
            .unionByName(self.released().select(*SALE_COLUMNS))
        )

    def quarantine(self) -> DataFrame:
        """Return the sales still in quarantine, with their rejection `reasons`."""
        return self._screened.read([_FLAWED]).unionByName(self._waiting.read())

    def released(self) -> DataFrame:
        """Return the released sales, with their original `reasons` and the releasing load (`released_in`)."""
        return self._released.read().filter(
            col("released_in") < self._waiting.next_version()
        )
