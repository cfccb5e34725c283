"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dialtally.schemas import ACTIVITY, PROFILE, TABLE_SCHEMAS

NOON = datetime(2025, 3, 3, 12)


def make_sale(**values) -> dict:
    """Build a sale record with default values, overridden by `values`."""
    defaults = {
        "id": 1,
        "caller_id": 1,
        "company": "Acme",
        "age": 40,
        "country": "Netherlands",
        "product_sold": "Lamp",
    }
    return {**defaults, "quantity": 1, "sold_at": NOON, "received_at": NOON, **values}


def change(change_id: int, **values) -> dict:
    """Build an employee change record, defaulting to an upsert of employee 1."""
    return {
        "change_id": change_id,
        "id": 1,
        "change_kind": "upsert",
        "changed_at": NOON,
        "logged_at": NOON,
        **values,
    }


def make_delivery(file_id: int, dataset: str, csv_text: str, **values) -> dict:
    """Build a file delivery record, defaulting to batch 1."""
    metadata = {
        "file_id": file_id,
        "batch_id": 1,
        "dataset": dataset,
        "file_name": f"{dataset}.csv",
    }
    return {**metadata, "delivered_at": NOON, "csv_text": csv_text, **values}


def create_arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Create an Arrow table with an input table's schema from tuples or dicts. Missing columns are null."""
    schema = TABLE_SCHEMAS[table_name]
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame for an input table. See `create_arrow_table` for the accepted row formats."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_input_tables(folder: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all input tables to a folder as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())),
            folder / f"{name}.parquet",
            row_group_size=200,
        )
    return str(folder)


def records(folder: str, table_name: str) -> list[SimpleNamespace]:
    """Read the rows of an input table as objects with one attribute per column."""
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def load_joined_employees(folder: str) -> list[SimpleNamespace]:
    """Load the activity and profile tables and inner join them on id."""
    profiles_by_id = group_by_key(records(folder, PROFILE), lambda profile: profile.id)
    return [
        SimpleNamespace(**vars(activity) | vars(profile))
        for activity in records(folder, ACTIVITY)
        if activity.id is not None
        for profile in profiles_by_id.get(activity.id, [])
    ]


def group_by_key(items: Iterable, key: Callable) -> dict[Hashable, list]:
    """Group items into lists by `key(item)`."""
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in a folder and return the result."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)",
                [f"{folder}/{name}.parquet"],
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing rounded floats so that floating-point error doesn't change the order."""

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two collections of rows are equal, ignoring order and allowing a 1e-9 tolerance for floats."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, abs_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB statement."""
    actual = df.toArrow()
    expected = run_sql(statement, folder)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} instead of {schemas[1]}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented each time a row is read."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter
