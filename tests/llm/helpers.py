"""Synthetic text generation and reference implementations shared by the operator tests."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

DOCS_SCHEMA = "doc_id long, text string"

# Vocabulary for synthetic text.
WORDS = (
    "the a of and to in is was with river stone garden window morning letter market winter yellow quiet table "
    "little follow summer bridge paper candle forest silver travel kitchen evening orange planet"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text with the given number of words."""
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match those of a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)",
                [f"{data_dir}/{name}.parquet"],
            )
        actual = result_df.toArrow()
        expected = connection.sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert sorted(zip(*actual.to_pydict().values())) == sorted(
        zip(*expected.to_pydict().values())
    )
