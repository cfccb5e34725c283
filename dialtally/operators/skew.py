"""Hot key detection and salting for skewed data.

Adaptive Query Execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which is not
true of a freshly aggregated lookup table, and it never splits a window partition. These helpers cover those cases.
"""

import math
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType

from dialtally.operators.sizes import fits_broadcast, is_shuffled
from dialtally.sources.tables import literal_table

ROWS_PER_SALT_CONF = "spark.dialtally.rowsPerSlice"
DEFAULT_ROWS_PER_SALT = 250_000

# Caps the hot key list, at 16 bytes per key. Any key beyond the cap holds under 0.001% of the rows.
MAX_HOT_KEYS = 100_000

# Rows sampled per salt bucket, which makes the size estimate accurate to about 10%.
_SAMPLES_PER_SALT = 100

# Caps a key's salt grid at the number of cells needed to balance the load across tasks.
_CELLS_PER_TASK = 8

# Several salt buckets per task keep the load roughly even when two hot buckets land in the same partition.
_SALTS_PER_TASK = 4

NUM_SALTS_COL = "_slices"
SALT_COL = "_slice"
_FINGERPRINT_COL = "_fingerprint"
_GRID_COL = "_grid"
_CELL_COLS = ("_left_slice", "_right_slice")


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the target number of rows per salt bucket of a key."""
    return int(spark.conf.get(ROWS_PER_SALT_CONF, str(DEFAULT_ROWS_PER_SALT)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return _SALTS_PER_TASK * get_rows_per_salt(spark)


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count for `row_count` rows that uses all cores and keeps the task size bounded."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / get_rows_per_task(spark)),
    )


class HotKeys:
    """The values of `keys` in `df` that need more than one salt bucket. Falsy if there are none.

    Row counts are estimated lazily, in one sampling pass over the key columns. The estimates only affect
    partitioning: every row is still processed, and results never depend on them.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keyed = df.select(*keys)

    @cached_property
    def _hottest(self) -> pa.Table:
        rows_per_salt = get_rows_per_salt(self._keyed.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
        return (
            self._keyed.sample(fraction, seed=0)
            .groupBy(self._fingerprint().alias(_FINGERPRINT_COL))
            .agg(ceil(count("*") / (fraction * rows_per_salt)).alias(NUM_SALTS_COL))
            .filter(col(NUM_SALTS_COL) > 1)
            .orderBy(desc(NUM_SALTS_COL))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )

    @property
    def slice_count(self) -> int:
        """The total number of salt buckets across all hot keys."""
        return sum(self._hottest[NUM_SALTS_COL].to_pylist())

    def __bool__(self) -> bool:
        return self.slice_count > 0

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add `NUM_SALTS_COL`: the number of salt buckets for the row's key, or 1 if the key is not hot."""
        if not self:
            return df.withColumn(NUM_SALTS_COL, lit(1))
        return (
            df.withColumn(_FINGERPRINT_COL, self._fingerprint())
            .join(
                broadcast(df.sparkSession.createDataFrame(self._hottest)),
                _FINGERPRINT_COL,
                "left",
            )
            .withColumn(NUM_SALTS_COL, coalesce(col(NUM_SALTS_COL).cast("int"), lit(1)))
            .drop(_FINGERPRINT_COL)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into non-hot rows and hot rows. Only the hot rows include `NUM_SALTS_COL`."""
        tagged_df = self.with_slices(df)
        return tagged_df.filter(col(NUM_SALTS_COL) == 1).drop(
            NUM_SALTS_COL
        ), tagged_df.filter(col(NUM_SALTS_COL) > 1)

    def _fingerprint(self) -> Column:
        # Cast first: equal numbers only have the same hash if they have the same type.
        return xxhash64(
            *(col(key.name).try_cast(key.dataType) for key in self._keyed.schema)
        )


def with_salt(df: DataFrame) -> DataFrame:
    """Add `SALT_COL` to a DataFrame that has `NUM_SALTS_COL`. The salt is deterministic across task retries.

    Rows read from files are salted by position, which also spreads exact duplicates. After a shuffle, row order
    can change between attempts, so the salt is derived from the column values and the partition ID instead.
    """
    if is_shuffled(df):
        atomic_cols = [
            df[index]
            for index, field in enumerate(df.schema)
            if isinstance(field.dataType, AtomicType)
        ]
        row_hash = xxhash64(spark_partition_id(), *atomic_cols)
    else:
        row_hash = xxhash64(monotonically_increasing_id())
    return df.withColumn(SALT_COL, pmod(row_hash, col(NUM_SALTS_COL)).cast("int"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `left` and `right` on `keys`, salting the hot keys of `left` unless `right` can be broadcast.

    Rows with a hot key are spread across salt buckets, and their matches in `right` are replicated to each bucket.
    Other keys are not replicated. Pass `hot` to skip detection if the hot keys are already known.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the repeated rows of the right side."
        )
    if fits_broadcast(right):
        return left.join(right, list(keys), how)
    hot = HotKeys(left, keys) if hot is None else hot
    if not hot:
        return left.join(right, list(keys), how)
    salted = with_salt(hot.with_slices(left))
    replicated = hot.with_slices(right).withColumn(
        SALT_COL, explode(sequence(lit(0), col(NUM_SALTS_COL) - 1))
    )
    return (
        salted.drop(NUM_SALTS_COL)
        .join(replicated.drop(NUM_SALTS_COL), [*keys, SALT_COL], how)
        .drop(SALT_COL)
    )


def null_safe_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `salted_join` in which null keys match, for joining `groupBy(keys)` results back to their rows."""
    join_key = struct(*keys)
    joined = salted_join(
        left.withColumn("_group", join_key),
        right.withColumn("_group", join_key).drop(*keys),
        ["_group"],
        how,
    )
    return joined.drop("_group")


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be duplicated on both sides, and so fan out to far more rows than the input.

    Each high-fan-out key is salted over a 2D grid: a row is assigned one salt for its own side and is replicated
    for every salt of the other. If counting the keys on both sides finds no such key, a plain join is used.
    """
    spark = left.sparkSession
    rows_per_salt = get_rows_per_salt(spark)
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    all_keys = left.select(key, lit(True).alias("on_left")).union(
        right.select(key, lit(False))
    )
    if fits_broadcast(all_keys):
        all_keys = all_keys.coalesce(
            1
        )  # Counting this few keys in one partition is faster than shuffling them.
    fingerprint = xxhash64(col(key).cast(all_keys.schema[key].dataType))
    counts = all_keys.dropna(subset=key).groupBy(fingerprint.alias(_FINGERPRINT_COL))
    counts = counts.agg(
        count_if("on_left").alias("lefts"), count_if(~col("on_left")).alias("rights")
    )
    pair_count = col("lefts").cast("double") * col("rights")
    if not (
        hot_keys := counts.filter(pair_count > rows_per_salt)
        .orderBy(pair_count.desc())
        .take(MAX_HOT_KEYS)
    ):
        return left.join(right, key)

    def size_grid(left_count: int, right_count: int) -> list[int]:
        """Return grid dimensions proportional to the row counts of the two sides, which minimises replication."""
        num_cells = min(
            left_count * right_count / rows_per_salt, _CELLS_PER_TASK * num_tasks
        )
        height = math.ceil(
            min(math.sqrt(num_cells * left_count / right_count), num_cells)
        )
        return [height, math.ceil(num_cells / height)]

    schema = StructType.fromDDL(f"{_FINGERPRINT_COL} long, {_GRID_COL} array<int>")
    grids = broadcast(
        literal_table(
            spark,
            [(row[0], size_grid(row.lefts, row.rights)) for row in hot_keys],
            schema,
        )
    )

    def salt_and_replicate(df: DataFrame, side: int) -> DataFrame:
        own_salts, other_salts = (
            coalesce(col(_GRID_COL)[index], lit(1)) for index in (side, 1 - side)
        )
        tagged_df = df.withColumn(_FINGERPRINT_COL, fingerprint).join(
            grids, _FINGERPRINT_COL, "left"
        )
        salted = with_salt(
            tagged_df.withColumn(NUM_SALTS_COL, own_salts)
        ).withColumnRenamed(SALT_COL, _CELL_COLS[side])
        replicated = salted.withColumn(
            _CELL_COLS[1 - side], explode(sequence(lit(0), other_salts - 1))
        )
        # Set the partition count explicitly, or AQE would coalesce partitions based on the input size.
        return replicated.drop(_FINGERPRINT_COL, _GRID_COL, NUM_SALTS_COL).repartition(
            num_tasks, key, *_CELL_COLS
        )

    return (
        salt_and_replicate(left, 0)
        .join(salt_and_replicate(right, 1), [key, *_CELL_COLS])
        .drop(*_CELL_COLS)
    )
