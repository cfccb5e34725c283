"""Merge-on-read upserts into a Parquet table, keyed by id.

A few corrections reach back months, so copy-on-write would rewrite most of the table on every load. The table is
append-only instead: a merge appends the winning rows with `sign` 1, and tombstones for the entries they supersede
with `sign` -1. A merge never writes more than twice the rows in its load.

Entries are partitioned by contiguous id blocks and sorted by id, so a merge reads only the pages around the
incoming ids. Compacting small versions removes superseded entries together with their tombstones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    lit,
    pmod,
    shiftright,
    stack,
    struct,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from dialtally.concurrency import run_concurrently
from dialtally.operators.lookups import (
    ROW_COUNT_COL,
    Repeats,
    compute_block_bounds,
    find_duplicate_keys,
    build_range_filter,
    filter_by_key,
    split_duplicates,
    split_duplicates_and_nulls,
    materialize_duplicate_keys,
)
from dialtally.operators.sizes import fits_broadcast
from dialtally.sources.versions import (
    PARTITION_COL,
    AppendedTable,
    repartition_for_write,
    collect_partition_ids,
)
from dialtally.workspace import materialize, scratch_scope

# These are part of the storage layout: existing tables must be rebuilt if they change.
ID_BLOCK_BITS = 26
PARTITIONS = 1024

# Tombstones have their own partition so that they can be read without scanning the entries.
_CANCELLATIONS = -1


class UpsertTable:
    """Table that keeps the greatest row per `id`, ordered by the `precedence` columns, then the rest in schema order.

    Conflict resolution depends only on row values, so merges are idempotent and loads can arrive in any
    order.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        precedence: Sequence[str],
    ):
        self._columns = schema.names
        self._order = [
            *precedence,
            *(name for name in schema.names if name not in ("id", *precedence)),
        ]
        metadata_fields = [
            StructField(name, IntegerType()) for name in ("entered_in", "sign")
        ]
        self._table = AppendedTable(
            spark,
            root,
            StructType([*schema, *metadata_fields]),
            _drop_cancelled_entries,
        )

    def open_with(self, rows: DataFrame) -> None:
        """Seed the table with `rows` as is, unless already initialized. Rows sharing an id are superseded together."""
        initial_rows = self._table.read(parts=()).unionByName(
            rows, allowMissingColumns=True
        )
        entries = initial_rows.withColumns({"entered_in": lit(1), "sign": lit(1)})
        self._table.write(_filed(entries), 1)

    @scratch_scope()
    def merge(
        self,
        load: DataFrame,
        null_id_handler: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Upsert a load as the next version. Ids must be non-null unless `null_id_handler` receives those rows."""
        version = self._table.next_version()
        incoming = load.select(*self._columns, lit(version).alias("entered_in"))
        conflicts, existing = self._find_contested(incoming, version)

        def write_version(non_conflicting: DataFrame, conflicting: DataFrame) -> None:
            changes = self._decide(conflicting.unionByName(existing), version)
            self._table.write(
                _filed(changes.unionByName(non_conflicting.withColumn("sign", lit(1)))),
                version,
            )

        if null_id_handler is None:
            write_version(*split_duplicates(incoming, "id", conflicts.keys))
            return
        non_conflicting, conflicting, null_id_rows = split_duplicates_and_nulls(
            incoming, "id", conflicts
        )
        run_concurrently(
            load.sparkSession,
            lambda: null_id_handler(null_id_rows.select(self._columns)),
            lambda: write_version(non_conflicting, conflicting),
        )

    def rows(self) -> DataFrame:
        """Return the current rows, excluding tombstoned entries."""
        entries = self._table.read().filter(col("sign") == 1)
        tombstones = self._table.read([_CANCELLATIONS])
        return entries.join(tombstones, ["id", "entered_in"], "left_anti").select(
            self._columns
        )

    def versions_from(self, start_version: int) -> range:
        """Return the versions from `start_version` onward, oldest first."""
        return range(start_version, self._table.next_version())

    def changes(self, version: int) -> DataFrame:
        """Return a version's change feed: per id, the new row and at most one superseded row, with their `sign`."""
        return self._table.added_in(version).drop("entered_in")

    def all_changes(self, version: int) -> DataFrame:
        """Like `changes`, but include every superseded row for ids that were seeded with multiple rows."""
        added = self._table.added_in(version)
        tombstones = added.filter(col("sign") == -1)
        superseded = self._entries_for(tombstones).join(
            tombstones, ["id", "entered_in"], "left_semi"
        )
        initial_rows = superseded.filter(col("entered_in") == 1).withColumn(
            "sign", lit(-1)
        )
        return (
            added.filter((col("sign") == 1) | (col("entered_in") > 1))
            .unionByName(initial_rows)
            .drop("entered_in")
        )

    def _find_contested(
        self, incoming: DataFrame, version: int
    ) -> tuple[Repeats, DataFrame]:
        """Return the conflicting ids in `incoming` and the stored entries with those ids.

        A single aggregation over both sides finds ids that are duplicated within the load or already stored.
        """
        if version == 1:
            return find_duplicate_keys(incoming, "id"), incoming.limit(0)
        entries_in_range = self._entries_near(
            incoming.filter(col("id").isNotNull())
        ).drop("sign")
        ids = incoming.select("id", lit(False).alias("is_stored")).union(
            entries_in_range.select("id", lit(True))
        )
        row_count = col(ROW_COUNT_COL)
        is_stored = col("is_stored")
        counts = ids.groupBy("id").agg(
            count_if(~is_stored).alias(ROW_COUNT_COL),
            bool_or(is_stored).alias("is_stored"),
        )
        conflicts = materialize_duplicate_keys(
            counts.filter(row_count > 0).filter(
                (row_count > 1) | is_stored | col("id").isNull()
            ),
            "id",
        )

        # Even if there are too many conflicting ids to broadcast, the already stored subset may be small enough.
        stored_ids = conflicts.keys.filter(is_stored).select("id")
        stored_ids = (
            stored_ids.coalesce(1)
            if fits_broadcast(conflicts.keys)
            else materialize(stored_ids)
        )
        return conflicts, filter_by_key(
            entries_in_range, stored_ids, col("id"), "left_semi"
        )

    def _decide(self, candidates: DataFrame, version: int) -> DataFrame:
        """Resolve conflicts, returning the winning rows of `version` (`sign` 1) and the entries they supersede (-1)."""
        # The earlier entry wins ties between exact duplicates, so a replayed row doesn't show up as a change.
        entered_in = col("entered_in")
        winner = col("winner")
        existing = col("holder")
        entry = struct(*self._order, (-entered_in).alias("seniority"), entered_in)
        return (
            candidates.groupBy("id")
            .agg(
                F.max(entry).alias("winner"),
                F.max(when(entered_in < version, entry)).alias("holder"),
            )
            .filter(winner["entered_in"] == version)
            .select(
                "id",
                stack(lit(2), lit(1), winner, lit(-1), existing).alias("sign", "entry"),
            )
            .filter(col("entry").isNotNull())
            .select("id", "entry.*", "sign")
            .drop("seniority")
        )

    def _entries_for(self, rows: DataFrame) -> DataFrame:
        """Return the stored entries whose id appears in `rows`."""
        return filter_by_key(self._entries_near(rows), rows, col("id"), "left_semi")

    def _entries_near(self, rows: DataFrame) -> DataFrame:
        """Read the stored entries, pruned to the partitions and id ranges that cover `rows`."""
        bounds = compute_block_bounds(rows, "id", _id_partition())
        return self._table.read(collect_partition_ids(bounds, _id_partition())).filter(
            build_range_filter(bounds, "id")
        )


def _filed(entries: DataFrame) -> DataFrame:
    partition = when(col("sign") == 1, _id_partition()).otherwise(_CANCELLATIONS)
    return repartition_for_write(entries.withColumn(PARTITION_COL, partition), "id")


def _drop_cancelled_entries(rows: DataFrame, versions: range) -> DataFrame:
    """Drop entries that were both written and tombstoned within `versions`, along with their tombstones."""
    tombstones = rows.filter(col("sign") == -1)
    live_entries = rows.filter(col("sign") == 1).join(
        tombstones, ["id", "entered_in"], "left_anti"
    )
    return _filed(
        live_entries.unionByName(tombstones.filter(col("entered_in") < versions.start))
    )


def _id_partition() -> Column:
    """Map each id block to a partition, modulo `PARTITIONS` so that sparse ids can't create unbounded partitions."""
    return pmod(shiftright(col("id").cast("long"), ID_BLOCK_BITS), lit(PARTITIONS))
