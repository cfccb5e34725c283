"""Shuffling large numbers of small records in blocks, and finding those whose key has more than one owner.

A corpus produces a record for every few bytes of text. As individual rows they would cost more to shuffle than to
compute, so records for the same bucket are packed into a single binary value.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialtally.llm.arrays import binary_array, flatten_bytes, find_equal_runs, mix64

BLOCK_SCHEMA = "bucket int, block binary"

# After buffering this many new bytes, a task scans its buffer and flushes the records already resolved as shared.
_BYTES_PER_PASS = 24 * 1024**2


def pack_by_doc(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack records into `BLOCK_SCHEMA` rows, hash-partitioned by their `doc` field."""
    return _pack(records, records["doc"].astype(np.uint64), num_buckets)


def pack_by_key(
    records: np.ndarray, owner_field: str, num_buckets: int
) -> pa.RecordBatch:
    """Pack records into `BLOCK_SCHEMA` rows for `filter_shared_records`.

    Records need the fields `key`, `doc`, `shared` and the one named by `owner_field`. If a key already has multiple
    owners within `records`, one representative goes to the key's bucket and the rest are partitioned by document.
    This avoids skew from hot keys, such as one that appears in a third of all documents.
    """
    is_resolved = _mark_shared(records, owner_field)
    return _pack(
        records,
        np.where(is_resolved, records["doc"].astype(np.uint64), records["key"]),
        num_buckets,
    )


def unpack(blocks: pa.RecordBatch | pa.Table, record_dtype: np.dtype) -> np.ndarray:
    """Unpack `BLOCK_SCHEMA` rows into a structured array of records."""
    return flatten_bytes(blocks["block"])[0].view(record_dtype)


def filter_shared_records(
    blocks: DataFrame, record_dtype: np.dtype, owner_field: str, num_buckets: int
) -> DataFrame:
    """Return the records from `pack_by_key` whose key has more than one distinct owner, repacked by document."""

    def filter_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, new_bytes = [], 0
        for batch in batches:
            buffered.append(flatten_bytes(batch["block"])[0])
            new_bytes += len(buffered[-1])
            if new_bytes >= _BYTES_PER_PASS:
                records = np.concatenate(buffered).view(record_dtype)
                is_resolved = _mark_shared(records, owner_field)
                yield pack_by_doc(records[is_resolved], num_buckets)
                buffered = [records[~is_resolved].view(np.uint8)]
                new_bytes = 0
        records = np.concatenate(buffered).view(record_dtype)
        _mark_shared(records, owner_field)
        yield pack_by_doc(records[records["shared"]], num_buckets)

    return blocks.groupBy("bucket").applyInArrow(filter_bucket, BLOCK_SCHEMA)


def _pack(
    records: np.ndarray, partition_keys: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    bucket_ids = ((mix64(partition_keys) >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = find_equal_runs(bucket_ids[order])
    blocks = binary_array(records.take(order), np.append(starts, len(records)))
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), "block": blocks}
    )


def _mark_shared(records: np.ndarray, owner_field: str) -> np.ndarray:
    """Set `shared` in place on records whose key is known to have multiple owners.

    Returns a mask of the resolved records: all shared records except one representative per key.
    """
    order = np.argsort(np.ascontiguousarray(records["key"]))
    starts, lengths = find_equal_runs(records["key"][order])
    owners = records[owner_field][order]
    implies_shared = records["shared"][order] | (
        owners != np.repeat(owners[starts], lengths)
    )
    is_shared = np.repeat(np.logical_or.reduceat(implies_shared, starts), lengths)
    records["shared"][order[is_shared]] = True
    is_resolved = records["shared"].copy()
    is_resolved[order[starts]] = False
    return is_resolved
