"""Shuffle large numbers of tiny entries by packing them into binary payloads, one row per input chunk and bucket.

One row per entry would cost ten times the entry's size. With more than `FAN_OUT` buckets, a chunk has too few
entries per bucket, so payloads are first shuffled to coarser bucket groups and repacked there.
"""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardlake.llm.support.arrays import rechunk_batches, pack, run_starts, unpack
from cardlake.llm.support.steps import get_parallelism
from cardlake.llm.support.tasks import map_batches

FAN_OUT = 4096

_CHUNK_BYTES = 4 << 20

# Maps each payload name to (64-bit hashes, entries). The upper 32 bits of a hash select its entry's bucket.
ShufflePayloads = dict[str, tuple[np.ndarray, np.ndarray]]


def exchange(
    docs: DataFrame,
    send: Callable[[pa.RecordBatch], ShufflePayloads],
    kinds: Mapping[str, np.dtype],
    receive: Callable[..., pa.Table],
    schema: str,
    buckets: int,
) -> DataFrame:
    """Map document chunks with `send`, shuffle, and call `receive` per bucket with one entry array per name in `kinds`."""
    spark = docs.sparkSession
    n_partitions = min(
        get_parallelism(spark), max(buckets, spark.sparkContext.defaultParallelism)
    )
    buckets = math.ceil(buckets / n_partitions) * n_partitions
    n_groups = (
        max(math.isqrt(buckets), min(n_partitions, FAN_OUT))
        if buckets > FAN_OUT
        else None
    )
    payload_schema = ", ".join(["bucket int", *[f"{name} binary" for name in kinds]])

    packed = map_batches(
        docs,
        _map_to_buckets,
        payload_schema,
        send=send,
        buckets=n_groups or buckets,
        addressed=bool(n_groups),
    )
    if n_groups:
        repartitioned = packed.repartitionById(n_groups, col("bucket"))
        packed = map_batches(
            repartitioned,
            _rebucket_batches,
            payload_schema,
            kinds=kinds,
            buckets=buckets,
        )

    def reduce_bucket(table: pa.Table) -> pa.Table:
        return receive(
            **{name: unpack(table[name], dtype)[0] for name, dtype in kinds.items()}
        )

    return (
        packed.repartitionById(n_partitions, col("bucket"))
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, schema)
    )


def to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    entries = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        entries[name] = values
    return entries


def _addressed_dtype(entry_dtype: np.dtype) -> np.dtype:
    return np.dtype([("address", "<u4"), ("entry", entry_dtype)])


def _map_to_buckets(
    batches: Iterator[pa.RecordBatch],
    send: Callable[[pa.RecordBatch], ShufflePayloads],
    buckets: int,
    addressed: bool,
) -> Iterator[pa.RecordBatch]:
    for payloads in map(send, rechunk_batches(batches, "text", _CHUNK_BYTES)):
        for name, (hashes, entries) in payloads.items() if addressed else ():
            payloads[name] = hashes, to_structured_array(
                _addressed_dtype(entries.dtype), hashes >> 32, entries
            )
        yield _pack_buckets(payloads, buckets)


def _rebucket_batches(
    batches: Iterator[pa.RecordBatch], kinds: Mapping[str, np.dtype], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unpacked = {
            name: unpack(batch[name], _addressed_dtype(dtype))[0]
            for name, dtype in kinds.items()
        }
        payloads = {
            name: (records["address"].astype(np.uint64) << 32, records["entry"])
            for name, records in unpacked.items()
        }
        yield _pack_buckets(payloads, buckets)


def _pack_buckets(payloads: ShufflePayloads, buckets: int) -> pa.RecordBatch:
    bucket_dtype = np.min_scalar_type(buckets)
    assignments = [
        ((hashes >> 32) * np.uint64(buckets) >> 32).astype(bucket_dtype)
        for hashes, _ in payloads.values()
    ]
    used_buckets = np.sort(np.concatenate(assignments), kind="stable")
    used_buckets = used_buckets[run_starts(used_buckets)]
    columns = {"bucket": used_buckets.astype(np.int32)}
    for bucket_ids, (name, (_, entries)) in zip(assignments, payloads.items()):
        order = np.argsort(bucket_ids, kind="stable")
        columns[name] = pack(
            entries.take(order),
            np.diff(
                np.searchsorted(bucket_ids[order], used_buckets, "right"), prepend=0
            ),
        )
    return pa.record_batch(columns)
