"""Shuffle records that are far smaller than a Spark row, such as one record per word.

Each task sorts its records by bucket and emits one compressed *shuffle block* per bucket. The
number of buckets grows with the data, so that a bucket always fits in a task's memory. Hot keys
that would overflow a bucket are detected up front, and the operators spread them across buckets.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import arrays
from tallyboard.llm.frames import ColumnBatch, map_batches

BucketTask = Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]]

SHUFFLE_BLOCK_SCHEMA = "bucket long, size long, payload binary"
KEY_COUNTS_SCHEMA = "key long, count long"
MAX_HOT_KEYS = 1 << 20
# Maximum number of shuffle blocks per buffer of records, which keeps each at a few kilobytes.
FAN_OUT = 4096

_BUFFER_BYTES = 16 << 20
_MIN_COUNT_PER_BATCH = 3


@dataclass(frozen=True)
class BucketRouter:
    """Routes records with a given ``schema`` to one of ``buckets`` hash buckets.

    With millions of buckets, a task would have only a record or two for each. A shuffle block is
    therefore first routed to a ``span`` of consecutive buckets, and each further shuffle divides
    the span by ``FAN_OUT``. Up to ``FAN_OUT`` buckets need one shuffle, and up to its square two.
    """

    schema: pa.Schema
    buckets: int
    span: int

    @classmethod
    def to(cls, buckets: int, schema: pa.Schema) -> Self:
        """Create the router that needs the fewest shuffles for this number of buckets."""
        span = 1
        while span * FAN_OUT < buckets:
            span *= FAN_OUT
        return cls(schema, buckets, span)

    def pack(
        self, batches: Iterable[tuple[np.ndarray, pa.RecordBatch]]
    ) -> Iterator[ColumnBatch]:
        """Serialise ``(hashes, records)`` batches into shuffle blocks, bucketed by hash."""
        bucketed = (
            records.append_column("bucket", pa.array(hashes % self.buckets, pa.int64()))
            for hashes, records in batches
        )
        return _pack(bucketed, self.span)

    def narrow(self, blocks: DataFrame) -> DataFrame:
        """Repartition and split shuffle blocks until each holds the records of a single bucket."""
        span = self.span
        bucketed_schema = self.schema.append(pa.field("bucket", pa.int64()))
        while span > 1:
            salt = F.pmod(F.xxhash64("payload"), F.lit(span))
            span //= FAN_OUT
            repack = partial(
                _apply_per_bucket,
                bucketed_schema,
                partial(_pack, span=span),
                _BUFFER_BYTES,
            )
            shuffled = blocks.repartition("bucket", salt).sortWithinPartitions("bucket")
            blocks = map_batches(shuffled, repack, SHUFFLE_BLOCK_SCHEMA)
        return blocks

    def deliver(
        self, blocks: DataFrame, task: BucketTask, ddl: str, block_bytes: float = np.inf
    ) -> DataFrame:
        """Shuffle blocks and run ``task`` on each bucket, in batches of about ``block_bytes``."""
        shuffled = (
            self.narrow(blocks).repartition("bucket").sortWithinPartitions("bucket")
        )
        return map_batches(
            shuffled, partial(_apply_per_bucket, self.schema, task, block_bytes), ddl
        )


def unpack(
    blocks: pa.RecordBatch | pa.Table, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decompress and deserialise each shuffle block into a record batch."""
    codec = pa.Codec("zstd")
    for size, payload in zip(
        blocks["size"].to_pylist(), blocks["payload"], strict=True
    ):
        yield pa.ipc.read_record_batch(
            codec.decompress(payload.as_buffer(), size), schema
        )


def frequent_keys(keys: np.ndarray) -> ColumnBatch:
    """Count the key hashes that recur within one batch, as any hot key consistently does."""
    sorted_keys = np.sort(keys.view(np.int64))
    offsets = arrays.run_offsets(sorted_keys)
    counts = np.diff(offsets)
    is_frequent = counts >= _MIN_COUNT_PER_BATCH
    return {"key": sorted_keys[offsets[:-1][is_frequent]], "count": counts[is_frequent]}


class HotKeys:
    """Broadcast lookup of skewed keys that have too many records for a single bucket.

    ``key_counts`` holds the ``frequent_keys`` of all batches, which have ``total`` records. A key
    is hot if its count reaches both ``least`` and ``total / MAX_HOT_KEYS``; the latter bounds the
    broadcast size. The choice of hot keys only affects load balancing, never the results.
    """

    def __init__(self, key_counts: DataFrame, total: int, least: int):
        totals = (
            key_counts.dropna(subset="key")
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        hot_keys = totals.filter(
            F.col("count") >= max(least, total / MAX_HOT_KEYS)
        ).toArrow()
        table = hot_keys["key"].to_numpy(), hot_keys["count"].to_numpy()
        self._table = key_counts.sparkSession.sparkContext.broadcast(table)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the approximate record count of each key, or zero if it is not hot."""
        hot_keys, counts = self._table.value
        indices = pc.index_in(keys.view(np.int64), pa.array(hot_keys)).fill_null(
            len(hot_keys)
        )
        return np.append(counts, 0)[indices.to_numpy()]


def _pack(addressed: Iterable[pa.RecordBatch], span: int) -> Iterator[ColumnBatch]:
    return map(partial(_build_shuffle_blocks, span), _merged(addressed, _BUFFER_BYTES))


def _build_shuffle_blocks(span: int, held: pa.RecordBatch) -> ColumnBatch:
    span_ids = held["bucket"].to_numpy() // span
    order, offsets = arrays.group_by_key(span_ids)
    records = held if span > 1 else held.drop_columns("bucket")
    codec = pa.Codec("zstd", compression_level=1)
    sizes = []
    payloads = []
    for start, stop in pairwise(offsets):
        message = records.take(order[start:stop]).serialize()
        sizes.append(message.size)
        payloads.append(codec.compress(message, asbytes=True))
    return {"bucket": span_ids[order[offsets[:-1]]], "size": sizes, "payload": payloads}


def _apply_per_bucket(
    schema: pa.Schema,
    task: BucketTask,
    block_bytes: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    keyed_batches = (
        keyed_batch
        for batch in batches
        for keyed_batch in zip(
            batch["bucket"].to_pylist(), unpack(batch, schema), strict=True
        )
    )
    for _, group in groupby(keyed_batches, itemgetter(0)):
        yield from task(_merged(map(itemgetter(1), group), block_bytes))


def _merged(batches: Iterable[pa.RecordBatch], size: float) -> Iterator[pa.RecordBatch]:
    """Coalesce record batches to at least ``size`` bytes each. The last may be smaller."""
    buffer, buffered_bytes = [], 0

    def flush() -> pa.RecordBatch:
        merged = pa.concat_batches(buffer)
        buffer.clear()
        return merged

    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size()
        if buffered_bytes >= size:
            yield flush()
            buffered_bytes = 0
    if buffer:
        yield flush()
