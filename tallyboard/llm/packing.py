"""Pack tokenised documents into training sequences without splitting those that fit in one.

``chunk_documents`` tokenises and chunks, ``pack_chunks`` assigns chunks to sequences, and
``assemble_sequences`` concatenates each sequence's token ids. Only the length histogram is
collected to the driver, to plan the packing.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyboard.llm import arrays, frames
from tallyboard.llm.frames import ColumnBatch
from tallyboard.llm.packing_plan import Pattern, plan_packing
from tallyboard.llm.token_counts import broadcast_tokenizer
from tallyboard.sources.scratch import materialize


def chunk_documents(
    documents: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Every chunk of a document except the first is full. Each row has the document id, the zero-based
    chunk index ``piece``, its ``start`` token offset in the document, its ``length``, and the
    ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields one chunk holding
    only ``eos_id``. Rows with null or duplicate ids are chunked like any other.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in batches:
            ids, offsets = tokenizer_broadcast.value.encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            counts = -(-doc_lengths // capacity)
            doc_idx = arrays.parent_indices(counts)
            chunk_idx = arrays.concat_ranges(0, counts)
            stops = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - chunk_idx) * capacity
            lengths = np.minimum(stops, capacity)
            yield {
                "id": batch["id"].take(doc_idx),
                "piece": chunk_idx,
                "start": stops - lengths,
                "length": lengths,
                "ids": arrays.buffers_to_strings(
                    ids, 4 * arrays.lengths_to_offsets(lengths)
                ),
            }

    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        frames.valid_text(text_column).alias("text"),
    )
    ddl = "id long, piece int, start long, length long, ids binary"
    return frames.map_batches(texts, chunk_batches, ddl).withColumnRenamed(
        "id", id_column
    )


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from zero, have no gaps, and are as few as the planner can find. Rows
    whose length is null or not between 1 and ``capacity`` get null for both columns. The result is
    deterministic regardless of input partitioning.
    """
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    rows = materialize(
        chunks.select(
            valid_length.cast("int").alias("length"),
            frames.row_hash(chunks).alias("tie"),
            F.struct("*").alias("row"),
        )
    )
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in rows.groupBy("length").count().collect():
        histogram[length] = count
    slots = chunks.sparkSession.sparkContext.broadcast(
        _compute_slots(plan_packing(histogram))
    )

    def assign_slots(batch: pa.RecordBatch) -> ColumnBatch:
        first_ranks, sequence_ids, offsets = slots.value
        ranks = batch["number"].to_numpy() - histogram[0]
        slot = np.searchsorted(first_ranks, ranks, side="right") - 1
        return {
            "sequence_id": pa.array(
                sequence_ids[slot] + ranks - first_ranks[slot], mask=ranks < 0
            ),
            "offset": pa.array(offsets[slot], mask=ranks < 0),
        }

    rank_col = frames.unique_column_name(chunks, "number")
    ranked = _number_by_length(rows, histogram)
    ranked = ranked.select("row.*", F.col("number").alias(rank_col))
    ddl = "sequence_id long, offset long"
    return frames.with_computed_columns(
        ranked, {"number": F.col(rank_col)}, assign_slots, ddl
    ).drop(rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_chunks)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _number_by_length(df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based global row ``number``, ordered by length.

    Lengths can be heavily skewed, so the window is salted. Using the square root of the largest
    count as the number of salts keeps both the window partitions and the table of their sizes small.
    """
    num_salts = isqrt(histogram.max()) + 1
    salted = df.withColumn("slice", F.pmod("tie", F.lit(num_salts)))
    base_offset = F.lit(arrays.lengths_to_offsets(histogram))[F.col("length")]
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    group_sizes = salted.groupBy("length", "slice").count()
    ends = group_sizes.select(
        "length", "slice", (base_offset + running_count).alias("end")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("tie")
    )
    return salted.join(ends, ["length", "slice"]).withColumn(
        "number", F.col("end") - local_rank
    )


def _compute_slots(plan: Counter[Pattern]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pattern slot's first chunk rank, first sequence id and offset, by length."""
    slots, sequence_id = [(0, 0, 0, 0)], 0
    for pattern, repeats in plan.items():
        offsets = accumulate(pattern, initial=0)
        slots += [(length, sequence_id, next(offsets), repeats) for length in pattern]
        sequence_id += repeats
    _, sequence_ids, offsets, repeats = np.array(sorted(slots)).T
    return arrays.lengths_to_offsets(repeats)[:-1], sequence_ids, offsets
