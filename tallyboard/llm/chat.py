"""Format conversations and build loss masks for fine-tuning with any chat template."""

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.llm import frames
from tallyboard.llm.chat_templates import (
    Rendering,
    Template,
    Turn,
    TurnSpan,
    build_rendering,
    bracket_template,
    locate_turns,
    parse_brackets,
    sight_in_prefixes,
    sight_in_whole,
    unescape,
)
from tallyboard.llm.frames import ColumnBatch
from tallyboard.sources.scratch import materialize, materialize_and_release

_PART_SCHEMA = """
    conv_id long, section long, part int, is_whole boolean, formatted string,
    loss_spans array<struct<start:int,stop:int>>, rewrites_history boolean,
    unlocated_turns array<int>
"""
_TURN_SPANS_SCHEMA = (
    "turn_spans array<struct<start:int,stop:int,text_start:int,text_stop:int>>"
)
_REPORT_SCHEMA = """report struct<
    n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string,
    formatted_chars: long, rewrites_history: boolean
>"""
# Approximate rendering overhead per turn, expressed in characters.
_TURN_CHARS = 100


def format_conversations(
    turns_df: DataFrame,
    template: Template = bracket_template,
    trained_roles: Collection[str] = ("assistant",),
    part_turns: int = 64,
    part_chars: int = 1 << 20,
    task_chars: int = 1 << 27,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, and compute each turn's span.

    The template can be any function from turns to text. Each output row has the ``formatted``
    text, ``turn_spans``, ``loss_spans`` covering the trained roles' text, and a
    ``rewrites_history`` flag. Spans are half-open code point ranges. ``unlocated_turns`` lists the
    row's turns whose text was not found in the output; their text spans are empty.

    A short conversation produces one row with ``is_whole`` set, regardless of turn numbering.
    A long one is split at turn boundaries into one ``section`` per ``part_turns`` turns, and each
    section starts a new ``part`` after ``part_chars`` characters. Concatenating the rows in that
    order reproduces the full template output. Span offsets are relative to their own row.

    Each turn is rendered with all preceding turns, so the cost is quadratic in the turn count.
    When a conversation's prefixes total more than ``task_chars`` characters, ranges of prefixes
    are distributed across tasks. Each task needs the full history, as the template itself does.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept
    as separate turns. A null role or text is treated as empty, and rows with a null ``conv_id``
    form one conversation.
    """
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        *(frames.valid_text(name).alias(name) for name in ("role", "text")),
    )
    formatter = _Formatter(template, set(trained_roles), part_turns, part_chars)
    total_chars = F.sum(F.octet_length("text") + _TURN_CHARS)
    n_ranges = F.least(
        F.ceil(total_chars / (2 * task_chars) * F.count("*")), F.count("*")
    )
    range_counts_df = normalized_df.groupBy(F.col("conv_id").alias("long_id")).agg(
        n_ranges.alias("n_ranges")
    )
    long_convs_df = materialize(range_counts_df.filter("n_ranges > 1"))
    join_condition = F.expr("conv_id <=> long_id")

    sort_keys = F.isnull("turn"), "turn", "role", "text"
    short_convs_df = normalized_df.join(long_convs_df, join_condition, "left_anti")
    short_convs_df = short_convs_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", *sort_keys
    )
    parts_df = _map_rows(
        short_convs_df, formatter.from_turns, f"{_PART_SCHEMA}, {_TURN_SPANS_SCHEMA}"
    )
    if long_convs_df.isEmpty():
        return parts_df
    history = F.sort_array(F.collect_list(F.struct(*sort_keys))).alias("turns")
    histories_df = (
        normalized_df.join(long_convs_df, join_condition)
        .groupBy("conv_id", "n_ranges")
        .agg(history)
    )
    located_df = _with_turn_locations(materialize_and_release(histories_df), template)
    return parts_df.union(
        _map_rows(
            located_df,
            formatter.from_sightings,
            f"{_PART_SCHEMA}, {_TURN_SPANS_SCHEMA}",
        )
    )


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute checksums of ``bracket_template`` output for reconciliation with the input.

    Returns one row per conversation with ``n_turns``; ``turns_sha256`` over each turn's role and
    text, both newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text under
    the loss mask; and ``formatted_chars``. Single-part conversations are hashed before the
    shuffle. Hashing is sequential, so a long conversation streams through one task part by part.
    """
    parts_df = _map_rows(
        formatted_df.drop("turn_spans"),
        _digest_single_part_conversations,
        f"{_PART_SCHEMA}, {_REPORT_SCHEMA}",
    )
    parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _map_rows(
        parts_df, _digest_remaining_conversations, f"conv_id long, {_REPORT_SCHEMA}"
    ).select("conv_id", "report.*")


def _with_turn_locations(histories_df: DataFrame, template: Template) -> DataFrame:
    """Add each conversation's turn locations (``sightings``) and ``rewrites_history`` flag."""

    def add_locations(conversations_df: DataFrame, sight: Callable) -> DataFrame:
        ranges_df = conversations_df.withColumn(
            "range", F.expr("explode(sequence(0, n_ranges - 1))")
        )
        # These rows are few but expensive, so Spark must not coalesce their partitions by size.
        n_partitions = int(
            histories_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned_df = ranges_df.repartition(n_partitions, "conv_id", "range")
        schema = "owner long, range long, sightings array<array<long>>"
        locations_df = _map_rows(
            repartitioned_df,
            partial(_locate_turn_ranges, partial(sight, template)),
            schema,
        )
        sorted_locations = F.sort_array(F.collect_list(F.struct("range", "sightings")))[
            "sightings"
        ]
        aggregated_df = locations_df.groupBy("owner").agg(
            F.flatten(sorted_locations).alias("sightings")
        )
        materialized_df = materialize_and_release(aggregated_df)
        return conversations_df.join(materialized_df, F.expr("conv_id <=> owner")).drop(
            "owner"
        )

    first_pass_df = add_locations(histories_df, sight_in_prefixes)
    first_pass_df = first_pass_df.withColumn("rewrites_history", F.isnull("sightings"))
    fallback_df = first_pass_df.filter("rewrites_history").drop("sightings")
    return first_pass_df.filter("NOT rewrites_history").unionByName(
        add_locations(fallback_df, sight_in_whole)
    )


def _locate_turn_ranges(sight: Callable, rows: Iterable[dict]) -> Iterator[dict]:
    for row in rows:
        turns = _rows_to_turns(row["turns"])
        # Later prefixes are longer, so assign fewer to later ranges to balance the load.
        work_fractions = ((row["range"] + step) / row["n_ranges"] for step in (0, 1))
        turn_indices = range(
            *(round(len(turns) * fraction**0.5) for fraction in work_fractions)
        )
        yield {
            "owner": row["conv_id"],
            "range": row["range"],
            "sightings": sight(turns, turn_indices),
        }


def _rows_to_turns(rows: Iterable[dict]) -> list[Turn]:
    return [Turn(row["role"], row["text"]) for row in rows]


@dataclass(frozen=True)
class _Formatter:
    template: Template
    trained: set[str]
    max_turns: int
    max_chars: int

    def from_turns(self, rows: Iterable[dict]) -> Iterator[dict]:
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            turns = _rows_to_turns(conv_rows)
            yield from self._cut(conv_id, turns, locate_turns(self.template, turns))

    def from_sightings(self, rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            turns = _rows_to_turns(row["turns"])
            rendering = build_rendering(
                self.template(turns), row["sightings"], row["rewrites_history"]
            )
            yield from self._cut(row["conv_id"], turns, rendering)

    def _cut(
        self, conv_id: int, turns: Sequence[Turn], rendering: Rendering
    ) -> Iterator[dict]:
        for section, part, turn_slice in _split_into_parts(
            turns, self.max_turns, self.max_chars
        ):
            spans, index_pairs = rendering.spans[turn_slice], enumerate(
                range(turn_slice.start, turn_slice.stop)
            )
            start, stop = spans[0].start, spans[-1].stop
            spans = [TurnSpan(*(offset - start for offset in span)) for span in spans]
            turns_with_spans = zip(turns[turn_slice], spans, strict=True)
            yield {
                "conv_id": conv_id,
                "section": section,
                "part": part,
                "is_whole": len(spans) == len(turns),
                "formatted": rendering.text[start:stop],
                "turn_spans": spans,
                "loss_spans": [
                    span[2:]
                    for turn, span in turns_with_spans
                    if turn.role in self.trained
                ],
                "rewrites_history": rendering.rewrites_history,
                "unlocated_turns": [
                    local_index
                    for local_index, index in index_pairs
                    if index in rendering.unlocated
                ],
            }


def _split_into_parts(
    turns: Sequence[Turn], max_turns: int, max_chars: int
) -> Iterator[tuple[int, int, slice]]:
    """Yield (section index, part index within the section, turn slice) for each part."""
    for section, start in enumerate(range(0, len(turns), max_turns)):
        stop = min(start + max_turns, len(turns))
        part = 0
        n_chars = 0
        for index in range(start + 1, stop):
            n_chars += len(turns[index - 1].text)
            if n_chars >= max_chars:
                yield section, part, slice(start, index)
                start, part, n_chars = index, part + 1, 0
        yield section, part, slice(start, stop)


def _digest_single_part_conversations(parts: Iterable[dict]) -> Iterator[dict]:
    for part in parts:
        if part["is_whole"]:
            yield dict.fromkeys(part) | {
                "conv_id": part["conv_id"],
                "report": _digest([part]),
            }
        else:
            yield part | {"report": None}


def _digest_remaining_conversations(rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        first_part = next(parts)
        yield {
            "conv_id": conv_id,
            "report": first_part["report"] or _digest(chain([first_part], parts)),
        }


def _digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    report = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for role, text in parse_brackets(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            report["n_turns"] += 1
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["stop"]])
            loss_hash.update(text.encode())
            report["loss_chars"] += len(text)
        report["formatted_chars"] += len(part["formatted"])
        report["rewrites_history"] |= part["rewrites_history"]
    return report | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _map_rows(
    rows: DataFrame, transform: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return _to_column_batches(
            transform(row for batch in batches for row in batch.to_pylist())
        )

    return frames.map_batches(rows, process_partition, schema)


def _to_column_batches(
    rows: Iterable[dict], max_rows: int = 256
) -> Iterator[ColumnBatch]:
    """Convert rows to columnar batches bounded by row count and text size."""
    buffer, n_chars = [], 0
    for row in rows:
        buffer.append(row)
        n_chars += len(row.get("formatted") or "")
        if len(buffer) >= max_rows or n_chars >= frames.BATCH_BYTES:
            yield {name: [record[name] for record in buffer] for name in row}
            buffer, n_chars = [], 0
    if buffer:
        yield {name: [record[name] for record in buffer] for name in buffer[0]}
