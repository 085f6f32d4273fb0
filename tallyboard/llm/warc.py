"""Web archives (WARC 1.1): writing pages without their repeats, and reading damaged files.

Spark finds the repeats, spells out the records and moves the files' bytes, so archives can lie on
any file system that it can use. Tasks only compress records, or salvage them from one file.
"""

import gzip
import logging
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.llm.frames import BATCH_BYTES, ColumnBatch, map_batches
from tallyboard.llm.warc_salvage import Span, salvage_records
from tallyboard.operators.joins import lookup
from tallyboard.sources.files import Folder
from tallyboard.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_WHOLE_FILE_BYTES = 128 << 20
GAP_COLUMNS = (
    "archive",
    "offset",
    "length",
    "damage",
    "unpacked_offset",
    "unpacked_length",
)
_SPAN_SCHEMA = """archive string, offset long, length long, damage string, fields map<string,string>,
    http_header string, payload binary, unpacked_offset long, unpacked_length long"""
_PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    archive_bytes: int = 64 << 20,
    compression: int = 3,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in the new directory ``path``.

    Each page is one record in its own gzip member, and each file holds about ``archive_bytes``
    before compression. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the lowest id becomes a response record, and the others become revisit records with no payload.

    Null html is written as empty, a null url as ``about:blank``, and whitespace in a url is
    percent-encoded. Null ids sort last. Rows that match on all three columns get the same record.
    Other columns are ignored, and an empty DataFrame produces a directory with no records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_record_ids(pages)
    with_originals = lookup(
        records, _find_revisits(records, min_revisit_bytes), ["record_id"], "left"
    )
    batches_per_file = max(archive_bytes // BATCH_BYTES, 1)
    compress = partial(
        _compress_records, date=date, per_file=batches_per_file, compression=compression
    )
    compressed_batches = map_batches(
        _format_records(with_originals, date), compress, "members binary"
    )
    # The text writer passes bytes through unchanged but appends a separator to each row. Each
    # compressed batch omits its trailing zero byte, which the NUL separator then restores.
    writer = compressed_batches.selectExpr("string(members)").write.option(
        "maxRecordsPerFile", batches_per_file
    )
    writer.text(path, compression="none", lineSep="\0")

    folder = Folder(pages.sparkSession, path)
    part_files = [name for name in folder.names() if name.endswith(".txt")]
    with ThreadPoolExecutor(16) as pool:
        list(
            pool.map(
                folder.move, part_files, (name[:-3] + "warc.gz" for name in part_files)
            )
        )


def scan_archives(
    spark: SparkSession, path: str, whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Return one row per record or gap (corrupt byte range) in the archives under ``path``.

    Files may be uncompressed, gzipped per record or gzipped as a whole. Gaps have ``damage`` set
    and no fields. ``payload`` is the stored body without the HTTP header. Empty files yield no rows.

    Spark reads files of up to ``whole_bytes``. Larger files are streamed within the task using
    PyArrow's file systems, so they must also be accessible to PyArrow.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_small = F.col("length") <= whole_bytes
    large_files = files.filter(~is_small).select("path", F.lit(None))
    spans = map_batches(
        files.filter(is_small).select("path", "content").union(large_files),
        _parse_spans,
        _SPAN_SCHEMA,
    )
    fields = F.col("fields")
    return spans.withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "original_id": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "page_id": fields["page-id"].try_cast("long"),
            "payload_bytes": F.octet_length("payload").cast("long"),
            "payload_digest": F.sha2("payload", 256),
        }
    )


def read_archives(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    payloads: bool = True,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return the valid records from ``scan_archives`` and log the gaps to ``quarantine_path``.

    ``quarantine_path`` must be a new directory. The archives are read once and never modified, so
    the logged offsets remain valid. If ``payloads`` is false, only payload sizes and digests are
    retained.
    """
    spans = scan_archives(spark, path, whole_bytes)
    spans = materialize(
        spans if payloads else spans.drop("payload", "http_header", "fields")
    )
    gaps = spans.filter(F.isnotnull("damage")).select(*GAP_COLUMNS)
    gaps.write.parquet(quarantine_path)
    if gap_count := gaps.count():
        logger.warning(
            "%d damaged stretches of %s are listed in %s",
            gap_count,
            path,
            quarantine_path,
        )
    return spans.filter(F.isnull("damage")).drop("damage")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits, filling in each revisit's payload from its original response.

    ``refers_to`` is the original response's ``page_id``. If that response is missing or stored in
    other archives, ``refers_to`` and the revisit's payload, size and digest are null.
    """
    record_type = F.col("record_type")
    payload_columns = [name for name in _PAYLOAD_COLUMNS if name in records.columns]
    responses = records.filter(record_type == "response")
    revisits = records.filter(record_type == "revisit")
    originals = (
        responses.select(
            F.col("record_id").alias("original_id"), *payload_columns, "page_id"
        )
        .join(revisits.select("original_id").distinct(), "original_id", "left_semi")
        .dropDuplicates(["original_id"])
        .withColumnRenamed("page_id", "refers_to")
    )
    resolved = lookup(
        revisits.drop(*payload_columns), originals, ["original_id"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_record_ids(pages: DataFrame) -> DataFrame:
    """Normalize pages and add a payload digest and a deterministic, content-based record id."""
    url = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    )
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(quote(char)))
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    record_hash = F.sha2(F.concat_ws(" ", "page_id", "url", "digest"), 256)
    # Format the hash as a version 8 UUID, which allows application-defined bits.
    uuid_format = "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    return (
        pages.select(
            F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", F.regexp_replace(record_hash, *uuid_format))
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Map each record with a duplicate payload to its ``original``, without shuffling payloads."""
    sort_key = F.struct(
        F.isnull("page_id").alias("is_last"), "page_id", "url", "record_id"
    )
    candidates = records.filter(F.octet_length("payload") >= min_bytes)
    ranked = materialize(candidates.select("digest", sort_key.alias("rank")))
    originals = ranked.groupBy("digest").agg(
        F.min("rank").alias("original"), F.count("*").alias("n")
    )
    duplicates = lookup(ranked, originals.filter("n > 1"), ["digest"]).filter(
        "rank != original"
    )
    return materialize(duplicates.select("rank.record_id", "original").distinct())


def _format_records(records: DataFrame, date: str) -> DataFrame:
    is_revisit = F.isnotnull("original")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": _content_length("payload"),
    }
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    blocks = records.withColumn(
        "block", F.concat(_format_header("HTTP/1.1 200 OK", http_fields), body)
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": _content_length("block"),
    }
    record = F.concat(
        _format_header("WARC/1.1", warc_fields), "block", F.lit(2 * _LINE_END)
    )
    return blocks.select(record.alias("record"))


def _content_length(column: str) -> Column:
    return F.octet_length(column).cast("string")


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _compress_records(
    batches: Iterable[pa.RecordBatch], date: str, per_file: int, compression: int
) -> Iterator[ColumnBatch]:
    """Compress each batch into concatenated gzip members, starting each file with a warcinfo."""
    compress = partial(gzip.compress, compresslevel=compression, mtime=0)
    for batch_index, batch in enumerate(batches):
        records = batch["record"].cast(pa.large_binary()).to_pylist()
        if batch_index % per_file == 0:
            records.insert(0, _build_warcinfo_record(records[0], date))
        members = b"".join(map(compress, records))
        # A gzip member ends with the high byte of its uncompressed size. If that is nonzero,
        # append an empty member so that the byte dropped here is always zero.
        yield {"members": [(members + compress(b"") if members[-1] else members)[:-1]]}


def _build_warcinfo_record(first_record: bytes, date: str) -> bytes:
    block = f"software: tallyboard{_LINE_END}format: WARC File Format 1.1{_LINE_END}"
    lines = [
        "WARC/1.1",
        "WARC-Type: warcinfo",
        f"WARC-Record-ID: <{uuid5(NAMESPACE_URL, first_record).urn}>",
        f"WARC-Date: {date}",
        "Content-Type: application/warc-fields",
        f"Content-Length: {len(block)}",
    ]
    return _LINE_END.join([*lines, "", block, _LINE_END]).encode()


def _parse_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        for archive_path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            with _open_archive(archive_path, content) as file:
                for spans in _batch_spans(
                    salvage_records(iter(partial(file.read, 1 << 20), b""))
                ):
                    columns = dict(
                        zip(Span._fields, zip(*spans, strict=True), strict=True)
                    )
                    yield {"archive": [archive_path] * len(spans), **columns}


def _open_archive(archive_path: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    uri = quote(archive_path, safe=":/@").replace("s3a://", "s3://", 1)
    file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _batch_spans(spans: Iterable[Span]) -> Iterator[list[Span]]:
    batch, size = [], 0
    for span in spans:
        batch.append(span)
        size += 512 + len(span.payload or b"")
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
