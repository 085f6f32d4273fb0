"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate, batched
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyboard.llm.warc import (
    read_archives,
    resolve_revisits,
    scan_archives,
    write_archives,
)
from tallyboard.llm.warc_salvage import Span, salvage_records
from tests.llm.support import random_words
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.plans import build_cluster_like_session

PAGES_SCHEMA = "page_id long, url string, html string"


def record(payload: bytes, digest_field: str = "WARC-Block-Digest") -> bytes:
    """Build a record as third-party tools do: WARC 1.0, a folded header and a Base32 digest."""
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:made-up>\r\n"
        f"WARC-Date: 2026-01-01T00:00:00Z\r\nContent-Length: {len(payload)}\r\n"
        f"{digest_field}: sha1:{b32encode(sha1(payload).digest()).decode()}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


PAYLOADS = [" ".join(random_words(seed, 60)).encode() for seed in range(6)]
UNCOMPRESSED_RECORDS = list(map(record, PAYLOADS))
GZIP_MEMBERS = [
    gzip.compress(raw_record, mtime=0) for raw_record in UNCOMPRESSED_RECORDS
]


def scan_spans(content: bytes, chunk_size: int = 97) -> list[Span]:
    spans = list(salvage_records(map(bytes, batched(content, chunk_size))))
    boundaries = [0, *accumulate(span.length for span in spans)]
    assert [*(span.offset for span in spans), len(content)] == boundaries
    return spans


@pytest.mark.parametrize(
    ("damaged", "damage"),
    [
        (b"\0" * 20_000, "no_version_line"),
        (UNCOMPRESSED_RECORDS[1][:25], "truncated_header"),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"WARC-Date", b"WARC-Data"),
            "malformed_header",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Length: ", b"Length: 99999999999"),
            "wrong_length",
        ),
        (UNCOMPRESSED_RECORDS[1][:-30], "wrong_length"),
        (
            UNCOMPRESSED_RECORDS[1][:-9] + b"#" + UNCOMPRESSED_RECORDS[1][-8:],
            "wrong_block_digest",
        ),
        (
            record(b"abc", "WARC-Payload-Digest").replace(b"abc", b"abd"),
            "wrong_payload_digest",
        ),
        (GZIP_MEMBERS[1][:-8] + bytes(8), "corrupt_member"),
        (
            GZIP_MEMBERS[1][:3]
            + b"\xff"
            + UNCOMPRESSED_RECORDS[1][:-1]
            + b"?"
            + GZIP_MEMBERS[1][:50],
            "corrupt_member",
        ),
        (gzip.compress(UNCOMPRESSED_RECORDS[1][:-30]), "wrong_length"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_skips_only_corrupt_bytes(damaged, damage):
    for valid_records in (UNCOMPRESSED_RECORDS, GZIP_MEMBERS):
        first, gap, *rest = scan_spans(
            valid_records[0] + damaged + b"".join(valid_records[2:])
        )
        assert gap[:3] == (len(valid_records[0]), len(damaged), damage)
        assert [span.payload for span in (first, *rest)] == [PAYLOADS[0], *PAYLOADS[2:]]


@settings(max_examples=500, deadline=None)
@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIP_MEMBERS]),
    st.floats(0, 1),
    st.integers(0, 700),
    st.binary(),
)
def test_recovers_all_records_outside_corrupt_range(
    records, relative_offset, n_deleted, inserted_bytes
):
    content = b"".join(records)
    start = int(relative_offset * len(content))
    spans = salvage_records(
        [content[:start] + inserted_bytes + content[start + n_deleted :]]
    )
    recovered = [span.payload for span in spans if not span.damage]
    end_offsets = list(accumulate(map(len, records)))
    for payload, record_bytes, end in zip(PAYLOADS, records, end_offsets, strict=True):
        assert payload in recovered or (
            end > start and end - len(record_bytes) < start + n_deleted
        )
    assert recovered == [payload for payload in PAYLOADS if payload in recovered]


def test_records_nested_in_valid_payload_are_not_extracted():
    nested = UNCOMPRESSED_RECORDS[0] + GZIP_MEMBERS[1]
    for content in (record(nested), gzip.compress(record(nested), compresslevel=0)):
        assert [span.payload for span in scan_spans(content)] == [nested]


def test_recovers_records_from_single_member_gzip_archive():
    spans = scan_spans(
        gzip.compress(
            UNCOMPRESSED_RECORDS[0] + b"junk" + b"".join(UNCOMPRESSED_RECORDS[1:])
        )
    )
    assert [span.payload for span in spans] == [PAYLOADS[0], None, *PAYLOADS[1:]]
    assert (spans[1].unpacked_offset, spans[1].unpacked_length) == (
        len(UNCOMPRESSED_RECORDS[0]),
        4,
    )

    payloads = [Random(seed).randbytes(5000) for seed in range(20)]
    *recovered, gap = scan_spans(
        gzip.compress(b"".join(map(record, payloads)))[:-12_000]
    )
    assert [span.payload for span in recovered] == payloads[
        :16
    ] and gap.damage == "truncated_member"


def test_round_trips_edge_case_pages_and_heavily_duplicated_payload(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    nested_warc = UNCOMPRESSED_RECORDS[0].decode() + "\0"
    responses = [
        (-1, "http://a.example/ x\r\nWARC-Type: y", duplicate_html),
        *[
            (1, None, None),
            (2, "", ""),
            (3, "u" * 5000, short_html),
            (4, "u", short_html),
        ],
        *[(5, "u", nested_warc)] * 2,
        (5, "u", "long " * 3_500_000),
    ]
    revisits = [
        (page_id, "u", duplicate_html) for page_id in [None, 10, *range(10, 60)]
    ]
    pages_df = (
        build_cluster_like_session(spark)
        .createDataFrame(revisits + responses, PAGES_SCHEMA)
        .coalesce(2)
    )
    colliding_df = pages_df.withColumns(
        dict.fromkeys(["payload", "digest", "original"], F.lit(0))
    )
    write_archives(colliding_df, str(tmp_path / "out"), archive_bytes=1)

    records_df = read_archives(
        pages_df.sparkSession, str(tmp_path / "out"), str(tmp_path / "gaps")
    )
    resolved_df = resolve_revisits(records_df)
    expected = [
        (n, (html or "").encode(), "response", None) for n, _, html in responses
    ]
    expected += [(n, duplicate_html.encode(), "revisit", -1) for n, *_ in revisits]
    expected.insert(0, expected.pop(len(responses)))
    assert (
        collect_sorted_tuples(
            resolved_df["page_id", "payload", "record_type", "refers_to"]
        )
        == expected
    )
    urls = {row.page_id: row.url for row in records_df["page_id", "url"].collect()}
    assert (
        urls[-1] == "http://a.example/%20x%0D%0AWARC-Type:%20y"
        and urls[1] == "about:blank"
    )
    assert spark.read.parquet(str(tmp_path / "gaps")).isEmpty()

    contents = [
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("out/[!.]*.warc.gz")
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    assert len(contents) > 1 and b"".join(contents).count(duplicate_html.encode()) == 1


def test_corrupt_response_is_logged_and_its_revisit_is_unresolved(spark, tmp_path):
    texts = [payload.decode() for payload in PAYLOADS]
    pages_df = spark.createDataFrame(
        [(n, "u", texts[n % 6]) for n in range(8)], PAGES_SCHEMA
    )
    write_archives(pages_df.coalesce(1), str(tmp_path / "out"))
    (target_record,) = collect_dicts(
        scan_archives(spark, str(tmp_path / "out")).filter("page_id = 1")
    )
    (archive_path,) = tmp_path.glob("out/[!.]*.warc.gz")
    content = bytearray(archive_path.read_bytes())
    content[target_record["offset"] + 40] ^= 0xFF
    corrupt_dir = tmp_path / "damaged files"
    corrupt_dir.mkdir()
    (corrupt_dir / "a.warc.gz").write_bytes(content)
    (corrupt_dir / "empty.warc").touch()

    records_df = read_archives(spark, str(corrupt_dir), str(tmp_path / "gaps"))
    (gap,) = collect_sorted_tuples(spark.read.parquet(str(tmp_path / "gaps")))
    assert gap[1:4] == (
        target_record["offset"],
        target_record["length"],
        "corrupt_member",
    )
    resolved_rows = collect_sorted_tuples(
        resolve_revisits(records_df)["page_id", "payload"]
    )
    assert resolved_rows == [
        *((n, PAYLOADS[n % 6]) for n in (0, 2, 3, 4, 5, 6)),
        (7, None),
    ]
    streamed_df = scan_archives(spark, str(corrupt_dir), whole_bytes=0)
    assert collect_sorted_tuples(
        streamed_df.filter("damage IS NULL").drop("damage")
    ) == collect_sorted_tuples(records_df)


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "out"))
    records_df = read_archives(spark, str(tmp_path / "out"), str(tmp_path / "gaps"))
    assert resolve_revisits(records_df).isEmpty()
