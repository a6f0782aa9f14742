"""Tests for WARC archives: round trips, on-disk format and assembly of other crawlers' records.

All pages and archives are synthetic, and some are deliberately corrupted.
"""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import datetime

from pyspark.sql.functions import col, lit

from starmart.llm import queries
from starmart.llm.warc_reader import assemble_captures, metadata_field, read_warc
from starmart.llm.warc_writer import write_warc
from tests.llm.corpus import table
from tests.support import rows, settings

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2026, 4, 1)


def compute_length_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(
    record_type: str, record_id: str, *concurrent_ids: str, block: bytes = b""
) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to: <{other_id}>\r\n" for other_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID:\r\n <{record_id}>\r\n{concurrent_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_deduplicates_payloads_keeping_highest_page_id(spark, tmp_path):
    warc_like_html = "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    large_html = "😀" * 5_000_000
    data = [
        *[(page_id, "http://a.example/", "same") for page_id in range(-5, 101)],
        *[(200, None, None), (201, "", ""), (None, "no scheme", "")],
        *[(300, "http://b.example/x y\r\nWARC-Type: z", warc_like_html)] * 2,
        (400, "http://c.example/", large_html),
    ]
    pages_df = table(
        spark,
        [(*row, "x", "y") for row in data],
        f"{PAGES_SCHEMA}, digest string, name string",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(queries.warc_round_trip(spark, str(tmp_path))) == [
            (None, *compute_length_and_digest(""), "revisit", 201, 3),
            *[
                (page_id, *compute_length_and_digest("same"), "revisit", 100, 3)
                for page_id in range(-5, 100)
            ],
            (100, *compute_length_and_digest("same"), "response", None, 3),
            (200, *compute_length_and_digest(None), "revisit", 201, 3),
            (201, *compute_length_and_digest(""), "response", None, 3),
            (300, *compute_length_and_digest(warc_like_html), "response", None, 3),
            (300, *compute_length_and_digest(warc_like_html), "revisit", 300, 3),
            (400, *compute_length_and_digest(large_html), "response", None, 3),
        ]


def test_round_trip_is_lossless_on_sample(spark, data_dir, tmp_path):
    pages_df = queries.read_corpus_table(spark, str(data_dir / "sf0.01"), "pages")
    write_warc(
        pages_df,
        str(tmp_path / "out"),
        CAPTURE_TIME,
        min_revisit_bytes=1 << 30,
        pages_per_file=40,
    )
    captures_df = assemble_captures(read_warc(spark, str(tmp_path / "out")))
    html = col("response.payload").cast("string")
    page_columns = metadata_field("page_id").cast("long"), "target_uri", html
    assert rows(captures_df.select(*page_columns)) == rows(pages_df)


def test_each_record_is_a_gzip_member_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    data = [
        (page_id, "http://a.example/p?q#f", "ab"[: page_id // 2 + 1])
        for page_id in range(4)
    ]
    write_warc(
        table(spark, data, PAGES_SCHEMA),
        str(tmp_path / "out"),
        CAPTURE_TIME,
        min_revisit_bytes=2,
    )
    members = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in members
    )
    record_types = sorted(record.split()[2].decode() for record in members)
    assert record_types == ["metadata"] * 4 + ["request"] * 4 + ["response"] * 3 + [
        "revisit"
    ]
    assert (
        sum(b"GET /p?q HTTP/1.1\r\nHost: a.example\r\n" in record for record in members)
        == 4
    )


def test_resolves_concurrent_links_in_any_direction_and_across_files(spark, tmp_path):
    records_a = [
        make_warc_record("warcinfo", "info"),
        *[
            make_warc_record("request", "q1", "r1"),
            make_warc_record("metadata", "m1b", "r1"),
        ],
        *[make_warc_record("request", "q2"), make_warc_record("response", "r2", "q2")],
        *[
            make_warc_record("response", "r3"),
            make_warc_record("request", "lost", "missing"),
        ],
    ]
    records_b = [
        make_warc_record("response", "r1"),
        make_warc_record("metadata", "m1a", "q1", "r1"),
    ]
    records_b += [make_warc_record("metadata", "m2", "q2"), *records_a[1:5]]
    (tmp_path / "a.warc").write_bytes(b"".join(records_a))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records_b)))
    captures_df = assemble_captures(
        read_warc(spark, str(tmp_path)).withColumn("other", lit(1))
    )
    id_columns = [
        col(column)["record_id"] for column in ("response", "requests", "metadata")
    ]
    assert rows(captures_df.select("capture_id", *id_columns)) == [
        ("<lost>", None, ["<lost>"], []),
        ("<r1>", "<r1>", ["<q1>"], ["<m1a>", "<m1b>"]),
        ("<r2>", "<r2>", ["<q2>"], ["<m2>"]),
        ("<r3>", "<r3>", [], []),
    ]


def test_reports_corrupt_records_and_preserves_valid_records(spark, tmp_path):
    valid_records = [
        make_warc_record("resource", record_id, block=b"data") for record_id in "abc"
    ]
    corrupt_record = b"WARC/1.0\r\nContent-Length: x\r\n\r\nrest\r\n"
    (tmp_path / "1.warc").write_bytes(
        valid_records[0]
        + b"x\ny\n"
        + corrupt_record
        + valid_records[1]
        + valid_records[2][:-6]
    )
    (tmp_path / "2.warc.gz").write_bytes(
        gzip.compress(valid_records[2]) + gzip.compress(valid_records[0])[:12]
    )
    parsed_rows = read_warc(spark, str(tmp_path)).sort("archive", "position").collect()
    assert [row.record_id or row.problem for row in parsed_rows] == [
        *["<a>", "text outside a record", "no valid Content-Length", "<b>", "cut off"],
        *["<c>", "broken compression"],
    ]


def test_reads_records_and_gzip_members_spanning_file_parts(spark, tmp_path):
    blocks = [random.Random(size).randbytes(size) for size in (0, 1, 20_000, 5, 9_000)]
    records = [
        make_warc_record("resource", str(position), block=block)
        for position, block in enumerate(blocks)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "padded.warc.gz").write_bytes(
        b"".join(gzip.compress(r) + bytes(9) for r in records)
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    for part_bytes in (2, 7, 10_000):
        records_df = read_warc(spark, str(tmp_path), part_bytes=part_bytes)
        assert rows(records_df, "position", "payload") == sorted(
            [*enumerate(blocks)] * 3
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_round_trip(spark, str(tmp_path)).count() == 0
