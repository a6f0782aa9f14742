"""Write pages as WARC 1.1 archives with payload deduplication."""

import gzip
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    sha1,
    struct,
    to_json,
    unhex,
)

from starmart.llm.warc_format import (
    REVISIT_PROFILE,
    encode_base32,
    format_record,
    record_id,
)
from starmart.operators.joins import join_dimension
from starmart.runtime import Scratch
from starmart.sources.filesystem import Location

UNKNOWN_URI = "about:blank"
# Characters allowed unescaped in a URI, in addition to letters, digits and "_.-~".
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_COMPRESSION_LEVEL = 4


def _serialize_capture(capture: dict, key: str, date: str) -> bytes:
    """Serialize a page's request, response or revisit, and metadata as separate gzip members."""
    uri = quote(capture["url"] or UNKNOWN_URI, _URI_SAFE_CHARS)
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    response_id = record_id(capture["name"], "response")

    def build_record(
        warc_type: str, warc_id: str, headers: dict[str, str], block: bytes
    ) -> bytes:
        common_headers = {
            "WARC-Record-ID": warc_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        record = format_record(
            {"WARC-Type": warc_type, **common_headers, **headers}, block
        )
        return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)

    def build_concurrent_record(warc_type: str, content_type: str, block: str) -> bytes:
        headers = {"WARC-Concurrent-To": response_id, "Content-Type": content_type}
        return build_record(
            warc_type, record_id(capture["name"], warc_type), headers, block.encode()
        )

    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {capture['size']}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Payload-Digest": f"sha1:{encode_base32(capture['digest'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if capture["original"] == capture["name"]:
        response = build_record(
            "response", response_id, headers, http_headers + capture["payload"]
        )
    else:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = record_id(capture["original"], "response")
        response = build_record("revisit", response_id, headers, http_headers)
    request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    fields = "" if capture["key"] is None else f"{key}: {quote(capture['key'])}\r\n"
    return (
        build_concurrent_record("request", "application/http; msgtype=request", request)
        + response
        + build_concurrent_record("metadata", "application/warc-fields", fields)
    )


def _with_originals(
    captures: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Add an ``original`` column naming the capture that stores each row's payload."""
    sort_key = struct("key", "url", "name")
    originals = (
        captures.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(sort_key)["name"].alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    joined = join_dimension(
        captures, scratch.store(originals), "digest", spread_by="name"
    )
    return joined.withColumn("original", coalesce("original", "name"))


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = 0,
    pages_per_file: int = 5000,
) -> None:
    """Write a request, a response or revisit, and a metadata record per row to a new directory.

    The metadata record contains the row's ``key``. Among rows with identical payloads of at least
    ``min_revisit_bytes``, the one with the highest key becomes the response and the rest become
    revisits. Null keys sort lowest, and ties are broken by highest URL, then arbitrarily. A null
    payload is written as empty, a null or empty URL becomes ``about:blank``, and invalid URI
    characters are percent-encoded. All rows are written, including duplicates; other columns are
    ignored.

    Each distinct payload is shuffled once, after deduplication. Files are committed by Spark's
    built-in writer, so any storage backend works and task retries leave no partial output.
    """
    spark = pages.sparkSession
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    body = coalesce(col(payload).cast("binary"), lit(b""))
    digest = unhex(sha1(body)).alias("digest")
    id_seed = to_json(struct(lit(output_dir), lit(date), monotonically_increasing_id()))
    metadata = pages.select(
        md5(id_seed).alias("name"),
        col(key).alias("key"),
        col(url).alias("url"),
        octet_length(body).alias("size"),
        digest,
    )

    # Spark's text writer appends a separator to each row. A gzip member under 16 MB, such as the
    # metadata record, ends with a zero byte, so strip it and let the separator restore it.
    @arrow_udf("binary")
    def serialize_batch(captures: pa.Array) -> pa.Array:
        return pa.array(
            (_serialize_capture(c.as_py(), key, date)[:-1] for c in captures),
            pa.binary(),
        )

    def to_warc_rows(captures: DataFrame, payload_col: Column) -> DataFrame:
        id_cols = col("key").cast("string").alias("key"), "name", "original"
        capture = struct(
            *id_cols, "url", "size", "digest", payload_col.alias("payload")
        )
        return captures.select(serialize_batch(capture).cast("string"))

    with Scratch(spark, "captures") as scratch:
        captures = _with_originals(scratch.store(metadata), min_revisit_bytes, scratch)
        is_original = col("original") == col("name")
        payloads = pages.select(digest, body.alias("payload")).dropDuplicates(
            ["digest"]
        )
        responses = join_dimension(
            captures.filter(is_original), payloads, "digest", spread_by="name"
        )
        revisits = to_warc_rows(captures.filter(~is_original), lit(b""))
        writer = to_warc_rows(responses, col("payload")).union(revisits).write
        writer.option("maxRecordsPerFile", pages_per_file).text(
            output_dir, "none", lineSep="\0"
        )

    target = Location(spark, output_dir)
    for name in target.children():
        if name.endswith(".txt"):
            (target / name).move_to(target / f"{name.removesuffix('.txt')}.warc.gz")
