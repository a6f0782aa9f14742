"""Read WARC archives and assemble their records into one nested row per capture."""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.frames import with_lookup
from starmart.llm.warc_format import (
    WarcRecord,
    encode_base32,
    parse_archive,
    parse_fields,
)
from starmart.runtime import Scratch, materialize

RECORD_SCHEMA = """
    archive string, position long, problem string, record_type string, record_id string,
    concurrent_to array<string>, refers_to string, target_uri string, date string,
    http_head string, fields array<struct<name string, value string>>,
    payload_bytes long, payload_digest string, stated_digest string, payload binary
"""
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")

_BATCH_BYTES = 4 << 20
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def _record_to_row(
    archive: str, position: int, record: WarcRecord, payloads: bool
) -> dict:
    location = {"archive": archive, "position": position}
    if record.problem:
        return location | {"problem": record.problem}
    headers = dict(record.headers)
    http_head = None
    payload = record.block
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        http_head, payload, *_ = (
            *_BLANK_LINE_PATTERN.split(record.block, maxsplit=1),
            b"",
        )
    return location | {
        "record_type": headers.get("warc-type", "").lower(),
        "record_id": headers.get("warc-record-id") or f"<{archive}#{position}>",
        "concurrent_to": [
            value for name, value in record.headers if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "http_head": http_head and http_head.decode(errors="replace"),
        "fields": (
            parse_fields(payload) if content_type == "application/warc-fields" else None
        ),
        "payload_bytes": len(payload),
        "payload_digest": encode_base32(hashlib.sha1(payload).digest()),
        "stated_digest": headers.get("warc-payload-digest"),
        "payload": payload if payloads else None,
    }


def _read_archive_chunks(spark: SparkSession, path: str, part_bytes: int) -> DataFrame:
    """Split each file into ordered (``path``, ``part``) rows within the task that reads it."""
    starts = sequence(lit(1), greatest(length("content"), lit(1)), lit(part_bytes))
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content", explode(starts).alias("start"))
        .select("path", substring("content", col("start"), part_bytes).alias("part"))
    )


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    part_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one ``RECORD_SCHEMA`` row per record.

    The payload is the raw block after any HTTP headers. Its size and base32 SHA-1 are computed even
    if ``payloads`` is false. A corrupt record yields a row with only ``archive``, ``position`` and
    ``problem`` set, and does not affect the surrounding records.

    Each Spark task loads one whole file at a time, so files must be under 2 GB. Python receives
    them in chunks of ``part_bytes`` and needs memory for the largest record, not the whole file.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        chunks = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["part"])
        )
        for archive, archive_chunks in groupby(chunks, itemgetter(0)):
            for position, record in enumerate(
                parse_archive(chunk.as_py() for _, chunk in archive_chunks)
            ):
                rows.append(_record_to_row(archive, position, record, payloads))
                buffered_bytes += len(record.block) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return _read_archive_chunks(spark, path, part_bytes).mapInArrow(
        parse_partition, RECORD_SCHEMA
    )


def _resolve_capture_ids(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``record_id`` within two hops of a primary record to its ``capture_id``.

    Crawlers link requests to responses or vice versa, and metadata to either.
    """
    both_directions = array(
        struct("record_id", "other"),
        struct(col("other").alias("record_id"), col("record_id").alias("other")),
    )
    edges = records.select("record_id", explode("concurrent_to").alias("other"))
    edges = edges.select(inline(both_directions))

    def propagate_one_hop(frontier: DataFrame) -> DataFrame:
        neighbours = edges.join(frontier.toDF("other", "capture_id"), "other")
        return neighbours.select("record_id", "capture_id")

    primary_ids = (
        records.where(col("record_type").isin(*PRIMARY_RECORD_TYPES))
        .select("record_id")
        .distinct()
    )
    direct_matches = scratch.store(
        propagate_one_hop(scratch.store(primary_ids).select("record_id", "record_id"))
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("direct"))
    )
    return (
        direct_matches.unionByName(
            propagate_one_hop(direct_matches), allowMissingColumns=True
        )
        .groupBy("record_id")
        .agg(coalesce(F.min("direct"), F.min("capture_id")).alias("capture_id"))
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return ``capture_id``, ``target_uri``, ``response``, ``requests``, ``metadata`` per capture.

    A capture is a primary record (response, revisit or resource) plus the request and metadata
    records linked to it by WARC-Concurrent-To, in either direction and across files. These are
    collected into possibly empty arrays sorted by record id. An auxiliary record linked to several
    primary records is assigned to the nearest, with ties broken by lowest id. One linked to none
    becomes its own capture with a null response. Records are deduplicated by id. Other record types
    and corrupt records are dropped.
    """
    columns = ["record_id", "record_type", "archive", "position", "target_uri"]
    columns += [
        name
        for name in StructType.fromDDL(RECORD_SCHEMA).names
        if name not in (*columns, "problem")
    ]
    record_type = col("record_type")
    record = struct(*columns)
    records = materialize(
        records.where(
            record_type.isin(*PRIMARY_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
        ).select(columns),
        "records",
    )
    with Scratch(records.sparkSession, "links") as scratch:
        capture_ids = materialize(_resolve_capture_ids(records, scratch), "companions")
    auxiliary_records = records.where(
        record_type.isin(*AUXILIARY_RECORD_TYPES)
    ).dropDuplicates(["record_id"])
    assigned_records = auxiliary_records.join(
        capture_ids, "record_id", "left"
    ).unionByName(
        records.where(record_type.isin(*PRIMARY_RECORD_TYPES)), allowMissingColumns=True
    )

    def collect_records(type_name: str) -> Column:
        return sort_array(collect_list(when(record_type == type_name, record)))

    response = F.min(when(record_type.isin(*PRIMARY_RECORD_TYPES), record))
    return assigned_records.groupBy(
        coalesce("capture_id", "record_id").alias("capture_id")
    ).agg(
        coalesce(response["target_uri"], F.min("target_uri")).alias("target_uri"),
        response.alias("response"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )


def metadata_field(name: str) -> Column:
    """Return the first value of a field in a capture's metadata records, or null if absent."""
    fields = flatten(array_compact(col("metadata")["fields"]))
    return get(F.filter(fields, lambda field: field["name"] == name.lower()), 0)[
        "value"
    ]


def resolve_revisits(captures: DataFrame, *columns: Column) -> DataFrame:
    """Return each capture's ``record_type``, with ``columns`` in ``own`` and ``original`` structs.

    For a revisit, ``original`` comes from the referenced capture, or is null if that is missing
    from ``captures``. Otherwise it equals ``own``. The lookup handles skew from heavily revisited
    pages.
    """
    df = captures.select(
        "capture_id",
        "response.record_type",
        "response.refers_to",
        struct(*columns).alias("own"),
    )
    df = materialize(df, "captures")
    original_id = when(col("record_type") == "revisit", col("refers_to"))
    original_id = original_id.otherwise(col("capture_id"))
    return with_lookup(
        df, "original", original_id, df.select("capture_id", "own")
    ).drop("refers_to")
