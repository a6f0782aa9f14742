"""JSON feed I/O. Each file is one JSON array of objects and is loaded in full or rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    reverse,
    size,
    spark_partition_id,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType

from starmart import schemas

LOADED = "loaded"
EMPTY = "empty"
MALFORMED = "malformed"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Anchored at the previous match. Group 1 skips strings and non-numeric text; group 2 is the number.
_NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)


def _quote_numbers(body: Column) -> Column:
    """Quote JSON numbers to preserve their text, which Spark would round-trip through a double."""
    return regexp_replace(body, _NEXT_NUMBER, '$1"$2"')


def blank_byte_order_mark(files_df: DataFrame) -> DataFrame:
    """Replace a leading three-byte UTF-8 BOM with three spaces, preserving the file size."""
    return files_df.withColumn("body", regexp_replace("body", "\\A\ufeff", "   "))


def as_text(value: Column) -> Column:
    """Cast a variant to a string, returning null for objects and arrays."""
    text = value.try_cast("string")
    is_nested = substring(text, 1, 1).isin("{", "[") & (to_json(value) == text)
    return when(~is_nested, text)


def deduplicate_map_keys(record: Column) -> Column:
    """Deduplicate the keys of a map column, keeping the last value for each key."""
    keys = map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(record) - index

    deduplicated = map_from_entries(F.filter(map_entries(record), is_last_occurrence))
    return when(size(array_distinct(keys)) < size(record), deduplicated).otherwise(
        record
    )


def parse_files(
    files_df: DataFrame, record_type: DataType, numbers_as_text: bool = True
) -> DataFrame:
    """Parse each file, replacing ``body`` with ``size_bytes``, ``status`` and ``records``.

    ``records`` is null unless the whole body is an array of objects.
    """
    # Keep the last value of a duplicate key in a product instead of rejecting the file. Spark
    # exposes this only as a session config, not as a parser option.
    files_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = _quote_numbers(col("body")) if numbers_as_text else col("body")
    # At the top level, Spark accepts a single object as an array and ignores trailing text. To
    # require exactly one array, wrap the body between two keys it cannot contain: its own hash.
    body_hash = md5("body")
    envelope = concat(
        lit('{"items":{"'),
        body_hash,
        lit('":'),
        body,
        lit(',"'),
        body_hash,
        lit('":null}}'),
    )
    items_type = MapType(schemas.TEXT, ArrayType(record_type))
    envelope_schema = schemas.columns(items=items_type, error=schemas.TEXT)
    parsed_df = files_df.select(
        "file_name",
        "received_at",
        octet_length("body").cast("long").alias("size_bytes"),
        col("body").rlike(r"[^ \t\r\n]").alias("has_text"),
        body_hash.alias("seal"),
        # Use a generator so from_json runs once, however often its result is referenced.
        inline(array(from_json(envelope, envelope_schema, _STRICT_JSON))),
    )

    elements = get(map_values("items"), 0)
    is_array_of_objects = (
        col("error").isNull()
        & (map_keys("items") == array("seal", "seal"))
        & forall(elements, lambda element: element.isNotNull())
    )
    status = (
        when(is_array_of_objects & (array_size(elements) > 0), LOADED)
        .when(is_array_of_objects | ~col("has_text"), EMPTY)
        .otherwise(MALFORMED)
    )
    return parsed_df.select(
        "file_name",
        "received_at",
        "size_bytes",
        status.alias("status"),
        when(is_array_of_objects, elements).alias("records"),
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per ``record``, with its file name, 1-based position and file arrival time."""
    record = col("col")
    if isinstance(parsed_df.schema["records"].dataType.elementType, MapType):
        record = deduplicate_map_keys(record)
    return parsed_df.select("file_name", "received_at", posexplode("records")).select(
        "file_name",
        (col("pos") + 1).alias("record_no"),
        record.alias("record"),
        col("received_at").alias("insert_date"),
    )


def file_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Count each file's records and flag it ``processed`` if it held an array, even if empty."""
    return parsed_df.withColumns(
        {
            "records": coalesce(array_size("records"), lit(0)).cast("long"),
            "processed": col("records").isNotNull(),
        }
    )


def write_feed(
    stored_df: DataFrame, record: Column, output_dir: str, per_file: int = 5000
) -> None:
    """Write each row's ``record`` to a new directory, in JSON arrays of at most ``per_file``.

    To avoid shuffling the records, each task writes in scan order, and a first pass that reads no
    columns finds the row that closes its last array. ``stored_df`` must therefore be read from
    storage, so that the row order is the same in both passes and in any retry.
    """
    position_columns = {
        "_task": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    indexed_df = stored_df.withColumns(position_columns)
    position = col("_position")
    partition_bounds_df = indexed_df.groupBy("_task").agg(
        F.min(position).alias("_first"), F.max(position).alias("_last")
    )
    index_in_file = (position - col("_first")) % per_file
    line = concat(
        when(index_in_file == 0, "[").otherwise(" "),
        to_json(record, {"ignoreNullFields": "false"}),
        when(
            (index_in_file == per_file - 1) | (position == col("_last")), "]"
        ).otherwise(","),
    )
    lines_df = indexed_df.join(broadcast(partition_bounds_df), "_task").select(line)
    lines_df.write.option("maxRecordsPerFile", per_file).text(output_dir)
