"""Audit and profile landed feed files. ``files`` is always a DataFrame with one row per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    lower,
    map_concat,
    schema_of_variant,
    substring_index,
    transform_keys,
    when,
)
from pyspark.sql.types import MapType, StructType, VariantType

from starmart import schemas
from starmart.functions.dates import (
    DAY_FIRST_FORMATS,
    MONTH_FIRST_FORMATS,
    parse_sale_timestamp,
)
from starmart.operators.stacking import union_with_label
from starmart.sources.feeds import file_outcomes, explode_records, parse_files

_ANY_OBJECT = MapType(schemas.TEXT, VariantType())


def audit_files(files: DataFrame, record_schema: StructType) -> DataFrame:
    """Classify each file as loaded, empty or malformed, using the same logic as a load."""
    outcomes = file_outcomes(parse_files(files, record_schema))
    return outcomes.select("file_name", "status", "records", "size_bytes")


def audit_feeds(sales_files: DataFrame, customer_files: DataFrame) -> DataFrame:
    """Run ``audit_files`` on the sales and customer feeds and union the results."""
    audits = {
        "sales": audit_files(sales_files, schemas.SALE_RECORD),
        "customers": audit_files(customer_files, schemas.CUSTOMER_RECORD),
    }
    return union_with_label("feed", audits)


def compare_sale_date_formats(files: DataFrame) -> DataFrame:
    """Parse each distinct date string in the sales feed as both month-first and day-first."""
    records = explode_records(parse_files(files, schemas.columns(date=schemas.TEXT)))
    date_text = col("date_text")
    return (
        records.select(col("record.date").alias("date_text"))
        .dropna()
        .groupBy("date_text")
        .agg(count("*").alias("records"))
        .withColumn("month_first", parse_sale_timestamp(date_text, MONTH_FIRST_FORMATS))
        .withColumn("day_first", parse_sale_timestamp(date_text, DAY_FIRST_FORMATS))
    )


def _json_type(spark_type: Column) -> Column:
    return (
        when(spark_type.isNull() | (spark_type == "VOID"), "null")
        .when(
            spark_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), lower(spark_type)
        )
        .otherwise("number")
    )


def profile_json_fields(files: DataFrame, nested_key: str = "product") -> DataFrame:
    """Profile all fields and JSON types, declared or not, including those under ``nested_key``."""
    records = explode_records(parse_files(files, _ANY_OBJECT, numbers_as_text=False))
    nested_fields = transform_keys(
        col("value").try_cast(_ANY_OBJECT),
        lambda name, _: concat(lit(f"{nested_key}."), name),
    )
    top_level_field = create_map("key", "value")
    flattened = when(
        col("key") == nested_key, map_concat(top_level_field, nested_fields)
    )
    spark_type = substring_index(schema_of_variant("value"), "<", 1)
    return (
        records.select("file_name", "insert_date", explode("record"))
        .select(
            "file_name", "insert_date", explode(coalesce(flattened, top_level_field))
        )
        .withColumn("spark_type", spark_type)
        .groupBy(
            col("key").alias("field"), _json_type(col("spark_type")).alias("json_type")
        )
        .agg(
            count("*").alias("records"),
            count_distinct("file_name").alias("files"),
            F.min("insert_date").alias("first_seen"),
        )
    )


def schema_drift(sales_files: DataFrame, customer_files: DataFrame) -> DataFrame:
    """Run ``profile_json_fields`` on the sales and customer feeds and union the results."""
    feeds = {"sales": sales_files, "customers": customer_files}
    return union_with_label(
        "feed", {feed: profile_json_fields(files) for feed, files in feeds.items()}
    )
