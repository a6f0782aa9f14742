"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    make_valid_utf8,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.arrays import iter_batch_ranges, texts_to_bytes
from starmart.operators.joins import join_dimension
from starmart.runtime import session_setting

# Process texts in batches of this size so that temporary arrays stay in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences, which Spark allows but Python rejects, with U+FFFD."""
    return make_valid_utf8(text)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct into top-level columns, replacing any columns with the same names."""
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def with_text_columns(
    df: DataFrame,
    text: Column | str,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to batches of whole texts.

    Only the text column is serialised to Python. New columns replace any with the same names.
    """
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in iter_batch_ranges(texts_to_bytes(texts)[1], batch_bytes):
                columns = zip(batch_fn(texts[start:stop]), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so a filter on a new column does not evaluate it twice.
    text_udf = arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    return flatten_struct(df.withColumn(result_col, text_udf(text)), result_col)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how it is referenced.

    The optimizer may inline an ordinary column's expression into the lambda of an array function,
    where it would run once per element. Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def with_lookup(df: DataFrame, name: str, key: Column, lookup: DataFrame) -> DataFrame:
    """Add the value matching ``key`` in ``lookup``, or null if there is no match.

    ``lookup`` must have two columns: a unique key and a value.
    """
    join_key = unique_column_name(df, f"{name}_key")
    keyed = df.withColumn(join_key, key)
    lookup = lookup.toDF(join_key, name)
    return join_dimension(keyed, lookup, join_key, spread_by=spark_partition_id()).drop(
        join_key
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which each action deletes its executor shuffle files on completion."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
