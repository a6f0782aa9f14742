"""Ranks, running totals and as-of joins over a total order.

Large tables are range-partitioned and processed in parallel. The state each range needs from
preceding ranges is broadcast, and is one row per shuffle partition regardless of the data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType, StructField

from starmart.runtime import materialize, get_shuffle_partitions

Order = Sequence[Column | str]

# Truncate string tie-breakers, because Spark collects a sample of sort keys to find range bounds.
TIE_BREAK_LENGTH = 64


def ordered_report(report: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a final report and add a 1-based ``row_no``.

    Intended for small, aggregated results. Use ``number_rows`` for tables that grow with the
    data.
    """
    return report.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order))
    ).sort("row_no")


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the top ``k`` rows with ``row_no``. Each task emits only its local top ``k``."""
    return ordered_report(df.orderBy(*order).limit(k), *order)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, order: Order
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered. Spark limits each group before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("row_no", row_number).filter(col("row_no") <= k)


def _partition_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Sort rows into evenly sized range partitions, adding ``_range`` and ``_position``.

    Range bounds are sampled, so the result is materialized: every later pass and every retry
    must see the same ranges. Positions are consecutive within a range.
    """
    range_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    partitioned = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(range_cols)
    )
    return materialize(partitioned, "ranges")


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition directly by range ID, since hashing so few IDs would distribute them unevenly."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "_range")


def _preceding_ranges_window() -> WindowSpec:
    return Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)


def _running_range_window() -> WindowSpec:
    range_window = Window.partitionBy("_range").orderBy("_position")
    return range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _tie_break(column: StructField) -> Column:
    """Return a tie-breaker for row hash collisions, e.g. rows differing only in null positions."""
    is_text = isinstance(column.dataType, StringType | BinaryType)
    return substring(column.name, 1, TIE_BREAK_LENGTH) if is_text else col(column.name)


def number_rows(df: DataFrame, output_col: str, order: Order = ()) -> DataFrame:
    """Add 1-based row numbers to a table of any size, by ``order`` and then only by row values."""
    # Duplicate rows are interchangeable, so the source partition ID can split a long run of them.
    hashed = df.withColumns({"_hash": xxhash64("*"), "_origin": spark_partition_id()})
    partitioned = _partition_by_range(
        hashed, [*order, "_hash", *map(_tie_break, df.schema), "_origin"]
    )
    rows_before = coalesce(F.sum("size").over(_preceding_ranges_window()), lit(0))
    offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_position").alias("first"))
        .select("_range", (rows_before + 1 - col("first")).alias("_shift"))
    )
    row_number = (col("_position") + col("_shift")).alias(output_col)
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, row_number
    )


def running_totals(
    df: DataFrame, order: Order, sums: Mapping[str, Column]
) -> DataFrame:
    """Add running sums of non-null values over a table of any size.

    Each name in ``sums`` becomes a column, and ``<name>_total`` holds its grand total.
    """
    partitioned = _partition_by_range(df, order)
    global_window = Window.partitionBy()
    offsets = (
        partitioned.groupBy("_range")
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select(
            "_range",
            *[
                F.sum(name).over(_preceding_ranges_window()).alias(name)
                for name in sums
            ],
            *[F.sum(name).over(global_window).alias(f"{name}_total") for name in sums],
        )
    )
    running_sums = {
        name: coalesce(name, lit(0)) + F.sum(value).over(_running_range_window())
        for name, value in sums.items()
    }
    return (
        _repartition_by_range_id(partitioned)
        .join(broadcast(offsets), "_range")
        .withColumns(running_sums)
        .drop("_range", "_position")
    )


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, time: str, *, spread_by: str
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event's ``time``.

    ``states`` must have one row per key and time. Events without a matching state get nulls. The
    inputs are unioned into one timeline and evenly range-partitioned, so a hot key spans many
    tasks and never causes a many-to-many join. ``spread_by`` distributes events that share a
    timestamp.
    """
    value_cols = [name for name in states.columns if name not in (key, time)]
    changes = states.select(key, time, struct(key, time, *value_cols).alias("_state"))
    timeline = changes.unionByName(events, allowMissingColumns=True)
    order = [key, time, "_is_event", spread_by]
    partitioned = _partition_by_range(
        timeline.withColumn("_is_event", col("_state").isNull()), order
    )
    initial_states = (
        partitioned.groupBy("_range")
        .agg(F.max("_state").alias("_state"))
        .select(
            "_range", F.max("_state").over(_preceding_ranges_window()).alias("_opening")
        )
    )
    latest_state = last("_state", ignorenulls=True).over(_running_range_window())
    matched_state = when(col("_state")[key] == col(key), col("_state"))
    return (
        _repartition_by_range_id(partitioned)
        .join(broadcast(initial_states), "_range")
        .withColumn("_state", coalesce(latest_state, "_opening"))
        .filter("_is_event")
        .select(
            *events.columns, *[matched_state[name].alias(name) for name in value_cols]
        )
    )
