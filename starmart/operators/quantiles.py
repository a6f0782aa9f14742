"""Exact quantiles per group, without buffering or sorting an entire group."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from starmart.runtime import materialize

# A block spans 2 ** BLOCK_BITS consecutive integers.
BLOCK_BITS = 12


def exact_percentiles(
    df: DataFrame, group: str, value: str, **percents: int
) -> DataFrame:
    """Return the integer ``value`` at rank ``ceil(n * percent / 100)`` per non-null ``group``.

    Null values are ignored. The first pass counts values per block to find the blocks containing
    the target ranks. The second counts individual values and sorts only those blocks.
    """
    values = df.select(
        group, value, shiftright(value, BLOCK_BITS).alias("block")
    ).dropna()
    block_key = [group, "block"]

    def reaches_rank(cumulative_count: Column, percent: int) -> Column:
        return cumulative_count * 100 >= col("total") * percent

    group_window = Window.partitionBy(group)
    blocks = (
        values.groupBy(*block_key)
        .count()
        .select(
            *block_key,
            (F.sum("count").over(group_window.orderBy("block")) - col("count")).alias(
                "before"
            ),
            F.sum("count").over(group_window.orderBy("block")).alias("through"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    contains_rank = [
        reaches_rank(col("through"), percent) & ~reaches_rank(col("before"), percent)
        for percent in percents.values()
    ]
    target_blocks = materialize(
        blocks.filter(reduce(or_, contains_rank)), "percentile-blocks"
    )

    position = col("before") + F.sum("count").over(
        Window.partitionBy(*block_key).orderBy(value)
    )
    return (
        values.groupBy(*block_key, value)
        .count()
        # When there are few target blocks, Spark pushes this filter below the aggregation.
        .join(target_blocks.select(*block_key), block_key, "left_semi")
        .join(target_blocks, block_key)
        .withColumn("position", position)
        .groupBy(group)
        .agg(
            *[
                F.min(when(reaches_rank(col("position"), percent), col(value))).alias(
                    name
                )
                for name, percent in percents.items()
            ]
        )
    )
