"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and even a long chain needs only a logarithmic number of iterations in practice.
Throughout, an edge points from ``node`` to a smaller ``root``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from starmart.operators.joins import with_group_aggregate
from starmart.runtime import Scratch


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = array(
        struct(col("node").alias("centre"), col("root").alias("neighbour")),
        struct(col("root").alias("centre"), col("node").alias("neighbour")),
    )
    return edges.select(inline(both_directions))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = with_group_aggregate(
        _symmetrize_edges(edges),
        "centre",
        "least",
        F.min,
        col("neighbour"),
        spread_by="neighbour",
    )
    return neighbours.filter(col("neighbour") > col("centre")).select(
        col("neighbour").alias("node"), least("centre", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min = with_group_aggregate(
        edges, "node", "least", F.min, col("root"), spread_by="root"
    )
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return with_min.select(new_node.alias("node"), col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(
            count("*").alias("neighbours"),
            bool_or(col("neighbour") < col("centre")).alias("has_root"),
        )
        .filter(col("has_root") & (col("neighbours") > 1))
        .isEmpty()
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its component's minimum node, the ``root``. Roots have no row."""
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    previous_scratch = None
    while True:
        scratch = Scratch(df.sparkSession, "edges")
        edges = scratch.store(edges.distinct())
        if previous_scratch:
            previous_scratch.release()
        if _is_star_forest(edges):
            return edges
        previous_scratch = scratch
        edges = _small_star(_large_star(edges).distinct())
