"""Approximate nearest neighbours by inner product, over an index that is sharded across tasks.

Every vector is hashed to a shard and every query to a block, both of bounded size whatever the
vectors are. A task searches one shard's ``CollisionIndex`` for one block, and only each shard's
best are merged. The work grows with the number of queries times the number of shards.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from starmart.llm.arrays import flatten_lists
from starmart.llm.collision_index import CollisionIndex, SearchResult, inner_products
from starmart.operators.ordering import top_k_per_group
from starmart.runtime import materialize, get_shuffle_partitions

VECTORS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 2048

SearchFn = Callable[[np.ndarray, np.ndarray, int], list[SearchResult]]


def _prepare_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """One ``vector`` of doubles per ``id``, stored."""

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    named = rows.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    sound = forall("vector", is_finite) & exists("vector", lambda value: value != 0)
    distinct = named.filter(col("id").isNotNull() & sound).groupBy("id")
    return materialize(distinct.agg(F.min("vector").alias("vector")), "vectors")


def _search_in_tiles(
    vectors: DataFrame, queries: DataFrame, k: int, search: SearchFn, shard_vectors: int
) -> DataFrame:
    parts = {
        "shard": max(math.ceil(vectors.count() / shard_vectors), 1),
        "block": max(math.ceil(queries.count() / QUERIES_PER_BLOCK), 1),
    }
    tasks = min(math.prod(parts.values()), get_shuffle_partitions(vectors.sparkSession))

    def tiled(rows: DataFrame, own: str, every: str) -> GroupedData:
        placed = rows.withColumn(own, pmod(xxhash64("id"), lit(parts[own]))).withColumn(
            every, explode(sequence(lit(0).cast("long"), lit(parts[every] - 1)))
        )
        tile = (col("shard") * parts["block"] + col("block")).cast("int").alias("tile")
        keyed = placed.select(tile, size("vector").alias("dimensions"), "id", "vector")
        # Hashing the tile numbers would give some tasks several tiles and others none.
        return keyed.repartitionById(tasks, "tile").groupBy("tile", "dimensions")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(block):
            shard, block = shard.sort_by("id"), block.sort_by("id")
            ids = shard["id"].to_numpy()
            matrices = (
                flatten_lists(side["vector"])[0]
                .astype(np.float64)
                .reshape(len(side), -1)
                for side in (shard, block)
            )
            for query, (rows, scores) in zip(
                block["id"].to_numpy(), search(*matrices, k + 1)
            ):
                others = np.flatnonzero(ids[rows] != query)[:k]
                found.append(
                    (np.full(len(others), query), ids[rows[others]], scores[others])
                )
        return pa.table(
            list(map(np.concatenate, zip(*found))), ["query_id", "vec_id", "score"]
        )

    tiles = tiled(vectors, "shard", "block").cogroup(tiled(queries, "block", "shard"))
    found = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score double")
    ranked = top_k_per_group(found, ["query_id"], k, [desc("score"), "vec_id"])
    return ranked.select("query_id", col("row_no").alias("rank"), "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_vectors: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Each query's ``k`` nearest found: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, and ties go to the smaller id. Every
    vector but the one with the query's own id is a candidate; with fewer than ``k``, all come back.

    Rows with a null id take no part, nor do vectors that are null, empty or zero or have a null or
    non-finite component. A repeated id counts once, with the least of its vectors. Only vectors of
    the same length are compared. An empty table gives no rows, and other columns are ignored.
    """

    def by_collisions(
        shard: np.ndarray, block: np.ndarray, wanted: int
    ) -> list[SearchResult]:
        return CollisionIndex(shard).search(block, wanted)

    sides = (_prepare_vectors(rows, key, vector) for rows in (vectors, queries))
    return _search_in_tiles(*sides, k, by_collisions, shard_vectors)


def measure_recall(
    found: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """The share of these queries' true ``k`` nearest, by brute force, that ``found`` holds."""

    def exhaustively(
        shard: np.ndarray, block: np.ndarray, wanted: int
    ) -> list[SearchResult]:
        def best(scores: np.ndarray) -> SearchResult:
            rows = np.argsort(-scores, kind="stable")[:wanted].copy()
            return rows, scores[rows]

        return [best(inner_products(shard, query)) for query in block]

    sides = (_prepare_vectors(rows, key, vector) for rows in (vectors, queries))
    truth = _search_in_tiles(*sides, k, exhaustively, VECTORS_PER_SHARD)
    hits = found.select("query_id", "vec_id", lit(1).alias("hit"))
    marked = truth.join(hits, ["query_id", "vec_id"], "left")
    return marked.agg(coalesce(try_divide(count("hit"), count("*")), lit(1.0))).first()[
        0
    ]
