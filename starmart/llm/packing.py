"""Bin packing of document pieces into as few training sequences as possible.

Pieces are sorted by length and assigned round-robin to fixed-size shards, so each shard has about
the same length distribution as the full dataset. Each shard is optimised by several islands in
separate tasks, using the grouping genetic algorithm in ``grouping_search``. After each epoch, a
shuffle migrates every island's best packing to the next island in its ring. The search shuffles
only lengths and bin indices. Random generators are seeded by shard, island and epoch, so task
retries are deterministic.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
)

from starmart.llm.arrays import sizes_to_offsets, to_list_array, flatten_lists
from starmart.llm.frames import flatten_struct, unique_column_name
from starmart.llm.grouping_search import Island
from starmart.operators.ordering import number_rows
from starmart.runtime import materialize, get_shuffle_partitions

_PACKINGS_SCHEMA = "shard long, island int, lengths array<long>, packing array<long>"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the genetic search.

    Rounding up to whole sequences wastes half a sequence per shard on average, about 0.01% at the
    default shard size.
    """

    shard_pieces: int = 16_384
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 40


def _run_epoch(
    packings: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    """Evolve each island for one epoch and copy its best packing to the next island."""

    def evolve_island(table: pa.Table) -> pa.Table:
        shard_id = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths, _ = flatten_lists(table["lengths"])
        island = Island(
            lengths, capacity, np.random.default_rng([shard_id, island_id, epoch])
        )
        population = sorted(
            flatten_lists(table["packing"])[0].reshape(-1, len(lengths)), key=bytes
        )
        ranked = island.evolve(
            population or island.founders(config.population),
            config.population,
            config.children_per_epoch,
        )
        target_islands = [island_id] * len(ranked) + [(island_id + 1) % config.islands]
        offsets = np.arange(len(target_islands) + 1) * len(lengths)
        columns = {
            "shard": [shard_id] * len(target_islands),
            "island": pa.array(target_islands, pa.int32()),
            # Store the lengths only on each island's first row.
            "lengths": to_list_array(lengths, np.minimum(offsets, len(lengths))),
            "packing": to_list_array(np.concatenate([*ranked, ranked[0]]), offsets),
        }
        return pa.table(columns)

    return packings.groupBy("shard", "island").applyInArrow(
        evolve_island, _PACKINGS_SCHEMA
    )


def _search_packing(items: DataFrame, capacity: int, config: SearchConfig) -> DataFrame:
    """Assign each ``row`` a ``sequence_id`` and ``offset`` from its ``length`` and ``number``."""
    num_shards = max(math.ceil(items.count() / config.shard_pieces), 1)
    num_tasks = min(
        num_shards * config.islands, get_shuffle_partitions(items.sparkSession)
    )
    items = items.withColumn("shard", col("number") % num_shards)
    packings = (
        items.groupBy("shard")
        .agg(sort_array(collect_list("length")).alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(config.islands - 1))))
        .withColumn("packing", array().cast("array<long>"))
    )
    for epoch in range(config.epochs):
        # These partitions are small but CPU-intensive, so Spark must not coalesce them.
        packings = _run_epoch(
            packings.repartition(num_tasks, "shard", "island"), capacity, config, epoch
        )

    def assign_positions(shard: pa.Table, elite_packings: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        lengths = shard["length"].to_numpy()
        candidates = flatten_lists(elite_packings.sort_by("island")["packing"])[
            0
        ].reshape(-1, len(shard))
        best = min(
            candidates, key=Island(lengths, capacity, np.random.default_rng(0)).rank
        )
        order = np.lexsort((-lengths, best))
        bin_starts = sizes_to_offsets(np.bincount(best))[best[order]]
        token_offsets = sizes_to_offsets(lengths[order])
        columns = {
            "row": shard["row"].take(order),
            "sequence_id": shard["number"].take(order[bin_starts]),
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
        }
        return pa.table(columns)

    elites = packings.filter(size("lengths") > 0).drop("lengths")
    cogrouped = items.groupBy("shard").cogroup(elites.groupBy("shard"))
    return cogrouped.applyInArrow(
        assign_positions, "row long, sequence_id long, offset long"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    config: SearchConfig = SearchConfig(),
    *,
    length: str = "length",
    key: str = "doc_id",
) -> DataFrame:
    """Add each row's ``sequence_id`` and its zero-based, contiguous ``offset`` in that sequence.

    No sequence exceeds ``capacity``, and no shard uses more sequences than best-fit decreasing
    would. Ties on length are broken by ``key``, so the result does not depend on partitioning.
    Rows with null or duplicate keys are packed normally. Both output columns are null if a row's
    length is null, non-positive or above the capacity. Existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    row_id_col = unique_column_name(pieces, "row")
    position_col = unique_column_name(pieces, "place")
    indexed = materialize(
        pieces.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
    )
    packable = indexed.select(
        col(row_id_col).alias("row"),
        col(length).cast("long").alias("length"),
        col(key).alias("key"),
    ).filter(col("length").between(1, capacity))
    items = number_rows(packable, "number", ["length", "key", "row"]).drop("key")
    is_full = col("length") == capacity
    full_sequences = items.filter(is_full).select("row", "number", lit(0).cast("long"))
    positions = _search_packing(items.filter(~is_full), capacity, config).union(
        full_sequences
    )
    lookup = positions.select(
        col("row").alias(row_id_col),
        struct("sequence_id", "offset").alias(position_col),
    )
    return flatten_struct(
        indexed.join(lookup, row_id_col, "left").drop(row_id_col), position_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            aggregate(
                sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)
            ).alias("ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )
