"""Item-based product recommendations from purchase co-occurrence.

Any two products bought by the same customer form a pair. A product's *neighbours* are all products
that co-occur with it more often than their popularity explains. A customer's candidates are the
neighbours of their purchases, ranked by total affinity, with best sellers as a fallback. Pair
generation is quadratic in history length, so long histories are split across tasks.

All products and purchases are used. The model is a DataFrame, and no catalogue-sized data is
collected to the driver. Scores are summed in tiles, each pairing a group of customers with a shard
of the model, and a tile emits only the top candidates per customer.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starmart import schemas
from starmart.functions.dates import to_day
from starmart.functions.measures import sum_counts
from starmart.models.holdout import get_holdout_start
from starmart.operators.joins import join_dimension
from starmart.operators.ordering import number_rows, top_k_per_group
from starmart.runtime import Scratch, materialize, get_shuffle_partitions

# Fraction of a partner's share of all pairs that is subtracted to correct for popularity bias.
POPULARITY_DISCOUNT = 0.8
# Fixed-point scale. Affinities are stored as integers so that their sums are order-independent.
AFFINITY_SCALE = 10**9
# These sizes only affect partitioning, not the result. Pairs are generated from history slices,
# with enough pairs per task for effective partial aggregation before the shuffle.
PRODUCTS_PER_SLICE = 64
PAIRS_PER_TASK = 2**24
# Approximate number of purchases and product-to-product links per tile.
PURCHASES_PER_TILE = 2**19
TILE_LINKS = 2**22


def _rank_products(purchases: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each product a 1-based ``rank`` by descending number of buyers."""
    buyer_counts = scratch.store(purchases.groupBy("product_id").count())
    return scratch.store(
        number_rows(buyer_counts, "rank", [desc("count"), "product_id"]).drop("count")
    )


def _count_cooccurrences(histories: DataFrame, num_partitions: int) -> DataFrame:
    """Count the ``times`` each ``rank`` and ``partner`` co-occur in a purchase history."""
    slice_starts = sequence(lit(1), size("ranks"), lit(PRODUCTS_PER_SLICE))
    return (
        histories.withColumn("start", explode(slice_starts))
        .repartition(num_partitions, "customer_id", "start")
        .select(
            "ranks",
            explode(F.slice("ranks", col("start"), PRODUCTS_PER_SLICE)).alias("rank"),
        )
        .select("rank", explode("ranks").alias("partner"))
        .filter(col("rank") != col("partner"))
        .groupBy("rank", "partner")
        .agg(count("*").alias("times"))
    )


def _compute_affinities(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute the ``affinity`` of each ``rank`` and ``partner``, keeping only positive values."""
    totals = scratch.store(pairs.groupBy("rank").agg(F.sum("times").alias("total")))
    (total_pairs,) = totals.agg(F.sum("total")).first()
    with_total = join_dimension(pairs, totals, "rank", spread_by="partner")
    pair_stats = join_dimension(
        with_total, totals.toDF("partner", "of_partner"), "partner", spread_by="rank"
    )
    baseline = POPULARITY_DISCOUNT * col("of_partner") / lit(total_pairs)
    affinity = ((col("times") / col("total") - baseline) * AFFINITY_SCALE).cast("long")
    return pair_stats.select("rank", "partner", affinity.alias("affinity")).filter(
        "affinity > 0"
    )


def _top_recommendations(
    histories: DataFrame,
    neighbours: DataFrame,
    k: int,
    num_groups: int,
    num_shards: int,
) -> DataFrame:
    """Return each customer's top ``k`` candidates per shard, with their total ``score``.

    A shard contains all links to its partners, so its scores are complete. Each customer group
    receives only the links from products that its customers bought.
    """

    def score_tile(customers: pa.Table, model: pa.Table) -> pa.Table:
        adjacency_lists = zip(
            model["rank"].to_pylist(), model["partners"], model["affinities"]
        )
        links = {
            rank: (p.values.to_numpy(), a.values.to_numpy())
            for rank, p, a in adjacency_lists
        }
        partners = np.unique(np.concatenate([p for p, _ in links.values()] or [[]]))
        links = {rank: (partners.searchsorted(p), a) for rank, (p, a) in links.items()}
        rank_to_index = {rank: index for index, rank in enumerate(partners.tolist())}
        acc = np.zeros(len(partners), np.int64)
        rows, ranks, scores = [], [], []
        for row, purchased in enumerate(customers["ranks"].to_pylist()):
            if matched_links := [links[rank] for rank in purchased if rank in links]:
                indices, affinities = map(np.concatenate, zip(*matched_links))
                np.add.at(acc, indices, affinities)
                acc[
                    [rank_to_index[rank] for rank in purchased if rank in rank_to_index]
                ] = 0
                candidates = (
                    np.unique(indices)
                    if len(indices) < len(acc)
                    else np.arange(len(acc))
                )
                totals = acc[candidates]
                acc[candidates] = 0
                threshold = np.partition(totals, -k)[-k] if len(totals) > k else 0
                eligible = np.flatnonzero(totals >= max(threshold, 1))
                top_k = eligible[np.argsort(-totals[eligible], kind="stable")[:k]]
                rows += [row] * len(top_k)
                ranks += partners[candidates[top_k]].tolist()
                scores += totals[top_k].tolist()
        rows, ranks, scores = (
            pa.array(column, pa.int64()) for column in (rows, ranks, scores)
        )
        customer_ids = customers["customer_id"].take(rows)
        return pa.table({"customer_id": customer_ids, "rank": ranks, "score": scores})

    def group_by_tile(df: DataFrame) -> GroupedData:
        tiled = df.withColumn(
            "tile", (col("group") * num_shards + col("shard")).cast("int")
        )
        return (
            tiled.drop("group", "shard")
            .repartitionById(num_groups * num_shards, "tile")
            .groupBy("tile")
        )

    grouped = histories.withColumn(
        "group", pmod(xxhash64("customer_id"), lit(num_groups))
    )
    group_products = grouped.select("group", explode("ranks").alias("rank")).distinct()
    model = (
        neighbours.repartition(get_shuffle_partitions(histories.sparkSession), "rank")
        .groupBy("rank", (col("partner") % num_shards).alias("shard"))
        .agg(collect_list(struct("partner", "affinity")).alias("links"))
        .withColumns(
            {"partners": col("links.partner"), "affinities": col("links.affinity")}
        )
        .drop("links")
        .join(group_products, "rank")
    )
    customers = grouped.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    key_schema = histories.select("customer_id").schema
    schema = schemas.extend(key_schema, rank=schemas.COUNT, score=schemas.COUNT)
    return (
        group_by_tile(customers)
        .cogroup(group_by_tile(model))
        .applyInArrow(score_tile, schema)
    )


def _select_top_recommendations(
    histories: DataFrame, scored: DataFrame, k: int
) -> DataFrame:
    """Select each customer's top ``k`` product ranks: scored candidates, then best sellers."""
    best_sellers = sequence(lit(1).cast("long"), size("ranks") + k)
    fallback_ranks = F.slice(array_except(best_sellers, "ranks"), 1, k)
    candidates = (
        scored.union(histories.select("customer_id", explode(fallback_ranks), lit(0)))
        .repartition("customer_id")
        .groupBy("customer_id", "rank")
        .agg(F.max("score").alias("score"))
    )
    return top_k_per_group(candidates, ["customer_id"], k, [desc("score"), "rank"])


def product_recommendations(
    facts: DataFrame, k: int = 5, holdout_days: int = 90
) -> DataFrame:
    """Recommend the top ``k`` products each buyer has not yet purchased, ranked best first.

    The last ``holdout_days`` are excluded from training so that they can be used for evaluation.
    """
    start = get_holdout_start(facts, "transaction_datetime", holdout_days)
    with Scratch(facts.sparkSession, "recommendations") as scratch:
        purchases = scratch.store(
            facts.filter(to_day("transaction_datetime") < lit(start))
            .select("customer_id", "product_id")
            .distinct()
        )
        catalogue = _rank_products(purchases, scratch)
        # History length is bounded by the catalogue size, however many sales the customer has.
        histories = scratch.store(
            join_dimension(purchases, catalogue, "product_id", spread_by="customer_id")
            .groupBy("customer_id")
            .agg(sort_array(collect_list("rank")).alias("ranks"))
        )
        length = size("ranks").cast("long")
        num_purchases, num_pairs = histories.agg(
            sum_counts(length), sum_counts(length * length)
        ).first()
        cores = facts.sparkSession.sparkContext.defaultParallelism
        pairs = scratch.store(
            _count_cooccurrences(histories, max(cores, num_pairs // PAIRS_PER_TASK + 1))
        )
        model = scratch.store(_compute_affinities(pairs, scratch))
        num_groups = max(cores, num_purchases // PURCHASES_PER_TILE + 1)
        num_shards = model.count() // TILE_LINKS + 1
        scored = _top_recommendations(histories, model, k, num_groups, num_shards)
        top_k = scratch.store(_select_top_recommendations(histories, scored, k))
        # A customer with too few candidates gets fallback ranks beyond the catalogue. These sort
        # last and are dropped by the inner join.
        recommendations = join_dimension(
            top_k, catalogue, "rank", spread_by="customer_id", how="inner"
        )
        return materialize(
            recommendations.select("customer_id", "row_no", "product_id"), "suggestions"
        )
