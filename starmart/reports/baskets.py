"""Market basket analysis of products bought by the same customer at the same timestamp.

Generating all pairs is quadratic in basket size, so only narrow baskets are exploded directly, at a
bounded cost per item. Wide baskets are also counted exactly, but are pruned using the minimum
support of two baskets: a product that is in just one wide basket can only contribute to a pair
already found in a narrow basket, so it needs a lookup instead of pair generation. The remaining
products are split into blocks, and the block pairs are distributed across partitions so that no
single task explodes an entire wide basket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starmart.operators.joins import join_dimension
from starmart.runtime import materialize, get_shuffle_partitions

MIN_BASKETS = 2
MAX_NARROW_BASKET_SIZE = 32
PRODUCTS_PER_BLOCK = 128

_PAIR_COLUMNS = ["product_a", "product_b"]


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count product pairs within sorted ``products`` arrays, weighting each row by ``copies``."""
    later_products = F.slice("products", col("position") + 2, array_size("products"))
    return (
        baskets.select("*", posexplode("products").alias("position", "product_a"))
        .select("product_a", explode(later_products).alias("product_b"), "copies")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("copies").alias("baskets"))
    )


def block_pairs(baskets: DataFrame, block_size: int) -> DataFrame:
    """Split sorted ``products`` into evenly partitioned (``earlier``, ``later``) block pairs."""
    num_partitions = get_shuffle_partitions(baskets.sparkSession)
    starts = sequence(lit(1), array_size("products"), lit(block_size))
    slices = transform(starts, lambda start: F.slice("products", start, block_size))
    block_cols = size(starts).alias("blocks"), posexplode(slices).alias("own", "items")
    blocks = baskets.select("basket", "copies", *block_cols).repartition(
        num_partitions, "basket", "own"
    )

    def build_join_side(
        name: str, first_block: Column, last_block: Column
    ) -> DataFrame:
        replicated = blocks.withColumn(
            "other", explode(sequence(first_block, last_block))
        )
        low = least("own", "other").alias("low")
        high = greatest("own", "other").alias("high")
        join_key = struct("basket", "copies", low, high).alias("tile")
        # These rows are small but expensive to process, so avoid size-based partition coalescing.
        return replicated.select(join_key, col("items").alias(name)).repartition(
            num_partitions, "tile"
        )

    earlier = build_join_side("earlier", col("own"), col("blocks") - 1)
    return earlier.join(build_join_side("later", lit(0), col("own")), "tile")


def _count_pairs_by_block(baskets: DataFrame, block_size: int) -> DataFrame:
    """Count product pairs like ``_count_pairs``, using blocks to handle baskets of any size."""
    return (
        block_pairs(baskets, block_size)
        .select("tile.copies", "later", explode("earlier").alias("product_a"))
        .select("copies", "product_a", explode("later").alias("product_b"))
        .filter(col("product_a") < col("product_b"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("copies").alias("baskets"))
    )


def _add_wide_baskets(
    narrow_pairs: DataFrame, wide_baskets: DataFrame, block_size: int
) -> DataFrame:
    """Add the counts from wide baskets to every pair that can reach ``MIN_BASKETS``."""
    items = wide_baskets.select("basket", explode("products").alias("product"))
    product_counts = items.groupBy("product").agg(
        count("*").alias("wide_baskets"), first("basket").alias("basket")
    )
    recurring = product_counts.filter(col("wide_baskets") > 1).select("product")
    singletons = product_counts.filter(col("wide_baskets") == 1).select(
        "product", "basket"
    )

    pruned_baskets = (
        join_dimension(items, recurring, "product", spread_by="basket", how="inner")
        .groupBy("basket")
        .agg(sort_array(collect_list("product")).alias("products"))
        .groupBy("products")
        .agg(count("*").alias("copies"), F.min("basket").alias("basket"))
    )
    pair_items = narrow_pairs.select(
        *_PAIR_COLUMNS, explode(array(*_PAIR_COLUMNS)).alias("product")
    )
    other_product = when(col("product") == col("product_a"), col("product_b"))
    singleton_pairs = (
        join_dimension(
            pair_items,
            singletons,
            "product",
            spread_by=struct(*_PAIR_COLUMNS),
            how="inner",
        )
        .withColumn("product", other_product.otherwise(col("product_a")))
        .join(items, ["basket", "product"], "left_semi")
        .select(*_PAIR_COLUMNS, lit(1).alias("baskets"))
        .distinct()
    )
    return (
        narrow_pairs.unionByName(_count_pairs_by_block(pruned_baskets, block_size))
        .unionByName(singleton_pairs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )


def product_pairs(
    facts: DataFrame,
    max_narrow_size: int = MAX_NARROW_BASKET_SIZE,
    block_size: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """Return product pairs that occur in at least two baskets, with their basket count and lift.

    ``max_narrow_size`` and ``block_size`` control how work is divided and never affect the result.
    """
    # Products are deduplicated, so basket size is bounded by the catalogue, not the sales count.
    baskets = materialize(
        facts.groupBy("customer_id", "transaction_datetime")
        .agg(sort_array(collect_set("product_id")).alias("products"))
        .select(
            struct("customer_id", "transaction_datetime").alias("basket"),
            "products",
            array_size("products").alias("width"),
        ),
        "baskets",
    )
    is_wide = col("width") > max_narrow_size
    basket_count, wide_basket_count = baskets.agg(count("*"), count_if(is_wide)).first()

    narrow_baskets = baskets.filter(~is_wide & (col("width") > 1))
    pairs = _count_pairs(narrow_baskets.withColumn("copies", lit(1)))
    if wide_basket_count:
        pairs = _add_wide_baskets(pairs, baskets.filter(is_wide), block_size)

    product_counts = (
        baskets.select(explode("products").alias("product")).groupBy("product").count()
    )
    lift = col("baskets").cast("double") * basket_count / col("of_a") / col("of_b")
    return (
        pairs.filter(col("baskets") >= MIN_BASKETS)
        .join(product_counts.toDF("product_a", "of_a"), "product_a")
        .join(product_counts.toDF("product_b", "of_b"), "product_b")
        .select(*_PAIR_COLUMNS, "baskets", lift.alias("lift"))
    )
