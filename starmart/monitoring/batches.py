"""Health checks for sales loads. A batch is all raw rows with the same ``insert_date``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from starmart import schemas
from starmart.functions.dates import to_day
from starmart.layers.sales import compute_load_metrics
from starmart.operators.joins import join_dimension
from starmart.operators.ordering import number_rows
from starmart.operators.quantiles import exact_percentiles
from starmart.runtime import materialize


def load_freshness(raw: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum ingestion lag per load day, in seconds.

    Sales with no date or a date after their load time are counted separately.
    """
    sold_at = col("date")
    loaded_at = col("insert_date")
    lags = raw.select(
        to_day("insert_date").alias("load_day"),
        (sold_at > loaded_at).alias("in_future"),
        when(sold_at <= loaded_at, (loaded_at - sold_at).cast("long")).alias("lag"),
    )
    daily_stats = lags.groupBy("load_day").agg(
        count("*").alias("input_rows"),
        count_if(isnull("in_future")).alias("undated_rows"),
        count_if("in_future").alias("future_rows"),
        F.max("lag").alias("max_lag"),
    )
    percentiles = exact_percentiles(lags, "load_day", "lag", median_lag=50, p95_lag=95)
    return daily_stats.join(percentiles, "load_day", "left").select(
        "load_day",
        "input_rows",
        "undated_rows",
        "future_rows",
        "median_lag",
        "p95_lag",
        "max_lag",
    )


def reject_rate_alerts(
    raw: DataFrame, baseline_batches: int = 7, factor: int = 2
) -> DataFrame:
    """Return batches whose reject rate exceeds ``factor`` times that of the preceding batches."""
    counts = compute_load_metrics(raw, "insert_date").select(
        "insert_date", "input_rows", "invalid_rows"
    )
    is_current = col("distance") == 0
    is_baseline = col("distance") > 0
    # Replicate each batch's counts to the following batches to avoid a single-partition window.
    batches = (
        number_rows(counts, "batch_no", ["insert_date"])
        .withColumn("distance", explode(sequence(lit(0), lit(baseline_batches))))
        .groupBy(col("batch_no") + col("distance"))
        .agg(
            *[
                F.max(when(is_current, col(name))).alias(name)
                for name in counts.columns
            ],
            F.sum(when(is_baseline, col("input_rows"))).alias("baseline_rows"),
            F.sum(when(is_baseline, col("invalid_rows"))).alias("baseline_invalid"),
        )
    )

    # The two fractions are cross-multiplied, so the comparison is exact.
    scaled_rate = col("invalid_rows").cast("decimal(19,0)") * col("baseline_rows")
    scaled_baseline = col("baseline_invalid").cast("decimal(19,0)") * col("input_rows")
    return batches.filter(scaled_rate > factor * scaled_baseline).select(
        "insert_date",
        "input_rows",
        "invalid_rows",
        (col("invalid_rows") / col("input_rows")).alias("reject_rate"),
        (col("baseline_invalid") / col("baseline_rows")).alias("baseline_rate"),
    )


def duplicate_batches(raw: DataFrame) -> DataFrame:
    """Return batches that contain the same multiset of rows as an earlier batch.

    An order-independent fingerprint is computed per batch in one pass, without shuffling rows. Only
    batches that share a fingerprint are then compared row by row, each against the earliest one.
    """
    data_cols = schemas.SALE.names
    # The hash skips nulls, so their positions are hashed as well.
    hash_inputs = [*data_cols, *map(isnull, data_cols)]
    checksums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    batches = raw.groupBy("insert_date").agg(
        count("*").alias("batch_rows"), array(*checksums).alias("fingerprint")
    )
    earliest_match = F.min("insert_date").over(
        Window.partitionBy("batch_rows", "fingerprint")
    )
    candidates = materialize(
        batches.withColumn("original_insert_date", earliest_match)
        .filter(col("insert_date") > col("original_insert_date"))
        .select("insert_date", "original_insert_date", "batch_rows"),
        "suspect-batches",
    )

    # Weight a candidate's rows +1 and its original's rows -1, so identical batches sum to zero.
    signed_batches = candidates.select(
        col("insert_date").alias("suspect"),
        explode(
            create_map("insert_date", lit(1), "original_insert_date", lit(-1))
        ).alias("insert_date", "sign"),
    )
    comparisons = signed_batches.groupBy("insert_date").agg(
        collect_list(struct("suspect", "sign")).alias("roles")
    )
    mismatches = (
        join_dimension(
            raw, comparisons, "insert_date", spread_by=spark_partition_id(), how="inner"
        )
        .select(*data_cols, inline("roles"))
        .groupBy("suspect", *data_cols)
        .agg(F.sum("sign").alias("surplus"))
        .filter(col("surplus") != 0)
        .select(col("suspect").alias("insert_date"))
    )
    return candidates.join(mismatches, "insert_date", "left_anti")
