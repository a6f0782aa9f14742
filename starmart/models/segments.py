"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from starmart.functions.dates import to_day
from starmart.functions.money import coalesce_zero
from starmart.runtime import materialize

FEATURE_COLUMNS = ("recency_days", "transactions", "total_sales")


def _compute_rfm_features(facts: DataFrame) -> DataFrame:
    last_sale = F.max(to_day("transaction_datetime"))
    return (
        facts.groupBy("customer_id")
        .agg(
            last_sale.alias("last_sale"),
            count("*").alias("transactions"),
            coalesce_zero(F.sum("total_value")).alias("total_sales"),
        )
        .withColumn(
            "recency_days", datediff(facts.agg(last_sale).scalar(), "last_sale")
        )
        .select("customer_id", *FEATURE_COLUMNS)
    )


def _log_scale(column: str) -> Column:
    return log1p(greatest(col(column).cast("double"), lit(0.0)))


def customer_segments(
    facts: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's RFM features and ``segment``, numbered by descending spend.

    Segments are found by k-means on standardised, log-scaled features. Without log scaling, a few
    very large accounts would each form their own cluster.
    """
    rfm = materialize(_compute_rfm_features(facts), "habits")
    log_features = [_log_scale(column) for column in FEATURE_COLUMNS]
    moments = rfm.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in moments):
        return rfm.withColumn("segment", lit(1))

    standardised = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    features_df = rfm.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=2e-3).fit(features_df)

    spend = [
        centroid[FEATURE_COLUMNS.index("total_sales")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(spend)), key=lambda cluster: -spend[cluster])
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int")
    return model.transform(features_df).select(*rfm.columns, segment.alias("segment"))
