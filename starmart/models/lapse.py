"""Customer lapse (churn) risk model."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log1p,
    sequence,
    sqrt,
    when,
)

from starmart.functions.dates import to_day
from starmart.models.holdout import get_holdout_start
from starmart.runtime import materialize


def _build_examples(
    facts: DataFrame, start: date, days: int, periods: int | None
) -> DataFrame:
    """Build customer features as of the start of each period, with that period's ``lapsed`` label.

    Period 0 begins at ``start``, and each higher-numbered period begins ``days`` earlier.
    """
    age = col("age")
    past_visit_age = when(age > 0, age)
    # A visit contributes to the period it falls in and to all later periods.
    visit_period = ceil(datediff(lit(start), "day") / days).cast("int")
    return (
        facts.select("customer_id", to_day("transaction_datetime").alias("day"))
        .distinct()
        # A customer now has at most one row per day, so exploding by period fits in one task.
        .repartition("customer_id")
        .withColumn(
            "period", explode(sequence(lit(0), least(visit_period, lit(periods))))
        )
        .withColumn("age", datediff(lit(start), "day") - col("period") * days)
        .groupBy("customer_id", "period")
        .agg(
            F.min(past_visit_age).alias("idle_days"),
            F.max(past_visit_age).alias("tenure_days"),
            count(past_visit_age).alias("visits"),
            count_if(past_visit_age <= 365).alias("visits_last_year"),
            count_if(past_visit_age <= days).alias("visits_last_period"),
            (count_if(age.between(1 - days, 0)) == 0).alias("lapsed"),
        )
        .filter(col("visits") > 0)
    )


def _feature_vector() -> Column:
    count_cols = (
        "idle_days",
        "tenure_days",
        "visits",
        "visits_last_year",
        "visits_last_period",
    )
    idle_ratio = col("idle_days") / col("tenure_days")
    return array_to_vector(
        array(*map(log1p, count_cols), sqrt("idle_days"), idle_ratio)
    )


def customer_lapse_risk(
    facts: DataFrame,
    days: int = 90,
    backtest: bool = True,
    training_periods: int | None = None,
) -> DataFrame:
    """Predict each customer's ``risk`` of making no purchase for ``days``, by logistic regression.

    A backtest holds out the last ``days`` of the facts, trains only on earlier periods, and adds
    the observed ``lapsed`` label. Otherwise the prediction is for the period after the latest fact.
    Training uses all earlier periods, or only the latest ``training_periods`` if set.
    """
    start = get_holdout_start(facts, "transaction_datetime", days if backtest else 0)
    examples = materialize(
        _build_examples(facts, start, days, training_periods), "lapse-examples"
    )
    examples = examples.withColumns(
        {"features": _feature_vector(), "label": col("lapsed").cast("int")}
    )
    training_df = examples.filter(col("period") > 0)
    current_df = examples.filter(col("period") == 0)

    num_examples, num_lapsed = training_df.agg(count("*"), count_if("lapsed")).first()
    if 0 < num_lapsed < num_examples:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training_df)
        scored_df = model.transform(current_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # With fewer than two classes in the training data, fall back to a smoothed base rate.
        scored_df = current_df.withColumn(
            "risk", lit((num_lapsed + 1) / (num_examples + 2))
        )
    label_cols = ["lapsed"] if backtest else []
    return scored_df.select("customer_id", "idle_days", *label_cols, "risk")
