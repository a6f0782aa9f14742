"""Tests for the ML models: holdout accuracy, data leakage and degenerate inputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string, lit, pmod, when, xxhash64

from starmart import schemas
from starmart.models.forecast import revenue_forecast
from starmart.models.holdout import get_holdout_start
from starmart.models.lapse import customer_lapse_risk
from starmart.models.recommendations import product_recommendations
from starmart.models.segments import FEATURE_COLUMNS, customer_segments
from starmart.runtime import literal_table
from starmart.sources.snapshot import read_table, read_tables
from tests.support import counting_rows, day, fact, product, rows, settings, values

SCALE_FACTORS = ["sf0.01", "sf0.1"]


def read_sample_facts(spark, sample_dir):
    return read_table(spark, str(sample_dir), "gold_transactions")


def make_facts_df(spark, records: list[dict]):
    return literal_table(spark, records, schemas.GOLD_TRANSACTIONS)


def in_last_days(facts_df, days: int):
    holdout_start = get_holdout_start(facts_df, "transaction_datetime", days)
    return col("transaction_datetime").cast("date") >= lit(holdout_start)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_segments_are_compact_and_converged(spark, data_dir, size):
    customers_pdf = customer_segments(
        read_sample_facts(spark, data_dir / size)
    ).toPandas()
    log_features = np.log1p(
        customers_pdf[list(FEATURE_COLUMNS)].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.total_sales.is_monotonic_decreasing

    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[
        np.arange(len(scaled_features)), customers_pdf.segment - 1
    ]
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 0.4 * (scaled_features.to_numpy() ** 2).sum()


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    identical_purchases = [
        fact(customer_id=customer_id) for customer_id in ("C1", "C2", "C3")
    ]
    assert values(
        customer_segments(make_facts_df(spark, identical_purchases)), "segment"
    ) == [1, 1, 1]
    with_refund = [*identical_purchases, fact(customer_id="C4", total_value=-5)]
    assert values(customer_segments(make_facts_df(spark, with_refund)), "segment") == [
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_lapse_risk_beats_constant_and_recency_baselines(spark, data_dir, size):
    scored_pdf = customer_lapse_risk(
        read_sample_facts(spark, data_dir / size)
    ).toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    assert ((scored_pdf.risk - scored_pdf.lapsed) ** 2).mean() < scored_pdf.lapsed.var(
        ddof=0
    )
    recency_auc = compute_roc_auc(scored_pdf.idle_days, scored_pdf.lapsed)
    assert compute_roc_auc(scored_pdf.risk, scored_pdf.lapsed) > recency_auc


def test_lapse_risk_has_no_holdout_leakage(spark, data_dir):
    facts_df = read_sample_facts(spark, data_dir / "sf0.001")
    masked_customer_id = when(in_last_days(facts_df, 90), "C0").otherwise(
        col("customer_id")
    )
    perturbed_df = customer_lapse_risk(
        facts_df.withColumn("customer_id", masked_customer_id)
    )
    assert set(values(perturbed_df, "lapsed")) == {True}
    original_risks = dict(rows(customer_lapse_risk(facts_df), "customer_id", "risk"))
    assert dict(rows(perturbed_df, "customer_id", "risk")) == pytest.approx(
        original_risks
    )


def test_lapse_period_boundaries_with_insufficient_training_data(spark):
    last_date = day(1, 6)
    purchases = [("C1", 90), ("C2", 95), ("C2", 89), ("C3", 0)]
    records = [
        fact(customer_id=c, transaction_datetime=last_date - timedelta(days_ago))
        for c, days_ago in purchases
    ]
    facts_df = make_facts_df(spark, records)
    assert rows(customer_lapse_risk(facts_df)) == [
        ("C1", 1, True, 0.5),
        ("C2", 6, False, 0.5),
    ]
    predictions_df = customer_lapse_risk(facts_df, backtest=False)
    assert rows(predictions_df.drop("risk")) == [("C1", 91), ("C2", 90), ("C3", 1)]


@pytest.mark.parametrize("size", SCALE_FACTORS)
def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, data_dir, size):
    facts_df, products_df = read_tables(
        spark, str(data_dir / size), "gold_transactions", "gold_products"
    )
    forecast_df = revenue_forecast(facts_df, products_df)
    daily_pdf = forecast_df.drop("category", "calendar_date").toPandas().astype(float)
    errors = daily_pdf.sub(daily_pdf.actual_sales, axis=0).abs().sum()
    assert (
        daily_pdf.forecast_sales >= 0
    ).all() and errors.forecast_sales < errors.naive_sales

    inflated_value = col("total_value") * when(
        in_last_days(facts_df, 28), 50
    ).otherwise(1)
    perturbed_df = revenue_forecast(
        facts_df.withColumn("total_value", inflated_value), products_df
    )
    assert values(perturbed_df, "forecast_sales") == pytest.approx(
        values(forecast_df, "forecast_sales")
    )


def test_forecast_aligns_actual_and_naive_sales_by_date(spark):
    start = day(1, 3)
    sales_by_offset = {-8: 1, -7: 2, -1: 3, 0: 4, 27: 5}
    records = [
        fact(transaction_datetime=start + timedelta(n), total_value=v)
        for n, v in sales_by_offset.items()
    ]
    records.append(fact(product_id="P2", transaction_datetime=start))
    records.append(fact(product_id="unknown", transaction_datetime=day(1, 12)))
    product_records = [product("P1", category=None), product("P2", category="Too new")]
    products_df = literal_table(spark, product_records, schemas.GOLD_PRODUCTS)

    forecast_df = revenue_forecast(make_facts_df(spark, records), products_df)
    assert rows(forecast_df.drop("forecast_sales")) == [
        (
            None,
            (start + timedelta(n)).date(),
            sales_by_offset.get(n, 0),
            sales_by_offset.get(n % 7 - 7, 0),
        )
        for n in range(28)
    ]
    future_df = revenue_forecast(
        make_facts_df(spark, records), products_df, days=1, backtest=False
    )
    assert values(future_df, "calendar_date") == [day(29, 3).date()] * 2


def test_constant_sales_produce_constant_forecast(spark):
    records = [
        fact(transaction_datetime=day(1) + timedelta(n)) for n in [*range(60), -20_000]
    ]
    products_df = literal_table(spark, [product()], schemas.GOLD_PRODUCTS)
    forecast_df = revenue_forecast(make_facts_df(spark, records), products_df)
    assert values(forecast_df, "forecast_sales") == pytest.approx([10] * 28)


def get_products_by_customer(df) -> dict[str, set[str]]:
    products_by_customer = defaultdict(set)
    for customer_id, product_id in df.select("customer_id", "product_id").collect():
        products_by_customer[customer_id].add(product_id)
    return products_by_customer


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    facts_df = read_sample_facts(spark, data_dir / "sf0.1")
    is_holdout = in_last_days(facts_df, 90)
    train = get_products_by_customer(facts_df.where(~is_holdout))
    holdout = get_products_by_customer(facts_df.where(is_holdout))
    recommended = get_products_by_customer(product_recommendations(facts_df))
    assert recommended.keys() == train.keys()
    assert all(
        len(recommended[customer_id] - purchased) == 5
        for customer_id, purchased in train.items()
    )

    buyer_counts = Counter(item for purchased in train.values() for item in purchased)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    hits = baseline_hits = 0
    for customer_id, purchased in train.items():
        hits += len(holdout[customer_id] & recommended[customer_id])
        baseline_hits += len(
            holdout[customer_id]
            & set(islice((p for p in best_sellers if p not in purchased), 5))
        )
    assert hits > 1.5 * baseline_hits


def test_recommends_all_unpurchased_products_in_small_catalog(spark):
    histories = {"all": "ABCDEFG", "most": "ABCDE", "two": "AB", "rare": "FG"}
    records = [
        fact(customer_id=customer_id, product_id=p)
        for customer_id, items in histories.items()
        for p in items
    ]
    records.append(
        fact(customer_id="new", product_id="Z", transaction_datetime=day(1, 12))
    )
    recommendations_df = product_recommendations(make_facts_df(spark, records))
    assert get_products_by_customer(recommendations_df) == {
        "most": set("FG"),
        "two": set("CDEFG"),
        "rare": set("ABCDE"),
    }
    assert values(recommendations_df, "row_no") == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]


def test_recommends_long_tail_product_bought_by_similar_customers(spark):
    background_df = spark.range(75_000).select(
        format_string("C%d", col("id") % 7001).alias("customer_id"),
        format_string("P%d", col("id") % 25_000).alias("product_id"),
        lit("2025-01-01").cast("timestamp_ntz").alias("transaction_datetime"),
    )
    niche_purchases = [("peer", "reed"), ("peer", "oboe"), ("player", "oboe")]
    records = [
        fact(customer_id=customer_id, product_id=item)
        for customer_id, item in niche_purchases
    ]
    records.append(fact(transaction_datetime=day(1, 12)))
    recommendations_df = product_recommendations(
        make_facts_df(spark, records)
        .select(*background_df.columns)
        .union(background_df)
    )
    assert ("player", 1, "reed") in rows(
        recommendations_df.where("customer_id = 'player'")
    )


def get_recommendations(spark, histories: dict[str, list[str]]):
    """Return recommendations for the given purchase histories, spacing purchases an hour apart."""
    records = [
        fact(
            customer_id=customer_id,
            product_id=item,
            transaction_datetime=day(1) + timedelta(hours=hour),
        )
        for customer_id, items in histories.items()
        for hour, item in enumerate(items)
    ]
    records.append(fact(transaction_datetime=day(1, 12)))
    return product_recommendations(make_facts_df(spark, records))


def brute_force_recommendations(histories: dict[str, list[str]]) -> list[tuple]:
    buyer_counts = Counter(item for items in histories.values() for item in items)
    pair_counts = Counter(
        pair for items in histories.values() for pair in permutations(items, 2)
    )
    item_totals = Counter(item for item, _ in pair_counts.elements())
    total_pairs = pair_counts.total()

    def compute_affinity(item: str, candidate: str) -> int:
        share = pair_counts[item, candidate] / max(item_totals[item], 1)
        return max(int((share - 0.8 * item_totals[candidate] / total_pairs) * 10**9), 0)

    expected = []
    for customer_id, purchased in histories.items():
        scores = {
            p: sum(compute_affinity(item, p) for item in purchased)
            for p in buyer_counts.keys() - purchased
        }
        top_items = sorted(scores, key=lambda p: (-scores[p], -buyer_counts[p], p))[:5]
        expected += [
            (customer_id, rank, item) for rank, item in enumerate(top_items, 1)
        ]
    return sorted(expected)


def test_summed_weak_affinities_outrank_single_strong_affinity(spark):
    histories = {"owner": list("ABC"), "stranger": [f"other{n}" for n in range(100)]}
    for item in "ABC":
        histories |= {f"{item}-strong{n}": [item, f"{item}{n % 25}"] for n in range(75)}
        histories |= {f"{item}-weak{n}": [item, "shared"] for n in range(2)}
    assert ("owner", 1, "shared") in rows(get_recommendations(spark, histories))


def test_first_and_last_products_of_long_history_are_paired(spark):
    filler_items = [f"P{n}" for n in range(40)]
    histories = {
        "peer": ["oboe", *filler_items, "reed"],
        "player": ["oboe"],
        "mender": ["reed"],
    }
    histories |= {
        customer_id: [f"other{n}" for n in range(20)] for customer_id in "XYZ"
    }
    assert ("player", 1, "reed") in rows(get_recommendations(spark, histories))


@pytest.mark.parametrize("broadcast", ["10mb", "-1"])
def test_recommendations_match_brute_force(spark, broadcast):
    rng = random.Random(0)
    items = [f"P{n}" for n in range(300)]
    sizes = [298, 129, 128, 65, 64, 1, *rng.choices(range(2, 40), k=60)]
    histories = {
        f"C{number}": rng.sample(items, size) for number, size in enumerate(sizes)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        assert rows(
            get_recommendations(spark, histories)
        ) == brute_force_recommendations(histories)


def test_recommendations_are_independent_of_tile_size(spark, monkeypatch):
    monkeypatch.setattr("starmart.models.recommendations.TILE_LINKS", 400)
    rng = random.Random(1)
    items = [f"P{n}" for n in range(50)]
    histories = {f"C{n}": rng.sample(items, rng.randint(1, 12)) for n in range(30)}
    histories["loner"] = ["unpaired"]
    assert rows(get_recommendations(spark, histories)) == brute_force_recommendations(
        histories
    )


def test_recommendations_do_not_shuffle_product_neighbors_per_customer(spark):
    facts_df = spark.range(100_000).select(
        format_string("C%d", col("id") % 10_000).alias("customer_id"),
        format_string("P%d", pmod(xxhash64("id"), lit(200))).alias("product_id"),
        lit("2025-01-01").cast("timestamp_ntz").alias("transaction_datetime"),
    )
    with counting_rows(spark) as metrics:
        assert product_recommendations(facts_df, holdout_days=0).count() == 50_000
    assert metrics["shuffled_bytes"] < 150 * 100_000


def test_lapse_risk_trains_on_all_periods_by_default(spark):
    records = [
        fact(transaction_datetime=day(1, 6) - timedelta(days_ago))
        for days_ago in (0, 90 * 8)
    ]
    assert values(customer_lapse_risk(make_facts_df(spark, records)), "risk") == [8 / 9]
    recent_risk_df = customer_lapse_risk(
        make_facts_df(spark, records), training_periods=2
    )
    assert values(recent_risk_df, "risk") == [3 / 4]


def test_forecast_is_stable_with_one_extra_day_of_history(spark):
    products_df = literal_table(spark, [product()], schemas.GOLD_PRODUCTS)

    def run_forecast(history_days: int) -> list[float]:
        records = [
            fact(
                transaction_datetime=day(1) - timedelta(days_ago),
                total_value=1000 - 4 * days_ago,
            )
            for days_ago in range(history_days)
        ]
        future_df = revenue_forecast(
            make_facts_df(spark, records), products_df, backtest=False
        )
        return values(future_df, "forecast_sales")

    assert run_forecast(179) == pytest.approx(run_forecast(180), rel=0.01)
