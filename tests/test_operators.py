"""Tests comparing the generic operators with brute-force results on skewed data with a hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    length,
    lit,
    pmod,
    repeat,
    sha1,
    spark_partition_id,
)

from starmart import schemas
from starmart.operators.components import connected_components
from starmart.operators.history import version_history
from starmart.operators.joins import (
    join_dimension,
    prefilter_for_join,
    with_group_aggregate,
)
from starmart.operators.merge import latest_per_key, merge
from starmart.operators.ordering import as_of_join, number_rows, running_totals
from starmart.operators.quantiles import exact_percentiles
from starmart.operators.rules import Rule, split_by_rules
from starmart.reports.baskets import product_pairs
from starmart.runtime import literal_table
from tests.support import counting_rows, day, fact, get_physical_plan, rows, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def draw():
    return random.Random(7)


def make_numeric_df(spark, column_names: str, data):
    schema = schemas.columns(**dict.fromkeys(column_names.split(), schemas.COUNT))
    return literal_table(spark, [dict(zip(schema.names, row)) for row in data], schema)


def get_largest_partition_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_split_by_rules_treats_null_condition_as_valid_and_preserves_all_rows(spark):
    rules = [Rule("negative", col("n") < 0), Rule("odd", col("n") % 2 != 0)]
    valid_df, invalid_df = split_by_rules(
        make_numeric_df(spark, "n", [(None,), (-1,), (1,), (2,)]), rules
    )
    assert rows(valid_df) == [(None,), (2,)]
    assert rows(invalid_df) == [(-1, "negative; odd"), (1, "odd")]


def test_latest_per_key_breaks_ties_by_value_with_nulls_lowest(spark):
    versions_df = make_numeric_df(
        spark, "key value time", [(1, 9, 1), (1, None, 2), (1, 3, 2), (2, None, 1)]
    )
    latest_df = latest_per_key(versions_df, ["key"], ["time"], first=F.min("time"))
    assert rows(latest_df) == [(1, 3, 2, 1), (2, None, 1, 1)]


def test_merge_overwrites_with_nulls_and_preserves_insert_only_columns(spark):
    target_df = make_numeric_df(spark, "key value born", [(1, 10, 1), (2, 20, None)])
    source_df = make_numeric_df(spark, "key value born", [(2, None, 5), (3, 30, 5)])
    assert rows(merge(target_df, source_df, "key", ["born"])) == [
        (1, 10, 1),
        (2, None, None),
        (3, 30, 5),
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_dimension_avoids_skew_from_hot_and_null_keys(spark, draw, how):
    events_df = make_numeric_df(
        spark, "key id", [(draw.choice([1, None, n]), n) for n in range(6000)]
    )
    dim_df = make_numeric_df(spark, "key name", [(n, -n) for n in range(5000)])
    joined_df = join_dimension(events_df, dim_df, "key", spread_by="id", how=how)
    assert rows(joined_df) == rows(events_df.join(dim_df, "key", how))
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        get_largest_partition_share(joined_df)
        < 0.3
        < get_largest_partition_share(events_df.join(dim_df, "key", how))
    )


def test_join_dimension_avoids_skew_from_duplicate_rows(spark):
    duplicates_df = spark.range(0, 6400, 1, 64).select(pmod("id", lit(1)).alias("key"))
    dim_df = make_numeric_df(spark, "key name", [(0, 7)])
    joined_df = join_dimension(
        duplicates_df, dim_df, "key", spread_by=spark_partition_id()
    )
    assert rows(joined_df.groupBy("name").count()) == [(7, 6400)]
    assert get_largest_partition_share(joined_df) < 0.35


def test_join_dimension_broadcasts_only_within_threshold(spark):
    dim_df = make_numeric_df(spark, "key name", [(n, n) for n in range(100)])
    events_df = spark.range(10**6).withColumn("key", col("id"))
    for threshold, expect_broadcast in (("1mb", True), ("100b", False)):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert (
            "Broadcast"
            in get_physical_plan(
                join_dimension(events_df, dim_df, "key", spread_by="id")
            )
        ) is expect_broadcast


def test_join_dimension_prefilters_dimension_for_small_input(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    dim_df = spark.range(1000).selectExpr("id AS key", "-id AS name")
    events_df = make_numeric_df(spark, "key id", [(5, 1), (5, 2), (None, 3), (-1, 4)])
    joined_df = join_dimension(events_df, dim_df, "key", spread_by="id")
    assert "LeftSemi" in get_physical_plan(joined_df)
    assert rows(joined_df, "id", "name") == [(1, -5), (2, -5), (3, None), (4, None)]


def test_prefilter_uses_bounded_bloom_filter_above_broadcast_threshold(spark):
    keys_df = make_numeric_df(spark, "id", [(1,), (1,), (None,), (-1,)])
    for threshold, expect_bloom_filter in (("1kb", False), ("10b", True)):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        filtered_df = prefilter_for_join(spark.range(1000), keys_df, "id")
        assert (
            rows(filtered_df) == [(1,)]
            and ("bit_or" in get_physical_plan(filtered_df)) == expect_bloom_filter
        )
    assert (
        prefilter_for_join(spark.range(1000), spark.range(500, 1500), "id").count()
        == 1000
    )

    filtered_df = prefilter_for_join(spark.range(2_000_000), spark.range(500_000), "id")
    assert (
        filtered_df.filter("id < 500000").count() == 500_000
        and filtered_df.count() < 505_000
    )


def test_group_aggregate_matches_window_semantics_without_skew(spark, draw):
    records = [(draw.choice([0, n // 3]), n) for n in range(3000)]
    group_sizes = Counter(key for key, _ in records)
    df = make_numeric_df(spark, "key id", records)
    result_df = with_group_aggregate(df, "key", "size", F.sum, lit(1), spread_by="id")
    assert rows(result_df) == sorted((key, n, group_sizes[key]) for key, n in records)
    assert get_largest_partition_share(result_df) < 0.3


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, draw):
    df = make_numeric_df(
        spark, "value", [(draw.choice([7, None, n]),) for n in range(900)]
    )
    numbered_rows = rows(number_rows(df.repartition(7), "no"), "no", "value")
    assert [row_number for row_number, _ in numbered_rows] == list(range(1, 901))
    assert numbered_rows == rows(number_rows(df.coalesce(1), "no"), "no", "value")


def test_running_totals_accumulate_across_range_partitions(spark, draw):
    amounts = [(n, draw.choice([5, draw.randint(-50, 50)])) for n in range(800)]
    expected, running_sum = [], 0
    for row_id, amount in sorted(amounts, key=lambda row: (-row[1], row[0])):
        running_sum += amount
        expected.append((row_id, running_sum))
    df = make_numeric_df(spark, "id amount", amounts)
    totals_df = running_totals(df, [desc("amount"), "id"], {"sum": col("amount")})
    assert rows(totals_df, "id", "sum", "sum_total") == sorted(
        (*row, running_sum) for row in expected
    )
    assert get_largest_partition_share(totals_df) < 0.3


def test_as_of_join_forward_fills_across_partitions_but_not_keys(spark, draw):
    events = [
        (draw.choice([5, draw.randrange(12)]), draw.randrange(40), n)
        for n in range(800)
    ]
    states = {
        (draw.randrange(10), draw.randrange(40)): draw.choice([None, n])
        for n in range(30)
    }

    def get_state_as_of(key, time):
        candidates = [
            key_time
            for key_time in states
            if key_time[0] == key and key_time[1] <= time
        ]
        return states[max(candidates)] if candidates else None

    states_df = make_numeric_df(
        spark,
        "key time state",
        [(*key_time, state) for key_time, state in states.items()],
    )
    joined_df = as_of_join(
        make_numeric_df(spark, "key time id", events),
        states_df,
        "key",
        "time",
        spread_by="id",
    )
    assert rows(joined_df, "id", "state") == [
        (n, get_state_as_of(key, time)) for key, time, n in events
    ]
    assert get_largest_partition_share(joined_df) < 0.3


def test_exact_percentiles(spark, draw):
    def generate_value() -> int:
        return draw.choice(
            [3, draw.randint(-9000, 9000), draw.randint(-(10**12), 10**12)]
        )

    groups = {size: [generate_value() for _ in range(size)] for size in (1, 2, 20, 999)}
    records = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = make_numeric_df(spark, "group value", records)
    percentiles_df = exact_percentiles(
        df, "group", "value", low=1, mid=50, high=95, top=100
    )
    assert rows(percentiles_df) == [
        (
            group,
            *[
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in (1, 50, 95, 100)
            ],
        )
        for group, values in groups.items()
    ]


@pytest.mark.parametrize("step", [timedelta(days=1), timedelta(microseconds=1)])
def test_version_history_is_continuous_across_time_buckets(spark, draw, step):
    observations = {
        (draw.choice([0, draw.randrange(9)]), draw.randrange(400)) for _ in range(300)
    }
    records = [
        {
            "key": key,
            "time": day(1) + offset * step,
            "value": draw.choice([1, 1, 1, 2, None]),
        }
        for key, offset in sorted(observations)
    ]
    expected = []
    for key, series in groupby(records, lambda row: row["key"]):
        version_starts = [
            next(run) for _, run in groupby(series, lambda row: row["value"])
        ]
        for version, (start, end) in enumerate(
            pairwise([*version_starts, {"time": None}]), start=1
        ):
            expected.append((key, version, start["value"], start["time"], end["time"]))
    schema = schemas.columns(key=schemas.INT, time=schemas.TIME, value=schemas.INT)
    history_df = version_history(literal_table(spark, records, schema), "key", "time")
    assert rows(history_df) == expected
    assert get_largest_partition_share(history_df) < 0.35


def test_connected_components_on_path_star_and_random_graphs(spark, draw):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(200, n) for n in range(100, 200)]
        + [(999, 999)]
    )
    edges += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    roots_df = connected_components(make_numeric_df(spark, "a b", edges), "a", "b")
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    assert rows(roots_df) == sorted(expected)


@pytest.mark.parametrize("narrow_basket", [1, 3, 100])
def test_product_pairs_are_independent_of_basket_size_threshold(
    spark, draw, narrow_basket
):
    sizes = [25, 12, 6, 4] + [2, 3] * 40
    baskets = [sorted(f"P{n}" for n in draw.sample(range(30), size)) for size in sizes]
    baskets.append(baskets[2])
    pair_counts = defaultdict(int)
    for basket in baskets:
        for pair in combinations(basket, 2):
            pair_counts[pair] += 1
    records = [
        fact(customer_id=f"C{n}", product_id=product_id)
        for n, basket in enumerate(baskets)
        for product_id in [*basket, basket[0]]
    ]
    pairs_df = product_pairs(
        literal_table(spark, records, schemas.GOLD_TRANSACTIONS), narrow_basket
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )
    assert rows(pairs_df, "product_a", "product_b", "baskets") == expected


def test_number_rows_does_not_collect_large_strings_to_driver(spark):
    body = repeat(sha1(col("id").cast("string")), 1000)
    files_df = spark.range(500).select(
        (col("id") % 400).alias("name"), body.alias("body")
    )
    with counting_rows(spark) as metrics:
        numbered_df = number_rows(files_df, "number", ["name"])
    assert metrics["collected_bytes"] < 500 * 40_000 / 10
    names = sorted(number % 400 for number in range(500))
    expected = [(number, name, 40_000) for number, name in enumerate(names, 1)]
    assert rows(numbered_df.select("number", "name", length("body"))) == expected
