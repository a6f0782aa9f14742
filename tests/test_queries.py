"""Compare named queries with independent reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.queries.catalog import named_queries
from tests.odd_snapshot import make_edge_case_tables, write_snapshot
from tests.support import assert_matches_sql, get_physical_plan, settings

QUERIES = named_queries()
# Queries that use approximations, ML models or random sampling are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_active_customers",
    "approx_frequent_keys",
    "approx_value_percentiles",
    "customer_lapse_risk",
    "customer_segments",
    "product_recommendations",
    "revenue_forecast",
}
# Results must not depend on these settings. Disabling auto-broadcast mimics joins at scale.
ADVERSE_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def check(spark, name: str, snapshot_dir: str) -> None:
    result = QUERIES[name](spark, snapshot_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    if name in QUERIES_WITHOUT_SQL:
        result.collect()
    else:
        assert_matches_sql(name, result, snapshot_dir)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def checks(request, spark, data_dir, tmp_path_factory):
    """Yield futures for the selected query checks, run concurrently as small jobs mostly wait."""
    if request.param == "sample":
        snapshot_dir = data_dir / "sf0.01"
    else:
        tables = make_edge_case_tables() if request.param == "odd" else {}
        snapshot_dir = write_snapshot(tmp_path_factory.mktemp(request.param), tables)
    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if "checks" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["checks"] == request.param]
    with settings(spark, ADVERSE_SPARK_CONF if request.param == "odd" else {}):
        pool = ThreadPoolExecutor(5)
        yield {
            name: pool.submit(check, spark, name, str(snapshot_dir))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


def test_sql_comparison_detects_mismatched_and_missing_rows(spark, data_dir):
    result = QUERIES["top_products"](spark, str(data_dir / "sf0.001"))
    with pytest.raises(AssertionError):
        assert_matches_sql("top_products", result, data_dir / "sf0.01")
    with pytest.raises(AssertionError):
        assert_matches_sql("top_products", result.limit(0), data_dir / "sf0.001")
