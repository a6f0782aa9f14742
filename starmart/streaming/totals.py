"""Running totals over the stream of raw sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from starmart import schemas
from starmart.functions.dates import to_day, month_label, month_start
from starmart.functions.money import DiscountUnit, sum_amounts, total_value
from starmart.layers import sales
from starmart.layers.gold import fact_constraints
from starmart.operators.joins import prefilter_for_join
from starmart.operators.rules import Rule, violates_any_rule, check_constraints
from starmart.operators.stacking import union_with_label
from starmart.plans.refresh import DEFAULT_OPTIONS, RefreshOptions
from starmart.sources.tables import BatchTable, Table
from starmart.sources.warehouse import Warehouse
from starmart.streaming.inputs import StreamInputs
from starmart.streaming.job import StreamJob
from starmart.streaming.loads import (
    LIVE_SALES_SCHEMA,
    VERSION_ORDER,
    newest_sales,
    to_sale_versions,
)

COUNTERS_SCHEMA = schemas.columns(
    load_day=schemas.DATE, outcome=schemas.TEXT, row_count=schemas.COUNT
)
REVENUE_SCHEMA = schemas.columns(
    sales_month=schemas.TEXT,
    region=schemas.TEXT,
    transactions=schemas.COUNT,
    total_sales=schemas.TOTAL,
)


class QualityCounters(StreamJob):
    """Counts rows by load day and outcome (the violated rule, or ``Valid``). Only the counts are kept in state."""

    name = "quality_counters"
    output_mode = "complete"

    def __init__(self, warehouse: Warehouse, options: RefreshOptions = DEFAULT_OPTIONS):
        super().__init__(warehouse, options)
        self.counters = Table(self.folder / "counters", COUNTERS_SCHEMA)

    def state_settings(self) -> dict[str, str]:
        # Partial aggregation means only a few counts per day are shuffled.
        return {"spark.sql.shuffle.partitions": str(self.state_partitions or 4)}

    def open(self, inputs: StreamInputs) -> DataFrame:
        cleaned_df = sales.clean_sales(self.options.sales.repaired(inputs.sales_raw()))
        rules = sales.sales_rules(self.options.sales.extra_rules)
        outcome_rules = [*rules, Rule("Valid", ~violates_any_rule(rules))]
        load_day = to_day("insert_date").alias("load_day")
        return (
            check_constraints(cleaned_df, outcome_rules, load_day)
            .groupBy("load_day", col("rule").alias("outcome"))
            .agg(count("*").alias("row_count"))
        )

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.counters.write(batch_df)

    def result(self) -> DataFrame:
        return self.counters.read()


def _compute_revenue_deltas(
    existing_df: DataFrame, incoming_df: DataFrame, discount_unit: DiscountUnit
) -> DataFrame:
    """Return signed deltas that retract each sale's previous contribution and add that of its latest version."""
    contribution = when(
        ~violates_any_rule(fact_constraints(discount_unit)),
        struct(
            month_start("date").alias("month"),
            "region",
            total_value(discount_unit).alias("value"),
        ),
    )
    version = struct(*VERSION_ORDER, contribution.alias("counted")).alias("version")
    versions_df = union_with_label(
        "side", {"before": existing_df, "arrived": incoming_df}
    )
    old_contribution = F.max(when(col("side") == "before", col("version")))["counted"]
    new_contribution = F.max("version")["counted"]
    return (
        versions_df.select("transaction_id", "side", version)
        .groupBy("transaction_id")
        .agg(
            create_map(lit(-1), old_contribution, lit(1), new_contribution).alias(
                "by_sign"
            )
        )
        .select(explode("by_sign").alias("sign", "counted"))
        .filter(isnotnull("counted"))
        .select(
            month_label("counted.month").alias("sales_month"),
            "counted.region",
            col("sign").alias("transactions"),
            (col("counted.value") * col("sign")).alias("total_sales"),
        )
    )


class IncrementalRevenue(StreamJob):
    """Incrementally maintains revenue by month and region, using only the latest version of each sale.

    Each micro-batch retracts the previous contributions of its sales and adds the new ones, so the
    totals never need a full recompute. Superseded versions are compacted away whenever the versions
    table exceeds ``max_batches`` batches.
    """

    name = "corrected_revenue"

    def __init__(
        self,
        warehouse: Warehouse,
        options: RefreshOptions = DEFAULT_OPTIONS,
        max_batches: int = 100,
    ):
        super().__init__(warehouse, options)
        self.max_batches = max_batches
        self.versions = BatchTable(self.folder / "sales", LIVE_SALES_SCHEMA)
        self.totals_after = BatchTable(self.folder / "totals", REVENUE_SCHEMA)

    def open(self, inputs: StreamInputs) -> DataFrame:
        return inputs.sales_raw()

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        if batch_name not in self.totals_after.batches():
            incoming_df = to_sale_versions(self._split_sales(batch_df).passed)
            self.versions.write_batch(batch_name, newest_sales(incoming_df))
            self.totals_after.write_batch(
                batch_name, self._totals_with(self.versions.read_batch(batch_name))
            )
        if len(self.versions.batches()) > self.max_batches:
            self.versions.write(newest_sales(self._counted_versions()))

    def _counted_versions(self) -> DataFrame:
        """Return the versions already applied to the totals, excluding any left by an interrupted batch."""
        uncommitted_batches = set(self.versions.batches()).difference(
            self.totals_after.batches()
        )
        return self.versions.read_without(uncommitted_batches)

    def _totals_with(self, incoming_df: DataFrame) -> DataFrame:
        candidates_df = prefilter_for_join(
            self._counted_versions(), incoming_df, "transaction_id"
        )
        existing_df = candidates_df.join(incoming_df, "transaction_id", "left_semi")
        return (
            self.result()
            .unionByName(
                _compute_revenue_deltas(
                    existing_df, incoming_df, self.options.promotion.discount_unit
                )
            )
            .groupBy("sales_month", "region")
            .agg(
                F.sum("transactions").alias("transactions"),
                sum_amounts("total_sales").alias("total_sales"),
            )
            .filter(col("transactions") > 0)
        )

    def result(self) -> DataFrame:
        return self.totals_after.read_without(self.totals_after.batches()[:-1])
