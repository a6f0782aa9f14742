"""CLI subcommands. Docstrings are used as help text, and any returned DataFrame is displayed."""

from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.cli import arguments
from starmart.cli.arguments import (
    DATABASE_OPTIONS,
    EXPANSION_OPTIONS,
    FEED_OPTIONS,
    FILTER_OPTIONS,
    JOB_OPTIONS,
    STREAM_JOBS,
    STREAMING_OPTIONS,
)
from starmart.layers.customers import repair_new_customer_rejects
from starmart.layers.expansion import expand_sales
from starmart.layers.sales import repair_quantity
from starmart.monitoring.feeds import audit_feeds, schema_drift
from starmart.plans import promotion, publish, refresh, rejects
from starmart.plans.customer_load import run_customer_load
from starmart.plans.database_import import import_raw
from starmart.plans.feed_export import export_sales_feed
from starmart.plans.sales_load import run_sales_load
from starmart.queries.catalog import named_queries
from starmart.sources.facts import lookup_facts
from starmart.sources.landing import read_landing_folder
from starmart.sources.metastore import register_warehouse
from starmart.sources.warehouse import Warehouse
from starmart.streaming.inputs import LandingFolderInputs

Action = Callable[[SparkSession, Namespace], DataFrame | None]

COMMANDS: dict[str, tuple[Action, Sequence[str]]] = {}

_JOB_ARGS = ("--warehouse", "--run-time", *JOB_OPTIONS)


def _register_command(name: str, *arg_names: str) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        COMMANDS[name] = action, arg_names
        return action

    return register


@_register_command("init", "--warehouse")
def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the raw, silver, gold and watermark tables if they do not exist."""
    Warehouse(spark, args.warehouse).init_layers()


@_register_command("audit", *FEED_OPTIONS, "--fields", "--output")
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit each file in the landing folders, listing invalid files first."""
    feeds = [
        read_landing_folder(spark, folder) for folder in (args.sales, args.customers)
    ]
    return schema_drift(*feeds) if args.fields else audit_feeds(*feeds).sort("records")


@_register_command("load-sales", "--sales", *_JOB_ARGS)
def _load_sales(spark: SparkSession, args: Namespace) -> None:
    """Ingest new sales files and upsert their valid rows into silver."""
    warehouse = Warehouse(spark, args.warehouse)
    run_sales_load(warehouse, args.sales, args.run_time, arguments.options(args).sales)


@_register_command("load-customers", "--customers", *_JOB_ARGS)
def _load_customers(spark: SparkSession, args: Namespace) -> None:
    """Ingest new customer files and upsert each customer's latest record into silver."""
    warehouse = Warehouse(spark, args.warehouse)
    run_customer_load(
        warehouse, args.customers, args.run_time, arguments.options(args).customers
    )


@_register_command("promote", *_JOB_ARGS)
def _promote(spark: SparkSession, args: Namespace) -> None:
    """Merge silver into the gold dimensions and facts."""
    warehouse = Warehouse(spark, args.warehouse)
    promotion.run_gold_promotion(
        warehouse, args.run_time, arguments.options(args).promotion
    )


@_register_command("refresh", *FEED_OPTIONS, *_JOB_ARGS, "--output")
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load sales and customers, promote to gold, and report revenue by region and category."""
    warehouse = Warehouse(spark, args.warehouse)
    options = arguments.options(args)
    return refresh.run_refresh(
        warehouse, args.sales, args.customers, args.run_time, options
    )


@_register_command("retry", *_JOB_ARGS)
def _retry(spark: SparkSession, args: Namespace) -> None:
    """Promote late-arriving customers and retry their quarantined sales."""
    warehouse = Warehouse(spark, args.warehouse)
    promotion.retry_quarantined_sales(
        warehouse, args.run_time, arguments.options(args).promotion
    )


@_register_command("replay-sales", "--mended", *_JOB_ARGS)
def _replay_sales(spark: SparkSession, args: Namespace) -> None:
    """Replay repaired sales rejects. The default repair makes negative quantities positive."""
    warehouse = Warehouse(spark, args.warehouse)
    options = arguments.options(args)
    if args.mended:
        repaired = warehouse.sales_rejects.read_files(args.mended)
    else:
        repaired = repair_quantity(warehouse.sales_rejects.read())
    rejects.replay_sales_rejects(warehouse, repaired, args.run_time, options.sales)


@_register_command("replay-customers", "--mended", *_JOB_ARGS)
def _replay_customers(spark: SparkSession, args: Namespace) -> None:
    """Replay repaired customer rejects. The default repair clears new customers' overlong values."""
    warehouse = Warehouse(spark, args.warehouse)
    options = arguments.options(args)
    if args.mended:
        repaired = warehouse.customer_rejects.read_files(args.mended)
    else:
        existing_customers = warehouse.silver_customers.read()
        repaired = repair_new_customer_rejects(
            warehouse.customer_rejects.read(), existing_customers
        )
    rejects.replay_customer_rejects(
        warehouse, repaired, args.run_time, options.customers
    )


@_register_command("rebuild", *_JOB_ARGS)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold from the raw layer."""
    refresh.run_rebuild(
        Warehouse(spark, args.warehouse), args.run_time, arguments.options(args)
    )


@_register_command("backfill", *_JOB_ARGS, "--output")
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill from the raw layer one quarter at a time."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.run_backfill(warehouse, args.run_time, arguments.options(args))
    return warehouse.backfill_log.read().sort("quarter_start")


@_register_command("restate", "--warehouse", *JOB_OPTIONS, "--output")
def _restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the value of every fact row and list the rows that changed."""
    unit = arguments.options(args).promotion.discount_unit
    return promotion.restate_values(Warehouse(spark, args.warehouse), unit)


@_register_command(
    "stream", "job", "--warehouse", *FEED_OPTIONS, *JOB_OPTIONS, *STREAMING_OPTIONS
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the landing folders."""
    options = arguments.options(args)
    job = STREAM_JOBS[args.job](Warehouse(spark, args.warehouse), options)
    job.state_partitions = args.state_partitions
    stream = job.open(
        LandingFolderInputs(
            spark, args.sales, args.customers, options, args.batch_bytes
        )
    )
    if args.every:
        job.start(stream, processingTime=args.every).awaitTermination()
    else:
        job.drain(stream)


@_register_command("publish", "--warehouse", "--to", "--register", *FILTER_OPTIONS)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Write the calendar table and publish the standard reports and dashboard tables."""
    warehouse = Warehouse(spark, args.warehouse)
    reports_dir = f"{args.to}/reports"
    dashboard_dir = f"{args.to}/dashboard"
    publish.write_calendar(warehouse)
    reports = publish.publish_report_pack(warehouse, reports_dir)
    dashboard_tables = publish.publish_dashboard(
        warehouse, dashboard_dir, arguments.filters(args)
    )
    dashboard_tables |= publish.publish_drill_downs(
        warehouse, dashboard_dir, arguments.filters(args)
    )
    if args.register:
        register_warehouse(warehouse)
        publish.register_published(reports, reports_dir, "reports")
        publish.register_published(dashboard_tables, dashboard_dir, "dashboard")


@_register_command("lineage", "--warehouse", "--to", *JOB_OPTIONS)
def _lineage(spark: SparkSession, args: Namespace) -> None:
    """Publish the lineage of each ingested sales record: rejected, superseded, held or booked."""
    warehouse = Warehouse(spark, args.warehouse)
    publish.publish_sales_lineage(warehouse, args.to, arguments.options(args))


@_register_command("lookup", "column", "id", "--warehouse", "--output")
def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up the fact rows for one customer or product, skipping files with no matches."""
    return lookup_facts(
        Warehouse(spark, args.warehouse).gold_transactions, args.column, args.id
    )


@_register_command("import", "raw_table", "--warehouse", *DATABASE_OPTIONS)
def _import(spark: SparkSession, args: Namespace) -> None:
    """Append a database table's new rows to a raw table."""
    raw_table = Warehouse(spark, args.warehouse).tables()[args.raw_table]
    import_raw(raw_table, arguments.build_database(args), args.database_table)


@_register_command("export", "table", "--warehouse", *DATABASE_OPTIONS)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Append all rows of a warehouse table to a database table, creating it if needed."""
    df = Warehouse(spark, args.warehouse).tables()[args.table].read()
    arguments.build_database(args).append(df, args.database_table)


@_register_command("expand", "--warehouse", "--to", *EXPANSION_OPTIONS)
def _expand(spark: SparkSession, args: Namespace) -> None:
    """Write the raw sales plus synthetic variants to a new landing folder for volume tests."""
    warehouse = Warehouse(spark, args.warehouse)
    sales = warehouse.sales_raw.read()
    customers = warehouse.customers_raw.read()
    expanded = expand_sales(
        sales, customers, args.in_regions, args.year, args.rows, args.seed
    )
    export_sales_feed(expanded, args.to)


@_register_command("sql", "statement", "--warehouse", "--output")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement on the warehouse tables. Streaming results are exposed as live_<job>."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.register_views()
    # The in-memory catalog is session-scoped, so it is safe to register tables there automatically.
    # A shared metastore is only modified on request.
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        register_warehouse(warehouse)
    for name, job in STREAM_JOBS.items():
        job(warehouse).result().createOrReplaceTempView(f"live_{name}")
    return spark.sql(args.statement)


@_register_command("unused", "--warehouse")
def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List superseded warehouse folders for cleanup."""
    warehouse = Warehouse(spark, args.warehouse)
    for owner in (warehouse, *[job(warehouse) for job in STREAM_JOBS.values()]):
        for table in owner.tables().values():
            for folder in table.unused_folders():
                print(folder)


@_register_command("query", "name", "--snapshot", "--output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a read-only named query on a snapshot or a warehouse."""
    return named_queries()[args.name](spark, args.snapshot)
