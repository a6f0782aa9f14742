"""CLI argument definitions and helpers that build option objects from parsed arguments."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql.functions import expr

from starmart.functions.dates import DAY_FIRST_FORMATS, MONTH_FIRST_FORMATS
from starmart.functions.money import DiscountUnit
from starmart.operators.rules import Rule
from starmart.plans.customer_load import CustomerOptions
from starmart.plans.promotion import PromotionOptions
from starmart.plans.refresh import RefreshOptions
from starmart.plans.sales_load import SalesOptions
from starmart.queries.catalog import named_queries
from starmart.reports.dashboard import Filters
from starmart.sources.database import Database
from starmart.sources.facts import LOOKUP_COLUMNS
from starmart.sources.metastore import CATALOG_NAMES
from starmart.streaming.alerts import HighValueAlerts, OrphanSalesTracker
from starmart.streaming.loads import CustomerUpsert, SalesIngest, SalesUpsert
from starmart.streaming.totals import IncrementalRevenue, QualityCounters

STREAM_JOBS = {
    job.name: job
    for job in (
        SalesIngest,
        SalesUpsert,
        CustomerUpsert,
        IncrementalRevenue,
        QualityCounters,
        HighValueAlerts,
        OrphanSalesTracker,
    )
}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _validate_query_name(text: str) -> str:
    if text not in named_queries():
        raise ArgumentTypeError(f"there is no query {text!r}; see the command 'list'")
    return text


KEY_VALUE_ARG = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_RULE_ARG = {**KEY_VALUE_ARG, "metavar": "MESSAGE=CONDITION"}

# Every job accepts all of these and ignores any it doesn't need, so jobs can share one options file.
JOB_OPTIONS = {
    "--day-first": {
        "action": "store_true",
        "help": "read the sale date 03-05-2023 as 3 May",
    },
    "--repair-quantities": {"action": "store_true", "help": "flip negative quantities"},
    "--stamp-arrival": {
        "action": "store_true",
        "help": "date raw sales by file, not by run",
    },
    "--sales-rule": {
        **_RULE_ARG,
        "help": "also reject the cleaned sales that meet the SQL condition",
    },
    "--trim": {"action": "store_true", "help": "trim customer fields at intake"},
    "--byte-order-mark": {
        "action": "store_true",
        "help": "let customer files start with one",
    },
    "--intake-rule": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "metavar": ("COLUMN", "MESSAGE", "CONDITION"),
        "help": "also reject the customer records that meet it, with the message in a new column",
    },
    "--customer-rule": {
        **_RULE_ARG,
        "help": "also quarantine the raw customers that meet it",
    },
    "--discount-unit": {
        "choices": list(map(str, DiscountUnit)),
        "default": DiscountUnit.FRACTION,
    },
    "--fail-on-violation": {
        "action": "store_true",
        "help": "promote no sale if any is unfit",
    },
    "--changed-only": {
        "action": "store_true",
        "help": "skip the rows that have not changed",
    },
}
FILTER_OPTIONS = {
    "--regions": {"nargs": "+", "help": "show only the sales made there"},
    "--product-ids": {"nargs": "+", "help": "show only the sales of these products"},
    "--product-names": {
        "nargs": "+",
        "help": "show only the sales of products so named",
    },
    "--categories": {"nargs": "+", "help": "show only the sales in these categories"},
    "--first-day": {"type": date.fromisoformat, "help": "show no earlier sales"},
    "--last-day": {"type": date.fromisoformat, "help": "show no later sales"},
}
FEED_OPTIONS = {
    "--sales": {"required": True, "help": "landing folder of the sales feed"},
    "--customers": {"required": True, "help": "landing folder of the customer feed"},
}
DATABASE_OPTIONS = {
    "--url": {
        "required": True,
        "help": "JDBC address of a database that all executors can reach",
    },
    "--database-table": {"required": True, "help": "the table in that database"},
    "--jdbc-option": {
        **KEY_VALUE_ARG,
        "help": "such as the user; keep a password in an @FILE",
    },
}
EXPANSION_OPTIONS = {
    "--in-regions": {
        "nargs": "+",
        "required": True,
        "help": "where the added sales take place",
    },
    "--year": {
        "type": int,
        "required": True,
        "help": "when the added sales take place",
    },
    "--rows": {
        "type": int,
        "help": "how many sales to add; default: as many as there are",
    },
    "--seed": {"type": int, "default": 0, "help": "the same seed gives the same sales"},
}
STREAMING_OPTIONS = {
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', instead of once"
    },
    "--batch-bytes": {
        "type": int,
        "help": "most bytes of files per batch; default: 256 MB a core",
    },
    "--state-partitions": {
        "type": int,
        "help": "fixed at the first start; default: one per core",
    },
}
ARGUMENTS = {
    "column": {"choices": LOOKUP_COLUMNS},
    "id": {"help": "the customer or product id, exactly"},
    "name": {
        "type": _validate_query_name,
        "help": "a query that the command 'list' shows",
    },
    "statement": {"help": "Spark SQL, in which every table has its name"},
    "job": {"choices": STREAM_JOBS},
    "raw_table": {"choices": ["sales_raw", "customers_raw"]},
    "table": {"choices": CATALOG_NAMES},
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--snapshot": {
        "required": True,
        "help": "a folder of <table>.parquet, or a warehouse",
    },
    "--to": {"required": True, "help": "folder to write in"},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--run-time": {
        "type": _parse_utc_timestamp,
        "help": "ISO time for the audit columns; default: now, in UTC",
    },
    "--mended": {
        "help": "a corrected copy of reject files, instead of the standard repair"
    },
    "--fields": {
        "action": "store_true",
        "help": "list the fields and JSON types in use instead",
    },
    "--register": {
        "action": "store_true",
        "help": "also enter the tables in the metastore",
    },
    **JOB_OPTIONS,
    **FILTER_OPTIONS,
    **FEED_OPTIONS,
    **DATABASE_OPTIONS,
    **EXPANSION_OPTIONS,
    **STREAMING_OPTIONS,
}


def _build_rules(conditions: Sequence[tuple[str, str]]) -> list[Rule]:
    return [Rule(message, expr(condition)) for message, condition in conditions]


def options(args: Namespace) -> RefreshOptions:
    date_formats = DAY_FIRST_FORMATS if args.day_first else MONTH_FIRST_FORMATS
    unit = DiscountUnit(args.discount_unit)
    customer_options = CustomerOptions(
        args.trim,
        _build_rules(args.customer_rule),
        args.changed_only,
        {column: _build_rules([rule])[0] for column, *rule in args.intake_rule},
        args.byte_order_mark,
    )
    return RefreshOptions(
        SalesOptions(
            date_formats,
            args.repair_quantities,
            _build_rules(args.sales_rule),
            args.stamp_arrival,
        ),
        customer_options,
        PromotionOptions(unit, args.fail_on_violation, args.changed_only),
    )


def filters(args: Namespace) -> Filters:
    return Filters(
        **{field.name: getattr(args, field.name) for field in fields(Filters)}
    )


def build_database(args: Namespace) -> Database:
    return Database(args.url, dict(args.jdbc_option))
