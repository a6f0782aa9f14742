"""Explicit schemas for source feeds and tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
COUNT = LongType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
GOLD_PRICE = DecimalType(12, 2)
DISCOUNT = DecimalType(5, 2)
AMOUNT = DecimalType(14, 2)
TOTAL = DecimalType(24, 2)


def columns(**types: DataType) -> StructType:
    """Build a nullable schema. Data quality rules enforce not-null checks and report a reason."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


# Source feeds. Leaf fields are read as strings and cast later, so one bad value cannot fail a file.
# Fields that remain strings are read as variants to distinguish JSON strings from objects.
LANDED_FILES = columns(file_name=TEXT, received_at=TIME, body=TEXT)
SALE_RECORD = columns(
    transaction_id=VariantType(),
    customer_id=VariantType(),
    product=VariantType(),
    quantity=TEXT,
    discount=TEXT,
    date=TEXT,
    region=VariantType(),
)
CUSTOMER_RECORD = columns(
    customer_id=TEXT,
    customer_name=TEXT,
    email=TEXT,
    region=TEXT,
    join_date=TEXT,
    loyalty_points=TEXT,
)

# Raw and silver layers.
SALE = columns(
    transaction_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    price=PRICE,
    quantity=INT,
    discount=DISCOUNT,
    date=TIME,
    region=TEXT,
)
CUSTOMER = columns(
    customer_id=TEXT,
    customer_name=TEXT,
    email=TEXT,
    region=TEXT,
    join_date=DATE,
    loyalty_points=INT,
)
SALE_ATTRIBUTES = tuple(SALE.names[1:])
CUSTOMER_ATTRIBUTES = tuple(CUSTOMER.names[1:])

SALES_RAW = extend(SALE, insert_date=TIME)
CUSTOMERS_RAW = extend(CUSTOMER_RECORD, insert_date=TIME)
SILVER_SALES = extend(SALES_RAW, update_date=TIME)
SILVER_CUSTOMERS = extend(CUSTOMER, insert_date=TIME, update_date=TIME)

# Source lineage columns for raw rows. Both are null for rows not ingested from a file.
ORIGIN = columns(file_name=TEXT, record_no=INT)
LANDED_SALES = extend(StructType([*ORIGIN, *SALES_RAW]), received_at=TIME)
LANDED_CUSTOMERS = StructType([*ORIGIN, *CUSTOMERS_RAW])
# Sort key for rows within a single load.
ARRIVAL_ORDER = ("received_at", *ORIGIN.names)

# Gold layer.
GOLD_CUSTOMERS = SILVER_CUSTOMERS
GOLD_PRODUCTS = columns(
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    insert_date=TIME,
    update_date=TIME,
)
GOLD_TRANSACTIONS = columns(
    transaction_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    quantity=INT,
    discount=DISCOUNT,
    price=GOLD_PRICE,
    total_value=AMOUNT,
    region=TEXT,
    transaction_datetime=TIME,
    insert_date=TIME,
    update_date=TIME,
)
GOLD_CALENDAR = columns(
    calendar_date=DATE, year=INT, quarter=INT, month=INT, sales_month=TEXT
)

# Rejected and quarantined rows.
SALES_REJECTS = columns(
    transaction_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    price=PRICE,
    quantity=INT,
    discount=DISCOUNT,
    date=TEXT,
    region=TEXT,
    insert_date=TEXT,
    update_date=TEXT,
    dq_errors=TEXT,
)
CUSTOMER_REJECTS = columns(
    customer_id=TEXT,
    customer_name=TEXT,
    email=TEXT,
    region=TEXT,
    loyalty_points=TEXT,
    insert_date=TIME,
    join_date=TEXT,
    err_customer_id=TEXT,
    err_email=TEXT,
    err_customer_name=TEXT,
)
CUSTOMER_QUARANTINE = extend(LANDED_CUSTOMERS, dq_errors=TEXT)
SALES_QUARANTINE = extend(SILVER_SALES, dq_errors=TEXT, is_orphan=BooleanType())

# Control tables.
WATERMARKS = columns(load_name=TEXT, last_insert_date=TIME)
FILE_LOG = columns(
    batch=TEXT,
    file_name=TEXT,
    received_at=TIME,
    size_bytes=COUNT,
    status=TEXT,
    records=COUNT,
    processed=BooleanType(),
    insert_date=TIME,
)
LOAD_LOG = columns(
    run_time=TIME,
    last_insert_date=TIME,
    input_rows=COUNT,
    discounts_filled=COUNT,
    bad_dates=COUNT,
    valid_rows=COUNT,
    invalid_rows=COUNT,
)
PROMOTION_STATE = columns(
    sales_load=TEXT, customers_version=TEXT, last_update_date=TIME
)
BACKFILL_LOG = columns(
    quarter_start=DATE,
    silver_rows=COUNT,
    customers=COUNT,
    fact_rows=COUNT,
    held_rows=COUNT,
    total_sales=TOTAL,
)
