"""Point lookups on the fact table by customer or product ID, avoiding a full scan.

Fact files are written with Parquet Bloom filters on both ID columns. A pushed-down equality
predicate skips every row group whose Bloom filter or dictionary does not contain the ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.sources.tables import Table

LOOKUP_COLUMNS = ("customer_id", "product_id")
LOOKUP_OPTIONS = {
    **{f"parquet.bloom.filter.enabled#{column}": "true" for column in LOOKUP_COLUMNS},
    # Size each Bloom filter by the actual number of distinct IDs in its row group.
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#customer_id": "9",
    "parquet.bloom.filter.candidates.number#product_id": "9",
}


def lookup_facts(fact_table: Table, column: str, value: str) -> DataFrame:
    """Return facts from all months where ``column`` (customer or product ID) equals ``value``."""
    if column not in LOOKUP_COLUMNS:
        raise ValueError(
            f"Facts are looked up by one of {LOOKUP_COLUMNS}, not by {column!r}"
        )
    return fact_table.read().filter(col(column) == value)
