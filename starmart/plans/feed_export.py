"""Export of landing files for volume tests."""

from pyspark.sql import DataFrame

from starmart.layers.sales import build_sale_struct
from starmart.runtime import materialize
from starmart.sources.feeds import write_feed


def export_sales_feed(sales: DataFrame, landing_dir: str) -> DataFrame:
    """Write flat sales to a new directory as feed files for the sales job, and return the sales."""
    materialized = materialize(sales, "feed")
    write_feed(materialized, build_sale_struct(), landing_dir)
    return materialized
