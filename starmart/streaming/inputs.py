"""Input sources for streaming jobs."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.layers.sales import flatten_sales
from starmart.plans.refresh import DEFAULT_OPTIONS, RefreshOptions
from starmart.sources.feeds import explode_records, parse_files
from starmart.sources.landing import stream_landing_folder


class StreamInputs(Protocol):
    """The sales and customer feeds as streams of landed files or raw rows. Jobs open only those they need."""

    def sales_files(self) -> DataFrame: ...

    def customer_files(self) -> DataFrame: ...

    def sales_raw(self) -> DataFrame: ...

    def customers_raw(self) -> DataFrame: ...


@dataclass(frozen=True)
class LandingFolderInputs:
    """Streams the live landing folders. Raw rows are parsed from each file and stamped with its arrival time."""

    spark: SparkSession
    sales_dir: str
    customers_dir: str
    options: RefreshOptions = DEFAULT_OPTIONS
    max_bytes_per_batch: int | None = None

    def sales_files(self) -> DataFrame:
        return stream_landing_folder(
            self.spark, self.sales_dir, self.max_bytes_per_batch
        )

    def customer_files(self) -> DataFrame:
        return stream_landing_folder(
            self.spark, self.customers_dir, self.max_bytes_per_batch
        )

    def sales_raw(self) -> DataFrame:
        records_df = explode_records(
            parse_files(self.sales_files(), schemas.SALE_RECORD)
        )
        return flatten_sales(records_df, self.options.sales.date_layouts)

    def customers_raw(self) -> DataFrame:
        options = self.options.customers
        return options.admit(
            explode_records(options.parse(self.customer_files()))
        ).passed
