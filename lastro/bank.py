"""Read access to the bank's data, backed by either a lakehouse or an export."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lastro import runtime
from lastro.lakehouse import STORE_DIR, Lakehouse
from lastro.layers import parties, silver
from lastro.model import feeds, tables
from lastro.model.feeds import Feed
from lastro.model.tables import SilverTable
from lastro.operators.versions import get_first_values
from lastro.sources import export, files, frames, landing


class Bank(ABC):
    """The bank's landing, bronze and silver tables as lazy DataFrames."""

    @abstractmethod
    def waiting_files(self) -> DataFrame:
        """Return one row per landing file that has not been ingested yet."""

    @abstractmethod
    def bronze(self, feed: Feed) -> DataFrame:
        """Return a feed's full history, including duplicate and invalid rows."""

    @abstractmethod
    def silver(self, table: SilverTable) -> DataFrame:
        """Return the current rows of a silver table."""

    @abstractmethod
    def channel(self, feed: Feed) -> DataFrame:
        """Return the silver transactions that came from one of the two transaction feeds."""

    def history(self, table: SilverTable | None = None) -> dict[Feed, DataFrame]:
        """Return bronze rows by feed for a silver table, or for all feeds if no table is given."""
        return {
            feed: self.bronze(feed)
            for feed in (table.feeds if table else feeds.ALL_FEEDS)
        }

    def versions(self, table: SilverTable) -> DataFrame:
        """Return all valid versions of each key in a silver table."""
        return silver.versions(table, self.history(table))

    def payments(self, *columns: str) -> DataFrame:
        """Select transaction columns, using the column names from :func:`parties.payments`."""
        return parties.payments(self.transactions).select(*columns)

    @cached_property
    def customers(self) -> DataFrame:
        return self.silver(tables.CUSTOMERS)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.silver(tables.ACCOUNTS)

    @cached_property
    def cards(self) -> DataFrame:
        return self.silver(tables.CARDS)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.silver(tables.TRANSACTIONS)

    @cached_property
    def transfers(self) -> DataFrame:
        return self.channel(feeds.TRANSFERS)

    @cached_property
    def purchases(self) -> DataFrame:
        return self.channel(feeds.PURCHASES)


class LakehouseBank(Bank):
    """Reads the materialized lakehouse tables, so a report scans only the columns it needs."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake

    def waiting_files(self) -> DataFrame:
        lake = self.lake
        return frames.union_by_name(
            landing.read_files(lake.spark, lake.landing(f), f) for f in feeds.ALL_FEEDS
        )

    def bronze(self, feed: Feed) -> DataFrame:
        return self.lake.bronze(feed).rows()

    def silver(self, table: SilverTable) -> DataFrame:
        return self.lake.silver_rows(table)

    def channel(self, feed: Feed) -> DataFrame:
        return silver.filter_by_feed(self.transactions, feed)


class ExportedBank(Bank):
    """Reads an export and derives silver from its bronze history at query time."""

    def __init__(self, spark: SparkSession, data_dir: str):
        runtime.apply_default_config(spark)
        self.spark = spark
        self.data_dir = runtime.to_uri(spark, data_dir)

    def waiting_files(self) -> DataFrame:
        return export.read(
            self.spark, self.data_dir, export.LANDING_FILES_TABLE, landing.FILE_COLUMNS
        )

    def bronze(self, feed: Feed) -> DataFrame:
        return export.read(self.spark, self.data_dir, feed.name, feed.bronze_columns)

    def silver(self, table: SilverTable) -> DataFrame:
        return silver.get_current_rows(table, self.versions(table))

    def channel(self, feed: Feed) -> DataFrame:
        return silver.get_current_rows_for_feed(self.history(tables.TRANSACTIONS), feed)

    def payments(self, *columns: str) -> DataFrame:
        table = tables.TRANSACTIONS

        def get_payment_versions(ids: DataFrame | None) -> DataFrame:
            history = self.history(table)
            if ids is not None:
                history = {
                    feed: silver.filter_by_keys(df, ids) for feed, df in history.items()
                }
            return parties.payments(silver.versions(table, history))

        return get_first_values(
            get_payment_versions, table.key, silver.ARRIVAL_ORDER, *columns
        )


def open_bank(spark: SparkSession, data_dir: str) -> Bank:
    """Open ``data_dir`` as a lakehouse if it has a landing or store folder, else as an export."""
    lake = Lakehouse(spark, data_dir)
    if files.exists(lake.folder(STORE_DIR)) or files.exists(lake.landing_root):
        return LakehouseBank(lake)
    return ExportedBank(spark, data_dir)
