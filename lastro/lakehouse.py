"""Storage paths and table accessors for a persisted lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from lastro import runtime
from lastro.layers.bronze import LOADED_AT, RESCUED_COLUMNS
from lastro.model import star
from lastro.model.feeds import Feed
from lastro.model.star import GoldTable
from lastro.model.tables import SilverTable
from lastro.sources import buckets, files, frames, mirror
from lastro.sources.plain_table import PlainTable
from lastro.sources.table import TableLayout, Table

DEFAULT_DATABASE = "lastro"
# Internal directory holding the commits and all table versions. Only this library reads it.
STORE_DIR = "store"


class Lakehouse:
    """The directories under ``root`` and the catalog ``database`` exposing its tables to SQL."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ):
        runtime.apply_default_config(spark)
        self.spark = spark
        self.root = runtime.to_uri(spark, root)
        self.database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in the shared scratch space."""
        database = files.unique_name("lastro").replace("-", "_")
        return cls(spark, runtime.new_scratch_path(spark, "lakehouse"), database)

    def folder(self, *names: str) -> str:
        return "/".join([self.root, *names])

    @property
    def landing_root(self) -> str:
        return self.folder("landing")

    def landing(self, feed: Feed) -> str:
        """Return the landing directory for a feed's incoming files."""
        return self.folder("landing", feed.name)

    def archive(self, feed: Feed) -> str:
        """Return the archive directory for a feed's files once they are ingested into bronze."""
        return self.folder("landing_processados", feed.name)

    def corrupt_files(self, feed: Feed) -> str:
        """Return the quarantine directory for a feed's unreadable files."""
        return self.folder("quarantine", "files", feed.name)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return self.folder("checkpoints", stream_name)

    def table(self, layout: TableLayout, *names: str) -> Table:
        """Return the latest version of the named table."""
        return Table(self.spark, self.folder(STORE_DIR, *names), layout).latest()

    def all_tables(self, *path_parts: str) -> list[Table]:
        """Recursively list all written tables, for maintenance that does not read their rows."""
        names = files.list_subfolders(self.folder(STORE_DIR, *path_parts))
        if "commits" in names:
            return [self.table(TableLayout({}), *path_parts)]
        return [table for name in names for table in self.all_tables(*path_parts, name)]

    def bronze(self, feed: Feed) -> PlainTable:
        """Return a feed's bronze table: its full history, partitioned by ingestion date."""
        layout = TableLayout(
            feed.bronze_columns, "date", partition_as=f"date({LOADED_AT})"
        )
        store_path = self.folder(STORE_DIR, "bronze", feed.name)
        public_path = self.folder("bronze", feed.name)
        return PlainTable(self.spark, store_path, layout, public=public_path).latest()

    def rescued(self, feed: Feed) -> Table:
        """Return a feed's rescued data: values that do not fit its bronze schema."""
        return self.table(TableLayout(RESCUED_COLUMNS), "rescued", feed.name)

    def rejects(self, feed: Feed) -> Table:
        """Return a feed's bronze rows that failed silver validation, with the invalid columns."""
        return self.table(TableLayout(feed.rejected_columns), "quarantine", feed.name)

    def released(self, feed: Feed) -> Table:
        """Return a feed's rows released from quarantine, with repaired and ``raw`` values."""
        raw_type = f"struct<{frames.to_ddl(feed.columns)}>"
        return self.table(
            TableLayout({**feed.rejected_columns, "raw": raw_type}),
            "released",
            feed.name,
        )

    def withdrawn(self, feed: Feed) -> Table:
        """Return a feed's rows that a rollback removed from bronze."""
        return self.table(TableLayout(feed.bronze_columns), "withdrawn", feed.name)

    def silver(self, table: SilverTable) -> Table:
        """Return a silver table as stored, including ``filename``, the tiebreaker in merges."""
        columns = {**table.types, "filename": "string"}
        path_parts = ("silver", table.name)
        if table.insert_only:
            return self.table(
                TableLayout(columns, table.partition_by, (table.key,)), *path_parts
            )
        return buckets.with_bucket_layout(
            self.table(buckets.layout(columns, table.key), *path_parts)
        )

    def silver_rows(self, table: SilverTable) -> DataFrame:
        """Read a silver table's current rows with only its declared columns."""
        return self.silver(table).rows().drop("filename")

    def gold(self, table: GoldTable) -> Table:
        """Return a gold table's latest version, which a running rebuild may not have published."""
        return self.table(
            TableLayout(table.columns, table.partition_by), "gold", table.name
        )

    def gold_folder(self, table: GoldTable) -> str:
        """Return the directory from which external engines read a gold table."""
        return self.folder("gold", table.name)

    def gold_folder_rows(self, table: GoldTable) -> DataFrame:
        """Read a gold table from the directory exposed to external engines."""
        return mirror.read(self.spark, self.gold_folder(table), table.columns)

    def integrity_report(self) -> Table:
        """Return the report for published gold. Its ``marks`` record the table versions checked."""
        layout = TableLayout({"check_name": "string", "n_violations": "bigint"})
        return self.table(layout, "gold", "integrity_report")

    def published_gold(self) -> dict[GoldTable, Table]:
        """Return a consistent snapshot of the four gold tables as of the last completed build."""
        versions = self.integrity_report().marks
        return {
            table: self.gold(table).at(versions.get(table.name, 0))
            for table in star.ALL_TABLES
        }
