"""Landing-to-bronze ingestion: load each pending file exactly once, then archive or quarantine it.

A load first writes a *receipt*, a manifest of its files. The bronze commit that appends their rows
also records that receipt and the load's rescued values. The receipt marker is cleared once the
rescued values are committed and the files are moved. A run that finds the marker still set
finalizes that load before listing new files. If two runs overlap, only one can commit.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lastro import runtime
from lastro.lakehouse import Lakehouse
from lastro.layers import bronze
from lastro.model import feeds
from lastro.model.feeds import Feed
from lastro.plans import compaction
from lastro.sources import export, files, frames, landing
from lastro.sources.table import Table

log = logging.getLogger(__name__)

# Bronze commit metadata keys: the load whose files have not been moved yet, and its rescued values.
OPEN_RECEIPT_KEY = "open_receipt"
RESCUED_TABLE = "rescued"
_ADOPTED_KEY_PREFIX = "adopted:"

MAX_FILES_PER_LOAD = 100_000

# `n_records` is null for corrupt files.
RECEIPT_SCHEMA = "nome_arquivo string, recebido_em timestamp_ntz, n_records int"
_LOAD_COUNT_EXPRESSIONS = (
    "count(*) AS files",
    "count_if(n_records IS NULL) AS corrupt",
    "coalesce(sum(n_records), 0) AS rows",
)


def report_landing_readiness(lake: Lakehouse) -> DataFrame:
    """Report the count and size of each feed's pending files, and whether all feeds have one."""
    folders = {feed.name: lake.landing(feed) for feed in feeds.ALL_FEEDS}
    files_df = landing.filter_loadable_files(
        landing.list_files(lake.spark, folders, "entidade"), *feeds.ALL_FEEDS
    )
    feeds_df = lake.spark.tvf.explode(F.lit(list(folders))).toDF("entidade")
    feed_stats_df = (
        frames.union_by_name([files_df, feeds_df])
        .groupBy("entidade")
        .agg(
            F.expr("count(n_bytes) AS n_files"),
            F.expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
        )
    )
    return bronze.with_overall_flag(
        feed_stats_df.selectExpr("*", "n_files > 0 ready"), "ready", "all_ready"
    )


def report_file_locations(lake: Lakehouse) -> DataFrame:
    """Report each delivered file's outcome (archived, quarantined or left) and bronze row count."""
    landing_subfolders = files.list_subfolders(lake.landing_root)
    folders_by_outcome = {
        "archived": {feed.name: lake.archive(feed) for feed in feeds.ALL_FEEDS},
        "quarantined": {
            feed.name: lake.corrupt_files(feed) for feed in feeds.ALL_FEEDS
        },
        "left": {name: f"{lake.landing_root}/{name}" for name in landing_subfolders},
    }
    files_df = frames.union_by_name(
        landing.list_files(lake.spark, folders, "entidade").withColumn(
            "outcome", F.lit(outcome)
        )
        for outcome, folders in folders_by_outcome.items()
    )
    loaded_df = frames.union_by_name(
        lake.bronze(feed).rows().select("filename") for feed in feeds.ALL_FEEDS
    )
    return (
        files_df.selectExpr("*", landing.LINEAGE_PATH_EXPRESSION)
        .join(loaded_df.groupBy("filename").count(), "filename", "left")
        .selectExpr(
            "nome_arquivo", "entidade", "outcome", "coalesce(count, 0) AS n_rows"
        )
    )


def all_feeds_ready(lake: Lakehouse) -> bool:
    """Return whether each of the five feeds has at least one pending file."""
    return all(
        landing.list_pending_files(lake.landing(feed)) for feed in feeds.ALL_FEEDS
    )


def ingest_all(lake: Lakehouse, load_time: datetime | None = None) -> dict[Feed, int]:
    """Load the pending files of all feeds, and return the number of rows added per feed."""
    row_counts = runtime.map_concurrently(
        lake.spark, lambda feed: ingest(lake, feed, load_time), feeds.ALL_FEEDS
    )
    return dict(zip(feeds.ALL_FEEDS, row_counts))


def ingest(
    lake: Lakehouse,
    feed: Feed,
    load_time: datetime | None = None,
    max_files: int = MAX_FILES_PER_LOAD,
) -> int:
    """Load a feed's pending files, oldest first, in batches of ``max_files``; return rows added."""
    table = recover_bronze_table(lake, feed)
    folder = lake.landing(feed)
    n_rows = 0
    pending_files = sorted(
        landing.list_pending_files(folder),
        key=lambda entry: (entry.mtime, entry.base_name),
    )
    for start in range(0, len(pending_files), max_files):
        files_df = landing.read_files(
            lake.spark, folder, feed, pending_files[start : start + max_files]
        )
        table, n_loaded = load(lake, feed, table, files_df, load_time)
        n_rows += n_loaded
    return n_rows


def load(
    lake: Lakehouse,
    feed: Feed,
    table: Table,
    files_df: DataFrame,
    load_time: datetime | None = None,
) -> tuple[Table, int]:
    """Append a batch of landing files to bronze, then archive or quarantine exactly those files.

    ``table`` is the bronze snapshot from before the files were listed, so the commit fails if a
    concurrent run could have loaded them. Returns the updated table and the number of rows added.
    """
    receipt = f"receipts/{feed.name}/{files.unique_name('load')}"
    load_time = load_time or lake.spark.sql("SELECT localtimestamp()").first()[0]
    load_metrics = Observation()
    rescued_metrics = Observation()
    parsed_df = landing.parse_files(files_df, landing.raw_record_schema(feed))

    def stage_records() -> list[str]:
        receipt_df = parsed_df.selectExpr(
            "nome_arquivo", "recebido_em", "array_size(records) n_records"
        )
        with runtime.cached(parsed_df):
            receipt_df.observe(
                load_metrics, *map(F.expr, _LOAD_COUNT_EXPRESSIONS)
            ).write.parquet(lake.folder(receipt))
            records_df = bronze.with_lineage(
                landing.records(parsed_df, feed), feed, load_time
            )
            return (
                table.stage_partition(records_df, load_time.date())
                if load_metrics.get["rows"]
                else []
            )

    def stage_rescued() -> list[str]:
        rescued_df = bronze.with_lineage(
            landing.extract_rescued_values(files_df, feed), feed, load_time
        )
        folders = lake.rescued(feed).stage(
            rescued_df.observe(rescued_metrics, F.count("*").alias("values"))
        )
        return folders if rescued_metrics.get["values"] else []

    record_folders, rescued_folders = runtime.run_concurrently(
        lake.spark, stage_records, stage_rescued
    )
    committed_table = table.attach(
        record_folders, {OPEN_RECEIPT_KEY: receipt, RESCUED_TABLE: rescued_folders}
    )
    finalized_table = _finalize_pending_load(lake, feed, committed_table)
    if rescued_folders:
        compaction.compact_if_needed(lake.rescued(feed))
    log.info("%s: loaded %s", feed.name, load_metrics.get)
    if committed_table.partition_values != table.partition_values:
        finalized_table = compaction.compact_closed_day(finalized_table)
    return finalized_table, load_metrics.get["rows"]


def recover_bronze_table(lake: Lakehouse, feed: Feed) -> Table:
    """Finalize any interrupted load that left files in landing; return the feed's bronze table."""
    return _finalize_pending_load(lake, feed, lake.bronze(feed))


def _finalize_pending_load(lake: Lakehouse, feed: Feed, table: Table) -> Table:
    if receipt := table.marks.get(OPEN_RECEIPT_KEY):
        lake.rescued(feed).attach_named(table, RESCUED_TABLE)
        _archive_or_quarantine_files(lake, feed, receipt)
        return table.mark({OPEN_RECEIPT_KEY: None})
    return table


def _archive_or_quarantine_files(lake: Lakehouse, feed: Feed, receipt: str) -> None:
    """Move a receipt's valid files to the archive and its corrupt files to quarantine."""
    landing_dir = lake.landing(feed)
    archive_dir = lake.archive(feed)
    quarantine_dir = lake.corrupt_files(feed)
    load_name = receipt.rpartition("/")[2]

    def move_file(entry: dict) -> None:
        name = entry["nome_arquivo"]
        file_status = files.stat(f"{landing_dir}/{name}")
        loaded_mtime = entry["recebido_em"].replace(tzinfo=timezone.utc)
        # Already moved. A newer file with the same name is a later delivery that is not loaded yet.
        if (
            file_status is None
            or file_status.mtime.replace(microsecond=0) > loaded_mtime
        ):
            return
        target_dir = quarantine_dir if entry["n_records"] is None else archive_dir
        target_name = (
            f"{load_name}-{name}" if files.exists(f"{target_dir}/{name}") else name
        )
        files.move(f"{landing_dir}/{name}", f"{target_dir}/{target_name}")

    files.make_folder(archive_dir)
    files.make_folder(quarantine_dir)
    frames.for_each_row(
        lake.spark.read.schema(RECEIPT_SCHEMA).parquet(lake.folder(receipt)), move_file
    )


def import_history(
    lake: Lakehouse, feed: Feed, export_dir: str, copy: bool = False
) -> Table:
    """Import a feed's exported history, including lineage, into bronze unless already imported.

    The export is referenced in place, or copied into bronze's date partitions if ``copy`` is set.
    """
    table = lake.bronze(feed)
    path = export.locate(runtime.to_uri(lake.spark, export_dir), feed.name)
    if path is None or table.marks.get(_ADOPTED_KEY_PREFIX + path):
        return table
    folders = table.stage(table.scan([path])) if copy else [path]
    return table.attach(folders, {_ADOPTED_KEY_PREFIX + path: True})


def get_imported_paths(table: Table) -> list[str]:
    """Return the paths of the exports that have been imported into a bronze table."""
    return [
        key.removeprefix(_ADOPTED_KEY_PREFIX)
        for key in table.marks
        if key.startswith(_ADOPTED_KEY_PREFIX)
    ]
