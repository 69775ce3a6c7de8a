"""Streaming jobs from landing to bronze and from bronze to silver.

State is kept in the stored tables, so there is no watermark and late rows are never dropped.
Micro-batches are idempotent: ingested files are moved out of landing, and each table records its
source progress. Tables are single-writer, so stop a table's stream before running its batch job.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lastro import runtime
from lastro.lakehouse import Lakehouse
from lastro.model import feeds, tables
from lastro.model.feeds import Feed
from lastro.model.tables import SilverTable
from lastro.plans import catalog, ingest, merge
from lastro.sources import frames
from lastro.streaming.arrivals import read_arrivals_stream
from lastro.streaming.views import ALL_VIEWS
from lastro.streaming.views.base import MaterializedView

DEFAULT_TRIGGER_INTERVAL = "1 minute"


def start_all(
    lake: Lakehouse, every: str = DEFAULT_TRIGGER_INTERVAL
) -> list[StreamingQuery]:
    """Start the streams for every feed and silver table, including all materialized views."""
    return [
        *(start_ingestion(lake, feed, every) for feed in feeds.ALL_FEEDS),
        *(start_silver_merge(lake, table, every) for table in tables.MASTER_DATA),
        start_silver_merge(lake, tables.TRANSACTIONS, every, ALL_VIEWS),
    ]


def process_available_files(lake: Lakehouse) -> None:
    """Run all streams, one layer at a time, until the pending files are processed."""
    drain_landing(lake, feeds.ALL_FEEDS)
    await_streams(
        [start_silver_merge(lake, table, every=None) for table in tables.MASTER_DATA]
    )
    await_streams(
        [start_silver_merge(lake, tables.TRANSACTIONS, every=None, views=ALL_VIEWS)]
    )


def drain_landing(lake: Lakehouse, selected_feeds: Sequence[Feed]) -> None:
    """Stream all pending files for the given feeds into bronze, then stop."""
    await_streams([start_ingestion(lake, feed, every=None) for feed in selected_feeds])


def start_ingestion(
    lake: Lakehouse,
    feed: Feed,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    max_files: int = ingest.MAX_FILES_PER_LOAD,
) -> StreamingQuery:
    """Ingest a feed's files into bronze as they arrive, archiving each once its rows are stored.

    ``every`` is the trigger interval; if None, the stream stops after processing pending files.
    Each trigger ingests all pending files, in loads of up to ``max_files``.
    """

    def ingest_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        ingest.ingest(lake, feed, max_files=max_files)

    arrivals_df = read_arrivals_stream(lake.spark, lake.landing(feed))
    return _start_stream(
        arrivals_df, ingest_batch, lake.checkpoint(f"landing_{feed.name}"), every
    )


def start_silver_merge(
    lake: Lakehouse,
    table: SilverTable,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    views: Sequence[MaterializedView] = (),
) -> StreamingQuery:
    """Validate, cast and merge new bronze loads, refreshing the given views after each batch.

    The stream reads the bronze commit log rather than the data files. Each micro-batch processes
    all new loads, so that versions of the same key are applied in the correct order.
    """

    def merge_and_refresh_views() -> None:
        merge.update_table(lake, table)
        catalog.sync_silver_table(lake, table)
        runtime.map_concurrently(lake.spark, lambda view: view.update(lake), views)

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        quarantine_tasks = (
            partial(merge.update_quarantine, lake, feed) for feed in table.feeds
        )
        runtime.run_concurrently(lake.spark, merge_and_refresh_views, *quarantine_tasks)

    commits_df = frames.union_by_name(
        lake.bronze(feed).commits() for feed in table.feeds
    )
    return _start_stream(
        commits_df, process_batch, lake.checkpoint(f"silver_{table.name}"), every
    )


def _start_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start()


def await_streams(streams: Sequence[StreamingQuery]) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([stream.awaitTermination(1) for stream in streams]):
            pass
    finally:
        for stream in streams:
            stream.stop()
