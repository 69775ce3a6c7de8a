"""Populate a lakehouse from an export, to dry-run a job or restore the layers."""

import hashlib
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import SparkSession

from lastro import runtime
from lastro.bank import Bank, ExportedBank
from lastro.functions.clock import in_time_range
from lastro.lakehouse import Lakehouse
from lastro.layers.bronze import LOADED_AT
from lastro.model.feeds import Feed
from lastro.model.tables import SilverTable
from lastro.plans import ingest, merge
from lastro.sources import landing


def create_scratch_lakehouse(
    spark: SparkSession,
    export_dir: str,
    history: Sequence[Feed] = (),
    waiting: Sequence[Feed] = (),
) -> Lakehouse:
    """Create a scratch lakehouse from an export.

    Feeds in ``history`` get their bronze history; feeds in ``waiting`` get their pending files.
    """
    lake = Lakehouse.scratch(spark)
    for feed in history:
        ingest.import_history(lake, feed, export_dir)
    if waiting:
        pending_files_df = ExportedBank(spark, export_dir).waiting_files()
        landing.write_landing_files(
            landing.filter_by_feeds(pending_files_df, *waiting), lake.landing_root
        )
    return lake


def merge_history(
    lake: Lakehouse, bank: Bank, table: SilverTable, *splits: datetime
) -> None:
    """Merge a table's full history into the lakehouse, in batches delimited by ``splits``.

    Idempotent: replaying the same history adds no rows to the table or the quarantine.
    """
    history = bank.history(table)

    def merge_batches() -> None:
        for time_range in pairwise([None, *splits, None]):
            loads = {
                feed: df.where(in_time_range(LOADED_AT, *time_range))
                for feed, df in history.items()
            }
            merge.merge_loads(lake.silver(table), table, loads)

    def quarantine_once(feed: Feed) -> None:
        source_hash = hashlib.sha256(
            repr(sorted(history[feed].inputFiles())).encode()
        ).hexdigest()
        target = lake.rejects(feed)
        idempotency_key = f"replayed:{source_hash}"
        if not target.marks.get(idempotency_key):
            merge.quarantine(target, feed, history[feed], {idempotency_key: True})

    runtime.run_concurrently(
        lake.spark, merge_batches, *(partial(quarantine_once, f) for f in history)
    )
