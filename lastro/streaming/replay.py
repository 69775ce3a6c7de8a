"""Replay an export through the streaming jobs in batches, restarting the streams for each batch."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.bank import Bank
from lastro.functions.clock import in_time_range
from lastro.lakehouse import Lakehouse
from lastro.layers.bronze import LOADED_AT
from lastro.model.feeds import Feed
from lastro.model.tables import SilverTable
from lastro.sources import frames, landing
from lastro.streaming import jobs
from lastro.streaming.views.base import MaterializedView

NUM_REPLAY_BATCHES = 3

TimeRange = tuple[datetime | None, datetime | None]


def _compute_time_ranges(
    df: DataFrame, time_col: str, num_batches: int
) -> list[TimeRange]:
    """Return consecutive, equal-length ranges of ``time_col`` that together cover all rows."""
    min_time, max_time = df.select(F.min(time_col), F.max(time_col)).first()
    boundaries = (
        [
            min_time + (max_time - min_time) * i / num_batches
            for i in range(1, num_batches)
        ]
        if min_time
        else []
    )
    return list(pairwise([None, *boundaries, None]))


def _split_by_time_range(
    df: DataFrame, time_col: str, time_ranges: Sequence[TimeRange]
) -> list[DataFrame]:
    """Return one DataFrame per time range, each reading only the files with matching rows.

    Spark does not push ``timestamp_ntz`` filters down to Parquet, so without file pruning each
    range would require a full scan.
    """
    conditions = [in_time_range(time_col, *time_range) for time_range in time_ranges]
    if len(df.inputFiles()) > 1:
        file_name = F.col("_metadata.file_name")
        file_matches = df.groupBy(file_name).agg(*map(F.bool_or, conditions)).collect()
        conditions = [
            file_name.isin([row[0] for row in file_matches if row[position]])
            & condition
            for position, condition in enumerate(conditions, 1)
        ]
    return [df.where(condition) for condition in conditions]


def replay_files(
    lake: Lakehouse,
    files_df: DataFrame,
    feeds: Sequence[Feed],
    waves: int = NUM_REPLAY_BATCHES,
) -> None:
    """Write files to landing in arrival order, streaming the given feeds into bronze."""
    for time_range in _compute_time_ranges(files_df, "recebido_em", waves):
        landing.write_landing_files(
            files_df.where(in_time_range("recebido_em", *time_range)), lake.landing_root
        )
        jobs.drain_landing(lake, feeds)


def replay_loads(
    lake: Lakehouse,
    bank: Bank,
    table: SilverTable,
    views: Sequence[MaterializedView] = (),
    waves: int = NUM_REPLAY_BATCHES,
) -> None:
    """Append complete loads to bronze in order, streaming them into a table and its views."""
    history = bank.history(table)
    time_ranges = _compute_time_ranges(
        frames.union_by_name(history.values()), LOADED_AT, waves
    )

    def stage_batches(feed: Feed) -> list[list[str]]:
        batch_dfs = _split_by_time_range(history[feed], LOADED_AT, time_ranges)
        stage_batch = partial(lake.bronze(feed).stage, shuffle="if scattered")
        return runtime.map_concurrently(lake.spark, stage_batch, batch_dfs)

    for batch in zip(*runtime.map_concurrently(lake.spark, stage_batches, table.feeds)):
        for feed, folders in zip(table.feeds, batch):
            lake.bronze(feed).attach(folders)
        jobs.await_streams(
            [jobs.start_silver_merge(lake, table, every=None, views=views)]
        )
