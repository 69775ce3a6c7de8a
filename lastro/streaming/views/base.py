"""Base classes for incrementally maintained materialized views.

Silver transactions are already deduplicated and never updated, so a view only needs to apply the
rows appended since the last silver version it processed. That version is committed atomically with
the view's data, which makes updates idempotent and lets a newly added view backfill automatically.
A view is fully rebuilt only after a rollback.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.lakehouse import Lakehouse
from lastro.model import tables
from lastro.plans import compaction
from lastro.sources import buckets
from lastro.sources.table import REVISED_KEY, TableLayout, CommitMetadata, Table

WEEK = timedelta(weeks=1)
SOURCE_VERSION_KEY = "source_version"


class MaterializedView(ABC):
    """A table that is maintained incrementally from an append-only source table."""

    name: str
    layout: TableLayout

    @abstractmethod
    def fold(
        self, lake: Lakehouse, target: Table, new_df: DataFrame, marks: CommitMetadata
    ) -> Table:
        """Apply the new source rows to ``target`` and commit the result with ``marks``."""

    def source(self, lake: Lakehouse) -> Table:
        return lake.silver(tables.TRANSACTIONS)

    def stored(self, lake: Lakehouse) -> Table:
        return lake.table(self.layout, "views", self.name)

    def rows(self, lake: Lakehouse) -> DataFrame:
        """Read the view as of its last update."""
        output_cols = (
            name for name in self.layout.columns if name != self.layout.partition_by
        )
        return self.stored(lake).rows().select(*output_cols)

    def update(self, lake: Lakehouse) -> Table:
        """Apply the rows appended to the source since the last update."""
        target = self.stored(lake)
        source = self.source(lake)
        if target.missed_revision(source, SOURCE_VERSION_KEY):
            target = target.commit(
                [], {SOURCE_VERSION_KEY: 0, REVISED_KEY: target.version + 1}
            )
        new_folders = target.unread(source, SOURCE_VERSION_KEY)
        if not new_folders:
            return target
        updated = self.fold(
            lake, target, source.scan(new_folders), {SOURCE_VERSION_KEY: source.version}
        )
        return compaction.compact_if_needed(updated)


class IncrementalAggregateView(MaterializedView):
    """A view of mergeable aggregates that rewrites only the partitions affected by a batch.

    ``combine`` maps each measure to the SQL aggregate that merges it; other columns form the key.
    """

    combine: Mapping[str, str]

    @abstractmethod
    def aggregate(self, transactions_df: DataFrame) -> DataFrame:
        """Compute the view's partial aggregates for the given transactions."""

    def fold(
        self, lake: Lakehouse, target: Table, new_df: DataFrame, marks: CommitMetadata
    ) -> Table:
        partition_col = self.layout.partition_by
        if partition_col is None:
            return target.overwrite(
                self._combined(target.rows(), self.aggregate(new_df)), marks
            )
        if partition_col == buckets.BUCKET:
            return buckets.rewrite(
                target, self.aggregate(new_df), self._combined, marks
            )
        with runtime.temporary_scratch(lake.spark) as scratch_dir:
            delta_df, (affected_partitions,) = runtime.materialize_and_measure(
                self.aggregate(new_df), F.collect_set(partition_col), within=scratch_dir
            )
            merged_df = self._combined(target.partitions(affected_partitions), delta_df)
            return target.replace_partitions(affected_partitions, merged_df, marks)

    def _combined(self, existing_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        keys = [name for name in self.layout.columns if name not in self.combine]
        measures = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.combine.items()
        )
        return existing_df.unionByName(delta_df).groupBy(keys).agg(*measures)
