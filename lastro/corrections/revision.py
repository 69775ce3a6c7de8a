"""Rewrite table rows with an audit log that stays consistent if the job is interrupted."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.sources.table import CommitMetadata, Table

# Commit metadata keys that reference the rows moved out of bronze and quarantine, respectively.
WITHDRAWN = "withdrawn"
RELEASED = "released"


def partition(table: Table) -> Column:
    """Return a column expression for each row's partition value."""
    return F.expr(table.layout.partition_as or table.layout.partition_by or "0").alias(
        "partition"
    )


def get_affected_partitions(table: Table, df: DataFrame) -> list[Any]:
    """Return the distinct partition values in ``df``; the list is empty only if ``df`` is."""
    return [row.partition for row in df.select(partition(table)).distinct().collect()]


class AuditedTable:
    """A table paired with the ``audit_log`` for one type of change, identified by ``metadata_key``.

    Each change stages its audit entries and references them in the table's commit metadata. The
    constructor appends any entries that an interrupted run committed but did not append.
    """

    def __init__(self, table: Table, audit_log: Table, metadata_key: str):
        self.table = table
        self._record = audit_log.attach_named(table, metadata_key)
        self._mark = metadata_key

    def revise(
        self,
        partitions: Sequence[Any],
        transform: Callable[[DataFrame], DataFrame],
        audit_entries: DataFrame,
        metadata: CommitMetadata | None = None,
    ) -> None:
        """Rewrite ``partitions`` with ``transform`` and log ``audit_entries``.

        Does nothing if ``partitions`` is empty.
        """
        if partitions:
            metadata = {
                **(metadata or {}),
                self._mark: self._record.stage(audit_entries),
            }
            updated_df = transform(self.table.partitions(partitions))
            self.table = self.table.replace_partitions(
                partitions, updated_df, metadata, "if scattered"
            )
            self._record = self._record.attach_named(self.table, self._mark)
