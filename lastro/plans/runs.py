"""Scheduled jobs. Each can be interrupted at any point and safely rerun."""

from datetime import datetime

from lastro.lakehouse import Lakehouse
from lastro.plans import ingest, merge, publish
from lastro.sources.table import TableLayout

_IN_PROGRESS_KEY = "under_way"


def run_to_silver(lake: Lakehouse, clock: datetime | None = None) -> bool:
    """Ingest and merge a complete delivery. Do nothing and return False if any feed has no files.

    An interrupted run has already consumed some of its files, so it resumes without that check.
    """
    journal = lake.table(TableLayout({}), "journal")
    if not journal.marks.get(_IN_PROGRESS_KEY):
        if not ingest.all_feeds_ready(lake):
            return False
        journal = journal.mark({_IN_PROGRESS_KEY: True})
    ingest.ingest_all(lake, clock)
    merge.refresh_silver(lake)
    journal.mark({_IN_PROGRESS_KEY: False})
    return True


def run_to_gold(lake: Lakehouse, clock: datetime | None = None) -> bool:
    """Process all pending files through bronze and silver into validated gold tables.

    Stop after bronze and return False if any bronze table is empty.
    """
    ingest.ingest_all(lake, clock)
    if not merge.refresh_silver(lake):
        return False
    publish.refresh_gold(lake)
    return True
