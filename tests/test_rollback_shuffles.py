"""Tests that a rollback rewrites the retained rows without a shuffle."""

from datetime import datetime

from lastro.corrections import rollback
from lastro.model import feeds, tables
from lastro.plans import merge
from tests.compare import collect_sorted_rows
from tests.records import load, row
from tests.writes import SHUFFLE_PLAN_NODE, written_plans


def test_rollback_rewrites_date_partition_without_shuffle(lake):
    feed = feeds.TRANSFERS
    load(
        lake,
        feed,
        *(row(feed, datetime(2024, 1, 11, h), id_transacao=str(h)) for h in (1, 5))
    )
    merge.merge_pending_loads(lake)
    with written_plans() as get_plans:
        rollback.roll_back(lake, datetime(2024, 1, 11, 4), datetime(2024, 1, 11, 6))
    assert [SHUFFLE_PLAN_NODE in plan for plan in get_plans("/store/bronze/")] == [
        False
    ]
    assert [SHUFFLE_PLAN_NODE in plan for plan in get_plans("/store/silver/")] == [
        False
    ]
    assert collect_sorted_rows(
        lake.silver_rows(tables.TRANSACTIONS).select("id_transacao")
    ) == [("1",)]
