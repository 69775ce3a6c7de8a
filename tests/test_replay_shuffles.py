"""Tests that history already sorted by load time is written to bronze without a shuffle."""

from datetime import datetime

from lastro.bank import ExportedBank
from lastro.model import feeds, tables
from lastro.streaming.replay import replay_loads
from tests.records import row, write_export
from tests.writes import SHUFFLE_PLAN_NODE, written_plans


def test_replay_writes_sorted_loads_without_shuffle(spark, lake, tmp_path):
    feed, table = feeds.PURCHASES, tables.TRANSACTIONS
    history = [
        row(feed, datetime(2024, 1, day), id_transacao=str(day)) for day in (11, 12, 13)
    ]
    bank = ExportedBank(spark, write_export(tmp_path / "export", {feed: history}))
    with written_plans() as get_plans:
        replay_loads(lake, bank, table, waves=2)
    assert [
        SHUFFLE_PLAN_NODE in plan for plan in get_plans(f"/bronze/{feed.name}/")
    ] == [False, False]
    assert (
        len(lake.bronze(feed).partition_values) == lake.silver_rows(table).count() == 3
    )
