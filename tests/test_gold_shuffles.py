"""Tests that building, validating and comparing gold avoids unnecessary fact table shuffles."""

from datetime import date, datetime
from decimal import Decimal

from lastro.model import feeds, star, tables
from lastro.operators import joins
from lastro.plans import merge, publish, queries
from lastro.sources import frames
from tests.records import load, row
from tests.writes import SHUFFLE_PLAN_NODE, written_plans


def test_fact_build_and_foreign_key_checks_avoid_shuffle(lake, monkeypatch):
    feed = feeds.TRANSFERS
    load(
        lake,
        feed,
        *(row(feed, id_transacao=str(n), at=datetime(2024, 1, n)) for n in (1, 2, 3)),
    )
    merge.update_table(lake, tables.TRANSACTIONS)
    with written_plans() as plans:
        publish.refresh_gold(lake)
    assert [
        SHUFFLE_PLAN_NODE in plan for plan in plans(f"/gold/{star.FACTS.name}/")
    ] == [False]
    (check_plan,) = plans("/findings/")
    assert f"{SHUFFLE_PLAN_NODE}(check_name" not in check_plan

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    for report_df in (
        lake.integrity_report().rows(),
        publish.validate_gold_folders(lake),
    ):
        violations = {name: n for name, n in report_df.collect() if n}
        assert violations == {"fact_orphan_conta": 3, "fact_null_cliente": 3}


def test_stage_comparison_handles_duplicate_rows_and_null_keys(spark):
    def create_facts_df(*pairs):
        rows = [
            (key, "pix", account, None, date.min, 1, Decimal(2))
            for key, account in pairs
        ]
        return spark.createDataFrame(rows, frames.to_ddl(star.FACTS.columns)).coalesce(
            1
        )

    stage_dfs = {
        "first": create_facts_df(("a", None), ("b", "x"), (None, "x")),
        "second": create_facts_df(
            ("a", None), ("a", None), ("b", "y"), ("b", "y"), ("b", "x"), (None, "x")
        ),
        "third": create_facts_df(),
    }
    comparison = queries._compare_stages(star.FACTS, stage_dfs).drop("tabela").collect()
    assert comparison == [
        ("first", 3, 2, 3, 6),
        ("second", 6, 2, 2, 12),
        ("third", 0, 0, 0, 0),
    ]
