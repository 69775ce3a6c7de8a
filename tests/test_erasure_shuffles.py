"""Tests that erasure broadcasts the ids regardless of the planner's size estimate."""

from lastro.corrections import erasure
from lastro.lakehouse import Lakehouse
from lastro.model import feeds, tables
from lastro.plans import merge
from tests.records import load, row
from tests.writes import SHUFFLE_PLAN_NODE, written_plans


def test_erasure_redacts_transfers_without_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lake = Lakehouse(session, str(tmp_path), Lakehouse.scratch(session).database)
    feed = feeds.TRANSFERS
    load(lake, feeds.ACCOUNTS, row(feeds.ACCOUNTS, id_conta="a", id_cliente="gone"))
    transfers = (
        row(feed, id_transacao=payee, id_conta_destino=payee, chave_pix_destino="key")
        for payee in "ab"
    )
    load(lake, feed, *transfers)
    merge.merge_pending_loads(lake)
    with written_plans() as plans:
        erasure.erase(lake, session.sql("SELECT 'gone' AS id_cliente"))
    rewrite_plans = plans("/store/bronze/") + plans("/store/silver/")
    assert [SHUFFLE_PLAN_NODE in plan for plan in rewrite_plans] == [False, False]
    pix_keys_df = lake.silver_rows(tables.TRANSACTIONS).select(
        "id_transacao", "chave_pix_destino"
    )
    assert dict(pix_keys_df.collect()) == {"a": None, "b": "key"}
