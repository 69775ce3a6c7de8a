"""Materialized view of account balances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.functions import money
from lastro.lakehouse import Lakehouse
from lastro.layers.parties import INSTRUMENT_KEY, build_instruments
from lastro.model import tables
from lastro.model.labels import CARD_CHANNEL, PIX_CHANNEL
from lastro.reports import ledger
from lastro.sources import buckets, frames
from lastro.sources.table import Table
from lastro.streaming.views.base import IncrementalAggregateView


class Balances(IncrementalAggregateView):
    """Account balances, derived from running totals per payment instrument (card or account).

    Ledger entries are aggregated by instrument first and then rolled up to accounts, so a purchase
    still counts if its card record arrives late or the card is reassigned to another account.
    """

    name = "balances"
    layout = buckets.layout(
        {
            "canal": "string",
            "instrument": "string",
            "moved": money.TOTAL_TYPE,
            "n_movements": "bigint",
            "last_movement": "timestamp_ntz",
        },
        "instrument",
    )
    combine = {"moved": "sum", "n_movements": "sum", "last_movement": "max"}
    per_account = buckets.layout(
        {
            "id_conta": "string",
            "balance": money.TOTAL_TYPE,
            "n_movements": "bigint",
            "last_movement": "timestamp_ntz",
        },
        "id_conta",
    )

    def aggregate(self, transactions_df: DataFrame) -> DataFrame:
        return (
            ledger.build_ledger_entries(transactions_df)
            .groupBy(*INSTRUMENT_KEY)
            .agg(
                F.sum("amount").alias("moved"),
                F.count("*").alias("n_movements"),
                F.max("timestamp_transacao").alias("last_movement"),
            )
        )

    def stored(self, lake: Lakehouse) -> Table:
        return lake.table(self.layout, "views", "instrument_totals")

    def rows(self, lake: Lakehouse) -> DataFrame:
        return self._balances(lake).rows()

    def update(self, lake: Lakehouse) -> Table:
        inputs = (
            super().update(lake),
            lake.silver(tables.CARDS),
            lake.silver(tables.ACCOUNTS),
        )
        marks = {"input_versions": [table.version for table in inputs]}
        balances = self._balances(lake)
        if marks.items() <= balances.marks.items():
            return balances
        totals_df, cards_df, accounts_df = (table.rows() for table in inputs)

        def recompute_balances(existing_df: DataFrame, ids_df: DataFrame) -> DataFrame:
            updated_df = _aggregate_by_account(
                totals_df, cards_df, accounts_df.join(ids_df, "id_conta", "left_semi")
            )
            return existing_df.join(ids_df, "id_conta", "left_anti").unionByName(
                updated_df
            )

        last_versions = balances.marks.get("input_versions")
        stale_ids_df = (
            _find_stale_accounts(inputs, last_versions)
            if last_versions
            else accounts_df.select("id_conta")
        )
        return buckets.rewrite(balances, stale_ids_df, recompute_balances, marks)

    def _balances(self, lake: Lakehouse) -> Table:
        return lake.table(self.per_account, "views", self.name)


def _find_stale_accounts(
    inputs: Sequence[Table], last_versions: Sequence[int]
) -> DataFrame:
    """Return the IDs of accounts whose totals, cards or record changed since ``last_versions``."""
    totals_df, cards_df, accounts_df = (
        table.changed_rows(table.at(version))
        for table, version in zip(inputs, last_versions)
    )
    card_ids_df = totals_df.where(f"canal = '{CARD_CHANNEL}'").selectExpr(
        "instrument AS id_cartao"
    )
    pix_accounts_df = totals_df.where(f"canal = '{PIX_CHANNEL}'").selectExpr(
        "instrument AS id_conta"
    )
    affected_dfs = (
        inputs[1].rows().join(card_ids_df, "id_cartao", "left_semi"),
        pix_accounts_df,
        cards_df,
        accounts_df,
    )
    return (
        frames.union_by_name(df.select("id_conta") for df in affected_dfs)
        .dropna()
        .distinct()
    )


def _aggregate_by_account(
    totals_df: DataFrame, cards_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    return (
        build_instruments(cards_df, accounts_df, "saldo_inicial")
        .where("account_known")
        .join(totals_df, list(INSTRUMENT_KEY), "left")
        .groupBy("id_conta")
        .agg(
            (money.coalesce_zero(F.max("saldo_inicial")) + money.total("moved")).alias(
                "balance"
            ),
            F.zeroifnull(F.sum("n_movements")).alias("n_movements"),
            F.max("last_movement").alias("last_movement"),
        )
    )
