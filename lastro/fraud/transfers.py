"""Fraud rules for PIX transfers: shared keys, pass-through transfers, cycles and fund tracing."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions import money
from lastro.functions.clock import to_micros
from lastro.layers.parties import to_payment_legs
from lastro.layers.silver import filter_approved
from lastro.model.labels import ACCOUNT_CLOSED
from lastro.operators.joins import lookup_join
from lastro.operators.ordered import with_lookback
from lastro.operators.paths import find_directed_triangles, temporal_reachability


def find_shared_pix_keys(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return PIX keys, trimmed and lowercased, that resolved to accounts of multiple customers."""
    key_usage = (
        filter_approved(transfers)
        .groupBy(
            F.expr("lower(trim(chave_pix_destino)) AS chave"),
            F.expr("id_conta_destino AS id_conta"),
        )
        .agg(F.count("*").alias("n"), F.max("timestamp_transacao").alias("last_used"))
        .where("chave <> ''")
    )
    account_owners = accounts.where("id_cliente IS NOT NULL").select(
        "id_conta", "id_cliente"
    )
    return (
        lookup_join(key_usage, account_owners, "id_conta", "inner")
        .groupBy("chave")
        .agg(
            F.count_distinct("id_cliente").alias("n_clientes"),
            F.count("*").alias("n_contas"),
            F.sum("n").alias("n_transacoes"),
            F.max("last_used").alias("last_used"),
        )
        .where("n_clientes > 1")
    )


def detect_pass_through_transfers(
    transfers: DataFrame, within: timedelta = timedelta(hours=1), min_percent: int = 90
) -> DataFrame:
    """Return transfers that forward ``min_percent`` to 100% of their account's latest credit.

    The credit must precede the transfer by at most ``within``.
    """
    eligible_transfers = filter_approved(transfers).where(
        "id_conta_origem <> id_conta_destino AND valor_total_transacao > 0"
    )
    preceding_window = (
        Window.partitionBy("instrument", "block")
        .orderBy("tick")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    credit_struct = F.expr(
        "if(direction = 'credit', struct(tick, id_transacao, valor), NULL)"
    )
    return (
        with_lookback(
            to_payment_legs(eligible_transfers), "timestamp_transacao", within
        )
        .where("direction = 'credit' OR NOT is_copy")
        .withColumn("received", F.max(credit_struct).over(preceding_window))
        .where("direction = 'debit'")
        .selectExpr(
            "id_transacao",
            "instrument AS id_conta",
            "received.id_transacao AS incoming_id",
            "received.valor AS valor_in",
            "valor AS valor_out",
            "tick - received.tick AS gap_micros",
        )
        .where(f"gap_micros <= {to_micros(within)}")
        .where(f"valor_out <= valor_in AND 100 * valor_out >= {min_percent} * valor_in")
    )


def detect_transfer_cycles(transfers: DataFrame) -> DataFrame:
    """Return same-day transfer cycles of three accounts, with each cycle's smallest edge total."""
    edge_stats = F.struct(
        F.count("*").alias("n"), money.total("valor_total_transacao").alias("worth")
    )
    daily_edges = (
        filter_approved(transfers)
        .groupBy("data_processamento", "id_conta_origem", "id_conta_destino")
        .agg(edge_stats)
        .toDF("data", "src", "dst", "edge")
    )
    return find_directed_triangles(daily_edges, "data").selectExpr(
        "data",
        "nodes.a AS conta_a",
        "nodes.b AS conta_b",
        "nodes.c AS conta_c",
        "edges[0].n + edges[1].n + edges[2].n AS n_transacoes",
        "array_min(edges.worth) AS least_leg",
    )


def trace_funds_from_closed_accounts(
    transfers: DataFrame, accounts: DataFrame, max_hops: int = 5
) -> DataFrame:
    """Return accounts reachable from closed accounts, with minimum hops and earliest arrival."""
    edges = filter_approved(transfers).selectExpr(
        "id_conta_origem AS src",
        "id_conta_destino AS dst",
        "timestamp_transacao AS time",
    )
    closed_accounts = accounts.where(f"status = {ACCOUNT_CLOSED}").selectExpr(
        "id_conta AS node"
    )
    return temporal_reachability(edges, closed_accounts, max_hops).toDF(
        "id_conta", "min_hops", "earliest_arrival"
    )
