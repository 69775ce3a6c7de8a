"""Card reports: instalments, invoices, limit exposure and top merchants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions import money
from lastro.functions.clock import month_start
from lastro.layers.silver import active, filter_approved
from lastro.model.labels import CREDIT
from lastro.operators.joins import lookup_join

MAX_INSTALMENTS = 12


def check_instalments(purchases: DataFrame) -> DataFrame:
    """Compute each purchase's instalment, rounding remainder and difference from the source value."""
    computed_instalment = money.instalment_amount("valor_total_transacao", "parcelas")
    return purchases.withColumn("computed_parcela", computed_instalment).selectExpr(
        "id_transacao",
        "parcelas",
        "computed_parcela",
        f"CAST(valor_total_transacao - parcelas * computed_parcela AS {money.TOTAL_TYPE}) AS remainder",
        f"CAST(valor_parcela - computed_parcela AS {money.TOTAL_TYPE}) AS sent_difference",
    )


def compute_monthly_invoices(purchases: DataFrame) -> DataFrame:
    """Compute the amount due per card and month for approved credit purchases, including future months.

    A purchase without a valid instalment plan is due in full in its purchase month. Purchases are
    pre-aggregated by card, month and instalment count before being exploded into billing months.
    """
    has_valid_plan = (
        f"parcelas BETWEEN 1 AND {MAX_INSTALMENTS} AND valor_parcela IS NOT NULL"
    )
    instalment_plans = (
        filter_approved(purchases)
        .where(f"modalidade = '{CREDIT}'")
        .groupBy(
            "id_cartao",
            month_start("data_processamento").alias("bought"),
            F.expr(f"if({has_valid_plan}, parcelas, 1) AS months"),
        )
        .agg(
            F.count("*").alias("n_purchases"),
            F.expr(
                f"sum(if({has_valid_plan}, valor_parcela, valor_total_transacao)) AS monthly"
            ),
        )
    )
    return (
        instalment_plans.selectExpr("*", "explode(sequence(0, months - 1)) AS age")
        .groupBy("id_cartao", F.add_months("bought", "age").alias("month_start"))
        .agg(
            F.sum("n_purchases").alias("n_instalments"),
            money.total("monthly").alias("valor_due"),
            money.sum_if("age > 0", "monthly").alias("valor_carried"),
        )
    )


def compute_limit_exposure(
    cards: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate the granted and used limits of active cards by credit score band and card network."""
    cards_with_limits = active(cards).where(
        "limite_total IS NOT NULL AND limite_disponivel IS NOT NULL"
    )
    score_bands = customers.selectExpr(
        "id_cliente", "floor(score_credito / 100) * 100 AS score_band"
    )
    cards_with_customer = lookup_join(
        cards_with_limits, accounts.select("id_conta", "id_cliente"), "id_conta"
    )
    return (
        lookup_join(cards_with_customer, score_bands, "id_cliente")
        .groupBy("score_band", "bandeira")
        .agg(
            F.count("*").alias("n_cartoes"),
            money.total("limite_total").alias("limit_granted"),
            money.total(F.expr("limite_total - limite_disponivel")).alias("limit_used"),
        )
        .selectExpr(
            "*", "try_divide(double(limit_used), double(limit_granted)) AS utilization"
        )
    )


def rank_top_merchants(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by approved spending per month and category, ignoring blank names."""
    rank_window = Window.partitionBy("month_start", "categoria").orderBy(
        F.desc("valor_total"), "estabelecimento"
    )
    return (
        filter_approved(purchases)
        .where("trim(estabelecimento) <> ''")
        .withColumn("month_start", month_start("data_processamento"))
        .groupBy("month_start", "categoria", "estabelecimento")
        .agg(
            money.total("valor_total_transacao").alias("valor_total"),
            F.count("*").alias("n_transacoes"),
            F.count_distinct("id_cartao").alias("n_cartoes"),
        )
        .select(
            "month_start",
            "categoria",
            F.row_number().over(rank_window).alias("merchant_rank"),
            "estabelecimento",
            "valor_total",
            "n_transacoes",
            "n_cartoes",
        )
        .where(f"merchant_rank <= {top_n}")
    )
