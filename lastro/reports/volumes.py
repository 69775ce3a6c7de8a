"""Payment volume reports by period, channel, category and state."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions import money
from lastro.functions.clock import explode_days, month_start
from lastro.layers.parties import payments
from lastro.layers.silver import filter_approved
from lastro.model import star
from lastro.model.labels import APPROVED, DECLINED
from lastro.model.star import GoldTable
from lastro.operators.joins import lookup_join, with_scalars

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Maximum rank error of the approximate quantiles, as a fraction of the group size.
_RANK_ERROR = 0.0001

_IS_APPROVED = f"status = {APPROVED}"


def summarize_star_schema(gold_tables: Mapping[GoldTable, DataFrame]) -> DataFrame:
    """Aggregate facts by month, channel, account type and customer state, using null for unknowns."""
    facts = lookup_join(
        gold_tables[star.FACTS],
        gold_tables[star.CALENDAR].select("data", "ano", "mes"),
        "data",
    )
    monthly_totals = facts.groupBy("ano", "mes", "canal", "id_conta", "id_cliente").agg(
        F.count("*").alias("n_transacoes"),
        F.expr(f"count_if({_IS_APPROVED}) AS n_approved"),
        money.sum_if(_IS_APPROVED, "valor").alias("valor_approved"),
    )
    totals_with_account_type = lookup_join(
        monthly_totals,
        gold_tables[star.ACCOUNTS].select("id_conta", "tipo_conta"),
        "id_conta",
    )
    return (
        lookup_join(
            totals_with_account_type,
            gold_tables[star.CUSTOMERS].select("id_cliente", "estado"),
            "id_cliente",
        )
        .groupBy("ano", "mes", "canal", "tipo_conta", "estado")
        .agg(
            F.sum("n_transacoes").alias("n_transacoes"),
            F.sum("n_approved").alias("n_approved"),
            money.total("valor_approved").alias("valor_approved"),
        )
    )


def build_monthly_cube(fact_totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate volumes by month, channel and state, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: month (4), channel (2) and state (1).
    Fact totals are pre-aggregated by customer, month and channel so the cube expands fewer rows.
    """
    month = month_start("data").alias("month_start")
    customer_totals = fact_totals.groupBy(month, "canal", "id_cliente").agg(
        F.sum("n_transacoes").alias("attempts"),
        F.expr(f"sum(if({_IS_APPROVED}, n_transacoes, 0)) AS approvals"),
        F.expr(f"sum(if(status = {DECLINED}, n_transacoes, 0)) AS declines"),
        money.sum_if(_IS_APPROVED, "valor").alias("valor"),
    )
    return (
        lookup_join(
            customer_totals, customers.select("id_cliente", "estado"), "id_cliente"
        )
        .cube("month_start", "canal", "estado")
        .agg(
            F.expr("int(grouping_id()) AS rollup_level"),
            F.sum("attempts").alias("n_transacoes"),
            F.sum("approvals").alias("n_approved"),
            F.sum("declines").alias("n_declined"),
            money.total("valor").alias("valor_approved"),
            F.expr("sum(approvals) / sum(attempts) AS approval_rate"),
            F.count_distinct("id_cliente").alias("n_clientes"),
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def compute_category_trend(purchases: DataFrame, date_range: DataFrame) -> DataFrame:
    """Compute approved spending per category for every day in the range.

    Each row includes the 7-day moving average and the week-over-week change.
    """
    category_spending = (
        filter_approved(purchases)
        .groupBy("categoria", "data_processamento")
        .agg(money.total("valor_total_transacao").alias("valor"))
        .groupBy("categoria")
        # The collected map is bounded to one entry per day.
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(data_processamento, valor))) AS by_day"
            )
        )
    )
    category_window = Window.partitionBy("categoria").orderBy("data")
    trailing_7d_window = category_window.rowsBetween(-6, 0)
    return (
        with_scalars(category_spending, date_range)
        .withColumn("data", explode_days("first_day", "last_day"))
        .select(
            "categoria",
            "data",
            money.coalesce_zero(F.expr("by_day[data]")).alias("valor_total"),
        )
        .withColumns(
            {
                "mean_7d": F.sum("valor_total").over(trailing_7d_window).cast("double")
                / F.count("*").over(trailing_7d_window),
                "earlier": F.lag("valor_total", 7).over(category_window),
            }
        )
        .selectExpr(
            "* EXCEPT (earlier)",
            "try_divide(double(valor_total - earlier), double(earlier)) AS week_change",
        )
    )


def compute_state_flows(
    transfers: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute gross and net approved PIX flows between the home states of payers and payees.

    Transfers are pre-aggregated before each join to avoid skew, so a high-volume payee contributes
    only one row per origin state.
    """
    accounts_with_state = lookup_join(
        accounts, customers.select("id_cliente", "estado"), "id_cliente"
    )
    agg_exprs = (
        F.sum("n_transacoes").alias("n_transacoes"),
        money.total("valor_total").alias("valor_total"),
    )

    def with_state(flows: DataFrame, side: str) -> DataFrame:
        state_lookup = accounts_with_state.selectExpr(
            f"id_conta AS id_conta_{side}", f"estado AS estado_{side}"
        )
        return lookup_join(flows, state_lookup, f"id_conta_{side}")

    flows = (
        filter_approved(transfers)
        .selectExpr("*", "1 AS n_transacoes", "valor_total_transacao AS valor_total")
        .groupBy("id_conta_origem", "id_conta_destino")
        .agg(*agg_exprs)
    )
    flows = (
        with_state(flows, "origem")
        .groupBy("estado_origem", "id_conta_destino")
        .agg(*agg_exprs)
    )
    flows = (
        with_state(flows, "destino")
        .groupBy("estado_origem", "estado_destino")
        .agg(*agg_exprs)
    )
    state_pair_key = "sort_array(array(estado_origem, estado_destino))"
    pair_total_expr = f"sum(valor_total) OVER (PARTITION BY {state_pair_key})"
    net_flow_expr = (
        f"if(estado_origem <=> estado_destino, 0, 2 * valor_total - {pair_total_expr})"
    )
    return flows.selectExpr(
        "*", f"CAST({net_flow_expr} AS {money.TOTAL_TYPE}) AS net_valor"
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of approved amounts by month, channel and category."""
    approx_quantiles = F.percentile_approx(
        "valor", list(QUANTILES.values()), int(1 / _RANK_ERROR)
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return (
        payments(filter_approved(transactions))
        .groupBy(month_start("data").alias("month_start"), "canal", "categoria")
        .agg(F.count("*").alias("n_transacoes"), approx_quantiles.alias("quantiles"))
        .selectExpr("* EXCEPT (quantiles)", *quantile_exprs)
    )
