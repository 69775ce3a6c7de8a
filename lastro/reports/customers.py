"""Customer reports: holdings and spending, RFM scores, cohort retention and active customers.

``fact_totals`` arguments are the output of :func:`lastro.layers.gold.aggregate_facts`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions import money
from lastro.functions.clock import explode_months, month_start, calendar_months_between
from lastro.layers.parties import INSTRUMENT_KEY, build_instruments, to_payment_legs
from lastro.layers.silver import filter_approved
from lastro.model.labels import CARD_CHANNEL, PIX_CHANNEL
from lastro.operators.joins import lookup_join, with_scalars
from lastro.operators.ordered import cumulative_value_counts

SCORE_LEVELS = 5
ACTIVITY_WINDOWS = (1, 7, 30)
# 2**14 registers give a relative standard error of about 0.8%.
_HLL_PRECISION_BITS = 14

_IS_PIX = f"canal = '{PIX_CHANNEL}'"
_IS_CARD = f"canal = '{CARD_CHANNEL}'"


def _filter_approved_with_customer(fact_totals: DataFrame) -> DataFrame:
    return filter_approved(fact_totals).where("id_cliente IS NOT NULL")


def build_customer_overview(
    customers: DataFrame, accounts: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build one row per customer with holdings, approved inflows and outflows, and top category."""
    instruments = build_instruments(cards, accounts).where("id_cliente IS NOT NULL")
    holdings = instruments.groupBy("id_cliente").agg(
        F.expr(f"count_if({_IS_PIX}) AS n_contas"),
        F.expr(f"count_if({_IS_CARD}) AS n_cartoes"),
    )
    instrument_totals = (
        to_payment_legs(filter_approved(transactions))
        .groupBy(*INSTRUMENT_KEY, "categoria")
        .agg(
            money.sum_if(f"{_IS_PIX} AND direction = 'debit'", "valor").alias(
                "pix_sent"
            ),
            money.sum_if("direction = 'credit'", "valor").alias("pix_received"),
            money.sum_if(_IS_CARD, "valor").alias("card_spend"),
            F.max("data").alias("last_activity"),
        )
    )
    amount_columns = ("pix_sent", "pix_received", "card_spend")
    agg_exprs = [F.sum(column).alias(column) for column in amount_columns]
    agg_exprs.append(F.max("last_activity").alias("last_activity"))
    totals_with_customer = instrument_totals.join(instruments, list(INSTRUMENT_KEY))
    category_totals = totals_with_customer.groupBy("id_cliente", "categoria").agg(
        *agg_exprs
    )
    activity = category_totals.groupBy("id_cliente").agg(
        *agg_exprs,
        F.expr(
            "min(struct(-card_spend, categoria)) FILTER (WHERE categoria IS NOT NULL) AS top"
        ),
    )
    return (
        customers.join(holdings, "id_cliente", "left")
        .join(activity, "id_cliente", "left")
        .select(
            "id_cliente",
            F.expr("coalesce(n_contas, 0) AS n_contas"),
            F.expr("coalesce(n_cartoes, 0) AS n_cartoes"),
            *(money.coalesce_zero(column).alias(column) for column in amount_columns),
            "last_activity",
            F.expr("top.categoria AS top_categoria"),
        )
    )


def compute_rfm_scores(fact_totals: DataFrame) -> DataFrame:
    """Score paying customers from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is based on the share of customers with a strictly lower value. Ranks are exact and
    computed from counts per distinct value to avoid a global sort.
    """
    grouped_by_customer = _filter_approved_with_customer(fact_totals).groupBy(
        "id_cliente"
    )
    rfm_metrics, (n_customers, latest_day) = runtime.materialize_and_measure(
        grouped_by_customer.agg(
            F.expr("unix_date(max(data)) AS last_day"),
            F.sum("n_transacoes").alias("frequency"),
            money.total("valor").alias("monetary"),
        ),
        F.count("*"),
        F.max("last_day"),
    )
    metric_by_score = {
        "r_score": "last_day",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    stack_args = ", ".join(
        f"'{score}', CAST({metric} AS {money.TOTAL_TYPE})"
        for score, metric in metric_by_score.items()
    )
    unpivoted_metrics = rfm_metrics.selectExpr(
        "*", f"stack({len(metric_by_score)}, {stack_args}) AS (score, value)"
    )
    level_expr = (
        f"int(1 + {SCORE_LEVELS} * (n_at_most - n_equal) div {n_customers}) AS level"
    )
    score_levels = cumulative_value_counts(
        unpivoted_metrics, "score", "value"
    ).selectExpr("score", "value", level_expr)
    recency_days = (
        (F.lit(latest_day) - F.col("last_day")).cast("int").alias("recency_days")
    )
    return (
        lookup_join(unpivoted_metrics, score_levels, ["score", "value"], "inner")
        .groupBy("id_cliente", recency_days, "frequency", "monetary")
        .agg(
            *(
                F.expr(f"max(level) FILTER (WHERE score = '{score}') {score}")
                for score in metric_by_score
            )
        )
    )


def compute_cohort_retention(
    customers: DataFrame, fact_totals: DataFrame, date_range: DataFrame
) -> DataFrame:
    """Compute the share of each sign-up cohort that paid in each month of the range since sign-up."""
    customer_cohorts = customers.where("data_cadastro IS NOT NULL").select(
        "id_cliente", month_start("data_cadastro").alias("cohort_month")
    )
    active_counts = (
        _filter_approved_with_customer(fact_totals)
        .select("id_cliente", month_start("data").alias("month_start"))
        .distinct()
        .join(customer_cohorts, "id_cliente")
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("n_active"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        with_scalars(cohort_sizes, date_range)
        .withColumn("month_start", explode_months("first_day", "last_day"))
        .where("month_start >= cohort_month")
        .join(active_counts, ["cohort_month", "month_start"], "left")
        .select(
            "cohort_month",
            "month_start",
            calendar_months_between("cohort_month", "month_start").alias(
                "months_since"
            ),
            "cohort_size",
            F.expr("coalesce(n_active, 0) AS n_active"),
            F.expr("coalesce(n_active, 0) / cohort_size AS retention"),
        )
    )


def estimate_active_customers(fact_totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate each day's distinct paying customers over trailing 1-, 7- and 30-day windows.

    Daily totals are reduced once to a HyperLogLog sketch per day; the windows merge those sketches.
    """
    daily_sketches = (
        _filter_approved_with_customer(fact_totals)
        .groupBy("data")
        # Hash the ID because HLL sketches ignore empty strings.
        .agg(
            F.sum("n_transacoes"),
            F.hll_sketch_agg(F.xxhash64("id_cliente"), _HLL_PRECISION_BITS),
        )
        .toDF("day", "n", "sketch")
    )
    exploded_sketches = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(ACTIVITY_WINDOWS) - 1})) AS age"
    )
    estimate_exprs = (
        f"coalesce(hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})), 0)"
        f" AS active_{days}d"
        for days in ACTIVITY_WINDOWS
    )
    return (
        calendar.join(
            exploded_sketches.selectExpr("*", "day + age AS data"), "data", "left"
        )
        .groupBy("data")
        .agg(
            F.expr("sum(if(age = 0, n, 0)) AS n_transacoes"),
            *map(F.expr, estimate_exprs),
        )
    )
