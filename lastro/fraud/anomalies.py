"""Score how anomalous each transaction is relative to its payer's history.

A transaction is compared with the payer's *other* transactions in the same channel on four
features. Each comparison yields a surprisal in bits, and the score is their sum. Channel-wide
statistics act as a prior for payers with little or no history.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro import runtime
from lastro.layers.parties import payments, with_holder
from lastro.operators.joins import (
    IS_BUSY,
    find_hot_keys,
    skew_aware_join,
    flag_hot_keys,
    lookup_join,
)

HOURS_PER_PERIOD = 3
# Maps each categorical feature to the SQL expression that derives it from a transaction.
CATEGORICAL_FEATURES = {
    "hour": f"hour(timestamp_transacao) div {HOURS_PER_PERIOD}",
    "place": "if(id_cartao IS NULL, estado, estado_estabelecimento)",
    "counterparty": "coalesce(id_conta_destino, lower(trim(estabelecimento)))",
}
SCORED_FEATURES = ("amount", *CATEGORICAL_FEATURES)
# Pseudo-count: the channel prior has the same weight as this many of the payer's transactions.
PRIOR_WEIGHT = 5
# Variance floor for log amounts, equivalent to a standard deviation of about 10%.
MIN_VARIANCE = 0.01
# Degrees of freedom of the amount's t distribution; lower values reduce the scores of outliers.
T_DEGREES_OF_FREEDOM = 10
_ROUNDING_TOLERANCE = 1e-9

# Adds named aggregate columns to each row, computed over the rows with the same keys.
_WithTotals = Callable[[DataFrame, Sequence[str], Mapping[str, Column]], DataFrame]


def extract_features(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each transaction with its ``payer`` and feature columns.

    ``place`` is the merchant's state or the payee's home state. If the customer is unknown, the
    card or account is used as the payer. Payers and categorical features are only compared for
    equality, so they are encoded as 64-bit hashes.
    """
    account_states = lookup_join(
        accounts, customers.select("id_cliente", "estado"), "id_cliente"
    )
    payees = account_states.selectExpr("id_conta AS id_conta_destino", "estado")
    payments_df = with_holder(payments(transactions), cards, accounts)
    enriched_df = skew_aware_join(
        payments_df, payees, "id_conta_destino", "id_transacao", counted_in=transactions
    )
    return enriched_df.select(
        "id_transacao",
        "id_cliente",
        "canal",
        "timestamp_transacao",
        "valor",
        F.expr("xxhash64(canal, coalesce(id_cliente, instrument)) AS payer"),
        F.expr("log1p(abs(valor)) AS amount"),
        *(
            F.expr(f"nvl2({sql}, xxhash64({sql}), NULL) AS {name}")
            for name, sql in CATEGORICAL_FEATURES.items()
        ),
    )


def compute_anomaly_scores(features_df: DataFrame) -> DataFrame:
    """Return per-feature scores, their sum as ``anomaly_score`` and the top feature as ``reason``.

    Transactions are shuffled by payer once and scored with window functions. To avoid skew, hot
    payers stay distributed and get the same statistics from aggregations and joins.
    """
    features_df = runtime.materialize(features_df)
    hot_keys = runtime.materialize(find_hot_keys(features_df, ["payer"]))
    rows = _with_priors(flag_hot_keys(features_df, ["payer"], hot_keys), features_df)
    regular_df = _with_surprisals(
        rows.where(~F.col(IS_BUSY)).repartition("payer"), _with_totals_by_window
    )
    hot_df = _with_surprisals(
        runtime.materialize(rows.where(IS_BUSY)), _with_totals_by_join
    )
    scored_df = regular_df.unionByName(hot_df)
    score_columns = [f"{feature}_score" for feature in SCORED_FEATURES]
    score_structs = ", ".join(
        f"struct({feature}_score AS bits, '{feature}' AS name)"
        for feature in SCORED_FEATURES
    )
    return scored_df.fillna(0.0, score_columns).selectExpr(
        "id_transacao",
        "id_cliente",
        "canal",
        "timestamp_transacao",
        "valor",
        *score_columns,
        f"{' + '.join(score_columns)} AS anomaly_score",
        f"if(anomaly_score > 0, greatest({score_structs}).name, NULL) AS reason",
    )


def _with_totals_by_window(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: total.over(window) for name, total in totals.items()}
    )


def _with_totals_by_join(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    totals_df = rows.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return skew_aware_join(rows, totals_df, keys, "id_transacao")


def _with_priors(rows: DataFrame, features_df: DataFrame) -> DataFrame:
    """Add channel priors: amount moments and the relative frequency of each categorical value."""
    channel_stats = features_df.groupBy("canal").agg(
        F.expr(f"{PRIOR_WEIGHT} * avg(amount) AS prior_total"),
        F.expr(f"{PRIOR_WEIGHT} * avg(amount * amount) AS prior_squares"),
        *(
            F.count(feature).alias(f"{feature}_channel")
            for feature in CATEGORICAL_FEATURES
        ),
    )
    rows = skew_aware_join(rows, channel_stats, "canal", "id_transacao")
    for feature in CATEGORICAL_FEATURES:
        value_counts = features_df.groupBy("canal", feature).agg(
            F.count("*").alias(f"{feature}_alike")
        )
        rows = skew_aware_join(
            rows,
            value_counts,
            ["canal", feature],
            "id_transacao",
            counted_in=features_df,
        )
    shares = (
        f"{feature}_alike / nullif({feature}_channel, 0) AS {feature}_share"
        for feature in CATEGORICAL_FEATURES
    )
    return rows.selectExpr(
        *features_df.columns, IS_BUSY, "prior_total", "prior_squares", *shares
    )


def _with_surprisals(rows: DataFrame, with_totals: _WithTotals) -> DataFrame:
    """Add a score per feature. A categorical score is the surprisal in bits above the payer's mean.

    Centering on the payer's mean avoids flagging payers who routinely pay new counterparties.
    """
    for feature in CATEGORICAL_FEATURES:
        rows = with_totals(rows, ["payer", feature], {f"{feature}_same": F.count("*")})
    payer_aggs = {
        "n_own": F.count("*"),
        "total": F.sum("amount"),
        "squares": F.sum(F.col("amount") * F.col("amount")),
        **{f"{feature}_own": F.count(feature) for feature in CATEGORICAL_FEATURES},
    }
    rows = _with_amount_surprisal(with_totals(rows, ["payer"], payer_aggs))
    for feature in CATEGORICAL_FEATURES:
        smoothed_count = f"{feature}_same - 1 + {PRIOR_WEIGHT} * {feature}_share"
        surprisal_sql = (
            f"-log2(({smoothed_count}) / ({feature}_own - 1 + {PRIOR_WEIGHT}))"
        )
        rows = rows.withColumn(f"{feature}_bits", F.expr(surprisal_sql))
    rows = with_totals(
        rows,
        ["payer"],
        {f"{name}_usual": F.avg(f"{name}_bits") for name in CATEGORICAL_FEATURES},
    )
    for feature in CATEGORICAL_FEATURES:
        excess_surprisal = F.col(f"{feature}_bits") - F.col(f"{feature}_usual")
        rows = rows.withColumn(
            f"{feature}_score",
            F.when(excess_surprisal > _ROUNDING_TOLERANCE, excess_surprisal),
        )
    return rows


def _with_amount_surprisal(rows: DataFrame) -> DataFrame:
    """Add the surprisal under a Student's t fit to the payer's other amounts; 0 below the mean."""
    effective_count = f"(n_own - 1 + {PRIOR_WEIGHT})"
    mean_square = f"(squares - amount * amount + prior_squares) / {effective_count}"
    squared_z_score = "pow(greatest(amount - mean, 0), 2) / variance"
    return (
        rows.selectExpr(
            "*", f"(total - amount + prior_total) / {effective_count} AS mean"
        )
        .selectExpr(
            "*", f"greatest({mean_square} - mean * mean, {MIN_VARIANCE}) AS variance"
        )
        .selectExpr(
            *rows.columns,
            f"{(T_DEGREES_OF_FREEDOM + 1) / 2}D * log2(1 + {squared_z_score} / {T_DEGREES_OF_FREEDOM}) AS amount_score",
        )
    )
