"""Account reports: statements, monthly balances, overdrafts and dormant accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions import money
from lastro.functions.clock import explode_months, month_start
from lastro.layers.parties import INSTRUMENT_KEY, build_instruments, to_payment_legs
from lastro.layers.silver import active, filter_approved
from lastro.model.labels import DEBIT, PIX_CHANNEL
from lastro.operators.joins import skew_aware_join, with_scalars
from lastro.operators.ordered import running_sum, with_time_blocks

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def build_ledger_entries(transactions: DataFrame) -> DataFrame:
    """Return the legs of approved transfers and debit purchases, each with a signed ``amount``.

    Credit purchases are excluded because they are billed on the card's invoice.
    """
    return (
        to_payment_legs(filter_approved(transactions))
        .where(f"canal = '{PIX_CHANNEL}' OR modalidade = '{DEBIT}'")
        .withColumn("amount", F.expr("if(direction = 'debit', -valor, valor)"))
    )


def build_account_movements(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the ledger entries of known accounts, each with its account's opening balance."""
    instruments = build_instruments(cards, accounts, "saldo_inicial").where(
        "account_known"
    )
    return skew_aware_join(
        build_ledger_entries(transactions),
        instruments,
        INSTRUMENT_KEY,
        "id_transacao",
        "inner",
    ).select(
        "id_transacao",
        "direction",
        "id_conta",
        "timestamp_transacao",
        "data",
        "amount",
        "saldo_inicial",
    )


def aggregate_daily_flows(
    transactions: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate ledger entries by instrument and day before joining to accounts, to avoid skew."""
    return (
        build_ledger_entries(transactions)
        .groupBy(*INSTRUMENT_KEY, "data")
        .agg(F.count("*").alias("n_movements"), money.total("amount").alias("amount"))
        .join(
            build_instruments(cards, accounts).where("account_known"),
            list(INSTRUMENT_KEY),
        )
        .select("id_conta", "data", "n_movements", "amount")
    )


def build_statement(movements: DataFrame) -> DataFrame:
    """Return each movement with its account's running balance after that movement."""
    order_columns = ["timestamp_transacao", "id_transacao", "direction"]
    movements_with_blocks = with_time_blocks(
        movements, "id_conta", "timestamp_transacao"
    )
    return running_sum(
        movements_with_blocks, "id_conta", order_columns, "amount", "moved"
    ).selectExpr(
        *movements.drop("saldo_inicial").columns,
        f"CAST(coalesce(saldo_inicial, 0) + moved AS {money.TOTAL_TYPE}) AS balance",
    )


def compute_monthly_balances(
    daily_flows: DataFrame, accounts: DataFrame, date_range: DataFrame
) -> DataFrame:
    """Compute each account's net flow, closing balance and mean daily balance per month in the range.

    A movement affects the balance from its own date through month end, so the mean can be derived
    from day-weighted sums without generating a row per account and day.
    """
    monthly_flows = daily_flows.groupBy(
        "id_conta", month_start("data").alias("month_start")
    ).agg(
        F.sum("n_movements").alias("n_movements"),
        money.total("amount").alias("net_flow"),
        F.expr("sum(amount * day(data)) AS flow_days"),
    )
    account_months = with_scalars(accounts, date_range).select(
        "id_conta",
        money.coalesce_zero("saldo_inicial").alias("initial"),
        "first_day",
        "last_day",
        explode_months("first_day", "last_day").alias("month_start"),
    )
    cumulative_window = (
        Window.partitionBy("id_conta")
        .orderBy("month_start")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        account_months.join(monthly_flows, ["id_conta", "month_start"], "left")
        .withColumn("net_flow", money.coalesce_zero("net_flow"))
        .withColumns(
            {
                "closing": (
                    F.col("initial") + F.sum("net_flow").over(cumulative_window)
                ).cast(money.TOTAL_TYPE),
                "first": F.expr("day(greatest(first_day, month_start))"),
                "last": F.expr("day(least(last_day, last_day(month_start)))"),
            }
        )
        .selectExpr(
            "id_conta",
            "month_start",
            "coalesce(n_movements, 0) AS n_movements",
            "net_flow",
            "closing AS closing_balance",
            "double(closing * (last - first + 1) - (coalesce(flow_days, 0) - net_flow * first))"
            " / (last - first + 1) AS mean_daily_balance",
        )
    )


def find_overdraft_episodes(
    daily_flows: DataFrame, accounts: DataFrame, date_range: DataFrame
) -> DataFrame:
    """Find each account's periods of consecutive days with a negative closing balance.

    The window functions process one row per account and day with balance activity.
    """
    opening_balances = with_scalars(accounts, date_range).selectExpr(
        "id_conta",
        "first_day AS data",
        "coalesce(saldo_inicial, 0) AS amount",
        "struct(coalesce(limite_cheque_especial, 0) AS allowed, last_day) AS terms",
    )
    balance_changes = (
        daily_flows.select("id_conta", "data", "amount")
        .unionByName(
            opening_balances.where("data IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("id_conta", "data")
        .agg(
            F.sum("amount").alias("change"),
            F.max("terms.allowed").alias("allowed"),
            F.max("terms.last_day").alias("last_day"),
        )
    )
    account_window = Window.partitionBy("id_conta").orderBy("data")
    cumulative_window = account_window.rowsBetween(*_CUMULATIVE_FRAME)
    balances = balance_changes.select(
        "id_conta",
        "data",
        F.lead("data").over(account_window).alias("next_change"),
        F.sum("change").over(cumulative_window).cast(money.TOTAL_TYPE).alias("balance"),
        F.max("allowed").over(cumulative_window).alias("allowed"),
        F.max("last_day").over(cumulative_window).alias("last_day"),
    )
    return (
        balances.withColumn(
            "episode", F.expr("count_if(balance >= 0)").over(cumulative_window)
        )
        .where("balance < 0")
        .selectExpr("*", "coalesce(next_change - 1, last_day) AS held_until")
        .groupBy("id_conta", "episode")
        .agg(
            F.min("data").alias("start_date"),
            F.max("held_until").alias("end_date"),
            F.expr("datediff(max(held_until), min(data)) + 1 AS n_days"),
            F.min("balance").alias("lowest_balance"),
            F.expr("bool_or(balance < -allowed) AS over_limit"),
            F.expr("bool_or(next_change IS NULL) AS is_open"),
        )
        .drop("episode")
    )


def find_dormant_accounts(
    transactions: DataFrame,
    cards: DataFrame,
    accounts: DataFrame,
    date_range: DataFrame,
    min_idle_days: int = 30,
) -> DataFrame:
    """Find active accounts never used, or idle for at least ``min_idle_days`` at the end of the range."""
    instrument_activity = (
        to_payment_legs(filter_approved(transactions))
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.max("data").alias("data"))
    )
    last_activity = (
        instrument_activity.join(
            build_instruments(cards, accounts), list(INSTRUMENT_KEY)
        )
        .groupBy("id_conta")
        .agg(F.max("data").alias("last_activity"))
    )
    return (
        with_scalars(
            active(accounts).join(last_activity, "id_conta", "left"), date_range
        )
        .selectExpr(
            "id_conta",
            "id_cliente",
            "last_activity",
            "datediff(last_day, last_activity) idle_days",
        )
        .where(f"idle_days IS NULL OR idle_days >= {min_idle_days}")
    )
