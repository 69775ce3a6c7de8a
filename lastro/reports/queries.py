"""Business report queries that run against a lakehouse or an export."""

from pyspark.sql import DataFrame, SparkSession

from lastro.bank import Bank, open_bank
from lastro.layers import gold, silver
from lastro.model import feeds
from lastro.reports import cards, customers, ledger, volumes


def _get_fact_totals(bank: Bank, period: gold.Period) -> DataFrame:
    return gold.aggregate_facts(bank.transactions, bank.cards, bank.accounts, period)


def _get_daily_flows(bank: Bank) -> DataFrame:
    return ledger.aggregate_daily_flows(bank.transactions, bank.cards, bank.accounts)


def _get_date_span(bank: Bank) -> DataFrame:
    return gold.get_date_range(bank.transactions)


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account's movements with a running balance."""
    bank = open_bank(spark, data_dir)
    return ledger.build_statement(
        ledger.build_account_movements(bank.transactions, bank.cards, bank.accounts)
    )


def account_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's net flow, closing balance and mean daily balance per month."""
    bank = open_bank(spark, data_dir)
    return ledger.compute_monthly_balances(
        _get_daily_flows(bank), bank.accounts, _get_date_span(bank)
    )


def overdraft_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which accounts were overdrawn, flagging those over the overdraft limit."""
    bank = open_bank(spark, data_dir)
    return ledger.find_overdraft_episodes(
        _get_daily_flows(bank), bank.accounts, _get_date_span(bank)
    )


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active accounts with no approved transactions in the last 30 days."""
    bank = open_bank(spark, data_dir)
    return ledger.find_dormant_accounts(
        bank.transactions, bank.cards, bank.accounts, _get_date_span(bank)
    )


def installment_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each purchase's instalment amount and compare it with the source value."""
    return cards.check_instalments(open_bank(spark, data_dir).purchases)


def card_monthly_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the instalments due per card and month, including future months."""
    return cards.compute_monthly_invoices(open_bank(spark, data_dir).purchases)


def card_limit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report granted and used card limits by credit score band and card network."""
    bank = open_bank(spark, data_dir)
    return cards.compute_limit_exposure(bank.cards, bank.accounts, bank.customers)


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 merchants by approved spending in each month and category."""
    return cards.rank_top_merchants(open_bank(spark, data_dir).purchases)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's accounts, cards, PIX transfers, card spending and top category."""
    bank = open_bank(spark, data_dir)
    return customers.build_customer_overview(
        bank.customers, bank.accounts, bank.cards, bank.transactions
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying customer on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        _get_fact_totals(open_bank(spark, data_dir), "year")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention, the share of customers who paid, for each sign-up cohort."""
    bank = open_bank(spark, data_dir)
    return customers.compute_cohort_retention(
        bank.customers, _get_fact_totals(bank, "month"), _get_date_span(bank)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and monthly active customers as of every day."""
    bank = open_bank(spark, data_dir)
    return customers.estimate_active_customers(
        _get_fact_totals(bank, "day"), gold.build_date_dimension(_get_date_span(bank))
    )


def gold_monthly_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, approval rate and customers by month, channel and state, with subtotals."""
    bank = open_bank(spark, data_dir)
    return volumes.build_monthly_cube(_get_fact_totals(bank, "month"), bank.customers)


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily card spending by category, with a 7-day moving average and week-over-week change."""
    bank = open_bank(spark, data_dir)
    return volumes.compute_category_trend(
        silver.filter_by_feed(bank.transactions, feeds.PURCHASES), _get_date_span(bank)
    )


def pix_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum approved PIX transfers by payer state and payee state."""
    bank = open_bank(spark, data_dir)
    return volumes.compute_state_flows(bank.transfers, bank.accounts, bank.customers)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of approved amounts by month, channel and category."""
    return volumes.estimate_amount_quantiles(open_bank(spark, data_dir).transactions)
