"""Fraud and audit reports that run against a lakehouse or an export."""

from pyspark.sql import DataFrame, SparkSession

from lastro.bank import open_bank
from lastro.fraud import anomalies, cards, sampling, transfers


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each purchase that is the fifth or later attempt on its card in ten minutes."""
    return cards.detect_bursts(open_bank(spark, data_dir).purchases)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that repeat the same card, merchant and amount within two minutes."""
    return cards.detect_double_charges(open_bank(spark, data_dir).purchases)


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag purchases whose amount is a high outlier for their card."""
    return cards.detect_amount_outliers(open_bank(spark, data_dir).purchases)


def pix_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PIX keys that resolved to multiple customers; each key should have a single owner."""
    bank = open_bank(spark, data_dir)
    return transfers.find_shared_pix_keys(bank.transfers, bank.accounts)


def pix_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transfers that forward 90% or more of their account's latest credit within an hour."""
    return transfers.detect_pass_through_transfers(open_bank(spark, data_dir).transfers)


def pix_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-day transfer cycles between three accounts."""
    return transfers.detect_transfer_cycles(open_bank(spark, data_dir).transfers)


def pix_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from closed accounts through up to five successive transfers."""
    bank = open_bank(spark, data_dir)
    return transfers.trace_funds_from_closed_accounts(bank.transfers, bank.accounts)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to twenty transactions per day, channel and status."""
    return sampling.stratified_sample(open_bank(spark, data_dir).transactions)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction's amount, hour, location and payee are."""
    bank = open_bank(spark, data_dir)
    return anomalies.compute_anomaly_scores(
        anomalies.extract_features(
            bank.transactions, bank.cards, bank.accounts, bank.customers
        )
    )
