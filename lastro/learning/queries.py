"""Queries that train and apply each model in a single call, for a lakehouse or an export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.bank import open_bank
from lastro.layers import gold
from lastro.learning import categories, credit, declines, forecast, segments
from lastro.timeline import FORECAST_ORIGIN, TRAINING_CUTOFF


def decline_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each purchase's decline probability from amount, hour, category and card limit."""
    bank = open_bank(spark, data_dir)
    return declines.predict_decline_probabilities(bank.purchases, bank.cards, cutoff)


def credit_score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every customer's credit score from age, tenure, balances and overdraft limits."""
    bank = open_bank(spark, data_dir)
    return credit.predict_credit_scores(bank.customers, bank.accounts)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cardholders into five segments by their mix of purchase categories."""
    bank = open_bank(spark, data_dir)
    return segments.assign_segments(
        segments.count_purchases_by_category(bank.purchases, bank.cards, bank.accounts)
    )


def merchant_category_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category for new and uncategorized purchases from the merchant name."""
    return categories.predict_categories(open_bank(spark, data_dir).purchases, cutoff)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast each channel's approvals for two weeks after ``origin``, alongside the actuals."""
    summary = gold.daily_summary(
        open_bank(spark, data_dir).payments(*gold.SUMMARY_INPUT_COLUMNS)
    )
    return forecast.forecast_volume(summary, origin)
