"""Data quality queries that run against a lakehouse or an export."""

from pyspark.sql import DataFrame, SparkSession

from lastro.bank import open_bank
from lastro.model import tables
from lastro.quality import deliveries, faults, profiles


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types in pending landing files with each feed's expected schema."""
    return profiles.detect_schema_drift(open_bank(spark, data_dir).waiting_files())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bronze column's null, blank and distinct counts and maximum string length."""
    return profiles.profile_columns(open_bank(spark, data_dir).history())


def bronze_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, rows, new keys and reloaded files in each bronze load."""
    return profiles.audit_loads(open_bank(spark, data_dir).history())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards, merchants and payees that account for about 0.5% or more of a raw feed."""
    return profiles.find_heavy_hitters(
        open_bank(spark, data_dir).history(tables.TRANSACTIONS)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of ingestion lag, in days, for each day's transactions."""
    return deliveries.summarize_arrival_delays(open_bank(spark, data_dir).transactions)


def resent_transaction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions resent with a status or amount that was never applied to silver."""
    return deliveries.find_conflicting_resends(
        open_bank(spark, data_dir).versions(tables.TRANSACTIONS)
    )


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing transactions from the gaps in each day's ID sequence."""
    return deliveries.find_id_gaps(
        open_bank(spark, data_dir).history(tables.TRANSACTIONS)
    )


def restated_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how daily approved totals would change if resent transactions were applied."""
    return deliveries.compute_restated_totals(
        open_bank(spark, data_dir).versions(tables.TRANSACTIONS)
    )


def landing_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending landing files that duplicate an earlier file under a different name."""
    return deliveries.find_duplicate_files(open_bank(spark, data_dir).waiting_files())


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually long gaps between each feed's loads."""
    return deliveries.find_delivery_gaps(open_bank(spark, data_dir).history())


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily validation errors per column, separating format errors from unrecoverable values."""
    return faults.summarize_validation_errors(open_bank(spark, data_dir).history())


def late_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers, accounts and cards that were referenced before they were ingested."""
    bank = open_bank(spark, data_dir)
    return faults.find_late_master_data(
        {table: bank.versions(table) for table in tables.ALL}
    )
