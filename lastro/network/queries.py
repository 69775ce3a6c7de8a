"""Network analysis queries that run against a lakehouse or an export."""

from pyspark.sql import DataFrame, SparkSession

from lastro.bank import open_bank
from lastro.model import feeds
from lastro.network import identities, payments


def _load_payment_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.build_payment_graph(open_bank(spark, data_dir).transfers)


def pix_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by reciprocal PIX transfers."""
    return payments.find_reciprocal_components(_load_payment_graph(spark, data_dir))


def pix_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank centrality in the PIX transfer graph."""
    return payments.compute_centrality(_load_payment_graph(spark, data_dir))


def pix_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of accounts that mostly transfer among themselves."""
    return payments.detect_payment_communities(_load_payment_graph(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customer registrations by shared CPF, email or phone."""
    return identities.resolve_identities(open_bank(spark, data_dir).customers)


def merchant_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match merchant names, since purchases have no merchant ID."""
    return identities.match_merchant_names(
        open_bank(spark, data_dir).bronze(feeds.PURCHASES)
    )
