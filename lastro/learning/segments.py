"""Segment customers by the categories of their card purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions.draws import DEFAULT_SEED
from lastro.layers.parties import INSTRUMENT_KEY, payments, totals_with_holder
from lastro.layers.silver import filter_approved
from lastro.operators.clustering import kmeans
from lastro.operators.joins import lookup_join


def count_purchases_by_category(
    purchases: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count approved purchases as ``n`` by customer and category, excluding nulls in either."""
    categorized = payments(filter_approved(purchases)).where("categoria IS NOT NULL")
    card_counts = categorized.groupBy(*INSTRUMENT_KEY, "categoria").count()
    with_customer = totals_with_holder(card_counts, cards, accounts).where(
        "id_cliente IS NOT NULL"
    )
    return with_customer.groupBy("id_cliente", "categoria").agg(
        F.sum("count").alias("n")
    )


def assign_segments(
    counts: DataFrame, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each customer's k-means segment and squared distance to that segment's centroid."""
    counts = runtime.materialize(counts)
    totals = counts.groupBy("id_cliente").agg(F.sum("n").alias("n_purchases"))
    shares = counts.join(totals, "id_cliente").selectExpr(
        "*", "n / n_purchases AS share"
    )
    features = shares.selectExpr(
        "id_cliente AS point", "categoria AS axis", "share AS value"
    )
    assignments = kmeans(features, k, seed).toDF("id_cliente", "segment")
    shares = shares.join(assignments, "id_cliente")
    centroids = (
        shares.groupBy("segment", "categoria")
        .agg(F.sum("share").alias("total"))
        .join(assignments.groupBy("segment").count(), "segment")
        .selectExpr("segment", "categoria", "total / count AS centre")
    )
    centroids = runtime.materialize(centroids)
    # Expanding (share - centre)^2 avoids needing a row for each category a customer never used.
    squared_norms = centroids.groupBy("segment").agg(
        F.expr("sum(centre * centre) AS norm")
    )
    return (
        lookup_join(
            shares, centroids.join(squared_norms, "segment"), ["segment", "categoria"]
        )
        .groupBy("id_cliente", "n_purchases", "segment")
        .agg(
            F.expr(
                "greatest(sum(share * (share - 2 * centre)) + max(norm), 0) AS distance"
            )
        )
    )
