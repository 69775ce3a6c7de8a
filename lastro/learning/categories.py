"""Predict a purchase's category from its merchant name.

The model is a decision list: each full name and each word votes for its most frequent category,
and the most reliable vote that applies to a name wins. The model is a table, built and applied
with joins, so it scales with the number of merchants.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions import text
from lastro.operators.joins import skew_aware_join, lookup_join, with_scalars

# Minimum support at which a merchant's own majority label takes precedence over word-level votes.
OWN_RECORD = 2


def predict_categories(purchases: DataFrame, cutoff: date) -> DataFrame:
    """Train on the labelled purchases before ``cutoff`` and predict a category for all others."""
    examples = runtime.materialize(
        purchases.selectExpr(
            "id_transacao",
            "categoria",
            "coalesce(estabelecimento, '') AS spelling",
            f"if(data_processamento < DATE '{cutoff}', categoria, NULL) AS label",
        )
    )
    label_counts = examples.groupBy("spelling", "label").agg(F.count("*").alias("n"))
    label_counts = runtime.materialize(
        label_counts.withColumn("name", text.normalise_name("spelling", keep=" "))
    )
    label_counts = label_counts.withColumn("name", F.trim("name"))
    predictions = _predict(
        label_counts.select("spelling", "name").distinct(), label_counts.dropna()
    )
    return skew_aware_join(
        examples.where("label IS NULL"), predictions, "spelling", "id_transacao"
    ).select("id_transacao", "categoria", "predicted_categoria")


def _majority_labels(label_counts: DataFrame, feature_column: str) -> DataFrame:
    """Return each feature value's most frequent label, ``support`` and smoothed ``reliability``."""
    return (
        label_counts.groupBy(feature_column, "label")
        .agg(F.sum("n").alias("n"))
        .groupBy(feature_column)
        .agg(
            F.expr("max(struct(n, label)).label AS label"),
            F.expr("max(n) AS support"),
            F.expr("max(n) / (sum(n) + 1) AS reliability"),
        )
    )


def _predict(merchant_names: DataFrame, training_counts: DataFrame) -> DataFrame:
    words_sql = "explode(array_distinct(split(name, ' +'))) AS word"
    name_labels = _majority_labels(training_counts, "name")
    # Count each word once per merchant, so one large chain cannot dominate a word like "Ltda".
    word_labels = _majority_labels(
        name_labels.selectExpr("label", "1 AS n", words_sql), "word"
    )
    name_votes = merchant_names.join(name_labels, "name", "left").selectExpr(
        "spelling",
        f"struct(support >= {OWN_RECORD} AS sure, reliability, true AS own, label) vote",
    )
    word_votes = lookup_join(
        merchant_names.selectExpr("spelling", words_sql), word_labels, "word", "inner"
    ).selectExpr(
        "spelling", "struct(false AS sure, reliability, false AS own, label) AS vote"
    )
    label_totals = training_counts.groupBy("label").agg(F.sum("n").alias("n"))
    fallback_label = label_totals.selectExpr("max(struct(n, label)).label AS commonest")
    best_votes = (
        name_votes.union(word_votes)
        .groupBy("spelling")
        .agg(F.max("vote").alias("vote"))
    )
    return with_scalars(best_votes, fallback_label).selectExpr(
        "spelling", "coalesce(vote.label, commonest) AS predicted_categoria"
    )
