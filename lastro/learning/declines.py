"""Predict the probability that a card purchase is declined."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.model.labels import DECLINED, PENDING
from lastro.operators.joins import skew_aware_join

_LOG_AMOUNT = "log1p(abs(valor_total_transacao))"

# Numeric features are used as is, and string features are one-hot encoded. Log features are rounded
# to steps of about 10% to limit the number of distinct feature combinations.
FEATURES = {
    "log_amount": f"round({_LOG_AMOUNT}, 1)",
    "log_share_of_limit": f"if(limite_total > 0, round({_LOG_AMOUNT} - ln(limite_total), 1), 0)",
    "has_limit": "if(limite_total > 0, 1D, 0D)",
    "time_of_day": "string(hour(timestamp_transacao) div 3)",
    "category": "categoria",
}
# Feature hashing bounds the model size regardless of the number of categories.
_NUM_HASH_FEATURES = 4096


def predict_decline_probabilities(
    purchases: DataFrame, cards: DataFrame, cutoff: date
) -> DataFrame:
    """Fit a logistic regression to the settled purchases before ``cutoff``, and score the rest.

    Training makes many passes over its input, so identical examples are aggregated into one row
    weighted by their count.
    """
    card_limits = cards.select("id_cartao", "limite_total")
    settled = purchases.where(f"status <> {PENDING}")
    examples, (n_training,) = runtime.materialize_and_measure(
        skew_aware_join(settled, card_limits, "id_cartao", "id_transacao").selectExpr(
            "id_transacao",
            f"status = {DECLINED} AS declined",
            f"data_processamento < DATE '{cutoff}' AS is_training",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        ),
        F.count_if("is_training"),
    )
    scoring_df = examples.where("NOT is_training")
    if not n_training:
        return scoring_df.selectExpr("id_transacao", "declined", "0.5D AS probability")
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    training_groups = examples.where("is_training").groupBy(
        F.expr("double(declined) AS label"), *FEATURES
    )
    model = _fit_model(hasher.transform(runtime.materialize(training_groups.count())))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(hasher.transform(scoring_df)).select(
        "id_transacao", "declined", probability
    )


def _fit_model(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model, save it to scratch storage and return the reloaded copy.

    A freshly fitted model references the SparkSession through its training summary, and the session
    cannot be serialized for the scoring tasks.
    """
    model_path = runtime.new_scratch_path(training_df.sparkSession, "decline-model")
    LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="count").fit(
        training_df
    ).save(model_path)
    return LogisticRegressionModel.load(model_path)
