"""Predict credit scores from customer and account features."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro import runtime

LOWEST_SCORE, HIGHEST_SCORE = 300, 1000
# Customers whose id ends in these digits are held out of training for model evaluation.
HOLDOUT_CONDITION = "right(id_cliente, 1) IN ('0', '5')"

AMOUNT_COLUMNS = ("limite_cheque_especial", "saldo_inicial")
DATE_COLUMNS = ("data_nascimento", "data_cadastro")
# Features grow logarithmically well above these scales, so that outliers do not distort the fit.
AMOUNT_SCALE = 40_000
YEARS_SCALE = 50


def predict_credit_scores(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Predict every customer's score with ridge regression, alongside the recorded score."""
    examples, (n_training,) = runtime.materialize_and_measure(
        _build_examples(customers, accounts), F.count("label")
    )
    if n_training:
        examples = examples.withColumn("features", array_to_vector(F.col("features")))
        model = LinearRegression(regParam=1.0).fit(examples.where("label IS NOT NULL"))
        predictions = model.transform(examples)
    else:
        predictions = examples.withColumn(
            "prediction", F.lit((LOWEST_SCORE + HIGHEST_SCORE) / 2)
        )
    return predictions.select(
        "id_cliente",
        "score_credito",
        "held_out",
        _clamp_score("prediction").alias("predicted_score"),
    )


def _build_examples(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build each customer's ``features`` and ``label``, which is null outside the training set."""
    account_features = accounts.groupBy("id_cliente").agg(
        *(_mean_root_amount(name).alias(name) for name in AMOUNT_COLUMNS)
    )
    ages = [_scaled_years_since(date_column) for date_column in DATE_COLUMNS]
    base_features = [*map(F.col, AMOUNT_COLUMNS), *ages]
    features = [
        *(F.zeroifnull(feature) for feature in base_features),
        *(feature.isNull().cast("double") for feature in base_features),
        # Interaction terms: dates are more predictive for customers who have no account.
        *(F.zeroifnull(F.when(F.isnull("saldo_inicial"), age)) for age in ages),
    ]
    held_out = F.expr(HOLDOUT_CONDITION)
    label = F.when(
        ~held_out & F.isnotnull("score_credito"), _clamp_score("score_credito")
    )
    return customers.join(account_features, "id_cliente", "left").select(
        "id_cliente",
        "score_credito",
        held_out.alias("held_out"),
        label.alias("label"),
        F.array(features).alias("features"),
    )


def _mean_root_amount(amount_column: str) -> Column:
    """Average the asinh of scaled square roots, so that large amounts do not dominate the fit."""
    return F.avg(F.asinh(F.sqrt(F.abs(amount_column) / float(AMOUNT_SCALE))))


def _scaled_years_since(date_column: str) -> Column:
    years = F.datediff(F.to_date("timestamp_ingestao"), date_column) / 365.25
    return F.asinh(years / YEARS_SCALE)


def _clamp_score(score_column: str) -> Column:
    return F.least(
        F.greatest(score_column, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
    ).cast("double")
