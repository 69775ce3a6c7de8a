"""Tests for model accuracy on held-out data and prediction coverage of edge cases."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lastro.bank import open_bank
from lastro.fraud import queries as fraud
from lastro.learning import categories, credit, forecast, queries, segments
from lastro.model import feeds
from lastro.timeline import TRAINING_CUTOFF
from tests.compare import collect_sorted_rows
from tests.records import row, write_export

SCORING_FILTER = f"data_processamento >= DATE '{TRAINING_CUTOFF}'"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_decline_model_meets_auc_and_calibration_thresholds(spark, medium_export):
    scored = to_pandas(queries.decline_prediction(spark, medium_export))
    n_declined = scored.declined.sum()
    u_statistic = (
        scored.probability.rank()[scored.declined].sum()
        - n_declined * (n_declined + 1) / 2
    )
    assert u_statistic / (n_declined * (len(scored) - n_declined)) >= 0.70
    assert scored.probability.mean() == pytest.approx(scored.declined.mean(), abs=0.03)


def test_credit_model_beats_mean_baseline_on_held_out_customers(spark, medium_export):
    labelled = to_pandas(queries.credit_score_regression(spark, medium_export)).dropna()
    training = labelled[~labelled.held_out]
    held_out = labelled[labelled.held_out]

    def rmse(predicted):
        return math.sqrt(((held_out.score_credito - predicted) ** 2).mean())

    assert rmse(held_out.predicted_score) <= 0.9 * rmse(training.score_credito.mean())


def test_credit_model_scores_all_customers_without_holdout_leakage(
    spark, awkward_export
):
    bank = open_bank(spark, awkward_export)

    def predict_scores(customers_df):
        scored_df = credit.predict_credit_scores(customers_df, bank.accounts)
        return dict(scored_df.select("id_cliente", "predicted_score").collect())

    baseline = predict_scores(bank.customers)
    assert len(baseline) == bank.customers.count()
    assert all(300 <= score <= 1000 for score in baseline.values())
    perturbed_score = F.expr(f"if({credit.HOLDOUT_CONDITION}, 300, score_credito)")
    assert predict_scores(
        bank.customers.withColumn("score_credito", perturbed_score)
    ) == pytest.approx(baseline)


@pytest.mark.parametrize("last_category", ["saude", "farmacia"])
def test_each_profile_gets_own_segment_when_fewer_profiles_than_segments(
    spark, last_category
):
    rows = [("a", "saude", 1), ("b", "saude", 4), ("c", last_category, 2)]
    counts_df = spark.createDataFrame(
        rows, "id_cliente string, categoria string, n bigint"
    )
    a, b, c = segments.assign_segments(counts_df).orderBy("id_cliente").collect()
    assert a.segment == b.segment and (a.segment == c.segment) == (
        last_category == "saude"
    )
    assert a.distance == b.distance == c.distance == 0


def test_segmentation_finds_distinct_clusters_regardless_of_category_count(spark):
    rows = [(f"wide {n}", f"common {c}", 1) for n in range(60) for c in range(64)]
    rows += [
        (f"narrow {group} {n}", f"rare {group}", 3)
        for group in range(4)
        for n in range(50)
    ]
    counts_df = spark.createDataFrame(
        rows, "id_cliente string, categoria string, n bigint"
    )
    assignments = collect_sorted_rows(segments.assign_segments(counts_df))
    assert len({segment for _, _, segment, _ in assignments}) == 5
    assert sum(distance for *_, distance in assignments) == pytest.approx(0, abs=1e-9)
    assert (
        collect_sorted_rows(segments.assign_segments(counts_df.repartition(7)))
        == assignments
    )


def test_features_distinguish_very_large_balance_from_missing_account(
    spark, medium_export
):
    bank = open_bank(spark, medium_export)
    ids_expr = "explode(array('rich0', 'richer0', 'without0')) AS id_cliente"
    customers_df = (
        bank.customers.orderBy("id_cliente")
        .limit(1)
        .selectExpr(ids_expr, "* EXCEPT (id_cliente)")
    )
    holdings_df = spark.createDataFrame(
        [("rich0", 0, 900_000), ("richer0", 0, 2_000_000)],
        ["id_cliente", *credit.AMOUNT_COLUMNS],
    )
    features = dict(
        credit._build_examples(customers_df, holdings_df)
        .select("id_cliente", "features")
        .collect()
    )
    balance_index = credit.AMOUNT_COLUMNS.index("saldo_inicial")
    assert (
        features["richer0"].pop(balance_index)
        > features["rich0"].pop(balance_index)
        > 0
    )
    assert features["without0"].pop(balance_index) == 0
    assert features["richer0"] == features["rich0"] != features["without0"]


def test_category_model_meets_accuracy_threshold_after_training_cutoff(
    spark, medium_export
):
    scored = to_pandas(queries.merchant_category_model(spark, medium_export))
    labelled = scored.dropna(subset="categoria")
    assert scored.predicted_categoria.notna().all()
    assert (labelled.categoria == labelled.predicted_categoria).mean() >= 0.85


def test_category_prediction_falls_back_from_name_to_tokens_to_majority_class(spark):
    # The merchant names are fictitious.
    history = [("Farmácia Sol", "farmacia"), ("Farmácia Lua", "farmacia"), (None, None)]
    history += [("Posto Sul", "posto_combustivel")] * 4 + [
        ("Farmácia do Livro", "educacao")
    ] * 2
    expected_labels = {
        "  FARMÁCIA DO LIVRO ": "educacao",
        "Farmacia Nova": "farmacia",
        "Desconhecido": "posto_combustivel",
        None: "posto_combustivel",
    }
    rows = [
        (f"old {n}", *purchase, date(2024, 1, 1)) for n, purchase in enumerate(history)
    ]
    rows += [
        (str(name), name, "never learned", TRAINING_CUTOFF) for name in expected_labels
    ]
    columns = ["id_transacao", "estabelecimento", "categoria", "data_processamento"]
    scored_df = categories.predict_categories(
        spark.createDataFrame(rows, columns), TRAINING_CUTOFF
    )
    expected = {"old 2": "posto_combustivel"} | {
        str(name): label for name, label in expected_labels.items()
    }
    assert dict(scored_df.drop("categoria").collect()) == expected


def test_forecast_error_is_within_tolerance(spark, medium_export):
    daily_volume = to_pandas(queries.daily_volume_forecast(spark, medium_export))
    assert len(daily_volume) == 28
    assert (
        daily_volume.forecast - daily_volume.actual
    ).abs().sum() <= 0.16 * daily_volume.actual.sum()


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    origin = date(2024, 3, 10)
    history_dates = [origin - timedelta(days=lag) for lag in range(28) if lag != 9]
    rows = [(day, "pix", 50 if day.weekday() > 4 else 100) for day in history_dates]
    rows.append((origin + timedelta(days=1), "pix", 10**6))
    summary_df = spark.createDataFrame(
        rows, "data date, canal string, n_transacoes bigint"
    )
    predicted = defaultdict(list)
    for channel, _, _, value in collect_sorted_rows(
        forecast.forecast_volume(summary_df, origin, horizon_days=7)
    ):
        predicted[channel].append(value)
    assert predicted == {"cartao": [0] * 7, "pix": pytest.approx([100] * 5 + [50] * 2)}


def test_oldest_observation_affects_forecast(spark):
    origin = date(2024, 3, 10)

    def forecast_total(oldest_count: int) -> float:
        rows = [
            (origin - timedelta(lag), "pix", n)
            for lag, n in enumerate([100] * 100 + [oldest_count])
        ]
        summary_df = spark.createDataFrame(
            rows, "data date, canal string, n_transacoes bigint"
        )
        return sum(
            day.forecast
            for day in forecast.forecast_volume(summary_df, origin).collect()
        )

    assert forecast_total(100) == pytest.approx(1400)
    assert abs(forecast_total(1000) - 1400) > 10


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    noon = datetime(2024, 1, 10, 12)
    normal = {
        f"usual {n}": {"at": noon + timedelta(n), "valor_total": 90.0 + n}
        for n in range(30)
    }
    anomalies = {
        "amount": {"valor_total": 9000.0},
        "hour": {"at": noon.replace(hour=3)},
        "place": {"estado_estabelecimento": "AM"},
        "counterparty": {"estabelecimento": "Joalheria Exemplo"},
    }
    overrides = normal | anomalies
    history = {feed: [row(feed)] for feed in feeds.ALL_FEEDS}
    history[feeds.PURCHASES] = [
        row(feeds.PURCHASES, id_transacao=n, **overrides[n]) for n in overrides
    ]
    scored_df = fraud.transaction_anomaly_scores(spark, write_export(tmp_path, history))
    top_rows = scored_df.orderBy(F.desc("anomaly_score")).take(len(anomalies))
    assert {r.id_transacao: r.reason for r in top_rows} == {n: n for n in anomalies}
