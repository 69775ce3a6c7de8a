"""Tests that the code paths for high-volume and regular payers apply the same scoring formula."""

import math
import random
from collections import Counter

import pytest

from lastro.fraud import anomalies
from tests.writes import written_plans

SCHEMA = (
    "id_transacao long, id_cliente string, canal string, timestamp_transacao timestamp_ntz, "
    "valor double, payer long, amount double, hour long, place long, counterparty long"
)


def test_scores_all_payers_without_materializing_per_payer_value_counts(spark):
    rng = random.Random(1)
    prior_weight = anomalies.PRIOR_WEIGHT
    payers = [0] * 200 + [rng.randrange(1, 1000) for _ in range(3000)]
    hours = rng.choices([None, 1, 2, 3], [1, 6, 3, 1], k=len(payers))
    rows = [
        (transaction_id, None, "pix", None, 1.0, payer, 1.0, hour, None, 7)
        for transaction_id, (payer, hour) in enumerate(zip(payers, hours))
    ]
    with written_plans() as plans:
        scored_df = anomalies.compute_anomaly_scores(
            spark.createDataFrame(rows, SCHEMA)
        )
    assert not any("Expand" in plan for plan in plans(""))

    non_null_pairs = [(payer, hour) for payer, hour in zip(payers, hours) if hour]
    pair_counts, payer_counts, hour_counts = Counter(non_null_pairs), *map(
        Counter, zip(*non_null_pairs)
    )
    surprisal, mean_surprisal = {}, Counter()
    for (payer, hour), n in pair_counts.items():
        smoothed_count = n - 1 + prior_weight * hour_counts[hour] / len(non_null_pairs)
        surprisal[payer, hour] = -math.log2(
            smoothed_count / (payer_counts[payer] - 1 + prior_weight)
        )
        mean_surprisal[payer] += n * surprisal[payer, hour] / payer_counts[payer]
    expected = [
        max(surprisal.get(pair, 0) - mean_surprisal[pair[0]], 0)
        for pair in zip(payers, hours)
    ]
    actual = sorted(
        scored_df.select("id_transacao", "hour_score", "anomaly_score").collect()
    )
    assert [row.hour_score for row in actual] == pytest.approx(expected, abs=1e-8)
    assert all(row.anomaly_score == row.hour_score for row in actual)
