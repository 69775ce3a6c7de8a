"""Tests that the approximate reports stay within their documented error bounds."""

from lastro.network import queries as network
from lastro.quality import queries as quality
from lastro.reports import queries as reports
from tests.compare import SqlOracle, collect_sorted_rows


def test_heavy_hitters_have_full_recall_and_bounded_count_error(spark, export):
    exact = {row[:2]: row[2:] for row in SqlOracle(export).rows("exact_item_counts")}
    approx = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.approx_heavy_hitters(spark, export))
    }
    assert set(approx) >= {
        item for item, (n, total) in exact.items() if n >= 0.005 * total
    }
    for item, (estimate, n_total) in approx.items():
        n, total = exact[item]
        assert (
            n_total == total
            and n >= 0.004 * total
            and abs(estimate - n) <= 0.001 * total
        )


def test_merchant_matches_have_no_false_positives_and_high_recall(spark, export):
    exact = set(SqlOracle(export).rows("exact_merchant_matches"))
    approx = collect_sorted_rows(network.merchant_name_matches(spark, export))
    assert exact >= set(approx)
    assert len(approx) == len(set(approx)) >= 0.95 * len(exact) > 0
