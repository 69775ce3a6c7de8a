"""Tests that compare order-dependent operators with pure-Python references on skewed data."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from lastro.operators import ordered
from tests.compare import collect_sorted_rows

START = datetime(2024, 3, 10)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return (id, key, time, amount) rows, with enough keys that not all are split into blocks."""
    rng = Random(1)
    keys = ["hot"] * 100 + [f"key {i}" for i in range(200)]
    times = [START + timedelta(seconds=150 * step) for step in range(200)]
    amounts = [None, 0, *range(-50, 50), 10**12]
    return [
        (event_id, *map(rng.choice, (keys, times, amounts))) for event_id in range(3000)
    ]


@pytest.fixture(scope="module")
def frame(spark, events):
    return spark.createDataFrame(
        events, "id int, key string, time timestamp_ntz, amount bigint"
    )


def group_events_by_key(events) -> dict[str, list[tuple]]:
    """Return the sorted (time, id, amount) tuples for each key."""
    groups = defaultdict(list)
    for event_id, key, time, amount in events:
        groups[key].append((time, event_id, amount))
    return {key: sorted(rows) for key, rows in groups.items()}


def test_only_hot_keys_are_split_and_block_size_is_bounded(frame):
    block_counts_df = (
        ordered.with_time_blocks(frame, "key", "time")
        .groupBy("key", ordered.BLOCK_COLUMN)
        .count()
    )
    sizes = block_counts_df.collect()
    assert max(size for _, _, size in sizes) < 50
    assert any(block is None for _, block, _ in sizes)


def test_running_sum_accumulates_across_blocks(frame, events):
    expected = []
    for rows in group_events_by_key(events).values():
        total = None
        for _, event_id, amount in rows:
            total = total if amount is None else amount + (total or 0)
            expected.append((event_id, total))
    blocked_df = ordered.with_time_blocks(frame, "key", "time")
    totals_df = ordered.running_sum(
        blocked_df, "key", ["time", "id"], "amount", "total"
    )
    assert collect_sorted_rows(totals_df.select("id", "total")) == sorted(expected)


def test_as_of_join_matches_latest_version_at_or_before_each_event(
    spark, frame, events
):
    versions = {(key, time): amount for _, key, time, amount in events[::17]}

    def get_version_as_of(key, time):
        since = max(
            (ts for version_key, ts in versions if version_key == key and ts <= time),
            default=None,
        )
        return since, versions.get((key, since))

    version_rows = [(*version, value) for version, value in versions.items()]
    versions_df = spark.createDataFrame(
        version_rows, "key string, since timestamp_ntz, value bigint"
    )
    null_key_event = (-1, None, START + timedelta(days=1), 0)
    events_df = frame.union(spark.createDataFrame([null_key_event], frame.schema))
    joined_df = ordered.as_of_join(
        events_df, versions_df, "key", "time", "since"
    ).select("id", "since", "value")
    assert collect_sorted_rows(joined_df) == [
        (n, *get_version_as_of(key, time))
        for n, key, time, _ in [null_key_event, *events]
    ]


def test_quantiles_and_ranks_are_exact(frame, events):
    probabilities = {"low": 0.25, "middle": 0.5, "top": 1.0}
    expected_quantiles, expected_ranks = [], set()
    for key, rows in sorted(group_events_by_key(events).items()):
        values = sorted(amount for _, _, amount in rows if amount is not None)
        quantile_values = (
            values[math.ceil(p * len(values)) - 1] for p in probabilities.values()
        )
        expected_quantiles.append((key, len(values), *quantile_values))
        expected_ranks |= {
            (key, v, values.count(v), sum(other <= v for other in values))
            for v in values
        }
    non_null_df = frame.dropna()
    assert (
        collect_sorted_rows(
            ordered.exact_quantiles(non_null_df, "key", "amount", probabilities)
        )
        == expected_quantiles
    )
    assert collect_sorted_rows(
        ordered.cumulative_value_counts(non_null_df, "key", "amount")
    ) == sorted(expected_ranks)


def test_intervals_merge_up_to_max_gap_inclusive(frame, events):
    max_gap = timedelta(seconds=150)
    expected = []
    for key, rows in sorted(group_events_by_key(events).items()):
        merged = []
        for start, event_id, _ in rows:
            end = start + max_gap * 3 * (event_id % 50 == 0)
            if merged and start - merged[-1][2] <= max_gap:
                _, prev_start, prev_end, n = merged.pop()
                merged.append((key, prev_start, max(prev_end, end), n + 1))
            else:
                merged.append((key, start, end, 1))
        expected += merged
    end_expr = "if(id % 50 = 0, time + INTERVAL 450 SECONDS, time) AS until"
    intervals_df = frame.selectExpr("key", "time", end_expr, "1 AS n")
    assert (
        collect_sorted_rows(
            ordered.merge_intervals(
                intervals_df, "key", "time", "until", max_gap, ["n"]
            )
        )
        == expected
    )


def test_sequence_gaps_are_found_within_and_between_blocks(spark):
    block_size = ordered.COUNTER_BLOCK_SIZE
    values = [3, 3, 4, block_size - 1, block_size, block_size + 2, 10**17]
    df = spark.createDataFrame(
        [("a", n) for n in [0, None, *values]], "key string, n bigint"
    )
    adjacent_pairs = zip([0, *values], values)
    expected = [
        ("a", low + 1, high - 1, high - low - 1)
        for low, high in adjacent_pairs
        if high > low + 1
    ]
    assert collect_sorted_rows(ordered.find_sequence_gaps(df, ["key"], "n")) == expected
