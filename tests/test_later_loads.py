"""Tests that merging a large batch into existing transactions shuffles its full rows only once."""

from datetime import datetime

from lastro.layers import silver
from lastro.model import feeds, tables
from lastro.plans import merge
from lastro.sources import frames
from tests.compare import collect_sorted_rows
from tests.records import load, row
from tests.writes import written_plans


def test_large_batch_merge_avoids_staging_full_rows_and_rebalancing(lake, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)
    feed, table = feeds.TRANSFERS, tables.TRANSACTIONS

    def build_pix_row(load_day, id_suffix, day, **overrides):
        values = {
            "id_transacao": f"PIX20240101{id_suffix}",
            "at": datetime(2024, 1, day),
            **overrides,
        }
        return row(feed, datetime(2024, 2, load_day), **values)

    load(lake, feed, build_pix_row(1, 1, day=1), build_pix_row(1, 2, day=5))
    merge.update_table(lake, table)
    resent_rows = [build_pix_row(2, 1, day=3), build_pix_row(2, 2, day=1)]
    cross_partition_duplicates = [
        build_pix_row(2, 3, day=2),
        build_pix_row(3, 3, day=1),
    ]
    # These invalid values are synthetic test data.
    invalid_rows = [
        build_pix_row(2, 4, day=9, valor=None),
        build_pix_row(2, 5, day=1, data_processamento="never"),
    ]
    load(
        lake,
        feed,
        *resent_rows,
        *cross_partition_duplicates,
        *invalid_rows,
        build_pix_row(3, 4, day=1),
    )
    with written_plans() as get_plans:
        merged_table = merge.update_table(lake, table)

    bronze_dfs = {source: lake.bronze(source).rows() for source in table.feeds}
    expected = collect_sorted_rows(
        silver.deduplicate_versions(table, silver.versions(table, bronze_dfs))
    )
    assert collect_sorted_rows(merged_table.rows()) == expected and len(expected) == 4
    assert merged_table.marks[merge.STRAY_DATES] == ["2024-01-02", "2024-01-05"]
    assert not any("descricao" in plan for plan in get_plans("/step-"))
    assert ["REBALANCE" in plan for plan in get_plans("/silver/")] == [False]


def test_in_ranges_handles_overlapping_nested_and_disjoint_ranges(spark):
    letters = "abcdefghijklmnopqé"
    df = spark.createDataFrame([(letter,) for letter in letters], "text string")
    ranges = [
        ("k", "k"),
        ("b", "h"),
        ("c", "d"),
        ("g", "i"),
        ("m", "n"),
        ("e", "e"),
        ("q", "é"),
    ]
    for range_subset in (ranges, ranges[1:3], []):
        matched_rows = df.where(frames.in_ranges("text", range_subset)).collect()
        assert [text for (text,) in matched_rows] == [
            letter
            for letter in letters
            if any(low <= letter <= high for low, high in range_subset)
        ]
