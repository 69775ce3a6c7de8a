"""Tests that the cost of reporting merge outcomes scales with the batch, not the table history."""

from datetime import datetime

import pytest

from lastro.model import feeds, tables
from lastro.plans import compaction, merge
from tests.compare import collect_sorted_rows
from tests.records import load, local, row


@pytest.mark.parametrize("compacted", [False, True])
def test_merge_outcomes_prune_partitions_unrelated_to_batch_ids(lake, compacted):
    feed, table = feeds.TRANSFERS, tables.TRANSACTIONS
    first_load = datetime(2024, 2, 1)
    second_load = datetime(2024, 2, 2)

    def make_transfer(loaded_at, key, day):
        return row(feed, loaded_at, id_transacao=key, at=datetime(2024, 1, day))

    load(
        lake,
        feed,
        make_transfer(first_load, "odd", 4),
        *(make_transfer(first_load, f"PIX2024010{d}1", d) for d in (1, 2)),
    )
    before = merge.update_table(lake, table)
    load(
        lake,
        feed,
        *(
            make_transfer(second_load, key, 1)
            for key in ("PIX202401011", "PIX202401012", "odd")
        ),
    )
    after = merge.update_table(lake, table)
    if compacted:
        compaction.compact(after)
    (unrelated_folder,) = before.folders_of(["2024-01-02"])
    for path in local(before.path(unrelated_folder)).glob("*.parquet"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"unreadable")

    assert collect_sorted_rows(
        merge.report_merge_outcomes(lake, table, before).drop("tabela")
    ) == [
        ("PIX202401011", "kept", 1, first_load),
        ("PIX202401012", "inserted", 1, second_load),
        ("odd", "kept", 1, first_load),
    ]
