"""Tests that each replay batch scans only the files that contain its loads."""

from datetime import datetime
from pathlib import Path

from lastro.bank import ExportedBank
from lastro.model import feeds, tables
from lastro.sources.table import Table
from lastro.streaming.replay import replay_loads
from tests.records import row, write_export


def test_replay_batch_scans_only_matching_files(spark, lake, tmp_path, monkeypatch):
    feed, table = feeds.CARDS, tables.CARDS
    folder = tmp_path / "export" / f"{feed.name}.parquet"
    folder.mkdir(parents=True)
    for name, days in {"early 100%": [11], "late+é": [13], "mixed": [11, 13]}.items():
        rows = [
            row(feed, datetime(2024, 1, day), id_cartao=f"{name}{day}") for day in days
        ]
        export_path = Path(write_export(tmp_path / name[:4], {feed: rows}), folder.name)
        (folder / f"{name}.parquet").write_bytes(export_path.read_bytes())
    file_counts, original_stage = [], Table.stage

    def stage_and_count_files(self, rows, shuffle="always"):
        if "/bronze/" in self.root:
            rows.collect()
            scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
            file_counts.append(scan.metrics().apply("numFiles").value())
        return original_stage(self, rows, shuffle)

    monkeypatch.setattr(Table, "stage", stage_and_count_files)
    replay_loads(lake, ExportedBank(spark, str(folder.parent)), table, waves=2)
    assert lake.bronze(feed).rows().count() == lake.silver_rows(table).count() == 4
    assert file_counts == [2, 2]
