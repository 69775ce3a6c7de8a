"""End-to-end CLI tests, from an empty directory to a report."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lastro import cli, registry
from lastro.model import feeds, star, tables
from lastro.streaming import views
from tests.records import write_landing_file, write_landing_file_per_feed, local, record


@pytest.fixture
def run(lake):
    def run_command(command: str, *options: str) -> int:
        return cli.main([command, lake.root, "--database", lake.database, *options])

    return run_command


def test_generated_data_flows_through_all_layers(spark, lake, run, tmp_path, capsys):
    assert run("run", "--to", "silver") == cli.EXIT_NOT_READY
    assert (
        run("generate", "--customers", "50", "--days", "3", "--date", "2024-02-29") == 0
    )
    assert run("status") == 0
    assert "false" not in capsys.readouterr().out
    assert run("run") == 0
    assert run("compact") == 0

    assert all(lake.rejects(feed).rows().isEmpty() for feed in feeds.ALL_FEEDS)
    assert lake.integrity_report().rows().where("n_violations > 0").isEmpty()
    assert spark.table(f"{lake.database}.fct_transacoes").count() == 3 * (30 + 40)
    output_path = str(tmp_path / "summary")
    assert (
        cli.main(["query", "gold_daily_summary", lake.root, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3 * 2

    assert run("extract", str(tmp_path / "days"), "--since", "2024-02-28") == 0
    partitions = sorted(path.name for path in (tmp_path / "days").glob("date=*"))
    assert partitions == ["date=2024-02-28", "date=2024-02-29"]
    capsys.readouterr()
    assert run("locate") == 0
    table_locations = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert pq.read_table(local(table_locations["dim_cliente"])).num_rows == 50


def test_corrupted_gold_table_fails_integrity_check_until_rebuilt(lake, run):
    write_landing_file_per_feed(lake)
    assert run("run") == 0
    (data_file,) = map(local, lake.gold(star.CALENDAR).rows().inputFiles())
    shutil.copy(data_file, data_file.with_name("part-copy.parquet"))
    assert run("gold") == cli.EXIT_INTEGRITY_FAILURE
    assert run("gold", "--rebuild") == 0


def test_stream_once_processes_backlog_and_exits(lake, run, capsys):
    write_landing_file_per_feed(lake)
    assert run("create-tables") == 0
    assert run("stream", "--once") == 0
    assert lake.spark.table(f"{lake.database}.{tables.TRANSACTIONS.name}").count() == 2
    assert lake.silver_rows(tables.TRANSACTIONS).count() == 2
    assert views.BALANCES.rows(lake).first().balance == 75
    assert run("view", "balances") == 0
    assert "75.0000" in capsys.readouterr().out

    write_landing_file_per_feed(lake, "again.json")
    assert run("run", "--to", "silver") == 0
    assert run("retired", "--days", "0") == 0
    tables_with_retired_data = {
        local(path).parent.name for path in capsys.readouterr().out.splitlines()
    }
    # The redelivered transactions add no rows, so their write is empty and no version references it.
    assert tables_with_retired_data == {table.name for table in tables.ALL}


def test_release_rows_erase_and_roll_back_commands(lake, run, tmp_path, capsys):
    write_landing_file_per_feed(lake)
    write_landing_file(
        lake,
        feeds.CARDS,
        "slip.json",
        [record(feeds.CARDS, id_cartao="b", status=" ATIVO")],
    )
    assert run("run") == run("release-rows") == 0
    assert lake.silver_rows(tables.CARDS).count() == 2

    (tmp_path / "ids.txt").write_text("CLI000001\n")
    capsys.readouterr()
    assert run("erase", str(tmp_path / "ids.txt")) == 0
    assert "data/landing/clientes/first.json" in capsys.readouterr().out.splitlines()
    assert lake.gold_folder_rows(star.CUSTOMERS).first().nome_cliente is None

    assert run("roll-back", "2000-01-01", "3000-01-01") == 0
    assert lake.gold_folder_rows(star.FACTS).isEmpty()


def test_every_query_is_listed_with_a_description(capsys):
    assert cli.main(["list-queries"]) == 0
    entries = (line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    assert [entry[0] for entry in entries if len(entry) == 2] == list(
        registry.get_all_queries()
    )


def test_every_query_is_documented():
    docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text("utf-8")
    assert [
        name for name in registry.get_all_queries() if f"| `{name}` |" not in docs
    ] == []
