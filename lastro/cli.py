"""Run the lakehouse jobs and the queries from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lastro import registry, runtime
from lastro.corrections import erasure, release, rollback
from lastro.functions.draws import DEFAULT_SEED
from lastro.lakehouse import DEFAULT_DATABASE, Lakehouse
from lastro.layers import integrity
from lastro.model import feeds, tables
from lastro.plans import catalog, compaction, ingest, merge, publish, runs
from lastro.sources import dated
from lastro.streaming import jobs
from lastro.streaming.views import ALL_VIEWS
from lastro.synthetic import backfill

log = logging.getLogger(__name__)

Command = Callable[[argparse.Namespace], int | None]

# The exit status of a job that did nothing because its input is incomplete; "try again later".
EXIT_NOT_READY = 75
EXIT_INTEGRITY_FAILURE = 1

VIEWS = {live.name: live for live in ALL_VIEWS}


def _get_spark() -> SparkSession:
    return runtime.session_builder().getOrCreate()


def _open_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(_get_spark(), options.root, options.database)


def _gold_exit_code(report: DataFrame) -> int:
    failed = dict(integrity.filter_critical_violations(report).collect())
    if failed:
        log.error("gold is damaged and needs a rebuild: %s", failed)
    return EXIT_INTEGRITY_FAILURE if failed else 0


def generate(options: argparse.Namespace) -> None:
    """Deliver a synthetic bank to the landing folders."""
    backfill.generate(
        _open_lakehouse(options),
        options.customers,
        options.date,
        options.days,
        options.seed,
    )


def adopt(options: argparse.Namespace) -> None:
    """Make an export's history part of bronze."""
    lake = _open_lakehouse(options)
    for feed in feeds.ALL_FEEDS:
        ingest.import_history(lake, feed, options.export, options.copy)


def status(options: argparse.Namespace) -> None:
    """Show which feeds have files waiting."""
    ingest.report_landing_readiness(_open_lakehouse(options)).show()


def create_tables(options: argparse.Namespace) -> None:
    """Create the catalog tables of silver and gold where they are missing."""
    lake = _open_lakehouse(options)
    catalog.create_silver_tables(lake)
    catalog.create_gold_tables(lake)


def bronze(options: argparse.Namespace) -> None:
    """Load and archive the waiting files."""
    for feed, n_rows in ingest.ingest_all(_open_lakehouse(options)).items():
        print(f"{feed.name}: {n_rows} rows")


def silver(options: argparse.Namespace) -> int:
    """Merge new bronze loads into silver, if every bronze table has rows."""
    return 0 if merge.refresh_silver(_open_lakehouse(options)) else EXIT_NOT_READY


def gold(options: argparse.Namespace) -> int:
    """Bring gold up to date with silver, check all of it and show the report."""
    lake = _open_lakehouse(options)
    publish.refresh_gold(lake, options.rebuild, recheck=True)
    report = lake.integrity_report().rows()
    report.show(truncate=False)
    return _gold_exit_code(report) or _gold_exit_code(
        publish.validate_gold_folders(lake)
    )


def run(options: argparse.Namespace) -> int:
    """Take the waiting files through to gold, or to silver once every feed has one."""
    lake = _open_lakehouse(options)
    if options.to == "silver":
        return 0 if runs.run_to_silver(lake) else EXIT_NOT_READY
    return (
        _gold_exit_code(lake.integrity_report().rows())
        if runs.run_to_gold(lake)
        else EXIT_NOT_READY
    )


def stream(options: argparse.Namespace) -> None:
    """Keep bronze, silver and the live views current as files arrive."""
    if options.once:
        jobs.process_available_files(_open_lakehouse(options))
    else:
        jobs.await_streams(jobs.start_all(_open_lakehouse(options), options.every))


def view(options: argparse.Namespace) -> None:
    """Show the first rows of a live view."""
    VIEWS[options.name].rows(_open_lakehouse(options)).show(truncate=False)


def release_rows(options: argparse.Namespace) -> None:
    """Repair the quarantined rows that only have slips of format, and merge them into silver."""
    release.release_quarantined(_open_lakehouse(options))


def roll_back(options: argparse.Namespace) -> int:
    """Withdraw a period's loads from every layer."""
    lake = _open_lakehouse(options)
    rollback.roll_back(lake, options.start, options.end)
    return _gold_exit_code(lake.integrity_report().rows())


def erase(options: argparse.Namespace) -> None:
    """Erase customers' details, and list the old folders and archived files that hold them."""
    lake = _open_lakehouse(options)
    customers = lake.spark.read.text(options.ids).toDF("id_cliente")
    erasure.erase(lake, customers)
    for path in erasure.list_stale_folders(lake):
        print(path)
    for file in erasure.find_source_files(lake, customers).toLocalIterator():
        print(file.filename)


def compact(options: argparse.Namespace) -> None:
    """Merge the small files that frequent loads leave behind."""
    compaction.compact_lakehouse(_open_lakehouse(options))


def retired(options: argparse.Namespace) -> None:
    """List the folders that no table has needed for some days, which can be deleted."""
    before = datetime.now(UTC) - timedelta(days=options.days)
    for table in _open_lakehouse(options).all_tables():
        for path in table.retired(before):
            print(path)


def locate(options: argparse.Namespace) -> None:
    """List the Parquet folders of each silver and published gold table, for other engines."""
    lake = _open_lakehouse(options)
    current = {
        **{table: lake.silver(table) for table in tables.ALL},
        **lake.published_gold(),
    }
    for table, stored in current.items():
        for folder in stored.folders:
            print(table.name, stored.path(folder))


def extract(options: argparse.Namespace) -> None:
    """Write silver transactions to plain date folders, replacing only the dates written."""
    rows = _open_lakehouse(options).silver_rows(tables.TRANSACTIONS)
    wanted = rows.where(f"data_processamento >= DATE '{options.since}'")
    dated.write_date_partitioned(
        wanted, options.output, "data_processamento", options.format
    )


def query(options: argparse.Namespace) -> None:
    """Run a query and show its first rows, or store all of them."""
    result = registry.get_all_queries()[options.name](_get_spark(), options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def list_queries(options: argparse.Namespace) -> None:
    """List the queries with what they do."""
    for package in registry.PACKAGES:
        print(f"{package}:")
        for name, function in registry.get_package_queries(package).items():
            print(f"  {name:<30}{inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lastro", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        return options

    def add_job(command: Command) -> argparse.ArgumentParser:
        options = add(command)
        options.add_argument("root", help="the lakehouse's folder or URI")
        options.add_argument(
            "--database", default=DEFAULT_DATABASE, help="its catalog database"
        )
        return options

    options = add_job(generate)
    options.add_argument("--customers", type=int, default=500, help="the bank's size")
    options.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="last day"
    )
    options.add_argument("--days", type=int, default=1, help="days of transactions")
    options.add_argument("--seed", type=int, default=DEFAULT_SEED)

    options = add_job(adopt)
    options.add_argument("export", help="the export's folder or URI")
    options.add_argument(
        "--copy", action="store_true", help="copy it instead of reading it there"
    )

    for command in (status, create_tables, bronze, silver):
        add_job(command)
    add_job(gold).add_argument(
        "--rebuild", action="store_true", help="rewrite every date"
    )
    add_job(run).add_argument("--to", choices=("silver", "gold"), default="gold")

    pace = add_job(stream).add_mutually_exclusive_group()
    pace.add_argument(
        "--every", default=jobs.DEFAULT_TRIGGER_INTERVAL, help="time between batches"
    )
    pace.add_argument(
        "--once", action="store_true", help="stop when the waiting files are done"
    )

    add_job(view).add_argument("name", choices=VIEWS)
    add_job(release_rows)
    options = add_job(roll_back)
    options.add_argument(
        "start", type=datetime.fromisoformat, help="the first load time to undo"
    )
    options.add_argument(
        "end", type=datetime.fromisoformat, help="the first one to keep again"
    )
    add_job(erase).add_argument(
        "ids", help="a text file or folder with one customer id per line"
    )
    add_job(compact)
    add_job(retired).add_argument(
        "--days", type=float, default=7, help="days of history to keep"
    )
    add_job(locate)

    options = add_job(extract)
    options.add_argument("output", help="the folder or URI that holds the date folders")
    options.add_argument(
        "--since", type=date.fromisoformat, default=date.min, help="first day"
    )
    options.add_argument("--format", choices=dated.FORMAT_OPTIONS, default="parquet")

    options = add(query)
    options.add_argument("name", choices=registry.get_all_queries(), metavar="name")
    options.add_argument("folder", help="a lakehouse or an export")
    options.add_argument("--output", help="a new folder for the result as Parquet")

    add(list_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lastro").setLevel(logging.INFO)
    return options.command(options) or 0
