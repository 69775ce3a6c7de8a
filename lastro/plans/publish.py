"""Silver to gold: write the star schema, validate it and publish it as a single release."""

import logging
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions import money
from lastro.lakehouse import Lakehouse
from lastro.layers import gold, integrity
from lastro.layers.parties import (
    INSTRUMENT_KEY,
    get_holder_lookups,
    build_instruments,
    payments,
)
from lastro.model import star, tables
from lastro.model.labels import PIX_CHANNEL
from lastro.model.star import GoldTable
from lastro.model.tables import SilverTable
from lastro.operators import joins
from lastro.plans import catalog
from lastro.sources import mirror
from lastro.sources.table import (
    REVISED_KEY,
    TableLayout,
    CommitMetadata,
    ShuffleMode,
    Table,
    partition_of,
)

log = logging.getLogger(__name__)

# Silver sources of each gold table. Its commit metadata records the versions it was built from.
SOURCE_TABLES = {
    star.FACTS: (tables.TRANSACTIONS, tables.CARDS, tables.ACCOUNTS),
    star.CUSTOMERS: (tables.CUSTOMERS,),
    star.ACCOUNTS: (tables.ACCOUNTS,),
    star.CALENDAR: (tables.TRANSACTIONS,),
}


class Holdings(NamedTuple):
    """The silver cards and accounts used to resolve the payer of a transaction."""

    cards: DataFrame
    accounts: DataFrame

    def materialized(self) -> "Holdings":
        """Return a copy with only the id columns, materialized for reuse."""
        return Holdings(
            runtime.materialize(self.cards.select("id_cartao", "id_conta")),
            runtime.materialize(self.accounts.select("id_conta", "id_cliente")),
        )

    def shuffle_of_facts(self) -> ShuffleMode:
        """Choose the shuffle mode for facts; only broadcast lookups preserve input partitioning."""
        return (
            "if scattered"
            if all(map(joins.is_small, get_holder_lookups(*self)))
            else "always"
        )


def refresh_gold(lake: Lakehouse, rebuild: bool = False, recheck: bool = False) -> None:
    """Refresh the gold layer, rewriting only stale tables and fact partitions unless ``rebuild``.

    The integrity report is committed last and records the table versions it validated. Readers
    resolve versions through it, so they see the previous release until then. Violations are
    reported, not repaired. Only changed fact partitions are validated unless ``recheck`` is set,
    so a key duplicated in an unchanged partition, or external corruption of one, is detected only
    with ``recheck``.
    """
    silver_tables = {table: lake.silver(table) for table in tables.ALL}
    transactions_df = silver_tables[tables.TRANSACTIONS].rows()
    holdings = Holdings(
        silver_tables[tables.CARDS].rows(), silver_tables[tables.ACCOUNTS].rows()
    )
    dimensions = {
        star.CUSTOMERS: gold.build_customer_dimension(
            silver_tables[tables.CUSTOMERS].rows()
        ),
        star.ACCOUNTS: gold.build_account_dimension(holdings.accounts),
        star.CALENDAR: gold.build_date_dimension(gold.get_date_range(transactions_df)),
    }

    def refresh_table(table: GoldTable) -> Table:
        target = lake.gold(table)
        marks = {
            source.name: silver_tables[source].version
            for source in SOURCE_TABLES[table]
        }
        if marks.items() <= target.marks.items() and not rebuild:
            return target
        if table in dimensions:
            return target.overwrite(dimensions[table], marks)
        if rebuild or not target.marks:
            with runtime.temporary_scratch(lake.spark) as scratch_dir:
                facts_df = gold.facts(transactions_df, *holdings, scratch_dir)
                return target.overwrite(facts_df, marks, holdings.shuffle_of_facts())
        changed_df, previous_holdings = _get_changes_since_refresh(
            target, silver_tables
        )
        return refresh_facts(
            target, transactions_df, changed_df, previous_holdings, holdings, marks
        )

    gold_tables = dict(
        zip(
            star.ALL_TABLES,
            runtime.map_concurrently(lake.spark, refresh_table, star.ALL_TABLES),
        )
    )
    release = {table.name: snapshot.version for table, snapshot in gold_tables.items()}
    report = lake.integrity_report()
    if recheck or report.marks != release:
        report.overwrite(
            integrity.summarise_violations(
                _refresh_integrity_report(
                    lake, gold_tables, silver_tables, recheck
                ).rows()
            ),
            release,
        )
    publish_gold_folders(lake, gold_tables)
    catalog.create_gold_tables(lake)
    log.info("gold: published %s", release)


def publish_gold_folders(lake: Lakehouse, snapshots: Mapping[GoldTable, Table]) -> None:
    """Mirror table snapshots to the plain gold folders, skipping those already published."""
    journal = lake.table(TableLayout({}), "gold", "folders")
    published_versions = {
        table: journal.marks.get(table.name, 0) for table in snapshots
    }
    pending = {
        table: snapshot
        for table, snapshot in snapshots.items()
        if snapshot.version != published_versions[table]
    }
    if pending:
        mirrors = [
            mirror.Mirror(lake.gold_folder(t), pending[t], published_versions[t])
            for t in pending
        ]
        mirror.update(lake.spark, mirrors)
        journal.mark(
            {table.name: snapshot.version for table, snapshot in pending.items()}
        )


def validate_gold_folders(lake: Lakehouse) -> DataFrame:
    """Return an integrity report for gold read directly from its folders, as other engines do."""
    gold_dfs = {table: lake.gold_folder_rows(table) for table in star.ALL_TABLES}
    return integrity.count_violations(gold_dfs, lake.silver_rows(tables.TRANSACTIONS))


def _refresh_integrity_report(
    lake: Lakehouse,
    gold_tables: Mapping[GoldTable, Table],
    silver_tables: Mapping[SilverTable, Table],
    full_check: bool,
) -> Table:
    """Update the findings table. A rollback can orphan any fact, so it forces a full check."""
    findings_table = lake.table(
        TableLayout(integrity.FINDING_COLUMNS), "gold", "findings"
    )
    fact_table = gold_tables[star.FACTS]
    source = silver_tables[tables.TRANSACTIONS]
    revisions = [table.marks.get(REVISED_KEY, 0) for table in silver_tables.values()]
    marks = {
        "facts": fact_table.version,
        "source": source.version,
        "revisions": revisions,
    }
    if full_check or findings_table.marks.get("revisions") != revisions:
        dates, previous_findings = (
            fact_table.partition_values | source.partition_values,
            [],
        )
    else:
        dates = fact_table.changed_partitions(
            fact_table.at(findings_table.marks["facts"])
        )
        dates |= source.changed_partitions(source.at(findings_table.marks["source"]))
        is_unchanged = F.isnotnull("data") & ~F.col("data").isin(
            *map(date.fromisoformat, dates)
        )
        previous_findings = [findings_table.rows().where(is_unchanged)]
    gold_dfs = {
        table: snapshot.partitions(dates) for table, snapshot in gold_tables.items()
    }
    return findings_table.overwrite(
        integrity.findings(gold_dfs, source.partitions(dates), *previous_findings),
        marks,
    )


def _get_changes_since_refresh(
    fact_table: Table, silver_tables: Mapping[SilverTable, Table]
) -> tuple[DataFrame, Holdings | None]:
    """Return the transactions changed since the last refresh, and the old holdings if outdated."""

    def read_at_last_refresh(table: SilverTable) -> DataFrame:
        return silver_tables[table].at(fact_table.marks[table.name]).rows()

    source = silver_tables[tables.TRANSACTIONS]
    checkpoint_key = tables.TRANSACTIONS.name
    if fact_table.missed_revision(source, checkpoint_key):
        changed_df = source.changed_rows(
            source.at(fact_table.marks[checkpoint_key]), gold.FACT_INPUT_COLUMNS
        )
    else:
        changed_df = source.scan(fact_table.unread(source, checkpoint_key))
    if all(
        silver_tables[t].version == fact_table.marks[t.name]
        for t in (tables.CARDS, tables.ACCOUNTS)
    ):
        return changed_df, None
    return changed_df, Holdings(
        read_at_last_refresh(tables.CARDS), read_at_last_refresh(tables.ACCOUNTS)
    )


def refresh_facts(
    fact_table: Table,
    transactions_df: DataFrame,
    changed_df: DataFrame,
    before: Holdings | None,
    after: Holdings,
    marks: CommitMetadata | None = None,
) -> Table:
    """Rewrite only the date partitions with rows in ``changed_df`` or with reassigned payers."""
    with runtime.temporary_scratch(fact_table.spark) as scratch_dir:
        stale_dates_df = changed_df.selectExpr("data_processamento AS data")
        if before:
            reassigned_df = runtime.materialize(
                _find_reassigned_instruments(before, after), scratch_dir
            )
            if not reassigned_df.isEmpty():
                reassigned_payments_df = payments(transactions_df).join(
                    reassigned_df, list(INSTRUMENT_KEY), "left_semi"
                )
                stale_dates_df = stale_dates_df.union(
                    reassigned_payments_df.select("data")
                )
        dates = [row.data for row in stale_dates_df.distinct().collect()]
        if not dates:
            return fact_table.mark(marks or {})
        affected_df = transactions_df.where(F.col("data_processamento").isin(dates))
        facts_df = gold.facts(affected_df, *after, scratch_dir)
        return fact_table.replace_partitions(
            dates, facts_df, marks, after.shuffle_of_facts()
        )


def _find_reassigned_instruments(before: Holdings, after: Holdings) -> DataFrame:
    """Return the cards and accounts whose facts now resolve to a different account or customer."""

    def select_holders(holdings: Holdings, prefix: str) -> DataFrame:
        # A transfer's fact keeps its account id even if the account is unknown.
        account_expr = (
            f"if(canal = '{PIX_CHANNEL}', NULL, id_conta) AS {prefix}_account"
        )
        return build_instruments(*holdings).selectExpr(
            *INSTRUMENT_KEY, account_expr, f"id_cliente {prefix}_owner"
        )

    return (
        select_holders(before, "old")
        .join(select_holders(after, "new"), list(INSTRUMENT_KEY), "full")
        .where("NOT (old_account <=> new_account AND old_owner <=> new_owner)")
        .select(*INSTRUMENT_KEY)
    )


def summarize_fact_changes(before: Table, after: Table) -> DataFrame:
    """Return added and reassigned fact counts and new totals for each rewritten date partition."""
    rewritten_dates = {
        partition_of(folder) for folder in set(after.folders) - set(before.folders)
    }
    old_payers_df = before.partitions(rewritten_dates).selectExpr(
        "id_transacao", "struct(id_conta, id_cliente) AS old_payer"
    )
    return (
        after.partitions(rewritten_dates)
        .join(old_payers_df, "id_transacao", "left")
        .groupBy("data")
        .agg(
            F.expr("count_if(old_payer IS NULL) AS n_added"),
            F.expr("count_if(old_payer <> struct(id_conta, id_cliente)) AS n_changed"),
            F.count("*").alias("n_transacoes"),
            money.total("valor").alias("valor_total"),
        )
    )
