"""Dry runs: each runs a real job on an export in a scratch lakehouse and returns the result.

The export is never modified. To run the jobs on a persistent lakehouse, see ``python -m lastro``.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro import runtime
from lastro.bank import ExportedBank
from lastro.functions import money
from lastro.functions.clock import instant
from lastro.lakehouse import Lakehouse
from lastro.layers import bronze, gold, integrity, silver
from lastro.model import feeds, star, tables
from lastro.model.feeds import Feed
from lastro.model.star import GoldTable
from lastro.model.tables import SilverTable
from lastro.operators.versions import unseen, upsert
from lastro.plans import catalog, compaction, ingest, merge, publish, runs
from lastro.plans.replay import merge_history, create_scratch_lakehouse
from lastro.reports import volumes
from lastro.sources import dated, frames, landing, mirror
from lastro.timeline import LOAD_TIMESTAMP, REPLAY_SPLIT


def landing_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds have pending files and whether the scheduled load can start."""
    return ingest.report_landing_readiness(
        create_scratch_lakehouse(spark, data_dir, waiting=feeds.ALL_FEEDS)
    )


def scan_landing_json(
    spark: SparkSession, data_dir: str, feed: Feed = feeds.TRANSFERS
) -> DataFrame:
    """Read a feed's landing records, skipping corrupt files and unexpected fields."""
    lake = create_scratch_lakehouse(spark, data_dir, waiting=[feed])
    return landing.read_records(spark, lake.landing(feed), feed)


def sink_landing_json(
    spark: SparkSession, data_dir: str, feed: Feed = feeds.TRANSFERS
) -> DataFrame:
    """Export a feed's bronze rows as landing files and read them back."""
    lake = Lakehouse.scratch(spark)
    landing.write_records(
        ExportedBank(spark, data_dir).bronze(feed), lake.landing_root, feed
    )
    folder = lake.landing(feed)
    return landing.read_records(spark, folder, feed, special_numbers=True).drop(
        "filename"
    )


def sink_bronze_parquet(
    spark: SparkSession,
    data_dir: str,
    feed: Feed = feeds.CUSTOMERS,
    clock: datetime = LOAD_TIMESTAMP,
) -> DataFrame:
    """Append a feed's pending files to its existing bronze table and return the full table."""
    lake = create_scratch_lakehouse(spark, data_dir, history=[feed], waiting=[feed])
    ingest.ingest(lake, feed, clock)
    return lake.bronze(feed).rows()


def ingest_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending files into an empty bronze layer and return row counts per feed."""
    lake = create_scratch_lakehouse(spark, data_dir, waiting=feeds.ALL_FEEDS)
    ingest.ingest_all(lake)
    return bronze.row_counts(
        {feed: lake.bronze(feed).rows() for feed in feeds.ALL_FEEDS}
    )


def landing_to_bronze(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Ingest and archive all pending files; return each row's lineage and non-null field count."""
    lake = create_scratch_lakehouse(spark, data_dir, waiting=feeds.ALL_FEEDS)
    ingest.ingest_all(lake, clock)

    def select_lineage(feed: Feed) -> DataFrame:
        non_null_count_expr = " + ".join(
            f"int(`{name}` IS NOT NULL)" for name in feed.columns
        )
        bronze_df = lake.bronze(feed).rows()
        return bronze_df.selectExpr(
            f"'{feed.name}' AS entidade",
            "filename",
            f"{feed.key} AS record_id",
            f"{non_null_count_expr} AS n_filled",
            "origem_arquivo",
            bronze.LOADED_AT,
        )

    return frames.union_by_name(select_lineage(feed) for feed in feeds.ALL_FEEDS)


def bronze_rescued_values(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Ingest all pending files and return the rescued unknown fields and unparsable values."""
    lake = create_scratch_lakehouse(spark, data_dir, waiting=feeds.ALL_FEEDS)
    ingest.ingest_all(lake, clock)
    return frames.union_by_name(
        lake.rescued(feed).rows().selectExpr(f"'{feed.name}' AS entidade", "*")
        for feed in feeds.ALL_FEEDS
    )


def bronze_by_load_date(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Write history and a new load partitioned by load date, and return counts per partition."""
    lake = create_scratch_lakehouse(spark, data_dir, waiting=feeds.ALL_FEEDS)

    def load_and_summarize(feed: Feed) -> DataFrame:
        folder = ingest.import_history(lake, feed, data_dir, copy=True).public
        ingest.ingest(lake, feed, clock)
        return (
            mirror.read(spark, folder, {**feed.bronze_columns, "date": "date"})
            .groupBy(
                F.lit(feed.name).alias("entidade"), F.col("date").alias("load_date")
            )
            .agg(
                F.count("*").alias("n_rows"),
                F.count_distinct(bronze.LOADED_AT).alias("n_loads"),
                F.count_distinct("filename").alias("n_source_files"),
                F.count_distinct(feed.key).alias("n_keys"),
            )
        )

    return frames.union_by_name(
        runtime.map_concurrently(spark, load_and_summarize, feeds.ALL_FEEDS)
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, feed: Feed = feeds.PURCHASES
) -> DataFrame:
    """Write a feed's history as two files per load date, compact them and read the result."""
    table = Lakehouse.scratch(spark).bronze(feed)
    history_df = ExportedBank(spark, data_dir).bronze(feed)
    half_day_dfs = (
        history_df.where(f"hour({bronze.LOADED_AT}) DIV 12 = {half}") for half in (0, 1)
    )
    for folders in runtime.map_concurrently(spark, table.stage, half_day_dfs):
        table = table.attach(folders)
    return mirror.read(spark, compaction.compact(table).public, feed.bronze_columns)


def _run_silver_merge(
    spark: SparkSession, data_dir: str, table: SilverTable, split: datetime
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    merge_history(lake, ExportedBank(spark, data_dir), table, split)
    return lake.silver_rows(table)


def silver_clientes(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Upsert the customer history into silver, keeping the latest valid version per customer."""
    return _run_silver_merge(spark, data_dir, tables.CUSTOMERS, split)


def silver_contas(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Upsert the account history into silver, keeping the latest valid version per account."""
    return _run_silver_merge(spark, data_dir, tables.ACCOUNTS, split)


def silver_cartoes(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Upsert the card history into silver, keeping the latest valid version per card."""
    return _run_silver_merge(spark, data_dir, tables.CARDS, split)


def silver_transacoes(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Insert both transaction feeds into silver, keeping the first valid version per id."""
    return _run_silver_merge(spark, data_dir, tables.TRANSACTIONS, split)


def _dry_run_merge(
    spark: SparkSession, data_dir: str, table: SilverTable, split: datetime
) -> DataFrame:
    """Return the rows that merging the loads since ``split`` into the earlier table would write."""
    versions_df = ExportedBank(spark, data_dir).versions(table)
    is_new = F.col("timestamp_ingestao") >= instant(split)
    existing_df = silver.deduplicate_versions(table, versions_df.where(~is_new))
    merge_fn = unseen if table.insert_only else upsert
    result_df = merge_fn(
        existing_df, versions_df.where(is_new), table.key, silver.ARRIVAL_ORDER
    )
    return result_df.drop("filename")


def upsert_clientes(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Preview the customer table after upserting the loads since ``split``, without writing."""
    return _dry_run_merge(spark, data_dir, tables.CUSTOMERS, split)


def upsert_contas(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Preview the account table after upserting the loads since ``split``, without writing."""
    return _dry_run_merge(spark, data_dir, tables.ACCOUNTS, split)


def upsert_cartoes(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Preview the card table after upserting the loads since ``split``, without writing."""
    return _dry_run_merge(spark, data_dir, tables.CARDS, split)


def insert_new_transacoes(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Preview the transactions that the loads since ``split`` would insert, without writing."""
    return _dry_run_merge(spark, data_dir, tables.TRANSACTIONS, split)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows that fail validation and return them with their invalid columns."""
    lake = create_scratch_lakehouse(spark, data_dir, history=feeds.ALL_FEEDS)

    def quarantine_feed(feed: Feed) -> DataFrame:
        rejected_df = merge.update_quarantine(lake, feed).rows()
        return rejected_df.selectExpr(
            f"'{feed.name}' AS entidade",
            f"{feed.key} AS record_id",
            "filename",
            bronze.LOADED_AT,
            "bad_columns",
        )

    return frames.union_by_name(
        runtime.map_concurrently(spark, quarantine_feed, feeds.ALL_FEEDS)
    )


def create_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the silver tables, rerun the creation and return their catalog schemas."""
    lake = create_scratch_lakehouse(spark, data_dir, history=feeds.ALL_FEEDS)
    catalog.create_silver_tables(lake)
    runtime.map_concurrently(spark, partial(merge.update_table, lake), tables.ALL)
    catalog.create_silver_tables(lake)
    return catalog.describe_silver_columns(lake)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver and reconcile row counts with bronze; no rows if any bronze table is empty."""
    lake = create_scratch_lakehouse(spark, data_dir, history=feeds.ALL_FEEDS)
    was_merged = merge.refresh_silver(lake)
    return merge.reconcile_row_counts(lake).where(F.lit(was_merged))


def landing_to_silver(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Run the scheduled job once on a loaded lakehouse and report each incoming key's outcome."""
    lake = create_scratch_lakehouse(
        spark, data_dir, history=feeds.ALL_FEEDS, waiting=feeds.ALL_FEEDS
    )
    merge.refresh_silver(lake)
    before = {table: lake.silver(table) for table in tables.ALL}
    runs.run_to_silver(lake, clock)
    return frames.union_by_name(
        merge.report_merge_outcomes(lake, table, before[table]) for table in tables.ALL
    )


def sink_date_partitioned(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Write transactions by date as Parquet and JSON, then overwrite partitions with new rows."""
    # Rebalance by date once to avoid a shuffle in each of the four writes.
    rebalanced_df = ExportedBank(spark, data_dir).transactions.hint(
        "rebalance", "data_processamento"
    )
    transactions_df = runtime.materialize(
        rebalanced_df.sortWithinPartitions("data_processamento")
    )
    is_new = F.col("timestamp_ingestao") >= instant(split)
    affected_dates_df = (
        transactions_df.where(is_new).select("data_processamento").distinct()
    )
    affected_df = transactions_df.join(
        F.broadcast(affected_dates_df), "data_processamento", "left_semi"
    )

    def write_and_summarize(file_format: str) -> DataFrame:
        folder = runtime.new_scratch_path(spark, file_format)
        for batch_df in (transactions_df.where(~is_new), affected_df):
            dated.write_date_partitioned(
                batch_df, folder, "data_processamento", file_format
            )
        return (
            dated.read_date_partitioned(
                spark, folder, tables.TRANSACTIONS.types, file_format
            )
            .groupBy(
                F.lit(file_format).alias("file_format"), F.col("date").alias("data")
            )
            .agg(
                F.count("*").alias("n_rows"),
                money.total("valor_total_transacao").alias("valor_total"),
                F.max("timestamp_transacao").alias("last_transacao"),
                F.bool_or(is_new).alias("rewritten"),
            )
        )

    return frames.union_by_name(
        runtime.map_concurrently(spark, write_and_summarize, dated.FORMAT_OPTIONS)
    )


def _write_and_read_gold(
    spark: SparkSession, table: GoldTable, df: DataFrame
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    publish.publish_gold_folders(lake, {table: lake.gold(table).overwrite(df)})
    return lake.gold_folder_rows(table)


def dim_cliente(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension, excluding identity documents and contact details."""
    customers_df = ExportedBank(spark, data_dir).customers
    return _write_and_read_gold(
        spark, star.CUSTOMERS, gold.build_customer_dimension(customers_df)
    )


def dim_conta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account dimension, with descriptive type and status labels."""
    accounts_df = ExportedBank(spark, data_dir).accounts
    return _write_and_read_gold(
        spark, star.ACCOUNTS, gold.build_account_dimension(accounts_df)
    )


def dim_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, with one row per day from the first transaction to the last."""
    date_range = gold.get_date_range(ExportedBank(spark, data_dir).transactions)
    return _write_and_read_gold(
        spark, star.CALENDAR, gold.build_date_dimension(date_range)
    )


def fct_transacoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: every transaction with its channel, paying account and customer."""
    bank = ExportedBank(spark, data_dir)
    return _write_and_read_gold(
        spark, star.FACTS, gold.facts(bank.transactions, bank.cards, bank.accounts)
    )


def _build_gold_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = create_scratch_lakehouse(spark, data_dir, history=feeds.ALL_FEEDS)
    runtime.map_concurrently(spark, partial(merge.update_table, lake), tables.ALL)
    publish.refresh_gold(lake)
    return lake


def gold_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and return its report on invalid keys, orphan rows and drift from silver."""
    return _build_gold_lakehouse(spark, data_dir).integrity_report().rows()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate gold; aggregate by month, channel, account type and customer state."""
    lake = _build_gold_lakehouse(spark, data_dir)
    return volumes.summarize_star_schema(
        {table: lake.gold_folder_rows(table) for table in star.ALL_TABLES}
    )


def gold_open_publication(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Build, refresh and rebuild gold, and summarize its published folders after each stage."""
    lake = Lakehouse.scratch(spark)
    bank = ExportedBank(spark, data_dir)
    is_old = F.col("timestamp_ingestao") < instant(split)
    snapshots = {table: [] for table in star.ALL_TABLES}

    def merge_loads(load_filter: Column, table: SilverTable) -> None:
        merge.merge(lake.silver(table), table, bank.versions(table).where(load_filter))

    def capture_snapshot(table: GoldTable) -> None:
        snapshots[table].append(runtime.materialize(lake.gold_folder_rows(table)))

    def validate() -> None:
        if violations := integrity.filter_critical_violations(
            publish.validate_gold_folders(lake)
        ).collect():
            raise RuntimeError(f"the gold folders are damaged: {violations}")

    stages = {"first": is_old, "refresh": ~is_old, "rebuild": None}
    for load_filter in stages.values():
        if load_filter is not None:
            runtime.map_concurrently(
                spark, partial(merge_loads, load_filter), tables.ALL
            )
        publish.refresh_gold(lake, rebuild=load_filter is None)
        runtime.run_concurrently(
            spark,
            validate,
            *(partial(capture_snapshot, table) for table in star.ALL_TABLES),
        )
    return frames.union_by_name(
        _compare_stages(table, dict(zip(stages, snapshots[table])))
        for table in star.ALL_TABLES
    )


def _compare_stages(table: GoldTable, snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Count each stage's rows, keys and rows absent from the previous stage, in one shuffle."""
    tagged_df = frames.union_by_name(
        df.withColumn("_read", F.lit(index))
        for index, df in enumerate(snapshots.values())
    )
    count_exprs = (
        F.expr(f"count_if(_read = {index}) AS in_{stage}")
        for index, stage in enumerate(snapshots)
    )
    row_counts_df = (
        tagged_df.repartition(table.key).groupBy(*table.columns).agg(*count_exprs)
    )
    key_aggs, stage_structs = [], []
    for previous_stage, stage in pairwise([None, *snapshots]):
        n_rows = F.col(f"in_{stage}")
        n_new = (
            F.when(F.col(f"in_{previous_stage}") == 0, n_rows)
            if previous_stage
            else n_rows
        )
        key_aggs += [
            F.sum(n_rows).alias(f"rows_{stage}"),
            F.sum(n_new).alias(f"new_{stage}"),
        ]
        total_amount = F.lit(None).cast(money.TOTAL_TYPE)
        if table is star.FACTS:
            total_amount = snapshots[stage].select(money.total("valor")).scalar()
        stage_structs.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.lit(table.name).alias("tabela"),
                F.zeroifnull(f"rows_{stage}").alias("n_rows"),
                F.col(f"keys_{stage}").alias("n_keys"),
                F.zeroifnull(f"new_{stage}").alias("n_new"),
                total_amount.alias("valor_total"),
            )
        )
    key_counts_df = row_counts_df.groupBy(table.key).agg(*key_aggs)
    totals_df = key_counts_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in key_counts_df.columns[1:]),
        *(
            f"count(if(rows_{stage} > 0, {table.key}, NULL)) AS keys_{stage}"
            for stage in snapshots
        ),
    )
    return totals_df.select(F.array(*stage_structs).alias("lines")).select(
        F.inline("lines")
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, split: datetime = REPLAY_SPLIT
) -> DataFrame:
    """Write the facts as of ``split``, refresh them incrementally and report the changed dates."""
    bank = ExportedBank(spark, data_dir)
    is_old = F.col("timestamp_ingestao") < instant(split)
    old_cards_df = silver.get_current_rows(
        tables.CARDS, bank.versions(tables.CARDS).where(is_old)
    )
    old_accounts_df = silver.get_current_rows(
        tables.ACCOUNTS, bank.versions(tables.ACCOUNTS).where(is_old)
    )
    fact_input_df = bank.transactions.select(
        *gold.FACT_INPUT_COLUMNS, "timestamp_ingestao"
    )
    transactions_df, old_holdings, new_holdings = runtime.run_concurrently(
        spark,
        partial(runtime.materialize, fact_input_df),
        publish.Holdings(old_cards_df, old_accounts_df).materialized,
        publish.Holdings(bank.cards, bank.accounts).materialized,
    )
    old_facts_df = gold.facts(transactions_df.where(is_old), *old_holdings)
    lake = Lakehouse.scratch(spark)
    old_table = lake.gold(star.FACTS).overwrite(old_facts_df)
    publish.publish_gold_folders(lake, {star.FACTS: old_table})
    new_table = publish.refresh_facts(
        old_table,
        transactions_df,
        transactions_df.where(~is_old),
        old_holdings,
        new_holdings,
    )
    publish.publish_gold_folders(lake, {star.FACTS: new_table})
    return publish.summarize_fact_changes(old_table, new_table)


def landing_to_gold(
    spark: SparkSession, data_dir: str, clock: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Run the pipeline from landing to gold and total approved transactions by day and channel."""
    lake = create_scratch_lakehouse(
        spark, data_dir, history=feeds.ALL_FEEDS, waiting=feeds.ALL_FEEDS
    )
    runs.run_to_gold(lake, clock)
    return gold.daily_summary(lake.published_gold()[star.FACTS].rows())
