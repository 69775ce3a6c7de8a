"""Gold star schema checks: primary keys, referential integrity and reconciliation with silver.

Checks first produce *findings*: ``n`` violations of a ``check_name`` for a key ``value`` and, for
facts, a date. This allows findings for unchanged dates to be reused in incremental runs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.model import star
from lastro.model.star import GoldTable
from lastro.operators.joins import broadcast_if_small
from lastro.sources import frames

# Foreign keys, each given as: child table, referenced dimension, null check name and orphan
# check name.
LINKS = (
    (star.FACTS, star.ACCOUNTS, "fact_null_conta", "fact_orphan_conta"),
    (star.FACTS, star.CUSTOMERS, "fact_null_cliente", "fact_orphan_cliente"),
    (star.FACTS, star.CALENDAR, None, "fact_orphan_data"),
    (star.ACCOUNTS, star.CUSTOMERS, None, "conta_orphan_cliente"),
)
DRIFT_CHECKS = ("count_drift", "total_drift")
FINDING_COLUMNS = {
    "check_name": "string",
    "data": "date",
    "value": "string",
    "n": "bigint",
}

_LINK_CHECKS = [name for _, _, *names in LINKS for name in names if name]


def count_violations(
    gold: Mapping[GoldTable, DataFrame], transactions: DataFrame
) -> DataFrame:
    """Return one row per check with its ``n_violations``, including checks with none."""
    return summarise_violations(findings(gold, transactions))


def findings(
    gold: Mapping[GoldTable, DataFrame], transactions: DataFrame, *earlier: DataFrame
) -> DataFrame:
    """Find violations in the dimensions and in the given dates' facts and transactions.

    ``earlier`` findings for other dates are retained, except orphans whose parent now exists.
    """
    parents = {
        dimension: broadcast_if_small(gold[dimension].select(dimension.key))
        for dimension in {dimension for _, dimension, *_ in LINKS}
    }
    orphans = [
        _find_orphans(child, gold[child], parents[dimension], *checks)
        for child, dimension, *checks in LINKS
    ]
    existing_keys = frames.union_by_name(
        gold[dimension].selectExpr(
            f"'{check}' AS check_name", f"string({dimension.key}) AS value"
        )
        for _, dimension, _, check in LINKS
    )
    unresolved = (
        df.join(existing_keys, ["check_name", "value"], "left_anti") for df in earlier
    )
    key_violations = (_find_key_violations(table, df) for table, df in gold.items())
    return frames.union_by_name(
        [
            *orphans,
            *unresolved,
            *key_violations,
            _reconcile_with_silver(gold[star.FACTS], transactions),
        ]
    )


def summarise_violations(findings_df: DataFrame) -> DataFrame:
    """Aggregate findings into a violation count per check."""
    key_checks = [
        f"{kind}_key:{t.name}"
        for t in star.ALL_TABLES
        for kind in ("duplicate", "null")
    ]
    check_names = F.lit([*key_checks, *_LINK_CHECKS, *DRIFT_CHECKS])
    all_checks = findings_df.sparkSession.tvf.explode(check_names).toDF("check_name")
    violation_count = F.expr("coalesce(sum(n), 0) AS n_violations")
    return (
        frames.union_by_name([findings_df, all_checks])
        .groupBy("check_name")
        .agg(violation_count)
    )


def filter_critical_violations(report: DataFrame) -> DataFrame:
    """Return violations that source data cannot cause: all except null or orphaned foreign keys."""
    return report.where(
        (F.col("n_violations") > 0) & ~F.col("check_name").isin(_LINK_CHECKS)
    )


def _find_key_violations(table: GoldTable, df: DataFrame) -> DataFrame:
    date_sql = table.partition_by or "date(NULL)"
    dated_keys = df.selectExpr(f"{table.key} AS key", f"{date_sql} AS _date")
    grouping_keys = dated_keys.selectExpr(
        "*", "if(key IS NULL, _date, NULL) AS date_of_nulls"
    )
    return (
        frames.repartition_for_grouping(grouping_keys, "key", "date_of_nulls")
        .groupBy("key", "date_of_nulls")
        .agg(F.count("*").alias("n"), F.min("_date").alias("first_date"))
        .where("key IS NULL OR n > 1")
        .selectExpr(
            f"if(key IS NULL, 'null', 'duplicate') || '_key:{table.name}' AS check_name",
            "first_date AS data",
            "string(key) AS value",
            "if(key IS NULL, n, 1) AS n",
        )
    )


def _find_orphans(
    table: GoldTable,
    df: DataFrame,
    parents: DataFrame,
    null_check: str | None,
    orphan_check: str,
) -> DataFrame:
    """Find foreign keys that are null or missing from ``parents``. Only those rows are aggregated.

    If ``parents`` is too large to broadcast, adaptive query execution splits skewed partitions.
    """
    (key,) = parents.columns
    foreign_keys = df.selectExpr(f"{table.partition_by or 'date(NULL)'} AS _date", key)
    unmatched_counts = (
        foreign_keys.join(parents, key, "left_anti").groupBy("_date", key).count()
    )
    return unmatched_counts.selectExpr(
        f"if({key} IS NULL, nullif('{null_check or ''}', ''), '{orphan_check}') AS check_name",
        "_date AS data",
        f"string({key}) AS value",
        "count AS n",
    ).where("check_name IS NOT NULL")


def _reconcile_with_silver(facts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find dates where the facts differ from silver in row count or total amount."""
    combined = facts.selectExpr("data", "valor", "true AS in_gold").union(
        transactions.selectExpr("data_processamento", "valor_total_transacao", "false")
    )
    match_conditions = (
        "count_if(in_gold) = count_if(NOT in_gold)",
        "sum(if(in_gold, valor, NULL)) = sum(if(in_gold, NULL, valor))",
    )
    daily_checks = (
        combined.groupBy("data")
        .agg(*map(F.expr, match_conditions))
        .toDF("data", *DRIFT_CHECKS)
    )
    check_results = daily_checks.unpivot("data", None, "check_name", "same")
    return check_results.where("same IS NOT TRUE").selectExpr(
        "check_name", "data", "1L AS n"
    )
