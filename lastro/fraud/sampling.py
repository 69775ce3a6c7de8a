"""Transaction sampling for manual audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.draws import DEFAULT_SEED
from lastro.layers.parties import payments

STRATUM_COLUMNS = ["data", "canal", "status"]


def stratified_sample(
    transactions: DataFrame, per_stratum: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to ``per_stratum`` transactions per day, channel and status, with sampling weights.

    Rows are ranked by a hash of the ID, so an auditor can reproduce the sample with any tool. Spark
    limits each stratum to the sample size within each task before the shuffle.
    """
    payments_df = payments(transactions)
    stratum_sizes = payments_df.groupBy(STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_size")
    )
    sample_window = Window.partitionBy(STRATUM_COLUMNS).orderBy(
        F.expr(f"sha2('{seed}:' || id_transacao, 256)")
    )
    return (
        payments_df.withColumn("draw", F.row_number().over(sample_window))
        .where(f"draw <= {per_stratum}")
        .join(stratum_sizes, STRATUM_COLUMNS)
        .selectExpr(
            "id_transacao",
            *STRATUM_COLUMNS,
            "valor",
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
        )
    )
