"""Approximate heavy-hitter detection without shuffling the long tail of rare values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch tracking k values over n rows has a count error below this factor * n / k.
_ERROR_FACTOR = 3
_NUM_SHARDS = 16


def frequent_items(
    df: DataFrame, group_col: str, item_col: str, min_share: float, max_error: float
) -> DataFrame:
    """Find the non-null ``item_col`` values that make up at least ``min_share`` of their group.

    ``n_estimated`` is within ``max_error * n_total`` of the true count, and ``n_total`` is exact.
    There are no false negatives, but values below the threshold by up to twice that error may be
    included. Values are sharded across several sketches so that no single task merges them all.
    """
    share_cutoff = min_share - max_error
    max_items_tracked = math.ceil(_ERROR_FACTOR / max_error)
    top_k_expr = f"approx_top_k({item_col}, {math.ceil(1 / (share_cutoff - max_error))}, {max_items_tracked}) AS top"
    return (
        df.where(f"{item_col} IS NOT NULL")
        .groupBy(group_col, F.expr(f"pmod(xxhash64({item_col}), {_NUM_SHARDS})"))
        .agg(F.expr(top_k_expr), F.count("*").alias("n"))
        .groupBy(group_col)
        .agg(F.flatten(F.collect_list("top")).alias("top"), F.sum("n").alias("n_total"))
        .selectExpr(group_col, f"inline(top) AS ({item_col}, n_estimated)", "n_total")
        .where(F.col("n_estimated") >= F.col("n_total") * share_cutoff)
    )
