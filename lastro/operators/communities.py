"""Community detection on undirected edges with ``src``, ``dst`` and an integer ``weight``."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.operators.joins import lookup_join


class _GraphLevel(NamedTuple):
    """A coarsened graph whose nodes are communities, with internal weight stored as self-loops."""

    edges: DataFrame
    degrees: DataFrame
    total_weight: int
    modularity: float


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Label each ``node`` with its community's smallest node ID (``root``) and ``size``.

    In each iteration, all communities pick in parallel the neighbour with the highest modularity
    gain. Mutual pairs merge, along with the communities whose picks lead to them, and the graph is
    coarsened. This repeats while modularity improves by at least ``min_gain``. Merges follow edges,
    so every community is connected. Ties are broken by hash, so the result is deterministic.
    """
    with runtime.temporary_scratch(edges.sparkSession) as scratch_dir:
        level = _build_level(edges, scratch_dir)
        membership = level.degrees.selectExpr("node", "node AS label")
        gain = min_gain
        while level.total_weight and gain >= min_gain:
            best_neighbours = runtime.materialize(
                _find_best_neighbours(level), scratch_dir
            )
            merges = runtime.materialize(_select_merges(best_neighbours), scratch_dir)
            coarsened_edges = _apply_merges(
                _apply_merges(level.edges, "src", merges), "dst", merges
            )
            previous_level, level = level, _build_level(coarsened_edges, scratch_dir)
            gain = level.modularity - previous_level.modularity
            if gain > 0:
                membership = _apply_merges(membership, "label", merges)
        membership = runtime.materialize(membership)
    communities = membership.groupBy("label").agg(
        F.min("node").alias("root"), F.count("*").alias("size")
    )
    return lookup_join(membership, communities, "label").drop("label")


def _build_level(edges: DataFrame, scratch_dir: str) -> _GraphLevel:
    endpoints = (F.expr("least(src, dst) AS src"), F.expr("greatest(src, dst) AS dst"))
    edges, (total_weight, internal_weight) = runtime.materialize_and_measure(
        edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight")),
        F.sum("weight"),
        F.expr("sum(if(src = dst, weight, 0))"),
        within=scratch_dir,
    )
    degrees, (squared_degree_sum,) = runtime.materialize_and_measure(
        edges.selectExpr("explode(array(src, dst)) AS node", "weight")
        .groupBy("node")
        .agg(F.sum("weight").alias("degree")),
        F.expr("sum(CAST(degree AS decimal(18,0)) * degree)"),
        within=scratch_dir,
    )
    modularity = (
        internal_weight / total_weight
        - int(squared_degree_sum) / (2 * total_weight) ** 2
        if total_weight
        else 0.0
    )
    return _GraphLevel(edges, degrees, total_weight or 0, modularity)


def _find_best_neighbours(level: _GraphLevel) -> DataFrame:
    """Find each community's neighbour with the highest positive modularity gain."""
    gain_expr = f"weight - double(src_degree) * dst_degree / {2 * level.total_weight} AS surplus"
    return (
        level.edges.where("src <> dst")
        .join(level.degrees.toDF("src", "src_degree"), "src")
        .join(level.degrees.toDF("dst", "dst_degree"), "dst")
        .selectExpr(
            "stack(2, src, dst, dst, src) AS (node, other)",
            gain_expr,
            "hash(src, dst) tie",
        )
        .where("surplus > 0")
        .groupBy("node")
        .agg(F.expr("max(struct(surplus, tie, other)).other AS choice"))
    )


def _select_merges(best_neighbours: DataFrame) -> DataFrame:
    """Map communities within two hops of a mutual pair to the pair's smaller ID (``target``)."""
    two_hops = best_neighbours.toDF("node", "first").join(
        best_neighbours.toDF("first", "second"), "first"
    )
    next_two_hops = two_hops.selectExpr(
        "node AS second", "first AS third", "second AS fourth"
    )
    mergeable = two_hops.join(next_two_hops, "second").where("fourth = second")
    return mergeable.selectExpr("node", "least(second, third) AS target")


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "target"), column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")
