"""PageRank of a directed graph, given as distinct rows of ``src``, ``dst`` and ``weight``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.operators.joins import (
    SALT,
    find_hot_keys,
    replicate_for_salts,
    lookup_join,
    salted,
)
from lastro.sources import frames


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node``'s ``score`` after a fixed number of iterations from a uniform start.

    Every node starts with unit mass, which propagates along the edges with one join and one sum
    per step. The scores are a weighted sum of the mass distributions after 0, 1, 2... steps.
    Teleportation and dangling nodes only affect those weights, so no step has to redistribute mass
    to every node. Edges are partitioned once and never reshuffled, with hot source nodes salted
    across all tasks. Each step is materialized to truncate the lineage.
    """
    with runtime.temporary_scratch(edges.sparkSession) as scratch_dir:
        edges, (n_edges,) = runtime.materialize_and_measure(
            edges, F.count("*"), within=scratch_dir
        )
        mass_df = edges.selectExpr(
            "explode(array(src, dst)) AS node", "1D AS units"
        ).distinct()
        distributions, mass_totals = [], []
        hot_keys = runtime.materialize(find_hot_keys(edges, ["src"]), scratch_dir)
        with runtime.cached(
            prepare_transition_edges(edges, hot_keys, n_edges)
        ) as transitions:
            for _ in range(iterations + 1):
                step_df, (total_mass,) = runtime.materialize_and_measure(
                    mass_df, F.sum("units"), within=scratch_dir
                )
                distributions.append(step_df)
                mass_totals.append(total_mass or 0.0)
                outgoing_df = replicate_for_salts(
                    step_df.withColumnRenamed("node", "src"), ["src"], hot_keys
                )
                contributions_df = transitions.join(outgoing_df, ["src", SALT])
                mass_df = contributions_df.groupBy(F.expr("dst AS node")).agg(
                    F.expr("sum(units * share) units")
                )
        weighted_df = frames.union_by_name(
            distribution.select("node", (F.col("units") * weight).alias("score"))
            for distribution, weight in zip(
                distributions, _walk_weights(mass_totals, damping)
            )
        )
        return runtime.materialize(
            weighted_df.groupBy("node").agg(F.sum("score").alias("score"))
        )


def prepare_transition_edges(
    edges: DataFrame, hot_keys: DataFrame, n_edges: int
) -> DataFrame:
    """Compute each edge's transition probability (``share``), partitioned by source and salt."""
    out_weights_df = edges.groupBy("src").agg(F.sum("weight").alias("sent"))
    transitions = lookup_join(edges, out_weights_df, "src").selectExpr(
        "src", "dst", "weight / sent AS share"
    )
    n_tasks = runtime.get_task_count(edges.sparkSession, n_edges)
    partitioned_df = salted(transitions, ["src"], hot_keys, "dst").repartition(
        n_tasks, "src", SALT
    )
    return partitioned_df.sortWithinPartitions("src", SALT)


def _walk_weights(mass_totals: list[float], damping: float) -> list[float]:
    """Return the weight of each walk length, given the total mass remaining after each step.

    Each iteration extends every walk by one step and applies the damping factor. The remaining
    probability needed for the scores to sum to 1 restarts uniformly across all nodes.
    """
    n_nodes = mass_totals[0] or 1
    weights = [1 / n_nodes]
    for _ in mass_totals[1:]:
        damped_weights = [damping * weight for weight in weights]
        retained_mass = sum(
            weight * total for weight, total in zip(damped_weights, mass_totals[1:])
        )
        weights = [(1 - retained_mass) / n_nodes, *damped_weights]
    return weights
