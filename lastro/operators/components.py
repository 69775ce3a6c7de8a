"""Connected components of an undirected graph, given as rows of ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected components in
    MapReduce and beyond" (2014), until every component is a star. The number of iterations is
    polylogarithmic in the path length. Each step is a min aggregation and a join, so no node's
    adjacency list is ever collected in one place.
    """
    links = edges.where("src <> dst").selectExpr(
        "greatest(src, dst) node", "least(src, dst) root"
    )
    with runtime.temporary_scratch(edges.sparkSession) as scratch_dir:
        links = runtime.materialize(links.distinct(), scratch_dir)
        while True:
            neighbourhoods, (n_unconverged,) = runtime.materialize_and_measure(
                _summarize_neighbourhoods(links),
                F.expr("count_if(least < node AND degree > 1)"),
                within=scratch_dir,
            )
            if not n_unconverged:
                return runtime.materialize(links)
            links = runtime.materialize(
                _small_star(_large_star(links, neighbourhoods)), scratch_dir
            )


def _summarize_neighbourhoods(links: DataFrame) -> DataFrame:
    """Compute each node's degree and the smallest ID among itself and its neighbours."""
    endpoints = links.selectExpr("explode(array(node, root)) AS node", "root")
    return endpoints.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("degree")
    )


def _large_star(links: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = links.join(neighbourhoods.selectExpr("node AS root", "least"), "root")
    return joined.selectExpr("node", "least AS root").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("least"))
    joined = lookup_join(links, min_neighbours, "node", "inner")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def label_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``root`` (itself by default) and its component's ``size``."""
    labelled = nodes.join(roots, "node", "left").selectExpr(
        "node", "coalesce(root, node) AS root"
    )
    non_root_counts = (
        roots.where("node <> root").groupBy("root").agg(F.count("*").alias("n"))
    )
    return lookup_join(labelled, non_root_counts, "root").selectExpr(
        "node", "root", "1 + nvl(n, 0) AS size"
    )
