"""Analytics on the account graph built from approved PIX transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.layers.silver import filter_approved
from lastro.operators.communities import detect_communities
from lastro.operators.components import connected_components, label_components
from lastro.operators.pagerank import pagerank


def build_payment_graph(transfers: DataFrame) -> DataFrame:
    """Build edges from payer (``src``) to payee (``dst``), weighted by approved transfer count."""
    edges = (
        filter_approved(transfers)
        .groupBy("id_conta_origem", "id_conta_destino")
        .count()
    )
    return edges.toDF("src", "dst", "weight")


def find_reciprocal_components(graph: DataFrame) -> DataFrame:
    """Find connected components, linking only accounts that have both paid each other."""
    graph = runtime.materialize(graph)
    direction_counts = graph.groupBy(
        F.least("src", "dst"), F.greatest("src", "dst")
    ).count()
    reciprocal_edges = direction_counts.toDF("src", "dst", "n_directions").where(
        "n_directions = 2"
    )
    accounts = graph.selectExpr("explode(array(src, dst)) AS node").distinct()
    labelled = label_components(accounts, connected_components(reciprocal_edges))
    return labelled.toDF("id_conta", "component_id", "component_size")


def compute_centrality(graph: DataFrame) -> DataFrame:
    """Compute each account's PageRank, ignoring self-transfers."""
    return pagerank(graph.where("src <> dst")).toDF("id_conta", "score")


def detect_payment_communities(graph: DataFrame) -> DataFrame:
    """Detect communities of accounts that pay each other more often than expected by chance."""
    return detect_communities(graph.where("src <> dst")).toDF(
        "id_conta", "community_id", "community_size"
    )
