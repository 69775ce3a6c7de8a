"""Triangle detection and reachability in directed graphs, given as rows of ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.operators.joins import lookup_join
from lastro.sources import frames


def find_directed_triangles(edges: DataFrame, scope_col: str) -> DataFrame:
    """Find all three-node cycles among the distinct edges that share a ``scope_col`` value.

    Returns the scope, ``nodes`` as (a, b, c) starting at the smallest node, and the three ``edge``
    values as ``edges``. Each cycle is generated only at its lowest-degree node, from edges to
    higher-degree nodes. This avoids pairing a hub's neighbours, so m edges give O(m^1.5) candidates
    (Suri and Vassilvitskii, "Counting triangles and the curse of the last reducer", 2011).
    """
    edges = runtime.materialize(edges.where("src <> dst"))
    degrees = (
        edges.selectExpr(scope_col, "stack(2, src, true, dst, false) AS (node, leaves)")
        .groupBy(scope_col, "node")
        .agg(F.count("*").alias("degree"), F.count_if("leaves").alias("out_degree"))
        .where("out_degree BETWEEN 1 AND degree - 1")
    )
    for endpoint in ("src", "dst"):
        endpoint_degrees = degrees.selectExpr(
            scope_col, f"node AS {endpoint}", f"degree AS {endpoint}_degree"
        )
        edges = lookup_join(edges, endpoint_degrees, [scope_col, endpoint], "inner")
    orientation_expr = (
        "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst) AS rises"
    )
    edges = runtime.materialize(
        edges.selectExpr(scope_col, "src", "dst", "edge", orientation_expr)
    )

    out_edges = edges.where("rises").selectExpr(
        scope_col, "src AS x", "dst AS y", "edge AS xy"
    )
    in_edges = edges.where("NOT rises").selectExpr(
        scope_col, "src AS z", "dst AS x", "edge AS zx"
    )
    wedges = out_edges.join(in_edges, [scope_col, "x"])
    closing_edges = edges.selectExpr(scope_col, "src AS y", "dst AS z", "edge AS yz")
    rotations = "struct(x a, y b, z c), struct(y a, z b, x c), struct(z a, x b, y c)"
    return wedges.join(closing_edges, [scope_col, "y", "z"]).selectExpr(
        scope_col, f"least({rotations}) AS nodes", "array(xy, yz, zx) AS edges"
    )


def temporal_reachability(
    edges: DataFrame, source_nodes: DataFrame, max_hops: int
) -> DataFrame:
    """Find the other nodes reachable from ``source_nodes`` within ``max_hops`` time-ordered edges.

    Edge ``time`` must strictly increase along a path. Returns each ``node`` with its minimum
    ``hops`` and, independently, its earliest ``arrival``. An earlier arrival never rules out an
    onward edge, so each hop keeps only the earliest time per node rather than full paths.
    """
    edges = runtime.materialize(edges)
    traversable_edges = edges.join(
        source_nodes.selectExpr("node AS src"), "src", "left_semi"
    )
    frontiers = []
    for hops in range(1, max_hops + 1):
        arrivals = traversable_edges.groupBy(F.expr("dst AS node")).agg(
            F.min("time").alias("arrival")
        )
        frontier = runtime.materialize(arrivals)
        frontiers.append(frontier.withColumn("hops", F.lit(hops)))
        traversable_edges = edges.join(frontier.toDF("src", "arrival"), "src").where(
            "time > arrival"
        )
    return (
        frames.union_by_name(frontiers)
        .groupBy("node")
        .agg(F.min("hops").alias("hops"), F.min("arrival").alias("arrival"))
        .join(source_nodes, "node", "left_anti")
    )
