"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from switchboard.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the ends of ``edges(a, b)`` (longs): ``(node, component)``.

    Two nodes share a label when a path joins them.  In every round each node
    moves to the neighbour with the lowest hash, which keeps paths and leaves a
    fraction of the nodes, so the rounds grow with the logarithm of the longest
    path.  Tables are checkpointed per round; nothing is collected.  Null ends
    and loops are ignored; an empty table has no nodes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    labels = edges.selectExpr("explode(array(a, b)) AS node").distinct().selectExpr("node", "node AS component")
    while not edges.isEmpty():
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        rank = "struct(xxhash64({0}) AS h, {0} AS k)"
        moves = (both.groupBy("a").agg(F.expr(f"min({rank.format('b')})").alias("low"))
                 .selectExpr("a AS node", f"least(low, {rank.format('a')}).k AS target").checkpoint())
        labels = (labels.join(moves.withColumnRenamed("node", "component"), "component", "left")
                  .selectExpr("node", "coalesce(target, component) AS component").checkpoint())
        edges = (edges.join(moves.selectExpr("node AS a", "target AS ta"), "a")
                 .join(moves.selectExpr("node AS b", "target AS tb"), "b")
                 .where("ta <> tb").selectExpr("least(ta, tb) AS a", "greatest(ta, tb) AS b").distinct().checkpoint())
    return labels
