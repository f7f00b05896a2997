"""Connected components of a graph held as an edge DataFrame.

Every round points each node and its neighbours at the smallest neighbour, first
from the larger side and then from the smaller one, so long chains fold together
in a logarithmic number of rounds. A round is joins and partially aggregated
minima over the edges: a hub's edges are never gathered in one group. Each round's
edges are stored in the session's shared folder, which cuts the lineage and
survives lost executors. Rounds stop when the edges stop changing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raintap.operators.storage import new_table_path, store_and_reload


def _toward_smallest(edges: DataFrame) -> DataFrame:
    """One round: ``edges`` of (node, lower) re-hung on the smallest neighbours."""
    both = edges.unionByName(edges.select(F.col("lower").alias("node"), F.col("node").alias("lower")))
    lowest = both.groupBy("node").agg(F.min("lower").alias("lowest"))
    hung = (both.where(F.col("lower") > F.col("node")).join(lowest, "node")
            .select(F.col("lower").alias("node"), F.least("node", "lowest").alias("lower")).distinct())
    lowest = hung.groupBy("node").agg(F.min("lower").alias("lowest"))
    linked = hung.join(lowest, "node")
    return (linked.select("node", F.col("lowest").alias("lower"))
            .unionByName(linked.select(F.col("lower").alias("node"), F.col("lowest").alias("lower")))
            .where(F.col("node") != F.col("lower")).distinct())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` of every node that has an edge to another node.

    ``left`` and ``right`` hold ids of one comparable type; a component is named by
    its smallest id. Edges with a NULL end and edges from a node to itself are
    ignored, repeats are allowed. No edges give an empty table.
    """
    spark = edges.sparkSession
    links = (edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("lower"))
             .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
             .distinct())
    links = store_and_reload(links, new_table_path(spark, "components"))
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "lower").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = store_and_reload(_toward_smallest(links), new_table_path(spark, "components"))
    stars = links.select("node", F.col("lower").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Component of every node: ``(left, component)`` and ``(right, component)``.

    Both sides hold strings. The component id is the smallest left id in the
    component. ``edges`` with a NULL end are ignored; repeats are allowed.
    """
    pairs = edges.select(F.concat(F.lit("0"), left).alias("a"), F.concat(F.lit("1"), right).alias("b"))
    nodes = connected_components(pairs, "a", "b").select(
        F.substring("node", 1, 1).alias("side"), F.expr("substring(node, 2)").alias("id"),
        F.expr("substring(component, 2)").alias("component"))
    return (nodes.where("side = '0'").select(F.col("id").alias(left), "component"),
            nodes.where("side = '1'").select(F.col("id").alias(right), "component"))
