"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a long, b long): the smallest node reachable.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. Both are a partial aggregate and a join, so a node
    with very many links is split like any other large key. Each pass is written to shared storage.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = materialize(small.unionByName(least.select("a", F.col("root").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        mark = state


def smallest_ids(classes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component_id): the smallest id in each node's component.

    ``classes`` has node and ``id``, the smallest id of the rows that the node stands for or null.
    """
    groups = connected_components(links)
    members = materialize(classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    return members.join(members.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("node", "component_id")
