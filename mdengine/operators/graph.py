"""Connected components of large graphs.

Links are rewritten round by round until every node points straight at the
smallest node of its component.  A round has two halves: each node hands its
larger neighbours to its smallest one, then does the same with the smaller
ones and itself.  Long chains shorten by half or more each time, so the number
of rounds grows with the logarithm of a component's size.

A node's smallest neighbour is found by an aggregation that combines before
the shuffle, and stored before it is joined back, so that adaptive execution
can split the links of a node that has a large share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, materialize_counted


def _star(links: DataFrame, tag: str) -> DataFrame:
    """Point the neighbours in ``links`` (``u``, ``v``) at each node's smallest one, itself included."""
    smallest = materialize(links.groupBy("u").agg(F.min("v").alias("m"))
                           .select("u", F.least("u", "m").alias("m")), tag)
    return (links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select("u", F.col("m").alias("v"))).filter("u != v").distinct())


def _sum_of(column: Column) -> Column:
    """An order-free digest of a table's rows."""
    return F.sum(column.cast("decimal(38,0)"))


def components(links: DataFrame) -> DataFrame:
    """Label each node of ``links`` (numeric ``a``, ``b``) with the smallest node it is connected to.

    Returns ``node, component`` for the nodes that occur in a link to another
    node.  Links with a null end are skipped."""
    down = (links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    digest = {"digest": _sum_of(F.xxhash64("u", "v"))}
    down, seen = materialize_counted(down, "cc-links", digest)
    while seen["rows"]:
        both = down.union(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = materialize(both.groupBy("u").agg(F.min("v").alias("m"))
                               .select("u", F.least("u", "m").alias("m")), "cc-smallest")
        large = (both.filter("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .filter("u != v").distinct())
        large = materialize(large, "cc-large")
        before = seen
        down, seen = materialize_counted(_star(large, "cc-smaller"), "cc-small", digest)
        if seen == before:
            break
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Nodes are connected when they share a token -- a match key, a tax id, a
    spelling variant.  ``nodes`` has one column ``node`` (distinct ids of any
    ordered type); ``links`` has columns ``node`` and ``token``.  Returns
    ``node, component``.  A node without links is its own component.  Each
    token joins its nodes to the first of them, never every pair.
    """
    numbered = materialize(nodes.select("node").withColumn("id", F.monotonically_increasing_id()), "cc-nodes")
    held = materialize(links.filter("node is not null and token is not null").join(numbered, "node")
                       .select("id", "token").distinct(), "cc-tokens")
    first = materialize(held.groupBy("token").agg(F.min("id").alias("first")), "cc-first")
    labels = materialize(components(held.join(first, "token").select(F.col("id").alias("a"), F.col("first").alias("b")))
                         .withColumnRenamed("node", "id"), "cc-labels")
    grouped = numbered.join(labels, "id", "left").select("node", F.coalesce("component", "id").alias("group"))
    names = materialize(grouped.groupBy("group").agg(F.min("node").alias("component")), "cc-names")
    return grouped.join(names, "group").select("node", "component")
