"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): one root for each component of ``links`` (a bigint, b bigint).

    Every node joins the neighbour of lowest random rank, itself included, and
    the links are then redrawn between the nodes joined to. Ranks being random,
    long chains shrink by a constant factor a round, as stars do. Neighbour
    lists are never gathered: a node's choice is a running minimum, so a node
    with very many links is combined before the shuffle. Links with a null end
    and links of a node to itself are ignored.
    """
    def rank(c: str):
        return F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))

    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        choice = both.groupBy("a").agg(F.min(rank("b")).alias("low"))
        joined = stored(choice.select(F.col("a").alias("node"), F.least(rank("a"), "low")["node"].alias("to")), "joined")
        if roots is None:
            roots = joined.select("node", F.col("to").alias("root"))
        else:
            step = joined.select(F.col("node").alias("root"), "to")
            roots = stored(roots.join(step, "root", "left").select(
                "node", F.coalesce("to", "root").alias("root")), "roots")
        edges = stored(
            edges.join(joined.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
