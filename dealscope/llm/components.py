"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of edges(a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    one, then its smaller neighbours.  Each component ends as a star around its smallest node.  The
    number of rounds grows with the logarithm of the component's width, and no step holds a hub's
    neighbours together: minima are combined before the shuffle, and Spark splits skewed joins.
    Loops and repeated edges do no harm; edges with a null end are ignored.
    """
    known = edges.where("a is not null and b is not null and a != b")
    links = known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        larger = links.join(least, "b").select("a", F.col("m").alias("b")).distinct()
        parent = larger.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(larger.join(parent, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(parent.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
