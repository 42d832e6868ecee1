"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.session import cut_lineage, release


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from each node of an undirected edge table.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", 2014) until the edges no
    longer change: every step links a node's neighbours to the smallest of
    them, so chains halve and each component ends as a star around its
    smallest node. A node's neighbours are only ever reduced to their minimum,
    never gathered, and no limit is set on the number of steps.

    Edges with a null end and self loops link nothing. Returns one row
    ``(node, component)`` per node with an edge to another node.
    """
    links = (edges.filter(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    links = cut_lineage(links)
    seen = _signature(links)
    while seen[0]:
        around = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = around.groupBy("hi").agg(F.min("lo").alias("m"))
        nearest = nearest.select(F.col("hi").alias("node"), F.least("hi", "m").alias("m"))
        large = (links.join(nearest, links["lo"] == nearest["node"])
                 .select("hi", F.col("m").alias("lo")).distinct())
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(smallest, "hi").filter(F.col("lo") != F.col("m"))
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        stars = smallest.select("hi", F.col("m").alias("lo"))
        step = cut_lineage(small.unionByName(stars).distinct())
        release(links)
        links, before = step, seen
        seen = _signature(links)
        if seen == before:
            break
    roots = links.select("lo").distinct().select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _signature(links: DataFrame) -> tuple:
    """Row count and order-free digest of an edge table."""
    digest = F.xxhash64("hi", "lo")
    row = links.agg(F.count(F.lit(1)), F.bit_xor(digest), F.sum(digest.cast("decimal(20,0)"))).first()
    return tuple(row)


def hops_from(edges: DataFrame, starts: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Fewest edges from any of ``starts`` (column ``node``) to each node they reach, as ``(node, hops)``.

    A breadth-first search over undirected edges. Each round joins only the
    nodes found by the last one, and ends when a round finds none. Edges with
    a null end are left out.
    """
    pairs = edges.select(F.col(a).alias("node"), F.col(b).alias("next")).dropna()
    pairs = cut_lineage(pairs.unionByName(pairs.select(F.col("next").alias("node"), F.col("node").alias("next"))).distinct())
    newest = cut_lineage(starts.select("node").dropna().distinct().withColumn("hops", F.lit(0)))
    found, hops = newest, 0
    while not newest.isEmpty():
        hops += 1
        reached = pairs.join(newest.select("node"), "node", "left_semi").select(F.col("next").alias("node")).distinct()
        newest = cut_lineage(reached.join(found, "node", "left_anti").withColumn("hops", F.lit(hops)))
        found = found.unionByName(newest)
    return found
