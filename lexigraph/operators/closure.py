"""Iterative graph jobs: redirect closure and connected components.

Both run until a fixed point and need about as many rounds as the logarithm of the longest
path.  The loop on the Spark driver only asks whether anything is left to do; every round's
table is checkpointed to the shared checkpoint folder, which cuts the lineage and survives
lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def redirect_closure(edges: DataFrame) -> DataFrame:
    """For every redirect source, the terminal resources it reaches with the
    shortest hop count, and whether a cycle is reachable from it.

    Path lengths double each round: ``ends`` holds the terminals reached in at most
    2^k hops, ``open_walks`` the non-terminal nodes exactly 2^k hops away.  A walk as long
    as there are resources has passed one twice, so sources whose walks are still
    open then reach a cycle.  A source that reaches no terminal gets one row with
    NULL target and hops.
    """
    e = edges.select(F.col("source").alias("src"), F.col("target").alias("dst")) \
        .where(F.col("src") != F.col("dst")).distinct()
    e = _cut(e)
    sources = e.select(F.col("src").alias("source")).distinct()
    inner = sources.withColumnRenamed("source", "node")
    first = e.select(F.col("src").alias("source"), F.col("dst").alias("node"))
    ends = _cut(first.join(inner, "node", "left_anti").select("source", "node", F.lit(1).cast("bigint").alias("hops")))
    open_walks = _cut(first.join(inner, "node", "left_semi").select("source", "node"))
    length, resources = 1, sources.count()
    while length <= resources and not open_walks.isEmpty():
        on = ends.select(F.col("source").alias("node"), F.col("node").alias("end"), "hops")
        further = open_walks.join(on, "node").select(
            "source", F.col("end").alias("node"), (F.col("hops") + length).alias("hops"))
        ends = _cut(ends.unionByName(further).groupBy("source", "node").agg(F.min("hops").alias("hops")))
        on = open_walks.select(F.col("source").alias("node"), F.col("node").alias("end"))
        open_walks = _cut(open_walks.join(on, "node").select("source", F.col("end").alias("node")).distinct())
        length *= 2
    cyclic = open_walks.select("source").distinct().withColumn("cyclic", F.lit(True))
    return (sources.join(cyclic, "source", "left").join(ends, "source", "left")
            .select("source", F.col("node").alias("final_target"), "hops",
                    F.coalesce("cyclic", F.lit(False)).alias("cyclic")))


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every node on an edge; component is the smallest node that links reach.

    Alternates two steps until the edges stay the same: every node passes its larger
    neighbours on to its smallest one, then every node passes its smaller neighbours on.
    What remains are stars around the smallest node of each component.
    """
    def ordered(x: DataFrame) -> DataFrame:
        return x.where(F.col("hi") != F.col("lo")).select(
            F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).distinct()

    def mark(x: DataFrame) -> tuple:
        return tuple(x.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())

    given = edges.select(F.col(a).alias("hi"), F.col(b).alias("lo")).where("hi is not null and lo is not null")
    links = _cut(ordered(given))
    before = mark(links)
    while before[0]:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ordered(both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
        links = _cut(ordered(small))
        after = mark(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    alone = given.where("hi = lo").select(F.col("hi").alias("node"), F.col("hi").alias("component")).distinct()
    found = links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
    return found.unionByName(alone.join(found.select("node"), "node", "left_anti"))


def connected_components(pairs: DataFrame, node: str = "word", via: str = "target") -> DataFrame:
    """Connected components of nodes that share a ``via`` value, transitively.

    Returns (node, component, size), component being the smallest node of the component.
    Each node is linked with the smallest node of each of its ``via`` values, which
    connects the same nodes as linking all of them.
    """
    nv = pairs.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    first = nv.groupBy("v").agg(F.min("n").alias("m"))
    labels = components(nv.join(first, "v").select("n", "m"), "n", "m")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias(node), "component", "size")
