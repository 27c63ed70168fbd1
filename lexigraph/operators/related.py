"""Resources that articles link together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.sinks import materialize


def related_resources(links: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each target of the distinct (page, target) ``links``, the ``k`` others that share most of their pages with it.

    ``relatedness`` is the share of common pages among all pages that link either; pairs with fewer than ``min_shared``
    common pages do not count.  Of equally related ones the smallest come first.

    Pages with very many links are in nearly every target's list, and pairing all their targets would be the bulk of the
    work.  Two targets with ``min_shared`` common pages also meet on the smallest of these, which is among the
    ``min_shared - 1`` largest pages of neither.  So each target's largest pages find no pairs; they are only looked up for
    the pairs that the other pages found.
    """
    spark = links.sparkSession
    size = links.groupBy("page").agg(F.count(F.lit(1)).alias("size"))
    sized = materialize(links.join(size, "page"), scratch_path(spark, "sized-links"))
    order = Window.partitionBy("target").orderBy(F.desc("size"), "page")
    large = sized.withColumn("place", F.row_number().over(order)).where(F.col("place") < min_shared).select("target", "page")
    large = materialize(large, scratch_path(spark, "large-pages"))
    others = materialize(sized.join(large, ["target", "page"], "left_anti").select("target", "page"), scratch_path(spark, "other-pages"))

    a, b = (others.select("page", F.col("target").alias(name)) for name in "ab")
    met = materialize(a.join(b, "page").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")), scratch_path(spark, "pairs"))
    ends = {name: F.col("target").alias(name) for name in "ab"}
    on_large = [
        met.select("a", "b").join(large.select(ends["a"], "page"), "a").join(sized.select(ends["b"], "page"), ["b", "page"], "left_semi"),
        met.select("a", "b").join(large.select(ends["b"], "page"), "b").join(others.select(ends["a"], "page"), ["a", "page"], "left_semi")]
    more = [x.select("a", "b", F.lit(1).cast("long").alias("shared")) for x in on_large]
    shared = (met.unionByName(more[0]).unionByName(more[1]).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
              .where(F.col("shared") >= min_shared))

    pages = materialize(sized.groupBy("target").agg(F.count(F.lit(1)).alias("pages")), scratch_path(spark, "page-counts"))
    counted = (shared.join(pages.select(ends["a"], F.col("pages").alias("of_a")), "a").join(pages.select(ends["b"], F.col("pages").alias("of_b")), "b")
               .withColumn("relatedness", F.col("shared") / (F.col("of_a") + F.col("of_b") - F.col("shared"))))
    sides = F.array(*(F.struct(F.col(x).alias("resource"), F.col(y).alias("related"), "shared", "relatedness") for x, y in ("ab", "ba")))
    best = Window.partitionBy("resource").orderBy(F.desc("relatedness"), "related")
    return (counted.select(F.inline(sides)).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
            .select("resource", "related", "rank", "shared", "relatedness"))
