"""Mix sources to target shares of words by entropy balancing.

Every document gets a rate at which it is taken.  Among all rates that meet its source's word
target, the ones closest in entropy to taking each document once are exponentially tilted:
``min(cap, exp(tilt * size / mean size))``.  The tilt solves a convex dual with one unknown per
source.  Newton steps find it from the source's size classes, for all sources side by side.
Rates are then rounded to whole copies with a hash of the key, at a cut that brings each
source's words to the target within about one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Newton steps, guarded by bisection.
STEPS = 60
#: Parts that the range of rounding cuts is split into, twice.
PARTS = 4096


def count_words(text: Column) -> Column:
    """Number of maximal runs of characters other than the blank and 0x09-0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Word target of each source: (source_key, source_size, target).

    Sources in code point order, null last, get the weights in turn.  They share ``share`` times all
    words by weight; a target stops at ``cap`` times its source's size and the rest is shared anew.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = (sizes.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                 (F.row_number().over(order) - 1) % len(weights) + 1)))
    most, everything = cap * F.col("source_size"), Window.partitionBy()
    # Sources reach their cap in this order; the level is what a unit of weight gets once those before are full.
    filling = Window.orderBy(most / F.col("weight"), "source_key")
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    levels = ranked.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= most)
    # The first source that stays under its cap sets the level of all that follow.
    shared = F.min(F.when(F.col("open"), F.struct(most / F.col("weight"), "source_key", "level"))).over(everything)["level"]
    return levels.select("source_key", "source_size", F.least(most, F.coalesce(shared * F.col("weight"), most)).alias("target"))


def solve_tilts(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Add each source's ``tilt`` and ``mean`` size to its target."""
    classes = (sizes.where("size > 0").groupBy("source_key", F.floor(F.log("size") * 16).alias("class"))
               .agg(F.count("*").alias("n"), F.sum("size").alias("words"))
               .groupBy("source_key").agg((F.sum("words") / F.sum("n")).alias("mean"),
                                          F.collect_list(F.struct(F.col("words").cast("double").alias("w"),
                                                                  (F.col("words") / F.col("n")).alias("s"))).alias("classes")))
    # Words taken at a tilt and their slope; the slope is 0 where rates have reached the cap.
    step = f"""aggregate(sequence(1, {STEPS}), struct(0D as t, -50D as lo, 50D as hi), (z, _) ->
        transform(array(aggregate(classes, struct(0D as g, 0D as d), (a, c) -> struct(
            a.g + c.w * least({cap}D, exp(z.t * c.s / mean)) as g,
            a.d + if(exp(z.t * c.s / mean) < {cap}D, c.w * c.s / mean * exp(z.t * c.s / mean), 0D) as d))), v ->
          transform(array(struct(if(v.g < target, z.t, z.lo) as lo, if(v.g < target, z.hi, z.t) as hi,
                                 if(v.d > 0D, z.t + (target - v.g) / v.d, 1e9D) as next)), b ->
            struct(if(b.next > b.lo and b.next < b.hi, b.next, (b.lo + b.hi) / 2D) as t, b.lo as lo, b.hi as hi))[0])[0],
        z -> z.t)"""
    return targets.join(classes, "source_key", "left").withColumn("tilt", F.expr(step)).drop("classes")


def _cut(events: DataFrame, low: Column, width: float) -> DataFrame:
    """Per source, the edge of ``PARTS`` equal parts from ``low`` where the words taken pass the target.

    Events are (source_key, at, size, target, taken): ``size`` more words are taken once the cut reaches ``at``.
    """
    part = F.greatest(F.floor((F.col("at") - low) / width * PARTS), F.lit(-1))
    summed = Window.partitionBy("source_key").orderBy("part")
    return (events.where(F.col("at") < low + width).groupBy("source_key", "target", low.alias("low"), part.alias("part"))
            .agg(F.sum("size").alias("size"))
            .withColumn("total", F.sum("size").over(summed)))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: int = 2,
        key: str = "doc_id", size: str = "size", source: str = "source") -> DataFrame:
    """How often to take each document: (key, size, source_size, target, rate, copies).

    ``docs`` needs a key, a size in words and a source; it is read several times, so pass a
    written table.  No document is taken more than ``cap`` times.  Equal keys are rounded alike,
    null sources form one source, documents without words are taken once, an empty table gives
    no rows, and a rerun gives the same copies.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                       F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"))
    tilts = solve_tilts(rows, source_targets(rows, weights, share, cap), cap)
    rate = F.when(F.col("size") == 0, 1.0).otherwise(
        F.least(F.lit(float(cap)), F.exp(F.col("tilt") * F.col("size") / F.col("mean"))))
    rated = (rows.join(tilts, "source_key").withColumn("rate", rate)
             .withColumn("luck", F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / float(1 << 40)))
    events = (rated.where("size > 0").select("source_key", "target", "size", F.explode(F.sequence(F.lit(1), F.lit(cap))).alias("copy"), "rate", "luck")
              .withColumn("at", F.col("copy") - F.col("rate") - F.col("luck")))
    width = float(2 * cap + 1)
    coarse = (_cut(events, F.lit(-width / 2 - 0.5), width).where("total <= target").groupBy("source_key")
              .agg(F.max("part").alias("part"))
              .select("source_key", (F.lit(-width / 2 - 0.5) + (F.col("part") + 1) * (width / PARTS)).alias("start")))
    # The words of the next filled part decide; look at it, however far on it lies.
    near = events.join(coarse, "source_key", "left").withColumn("start", F.coalesce("start", F.lit(-width / 2 - 0.5)))
    first = near.where("at >= start").groupBy("source_key").agg(F.min("at").alias("first"))
    near = near.join(first, "source_key", "left").withColumn("first", F.coalesce("first", "start"))
    fine = (_cut(near, F.col("first"), width / PARTS)
            .groupBy("source_key").agg(F.min_by(F.struct("low", "part"), F.abs(F.col("total") - F.col("target"))).alias("best"))
            .select("source_key", (F.col("best.low") + (F.col("best.part") + 1) * (width / PARTS / PARTS)).alias("cut")))
    copies = F.when(F.col("size") == 0, 1).otherwise(
        F.least(F.lit(cap), F.greatest(F.lit(0), F.floor(F.col("rate") + F.col("luck") + F.coalesce("cut", F.lit(0.0)))))).cast("int")
    return rated.join(fine, "source_key", "left").select(
        F.col("key").alias(key), "size", "source_size", "target", "rate", copies.alias("copies"))
