"""Reports over the lexicon tables: anchor statistics, redirect structure, profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .anchors import reliable


def _linked(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("link").isNotNull())


def anchor_commonness(counts: DataFrame) -> DataFrame:
    """Share of an anchor's linked mentions that go to each target."""
    w = Window.partitionBy("anchor")
    c = _linked(counts).withColumn("total", F.sum("freq").over(w))
    return c.select("anchor", "link", "freq", "total",
                    (F.col("freq") / F.col("total")).alias("commonness"))


def anchor_ambiguity(counts: DataFrame) -> DataFrame:
    """Per anchor: number of targets, total, entropy (natural log) and the
    dominant target (highest count, then smallest IRI) with its share.

    The window and the aggregation both partition by anchor, so they share one
    shuffle; all aggregates are partial-aggregation friendly.
    """
    w = Window.partitionBy("anchor")
    c = _linked(counts).withColumn("__total", F.sum("freq").over(w))
    p = F.col("freq") / F.col("__total")
    agg = c.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.first("__total").alias("total"),
        F.sum(-p * F.log(p)).alias("__h"),
        F.min_by("link", F.struct(-F.col("freq"), F.col("link"))).alias("top_link"),
        F.max("freq").alias("__top"),
    )
    return agg.select(
        "anchor", "n_targets", "total",
        F.when(F.col("n_targets") == 1, F.lit(0.0)).otherwise(F.col("__h")).alias("entropy"),
        "top_link", (F.col("__top") / F.col("total")).alias("top_share"),
    )


def top_senses(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most used targets of every anchor, ranked by count then IRI.

    ``row_number() <= k`` lets Spark cut each anchor to k rows before the
    shuffle (window group limit), so hot anchors cost k rows per task.
    """
    w = Window.partitionBy("anchor").orderBy(F.col("freq").desc(), F.col("link").asc())
    ranked = _linked(counts).withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("anchor", "rank", "link", "freq")


def resolved_target_totals(polysem: DataFrame) -> DataFrame:
    """Senses of a word that land on one resource after redirects, merged."""
    rows = polysem.where(F.col("target").isNotNull()).dropDuplicates(
        ["word", "target", "sense_no", "raw_target"])
    senses = rows.dropDuplicates(["word", "target", "sense_no"])
    totals = senses.groupBy("word", "target").agg(
        F.count(F.lit(1)).alias("n_senses"), F.sum("freq").alias("freq"))
    raws = rows.groupBy("word", "target").agg(
        F.array_sort(F.collect_set("raw_target")).alias("raw_targets"))
    return totals.join(raws, ["word", "target"]).select(
        "word", "target", "n_senses", "freq", "raw_targets")


def unreliable_share(counts: DataFrame) -> DataFrame:
    """Per anchor: senses and mentions before and after the frequency filter."""
    w = Window.partitionBy("anchor")
    c = (_linked(counts).withColumn("total", F.sum("freq").over(w))
         .withColumn("n", F.count(F.lit(1)).over(w)))
    keep = reliable("freq", "total", "n")
    return c.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("senses_before"),
        F.count(F.when(keep, 1)).alias("senses_after"),
        F.sum("freq").alias("freq_before"),
        F.sum(F.when(keep, F.col("freq")).otherwise(0)).alias("freq_after"),
    )


def polysemy_histogram(polysem: DataFrame) -> DataFrame:
    """How many words have exactly k senses (k = 0 for unlinked anchors)."""
    per_word = polysem.groupBy("word").agg(F.count_distinct("sense_no").alias("k"))
    return per_word.groupBy("k").agg(F.count(F.lit(1)).alias("words"))


def redirect_chains(edges: DataFrame) -> DataFrame:
    """Two-hop chains source -> middle -> target of distinct, non-self redirects."""
    d = edges.select("source", "target").distinct().where(F.col("source") != F.col("target"))
    a = d.select(F.col("source"), F.col("target").alias("middle"))
    b = d.select(F.col("source").alias("middle"), F.col("target"))
    return a.join(b, "middle").select("source", "middle", "target").distinct()


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Resources with at least two distinct label texts."""
    g = labels.select("resource", "label").distinct().groupBy("resource").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("label")).alias("labels"))
    return g.where(F.col("n") >= 2)


def dangling(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """(role, iri, uses) whose iri has no label: an anti join on the resource."""
    labelled = labels.select(F.col("resource").alias("iri")).distinct()
    grouped = candidates.groupBy("role", "iri").agg(F.count(F.lit(1)).alias("uses"))
    return grouped.join(labelled, "iri", "left_anti").select("role", "iri", "uses")


def dump_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (dump, predicate): statements, distinct subjects, object kinds, tags."""
    tagged = [t.select(F.lit(n).alias("dump"), "s", "p", "o_kind", "o_lang")
              for n, t in tables.items()]
    allt = reduce(lambda a, b: a.unionByName(b), tagged)
    return allt.groupBy("dump", "p").agg(
        F.count(F.lit(1)).alias("statements"),
        F.count_distinct("s").alias("subjects"),
        F.count(F.when(F.col("o_kind") == "iri", 1)).alias("iri_objects"),
        F.count(F.when(F.col("o_kind") == "literal", 1)).alias("literal_objects"),
        F.count(F.when(F.col("o_kind") == "bnode", 1)).alias("bnode_objects"),
        F.array_sort(F.collect_set("o_lang")).alias("tags"),
    )


AGREEMENT_SOURCES = ("label", "redirect", "disambiguation", "anchor")


def source_agreement(named: DataFrame) -> DataFrame:
    """Per (headword, resource): which sources name the resource with that word.

    ``named`` holds (headword, resource, source) rows, source one of
    :data:`AGREEMENT_SOURCES`.  The result has one boolean column per source and
    ``sources``, how many of them agree.  A plain hash aggregate with partial
    aggregation; no group is gathered in one place.
    """
    flags = [F.max(F.col("source") == s).alias(s + "s") for s in AGREEMENT_SOURCES]
    g = named.groupBy("headword", "resource").agg(*flags)
    count = reduce(lambda a, b: a + b, [F.col(s + "s").cast("bigint") for s in AGREEMENT_SOURCES])
    return g.select("headword", "resource", *[s + "s" for s in AGREEMENT_SOURCES], count.alias("sources"))


def label_languages(label_triples: DataFrame, lang: str) -> DataFrame:
    """Per labelled resource: how many label statements it has, their language
    tags (sorted, untagged labels left out) and whether any label is in the run
    language ``lang`` (the tag equals it or starts with it and ``-``, ignoring
    case; an untagged label counts as the run language, since every build stamps
    its own tag on the text)."""
    tag = F.lower(F.col("o_lang"))
    in_run = F.col("o_lang").isNull() | (tag == lang.lower()) | tag.startswith(lang.lower() + "-")
    return label_triples.where(F.col("o_kind") == "literal").groupBy(F.col("s").alias("resource")).agg(
        F.count(F.lit(1)).alias("labels"),
        F.array_sort(F.collect_set("o_lang")).alias("tags"),
        F.max(in_run).alias("in_run_language"),
    )
