"""Link-anchor mining: mentions, counts, the frequency filter, sense numbering.

A mention is the subject of an anchor statement (its surface text) and a link
statement (its target).  Mentions are reduced with ``min`` aggregates, which Spark
computes partially on the map side, so a subject with any number of statements
never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LexConfig
from ..sources.triples import load_triples
from .lines import prefilter_lines
from .numbering import number_rows
from .relations import deal


def mention_rows(textlinks: DataFrame, cfg: LexConfig) -> DataFrame:
    """(mention, anchor, link) per anchor or link statement of a text-link dump.

    Lines that cannot hold either predicate are dropped before parsing: a plain
    substring test is far cheaper than the statement pattern.
    """
    candidates = prefilter_lines(textlinks, [cfg.anchor_predicate, cfg.link_predicate])
    t = load_triples(candidates, keep=[])
    is_anchor = (F.col("p") == cfg.anchor_predicate) & (F.col("o_kind") == "literal")
    is_link = (F.col("p") == cfg.link_predicate) & (F.col("o_kind") == "iri")
    return t.where(is_anchor | is_link).select(
        F.col("s").alias("mention"),
        F.when(is_anchor, F.col("o")).alias("anchor"),
        F.when(is_link, F.col("o")).alias("link"),
    )


def dealt_mention_rows(textlinks: DataFrame, cfg: LexConfig) -> DataFrame:
    """The rows of :func:`mention_rows`, those of a mention in one task, dealt to as many tasks as the dump's lines ask for.

    The lines are counted for this, so pass a stored dump.
    """
    return deal(mention_rows(textlinks, cfg), textlinks.count(), "mention")


def pair_mentions(rows: DataFrame) -> DataFrame:
    """One row per mention: its smallest anchor text and smallest link target,
    either NULL when missing.  One hash aggregation on the mention subject."""
    return rows.groupBy("mention").agg(
        F.min("anchor").alias("anchor"), F.min("link").alias("link")
    )


def gather_mentions(rows: DataFrame) -> DataFrame:
    """One row per mention as in :func:`pair_mentions`, with the list of all its anchor texts."""
    return rows.groupBy("mention").agg(
        F.min("anchor").alias("anchor"), F.min("link").alias("link"), F.collect_list("anchor").alias("anchors")
    )


def pair_mention_anchors(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each anchor statement of a mention with the mention's link (repeats kept);
    a mention without anchors gives one row with NULL anchor.

    ``pairs`` is the output of :func:`pair_mentions` over the same rows; it is
    already hash-partitioned by mention, so only the anchor side is shuffled.
    """
    anchors = rows.where(F.col("anchor").isNotNull()).select("mention", "anchor")
    with_anchor = anchors.join(pairs.select("mention", "link"), "mention")
    without = pairs.where(F.col("anchor").isNull()).select(
        "mention", "link", F.lit(None).cast("string").alias("anchor")
    )
    return with_anchor.select("mention", "link", "anchor").unionByName(without)


def count_anchor_targets(pairs: DataFrame) -> DataFrame:
    """Per anchor text, mentions per link target; NULL link counts unlinked ones."""
    return (
        pairs.where(F.col("anchor").isNotNull())
        .groupBy("anchor", "link")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def count_target_anchors(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per link target, uses of each anchor text: every anchor statement of a
    linked mention counts, repeated lines included."""
    anchors = rows.where(F.col("anchor").isNotNull()).select("mention", "anchor")
    linked = pairs.where(F.col("link").isNotNull()).select("mention", "link")
    return (
        anchors.join(linked, "mention")
        .groupBy("link", "anchor")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def count_listed_anchors(mentions: DataFrame) -> DataFrame:
    """The counts of :func:`count_target_anchors` from gathered mentions, without a join."""
    return (
        mentions.where(F.col("link").isNotNull())
        .select("link", F.explode("anchors").alias("anchor"))
        .groupBy("link", "anchor")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def reliable(freq: str, total: str, n: str):
    """Frequency filter: keep a member reaching the floored mean of its group,
    or every member when the group total is not positive."""
    return (F.col(total) <= 0) | (F.col(freq) >= F.expr(f"{total} div {n}"))


def filter_unreliable(counts: DataFrame, key: str = "anchor", member: str = "link") -> DataFrame:
    """Rows of ``counts`` (key, member, freq) whose freq reaches the floored mean
    of their key, with the key's ``total`` and ``n`` before filtering."""
    named = counts.where(F.col(member).isNotNull())
    totals = named.groupBy(key).agg(F.sum("freq").alias("total"), F.count(F.lit(1)).alias("n"))
    return named.join(totals, key).select(*counts.columns, "total", "n").where(reliable("freq", "total", "n"))


def number_senses(counts: DataFrame, key: str = "anchor", member: str = "link") -> DataFrame:
    """Number each key's members 1..k by member in code-point order, across tasks where a key has many."""
    numbered = number_rows(counts.where(F.col(member).isNotNull()), [key], [member])
    return numbered.withColumn("sense_no", F.col("place") + 1).drop("place")


def distinct_redirects(edges: DataFrame) -> DataFrame:
    """Distinct (source, target) redirect pairs."""
    return edges.select("source", "target").distinct()


def resolve_redirects(df: DataFrame, edges: DataFrame, raw: str = "raw_target",
                      out: str = "target") -> DataFrame:
    """Add ``out``: each distinct redirect target of ``raw`` (one hop), or ``raw``
    itself when it is not redirected.  Several redirects give several rows."""
    r = distinct_redirects(edges).select(
        F.col("source").alias("__src"), F.col("target").alias("__dst")
    )
    joined = df.join(r, df[raw] == r["__src"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__dst"), F.col(raw))).drop("__src", "__dst")
