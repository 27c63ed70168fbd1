"""Joins of redirects and disambiguation edges with labels, and synonym sets.

Joins are plain equi-joins: Catalyst prunes them to the key and value columns and
adaptive execution picks sort-merge or broadcast from the measured sizes, and
splits skewed partitions (popular redirect targets).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import UNIT_SEP, LexConfig
from ..functions.text import headword, iri_label, qualifier
from ..session import scratch_path
from ..sources.sinks import materialize
from ..sources.triples import load_triples
from .graph import project_edges, project_labels
from .lines import prefilter_lines


def labels_of(label_dump: DataFrame) -> DataFrame:
    """(line_id, resource, label) of a labels dump."""
    return project_labels(load_triples(label_dump))


def redirects_of(redirect_dump: DataFrame) -> DataFrame:
    """(line_id, source, target) of a redirects dump."""
    return project_edges(load_triples(redirect_dump))


def disambiguation_edges(disambig_dump: DataFrame, cfg: LexConfig) -> DataFrame:
    """(line_id, page, target) of the lines that mention the disambiguation
    predicate anywhere, with an IRI object."""
    lines = prefilter_lines(disambig_dump, [cfg.disambiguates_predicate])
    return project_edges(load_triples(lines), "page", "target")


def smallest_labels(labels: DataFrame) -> DataFrame:
    """(resource, label): the smallest label of every labelled resource."""
    return labels.groupBy("resource").agg(F.min("label").alias("label"))


# --- disambiguations -------------------------------------------------------------

def join_disambig_page_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Edges with every label of their page; unlabelled pages drop out."""
    l = labels.select(F.col("resource").alias("page"), F.col("label").alias("page_label"))
    return edges.join(l, "page").select("page", "target", "page_label")


def join_disambig_target_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Edges with every label of their target, NULL when it has none."""
    l = labels.select(F.col("resource").alias("target"), F.col("label").alias("target_label"))
    return edges.join(l, "target", "left").select("page", "target", "target_label")


def group_disambiguations(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per labelled page: its smallest label and its distinct (target, label)
    candidates, rendered ``target U+001F label`` and sorted."""
    paged = join_disambig_page_labels(edges, labels)
    l = labels.select(F.col("resource").alias("target"), F.col("label").alias("target_label"))
    rows = paged.join(l, "target", "left")
    cand = F.concat(F.col("target"), F.lit(UNIT_SEP), F.coalesce("target_label", F.lit("")))
    return (
        rows.groupBy("page")
        .agg(F.min("page_label").alias("page_label"),
             F.array_sort(F.collect_set(cand)).alias("candidates"))
        .select("page", "page_label", F.size("candidates").cast("bigint").alias("n"), "candidates")
    )


def backfill_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Every distinct candidate with each of its distinct labels, or one label
    made from its IRI (``from_iri`` true) when the labels dump has none."""
    targets = edges.select("target").distinct()
    l = labels.select(F.col("resource").alias("target"), "label").distinct()
    joined = targets.join(l, "target", "left")
    return joined.select(
        "target",
        F.coalesce(F.col("label"), iri_label("target")).alias("label"),
        F.col("label").isNull().alias("from_iri"),
    )


def disambig_senses(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Polysemy rows of disambiguation pages: (page, page_headword, target, word,
    word_headword, qualifier), one per distinct (page, target, word)."""
    pages = smallest_labels(labels).select(
        F.col("resource").alias("page"), headword("label").alias("page_headword")
    )
    paged = edges.select("page", "target").join(pages, "page")
    l = labels.select(F.col("resource").alias("target"), F.col("label").alias("__label"))
    rows = paged.join(l, "target", "left").select(
        "page", "page_headword", "target",
        F.coalesce(F.col("__label"), iri_label("target")).alias("word"),
    ).distinct()
    return rows.select(
        "page", "page_headword", "target", "word",
        headword("word").alias("word_headword"), qualifier("word").alias("qualifier"),
    )


# --- redirects ---------------------------------------------------------------------

def join_redirect_source_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Redirects with every label of their source; unlabelled aliases drop out."""
    l = labels.select(F.col("resource").alias("source"), F.col("label").alias("source_label"))
    return edges.join(l, "source").select("source", "target", "source_label")


def join_redirect_target_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Redirects with every label of both ends; redirects with an unlabelled end drop out."""
    src = join_redirect_source_labels(edges, labels)
    l = labels.select(F.col("resource").alias("target"), F.col("label").alias("target_label"))
    return src.join(l, "target").select("source", "target", "source_label", "target_label")


def redirect_words(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """(target, word): per target with a labelled alias and a label, the distinct
    alias labels plus the smallest target label."""
    src = join_redirect_source_labels(edges, labels).select("target", F.col("source_label").alias("word"))
    tl = smallest_labels(labels).select(F.col("resource").alias("target"), F.col("label").alias("target_label"))
    with_target = src.join(tl, "target")
    # Both words of a row leave one projection, so the joins run once.
    words = with_target.select("target", F.explode(F.array("word", "target_label")).alias("word"))
    # Dealt by both columns, the join below may split a popular target over several tasks.
    return words.repartition("target", "word").distinct()


def group_redirects(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Per target: its smallest label and the sorted set of words of its synonym set."""
    src = join_redirect_source_labels(edges, labels).select("target", "source_label")
    tl = smallest_labels(labels).select(F.col("resource").alias("target"), F.col("label").alias("target_label"))
    named = src.join(tl, "target").repartition("target", "source_label").distinct()
    grouped = named.groupBy("target").agg(
        F.min("target_label").alias("target_label"),
        F.collect_set("source_label").alias("__src"),
    )
    words = F.array_sort(F.array_union("__src", F.array("target_label")))
    return grouped.select(
        "target", "target_label", F.size(words).cast("bigint").alias("n"), words.alias("words")
    )


# --- synonym sets --------------------------------------------------------------------

#: Members of a group that meet all its other members in one task, links that one task makes, and rows that it gathers, about.
SHARE, LINKS, ROWS = 200, 1_000_000, 100_000


def deal(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """Deal ``n`` rows by their ``keys`` to as many tasks as their number asks for.

    Names repeat so much that very many rows take few bytes in a shuffle.  Spark goes by these bytes and
    would gather more rows in one task the more there are.
    """
    return rows.repartition(2 + n // ROWS, *keys)


def meet(members: DataFrame, others: DataFrame, group: str, member: str, size: str, tasks: int) -> DataFrame:
    """Join each of ``members`` with the rows of ``others`` in its group, the members of a large group in many tasks.

    ``others`` has each group's ``size``.  The rows that meet are few beside what they make, so Spark
    would put them into a few tasks by their own size; they are dealt to so many ``tasks`` instead.
    """
    shares = F.ceil(F.col(size) / SHARE).cast("int")
    sizes = others.groupBy(group).agg(F.max(shares).alias("__shares"))
    dealt = members.join(sizes, group).withColumn("__share", F.pmod(F.xxhash64(member), "__shares").cast("int")).drop("__shares")
    everywhere = others.withColumn("__share", F.explode(F.sequence(F.lit(0), shares - 1))).drop(size)
    return dealt.repartition(tasks, group, "__share").join(everywhere, [group, "__share"]).drop("__share")


def with_synonyms(members: DataFrame, group: str = "target", word: str = "word") -> DataFrame:
    """Add ``synonyms``: the other words of the row's group, distinct and sorted.

    Each group's sorted word list is gathered once and joined back to the members.  All lists together
    grow with the square of a group, so a large group's rows are made by many tasks.
    """
    lists = members.groupBy(group).agg(F.array_sort(F.collect_set(word)).alias("__words"), F.count(F.lit(1)).alias("__size"))
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return meet(members, lists, group, word, "__size", tasks).select(
        *members.columns, F.array_remove("__words", F.col(word)).alias("synonyms"))


def linked_senses(members: DataFrame, sense: Column, group: str = "target", word: str = "word") -> DataFrame:
    """(group_key, s, o): each pair of senses that two different words of a group have, once.

    Words with one sense are counted first, so the pairs, which grow with the square of a group,
    are neither listed in a row nor sent between tasks to find repeated ones.  ``members`` is read twice, so pass a written table.
    """
    spark = members.sparkSession
    words = members.where(F.col(word).isNotNull() & F.col(group).isNotNull()).select(F.col(group).alias("group_key"), sense.alias("s"), F.col(word).alias("word"))
    senses = deal(words, members.count(), "group_key", "s").groupBy("group_key", "s").agg(F.count_distinct("word").alias("words"))
    senses = materialize(senses, scratch_path(spark, "senses"))
    n = senses.count()
    grouped = deal(senses, n, "group_key")
    sizes = grouped.groupBy("group_key").agg(F.count(F.lit(1)).alias("size"))
    others = grouped.select("group_key", F.col("s").alias("o")).join(sizes, "group_key")
    links = sizes.agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0
    return meet(grouped, others, "group_key", "s", "size", 2 + links // LINKS + n // ROWS).where("s != o or words > 1").select("group_key", "s", "o")


def synonym_pairs(members: DataFrame, group: str = "target", word: str = "word") -> DataFrame:
    """Every ordered pair (word, synonym) of different words sharing a group."""
    m = members.select(group, word).distinct()
    return m.join(m.withColumnRenamed(word, "synonym"), group).where(F.col(word) != F.col("synonym")).select(
        group, word, "synonym")
