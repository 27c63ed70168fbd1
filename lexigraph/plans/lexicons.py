"""The five lexicons as relational tables, and their RDF projections.

Each builder takes raw dump DataFrames (one row per line, column ``line``) and
returns a lazy DataFrame; nothing runs until a writer or the caller acts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import LexConfig
from ..functions.text import headword, qualifier
from ..operators import anchors as A
from ..operators import ontolex as O
from ..operators import relations as R
from ..operators.numbering import number_rows

POLYSEM_COLUMNS = ["word", "sense_no", "raw_target", "target", "freq"]
SYN_COLUMNS = ["target", "word", "freq", "synonyms"]


@dataclass
class Dumps:
    """The raw dumps of one language; any of them may be missing."""

    labels: DataFrame | None = None
    redirects: DataFrame | None = None
    disambiguations: DataFrame | None = None
    textlinks: DataFrame | None = None


# --- labels ------------------------------------------------------------------------------

def label_lexicon(label_dump: DataFrame | None, keep_line_id: bool = False,
                  labels: DataFrame | None = None) -> DataFrame:
    """One row per label statement: resource, label, headword, qualifier.
    ``labels`` (line_id, resource, label), when given, replaces parsing the dump."""
    labels = labels if labels is not None else R.labels_of(label_dump)
    cols = (["line_id"] if keep_line_id else []) + [
        "resource", "label", headword("label").alias("headword"),
        qualifier("label").alias("qualifier"),
    ]
    return labels.select(*cols)


def label_lexicon_triples(label_dump: DataFrame | None, cfg: LexConfig,
                          labels: DataFrame | None = None) -> DataFrame:
    """Label lexicon graphs, one group per label line."""
    return O.emit_label_graphs(label_lexicon(label_dump, keep_line_id=True, labels=labels), cfg)


# --- redirects --------------------------------------------------------------------------

def redirect_synonyms(redirect_dump: DataFrame, label_dump: DataFrame | None,
                      labels: DataFrame | None = None) -> DataFrame:
    """(target, word, headword, qualifier, synonyms): synonym sets of redirect
    targets, made of their labelled aliases and their own smallest label."""
    labels = labels if labels is not None else R.labels_of(label_dump)
    return R.with_synonyms(redirect_members(R.redirects_of(redirect_dump), labels))


def redirect_members(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """(target, word, headword, qualifier): the words of each redirect synonym set, without their synonyms."""
    return R.redirect_words(edges, labels).select(
        "target", "word", headword("word").alias("headword"), qualifier("word").alias("qualifier"))


def redirect_synonym_triples(redirect_dump: DataFrame, label_dump: DataFrame | None,
                             cfg: LexConfig, labels: DataFrame | None = None) -> DataFrame:
    labels = labels if labels is not None else R.labels_of(label_dump)
    return O.emit_redirect_synsets(redirect_members(R.redirects_of(redirect_dump), labels), cfg)


# --- disambiguations -------------------------------------------------------------------------

def disambiguation_polysemy(disambig_dump: DataFrame, label_dump: DataFrame | None,
                            cfg: LexConfig, labels: DataFrame | None = None) -> DataFrame:
    """(page, page_headword, target, word, word_headword, qualifier)."""
    edges = R.disambiguation_edges(disambig_dump, cfg)
    return R.disambig_senses(edges, labels if labels is not None else R.labels_of(label_dump))


def disambiguation_triples(disambig_dump: DataFrame, label_dump: DataFrame | None,
                           cfg: LexConfig, labels: DataFrame | None = None) -> DataFrame:
    return O.emit_disambiguations(disambiguation_polysemy(disambig_dump, label_dump, cfg, labels), cfg)


# --- text links --------------------------------------------------------------------------------

def anchor_polysemy(pairs: DataFrame, redirect_edges: DataFrame | None, filter_on: bool) -> DataFrame:
    """Counted polysemy from mention pairs: numbered senses per anchor text."""
    return polysemy_from_counts(A.count_anchor_targets(pairs), redirect_edges, filter_on)


def polysemy_from_counts(counts: DataFrame, redirect_edges: DataFrame | None,
                         filter_on: bool) -> DataFrame:
    """Numbered senses from (anchor, link, freq) counts, link NULL for unlinked
    mentions.

    Senses are numbered across tasks, so an anchor with very many targets is no
    task of its own.  Unlinked mentions come last: an anchor whose only count is
    theirs was never linked and keeps one row with NULL sense.  Redirects are
    resolved one hop after numbering.
    """
    if filter_on:
        counts = A.filter_unreliable(counts).select("anchor", "link", "freq").unionByName(counts.where("link is null"))
    numbered = number_rows(counts, ["anchor"], [F.col("link").asc_nulls_last()], size="n")
    linked = F.col("link").isNotNull()
    senses = numbered.where(linked | (F.col("n") == 1)).select(
        F.col("anchor").alias("word"), F.when(linked, F.col("place") + 1).alias("sense_no"),
        F.col("link").alias("raw_target"), F.when(linked, F.col("freq")).alias("freq"))
    if redirect_edges is None:
        resolved = senses.withColumn("target", F.col("raw_target"))
    else:
        resolved = A.resolve_redirects(senses, redirect_edges)
    return resolved.select(*POLYSEM_COLUMNS)


def anchor_synonyms(rows: DataFrame, pairs: DataFrame, filter_on: bool) -> DataFrame:
    """Counted synonym sets from mentions: per link target, its anchor texts with
    use counts (every anchor statement of a linked mention counts)."""
    return synonyms_from_counts(A.count_target_anchors(rows, pairs), filter_on)


def synonym_members(counts: DataFrame, filter_on: bool) -> DataFrame:
    """(target, word, freq): the words of each synonym set from (link, anchor, freq) counts, optionally filtered per target."""
    counts = counts.select(F.col("link").alias("target"), F.col("anchor").alias("word"), "freq")
    if filter_on:
        w = Window.partitionBy("target")
        counts = (
            counts.withColumn("__total", F.sum("freq").over(w))
            .withColumn("__n", F.count(F.lit(1)).over(w))
            .where(A.reliable("freq", "__total", "__n"))
            .drop("__total", "__n")
        )
    return counts


def synonyms_from_counts(counts: DataFrame, filter_on: bool) -> DataFrame:
    """The words of :func:`synonym_members` with their synonyms."""
    return R.with_synonyms(synonym_members(counts, filter_on)).select(*SYN_COLUMNS)


@dataclass
class TextlinkTables:
    """Shared intermediate tables of the text-link lexicons."""

    rows: DataFrame
    pairs: DataFrame


def textlink_tables(textlink_dump: DataFrame, cfg: LexConfig) -> TextlinkTables:
    """Mention rows hash-partitioned by mention, and their pairing.

    The pairing aggregate and the anchor join both need the rows partitioned by
    mention; with one explicit exchange Spark reuses it for both, so the dump is
    parsed and shuffled once however many tables are derived from it.
    """
    rows = A.dealt_mention_rows(textlink_dump, cfg)
    return TextlinkTables(rows=rows, pairs=A.pair_mentions(rows))


def textlinks_polysemy(textlink_dump: DataFrame, redirect_dump: DataFrame | None,
                       cfg: LexConfig, tables: TextlinkTables | None = None) -> DataFrame:
    t = tables or textlink_tables(textlink_dump, cfg)
    edges = R.redirects_of(redirect_dump) if redirect_dump is not None else None
    return anchor_polysemy(t.pairs, edges, cfg.frequency_filter)


def textlinks_synonyms(textlink_dump: DataFrame, cfg: LexConfig,
                       tables: TextlinkTables | None = None) -> DataFrame:
    t = tables or textlink_tables(textlink_dump, cfg)
    return anchor_synonyms(t.rows, t.pairs, cfg.frequency_filter)


def textlinks_members(textlink_dump: DataFrame, cfg: LexConfig, tables: TextlinkTables | None = None) -> DataFrame:
    """(target, word, freq): the words of each synonym set, without their synonyms."""
    t = tables or textlink_tables(textlink_dump, cfg)
    return synonym_members(A.count_target_anchors(t.rows, t.pairs), cfg.frequency_filter)


def textlinks_both(mentions: DataFrame, redirect_dump: DataFrame, cfg: LexConfig) -> DataFrame:
    """Both text-link lexicons in one table (``output`` = polysem or syn) from gathered mentions."""
    poly = anchor_polysemy(mentions, R.redirects_of(redirect_dump), cfg.frequency_filter)
    syn = synonym_members(A.count_listed_anchors(mentions), cfg.frequency_filter)
    return poly.select(F.lit("polysem").alias("output"), *POLYSEM_COLUMNS).unionByName(
        syn.select(
            F.lit("syn").alias("output"), "word", F.lit(1).cast("bigint").alias("sense_no"),
            F.col("target").alias("raw_target"), "target", "freq",
        )
    )


def anchor_sense_counts(polysem: DataFrame) -> DataFrame:
    """What each anchor text refers to and how often: linked senses only."""
    return polysem.where(F.col("target").isNotNull()).select("word", "sense_no", "target", "freq")
