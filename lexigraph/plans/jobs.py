"""Batch jobs over a folder of raw dump tables.

Every job is a function ``job(spark, data_dir, cfg=DEFAULT_CONFIG)`` that reads
``<data_dir>/{label,redirect,disambig,textlink}_dump.parquet`` (one row per raw
N-Triples line: line_id, src_file, line_no, line), builds its result lazily and
returns it as a DataFrame.  Jobs whose product is a file output also write it,
below :func:`lexigraph.session.output_root`.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, LexConfig
from ..functions.text import entry_iri, form_iri, headword, jtrim, qualifier, sense_iri
from ..operators import anchors as A
from ..operators import graph as G
from ..operators import lines as L
from ..operators import linking as K
from ..operators import ontolex as O
from ..operators import relations as R
from ..session import output_root, scratch_path
from ..sources import sinks
from ..sources.lines import read_line_files, spread
from ..sources.triples import classify_lines, load_triples, quarantine
from . import lexicons as X

DUMPS = ("label_dump", "redirect_dump", "disambig_dump", "textlink_dump")


def read_dump(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw dump table of a data folder, spread over every core when the
    scan alone would leave cores idle."""
    return spread(spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")))


def _labels(spark, d):
    return read_dump(spark, d, "label_dump")


def _redirects(spark, d):
    return read_dump(spark, d, "redirect_dump")


def _disambig(spark, d):
    return read_dump(spark, d, "disambig_dump")


def _textlinks(spark, d):
    return read_dump(spark, d, "textlink_dump")


def _out(spark: SparkSession, name: str) -> str:
    """Path of a named job output; a later run replaces it."""
    return os.path.join(output_root(spark), name)


def _table(spark: SparkSession, name: str) -> str:
    """A fresh folder on the shared file system for one run's copy of a table,
    so DataFrames returned by earlier runs stay readable."""
    return scratch_path(spark, name.strip("_"))


# --- loading and raw lines -----------------------------------------------------------------

def load_label_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Triple table of the labels dump, malformed lines dropped."""
    return load_triples(_labels(spark, data_dir))


def quarantine_all(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every line the loader drops from the four dumps, with the reason; the
    quarantine table is written as Parquet and returned from the written copy."""
    parts = [quarantine(read_dump(spark, data_dir, n), n) for n in DUMPS]
    q = parts[0]
    for p in parts[1:]:
        q = q.unionByName(p)
    return sinks.materialize(q, _out(spark, "quarantine"))


def ingest_dumps(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load all four dumps into one triple store partitioned by dump, write the
    quarantine beside it, and report per-file counts.  Reruns overwrite."""
    keep = ["line_id", "src_file", "line_no", "line"]
    classified = None
    for n in DUMPS:
        c = classify_lines(read_dump(spark, data_dir, n), keep=keep).withColumn("dump", F.lit(n))
        classified = c if classified is None else classified.unionByName(c)
    work = sinks.materialize(classified, _table(spark, "ingest-classified"))
    good = work.where(F.col("valid")).select("dump", "line_id", *G.TRIPLE)
    sinks.write_table(good, _out(spark, "ingest/triples"), partition_by=["dump"])
    bad = work.where(~F.col("valid")).select("dump", *keep, "reason")
    sinks.write_table(bad, _out(spark, "ingest/quarantine"))
    stmt = F.when(F.col("valid"), F.struct(*G.TRIPLE))
    return work.groupBy("dump", "src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("statements"),
        F.count_distinct(stmt).alias("distinct_statements"),
        F.count(F.when(F.col("reason") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("reason") == "comment", 1)).alias("comment"),
        F.count(F.when(F.col("reason") == "malformed", 1)).alias("malformed"),
    )


def clean_label_lines(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return L.clean_lines(_labels(spark, data_dir))


def prefilter_textlink_lines(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Text-link lines that can hold an anchor or link statement."""
    d = _textlinks(spark, data_dir)
    return L.prefilter_lines(d, [cfg.anchor_predicate, cfg.link_predicate]).select("line_id", "line")


def export_label_lines(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """The labels triple table rendered back as N-Triples lines."""
    return G.export_lines(load_label_triples(spark, data_dir), keep=["line_id"])


def write_label_lines(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                      one_file: bool = False) -> DataFrame:
    """Write the exported label lines as a text folder and read them back."""
    path = _out(spark, "label_lines")
    sinks.write_lines(export_label_lines(spark, data_dir), path, one_file=one_file)
    return sinks.read_lines(spark, path)


def union_label_redirect_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return G.union_triples({
        "label_dump": load_triples(_labels(spark, data_dir)),
        "redirect_dump": load_triples(_redirects(spark, data_dir)),
    })


def merge_statement_lines(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct trimmed statement lines of the labels, redirects and
    disambiguation dumps, written as one text output."""
    tables = []
    for n in ("label_dump", "redirect_dump", "disambig_dump"):
        c = classify_lines(read_dump(spark, data_dir, n), keep=["line"])
        tables.append(c.where(F.col("valid")).select(jtrim("line").alias("line")))
    merged = G.merge_distinct(tables)
    path = _out(spark, "merged_statements")
    sinks.write_lines(merged, path)
    return sinks.read_lines(spark, path)


def project_label_pairs(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.labels_of(_labels(spark, data_dir))


def project_redirect_edges(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.redirects_of(_redirects(spark, data_dir))


def split_link_statements(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return G.split_by_predicate(load_triples(_textlinks(spark, data_dir)), cfg.link_predicate)


def group_textlink_subjects(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return G.group_by_subject(load_triples(_textlinks(spark, data_dir)))


def limit_label_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                        n: int = 1000) -> DataFrame:
    return G.limit_rows(load_label_triples(spark, data_dir), n, ["line_id"])


# --- mentions and anchors ---------------------------------------------------------------------

def _tl(spark, d, cfg) -> X.TextlinkTables:
    return X.textlink_tables(_textlinks(spark, d), cfg)


def mention_pairs(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return _tl(spark, data_dir, cfg).pairs


def mention_anchor_pairs(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tl(spark, data_dir, cfg)
    return A.pair_mention_anchors(t.rows, t.pairs)


def anchor_target_counts(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return A.count_anchor_targets(_tl(spark, data_dir, cfg).pairs)


def target_anchor_counts(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    t = _tl(spark, data_dir, cfg)
    return A.count_target_anchors(t.rows, t.pairs)


def reliable_anchor_targets(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return A.filter_unreliable(anchor_target_counts(spark, data_dir, cfg)).select(
        "anchor", "link", "freq", "total", "n")


def numbered_anchor_senses(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return A.number_senses(anchor_target_counts(spark, data_dir, cfg)).select(
        "anchor", "link", "freq", "sense_no")


def resolved_link_targets(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct link targets with their one-hop redirect targets."""
    links = _tl(spark, data_dir, cfg).rows.where(F.col("link").isNotNull()).select(
        F.col("link").alias("raw_target")).distinct()
    return A.resolve_redirects(links, R.redirects_of(_redirects(spark, data_dir))).select(
        "raw_target", "target")


def anchor_synonym_pairs(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.synonym_pairs(X.textlinks_members(_textlinks(spark, data_dir), cfg.with_filter(False)))


# --- disambiguations and redirects ----------------------------------------------------------------

def _edges_labels(spark, d, cfg):
    return R.disambiguation_edges(_disambig(spark, d), cfg), R.labels_of(_labels(spark, d))


def disambig_page_labels(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.join_disambig_page_labels(*_edges_labels(spark, data_dir, cfg))


def disambig_target_labels(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.join_disambig_target_labels(*_edges_labels(spark, data_dir, cfg))


def disambiguation_groups(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.group_disambiguations(*_edges_labels(spark, data_dir, cfg))


def candidate_labels(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.backfill_labels(*_edges_labels(spark, data_dir, cfg))


def _redirects_labels(spark, d):
    return R.redirects_of(_redirects(spark, d)), R.labels_of(_labels(spark, d))


def redirect_source_labels(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.join_redirect_source_labels(*_redirects_labels(spark, data_dir))


def redirect_both_labels(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.join_redirect_target_labels(*_redirects_labels(spark, data_dir))


def redirect_groups(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return R.group_redirects(*_redirects_labels(spark, data_dir))


def redirect_groups_of_size(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                            lo: int = 3, hi: int = 3) -> DataFrame:
    edges = R.redirects_of(_redirects(spark, data_dir))
    return G.filter_group_size(edges, "target", lo, hi).select("line_id", "source", "target", "size")


# --- label strings ------------------------------------------------------------------------------

def label_headwords(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    labels = R.labels_of(_labels(spark, data_dir)).select("label").distinct()
    return labels.select("label", headword("label").alias("headword"))


def label_qualifiers(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    labels = R.labels_of(_labels(spark, data_dir)).select("label").distinct()
    return labels.select("label", qualifier("label").alias("qualifier"))


def headword_identifiers(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    words = label_headwords(spark, data_dir, cfg).select(F.col("headword").alias("word")).distinct()
    ns = cfg.lex_ns
    return words.select(
        "word", entry_iri(ns, "word").alias("entry"), form_iri(ns, "word").alias("form"),
        sense_iri(ns, "word").alias("sense"),
    )


# --- the five lexicons --------------------------------------------------------------------------------

def _write_rdf(spark: SparkSession, triples: DataFrame, name: str) -> None:
    sinks.write_lines(G.export_lines(triples), _out(spark, f"{name}.nt"))


def labels_lex_entries(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                       write: bool = True) -> DataFrame:
    """Lexicon from labels: one word with one sense (and optional topic) per label."""
    lex = X.label_lexicon(_labels(spark, data_dir), keep_line_id=True)
    if write:
        lex = sinks.materialize(lex, _table(spark, "labels_lex_entries"))
        _write_rdf(spark, O.emit_label_graphs(lex, cfg), "labels_lex_entries")
    return lex.select("resource", "label", "headword", "qualifier")


def redirects_syn(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                  write: bool = True) -> DataFrame:
    """Synonym sets from redirects.  Only their words are kept as a table, since all lists of synonyms together are much larger."""
    words = X.redirect_members(*_redirects_labels(spark, data_dir))
    if write:
        words = sinks.materialize(words, _table(spark, "redirects_syn"))
        _write_rdf(spark, O.emit_redirect_synsets(words, cfg), "redirects_syn")
    return R.with_synonyms(words)


def disambig_polysem(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                     write: bool = True) -> DataFrame:
    """Polysemy from disambiguation pages."""
    rows = X.disambiguation_polysemy(_disambig(spark, data_dir), _labels(spark, data_dir), cfg)
    if write:
        rows = sinks.materialize(rows, _table(spark, "disambig_polysem"))
        _write_rdf(spark, O.emit_disambiguations(rows, cfg), "disambig_polysem")
    return rows


def textlinks_polysem(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                      write: bool = True) -> DataFrame:
    """Counted polysemy from link anchors, redirects resolved one hop."""
    rows = X.textlinks_polysemy(_textlinks(spark, data_dir), _redirects(spark, data_dir), cfg)
    if write:
        rows = sinks.materialize(rows, _table(spark, "textlinks_polysem"))
        _write_rdf(spark, O.emit_polysemy(rows, cfg), "textlinks_polysem")
    return rows


def textlinks_syn(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                  write: bool = True) -> DataFrame:
    """Counted synonyms from link anchors, their words kept as in :func:`redirects_syn`."""
    words = X.textlinks_members(_textlinks(spark, data_dir), cfg)
    if write:
        words = sinks.materialize(words, _table(spark, "textlinks_syn"))
        _write_rdf(spark, O.emit_synsets(words, cfg), "textlinks_syn")
    return R.with_synonyms(words)


def textlinks_lexicon(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                      write: bool = True) -> DataFrame:
    """Both text-link lexicons from one parse and one grouping of the mentions.

    The grouped mentions are written once to the shared folder; both lexicons read that
    copy, and the RDF outputs read the finished lexicons.
    """
    mentions = A.gather_mentions(A.dealt_mention_rows(_textlinks(spark, data_dir), cfg))
    if write:
        mentions = sinks.materialize(mentions, _table(spark, "mentions"))
    both = X.textlinks_both(mentions, _redirects(spark, data_dir), cfg)
    if write:
        both = sinks.materialize(both, _table(spark, "textlinks_lexicon"))
        poly = both.where(F.col("output") == "polysem").select(*X.POLYSEM_COLUMNS)
        _write_rdf(spark, O.emit_polysemy(poly, cfg), "textlinks_polysem")
        syn = both.where(F.col("output") == "syn").select("target", "word", "freq")
        _write_rdf(spark, O.emit_synsets(syn, cfg), "textlinks_syn")
    return both


def anchor_sense_counts(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each anchor text refers to and how often (filter off)."""
    poly = textlinks_polysem(spark, data_dir, cfg.with_filter(False), write=False)
    return X.anchor_sense_counts(poly)


# --- triples of the lexicons ------------------------------------------------------------------------

def label_entry_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return O.emit_entries(labels_lex_entries(spark, data_dir, cfg, write=False), cfg)


def label_sense_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return O.emit_senses(labels_lex_entries(spark, data_dir, cfg, write=False), cfg)


def label_graph_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return X.label_lexicon_triples(_labels(spark, data_dir), cfg)


def polysemy_frequency_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    poly = textlinks_polysem(spark, data_dir, cfg.with_filter(False), write=False)
    return O.emit_frequencies(poly, cfg)


def polysemy_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return O.emit_polysemy(textlinks_polysem(spark, data_dir, cfg, write=False), cfg)


def synset_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return O.emit_synsets(X.textlinks_members(_textlinks(spark, data_dir), cfg), cfg)


def disambiguation_graph_triples(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    return O.emit_disambiguations(disambig_polysem(spark, data_dir, cfg, write=False), cfg)


def disambiguation_triple_sets(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """The disambiguation graphs before de-duplication, made sets per page."""
    raw = O.emit_disambiguations(disambig_polysem(spark, data_dir, cfg, write=False), cfg, dedup=False)
    return G.dedup_within_group(raw)


def sample_polysemy_groups(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                           n: int = 10) -> DataFrame:
    """All triples of the first ``n`` words of the anchor lexicon; only their graphs are built."""
    few = G.sample_groups(anchor_target_counts(spark, data_dir, cfg), n, "anchor")
    return O.emit_polysemy(X.polysemy_from_counts(few, R.redirects_of(_redirects(spark, data_dir)), cfg.frequency_filter), cfg)


def flatten_disambiguation_graphs(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    _, expanded = G.flatten_graphs(disambiguation_graph_triples(spark, data_dir, cfg))
    return expanded


def synset_ntriples_documents(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.documents import ntriples_documents
    return ntriples_documents(synset_triples(spark, data_dir, cfg))


def synset_turtle_documents(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.documents import turtle_documents
    return turtle_documents(synset_triples(spark, data_dir, cfg), cfg)


# --- reports -----------------------------------------------------------------------------------------------

def anchor_commonness(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.analytics import anchor_commonness as f
    return f(anchor_target_counts(spark, data_dir, cfg))


def anchor_ambiguity(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.analytics import anchor_ambiguity as f
    return f(anchor_target_counts(spark, data_dir, cfg))


def top_senses_per_word(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                        k: int = 3) -> DataFrame:
    from ..operators.analytics import top_senses
    return top_senses(anchor_target_counts(spark, data_dir, cfg), k)


def resolved_target_totals(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.analytics import resolved_target_totals as f
    return f(textlinks_polysem(spark, data_dir, cfg.with_filter(False), write=False))


def unreliable_share(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.analytics import unreliable_share as f
    return f(anchor_target_counts(spark, data_dir, cfg))


def polysemy_histogram(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.analytics import polysemy_histogram as f
    return f(textlinks_polysem(spark, data_dir, cfg.with_filter(False), write=False))


def anchor_link_probability(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per surface form, the share of its occurrences in article text that are links.

    The forms are written once, since both the search in the texts and the result read them.
    """
    forms = sinks.materialize(K.linked_forms(mention_pairs(spark, data_dir, cfg)), _table(spark, "linked_forms"))
    return K.link_probability(forms, spark.read.parquet(os.path.join(data_dir, "article_text.parquet")))


def _annotated(spark: SparkSession, data_dir: str, cfg: LexConfig, min_probability: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The annotations of all articles, the resources that their forms name, and the mention pairs."""
    articles = spark.read.parquet(os.path.join(data_dir, "article_text.parquet"))
    pairs = sinks.materialize(mention_pairs(spark, data_dir, cfg), _table(spark, "mention_pairs"))
    forms = sinks.materialize(K.linked_forms(pairs), _table(spark, "linked_forms"))
    often = K.link_probability(forms, articles).where(F.col("link_probability") >= min_probability).select("surface")
    targets = K.form_targets(pairs, R.redirects_of(_redirects(spark, data_dir))).join(often, "surface")
    targets = sinks.materialize(targets, _table(spark, "form_targets"))
    return K.annotate(articles, sinks.materialize(K.likeliest(targets), _table(spark, "form_meanings"))), targets, pairs


def annotate_articles(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                      min_probability: float = 0.05) -> DataFrame:
    """Mark the surface forms in every article and name the resource that each most likely means.

    Only forms are marked that are links in at least ``min_probability`` of the places where they occur.
    """
    return _annotated(spark, data_dir, cfg, min_probability)[0]


def link_in_context(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                    min_probability: float = 0.05) -> DataFrame:
    """Mark the surface forms in every article and give each the meaning that fits the article's other words best."""
    from ..operators.ranks import article_links
    annotations, targets, pairs = _annotated(spark, data_dir, cfg, min_probability)
    links = article_links(pairs, R.redirects_of(_redirects(spark, data_dir)))
    return K.link_in_context(sinks.materialize(annotations, _table(spark, "annotations")), targets, links)


def related_resources(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For each resource, the ``k`` others that articles most often link together with it."""
    from ..operators.ranks import article_links
    from ..operators.related import related_resources as f
    return f(article_links(mention_pairs(spark, data_dir, cfg), R.redirects_of(_redirects(spark, data_dir))), k, min_shared)


def resource_ranks(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """How important each resource is in the graph of links between articles."""
    from ..operators.ranks import article_links, rank_resources
    return rank_resources(article_links(mention_pairs(spark, data_dir, cfg), R.redirects_of(_redirects(spark, data_dir))))


def linking_accuracy(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """How well each anchor's links on other pages predict those of a page."""
    return K.linking_accuracy(mention_pairs(spark, data_dir, cfg), R.redirects_of(_redirects(spark, data_dir)))


def redirect_chains(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.analytics import redirect_chains as f
    return f(R.redirects_of(_redirects(spark, data_dir)))


def redirect_closure(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.closure import redirect_closure as f
    return f(R.redirects_of(_redirects(spark, data_dir)))


def synonym_components(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.closure import connected_components
    return connected_components(X.textlinks_members(_textlinks(spark, data_dir), cfg.with_filter(False)))


def label_conflicts(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.analytics import label_conflicts as f
    return f(R.labels_of(_labels(spark, data_dir)))


def dangling_link_targets(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Link targets and redirect ends without a label."""
    from ..operators.analytics import dangling
    rows = A.mention_rows(_textlinks(spark, data_dir), cfg)
    links = rows.where(F.col("link").isNotNull()).select(F.lit("link").alias("role"), F.col("link").alias("iri"))
    edges = R.redirects_of(_redirects(spark, data_dir))
    cands = links.unionByName(
        edges.select(F.lit("redirect_source").alias("role"), F.col("source").alias("iri"))
    ).unionByName(edges.select(F.lit("redirect_target").alias("role"), F.col("target").alias("iri")))
    return dangling(cands, R.labels_of(_labels(spark, data_dir)))


def dump_profile(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    from ..operators.analytics import dump_profile as f
    return f({n: load_triples(read_dump(spark, data_dir, n), keep=[]) for n in DUMPS})


def _sense_table(spark: SparkSession, data_dir: str, cfg: LexConfig) -> DataFrame:
    cfg = cfg.with_filter(False)
    lab = labels_lex_entries(spark, data_dir, cfg, write=False).select(
        F.lit("labels_lex_entries").alias("lexicon"), F.col("headword").alias("word"),
        F.lit(1).cast("bigint").alias("sense_no"), F.col("resource").alias("target"),
        F.lit(None).cast("bigint").alias("freq"))
    red = redirects_syn(spark, data_dir, cfg, write=False).select(
        F.lit("redirects_syn").alias("lexicon"), F.col("headword").alias("word"),
        F.lit(1).cast("bigint").alias("sense_no"), "target", F.lit(None).cast("bigint").alias("freq"))
    dis = disambig_polysem(spark, data_dir, cfg, write=False).select(
        F.lit("disambig_polysem").alias("lexicon"), F.col("word_headword").alias("word"),
        F.lit(1).cast("bigint").alias("sense_no"), "target", F.lit(None).cast("bigint").alias("freq"))
    tables = _tl(spark, data_dir, cfg)
    poly = X.textlinks_polysemy(None, _redirects(spark, data_dir), cfg, tables)
    pol = poly.where(F.col("target").isNotNull()).select(
        F.lit("textlinks_polysem").alias("lexicon"), "word", "sense_no", "target", "freq")
    syn = X.textlinks_synonyms(None, cfg, tables).select(
        F.lit("textlinks_syn").alias("lexicon"), "word", F.lit(1).cast("bigint").alias("sense_no"),
        "target", "freq")
    return lab.unionByName(red).unionByName(dis).unionByName(pol).unionByName(syn).distinct()


def lexicon_senses(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """One relational sense table over all lexicons, written as Parquet
    partitioned by lexicon and returned from the written copy."""
    path = _out(spark, "lexicon_senses")
    sinks.write_table(_sense_table(spark, data_dir, cfg), path, partition_by=["lexicon"])
    return spark.read.parquet(path).select("lexicon", "word", "sense_no", "target", "freq")


def _lexicon_row(name: str, words, senses, synonym_edges=None):
    """Aggregates of one row of the lexicon statistics."""
    edges = F.coalesce(F.sum(synonym_edges), F.lit(0)) if synonym_edges is not None else F.lit(0)
    return F.lit(name).alias("lexicon"), words.alias("words"), senses.alias("senses"), edges.cast("bigint").alias("synonym_edges")


def lexicon_stats(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Words, senses and synonym edges of every lexicon (filters off)."""
    cfg, rows = cfg.with_filter(False), F.count(F.lit(1))

    def synonyms(name: str, members: DataFrame) -> DataFrame:
        """Every word of a set has the set's other words for synonyms; no list of them is built."""
        sizes = members.groupBy("target").agg((rows - 1).alias("others"))
        return members.join(sizes, "target").agg(*_lexicon_row(name, F.count_distinct("word"), rows, F.col("others")))

    tables = _tl(spark, data_dir, cfg)
    poly = X.textlinks_polysemy(None, _redirects(spark, data_dir), cfg, tables)
    counted = F.count_distinct(F.when(F.col("sense_no").isNotNull(), F.col("word")), F.col("sense_no"))
    parts = [
        labels_lex_entries(spark, data_dir, cfg, write=False).agg(
            *_lexicon_row("labels_lex_entries", F.count_distinct("headword"), F.count_distinct("label", "resource"))),
        synonyms("redirects_syn", R.redirect_words(*_redirects_labels(spark, data_dir))),
        disambig_polysem(spark, data_dir, cfg, write=False).agg(*_lexicon_row("disambig_polysem", F.count_distinct("page_headword"), rows)),
        poly.agg(*_lexicon_row("textlinks_polysem", F.count_distinct("word"), counted)),
        synonyms("textlinks_syn", A.count_target_anchors(tables.rows, tables.pairs).select(F.col("link").alias("target"), F.col("anchor").alias("word"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def headword_index(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every headword with the resources it can denote, and where that comes from."""
    lab = labels_lex_entries(spark, data_dir, cfg, write=False).select(
        "headword", "resource", F.lit("label").alias("source"))
    red = redirects_syn(spark, data_dir, cfg, write=False).select(
        "headword", F.col("target").alias("resource"), F.lit("redirect").alias("source"))
    dis = disambig_polysem(spark, data_dir, cfg, write=False).select(
        F.col("page_headword").alias("headword"), F.col("target").alias("resource"),
        F.lit("disambiguation").alias("source"))
    return lab.unionByName(red).unionByName(dis).distinct()


def resolved_textlinks_polysem(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Anchor senses with targets followed through redirects to their final
    resources, any number of hops, and merged per final resource.

    The numbered senses (filter off) are joined to the redirect closure: a
    redirected target becomes every terminal resource it reaches; a target that
    is not redirected, or reaches only cycles, stays as it is.  Senses of a word
    that end on one resource are merged as in :func:`resolved_target_totals`.
    """
    from ..operators.analytics import resolved_target_totals as merge
    from ..operators.closure import redirect_closure as closure
    finals = closure(R.redirects_of(_redirects(spark, data_dir))).where(
        F.col("final_target").isNotNull()).select(F.col("source").alias("__src"), "final_target")
    poly = X.textlinks_polysemy(_textlinks(spark, data_dir), None, cfg.with_filter(False)).where(
        F.col("raw_target").isNotNull())
    joined = poly.join(finals, poly["raw_target"] == finals["__src"], "left").select(
        "word", "sense_no", "raw_target", F.coalesce("final_target", "raw_target").alias("target"), "freq")
    return merge(joined)


def label_language_report(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Language tags of every labelled resource, and whether it has a label in
    the run language; resources without one get labels of another language
    written under the run's tag."""
    from ..operators.analytics import label_languages
    return label_languages(load_triples(_labels(spark, data_dir), keep=[]), cfg.lang)


def cross_lexicon_agreement(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which sources name each (headword, resource): labels, redirects,
    disambiguation pages and link anchors (filter off, targets after one
    redirect hop).  Words that only one source knows are candidates for review;
    words all sources agree on are the core of the lexicon."""
    from ..operators.analytics import source_agreement
    index = headword_index(spark, data_dir, cfg)
    anchors = textlinks_polysem(spark, data_dir, cfg.with_filter(False), write=False).where(
        F.col("target").isNotNull()).select(
        F.col("word").alias("headword"), F.col("target").alias("resource"), F.lit("anchor").alias("source"))
    return source_agreement(index.unionByName(anchors))


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """The words of a published N-Triples lexicon, with their senses, meanings, topics, use counts and synonyms."""
    from ..operators.published import lexicon_words
    triples = load_triples(read_line_files(spark, path), keep=[])
    return lexicon_words(sinks.materialize(triples, _table(spark, "lexicon-triples")))


def release_sense_numbers(spark: SparkSession, textlink_dump: DataFrame, path: str, last: str | None = None,
                          cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Number the senses of a text-link dump for release, and keep the numbers at ``path`` for the next one.

    ``last`` is the path that the last release was kept at; without it all senses are new.
    """
    from ..operators.published import keep_sense_numbers
    counts = A.count_anchor_targets(A.pair_mentions(A.dealt_mention_rows(textlink_dump, cfg)))
    counts = sinks.materialize(counts, _table(spark, "release-counts"))
    return sinks.materialize(keep_sense_numbers(counts, last and spark.read.parquet(last)), path)


# --- approximate reports ------------------------------------------------------------------------------

def approx_anchor_variety(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct anchor texts per link target, estimated with mergeable HLL
    sketches (exact list mode for small sets, about 1.6% error above)."""
    t = _tl(spark, data_dir, cfg)
    pma = A.pair_mention_anchors(t.rows, t.pairs).where(
        F.col("link").isNotNull() & F.col("anchor").isNotNull())
    return pma.groupBy("link").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("anchor", 12)).cast("double").alias("approx_anchors"))


def approx_top_anchors(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                       report_share: float = 0.003, max_items: int = 20000) -> DataFrame:
    """Most used anchor texts in one pass with a bounded frequent-items sketch.

    The sketch tracks ``max_items`` counters, so every estimate is within a small
    fraction of the mention count N; anchors whose estimate reaches
    ``report_share * N`` are reported.
    """
    pairs = _tl(spark, data_dir, cfg).pairs.where(F.col("anchor").isNotNull())
    k = int(1 / report_share) + 1
    top = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(anchor, {k}, {max_items})").alias("top"),
    )
    items = top.select("n", F.explode("top").alias("it")).select(
        F.col("it.item").alias("anchor"), F.col("it.count").cast("double").alias("approx_freq"), "n")
    return items.where(F.col("approx_freq") >= F.col("n") * report_share).select("anchor", "approx_freq")


def approx_sense_freq_quantiles(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                                probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of sense counts (rank error below 0.01% of M)."""
    counts = anchor_target_counts(spark, data_dir, cfg).where(F.col("link").isNotNull())
    qs = F.array(*(F.lit(q) for q in probabilities))
    vals = counts.agg(F.percentile_approx("freq", qs, 10000).alias("v"))
    return vals.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("bigint").alias("value"))


# --- whole builds ------------------------------------------------------------------------------------

def _dumps(spark: SparkSession, data_dir: str) -> X.Dumps:
    """The dumps present in a data folder; missing ones are None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def maybe(name):
        path = jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, f"{name}.parquet"))
        return read_dump(spark, data_dir, name) if path.getFileSystem(conf).exists(path) else None
    return X.Dumps(labels=maybe("label_dump"), redirects=maybe("redirect_dump"),
                   disambiguations=maybe("disambig_dump"), textlinks=maybe("textlink_dump"))


def all_merged(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build and write every lexicon the dumps allow plus their distinct union;
    returns the line count of each written output."""
    from .build import build_all
    return build_all(spark, _dumps(spark, data_dir), _out(spark, "lexicon"), cfg,
                     work_dir=_table(spark, "all-merged"))


def example_report(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sample inputs and Turtle outputs of every lexicon."""
    from .build import example_report as f
    return f(_dumps(spark, data_dir), cfg)


def audit_lexicon(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every sense, entry and form of the merged lexicon (filter off) that breaks a rule of the data model."""
    from ..operators.audit import audit
    from .build import lexicon_triples
    parts = lexicon_triples(_dumps(spark, data_dir), cfg.with_filter(False), _table(spark, "audit"))
    merged = reduce(DataFrame.unionByName, (t.select(*G.TRIPLE) for t in parts.values()))
    return audit(sinks.materialize(merged.distinct(), _table(spark, "merged-triples")))


def resume_lexicon_build(spark: SparkSession, data_dir: str, cfg: LexConfig = DEFAULT_CONFIG,
                         stop_after_buckets: int | None = None) -> DataFrame | None:
    """The text-link lexicons built in committed steps; calling it again after a stop continues from the last committed
    step.  A changed dump or setting starts a new build, whose outputs replace the published ones when it ends."""
    from .build import input_digest, resumable_textlinks_build
    raw = [spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("textlink_dump", "redirect_dump")]
    base = _out(spark, f"resume/{hashlib.sha256(os.path.abspath(data_dir).encode()).hexdigest()[:16]}")
    return resumable_textlinks_build(
        spark, *map(spread, raw), "|".join(map(input_digest, raw)), os.path.join(base, "work"), os.path.join(base, "out"), cfg,
        stop_after_buckets=stop_after_buckets)
