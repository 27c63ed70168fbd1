"""Whole builds: every lexicon the dumps allow, a sample report, a restartable build."""

from __future__ import annotations

import hashlib
import logging
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LexConfig
from ..functions.text import jtrim
from ..operators import anchors as A
from ..operators import graph as G
from ..operators import ontolex as O
from ..operators import relations as R
from ..operators.documents import turtle_documents
from ..operators.lines import prefilter_lines
from ..sources import sinks
from ..sources.lines import read_line_files
from . import lexicons as X

log = logging.getLogger(__name__)

LEXICONS = ("labels_lex_entries", "redirects_syn", "textlinks_polysem", "textlinks_syn",
            "disambig_polysem")


def lexicon_triples(dumps: X.Dumps, cfg: LexConfig, work_dir: str | None = None) -> dict[str, DataFrame]:
    """Triples of every lexicon the given dumps allow, by output name.

    Labels alone give the label lexicon; redirects or disambiguations need the
    labels too; text links need the redirects (without them nothing is built
    from text links and a warning is logged).  With ``work_dir`` (a folder on
    shared storage) the parsed labels and the gathered mentions are written there
    once and every lexicon reads them, instead of each parsing the dumps again.
    """
    def keep(df: DataFrame, name: str) -> DataFrame:
        return sinks.materialize(df, os.path.join(work_dir, name)) if work_dir else df

    out: dict[str, DataFrame] = {}
    if dumps.labels is not None:
        labels = keep(R.labels_of(dumps.labels), "labels")
        out["labels_lex_entries"] = X.label_lexicon_triples(None, cfg, labels=labels)
        if dumps.redirects is not None:
            out["redirects_syn"] = X.redirect_synonym_triples(dumps.redirects, None, cfg, labels=labels)
        if dumps.disambiguations is not None:
            out["disambig_polysem"] = X.disambiguation_triples(
                dumps.disambiguations, None, cfg, labels=labels)
    if dumps.textlinks is not None:
        if dumps.redirects is None:
            log.warning("text links given without redirects: no text-link lexicon is built")
        else:
            mentions = keep(A.gather_mentions(A.dealt_mention_rows(dumps.textlinks, cfg)), "mentions")
            edges = R.redirects_of(dumps.redirects)
            out["textlinks_polysem"] = O.emit_polysemy(
                X.anchor_polysemy(mentions, edges, cfg.frequency_filter), cfg)
            out["textlinks_syn"] = O.emit_synsets(
                X.synonym_members(A.count_listed_anchors(mentions), cfg.frequency_filter), cfg)
    return out


def build_all(spark: SparkSession, dumps: X.Dumps, out_dir: str, cfg: LexConfig,
              work_dir: str | None = None) -> DataFrame:
    """Write each lexicon as ``<out_dir>/<name>.nt`` and, when there are at least
    two, their distinct union as ``all_merged.nt``.  Returns (lexicon, lines)
    counts per written output, merged output included.  ``work_dir`` holds the
    shared parsed tables (see :func:`lexicon_triples`)."""
    written = []
    for name, triples in lexicon_triples(dumps, cfg, work_dir).items():
        path = os.path.join(out_dir, f"{name}.nt")
        sinks.write_lines(G.export_lines(triples), path)
        written.append((name, path))
    parts = [sinks.read_lines(spark, p).select(F.lit(n).alias("lexicon"), "line") for n, p in written]
    if len(written) >= 2:
        merged = G.merge_distinct([p.select("line") for p in parts])
        mpath = os.path.join(out_dir, "all_merged.nt")
        sinks.write_lines(merged, mpath)
        parts.append(sinks.read_lines(spark, mpath).select(F.lit("all_merged").alias("lexicon"), "line"))
    if not parts:
        return spark.createDataFrame([], "lexicon string, lines bigint")
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("lexicon").agg(F.count(F.lit(1)).alias("lines"))


def build_files(spark: SparkSession, out_dir: str, cfg: LexConfig, work_dir: str, labels: str | None = None,
                redirects: str | None = None, disambiguations: str | None = None, textlinks: str | None = None) -> DataFrame:
    """Build every lexicon that the given dump files allow, without frequency filter, and deliver each as one N-Triples file.

    Each dump is a file or a folder tree of files, plain or compressed (.bz2, .gz).  The files are written below
    ``<out_dir>/<language>/``, named after the lexicons, with the distinct union of all as ``all_merged.nt``; each replaces
    that of an earlier run.  ``work_dir`` takes the tables that several lexicons share.  Returns (file, line), one row for
    each different line of a file.
    """
    cfg = cfg.with_filter(False)
    dumps = X.Dumps(*(p and read_line_files(spark, p) for p in (labels, redirects, disambiguations, textlinks)))
    written = {}
    for name, triples in lexicon_triples(dumps, cfg, work_dir).items():
        written[f"{name}.nt"] = path = os.path.join(out_dir, cfg.lang, f"{name}.nt")
        sinks.write_file(G.export_lines(triples).distinct(), path)
    if not written:
        return spark.createDataFrame([], "file string, line string")
    merged = os.path.join(out_dir, cfg.lang, "all_merged.nt")
    sinks.write_file(G.merge_distinct([sinks.read_lines(spark, p) for p in written.values()]), merged)
    return reduce(DataFrame.unionByName, (sinks.read_lines(spark, p).select(F.lit(name).alias("file"), "line").distinct()
                                          for name, p in (written | {"all_merged.nt": merged}).items()))


# --- sample report -------------------------------------------------------------------------------

def _first_group(triples: DataFrame, lo: int, hi: int) -> DataFrame:
    """Triples of the first group (by key) whose size lies in [lo, hi]."""
    sizes = triples.groupBy("group_key").agg(F.count(F.lit(1)).alias("n"))
    key = sizes.where(F.col("n").between(lo, hi)).select("group_key").orderBy("group_key").limit(1)
    return triples.join(F.broadcast(key), "group_key", "left_semi")


def _input_doc(dump: DataFrame, rows: DataFrame, lexicon: str) -> DataFrame:
    """The stored lines of a few rows (line_id, group_key), one document for each group."""
    lines = dump.join(F.broadcast(rows.withColumn("group_key", F.col("group_key").cast("string"))), "line_id")
    return lines.groupBy("group_key").agg(F.array_join(F.array_sort(F.collect_list(jtrim("line"))), "\n").alias("document")).select(
        F.lit(lexicon).alias("lexicon"), F.lit("input").alias("side"), "group_key", "document")


def _first_of_three(edges: DataFrame, key: str) -> DataFrame:
    """(line_id, group_key) of the first group with exactly three edges."""
    three = G.filter_group_size(edges, key, 3, 3)
    return G.sample_groups(three, 1, key).select("line_id", F.col(key).alias("group_key"))


def _output_doc(triples: DataFrame, lexicon: str, cfg: LexConfig) -> DataFrame:
    docs = turtle_documents(triples, cfg)
    return docs.select(F.lit(lexicon).alias("lexicon"), F.lit("output").alias("side"),
                       F.col("group_key").cast("string").alias("group_key"), "document")


def example_report(dumps: X.Dumps, cfg: LexConfig) -> DataFrame:
    """Sample inputs (lines as they are stored) and outputs (Turtle) of each lexicon.

    Inputs: the first label line; the first disambiguation page and redirect
    target with exactly three edges; the first ten mentions.  Outputs: the first
    group of each lexicon; for text links the first group of 21 to 49 triples.
    Samples are chosen by key order, so the report is the same on every run.
    """
    parts: list[DataFrame] = []
    if dumps.labels is not None:
        # Every group's graph depends on its own rows only, so each sample group
        # is picked from a small key table first and only its graph is built.
        labels = R.labels_of(dumps.labels)
        first = labels.orderBy("line_id").limit(1)
        parts.append(_input_doc(dumps.labels, first.select("line_id", F.col("line_id").alias("group_key")), "labels_lex_entries"))
        parts.append(_output_doc(X.label_lexicon_triples(None, cfg, labels=first), "labels_lex_entries", cfg))
        if dumps.disambiguations is not None:
            edges = R.disambiguation_edges(dumps.disambiguations, cfg)
            parts.append(_input_doc(dumps.disambiguations, _first_of_three(edges, "page"), "disambig_polysem"))
            labelled = edges.join(labels.select(F.col("resource").alias("page")).distinct(), "page", "left_semi")
            parts.append(_output_doc(O.emit_disambiguations(R.disambig_senses(G.sample_groups(labelled, 1, "page"), labels), cfg),
                                     "disambig_polysem", cfg))
        if dumps.redirects is not None:
            edges = R.redirects_of(dumps.redirects)
            parts.append(_input_doc(dumps.redirects, _first_of_three(edges, "target"), "redirects_syn"))
            target = R.redirect_words(edges, labels).select("target").distinct().orderBy("target").limit(1)
            one_target = edges.join(F.broadcast(target), "target", "left_semi")
            parts.append(_output_doc(O.emit_redirect_synsets(
                X.redirect_members(one_target, labels), cfg), "redirects_syn", cfg))
    if dumps.textlinks is not None:
        t = X.textlink_tables(dumps.textlinks, cfg)
        mentions = t.pairs.select("mention").orderBy("mention").limit(10)
        subject = F.split(jtrim("line"), r"[ \t]+", 2)[0]
        lines = prefilter_lines(dumps.textlinks, [cfg.anchor_predicate, cfg.link_predicate]).select("line_id", subject.alias("subject"))
        named = mentions.select(F.concat(F.lit("<"), "mention", F.lit(">")).alias("subject"))
        stored = lines.join(F.broadcast(named), "subject", "left_semi").select("line_id", F.lit("mentions").alias("group_key"))
        parts.append(_input_doc(dumps.textlinks, stored, "textlinks"))
        plain = cfg.with_filter(False)
        poly = O.emit_polysemy(X.textlinks_polysemy(None, None, plain, t), plain)
        # Each word has triples of its own, so a target with more words than that has too many.
        small = G.filter_group_size(X.textlinks_members(None, plain, t), "target", 1, 49)
        syn = O.emit_synsets(small, plain)
        parts.append(_output_doc(_first_group(poly, 21, 49), "textlinks_polysem", cfg))
        parts.append(_output_doc(_first_group(syn, 21, 49), "textlinks_syn", cfg))
    return reduce(DataFrame.unionByName, parts)


# --- restartable text-link build ----------------------------------------------------------------

def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = sinks.file_system(spark, path)
    return bool(fs.exists(p))


def _commit(spark: SparkSession, df: DataFrame, path: str, attempts: str, partition_by: list[str] | None = None) -> None:
    """Write a table as one step: below ``attempts`` first, then moved into place.  A stopped attempt is never read."""
    staged = os.path.join(attempts, uuid.uuid4().hex)
    sinks.write_table(df, staged, partition_by)
    fs, made = sinks.file_system(spark, staged)
    _, final = sinks.file_system(spark, path)
    fs.mkdirs(final.getParent())
    if fs.exists(final) or not fs.rename(made, final):
        raise RuntimeError(f"could not move {staged} to {path}")


def input_digest(table: DataFrame) -> str:
    """Changes whenever a file of a stored table is added, removed or written anew."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns)), F.sum(F.xxhash64(*files.columns).cast("decimal(38)"))).first()
    return "-".join(map(str, found))


def published(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the outputs that are valid now, or None before the first build has ended."""
    pointer = os.path.join(out_dir, "current.txt")
    return os.path.join(out_dir, spark.read.text(pointer).first()[0]) if _exists(spark, pointer) else None


def resumable_textlinks_build(spark: SparkSession, textlink_dump: DataFrame, redirect_dump: DataFrame, inputs: str,
                              work_dir: str, out_dir: str, cfg: LexConfig, buckets: int = 16,
                              stop_after_buckets: int | None = None) -> DataFrame | None:
    """Both text-link lexicons, built in committed steps so that a stopped run can be started again with the same
    arguments and ends with the same result.

    1. Parse the dump once into mention rows, bucketed by a hash of the mention
       (all statements of a mention land in one bucket).
    2. Per bucket, pair the mentions and count (anchor, link) and (link, anchor)
       uses; each bucket's counts are committed on their own and skipped on restart,
       so no mention is counted twice.
    3. Sum the committed counts and write the table and both N-Triples outputs into a new version folder.  Replacing
       one small file, which names that folder, then publishes all of them together.

    ``inputs`` names the state of the inputs (see :func:`input_digest`): steps of other inputs or settings are not used.
    Readers find the outputs with :func:`published`; earlier versions stay for those who still read them.
    ``stop_after_buckets`` ends the run after that many new buckets (a planned stop).
    """
    state = hashlib.sha256(f"{inputs}|{cfg}|{buckets}".encode()).hexdigest()[:16]
    work, current = os.path.join(work_dir, state), published(spark, out_dir)
    table = "textlinks_lexicon"
    if current and os.path.basename(current).startswith(state):
        return spark.read.parquet(os.path.join(current, table))
    attempts, rows_path, counts_path = (os.path.join(work, x) for x in ("attempts", "mention_rows", "counts"))
    if not _exists(spark, rows_path):
        rows = A.mention_rows(textlink_dump, cfg).withColumn(
            "bucket", F.pmod(F.xxhash64("mention"), F.lit(buckets)).cast("int"))
        _commit(spark, rows, rows_path, attempts, ["bucket"])
    done_now = 0
    mentions = spark.read.schema("mention string, anchor string, link string, bucket int").parquet(rows_path)
    for b in range(buckets):
        part = os.path.join(counts_path, f"bucket={b}")
        if _exists(spark, part):
            continue
        if stop_after_buckets is not None and done_now >= stop_after_buckets:
            return None
        rows = mentions.where(F.col("bucket") == b).drop("bucket")
        rows = R.deal(rows, rows.count(), "mention")
        pairs = A.pair_mentions(rows)
        poly = A.count_anchor_targets(pairs).select(
            F.lit("polysem").alias("kind"), F.col("anchor").alias("a"), F.col("link").alias("b"), "freq")
        syn = A.count_target_anchors(rows, pairs).select(
            F.lit("syn").alias("kind"), F.col("link").alias("a"), F.col("anchor").alias("b"), "freq")
        _commit(spark, poly.unionByName(syn), part, attempts)
        done_now += 1
    counts = spark.read.parquet(counts_path).groupBy("kind", "a", "b").agg(F.sum("freq").alias("freq"))
    poly_counts = counts.where(F.col("kind") == "polysem").select(
        F.col("a").alias("anchor"), F.col("b").alias("link"), "freq")
    syn_counts = counts.where(F.col("kind") == "syn").select(
        F.col("a").alias("link"), F.col("b").alias("anchor"), "freq")
    poly = X.polysemy_from_counts(poly_counts, R.redirects_of(redirect_dump), cfg.frequency_filter)
    syn = X.synonym_members(syn_counts, cfg.frequency_filter)
    both = poly.select(F.lit("polysem").alias("output"), *X.POLYSEM_COLUMNS).unionByName(
        syn.select(F.lit("syn").alias("output"), "word", F.lit(1).cast("bigint").alias("sense_no"),
                   F.col("target").alias("raw_target"), "target", "freq"))
    version = f"{state}-{uuid.uuid4().hex[:12]}"
    lexicon = sinks.materialize(both, os.path.join(out_dir, version, table))
    for name, triples in (
        ("textlinks_polysem", O.emit_polysemy(
            lexicon.where(F.col("output") == "polysem").select(*X.POLYSEM_COLUMNS), cfg)),
        ("textlinks_syn", O.emit_synsets(
            lexicon.where(F.col("output") == "syn").select("target", "word", "freq"), cfg)),
    ):
        sinks.write_lines(G.export_lines(triples), os.path.join(out_dir, version, f"{name}.nt"))
    sinks.write_file(spark.createDataFrame([(version,)], "line string"), os.path.join(out_dir, "current.txt"))
    return lexicon
