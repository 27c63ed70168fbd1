"""Incremental maintenance of the anchor sense table, and release comparison.

The stored state is three Parquet tables: the mention pairing (mention, anchor,
link), the (anchor, link) counts, and the sense table itself.  Merging a batch
of new lines touches only the mentions in the batch and the anchors whose counts
change; every other row is carried over.  Each merge writes a new version folder,
so a failed merge leaves the previous version intact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LexConfig
from ..operators import anchors as A
from ..operators import relations as R
from ..sources import sinks
from . import lexicons as X

SENSE_COLUMNS = ["word", "sense_no", "target", "freq"]


def _senses(counts: DataFrame, edges: DataFrame, cfg: LexConfig) -> DataFrame:
    poly = X.polysemy_from_counts(counts, edges, cfg.frequency_filter)
    return X.anchor_sense_counts(poly)


def build_sense_store(textlink_lines: DataFrame, redirect_dump: DataFrame, path: str,
                      cfg: LexConfig) -> DataFrame:
    """Build and store the sense table of a set of lines; returns the stored senses."""
    pairs = A.pair_mentions(A.dealt_mention_rows(textlink_lines, cfg))
    pairs = sinks.materialize(pairs, os.path.join(path, "pairs"))
    counts = sinks.materialize(A.count_anchor_targets(pairs), os.path.join(path, "counts"))
    senses = _senses(counts, R.redirects_of(redirect_dump), cfg)
    return sinks.materialize(senses, os.path.join(path, "senses"))


def merge_sense_batch(spark: SparkSession, store: str, new_store: str, batch_lines: DataFrame,
                      redirect_dump: DataFrame, cfg: LexConfig) -> DataFrame:
    """Merge new text-link lines into a stored sense table, writing the next
    version at ``new_store``.  Mentions split across batches count once: their
    pairing is re-derived from the stored pairing plus the new statements, and
    the count change is the new pairing minus the old one."""
    old_pairs = spark.read.parquet(os.path.join(store, "pairs"))
    old_counts = spark.read.parquet(os.path.join(store, "counts"))
    old_senses = spark.read.parquet(os.path.join(store, "senses"))
    batch = A.pair_mentions(A.dealt_mention_rows(batch_lines, cfg))
    touched_old = old_pairs.join(batch.select("mention"), "mention", "left_semi")
    o = touched_old.select("mention", F.col("anchor").alias("oa"), F.col("link").alias("ol"))
    b = batch.select("mention", F.col("anchor").alias("ba"), F.col("link").alias("bl"))
    merged = o.join(b, "mention", "full").select(
        "mention", "oa", "ol",
        F.least("oa", "ba").alias("anchor"), F.least("ol", "bl").alias("link"))
    merged = sinks.materialize(merged, os.path.join(new_store, "_merged"))
    changed = merged.where(~F.col("oa").eqNullSafe(F.col("anchor")) | ~F.col("ol").eqNullSafe(F.col("link")))
    minus = changed.where(F.col("oa").isNotNull()).select(
        F.col("oa").alias("anchor"), F.col("ol").alias("link"), F.lit(-1).cast("bigint").alias("freq"))
    plus = changed.where(F.col("anchor").isNotNull()).select(
        "anchor", "link", F.lit(1).cast("bigint").alias("freq"))
    deltas = minus.unionByName(plus)
    affected = deltas.select("anchor").distinct()
    counts = old_counts.unionByName(deltas).groupBy("anchor", "link").agg(
        F.sum("freq").alias("freq")).where(F.col("freq") != 0)
    counts = sinks.materialize(counts, os.path.join(new_store, "counts"))
    new_part = _senses(counts.join(affected, "anchor", "left_semi"), R.redirects_of(redirect_dump), cfg)
    kept = old_senses.join(affected.withColumnRenamed("anchor", "word"), "word", "left_anti")
    senses = sinks.materialize(kept.unionByName(new_part.select(*SENSE_COLUMNS)),
                               os.path.join(new_store, "senses"))
    pairs = old_pairs.join(batch.select("mention"), "mention", "left_anti").unionByName(
        merged.select("mention", "anchor", "link"))
    sinks.write_table(pairs, os.path.join(new_store, "pairs"))
    return senses


def count_diff(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """(anchor, link) pairs whose count differs between two releases."""
    o = old_counts.where(F.col("link").isNotNull()).select("anchor", "link", F.col("freq").alias("old_freq"))
    n = new_counts.where(F.col("link").isNotNull()).select("anchor", "link", F.col("freq").alias("new_freq"))
    j = o.join(n, ["anchor", "link"], "full")
    change = (F.when(F.col("old_freq").isNull(), "added").when(F.col("new_freq").isNull(), "removed")
              .otherwise("changed"))
    return j.where(~F.col("old_freq").eqNullSafe(F.col("new_freq"))).select(
        "anchor", "link", change.alias("change"), "old_freq", "new_freq")


def release_diff(old_lines: DataFrame, new_lines: DataFrame, cfg: LexConfig) -> DataFrame:
    """Compare the anchor counts of two releases of a text-link dump."""
    def counts(lines):
        return A.count_anchor_targets(A.pair_mentions(A.dealt_mention_rows(lines, cfg)))
    return count_diff(counts(old_lines), counts(new_lines))
