"""Incremental lexicon jobs over dump lines that arrive as a stream.

Lines arrive in batches of any size; the statements of one mention may arrive in
different batches.  Spark's state store keeps the statements of each mention with
the time of their batch.  From them a batch derives how it changed the mention: the
old pairing is taken back, the new one is added, and counts are sums of such changes.

Counts and lexicons are kept in buckets of their key.  A batch writes only the buckets
that it changes, into its own folder.  A batch repeated after a restart writes its
folder anew from the same inputs: together with the query checkpoint each mention
counts exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import LexConfig
from ..operators import anchors as A
from ..operators import relations as R
from ..plans import lexicons as X
from ..session import scratch_path
from ..sources import sinks
from ..sources.triples import classify_lines
from . import sources as S


def _run(query_df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    q = (query_df.writeStream.foreachBatch(sink).outputMode(mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _statements(lines: DataFrame, cfg: LexConfig) -> DataFrame:
    """Of each mention in a batch, all its statements so far (``new``) and those of earlier batches (``old``)."""
    now = F.current_timestamp()  # the same for all rows of a batch, also when the batch is repeated
    said = (A.mention_rows(lines, cfg).withColumn("at", now).groupBy("mention")
            .agg(F.collect_list(F.struct("at", "anchor", "link")).alias("new")).withColumn("now", now))
    return said.select("new", F.filter("new", lambda x: x["at"] != F.col("now")).alias("old"))


def _smallest(statements: str, name: str) -> Column:
    return F.array_min(F.transform(statements, lambda x: x[name]))


def anchor_count_changes(lines: DataFrame, cfg: LexConfig) -> DataFrame:
    """Streaming (anchor, link, change): each changed mention leaves its old pair and joins its new one."""
    pairs = [F.struct(_smallest(side, "anchor").alias("anchor"), _smallest(side, "link").alias("link"), F.lit(by).cast("long").alias("change"))
             for side, by in (("old", -1), ("new", 1))]
    return _statements(lines, cfg).select(F.inline(F.array(*pairs))).where("anchor is not null")


def target_use_changes(lines: DataFrame, cfg: LexConfig) -> DataFrame:
    """Streaming (link, anchor, change): all anchor statements of a mention count for its smallest link."""
    sides = [F.struct(_smallest(side, "link").alias("link"), F.transform(side, lambda x: x["anchor"]).alias("anchors"), F.lit(by).cast("long").alias("change"))
             for side, by in (("old", -1), ("new", 1))]
    uses = _statements(lines, cfg).select(F.inline(F.array(*sides))).where("link is not null")
    return uses.select("link", F.explode("anchors").alias("anchor"), "change").where("anchor is not null")


class RunningCounts:
    """Counts of pairs of words and links, and a lexicon made from them, in buckets of the pair's first column.

    Below ``root``, each batch has a folder with the buckets that it changed; the newest folder that holds a bucket is
    valid.  Pairs whose count falls to zero stay as rows, so a bucket never goes back to an older folder.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int):
        self.spark, self.root, self.keys, self.buckets = spark, root, keys, buckets

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _read(self, table: str, columns: str) -> DataFrame:
        path = os.path.join(self.root, table)
        fs, folder = sinks.file_system(self.spark, path)
        fs.mkdirs(folder)
        return self.spark.read.schema(f"{columns}, batch_id long, bucket int").parquet(path)

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        sinks.write_table(rows, os.path.join(self.root, table, f"batch_id={batch_id}"), ["bucket"])

    def _counts(self) -> DataFrame:
        return self._read("counts", ", ".join(f"{k} string" for k in self.keys) + ", freq long")

    @staticmethod
    def _newest(counts: DataFrame) -> DataFrame:
        """(bucket, batch_id) of the valid folder of each bucket."""
        return F.broadcast(counts.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")))

    def advance(self, changes: DataFrame, batch_id: int, lexicon: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Add a batch's changes to the counts, and make the lexicon of the changed buckets anew."""
        summed = changes.groupBy(*self.keys).agg(F.sum("change").alias("freq")).where("freq != 0").select("*", self._bucket(self.keys[0]))
        self._write(summed, "changes", batch_id)
        step = self.spark.read.schema(summed.schema).parquet(os.path.join(self.root, "changes", f"batch_id={batch_id}"))
        earlier = self._counts().where(F.col("batch_id") < batch_id)
        changed = self._newest(earlier).join(F.broadcast(step.select("bucket").distinct()), "bucket")
        before = earlier.join(F.broadcast(changed), ["bucket", "batch_id"], "left_semi").select(*step.columns)
        self._write(before.unionByName(step).groupBy(*self.keys, "bucket").agg(F.sum("freq").alias("freq")), "counts", batch_id)
        if lexicon is not None:
            counts = self._counts().where((F.col("batch_id") == batch_id) & (F.col("freq") != 0)).select(*self.keys, "freq")
            made = lexicon(counts)
            self._write(made.select("*", self._bucket(made.columns[0])), "lexicon", batch_id)

    def counts(self) -> DataFrame:
        """The counts after the last batch."""
        counts = self._counts()
        return counts.join(self._newest(counts), ["bucket", "batch_id"], "left_semi").where("freq != 0").select(*self.keys, "freq")

    def lexicon(self, columns: str) -> DataFrame:
        """The lexicon after the last batch; ``columns`` is its schema."""
        kept = self._read("lexicon", columns)
        return kept.join(self._newest(self._counts()), ["bucket", "batch_id"], "left_semi").drop("bucket", "batch_id")


def stream_anchor_counts(spark: SparkSession, landing_dir: str, work_dir: str, cfg: LexConfig,
                         files_per_batch: int = 1, buckets: int = 16) -> DataFrame:
    """Process every text-link line file present in ``landing_dir`` (restarting
    from the checkpoint in ``work_dir``) and return the current anchor counts."""
    lines = S.dump_stream(spark, landing_dir, files_per_batch)
    kept = RunningCounts(spark, os.path.join(work_dir, "anchors"), ["anchor", "link"], buckets)
    _run(anchor_count_changes(lines, cfg), kept.advance, os.path.join(work_dir, "ckpt_pairs"), "update")
    return kept.counts()


def stream_textlinks_syn(spark: SparkSession, landing_dir: str, work_dir: str, cfg: LexConfig,
                         files_per_batch: int = 1, buckets: int = 16) -> DataFrame:
    """Counted anchor synonyms kept up to date from streaming text-link lines.
    A batch rewrites the synonym sets in the buckets of the link targets that it
    changes.  ``buckets`` may grow with the lexicon, but not between restarts."""
    lines = S.dump_stream(spark, landing_dir, files_per_batch)
    kept = RunningCounts(spark, os.path.join(work_dir, "targets"), ["link", "anchor"], buckets)
    _run(target_use_changes(lines, cfg), lambda b, i: kept.advance(b, i, lambda c: X.synonyms_from_counts(c, cfg.frequency_filter)),
         os.path.join(work_dir, "ckpt_uses"), "update")
    return kept.lexicon("target string, word string, freq long, synonyms array<string>")


def stream_textlinks_polysem(spark: SparkSession, landing_dir: str, redirect_dump: DataFrame,
                             work_dir: str, cfg: LexConfig, files_per_batch: int = 1, buckets: int = 16) -> DataFrame:
    """Counted anchor polysemy kept up to date from streaming text-link lines;
    the redirect dump is a static table.  A batch rewrites the senses in the
    buckets of the anchors that it changes, so late lines can renumber an anchor.
    ``buckets`` may grow with the lexicon, but not between restarts."""
    lines = S.dump_stream(spark, landing_dir, files_per_batch)
    kept = RunningCounts(spark, os.path.join(work_dir, "anchors"), ["anchor", "link"], buckets)
    edges = sinks.materialize(R.redirects_of(redirect_dump), scratch_path(spark, "redirects"))
    _run(anchor_count_changes(lines, cfg), lambda b, i: kept.advance(b, i, lambda c: X.polysemy_from_counts(c, edges, cfg.frequency_filter)),
         os.path.join(work_dir, "ckpt_pairs"), "update")
    return kept.lexicon("word string, sense_no long, raw_target string, target string, freq long")


def stream_quarantine(spark: SparkSession, landing_dir: str, work_dir: str, dump_name: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Validate streaming lines: statements go to the triple table, rejects to
    the quarantine table, each batch into its own partition of both."""
    lines = S.dump_stream(spark, landing_dir, files_per_batch)
    triples_root = os.path.join(work_dir, "triples")
    quarantine_root = os.path.join(work_dir, "quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        keep = ["line_id", "src_file", "line_no", "line"]
        c = classify_lines(batch, keep=keep).persist()
        c.where(F.col("valid")).select("line_id", "s", "p", "o", "o_kind", "o_lang", "o_datatype") \
            .write.mode("overwrite").parquet(os.path.join(triples_root, f"batch_id={batch_id}"))
        c.where(~F.col("valid")).select(F.lit(dump_name).alias("dump"), *keep, "reason") \
            .write.mode("overwrite").parquet(os.path.join(quarantine_root, f"batch_id={batch_id}"))
        c.unpersist()

    _run(lines, sink, os.path.join(work_dir, "ckpt"))
    schema = "dump string, line_id long, src_file string, line_no long, line string, reason string, batch_id long"
    fs, folder = sinks.file_system(spark, quarantine_root)
    fs.mkdirs(folder)  # without any batch there is no table yet
    return spark.read.schema(schema).parquet(quarantine_root).drop("batch_id")


def stream_label_lexicon(spark: SparkSession, landing_dir: str, work_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Grow the label lexicon from streaming label lines with Spark's
    exactly-once file sink."""
    lines = S.dump_stream(spark, landing_dir, files_per_batch)
    out = os.path.join(work_dir, "labels_lex_entries")
    q = (X.label_lexicon(lines).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(work_dir, "ckpt")).trigger(availableNow=True)
         .start(out))
    q.awaitTermination()
    return spark.read.schema("resource string, label string, headword string, qualifier string") \
        .parquet(out)
