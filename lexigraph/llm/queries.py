"""Corpus jobs over a data folder: each takes (spark, sf_dir) and returns one row per input row or group."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexigraph.llm import katz, mixing, neighbours, packing, pieces, ranking, repeats, rules, secrets, similar_texts
from lexigraph.session import scratch_path
from lexigraph.sources.sinks import materialize


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_model(spark: SparkSession) -> bytes:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return pieces.read_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document and whether they decode to the same text."""
    return pieces.encode_documents(documents(spark, sf_dir), tokenizer_model(spark))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by a ranking learnt from three quarters of the labels."""
    docs = materialize(ranking.describe(documents(spark, sf_dir).select("doc_id", "text")), scratch_path(spark, "features"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = (spark.read.parquet(f"{sf_dir}/labels.parquet")
              .where(~held_out & F.col("quality").isNotNull()).select("doc_id", "quality"))
    model = ranking.fit(docs.join(labels, "doc_id"), "quality")
    return (ranking.score_documents(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= model.accept).cast("int").alias("predicted")))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    docs = documents(spark, sf_dir)
    found = secrets.find_secrets(docs, secrets.fit(docs))
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    counts = {f"n_{kind}": F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)")
              for kind in secrets.KINDS[:3]}
    return found.withColumns(counts).select(
        "doc_id", *counts,
        F.sha2(F.expr(listed.format("filter(spans, s -> s.kind != 'tagged')")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))


def trusted_ratio(spark: SparkSession, docs: DataFrame, sf_dir: str) -> rules.NgramRatio:
    """The n-gram ratio of documents labelled good and not toxic to all documents.

    Labels grow with the documents, so they are joined in one way for all sizes; where they are few against
    the documents, Spark filters these before they are shuffled.
    """
    good = (spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1 and coalesce(toxic, 0) = 0")
            .select(F.col("doc_id").alias("_good_id")).distinct())
    return rules.fit_ratio(docs, docs.select("doc_id", "text").join(good.hint("merge"), F.col("doc_id") == F.col("_good_id")))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = documents(spark, sf_dir)
    return rules.judge(docs.select("doc_id", "text"), trusted_ratio(spark, docs, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def sized_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words) of each document, written once below the shared folder."""
    path = scratch_path(spark, "sizes")
    docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")).write.parquet(path)
    return spark.read.parquet(path)


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix(sized_documents(spark, documents(spark, sf_dir)))
    return mixed.select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
                        (F.col("copies") * F.col("size")).alias("taken"), "rate")


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings; one vector of each group is kept."""
    found = neighbours.near_duplicates(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return similar_texts.similar_groups(documents(spark, sf_dir))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when 400-byte strings that occur twice are removed."""
    found = repeats.remove_repeats(documents(spark, sf_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = katz.score_documents(documents(spark, sf_dir), ~held_out)
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, sf_dir: str, window: int = 4096) -> DataFrame:
    """Where the token ids of each document lie in training sequences of ``window`` ids."""
    spec = pieces.read_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    found = packing.pack_documents(documents(spark, sf_dir), spec, end=2, window=window)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
