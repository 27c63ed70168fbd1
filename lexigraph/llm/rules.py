"""Quality rules: counting rules plus a log-likelihood ratio of hashed n-grams.

The ratio compares how likely a text's words and word pairs are under trusted texts and
under the whole corpus.  Both are multinomials over a fixed number of hash buckets, so the
model has the same size for every corpus.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: The characters between words: the blank and 0x09 to 0x0D.
BLANK = r"[\x20\x09-\x0D]"


@dataclass(frozen=True)
class NgramRatio:
    """Per bucket, the log-likelihood ratio of trusted texts to the corpus."""

    weights: tuple[float, ...]


def _joined(left: str, right: str, shift: int) -> Column:
    """Hashes of each element of ``left`` with the one of ``right`` that lies ``shift`` places on."""
    n = f"greatest(size({right}) - {shift}, 0)"
    return F.expr(f"zip_with(slice({left}, 1, {n}), slice({right}, {shift + 1}, {n}), (a, b) -> xxhash64(a, b))")


def _hashes(docs: DataFrame, text: str) -> DataFrame:
    """Add hashes of words and of word pairs; the names start with a mark so that no document column clashes."""
    return (docs.withColumn("_parts", F.split(F.coalesce(text, F.lit("")), BLANK))
            .withColumn("_words", F.filter("_parts", lambda w: w != ""))
            .withColumn("_hashes", F.expr("transform(_words, w -> xxhash64(w))"))
            .withColumn("_pairs", _joined("_hashes", "_hashes", 1)))


def _ngram_counts(docs: DataFrame, text: str, buckets: int) -> dict[int, int]:
    """How many words and word pairs of all texts fall into each bucket."""
    hashes = _hashes(docs.select(text), text).select(F.explode(F.concat("_hashes", "_pairs")).alias("hash"))
    counted = hashes.groupBy(F.col("hash").bitwiseAND(buckets - 1).cast("int").alias("bucket")).count()
    return {r["bucket"]: r["count"] for r in counted.collect()}


def fit_ratio(docs: DataFrame, trusted: DataFrame, text: str = "text", buckets: int = 1 << 14) -> NgramRatio:
    """Count the n-grams of all texts and of the trusted ones, each plus one, and compare their shares.

    ``buckets`` is a power of two.
    """
    every, good = _ngram_counts(docs, text, buckets), _ngram_counts(trusted, text, buckets)
    if not good:
        return NgramRatio((0.0,) * buckets)
    n_every, n_good = sum(every.values()) + buckets, sum(good.values()) + buckets
    return NgramRatio(tuple(math.log((good.get(b, 0) + 1) / n_good) - math.log((every.get(b, 0) + 1) / n_every) for b in range(buckets)))


def judge(docs: DataFrame, ratio: NgramRatio, text: str = "text", least: float = -0.1) -> DataFrame:
    """All columns of ``docs`` plus the rule counts, ``base_failed``, ``ratio`` and ``kept``.

    A text fails the counting rules with under ten words, or when over a fifth of its words lie
    in five-word windows that occur twice.  It is kept when it passes them and its mean
    log-likelihood ratio per n-gram is at least ``least``.  Null and empty texts have no words and
    fail; repeated rows get the same verdict; existing columns of the same names are replaced.
    """
    size = len(ratio.weights)
    weights = F.split(F.lit(",".join(f"{w:.6g}" for w in ratio.weights)), ",").cast("array<double>")
    counted = (_hashes(docs, text)
        .withColumn("_fours", _joined("_pairs", "_pairs", 2))
        .withColumn("_windows", _joined("_fours", "_hashes", 4))
        .withColumn("_sorted", F.sort_array("_windows"))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(BLANK.replace("[", "[^")))))

    def add(total: Column, h: Column) -> Column:
        return total + weights[h.bitwiseAND(size - 1).cast("int")]

    twins = F.expr("""array_contains(zip_with(slice(_sorted, 1, greatest(size(_sorted) - 1, 0)), slice(_sorted, 2, size(_sorted)),
        (a, b) -> a = b), true)""")
    # Windows sorted by hash show repeats as neighbours; their places, sorted, cover up to five words each.
    repeated = F.expr("""aggregate(
        sort_array(transform(filter(
            transform(array(sort_array(transform(_windows, (h, i) -> struct(h, i)))), s ->
                transform(s, (w, k) -> if((k > 0 and s[greatest(k - 1, 0)].h = w.h)
                                          or (k < size(s) - 1 and s[least(k + 1, size(s) - 1)].h = w.h), w.i, -1)))[0],
            i -> i >= 0), i -> i)),
        struct(0L as n, -5 as last),
        (a, i) -> struct(a.n + least(5, i - a.last) as n, i as last), a -> a.n)""")
    judged = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.coalesce(F.char_length(text) - F.size("_parts") + 1, F.lit(0)).cast("long"),
        "n_symbols": F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
        "n_dup_lines": F.coalesce(F.when(F.col(text).isNotNull(), F.size("_lines") - F.size(F.array_distinct("_lines"))),
                                  F.lit(0)).cast("long"),
        "n_repeat_words": F.when(twins, repeated).otherwise(F.lit(0)).cast("long"),
        "ratio": (F.aggregate("_hashes", F.lit(0.0), add) + F.aggregate("_pairs", F.lit(0.0), add))
                 / F.greatest(F.size("_hashes") + F.size("_pairs"), F.lit(1)),
    })
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    made = ["_parts", "_words", "_sorted", "_hashes", "_pairs", "_fours", "_windows", "_lines"]
    final = (judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least))
             .drop(*made))
    # A filter on a generator's output stays above it.  Pushed further down, it would repeat the
    # whole computation for every column that it draws on.
    return final.select(F.inline(F.array(F.struct(*final.columns))))
