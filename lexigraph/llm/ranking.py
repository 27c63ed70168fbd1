"""Quality scores from pairwise preferences (Bradley-Terry).

Every text is described by a few surface features.  Each labelled good text is compared with each
poor one, and logistic loss on their feature differences gives the weights of a linear strength.
The loss and its slopes depend on a text's partners only through their strengths, so texts of nearly
equal strength are added up by many tasks and the sums are compared, never the pairs one by one.
The strength below which the training texts' share of poor ones lies is the cut; scores are scaled
so that the cut falls on the acceptance score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigraph.llm.words import blocks, find_words, hash_words
from lexigraph.session import scratch_path
from lexigraph.sources.sinks import materialize

#: Byte classes whose share of a text is a feature.
CLASSES = (b"!", b"#$%&*", b"|", b".,;:?", b"0123456789", b"\n", b"<>{}[]()=_/\\\"'@",
           b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", bytes(range(128, 256)))
N_FEATURES = 2 * len(CLASSES) + 8
#: Strengths from -32 to 32 are told apart in so many steps while weights are sought; those beyond join the last ones.
STEPS = 2048


@dataclass(frozen=True)
class Ranking:
    """A fitted ranking: standardised features times ``weights`` give the strength."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    accept: float

    def score(self, features: np.ndarray) -> np.ndarray:
        strength = ((features - self.mean) / self.scale) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(strength + np.log(self.accept / (1 - self.accept)), -30, 30)))


def features(column: pa.Array) -> np.ndarray:
    """One row of surface features per text; null and empty texts give the same row."""
    out = np.zeros((len(column), N_FEATURES))
    for block in blocks(column):
        n, words = len(block), find_words(block)
        size = np.diff(block.offsets)
        rows = out[block.first:block.first + n]
        for k, members in enumerate(CLASSES):
            table = np.zeros(256, np.int64)
            table[list(members)] = 1
            total = np.concatenate(([0], np.cumsum(table[block.data])))
            share = (total[block.offsets[1:]] - total[block.offsets[:-1]]) / np.maximum(size, 1)
            rows[:, 2 * k], rows[:, 2 * k + 1] = share, np.sqrt(share)
        hashes, count = hash_words(block, words), np.diff(words.first)
        row = np.repeat(np.arange(n), count)
        some = np.maximum(count, 1)
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        order = np.lexsort((hashes, row))
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
        distinct = np.bincount(row[order][new], minlength=n)
        length = (words.end - words.start).astype(float)
        rows[:, -8] = np.bincount(row[again], minlength=n) / some
        rows[:, -7] = distinct / some
        rows[:, -6] = np.log1p(count)
        rows[:, -5] = np.bincount(row, length, minlength=n) / some
        rows[:, -4] = np.bincount(row, length ** 2, minlength=n) / some / 100
        rows[:, -3] = count == 0
        rows[:, -2] = np.log1p(distinct) / np.log1p(some)
        rows[:, -1] = np.bincount(row, length == 1, minlength=n) / some
    return out


def _described(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.FixedSizeListArray.from_arrays(pa.array(features(batch[text]).ravel()), N_FEATURES).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([found if name == text else batch[name] for name in batch.schema.names],
                                         names=["features" if name == text else name for name in batch.schema.names])


def describe(rows: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by ``features``; all other columns stay."""
    schema = ", ".join(f"`{'features' if f.name == text else f.name}` {'array<double>' if f.name == text else f.dataType.simpleString()}"
                       for f in rows.schema)
    return rows.mapInArrow(partial(_described, text=text), schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)


def _steps(strength: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The step of each text's strength; those of good texts lie behind those of poor ones."""
    return np.clip((strength + 32) * (STEPS / 64), 0, STEPS - 1).astype(np.int64) + STEPS * good


def _sums(batches: Iterator[pa.RecordBatch], mean: np.ndarray, scale: np.ndarray, weights: np.ndarray,
          share: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Of a task's texts: their number and summed features by step or, given each step's ``share``, their summed products."""
    total = np.zeros((2 * STEPS if share is None else N_FEATURES, N_FEATURES + 1))
    for batch in batches:
        x = (_matrix(batch["features"]) - mean) / scale
        step = _steps(x @ weights, batch["label"].to_numpy())
        if share is None:
            np.add.at(total, step, np.column_stack((np.ones(len(x)), x)))
        else:
            total[:, 1:] += (x * share[step][:, None]).T @ x
    some = np.flatnonzero(total.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(total[some]), pa.list_(pa.float64()))], names=["row", "sums"])


def _added(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, share: np.ndarray | None = None) -> np.ndarray:
    """The sums of all tasks; their size does not depend on the number of texts."""
    found = (rows.mapInArrow(partial(_sums, mean=mean, scale=scale, weights=weights, share=share), "row long, sums array<double>")
             .groupBy("row").agg(*(F.sum(F.col("sums")[k]).alias(f"_{k}") for k in range(N_FEATURES + 1))).toArrow())
    total = np.zeros((2 * STEPS if share is None else N_FEATURES, N_FEATURES + 1))
    total[found["row"].to_numpy()] = np.column_stack([found[f"_{k}"].to_numpy() for k in range(N_FEATURES + 1)])
    return total


def _improve(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, ridge: float) -> np.ndarray:
    """One Newton step of the loss over all pairs of a good and a poor text."""
    total = _added(rows, mean, scale, weights)
    (n_poor, poor), (n_good, good) = ((part[:, 0], part[:, 1:]) for part in (total[:STEPS], total[STEPS:]))
    strength = [(x @ weights) / np.maximum(n, 1) for n, x in ((n_poor, poor), (n_good, good))]
    wrong = 1 / (1 + np.exp(np.clip(strength[1][:, None] - strength[0][None], -30, 30)))
    bend, pairs = wrong * (1 - wrong), n_good.sum() * n_poor.sum()
    slope = ((wrong @ n_poor) @ good - (n_good @ wrong) @ poor) / pairs - ridge * weights
    own = _added(rows, mean, scale, weights, np.concatenate((n_good @ bend, bend @ n_poor)) / pairs)[:, 1:]
    across = good.T @ bend @ poor / pairs
    return np.linalg.solve(own - across - across.T + ridge * np.eye(N_FEATURES), slope)


def _strengths(batches: Iterator[pa.RecordBatch], mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(((_matrix(batch["features"]) - mean) / scale) @ weights)], names=["strength"])


def fit(labelled: DataFrame, label: str, text: str = "text", accept: float = 0.7, ridge: float = 1e-3) -> Ranking:
    """Learn a ranking from all rows of (text, label 0 or 1), or of what :func:`describe` makes of them.

    Without both labels there is nothing to compare: every text then gets the same score,
    just above ``accept`` when only good texts are given, below it when only poor ones are.
    """
    rows = labelled.where(F.col(label).isin(0, 1))
    rows = rows if "features" in rows.columns else describe(rows.select(text, label), text)
    rows = materialize(rows.select("features", F.col(label).cast("long").alias("label")), scratch_path(labelled.sparkSession, "labelled"))
    of = [F.col("features")[k] for k in range(N_FEATURES)]
    n, n_good, *spread = rows.agg(F.count("*"), F.sum("label"), *map(F.avg, of), *map(F.stddev_pop, of)).first()
    if not n or n_good in (0, n):
        return Ranking(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), -1e-6 if n_good or not n else 1.0, accept)
    # Sums differ in their last digits with the order of tasks; rounded, the model does not.
    mean, scale = np.round(spread[:N_FEATURES], 12), np.round(spread[N_FEATURES:], 12) + 1e-6
    weights = np.zeros(N_FEATURES)
    for _ in range(25):
        step = _improve(rows, mean, scale, weights, ridge)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    weights = np.round(weights, 6)
    # The cut lies between the strengths that have as many texts below them as there are poor ones.
    n_poor = n - n_good
    ranked = rows.mapInArrow(partial(_strengths, mean=mean, scale=scale, weights=weights), "strength double").sort("strength").rdd.zipWithIndex()
    below, above = sorted(r["strength"] for r, place in ranked.filter(lambda r: n_poor - 1 <= r[1] <= n_poor).collect())
    return Ranking(mean, scale, weights, below + (above - below) * n_good / n, accept)


def _scores(batches: Iterator[pa.RecordBatch], ranking: Ranking, key: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch[key], pa.array(ranking.score(_matrix(batch["features"])), pa.float64())],
                                         names=[key, "score"])


def score_documents(docs: DataFrame, ranking: Ranking, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text, or what :func:`describe` makes of it: (key, score from 0 to 1).

    Null and empty texts share one score; repeated rows stay; other columns are neither read nor kept.
    """
    rows = docs.select(key, "features") if "features" in docs.columns else describe(docs.select(key, text), text)
    return rows.mapInArrow(partial(_scores, ranking=ranking, key=key), f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
