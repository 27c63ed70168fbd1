"""Pack token sequences of documents into training windows, most of them in one piece.

Texts longer than the window first fill whole windows by themselves.  What is left of each text is
shorter than a window, so a histogram of these lengths has as many entries as the window at most, however large
the corpus.  Shallow combinations of lengths fill a window exactly: some pieces of one length and one
of another.  Non-negative least squares finds how often to use each, so that together they use up the
histogram.  The counts are rounded down, further combinations are taken greedily, and the pieces
then left are laid end to end and cut where windows end.  The last of these is cut at powers of two, which
need no padding.

The plan has a few entries for each length.  A text finds its window in it by its place among the
texts of its length, so all of them are placed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigraph.llm.tokens import tokenizer
from lexigraph.llm.words import pack, unpack
from lexigraph.operators.numbering import number_rows
from lexigraph.session import scratch_path
from lexigraph.sources.sinks import materialize

#: Steps of the least squares.
STEPS = 500
#: Windows that one text can fill by itself.
MOST_WINDOWS = 1 << 20


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows (length, times, other length) that fill the window; the other length is 0 where none is needed."""
    there = np.zeros(window + 1, bool)
    there[lengths] = there[0] = True
    found = []
    for times in range(1, window + 1):
        one = lengths[lengths * times <= window]
        if not len(one):
            break
        other = window - one * times
        # One piece of each length is found from either side, an equal piece as one time more.
        fits = there[other] & (other != one) & ((times > 1) | (other < one))
        found.append(np.column_stack((one, np.full(len(one), times), other))[fits])
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def least_squares(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each pattern, none below zero, so that the pieces used come closest to ``counts`` by length.

    Each step scales a pattern by how far its lengths are still asked for, which never leads away from the least squares.
    """
    if not len(patterns):
        return np.zeros(0)
    one, times, other = patterns.T

    def asked(y: np.ndarray) -> np.ndarray:
        return times * y[one] + np.where(other > 0, y[other], 0)

    wanted, x = asked(counts.astype(float)), np.ones(len(patterns))
    for _ in range(steps):
        used = np.bincount(one, times * x, len(counts)) + np.bincount(other, x, len(counts))
        x *= wanted / np.maximum(asked(used), 1e-300)
    return x


@dataclass(frozen=True)
class Plan:
    """Where the texts' last pieces go: entries sorted by length and by the first place that they hold for."""

    window: int
    #: Length and first place as one number, first sequence, pieces of this length in each, and where the first one starts.
    entries: np.ndarray
    #: Texts shorter in what they leave than each length, which numbers all texts.
    before: np.ndarray
    #: Where the pieces laid end to end start, in sequences and by length; their sequences' ends behind the last whole window.
    line: int
    starts: np.ndarray
    tail: np.ndarray
    sequences: int

    def pieces(self, length: int, place: int) -> Iterator[tuple[int, int, int]]:
        """(sequence, offset, length) of the pieces that the last part of a text is put into."""
        at = np.searchsorted(self.entries[0], (length << 42) + place, "right") - 1
        key, first, each, offset = self.entries[:, at].tolist()
        place -= key & (1 << 42) - 1
        if each:
            yield first + place // each, offset + place % each * length, length
            return
        position, whole = int(self.starts[length]) + place * length, int(self.tail[0])
        while length:
            if position < whole:
                sequence, offset = divmod(position, self.window)
                room = self.window - offset
            else:
                k = int(np.searchsorted(self.tail, position, "right"))
                sequence, offset, room = whole // self.window + k - 1, position - int(self.tail[k - 1]), int(self.tail[k]) - position
            yield self.line + sequence, offset, min(room, length)
            position, length = position + min(room, length), length - min(room, length)


def make_plan(counts: np.ndarray, window: int) -> Plan:
    """A plan for ``counts[n]`` pieces of each length ``n`` below the window."""
    counts = counts.astype(np.int64)
    lengths = np.flatnonzero(counts)
    patterns = combinations(lengths[lengths > 0], window)
    wanted = np.floor(least_squares(patterns, counts)).astype(np.int64)
    left, taken, sequences = counts.tolist(), np.zeros(window, np.int64), 0
    entries = []
    # The solution first, then whatever else still fits.
    for limit in (wanted.tolist(), [1 << 60] * len(wanted)):
        for k in np.argsort(-wanted, kind="stable").tolist():
            one, times, other = patterns[k].tolist()
            n = min(limit[k], left[one] // times, left[other] if other else 1 << 60)
            if n > 0:
                for length, each, offset in ((one, times, 0), (other, 1, one * times)) if other else ((one, times, 0),):
                    entries.append(((length << 42) + int(taken[length]), sequences, each, offset))
                    taken[length] += n * each
                    left[length] -= n * each
                sequences += n
    entries += [((n << 42) + int(taken[n]), 0, 0, 0) for n in range(window)]
    rest = np.array(left, np.int64) * np.arange(window)
    total, ends = int(rest.sum()), [int(rest.sum()) // window * window]
    for bit in range(window.bit_length(), -1, -1):
        if total - ends[0] >> bit & 1:
            ends.append(ends[-1] + (1 << bit))
    # Places within a length count from the first entry laid end to end.
    return Plan(window, np.array(sorted(entries), np.int64).T, np.cumsum(counts) - counts, sequences, np.cumsum(rest) - rest,
                np.array(ends, np.int64), sequences + total // window + len(ends) - 1)


def _encoded(batches: Iterator[pa.RecordBatch], spec: bytes, end: int, window: int) -> Iterator[pa.RecordBatch]:
    tool = tokenizer(spec)
    for batch in batches:
        sizes, packed = [], []
        for ids in tool.encode(batch["text"], end):
            sizes.append(len(ids))
            packed.append(pack(ids.astype(np.int64)))
        n = np.array(sizes, np.int64)
        yield pa.RecordBatch.from_arrays([batch["key"], pa.array(n), pa.array(n % window), pa.array(packed, pa.binary())],
                                         names=["key", "n_tokens", "rest", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], plan: Plan) -> Iterator[pa.RecordBatch]:
    window = plan.window
    for batch in batches:
        owner, out = [], []
        for i, (n, rest, place, packed) in enumerate(zip(*(batch[c].to_pylist() for c in ("n_tokens", "rest", "place", "ids")), strict=True)):
            ids = unpack(packed).astype("<u4")
            text = plan.sequences + (int(plan.before[rest]) + place) * MOST_WINDOWS
            pieces = [(text + k, 0, window) for k in range(n // window)]
            start = 0
            for sequence, offset, length in (*pieces, *plan.pieces(rest, place)) if rest else pieces:
                owner.append(i)
                out.append((start, length, ids[start:start + length].tobytes(), n, sequence, offset))
                start += length
        names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        yield pa.RecordBatch.from_arrays(
            [batch["key"].take(pa.array(owner, pa.int64())),
             *(pa.array([o[k] for o in out], pa.binary() if c == "ids" else pa.int64()) for k, c in enumerate(names))], names=["key", *names])


def pack_documents(docs: DataFrame, spec: bytes, end: int, window: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the token ids of all texts into pieces and place these in sequences of at most ``window`` ids.

    Returns one row per piece: (key, start, length, ids, doc_tokens, sequence_id, offset).  ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit numbers, ``start`` is its place in the text, ``offset`` that in its sequence.  Pieces of a
    sequence follow each other without a gap.  Every sequence fills the window or is as long as a power of two.

    ``spec`` is the content of a tokenizer file; ``end`` is the id put behind each text.  Null and empty texts are that id alone.
    Repeated rows are packed each for themselves, keys may be null, other columns are left out, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    encoded = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        partial(_encoded, spec=spec, end=end, window=window), f"key {kind}, n_tokens long, rest long, ids binary")
    encoded = materialize(encoded.withColumn("row", F.monotonically_increasing_id()), scratch_path(spark, "token-ids"))
    placed = number_rows(encoded.select("row", "rest"), ["rest"], ["row"])
    counts = np.zeros(window, np.int64)
    for r in encoded.groupBy("rest").count().collect():  # a row for each length below the window at most
        counts[r["rest"]] = r["count"]
    plan = make_plan(counts, window)
    pieces = encoded.join(placed.select("row", "place"), "row").select("key", "n_tokens", "rest", "place", "ids").mapInArrow(
        partial(_cut, plan=plan), f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("key", key)
