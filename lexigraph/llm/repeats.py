"""Remove long byte strings that occur more than once, by merging sorted suffixes.

Sorting every suffix of a corpus would move hundreds of bytes for each byte of text.  Two
equal windows of ``length`` bytes hold the same smallest hash of a short gram at the same
offset, so only suffixes that start at such anchors are sorted, one in some 190 bytes, and of
those only the ones whose gram occurs again.  Each task sorts its suffixes and sends them
front-coded; the receiver merges the runs with a loser tree that starts every comparison
behind the prefix known to be shared.  The shared lengths of neighbours, with hashes of the
bytes before the anchors, then tell exactly which windows occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigraph.llm.words import Block, _power_table, blocks, mix, utf8
from lexigraph.session import scratch_path

GRAM = 16
#: Bytes whose anchors are found at once; a position must fit into 24 bits.
SLICE = 1 << 22

ANCHOR = "array<struct<at:long,low:int,high:int,key:long>>"


def anchors(block: Block, length: int) -> np.ndarray:
    """(text, anchor, first window, last window, gram hash) for each run of windows with one anchor."""
    found, data = [np.zeros((0, 5), np.int64)], block.data
    power, inverse = _power_table(min(len(data), SLICE + length) + 1)
    width = length - GRAM + 1
    for low in range(0, len(data) - length + 1, SLICE):
        part = data[low:low + SLICE + length - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:len(part)], out=sums[1:])
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(part) - GRAM + 1])
        packed = grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64)
        full = np.full(-(-len(packed) // width) * width, np.uint64(2**64 - 1))
        full[:len(packed)] = packed
        rows = full.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - length + 1
        anchor = (np.minimum(back[:n], ahead[width - 1:width - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)
        start = np.arange(low, low + n)
        text = np.searchsorted(block.offsets, start, "right") - 1
        inside = np.flatnonzero(start + length <= block.offsets[text + 1])
        if not len(inside):
            continue
        new = np.flatnonzero(np.diff(anchor[inside], prepend=-1) | (np.diff(text[inside], prepend=-1) != 0))
        first, last = inside[new], inside[np.append(new[1:], len(inside)) - 1]
        base = block.offsets[text[first]]
        found.append(np.column_stack((text[first], anchor[first] + low - base, start[first] - base, start[last] - base,
                                      grams[anchor[first]].view(np.int64))))
    return np.concatenate(found)


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            text, at, first, last, key = anchors(block, length).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), batch["id"].take(pa.array(text + block.first)), pa.array(at), pa.array(at - last, pa.int32()),
                 pa.array(at - first, pa.int32())], names=["key", "id", "at", "low", "high"])


def _shared(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, at least ``known`` of which is given."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def merge_runs(runs: list[list[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs of (length shared with the one before, string, payload) into one.

    A loser tree: inner nodes keep who lost there, with the length it shares with its winner.
    The contender that shares more with the last string put out is the smaller one; only
    equal lengths call for a comparison, which starts behind them.
    """
    size = 1
    while size < len(runs):
        size *= 2
    sources = [iter(r) for r in runs] + [iter(()) for _ in range(size - len(runs))]
    end = (-1, None, None, -1)

    def pull(k: int) -> tuple:
        item = next(sources[k], None)
        return end if item is None else (*item, k)

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[1] is None:
            return a, b
        k = _shared(a[1], b[1], a[0])
        if a[1][k:k + 1] <= b[1][k:k + 1]:
            return a, (k, *b[1:])
        return b, (k, *a[1:])

    losers = [end] * size
    level = [(0, *c[1:]) if c[1] is not None else c for c in map(pull, range(size))]
    while len(level) > 1:
        half = len(level) // 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [p[1] for p in played]
        level = [p[0] for p in played]
    winner = level[0]
    while winner[1] is not None:
        yield winner[:3]
        node, winner = (size + winner[3]) // 2, pull(winner[3])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _suffix_runs(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Sorted, front-coded suffixes from the asked anchors, one run for each part."""
    for batch in batches:
        groups: list[list] = [[] for _ in range(parts)]
        for raw, owner, asked in zip(utf8(batch["text"]), batch["id"].to_pylist(), batch["asked"].to_pylist(), strict=True):
            for a in asked:
                at, low, high, key = a["at"], a["low"], a["high"], a["key"]
                suffix = (key + (1 << 63)).to_bytes(8, "big") + raw[at:at - low + length]
                groups[key % parts].append((suffix, raw[at - high:at], owner, at, low, high))
        for part, group in enumerate(groups):
            if group:
                group.sort()
                before = b""
                coded: dict[str, list] = {k: [] for k in ("shared", "rest", "left", "owner", "at", "low", "high")}
                for suffix, *other in group:
                    k = _shared(before, suffix, 0)
                    for column, value in zip(coded.values(), (k, suffix[k:], *other), strict=True):
                        column.append(value)
                    before = suffix
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), *(pa.array([v], pa.list_(t)) for v, t in zip(coded.values(), RUN_TYPES, strict=True))],
                    names=["part", *coded])


RUN_TYPES = (pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
RUN_SCHEMA = ("part int, shared array<int>, rest array<binary>, left array<binary>, owner array<long>, "
              "at array<long>, low array<int>, high array<int>")


def _decoded(run: dict) -> list[tuple[int, bytes, tuple]]:
    out, before = [], b""
    for shared, rest, *other in zip(run["shared"], run["rest"], run["left"], run["owner"], run["at"], run["low"], run["high"], strict=True):
        before = before[:shared] + rest
        out.append((shared, before, tuple(other)))
    return out


def _twice(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(id, start, end) of bytes covered by windows that occur twice, from all runs of a part."""
    runs = [_decoded(run) for batch in batches for run in batch.to_pylist()]
    merged = list(merge_runs(runs))
    runs.clear()
    if not merged:
        return
    shared = np.array([m[0] for m in merged]) - 8
    left, owner, at, low, high = zip(*(m[2] for m in merged), strict=True)
    owner, at, low, high = (np.array(x, np.int64) for x in (owner, at, low, high))
    ends, flat = np.cumsum([len(x) for x in left]), np.frombuffer(b"".join(left), np.uint8)
    before, open_from = np.zeros(len(at), np.uint64), np.full(len(at), -1)
    spans = []
    for back in range(int(high.max()) + 2):
        # Windows that start ``back`` bytes before their anchor are equal when the suffixes share
        # the rest of the window and the bytes before the anchors agree.
        if back:
            reach = np.flatnonzero(high >= back)
            before[reach] = before[reach] * np.uint64(0x9E3779B97F4A7C15) + flat[ends[reach] - back] + np.uint64(1)
        here = np.flatnonzero((low <= back) & (back <= high))
        group = np.cumsum(shared < length - back).astype(np.uint64)[here]
        look = mix(mix(group) + before[here])
        order = np.argsort(look, kind="stable")
        same = look[order][1:] == look[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[here[order[:-1][same]]] = twice[here[order[1:][same]]] = True
        closed = np.flatnonzero(~twice & (open_from >= 0))
        spans.append(np.column_stack((owner[closed], at[closed] - back + 1, at[closed] - open_from[closed] + length)))
        open_from[closed] = -1
        open_from[twice & (open_from < 0)] = back
    found = np.concatenate(spans)
    yield pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in range(3)], names=["id", "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for raw, spans, copies in zip(utf8(batch["text"]), batch["spans"].to_pylist(), batch["copies"].to_pylist(), strict=True):
            if copies > 1 and len(raw) >= length:
                spans = [{"start": 0, "end": len(raw)}]
            kept, at, removed, runs = [], 0, 0, 0
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if s["start"] > at or not runs:
                    runs += 1
                    kept.append(raw[at:s["start"]])
                    at = s["start"]
                removed += max(0, s["end"] - at)
                at = max(at, s["end"])
            kept.append(raw[at:])
            out.append((len(raw), removed, runs, b"".join(kept)))
        columns = [pa.array([o[k] for o in out], pa.int64() if k < 3 else pa.binary()) for k in range(4)]
        yield pa.RecordBatch.from_arrays([batch["key"], *columns], names=["key", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    Returns (key, n_bytes, n_removed, n_spans, kept), one row per input row; ``kept`` holds the remaining
    bytes.  Strings never span two texts, may overlap, and are judged on the input.  Null counts as an empty text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = F.coalesce(F.col(text), F.lit(""))
    # Texts are known by a hash of their content: copies are looked at once.
    rows = docs.select(F.col(key).alias("key"), plain.alias("text"), F.xxhash64(plain, F.length(plain)).alias("id"))
    path = scratch_path(spark, "anchors")
    rows.select("id", "text").mapInArrow(partial(_anchor_rows, length=length), "key long, id long, at long, low int, high int").write.parquet(path)
    found = spark.read.parquet(path).distinct()
    # As a table of its own, the join with it may be split where one gram is very common.
    path = scratch_path(spark, "repeated-grams")
    found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key").write.parquet(path)
    again = spark.read.parquet(path)
    asked = found.join(again, "key").groupBy("id").agg(F.collect_list(F.struct("at", "low", "high", "key")).alias("asked"))
    runs = (rows.select("id", "text").join(asked, "id").dropDuplicates(["id"])
            .mapInArrow(partial(_suffix_runs, length=length, parts=parts), RUN_SCHEMA))
    spans = (runs.repartition(parts, "part").mapInArrow(partial(_twice, length=length), "id long, start long, end long")
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    copies = rows.groupBy("id").agg(F.count("*").alias("copies"))
    return (rows.join(copies.join(spans, "id", "left"), "id").select("key", "text", "spans", "copies")
            .mapInArrow(partial(_cut, length=length), f"key {docs.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("key", key))
