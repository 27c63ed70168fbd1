"""Exact similarity join of texts on their sets of five-word shingles, with prefix trees.

All sets list their shingles in one global order: by hash, shingles common in the corpus last.
Two sets that are similar enough share a shingle in the first part of this order, so each
set posts only that part.  The sets posted under one shingle go to a hub, the smallest of
them, and every pair of similar sets meets at some hub.

Most sets of a hub share a passage and no more.  A few bytes for each set tell most of them apart: one bit
for each shingle or two, turned over by every shingle that falls on it.  Where two sets differ in more bits than linked ones
may in shingles, they cannot link.  Whole sets are moved only for the others.

Sets are first compared with their hub's own set.  That connects most of a large group of near copies in one
pass, however many there are.  Then only the sets of a hub that are not connected with most of it are compared
with all others.

Whole sets are compared in a prefix tree, kept as the sorted list of sets with the length each shares with the one
before.  A probe walks the tree once: overlap counted on a shared prefix is reused, and a subtree is left as soon as
what remains cannot reach the overlap needed.  Since only groups are asked for, sets already known to be connected are
not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigraph.llm.words import blocks, find_words, hash_ngrams, hash_words, mix
from lexigraph.operators.closure import components
from lexigraph.session import scratch_path
from lexigraph.sources.sinks import materialize

SHINGLE = 5
#: Similarity as a fraction: sets link when 4 * shared >= 3 * united.
PART, WHOLE = 3, 4
#: Shingles put last in the global order, at most; they are shared with all tasks (8 bytes each).
MAX_COMMON = 1 << 18
#: Sets of a hub compared within one task; larger hubs are split into blocks.
HUB_ROWS = 400
#: Bits of the table that tells tasks which texts to read again, shared with all of them.
ASKED_BITS = 1 << 25


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text the sorted distinct shingle hashes, without regard to the case of A-Z."""
    for block in blocks(column):
        words = find_words(block)
        hashes = hash_words(block, words)
        grams, first = hash_ngrams(hashes, words.first, SHINGLE)
        for i in range(len(block)):
            if first[i + 1] > first[i]:
                yield np.unique(grams[first[i]:first[i + 1]])
            else:
                short = hashes[words.first[i]:words.first[i + 1]]
                weight = np.arange(1, 2 * len(short), 2, dtype=np.uint64)
                yield mix(np.array([(mix(short) * weight).sum(dtype=np.uint64)])) if len(short) else grams[:0]


def needed(a: int | np.ndarray, b: int | np.ndarray) -> int | np.ndarray:
    """Smallest overlap at which sets of these sizes link."""
    return -(-PART * (a + b) // (PART + WHOLE))


def set_id(grams: np.ndarray) -> int:
    """One 64-bit number for a set; equal sets have equal ones."""
    place = np.arange(1, len(grams) + 1, dtype=np.uint64)
    return int(mix(np.array([mix(grams * (place * np.uint64(2) + np.uint64(1))).sum(dtype=np.uint64)]))[0].astype(np.int64))


def parity(grams: np.ndarray) -> np.ndarray:
    """A bit or two for each shingle, turned over by every shingle that falls on it; a power of two of them in all."""
    bits = max(64, 1 << (len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1, bitorder="little").view(np.uint64)


def fold(parities: np.ndarray, words: int) -> np.ndarray:
    """Parities (of one set or of a row each) as they would be with fewer bits."""
    return np.bitwise_xor.reduce(parities.reshape(*parities.shape[:-1], -1, words), axis=-2)


def may_link(size: int, one: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the other sets may link with one, as far as sizes and parities tell."""
    words = min(len(one), others.shape[1])
    apart = np.bitwise_count(fold(others, words) ^ fold(one, words)).sum(axis=1, dtype=np.int64)
    need = needed(sizes, size)
    return (need <= np.minimum(sizes, size)) & (apart <= sizes + size - 2 * need)


def frequent(grams: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The values that occur ``least`` times or more, and how often; sorts ``grams`` in place."""
    grams.sort()
    often = np.unique(grams[least - 1:][grams[least - 1:] == grams[:max(0, len(grams) - least + 1)]])
    return often, np.searchsorted(grams, often, "right") - np.searchsorted(grams, often)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, number and parities of each set; the first row of a batch also lists the shingles that are frequent in it.

    Frequent are those that at least one in 500 texts of the batch holds, and at least five.
    """
    for batch in batches:
        sets = list(shingle_sets(batch["text"]))
        gram, count = frequent(np.concatenate(sets or [np.zeros(0, np.uint64)]), max(5, len(sets) // 500))
        often = pa.StructArray.from_arrays([pa.array(gram.view(np.int64)), pa.array(count, pa.int64())], names=["gram", "n"])
        cuts = np.full(len(sets) + 1, len(often), np.int32)
        cuts[0] = 0
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(x) for x in sets], pa.int64()),
                                          pa.array([set_id(x) if len(x) else None for x in sets], pa.int64()),
                                          pa.array([parity(x).tobytes() if len(x) else None for x in sets], pa.binary()),
                                          pa.ListArray.from_arrays(pa.array(cuts), often)],
                                         names=["id", "n", "set", "bits", "often"])


def in_order(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A sorted set in the global order, each shingle as its rank: common ones have the top bit set."""
    at = np.minimum(np.searchsorted(common, grams), max(len(common) - 1, 0))
    late = common[at] == grams if len(common) else np.zeros(len(grams), bool)
    return np.concatenate((grams[~late] >> np.uint64(1), grams[late] >> np.uint64(1) | np.uint64(1 << 63)))


def leading(ordered: np.ndarray) -> np.ndarray:
    """The part of an ordered set that shares a shingle with the same part of every set it links with."""
    return ordered[:len(ordered) - -(-PART * len(ordered) // WHOLE) + 1]


def _postings(batches: Iterator[pa.RecordBatch], common: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """The leading shingles of all sets, by the part that a shingle belongs to: sets, sizes, shingles of each, shingles.

    Within a part 32 bits name a shingle: two that share them only make a hub larger.
    """
    for batch in batches:
        grams, owners, sizes = [], [], []
        for found in shingle_sets(batch["text"]):
            if len(found):
                grams.append(leading(in_order(found, common)))
                owners.append(set_id(found))
                sizes.append(len(found))
        if not grams:
            continue
        which = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        spread = mix(np.concatenate(grams))
        part = (spread >> np.uint64(32)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        owners, sizes = np.array(owners, np.int64), np.array(sizes, np.int32)
        packed = []
        for a, b in zip(cuts, cuts[1:]):
            own, count = np.unique(which[order[a:b]], return_counts=True)
            packed.append(np.int32(len(own)).tobytes() + owners[own].tobytes() + sizes[own].tobytes()
                          + count.astype(np.int32).tobytes() + spread[order[a:b]].astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts), pa.int32()), pa.array(packed, pa.binary())], names=["part", "packed"])


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle, set and set size of each posting."""
    k = int(np.frombuffer(packed, np.int32, 1)[0])
    owner = np.frombuffer(packed, np.int64, k, 4)
    size, count = np.frombuffer(packed, np.int32, 2 * k, 4 + 8 * k).reshape(2, k)
    return np.frombuffer(packed, np.uint32, offset=4 + 16 * k), np.repeat(owner, count), np.repeat(size, count)


def _hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hub, set) for the sets posted under one shingle; a gap in size that no link can bridge starts a new hub."""
    # A task may get several parts; only one at a time is unpacked.
    parts: dict[int, list[bytes]] = {}
    for batch in batches:
        for part, packed in zip(batch["part"].to_pylist(), batch["packed"].to_pylist(), strict=True):
            parts.setdefault(part, []).append(packed)
    while parts:
        gram, owner, size = map(np.concatenate, zip(*map(_unpack, parts.popitem()[1]), strict=True))
        order = np.lexsort((owner, size, gram))
        gram, owner, size = gram[order], owner[order], size[order]
        new = np.ones(len(gram), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (PART * size[1:].astype(np.int64) > WHOLE * size[:-1].astype(np.int64))
        start = np.flatnonzero(new)
        hub = np.repeat(owner[start], np.diff(np.append(start, len(gram))))
        pairs = np.unique(np.column_stack((hub, owner))[hub != owner], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["hub", "set"])


def _hub_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets that may link with their hub's own set."""
    for batch in batches:
        near = [bool(may_link(n, np.frombuffer(own, np.uint64), np.array([m]), np.frombuffer(other, np.uint64)[None])[0])
                for n, own, m, other in zip(*(batch[c].to_pylist() for c in ("hub_n", "hub_bits", "n", "bits")), strict=True)]
        yield batch.select(["hub", "set"]).filter(pa.array(near, pa.bool_()))


def _ordered_sets(batches: Iterator[pa.RecordBatch], common: np.ndarray, asked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sets of the asked texts in the global order."""
    for batch in batches:
        at = batch["slot"].to_numpy()
        texts = batch["text"].filter(pa.array((asked[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)))
        sets = [s for s in shingle_sets(texts) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([in_order(s, common).tobytes() for s in sets], pa.binary())], names=["set", "grams"])


class PrefixTree:
    """Ordered sets in a tree: the sorted sets and the length of the prefix each shares with the one before."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.places = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.sets = [sets[i] for i in self.places]
        self.shared = [0]
        for a, b in zip(self.sets, self.sets[1:]):
            k = min(len(a), len(b))
            apart = np.flatnonzero(a[:k] != b[:k])
            self.shared.append(int(apart[0]) if len(apart) else k)
        self.longest = max(map(len, sets), default=0)

    def similar(self, probe: np.ndarray, skip) -> Iterator[int]:
        """Places of the sets that link with the probe.  ``skip(place)`` leaves a set out, asked as late as possible."""
        size = len(probe)
        # Shingles that the largest linking set may have besides the probe's, and the probe besides the smallest one's.
        largest, smallest = WHOLE * size // PART, -(-PART * size // WHOLE)
        most_extra, most_missing = largest - needed(largest, size), size - needed(smallest, size)
        overlap, known = np.zeros(self.longest + 1, np.int64), 0
        dead = self.longest + 1  # while a set shares this much with the one before, its subtree is pruned
        for place, found, shared in zip(self.places, self.sets, self.shared, strict=True):
            known, n = min(known, shared), len(found)
            if shared >= dead:
                continue
            dead = self.longest + 1
            need = needed(n, size)
            if need > min(n, size) or skip(place):
                continue
            while known < n:
                # A chunk long enough to hold more misses than a link may have.
                stop = min(n, known + n - need + 8)
                part = found[known:stop]
                at = np.searchsorted(probe, part)
                hit = probe[np.minimum(at, size - 1)] == part
                overlap[known + 1:stop + 1] = overlap[known] + np.cumsum(hit)
                known = stop
                extra, missing = known - overlap[known], at[-1] + hit[-1] - overlap[known]
                if extra > most_extra or missing > most_missing:
                    dead = known
                if extra > n - need or missing > size - need:
                    break
            else:
                if overlap[n] >= need:
                    yield place


def _promising(rows: pa.Table) -> pa.Table:
    """The sets of a pair of blocks (sides 0 and 1) that may link with one of the other side, known connections aside."""
    side, label, n = (rows[c].to_numpy() for c in ("side", "label", "n"))
    bits, kept = rows["bits"].to_pylist(), np.zeros(len(side), bool)
    lengths = np.array([len(b) for b in bits])
    stored = [(at, np.frombuffer(b"".join([bits[i] for i in at]), np.uint64).reshape(len(at), -1))
              for at in (np.flatnonzero((side == 1) & (lengths == k)) for k in np.unique(lengths[side == 1]))]
    for i in np.flatnonzero(side == 0).tolist():
        for at, parities in stored:
            near = at[may_link(int(n[i]), np.frombuffer(bits[i], np.uint64), n[at], parities) & (label[at] != label[i])]
            kept[near] = True
            kept[i] |= len(near) > 0
    return rows.select(["set", "hub", "low", "high", "side", "label"]).filter(pa.array(kept))


def _join(rows: pa.Table) -> pa.Table:
    """Links that connect all similar sets of two sides of a hub, sets of one label being connected already."""
    ids, side, label = (rows[c].to_pylist() for c in ("set", "side", "label"))
    sets = [np.frombuffer(g, np.uint64) for g in rows["grams"].to_pylist()]
    first: dict[int, int] = {}
    root = [first.setdefault(x, i) for i, x in enumerate(label)]

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    stored, links = [i for i in range(len(sets)) if side[i] == 1], []
    tree = PrefixTree([sets[i] for i in stored])
    for i in range(len(sets)):
        if side[i] == 0:
            for place in tree.similar(sets[i], lambda p, i=i: top(stored[p]) == top(i)):
                root[top(stored[place])] = top(i)
                links.append((label[i], label[stored[place]]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of similar texts: (key, n_shingles, component_id), one row per input row.

    ``component_id`` is the smallest key that links reach.  Texts with fewer than five words count as
    one shingle; null texts and texts without words have none and link with nothing.  Keys are integers.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialize(rows.mapInArrow(_signatures, "id long, n long, set long, bits binary, often array<struct<gram: long, n: long>>"),
                         scratch_path(spark, "shingle-sets"))
    often = (signed.select(F.inline("often")).groupBy("gram").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "gram").limit(MAX_COMMON).select("gram").toPandas())
    common = np.sort(often["gram"].to_numpy(np.int64).view(np.uint64))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = (rows.select("text").mapInArrow(partial(_postings, common=common, parts=parts), "part int, packed binary")
               .repartition(parts, "part").mapInArrow(_hubs, "hub long, set long").distinct())
    members = materialize(members, scratch_path(spark, "hubs"))
    # Copies have one set; the text with the smallest key stands for them.
    sets = materialize(signed.where("set is not null").groupBy("set").agg(F.min("id").alias("id"), F.any_value("n").alias("n"), F.any_value("bits").alias("bits")),
                       scratch_path(spark, "different-sets"))

    def compared(places: DataFrame) -> DataFrame:
        """Links between the sides of each (hub, low, high); only texts that take part are read again."""
        places = materialize(places, scratch_path(spark, "places"))
        asked = places.select("set").distinct()
        slot = F.pmod(F.xxhash64("id"), F.lit(ASKED_BITS))
        table = (asked.join(sets, "set").select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas())
        bits = np.zeros(ASKED_BITS // 64, np.uint64)
        bits[table["word"].to_numpy(np.int64)] = table["bits"].to_numpy(np.int64).view(np.uint64)
        grams = (rows.select("text", slot.alias("slot")).mapInArrow(partial(_ordered_sets, common=common, asked=bits), "set long, grams binary")
                 .join(asked, "set", "left_semi").dropDuplicates(["set"]))
        return places.join(grams, "set").groupBy("hub", "low", "high").applyInArrow(lambda t: _join(t), "a long, b long")

    own = sets.select(F.col("set").alias("hub"), F.col("n").alias("hub_n"), F.col("bits").alias("hub_bits"))
    near = members.join(own, "hub").join(sets, "set").select("hub", "hub_n", "hub_bits", "set", "n", "bits").mapInArrow(_hub_links, "hub long, set long")
    near = materialize(near, scratch_path(spark, "near-hubs"))
    blocks = near.groupBy("hub").agg(F.ceil(F.count("*") / HUB_ROWS).cast("int").alias("blocks"))
    low, none = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int").alias("low"), F.lit(0)
    links = compared(near.join(blocks, "hub").select("set", "hub", low, none.alias("high"), F.lit(1).alias("side"), F.col("set").alias("label")).unionByName(
        blocks.select(F.col("hub").alias("set"), "hub", F.explode(F.sequence(none, F.col("blocks") - 1)).alias("low"), none.alias("high"),
                      none.alias("side"), F.col("hub").alias("label"))))
    labels = materialize(components(links), scratch_path(spark, "hub-groups"))

    # What is not connected with most of its hub is compared with all of it.  Hubs of two sets are settled.
    whole = members.union(members.select("hub", F.col("hub").alias("set")).distinct()).join(labels.withColumnRenamed("node", "set"), "set", "left")
    whole = whole.select("hub", "set", F.coalesce("component", "set").alias("label"))
    shares = whole.groupBy("hub", "label").agg(F.count("*").alias("n")).groupBy("hub").agg(
        F.max_by("label", F.struct("n", "label")).alias("most"), F.max("n").alias("connected"), F.sum("n").alias("all"))
    open_hubs = shares.where("all > connected and all > 2").select(
        "hub", "most", *(F.ceil(n / HUB_ROWS).cast("int").alias(name) for name, n in (("highs", F.col("all")), ("lows", F.col("all") - F.col("connected")))))
    whole = whole.join(open_hubs, "hub")

    def placed(df: DataFrame, side: int, own: str, other: str) -> DataFrame:
        return df.select("set", "hub", "label", F.lit(side).alias("side"), F.pmod(F.xxhash64("set"), F.col(f"{own}s")).cast("int").alias(own),
                         F.explode(F.sequence(none, F.col(f"{other}s") - 1)).alias(other))

    pairs = placed(whole, 1, "high", "low").unionByName(placed(whole.where("label != most"), 0, "low", "high")).join(sets.select("set", "n", "bits"), "set")
    joined = components(compared(pairs.groupBy("hub", "low", "high").applyInArrow(
        lambda t: _promising(t), "set long, hub long, low int, high int, side int, label long")))
    joined = joined.select(F.col("node").alias("component"), F.col("component").alias("joined"))
    named = (sets.select(F.col("set").alias("node"), "id").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .join(joined, "component", "left").select(F.col("node").alias("set"), "id", F.coalesce("joined", "component").alias("component")))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return signed.join(named.drop("id").join(least, "component"), "set", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
