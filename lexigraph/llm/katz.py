"""Language-model scores of texts by Katz backoff.

A text is its lower-case words and one end mark, which also stands before the first word.
Counts of neighbouring pairs are discounted by Good-Turing, and what the discount frees goes to
unseen pairs in proportion to the single-word probabilities, normalised exactly.  Every word and
every pair of the learnt texts counts, however rare.

The counts grow with the corpus, so no task holds all of them.  Texts are packed into chunks.  A
chunk sends each of its different words and pairs once to the part that adds up that range of
hashes, and gets the totals back in the order it sent them; a very common pair costs one entry
per chunk.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from lexigraph.llm.words import blocks, find_words, hash_words, mix, pack, unpack
from lexigraph.session import scratch_path

#: Counts up to this one are discounted.
MOST_DISCOUNTED = 5
#: A chunk is closed when it has this many tokens.
CHUNK_TOKENS = 1 << 20
END = np.uint64(0x5EED5EED5EED5EED)
#: What chunks ask for: counts of words, counts of pairs, and sums over the pairs that a word begins.
WORDS, PAIRS, FOLLOWERS = range(3)

CHUNK_SCHEMA = "chunk string, ids array<long>, learn array<boolean>, lengths binary, words binary, tokens binary"
SLICE_SCHEMA = "kind int, part int, chunk string, keys binary, sums binary"
TOTAL_SCHEMA = "kind int, part int, chunk string, totals binary, types array<long>"


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first text, the token hashes of all texts, and where each text starts in them."""
    for block in blocks(column):
        words = find_words(block)
        yield block.first, np.insert(hash_words(block, words), words.first[1:], END), words.first + np.arange(len(words.first))


def _pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed).view(np.uint64), dtype=np.uint64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, lengths, begin, size = [], [], 0, 0
        for at, block, first in tokens(batch["text"]):
            found.append(block)
            lengths.append(np.diff(first))
            size, end = size + len(block), at + len(first) - 1
            if size >= CHUNK_TOKENS or end == len(batch):
                words, place = np.unique(np.concatenate(found), return_inverse=True)
                row = (uuid4().hex, batch["id"][begin:end].to_pylist(), batch["learn"][begin:end].to_pylist(),
                       pack(np.concatenate(lengths)), _pack_sorted(words), pack(place))
                types = (pa.string(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)],
                                                 names=["chunk", "ids", "learn", "lengths", "words", "tokens"])
                found, lengths, begin, size = [], [], end, 0


@dataclass
class _Chunk:
    """The different words and pairs of some texts, and which of them each token is."""

    name: str
    ids: list[int | None]
    learn: np.ndarray
    text: np.ndarray  # of each token
    words: np.ndarray
    token: np.ndarray  # place in ``words``
    before: np.ndarray  # of each pair, the place of its first word
    after: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray  # of each token with the one before, the place in ``pairs``


def _open_chunks(batch: pa.RecordBatch) -> Iterator[tuple[_Chunk, dict]]:
    for row in (batch.slice(k, 1).to_pylist()[0] for k in range(len(batch))):
        lengths, words, token = unpack(row["lengths"]), _unpack_sorted(row["words"]), unpack(row["tokens"])
        before = np.roll(token, 1)
        before[np.cumsum(lengths) - lengths] = np.searchsorted(words, END)
        code, pair = np.unique(before * len(words) + token, return_inverse=True)
        before, after = np.divmod(code, len(words))
        pairs = mix(words[before] * np.uint64(0xC2B2AE3D27D4EB4F) + words[after])
        yield _Chunk(row["chunk"], row["ids"], np.array(row["learn"], bool), np.repeat(np.arange(len(lengths)), lengths),
                     words, token, before, after, pairs, pair), row


def _slices(rows: list[tuple[str, int, np.ndarray, np.ndarray]], parts: int) -> pa.RecordBatch:
    """Keys with what to add up for them, cut into equal ranges of hashes."""
    out = []
    for name, kind, keys, sums in rows:
        order = np.argsort(keys, kind="stable")
        keys, sums = keys[order], sums[:, order]
        cuts = np.append(np.searchsorted(keys, np.arange(parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts)), len(keys))
        out += [(kind, part, name, _pack_sorted(keys[a:b]), pack(sums[:, a:b])) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    types = (pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(types)],
                                      names=["kind", "part", "chunk", "keys", "sums"])


def _count_slices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """How often each word and pair of a chunk stands in its learnt texts."""
    for batch in batches:
        for c, _ in _open_chunks(batch):
            used = c.learn[c.text]
            yield _slices([(c.name, WORDS, c.words, np.bincount(c.token[used], minlength=len(c.words))[None]),
                           (c.name, PAIRS, c.pairs, np.bincount(c.pair[used], minlength=len(c.pairs))[None])], parts)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answer each slice with the totals of its keys.

    The first row of an answer is 1 where the slice is the one that stands for the key, so that
    every key can be counted once.  A row without a chunk tells how many keys have a total of 0, 1, ...
    and what all totals add up to.
    """
    parts = defaultdict(list)
    for batch in batches:
        for kind, part, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parts[kind, part].append(rest)
    types = (pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.list_(pa.int64()))
    while parts:
        (kind, part), slices = parts.popitem()
        keys = [_unpack_sorted(k) for _, k, _ in slices]
        ends = np.cumsum([len(k) for k in keys])
        sums = np.concatenate([unpack(s).reshape(-1, len(k)) for k, (_, _, s) in zip(keys, slices, strict=True)], axis=1)
        different, lead, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.stack([np.bincount(place, s, len(different)).astype(np.int64) for s in sums])
        answer = np.concatenate((np.zeros((1, len(place)), np.int64), total[:, place]))
        answer[0, lead] = 1
        out = [(kind, part, name, pack(a), None) for (name, _, _), a in zip(slices, np.split(answer, ends[:-1], axis=1), strict=True)]
        often = np.bincount(np.minimum(total[0], MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)
        out.append((kind, part, None, None, [*often.tolist(), int(total[0].sum())]))
        yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(types)],
                                         names=["kind", "part", "chunk", "totals", "types"])


def _answers(row: dict, kind: int, keys: np.ndarray, width: int) -> np.ndarray:
    """The totals of a chunk's keys, in the order of the keys."""
    got = sorted((a["part"], a["totals"]) for a in row["answers"] if a["kind"] == kind)
    out = np.zeros((width + 1, len(keys)), np.int64)
    out[:, np.argsort(keys, kind="stable")] = np.concatenate([unpack(t).reshape(width + 1, -1) for _, t in got], axis=1)
    return out


def _follower_slices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Per word: its followers' counts, each plus one, and how many followers it has once, twice, ...; each pair in one chunk."""
    for batch in batches:
        for c, row in _open_chunks(batch):
            _, count = _answers(row, WORDS, c.words, 1)
            mine, seen = _answers(row, PAIRS, c.pairs, 1)
            own, n = np.flatnonzero((mine > 0) & (seen > 0)), len(c.words)
            sums = [np.bincount(c.before[own], count[c.after[own]] + 1, n).astype(np.int64)]
            sums += [np.bincount(c.before[own[seen[own] == r]], minlength=n) for r in range(1, MOST_DISCOUNTED + 1)]
            yield _slices([(c.name, FOLLOWERS, c.words, np.stack(sums))], parts)


def discounts(types: dict[int, int]) -> np.ndarray:
    """Good-Turing factor for pairs seen r times, from how many pairs were seen r times.

    Where these numbers give no factor between 0 and 1, half a count is taken off instead.
    """
    factor = np.ones(MOST_DISCOUNTED + 1)
    k, once = MOST_DISCOUNTED, max(types.get(1, 0), 1)
    rest = (k + 1) * types.get(k + 1, 0) / once
    for r in range(1, k + 1):
        good = (r + 1) * types.get(r + 1, 0) / max(r * types.get(r, 0), 1)
        d = (good - rest) / (1 - rest) if rest < 1 else 0.0
        factor[r] = d if 0 < d < 1 else 1 - 0.5 / r
    return factor


@dataclass(frozen=True)
class Katz:
    """What all words share: tokens and different words learnt from, and the discounts."""

    tokens: int
    words: int
    factor: np.ndarray

    @property
    def mass(self) -> int:
        """What single-word counts, each plus one, add up to with one more for all unknown words."""
        return self.tokens + self.words + 1

    def after(self, count: np.ndarray, followers: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the scale of seen pairs and of the backoff weight after each word.

        ``followers`` adds up the counts, each plus one, of the words seen after it; ``rare`` has how many of
        them were seen once, twice, ... after it.
        """
        r = np.arange(1, MOST_DISCOUNTED + 1)
        held = np.where(count > 0, count - (r * (1 - self.factor[r])) @ rare, 1.0)
        # Something is always left for unseen pairs.
        left = np.maximum(1 - held / np.maximum(count, 1), 1 / (count + 2))
        backoff = np.log10(left / (1 - followers / self.mass))
        return np.log10((1 - left) / held), np.where(count > 0, backoff, 0.0)

    def score(self, seen: np.ndarray, scale: np.ndarray, backoff: np.ndarray, count: np.ndarray) -> np.ndarray:
        """log10 probability of words with these counts after words with this scale and backoff weight, by how often both were seen."""
        kept = np.maximum(seen, 1) * self.factor[np.where(seen <= MOST_DISCOUNTED, seen, 0)]
        return np.where(seen > 0, np.log10(kept) + scale, backoff + np.log10((count + 1) / self.mass))


def _scores(batches: Iterator[pa.RecordBatch], model: Katz) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for c, row in _open_chunks(batch):
            _, count = _answers(row, WORDS, c.words, 1)
            _, seen = _answers(row, PAIRS, c.pairs, 1)
            _, followers, *rare = _answers(row, FOLLOWERS, c.words, MOST_DISCOUNTED + 1)
            scale, backoff = model.after(count, followers, np.stack(rare))
            score = model.score(seen, scale[c.before], backoff[c.before], count[c.after])
            n = len(c.ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.ids, pa.int64()), pa.array(c.learn), pa.array(np.bincount(c.text, minlength=n)),
                 pa.array(np.bincount(c.text[count[c.token] > 0], minlength=n)),
                 pa.array(np.bincount(c.text, np.log10((count + 1) / model.mass)[c.token], n)), pa.array(np.bincount(c.text, score[c.pair], n))],
                names=["id", "learnt", "n_tokens", "n_known", "base_score", "score"])


def score_documents(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by a model of those where ``learn`` is true.

    Returns (key, learnt, n_tokens, n_known, train_tokens, base_score, score), one row per input row.
    ``base_score`` is the add-one single-word score, ``score`` the model's log10 probability.  Null and
    empty texts consist of the end mark.  Keys are integers.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def totals(slices: DataFrame, name: str) -> DataFrame:
        return stored(slices.repartition(parts, "kind", "part").mapInArrow(_totals, TOTAL_SCHEMA), name)

    def answered(found: DataFrame) -> DataFrame:
        answers = F.collect_list(F.struct("kind", "part", "totals")).alias("answers")
        return chunks.join(found.where("chunk is not null").groupBy("chunk").agg(answers), "chunk")

    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    chunks = stored(rows.mapInArrow(_chunks, CHUNK_SCHEMA), "chunks")
    counts = totals(chunks.mapInArrow(partial(_count_slices, parts=parts), SLICE_SCHEMA), "counts")
    types = {(r["kind"], r["pos"]): r["n"] for r in counts.where("chunk is null").select("kind", F.posexplode("types"))
             .groupBy("kind", "pos").agg(F.sum("col").alias("n")).collect()}
    last = MOST_DISCOUNTED + 3
    model = Katz(types.get((WORDS, last), 0), sum(types.get((WORDS, r), 0) for r in range(1, last)),
                 discounts({r: types.get((PAIRS, r), 0) for r in range(1, MOST_DISCOUNTED + 2)}))
    followers = totals(answered(counts).mapInArrow(partial(_follower_slices, parts=parts), SLICE_SCHEMA), "followers")
    found = answered(counts.unionByName(followers)).mapInArrow(
        partial(_scores, model=model), "id long, learnt boolean, n_tokens long, n_known long, base_score double, score double")
    return found.select(F.col("id").alias(key), "learnt", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
