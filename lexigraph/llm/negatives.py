"""Hard negatives: for an anchor and a vector of its own class, the most similar vectors of other classes.

Scores are exact inner products of small whole numbers, found without multiplying.  The sum over eight
dimensions of an anchor's components at the places of the ones in a byte is looked up in a table of all
256 sums.  Candidates are stored as such bytes, one for each bit of their components and each eight
dimensions.  Adding the entries that the bytes of one bit name, and doubling between bits, gives
the inner product.

Every anchor meets every candidate, in blocks: a packed block of candidates is one row, as is a block of
anchors.  Each task keeps only the best candidates of an anchor, so what is shuffled afterwards
grows with the number of blocks, not of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from lexigraph.session import scratch_path
from lexigraph.sources.sinks import materialize

#: Candidates and anchors in a block, blocks of candidates that one task compares at most, and anchors scored side by side.
CANDIDATES, ANCHORS, RUN, ABREAST = 4096, 1024, 4, 128
#: Dimensions whose subset sums one table holds.
WIDTH = 8


def bit_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of (bit, eight dimensions, vector), the sign bit of the two's complement first."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % WIDTH)))
    planes = [np.packbits((x >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(bits - 1, -1, -1)]
    return np.ascontiguousarray(planes)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of (eight dimensions, byte, anchor): what an anchor has at the places of the byte's ones."""
    x = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % WIDTH))).T.reshape(-1, WIDTH, len(anchors))
    sums = np.zeros((len(x), 1 << WIDTH, len(anchors)), x.dtype)
    for d in range(WIDTH):
        np.add(sums[:, :1 << d], x[:, d, None], out=sums[:, 1 << d:2 << d])
    return sums


def inner_products(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of (vector, anchor)."""
    sums = subset_sums(anchors)
    total, found = np.zeros((planes.shape[2], len(anchors)), sums.dtype), np.empty((planes.shape[2], len(anchors)), sums.dtype)
    for k, plane in enumerate(planes):
        total <<= 1
        for table, byte in zip(sums, plane, strict=True):
            np.take(table, byte, axis=0, out=found, mode="clip")
            total += found
        if k == 0:
            np.negative(total, out=total)
    return total


def _blocks(batches: Iterator[pa.RecordBatch], rows: int, dims: int, bits: int, group: str | None = None) -> Iterator[pa.RecordBatch]:
    """Blocks of at most ``rows`` vectors by id; anchors (with a ``group``) as numbers, candidates (``bits``) as bit planes."""
    for batch in batches:
        groups = batch[group].to_numpy() if group else np.zeros(batch.num_rows, np.int64)
        for g in np.unique(groups):
            at = np.flatnonzero(groups == g)
            at = at[np.argsort(batch["id"].to_numpy()[at], kind="stable")]
            for k in range(0, len(at), rows):
                part = batch.take(pa.array(at[k:k + rows]))
                flat = part["vector"].flatten().to_numpy()
                ends = np.cumsum(part["vector"].value_lengths().to_numpy())
                x = np.zeros((part.num_rows, dims), np.int64)
                row = np.repeat(np.arange(part.num_rows), np.diff(ends, prepend=0))
                x[row, np.arange(len(flat)) - np.repeat(ends - np.diff(ends, prepend=0), np.diff(ends, prepend=0))] = flat
                data = x if group else bit_planes(x, bits)
                more = [c for c in ("least", "most") if c in batch.schema.names]
                columns = [np.array([g]), *(part[c].to_numpy() for c in ("id", "label")), data, *(part[c].flatten().to_numpy() for c in more)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), *(pa.array([c.tobytes()], pa.binary()) for c in columns[1:])],
                    names=["block", "ids", "labels", "data", *more])


def _best(order: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` largest allowed numbers of each column; no number occurs twice in a column."""
    masked = np.where(allowed, order, np.iinfo(np.int64).min)
    top = np.argpartition(masked, len(masked) - k, axis=0)[-k:] if len(masked) > k else np.arange(len(masked))[:, None].repeat(masked.shape[1], 1)
    i, j = top.ravel(), np.tile(np.arange(masked.shape[1]), len(top))
    real = allowed[i, j]
    return i[real], j[real]


def _merge(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best rows (anchor, place, id, score) of each anchor and place."""
    rows = rows[:, np.lexsort((rows[2], -rows[3], rows[1], rows[0]))]
    new = np.any(np.diff(rows[:2], axis=1, prepend=-1) != 0, axis=0)
    if len(new):
        new[0] = True
    rank = np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return rows[:, rank < k]


Choice = Callable[[dict, np.ndarray, slice, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def _score(candidates: pa.Table, asked: pa.Table, dims: int, bits: int, small: bool, keep: int, choose: Choice) -> pa.Table:
    """(anchor, place, id, score) of the best ``keep`` of a run of candidate blocks that ``choose`` allows."""
    parts = [np.zeros((4, 0), np.int64)]
    for anchors in asked.select([c for c in asked.column_names if c not in ("block", "run")]).to_pylist():
        for packed in candidates.select(["ids", "labels", "planes"]).to_pylist():
            side = {k: np.frombuffer(v, np.int64) for k, v in (*anchors.items(), *packed.items()) if k != "planes"}
            n = len(side["ids"])
            planes = np.frombuffer(packed["planes"], np.uint8).reshape(bits, -1, n)
            x = side["data"].reshape(-1, dims).astype(np.int32 if small else np.int64)
            for k in range(0, len(x), ABREAST):
                here = slice(k, k + ABREAST)
                score = inner_products(planes, x[here]).astype(np.int64)
                # Ids rise within a block, so of equal scores the earlier row is the better one.
                order = score * CANDIDATES + (n - 1 - np.arange(n))[:, None]
                same, other = side["labels"][:, None] == side["anchor_labels"][here], side["ids"][:, None] != side["anchors"][here]
                for place, allowed in choose(side, score, here, same, other):
                    i, j = _best(order, allowed, keep)
                    parts.append(np.stack((side["anchors"][here][j], np.full(len(i), place), side["ids"][i], score[i, j])))
            parts = [_merge(np.concatenate(parts, axis=1), keep)]
    return pa.table(dict(zip(("anchor", "place", "id", "score"), map(pa.array, parts[0]), strict=True)))


def _same_class(side: dict, score: np.ndarray, here: slice, same: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    yield 0, same & other


def _near_misses(side: dict, score: np.ndarray, here: slice, same: np.ndarray, other: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    least, most = (side[k].reshape(len(side["anchors"]), -1)[here].T for k in ("least", "most"))
    for place in range(len(least)):
        yield place, ~same & (score >= least[place]) & (score <= most[place])


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor after each component was multiplied by ``scale`` and rounded down.  The positives
    of an anchor are the ``positives`` other rows of its label with the highest scores.  The negatives of a positive are the
    ``negatives`` rows of other labels with the highest scores among those between ``window`` percent of the positive's score.
    Ties go to the smaller id.  All are given as far as there are any; an anchor without positives or negatives gives no row.

    Rows with a null id or label, and vectors that are null or hold null or non-finite numbers, take no part.  Shorter
    vectors count as if filled up with zeros.  Ids and labels are integers, ids are unique; other columns are left out.
    """
    spark = vectors.sparkSession
    sound = (F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(sound).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
                                       F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = materialize(rows, scratch_path(spark, "whole-vectors"))
    found = rows.agg(F.max(F.size("vector")).alias("dims"), F.max(F.array_max(F.transform("vector", F.abs))).alias("most"),
                     F.count_if("is_anchor").alias("anchors"), F.count("*").alias("rows")).first()
    dims, bits = max(found["dims"] or 0, 1), int(found["most"] or 0).bit_length() + 1
    if (limit := dims << 2 * bits - 2) >= 1 << 63 - CANDIDATES.bit_length():
        raise ValueError(f"vectors of {dims} components up to {found['most']} have scores beyond 64 bits")
    planes = rows.select("id", "label", "vector").mapInArrow(
        partial(_blocks, rows=CANDIDATES, dims=dims, bits=bits), "block long, ids binary, labels binary, data binary")
    planes = materialize(planes.select("ids", "labels", F.col("data").alias("planes"), F.monotonically_increasing_id().alias("run")),
                         scratch_path(spark, "bit-planes"))
    # Every block of anchors meets every block of candidates: anchors go to all runs of candidate blocks, these to all anchor blocks.
    blocks, runs = max(-(-found["anchors"] // ANCHORS), 1), max(-(-planes.count() // RUN), 1)
    sides = (planes.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(runs)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compare(asked: DataFrame, keep: int, choose: Choice) -> DataFrame:
        """The best ``keep`` candidates of each anchor and place over all tasks."""
        more = [c for c in ("least", "most") if c in asked.columns]
        packed = (asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition("block")
                  .mapInArrow(partial(_blocks, rows=ANCHORS, dims=dims, bits=bits, group="block"),
                              "block long, ids binary, labels binary, data binary" + "".join(f", {c} binary" for c in more))
                  .select("block", F.explode(F.sequence(F.lit(0), F.lit(runs - 1)).cast("array<long>")).alias("run"),
                          F.col("ids").alias("anchors"), F.col("labels").alias("anchor_labels"), "data", *more))
        # Blocks are small but take long to compare: with a fixed number of partitions they are not merged by size.
        left, right = (x.repartition(parts, "block", "run").groupBy("block", "run") for x in (sides, packed))
        best = left.cogroup(right).applyInArrow(
            lambda a, b: _score(a, b, dims, bits, limit < 1 << 31, keep, choose), "anchor long, place long, id long, score long")
        order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)

    anchor_rows = rows.where("is_anchor").select("id", "label", "vector")
    first = materialize(compare(anchor_rows, positives, _same_class), scratch_path(spark, "positives"))
    # Whole numbers of scores between both shares of the positive's: rounded up and down without fractions.
    low, high = (F.col("score") * percent for percent in window)
    down = F.expr("(s - pmod(s, 100)) div 100")
    bounds = (first.withColumn("s", low + 99).withColumn("least", down).withColumn("s", high).withColumn("most", down)
              .groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "least", "most"))).alias("p")))
    # Places without a positive get a window that holds nothing.
    bounds = bounds.select("id", *(F.expr(f"transform(sequence(0, {positives - 1}), k -> coalesce(get(p, k).{c}, {none}L))").alias(c)
                                   for c, none in (("least", 1), ("most", 0))))
    second = compare(anchor_rows.join(bounds, "id"), negatives, _near_misses).select(
        "anchor", (F.col("place") + 1).alias("of"), F.col("id").alias("negative_id"), "rank", F.col("score").alias("negative_score"))
    return second.join(first.select("anchor", F.col("rank").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                       ["anchor", "of"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
