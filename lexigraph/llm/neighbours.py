"""Near-duplicate vectors found by a forest of random projection trees.

Each tree splits the vectors again and again by their projection on a random direction.
Vectors near a split go to both sides, so close pairs seldom part, and many trees make up for
those that do.  Vectors are compared only within leaves, exactly, and pairs of all trees unite.
Equal vectors are collapsed first, so thousands of copies cost as much as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lexigraph.llm.sampling import about
from lexigraph.operators.closure import components
from lexigraph.session import shared_dir

#: Rows compared at once within a leaf.
BLOCK_ROWS = 1024


@dataclass(frozen=True)
class Tree:
    """Directions and cuts of inner nodes in heap order; node ``i`` has the children ``2i+1`` and ``2i+2``."""

    directions: np.ndarray
    cuts: np.ndarray
    depth: int
    overlap: float

    def leaves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that a row reaches."""
        row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            side = np.einsum("ij,ij->i", x[row], self.directions[node]) - self.cuts[node]
            left, right = side <= self.overlap, side >= -self.overlap
            row, node = np.concatenate((row[left], row[right])), np.concatenate((2 * node[left] + 1, 2 * node[right] + 2))
        return row, node


def grow(sample: np.ndarray, depth: int, overlap: float, seed: int) -> Tree:
    """Split at the median of the sample that reaches a node."""
    draw, inner = np.random.default_rng(seed), (1 << depth) - 1
    directions = draw.normal(size=(inner, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    tree = Tree(directions, np.zeros(inner), depth, overlap)
    members = {0: sample}
    for node in range(inner):
        here = members.pop(node)
        side = here @ directions[node]
        tree.cuts[node] = np.median(side) if len(side) else 0.0
        members[2 * node + 1], members[2 * node + 2] = here[side <= tree.cuts[node]], here[side > tree.cuts[node]]
    return tree


def _unit(vectors: pa.Array | list) -> np.ndarray:
    x = np.array([np.asarray(v, float) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _route(batches: Iterator[pa.RecordBatch], forest: list[Tree]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _unit(batch["vector"].to_pylist())
        for k, tree in enumerate(forest):
            row, leaf = tree.leaves(x)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), k), pa.int32()), pa.array(leaf, pa.int64()), *batch.take(pa.array(row)).columns],
                names=["tree", "leaf", *batch.schema.names])


def _compare(leaf: pa.Table, least: float) -> pa.Table:
    """Pairs of a leaf's rows with at least the given cosine, smaller id first, block by block."""
    ids, x = leaf["id"].to_numpy(), _unit(leaf["vector"].to_pylist())
    order = np.argsort(ids)
    ids, x = ids[order], x[order]
    first, second = [], []
    for a in range(0, len(ids), BLOCK_ROWS):
        for b in range(a, len(ids), BLOCK_ROWS):
            i, j = np.nonzero(x[a:a + BLOCK_ROWS] @ x[b:b + BLOCK_ROWS].T >= least)
            keep = a + i < b + j
            first.append(ids[a + i[keep]])
            second.append(ids[b + j[keep]])
    return pa.table({"a": np.concatenate(first), "b": np.concatenate(second)})


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    least: float = 0.93, trees: int = 10, leaf_rows: int = 2048, overlap: float = 0.04,
                    most: int = 20_000) -> DataFrame:
    """Links between vectors of one label with a cosine of ``least`` or more.

    Returns one row per input row: (key, n_links, component_id), ``n_links`` counting the other
    rows linked directly and ``component_id`` being the smallest key that links reach.  Rows with a
    null label, or a vector that is null, zero or holds null or non-finite numbers, link with
    nothing.  Splits are chosen from about ``most`` vectors; all are indexed.  Keys are integers.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    sound = rows.where("""id is not null and label is not null and vector is not null and exists(vector, v -> v != 0)
        and forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))""")
    classes = sound.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).persist()
    n = classes.count()
    sizes = {r["size"] for r in classes.select(F.size("vector").alias("size")).distinct().collect()}
    depth = max(0, min(int(np.ceil(np.log2(max(n, 1) / leaf_rows))), int(np.log2(most / 16))))
    pairs = None
    for size in sorted(sizes):
        same = classes.where(F.size("vector") == size).select("label", "id", "vector")
        sample = about(same, "id", most).orderBy("id").collect()
        forest = [grow(_unit([r["vector"] for r in sample]), depth, overlap, seed) for seed in range(trees)]
        routed = same.mapInArrow(partial(_route, forest=forest),
                                 f"tree int, leaf long, label {classes.schema['label'].dataType.simpleString()}, "
                                 f"id {classes.schema['id'].dataType.simpleString()}, vector {classes.schema['vector'].dataType.simpleString()}")
        found = routed.groupBy("tree", "leaf", "label").applyInArrow(lambda leaf: _compare(leaf, least), "a long, b long")
        pairs = found if pairs is None else pairs.union(found)
    if pairs is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    shared_dir(vectors.sparkSession)
    pairs = pairs.distinct().checkpoint()
    ends = pairs.select(F.col("a").alias("id"), F.col("b").alias("other")).union(pairs.select("b", "a"))
    links = (ends.join(classes.select(F.col("id").alias("other"), "copies"), "other")
             .groupBy("id").agg(F.sum("copies").alias("linked")))
    groups = components(pairs).withColumnRenamed("node", "id")
    known = (classes.join(links, "id", "left").join(groups, "id", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    # Only sound vectors are classes, so the others find no partner here.
    return rows.join(known, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
