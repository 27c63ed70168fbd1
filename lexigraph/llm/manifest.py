"""Merkle manifest of a table: one digest for all of it, and a proof for every row.

Each row is hashed to a leaf.  The leaves of a group (a source), in key order, form a tree: three
neighbours at a time become the digest of the node above them until one node is left.  The groups'
last nodes form another tree in the same way, whose last node is the root of the table.  A proof
holds the digests beside the way from a leaf to the root.  Whoever has a row, its proof and the
root can tell whether the row is still the one that was sealed.

Trees are built by superblocks of neighbouring nodes, each of which is reduced in one task to the
node above it; a hot group is just many superblocks.  On the way down, the nodes of a superblock are
cogrouped with what its own upper node has got from outside.  That one exchange finishes the
reduction inside the block, joins the proofs and folds them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from lexigraph.operators.numbering import number_rows
from lexigraph.session import scratch_path
from lexigraph.sources.sinks import materialize

#: Nodes under one node.
ARITY = 3
#: Marks the proven node's own place within a step of a proof.
OWN = "*"


def digest(*fields: Column | str) -> Column:
    """SHA-256 of the fields' values, each with its length in bytes in front and ``-`` for null."""
    def framed(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(framed, fields)), 256)


def beside(proof: Column | str) -> Column:
    """The digests of a proof without the marks, joined from the leaf's level to the root's."""
    return F.translate(proof, OWN + " ", "")


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(node: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    for step in proof.split():
        node = _hash(step.replace(OWN, node))
    return node


def reduce_block(nodes: list[str], levels: int, alone: bool) -> tuple[str, list[list[str]]]:
    """The node above a superblock, and for each level the step of a proof from each of its nodes.

    A block that is alone in its tree ends at its last node; others span all ``levels``.
    """
    steps = []
    while len(nodes) > 1 or not alone and len(steps) < levels:
        runs = [nodes[k:k + ARITY] for k in range(0, len(nodes), ARITY)]
        steps.append(["".join([*run[:k], OWN, *run[k + 1:]]) for run in runs for k in range(len(run))])
        nodes = [_hash("".join(run)) for run in runs]
    return nodes[0], steps


def _upper(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The node above one superblock, as a row of the next table of nodes."""
    block = block.sort_values("place")
    first = block.iloc[0]
    top, _ = reduce_block(block["node"].tolist(), levels, first["n"] <= ARITY**levels)
    return pd.DataFrame({"tree": [first["tree"]], "place": [first["block"]], "n": [-(-first["n"] // ARITY**levels)], "node": [top]})


def _prove(block: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Proofs of a superblock's nodes: the steps inside the block, then those of its upper node."""
    block, above = block.sort_values("place"), outer.iloc[0]
    _, steps = reduce_block(block["node"].tolist(), levels, block["n"].iloc[0] <= ARITY**levels)
    proofs = []
    for i in range(len(block)):
        own = [level[i // ARITY**k] for k, level in enumerate(steps)]
        proofs.append(" ".join([*own, above["proof"]] if above["proof"] else own))
    block = block.assign(proof=proofs, subroot=above["subroot"], root=above["root"])
    if "found" in block:
        block["folded"] = [fold(*x) for x in zip(block["found"], proofs, strict=True)]
    return block


def _tables(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Tables of nodes from the given one up to that with one node for each tree.

    The loop runs once for every factor of a superblock's size in the size of the largest tree.
    """
    tables, block, most = [], F.expr(f"place div {ARITY**levels}").alias("block"), None
    while most is None or most > 1:
        tables.append(nodes.select("*", block))
        upper = tables[-1].select("tree", "block", "place", "n", "node").groupBy("tree", "block").applyInPandas(
            lambda nodes: _upper(nodes, levels), "tree string, place long, n long, node string")
        nodes = materialize(upper, scratch_path(nodes.sparkSession, "tree-nodes"))
        most = nodes.agg(F.max("n")).first()[0] or 0
    return [*tables, nodes]


def _proven(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The nodes of the first table with their proofs, given those of the last one's."""
    for nodes in reversed(tables):
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
        outer = tops.select("tree", "place", "proof", "subroot", "root").groupBy("tree", "place")
        tops = nodes.groupBy("tree", "block").cogroup(outer).applyInPandas(
            lambda block, above: _prove(block, above, levels), f"{schema}, proof string, subroot string, root string" + ", folded string" * ("found" in nodes.columns))
    return tops


def seal(docs: DataFrame, leaf: Column, found: Column | None = None,
         key: str = "doc_id", group: str = "source", levels: int = 7) -> DataFrame:
    """Manifest of a table: (key, leaf, subroot, root, proof, folded_root), one row per input row.

    ``leaf`` is the digest of a row as it is sealed, ``found`` of the same row as it was found later, by default
    unchanged.  ``folded_root`` is what ``found`` and the sealed proof lead to; it equals ``root`` only for an unchanged row.
    ``subroot`` is the last node of the row's group.  A proof has a step for each level, its digests in order with ``*``
    at the proven node's place; a table of one row has an empty proof and its leaf for a root.

    Groups are ordered by their text's bytes, null first, and rows by key, null first; rows with equal keys by their leaf.
    A superblock spans ``levels`` levels.  Keys may be of any type that text can hold.  Other columns are left out.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                       leaf.alias("node"), (leaf if found is None else found).alias("found"))
    # As text, keys pass through pandas unchanged even where some are null.
    leaves = number_rows(rows, ["tree"], ["key", "node"], size="n").withColumn("key", F.col("key").cast("string"))
    *leaves, subroots = _tables(materialize(leaves, scratch_path(spark, "leaves")), levels)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    *groups, top = _tables(materialize(number_rows(subroots, ["tree"], ["name"], size="n"), scratch_path(spark, "group-nodes")), levels)
    top = top.select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    outer = _proven(groups, top, levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot"), "root")
    return _proven(leaves, materialize(outer, scratch_path(spark, "group-proofs")), levels).select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), F.col("node").alias("leaf"), "subroot", "root", "proof", F.col("folded").alias("folded_root"))
