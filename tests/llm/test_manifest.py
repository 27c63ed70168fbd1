"""The manifest against a plain reduction of small tables, odd rows among them."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lexigraph.llm import manifest

SCHEMA = "doc_id long, source string, text string, proof string, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def framed(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each first node the digests left and right of its way, level by level."""
    ways = [(i, []) for i in range(len(nodes))]
    while len(nodes) > 1:
        for w, (i, way) in enumerate(ways):
            run = i // 3 * 3
            way.append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
            ways[w] = (i // 3, way)
        nodes = [sha("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], [way for _, way in ways]


@pytest.mark.parametrize("levels", [1, 7])
def test_manifest(spark, levels):
    rows = [(i * 7 % 101, ("hot", "hot", "é", None, "", "b")[i % 6] if i != 50 else "alone", (None, "", f"line {i}\nnext é", "x" * 5000)[i % 4], "clash", "clash") for i in range(101)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.digest("doc_id", "source", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    got = {r.doc_id: r for r in manifest.seal(df, manifest.digest("doc_id", "source", "text"), found, levels=levels).collect()}
    groups: dict = {}
    for doc_id, source, text, *_ in sorted(rows):
        groups.setdefault(source, []).append((doc_id, sha(framed(doc_id) + framed(source) + framed(text)), text))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {s: tree([leaf for _, leaf, _ in groups[s]]) for s in order}
    root, above = tree([below[s][0] for s in order])
    assert len(got) == len(rows)
    for s, outer in zip(order, above):
        for (doc_id, leaf, text), way in zip(groups[s], below[s][1]):
            r = got[doc_id]
            assert (r.leaf, r.subroot, r.root) == (leaf, below[s][0], root)
            assert r.proof.translate({42: None, 32: None}) == "".join(a + b for a, b in way + outer)
            assert manifest.fold(leaf, r.proof) == root
            assert (r.folded_root == root) == (doc_id % 2 == 1 or "\n" not in (text or ""))


def test_one_row_null_keys_and_no_rows(spark):
    df = spark.createDataFrame([(5, "a", "t", "", "")], SCHEMA)
    leaf = manifest.digest("doc_id")
    one = manifest.seal(df, leaf).first()
    assert one.proof == "" and one.root == one.leaf == one.folded_root == one.subroot == sha("1:5")
    odd = manifest.seal(spark.createDataFrame([(None, None, None, "", ""), (None, None, None, "", ""), (2**62 + 1, None, None, "", "")], SCHEMA), leaf).collect()
    assert sorted(r.doc_id or 0 for r in odd) == [0, 0, 2**62 + 1]
    assert all(manifest.fold(r.leaf, r.proof) == r.root for r in odd)
    assert manifest.seal(df.limit(0), leaf).count() == 0
