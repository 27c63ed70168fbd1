"""Near-duplicate vectors and hard negatives against all pairs, with odd vectors among them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from lexigraph.llm import negatives
from lexigraph.llm.neighbours import near_duplicates


def test_links_and_groups(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(120, 16))
    x = np.concatenate((base, base[:40] + 0.08 * draw.normal(size=(40, 16)), base[:5])).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None, *x[0][1:]], 0), (904, x[0], None), (905, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r[0]: tuple(r)[1:] for r in near_duplicates(df, leaf_rows=30).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(len(x)) % 2
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(len(x))
    for _ in range(9):
        group = np.array([group[n].min() for n in near])
    assert {i: got[i] for i in range(len(x))} == {i: (near[i].sum() - 1, group[i]) for i in range(len(x))}
    assert all(got[i] == (0, i) for i in range(900, 906))
    assert near_duplicates(df.limit(0)).count() == 0


def test_inner_products_from_tables_are_exact():
    draw = np.random.default_rng(2)
    x, anchors = draw.integers(-300, 300, (50, 21)), draw.integers(-300, 300, (7, 21))
    assert (negatives.inner_products(negatives.bit_planes(x, 10), anchors) == x @ anchors.T).all()


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CANDIDATES", 16)
    monkeypatch.setattr(negatives, "ANCHORS", 4)
    monkeypatch.setattr(negatives, "RUN", 2)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(6, 12))
    x = [(base[i % 6] + 0.7 * draw.normal(size=12)).tolist() for i in range(150)]
    x[7] = x[8] = x[9]  # equal scores
    rows = [(i, v, i % 4 if i != 20 else 99) for i, v in enumerate(x)]
    odd = [(900, None, 1), (905, [float("nan")] * 12, 1), (910, [None, *x[0][1:]], 0), (915, x[0], None), (920, [0.0] * 12, 2), (925, [], 3)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect()}
    known = [(i, np.floor(np.array(v + [0.0] * (12 - len(v))) * 256).astype(int), c) for i, v, c in rows + odd[4:]]
    want = set()
    for a, v, label in known:
        if a % 5 == 0:
            scored = sorted((-int(v @ w), i, c) for i, w, c in known if i != a)
            for p, i, _ in [s for s in scored if s[2] == label][:5]:
                hard = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
                want |= {(a, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(hard)}
    assert got == want and len(want) > 100
    assert negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(df, F.lit(None).cast("boolean")).count() == 0
