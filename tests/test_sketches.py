"""Approximate reports checked against exact counts computed by brute force."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lexigraph.config import DEFAULT_CONFIG
from lexigraph.operators import anchors as A
from lexigraph.plans import jobs as J
from lexigraph.plans import lexicons as X


def test_anchor_variety_is_within_its_error_bounds(spark, sf001):
    got = {r["link"]: r["approx_anchors"] for r in J.approx_anchor_variety(spark, sf001).collect()}
    t = X.textlink_tables(J.read_dump(spark, sf001, "textlink_dump"), DEFAULT_CONFIG)
    pma = A.pair_mention_anchors(t.rows, t.pairs).where(F.col("link").isNotNull() & F.col("anchor").isNotNull())
    exact = {r["link"]: r["n"] for r in pma.groupBy("link").agg(F.count_distinct("anchor").alias("n")).collect()}
    assert set(got) == set(exact)
    errors = []
    for link, n in exact.items():
        if n <= 100:
            assert abs(got[link] - n) <= 1, link
        rel = abs(got[link] - n) / n
        assert rel <= 0.15, link
        errors.append(rel <= 0.05)
    assert sum(errors) >= 0.95 * len(errors)


def test_top_anchors_keep_their_guarantees(spark, sf001):
    got = {r["anchor"]: r["approx_freq"] for r in J.approx_top_anchors(spark, sf001).collect()}
    pairs = X.textlink_tables(J.read_dump(spark, sf001, "textlink_dump"), DEFAULT_CONFIG).pairs
    exact = Counter(r["anchor"] for r in pairs.where(F.col("anchor").isNotNull()).collect())
    n = sum(exact.values())
    for anchor, c in exact.items():
        if c > 0.005 * n:
            assert anchor in got, anchor
        if c < 0.001 * n:
            assert anchor not in got, anchor
    for anchor, est in got.items():
        assert abs(est - exact[anchor]) <= 0.001 * n, anchor


def test_frequency_quantiles_lie_within_the_rank_bound(spark, sf001):
    got = sorted((r["q"], r["value"]) for r in J.approx_sense_freq_quantiles(spark, sf001).collect())
    freqs = sorted(r["freq"] for r in J.anchor_target_counts(spark, sf001).where(F.col("link").isNotNull()).collect())
    m = len(freqs)
    assert [q for q, _ in got] == [0.5, 0.9, 0.99, 0.999]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for q, v in got:
        lo = sum(1 for f in freqs if f < v)
        hi = sum(1 for f in freqs if f <= v)
        assert lo - 0.01 * m <= q * m <= hi + 0.01 * m, (q, v)
