"""Laws the lexicons obey whatever the input: symmetry, numbering, idempotence,
independence from partitioning and input order."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lexigraph.config import DEFAULT_CONFIG
from lexigraph.operators import graph as G
from lexigraph.operators import ontolex as O
from lexigraph.plans import jobs as J
from lexigraph.plans import lexicons as X


def test_synonym_pairs_are_symmetric_and_complete(spark, sf0001):
    pairs = [tuple(r) for r in J.anchor_synonym_pairs(spark, sf0001).collect()]
    s = set(pairs)
    assert len(s) == len(pairs)
    assert all((t, v, w) in s for t, w, v in s)
    words = Counter(t for t, _, _ in s)
    syn = J.textlinks_syn(spark, sf0001).where(F.size("synonyms") > 0)
    n = {r["target"]: r["n"] for r in syn.groupBy("target").agg(F.count("*").alias("n")).collect()}
    assert words == Counter({t: k * (k - 1) for t, k in n.items()})


def test_sense_numbers_run_from_one_without_gaps(spark, sf0001):
    for on in (False, True):
        poly = J.textlinks_polysem(spark, sf0001, DEFAULT_CONFIG.with_filter(on))
        per_word = poly.where(F.col("sense_no").isNotNull()).select("word", "sense_no", "raw_target") \
            .distinct().groupBy("word").agg(F.collect_list("sense_no").alias("nos")).collect()
        for r in per_word:
            assert sorted(r["nos"]) == list(range(1, len(r["nos"]) + 1)), r["word"]


def test_filter_never_empties_an_anchor(spark, sf0001):
    off = J.textlinks_polysem(spark, sf0001).where(F.col("sense_no").isNotNull()).select("word").distinct()
    on = J.textlinks_polysem(spark, sf0001, DEFAULT_CONFIG.with_filter(True)) \
        .where(F.col("sense_no").isNotNull()).select("word").distinct()
    assert off.subtract(on).count() == 0


def test_merge_is_idempotent_and_order_free(spark, sf0001):
    lines = G.export_lines(J.load_label_triples(spark, sf0001))
    once = sorted(r["line"] for r in G.merge_distinct([lines]).collect())
    twice = sorted(r["line"] for r in G.merge_distinct([lines, lines]).collect())
    other = G.export_lines(J.project_redirect_edges(spark, sf0001).select(
        "line_id", F.col("source").alias("s"), F.lit("p").alias("p"), F.col("target").alias("o"),
        F.lit("iri").alias("o_kind"), F.lit(None).cast("string").alias("o_lang"),
        F.lit(None).cast("string").alias("o_datatype")))
    ab = sorted(r["line"] for r in G.merge_distinct([lines, other]).collect())
    ba = sorted(r["line"] for r in G.merge_distinct([other, lines, lines]).collect())
    assert once == twice and ab == ba


def test_results_do_not_depend_on_partitioning_or_order(spark, sf0001):
    raw = J.read_dump(spark, sf0001, "textlink_dump")
    shuffled = raw.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    reds = J.read_dump(spark, sf0001, "redirect_dump")

    def rdf(d):
        poly = X.textlinks_polysemy(d, reds, DEFAULT_CONFIG)
        return Counter(tuple(r) for r in O.emit_polysemy(poly, DEFAULT_CONFIG).collect())

    assert rdf(raw.coalesce(1)) == rdf(shuffled)


def test_quarantine_and_kept_lines_cover_every_row(spark, sf0001):
    q = J.quarantine_all(spark, sf0001)
    for name in J.DUMPS:
        d = J.read_dump(spark, sf0001, name)
        from lexigraph.sources.triples import load_triples
        kept = load_triples(d).select("line_id")
        bad = q.where(F.col("dump") == name).select("line_id")
        assert kept.unionByName(bad).distinct().count() == d.count() == kept.count() + bad.count()


def test_whole_build_writes_each_lexicon_and_their_distinct_union(spark, sf0001, tmp_path):
    from lexigraph.plans import build
    dumps = X.Dumps(**{k: J.read_dump(spark, sf0001, n) for k, n in (
        ("labels", "label_dump"), ("redirects", "redirect_dump"),
        ("disambiguations", "disambig_dump"), ("textlinks", "textlink_dump"))})
    got = {r["lexicon"]: r["lines"] for r in build.build_all(
        spark, dumps, str(tmp_path / "out"), DEFAULT_CONFIG, work_dir=str(tmp_path / "work")).collect()}
    alone = {n: G.export_lines(t) for n, t in build.lexicon_triples(dumps, DEFAULT_CONFIG).items()}
    assert {n: got[n] for n in alone} == {n: df.count() for n, df in alone.items()}
    union = None
    for df in alone.values():
        union = df if union is None else union.unionByName(df)
    assert got["all_merged"] == union.distinct().count()
