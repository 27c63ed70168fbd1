"""Table operators on small made-up tables, including large groups and long chains."""

from __future__ import annotations

from lexigraph.config import DEFAULT_CONFIG
from lexigraph.operators import closure as C
from lexigraph.operators import ontolex as O
from lexigraph.operators import relations as R

ROWS = [("hot", f"w{i:03d}") for i in range(50)] + [("g1", "a"), ("g1", "b"), ("g2", "solo"),
                                                     ("g3", "a b"), ("g3", "a_b"), ("g3", "A b")]


def _brute(rows):
    return {(t, w): sorted(v for u, v in rows if u == t and v != w) for t, w in rows}


def test_synonym_lists(spark):
    m = spark.createDataFrame(ROWS, "target string, word string")
    got = {(r["target"], r["word"]): r["synonyms"] for r in R.with_synonyms(m).collect()}
    assert got == _brute(ROWS)


def test_synonyms_of_a_large_group_are_made_by_many_tasks(spark):
    from pyspark.sql import functions as F

    m = spark.createDataFrame([("hot", f"w{i}") for i in range(3000)], "target string, word string")
    lists = R.with_synonyms(m).select(F.size("synonyms").alias("n"), F.spark_partition_id().alias("task")).groupBy("task", "n").count().collect()
    assert {r.n for r in lists} == {2999} and sum(r["count"] for r in lists) == 3000
    assert len(lists) > 2 and max(r["count"] for r in lists) < 1500
    links = R.linked_senses(m, F.col("word")).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in links) == 3000 * 2999 and max(r["count"] for r in links) < 1500 * 2999


def test_no_task_gathers_more_triples_as_words_grow(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(R, "ROWS", 1000, raising=False)
    m = spark.range(4000).select(F.concat(F.lit("t"), F.col("id") % 3999).alias("target"), F.concat(F.lit("w"), "id").alias("word"), F.lit(2).alias("freq"))
    tasks = O.emit_synsets(m, DEFAULT_CONFIG).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 4000 * 10 + 2 and max(r["count"] for r in tasks) < 2500


def test_senses_that_words_share_are_linked_once(spark):
    from pyspark.sql import functions as F

    m = spark.createDataFrame([*ROWS, ("g3", None), (None, "a")], "target string, word string")
    sense = F.replace("word", F.lit(" "), F.lit("_"))
    got = sorted(tuple(r) for r in R.linked_senses(m, sense).where("group_key != 'hot'").collect())
    assert got == [("g1", "a", "b"), ("g1", "b", "a"), ("g3", "A_b", "a_b"), ("g3", "a_b", "A_b"), ("g3", "a_b", "a_b")]


def test_synonym_pairs(spark):
    m = spark.createDataFrame(ROWS + ROWS[:3], "target string, word string")
    got = sorted(tuple(r) for r in R.synonym_pairs(m).collect())
    want = sorted((t, w, v) for (t, w), vs in _brute(ROWS).items() for v in vs)
    assert got == want


def test_hot_target_matches_the_plain_definition(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from lexigraph.config import DEFAULT_CONFIG
    from lexigraph.plans import lexicons as X
    from tests.dumps import dump, uses

    # made-up dump: one hot target named by 210 different anchors, plus small targets
    cfg = DEFAULT_CONFIG
    lines = []
    for i in range(210):
        lines += uses(f"hot anchor {i:04d}", "Hot", 1 + i % 3, 10 * i)
    lines += uses("rare", "Small", 2, 100000) + uses("also rare", "Small", 1, 100010) + uses("alone", "One", 1, 100020)
    syn = X.textlinks_synonyms(dump(spark, lines), cfg)
    w = Window.partitionBy("target")
    plain = syn.select("target", "word", "freq").withColumn(
        "synonyms", F.array_remove(F.array_sort(F.collect_set("word").over(w)), F.col("word")))
    assert syn.count() == 213
    assert syn.exceptAll(plain).count() == 0 and plain.exceptAll(syn).count() == 0
    sizes = {r["target"].rsplit("/", 1)[1]: r["m"] for r in
             syn.groupBy("target").agg(F.max(F.size("synonyms")).alias("m")).collect()}
    assert sizes == {"Hot": 209, "Small": 1, "One": 0}


def test_long_redirect_chain_and_cycle_behind_it(spark):
    # a chain of 1,500 redirects, a branch into a cycle, a self redirect
    rows = [(f"n{i}", f"n{i + 1}") for i in range(1500)] + [("x", "n1499"), ("x", "c1"), ("c1", "c2"), ("c2", "c1"), ("s", "s")]
    got = {r["source"]: tuple(r)[1:] for r in C.redirect_closure(spark.createDataFrame(rows, "source string, target string")).collect()}
    assert all(got[f"n{i}"] == ("n1500", 1500 - i, False) for i in range(1500))
    assert got["x"] == ("n1500", 2, True) and got["c1"] == got["c2"] == (None, None, True) and "s" not in got


def test_long_cluster_of_linked_words(spark):
    rows = [(f"w{i:04d}", f"t{i + k}") for i in range(1500) for k in (0, 1)] + [("a", "own"), ("a", "own")]
    got = {tuple(r) for r in C.connected_components(spark.createDataFrame(rows, "word string, target string")).collect()}
    assert got == {(f"w{i:04d}", "w0000", 1500) for i in range(1500)} | {("a", "a", 1)}


def test_components_of_numbers(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (7, 7), (8, 6), (6, 8), (None, 1)], "a long, b long")
    assert {tuple(r) for r in C.components(edges).collect()} == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 6), (6, 6)}
