"""Row numbers across tasks against numbers counted by hand."""

from __future__ import annotations

import random
from collections import defaultdict

from lexigraph.operators.numbering import number_rows


def _expected(rows):
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    return {(g, v, i, len(vs)) for g, vs in groups.items()
            for i, v in enumerate(sorted(vs, key=lambda v: (v is not None, v or 0)))}


def test_places_in_groups_of_all_sizes(spark):
    draw = random.Random(1)
    values = draw.sample(range(10**6), 3000)
    rows = [(draw.choice(["hot", "hot", "hot", "a", "b", None, f"rare{v}"]), v) for v in values] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(7)
    got = number_rows(df, ["g"], ["v"], size="n").collect()
    assert {(r.g, r.v, r.place, r.n) for r in got} == _expected(rows)


def test_a_hot_group_spans_tasks(spark):
    df = spark.range(40_000).selectExpr("'one' g", "id v").repartition(5)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"  # rows as few as these would else be sorted in one task
    spark.conf.set(merged, "false")
    numbered = number_rows(df, ["g"], ["v"])
    spark.conf.unset(merged)
    assert numbered.where("place != v").count() == 0
    # Each task that sorted a part of the group has written a file.
    assert len(numbered.inputFiles()) > 1


def test_all_rows_as_one_group_and_none(spark):
    df = spark.range(100).repartition(4)
    assert [r.place for r in number_rows(df, [], ["id"]).orderBy("id").collect()] == list(range(100))
    assert number_rows(df.limit(0), [], ["id"]).count() == 0
    assert number_rows(df.limit(0).selectExpr("id", "id g"), ["g"], ["id"]).count() == 0


def test_many_small_rows_are_sorted_by_several_tasks(spark):
    numbered = number_rows(spark.range(450_000).selectExpr("'one' g", "id v"), ["g"], ["v"])
    assert numbered.where("place != v").count() == 0
    assert len(numbered.inputFiles()) >= 6
