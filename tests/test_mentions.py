"""How mentions are dealt to tasks."""

from __future__ import annotations

from dumps import CFG, dump, mention_lines

from lexigraph.operators import anchors as A


def test_more_lines_go_to_more_tasks_and_mentions_stay_whole(spark):
    small = dump(spark, [line for i in range(50) for line in mention_lines(f"{i},{i + 1}", f"a{i % 3}", f"T{i % 5}")])
    large = small.crossJoin(spark.range(2500).withColumnRenamed("id", "copy"))
    assert A.dealt_mention_rows(small, CFG).rdd.getNumPartitions() == 2
    rows = A.dealt_mention_rows(large, CFG)
    assert rows.rdd.getNumPartitions() == 4
    pairs = A.pair_mentions(rows)
    assert pairs.count() == 50
    assert pairs.where("anchor is null or link is null").count() == 0
