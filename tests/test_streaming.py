"""Lexicons kept up to date from a stream: late lines, restarts, and which buckets a batch writes (all lines are made up)."""

from __future__ import annotations

import pytest

from lexigraph.plans import lexicons as X
from lexigraph.streaming import textlinks as S
from tests.compare import spark_rows
from tests.dumps import CFG, dump, mention_lines, redirect, uses


def test_streamed_plans_stay_in_the_jvm(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    lines = S.S.dump_stream(spark, str(tmp_path / "landing"))
    for changes in (S.anchor_count_changes, S.target_use_changes):
        plan = changes(lines, CFG)._jdf.queryExecution().toString()
        assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan


@pytest.mark.parametrize("kind", ["polysem", "syn"])
def test_late_lines_and_untouched_buckets(spark, tmp_path, kind):
    landing, work = str(tmp_path / "landing"), tmp_path / "work"
    edges = dump(spark, [redirect("Y", "Z")])
    batches = [uses("a", "X", 2, 0) + uses("b", "Y", 1, 10) + mention_lines("90,91", "late", None) + mention_lines("95,96", "z", "X"),
               mention_lines("90,91", None, "Q") + mention_lines("95,96", "a", None), ["# nothing to count"]]
    landed: list[str] = []
    for k, batch in enumerate(batches):
        dump(spark, batch, first_id=len(landed) + 1).coalesce(1).write.mode("append").parquet(landing)
        landed += batch
        whole = dump(spark, landed)
        for _ in range(2):  # started again without new lines, nothing changes
            if kind == "syn":
                got, want = S.stream_textlinks_syn(spark, landing, str(work), CFG), X.textlinks_synonyms(whole, CFG)
            else:
                got, want = S.stream_textlinks_polysem(spark, landing, edges, str(work), CFG), X.textlinks_polysemy(whole, edges, CFG)
            assert spark_rows(got) == spark_rows(want.select(*got.columns)), k
    root = work / ("targets" if kind == "syn" else "anchors") / "lexicon"
    written = [len(list((root / f"batch_id={k}").glob("bucket=*"))) for k in range(3)]
    assert written[0] >= 1 and written[2] == 0 and written[1] <= 3 < 16
