"""A build that is stopped at any point, and started again on the same or on other dumps (all lines are made up)."""

from __future__ import annotations

import pytest

from lexigraph.config import DEFAULT_CONFIG
from lexigraph.plans import build
from lexigraph.plans import jobs as J
from lexigraph.sources import sinks
from tests.compare import spark_rows
from tests.dumps import redirect, uses, write_folder


def test_stops_and_changed_dumps(spark, tmp_path, monkeypatch):
    old_root = spark.conf.get("spark.lexigraph.outputRoot")
    spark.conf.set("spark.lexigraph.outputRoot", str(tmp_path / "out"))
    data = write_folder(spark, str(tmp_path / "data"), textlink_dump=uses("a", "X", 3, 0) + uses("a", "Y", 1, 50) + uses("b", "X", 2, 90),
                        redirect_dump=[redirect("Y", "Z")])
    try:
        def whole():
            return spark_rows(J.textlinks_lexicon(spark, data, write=False))

        def valid() -> set:
            [base] = (tmp_path / "out" / "resume").iterdir()
            folder = build.published(spark, str(base / "out"))
            return folder and {tuple(r) for r in spark.read.parquet(f"{folder}/textlinks_lexicon").collect()}

        assert J.resume_lexicon_build(spark, data, stop_after_buckets=5) is None and valid() is None
        with monkeypatch.context() as m:  # a stop while the outputs are published
            m.setattr(sinks, "replace_file", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                J.resume_lexicon_build(spark, data)
        assert valid() is None
        first = J.resume_lexicon_build(spark, data)
        assert spark_rows(first) == whole() and valid() == {tuple(r) for r in first.collect()}
        again = J.resume_lexicon_build(spark, data)
        assert again.inputFiles() == first.inputFiles()  # nothing is built anew
        write_folder(spark, data, textlink_dump=uses("c", "X", 2, 0))
        before = valid()
        assert J.resume_lexicon_build(spark, data, stop_after_buckets=1) is None and valid() == before
        assert spark_rows(J.resume_lexicon_build(spark, data)) == whole() and valid() != before
        assert spark_rows(first) != whole()  # readers of the earlier version keep it
        assert DEFAULT_CONFIG.frequency_filter is False
    finally:
        spark.conf.set("spark.lexigraph.outputRoot", old_root)
