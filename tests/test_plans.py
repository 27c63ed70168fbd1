"""Physical plans of the lexicon jobs: JVM-only, no cartesian products, no
single-partition windows, and the loader scans only the columns it needs."""

from __future__ import annotations

import pytest

from lexigraph.config import DEFAULT_CONFIG
from lexigraph.plans import jobs as J
from lexigraph.plans import lexicons as X

SLOW_OR_UNSAFE = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                  "SinglePartition")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lexicons(spark, d):
    dumps = {n: J.read_dump(spark, d, n) for n in J.DUMPS}
    cfg = DEFAULT_CONFIG
    return {
        "labels": X.label_lexicon_triples(dumps["label_dump"], cfg),
        "redirects": X.redirect_synonym_triples(dumps["redirect_dump"], dumps["label_dump"], cfg),
        "disambiguations": X.disambiguation_triples(dumps["disambig_dump"], dumps["label_dump"], cfg),
        "polysemy": X.textlinks_polysemy(dumps["textlink_dump"], dumps["redirect_dump"], cfg.with_filter(True)),
        "synonyms": X.textlinks_synonyms(dumps["textlink_dump"], cfg.with_filter(True)),
    }


@pytest.mark.parametrize("name", ["labels", "redirects", "disambiguations", "polysemy", "synonyms"])
def test_lexicon_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(_lexicons(spark, sf0001)[name])
    for bad in SLOW_OR_UNSAFE:
        assert bad not in plan, f"{bad} in {name}:\n{plan}"


def test_loader_reads_only_line_columns(spark, sf0001):
    plan = _plan(J.load_label_triples(spark, sf0001))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    # A small sample is dealt round-robin over the cores; nothing is shuffled by key.
    assert "hashpartitioning" not in plan
    assert plan.count("Exchange") == plan.count("RoundRobinPartitioning") <= 1


def test_loader_parses_each_line_once(spark, sf0001):
    plan = J.load_label_triples(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 1


def test_prefilter_is_pushed_into_the_scan(spark, sf0001):
    plan = _plan(J.prefilter_textlink_lines(spark, sf0001))
    assert "StringContains(line," in plan


def test_lines_are_reshuffled_only_on_request(spark, sf0001):
    from lexigraph.sources.lines import PARTITIONS_CONF, spread
    raw = spark.read.parquet(f"{sf0001}/textlink_dump.parquet")
    assert "RoundRobinPartitioning" not in _plan(spread(raw))
    spark.conf.set(PARTITIONS_CONF, "5")
    try:
        assert spread(raw).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(PARTITIONS_CONF)
