"""Read a published lexicon back, and keep sense numbers from release to release (all lines are made up)."""

from __future__ import annotations

from collections import defaultdict

from lexigraph import config as C
from lexigraph.plans import jobs as J
from lexigraph.plans.build import build_files
from lexigraph.sources.lines import read_line_files
from lexigraph.sources.triples import load_triples
from tests.compare import DUMPS


def line(s: str, p: str, o: str) -> str:
    return f"{s if s.startswith('_') else f'<{s}>'} <{p}> {o} ."


def test_clashing_and_missing_statements(spark, tmp_path):
    lines = [line(e, C.RDF_TYPE, f"<{C.LEXICAL_ENTRY}>") for e in ("e:1", "e:2", "e:3", "e:none")]
    lines += [line(e, C.CANONICAL_FORM, f"<{f}>") for e, f in (("e:1", "f:1"), ("e:2", "f:2"), ("e:3", "f:3"), ("e:untyped", "f:1"))]
    lines += [line(f, C.WRITTEN_REP, f'"{w}"@xx') for f, w in (("f:1", "one"), ("f:1", 'o\\"ne'), ("f:2", "two"), ("f:3", "three"))]
    lines += [line(e, C.SENSE, f"<{s}>") for e, s in (("e:1", "s:1"), ("e:2", "s:2"), ("e:untyped", "s:lost"))]
    lines += [line("s:1", C.REFERENCE, "<r:b>"), line("s:1", C.REFERENCE, "<r:a>"), line("s:1", C.SUBJECT, '"topic"@xx'),
              line("s:1", C.SYNONYM, "<s:2>"), line("s:2", C.SYNONYM, "<s:1>"), line("s:2", C.SYNONYM, "<s:2>"), line("s:2", C.SYNONYM, "<s:gone>")]
    for record, n in (("_:a", 12), ("_:b", 12), ("_:c", 3)):
        lines += [line("s:1", C.FREQUENCY, record), line(record, C.RDF_VALUE, f'"{n}"^^<{C.XSD_INT}>')]
    (tmp_path / "lexicon.nt").write_text("\n".join(lines[::-1] + lines))
    got = {(r.word, r.sense): tuple(r)[2:] for r in J.read_lexicon(spark, str(tmp_path / "lexicon.nt")).collect()}
    of_one = (["r:a", "r:b"], ["topic"], [3, 12, 12], ["two"])
    assert got == {("one", "s:1"): of_one, ('o"ne', "s:1"): of_one, ("two", "s:2"): ([], [], [], ['o"ne', "one"]), ("three", None): ([], [], [], [])}
    (tmp_path / "empty.nt").write_text("")
    assert J.read_lexicon(spark, str(tmp_path / "empty.nt")).count() == 0


def test_a_whole_build_reads_back(spark, sf0001, tmp_path):
    paths = {}
    for role, table in zip(("labels", "redirects", "disambiguations", "textlinks"), DUMPS):
        paths[role] = str(tmp_path / role)
        spark.read.parquet(f"{sf0001}/{table}.parquet").select("line").write.text(paths[role])
    build_files(spark, str(tmp_path / "out"), C.DEFAULT_CONFIG, str(tmp_path / "work"), **paths)
    merged = str(tmp_path / "out" / "xx" / "all_merged.nt")
    said = defaultdict(set)
    for t in load_triples(read_line_files(spark, merged), keep=[]).collect():
        said[t.p, t.s].add(t.o)
    words = {e: {w for f in said[C.CANONICAL_FORM, e] for w in said[C.WRITTEN_REP, f]}
             for p, e in list(said) if p == C.RDF_TYPE and C.LEXICAL_ENTRY in said[p, e]}
    of_sense = defaultdict(set)
    for e, found in words.items():
        for s in said[C.SENSE, e]:
            of_sense[s] |= found
    want = {(w, s, *(tuple(sorted(said[p, s])) for p in (C.REFERENCE, C.SUBJECT)),
             tuple(sorted(int(n) for r in said[C.FREQUENCY, s] for n in said[C.RDF_VALUE, r])),
             tuple(sorted({x for o in said[C.SYNONYM, s] for x in of_sense.get(o, ())} - {w})))
            for s, found in list(of_sense.items()) for w in found}
    rows = J.read_lexicon(spark, merged).collect()
    got = {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in rows if r.sense}
    assert got == want and len(rows) - len(got) == len({r.word for r in rows if not r.sense})
