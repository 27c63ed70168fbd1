"""Dumps kept as trees of compressed text files, and odd terms inside them (all lines are made up)."""

from __future__ import annotations

import bz2
import gzip

import pytest

from lexigraph.config import DEFAULT_CONFIG
from lexigraph.functions.text import iri_label
from lexigraph.plans import expected_sql
from lexigraph.plans.build import build_files
from lexigraph.sources.lines import scan_line_tree
from lexigraph.sources.triples import load_triples, quarantine
from tests.compare import DUMPS, diff, duck_rows, spark_rows


def test_tree_keeps_characters_and_numbers(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "p+q.nt.gz").write_bytes(gzip.compress("one\rtwo\r\n\nthree".encode()))
    (tmp_path / "z%41.nt.bz2").write_bytes(bz2.compress("é\n".encode()))
    rows = scan_line_tree(spark, str(tmp_path)).collect()
    assert {(r["src_file"], r["line_no"], r["line"]) for r in rows} == {
        ("a b/p+q.nt.gz", 1, "one\rtwo\r"), ("a b/p+q.nt.gz", 2, ""), ("a b/p+q.nt.gz", 3, "three"), ("z%41.nt.bz2", 1, "é")}
    assert len({r["line_id"] for r in rows}) == 4


def test_tree_feeds_the_loader(spark, tmp_path):
    lines = ['<http://a/x> <http://p> "\\uD83D\\uDE00" .', "_:a:b <http://p> <http://a/y> .", '<http://a/x> <http://p> "\\uD83D" .']
    (tmp_path / "d.nt").write_text("\n".join(lines))
    dump = scan_line_tree(spark, str(tmp_path))
    assert {(r["s"], r["o"]) for r in load_triples(dump).collect()} == {("http://a/x", "\U0001F600"), ("_:a:b", "http://a/y")}
    assert [r["line"] for r in quarantine(dump, "d").collect()] == lines[2:]


def test_text_that_cannot_be_decoded_stays(spark):
    rows = spark.createDataFrame([("http://a/x%FF_a",), ("http://a/%C3%A9_b",), ("http://a/%EF%BF%BD",), ("http://a/%zz",)], "i string")
    assert [r[0] for r in rows.select(iri_label("i")).collect()] == ["x%FF a", "é b", "\ufffd", "%zz"]


ROLES = ("labels", "redirects", "disambiguations", "textlinks")


def test_build_from_files(spark, sf0001, tmp_path):
    packers = {".nt": bytes, ".nt.gz": gzip.compress, ".nt.bz2": bz2.compress}
    paths = {}
    for role, table in zip(ROLES, DUMPS):
        lines = [r.line for r in spark.read.parquet(f"{sf0001}/{table}.parquet").select("line").collect()]
        for k, (suffix, packed) in enumerate(packers.items()):
            path = tmp_path / role / f"part {k}" / f"lines{suffix}"
            path.parent.mkdir(parents=True)
            path.write_bytes(packed("\n".join(lines[k::3]).encode()))
        paths[role] = str(tmp_path / role)
    out = tmp_path / "out"
    (out / "xx").mkdir(parents=True)
    (out / "xx" / "textlinks_syn.nt").write_text("of an earlier run\n")
    found = build_files(spark, str(out), DEFAULT_CONFIG.with_filter(True), str(tmp_path / "work"), **paths)
    got, want = spark_rows(found), duck_rows(expected_sql.LEXICON_FILES_SQL, sf0001, found.columns)
    assert got == want, diff(got, want)
    assert sorted(p.name for p in (out / "xx").iterdir() if p.suffix == ".nt") == sorted({r[0] for r in want})
    assert all(p.is_file() for p in (out / "xx").iterdir())


@pytest.mark.parametrize(("given", "names"), [({"labels"}, {"labels_lex_entries.nt", "all_merged.nt"}), ({"redirects", "textlinks"}, {"textlinks_polysem.nt", "textlinks_syn.nt", "all_merged.nt"}), ({"textlinks"}, set())])
def test_lexicons_without_their_dumps_are_left_out(spark, tmp_path, given, names):
    (tmp_path / "d.nt").write_text(
        '<http://a/x> <http://vocab.example/nif#anchorOf> "w" .\n<http://a/x> <http://vocab.example/its#identRef> <http://a/y> .\n')
    found = build_files(spark, str(tmp_path / "out"), DEFAULT_CONFIG, str(tmp_path / "work"), **{role: str(tmp_path / "d.nt") for role in given})
    assert {r.file for r in found.collect()} == names
