"""Loading raw N-Triples lines: what is kept, what is quarantined, and the export law."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexigraph.operators.graph import export_lines
from lexigraph.sources.triples import load_triples, quarantine
from tests.dumps import LABEL, RES, dump

X = RES + "X"
XSD_INT = "http://www.w3.org/2001/XMLSchema#int"

# Made-up lines covering the grammar; each maps to its expected triple or None.
CASES = [
    (f'<{X}> <{LABEL}> "hello"@xx .', (X, LABEL, "hello", "literal", "xx", None)),
    (f'<{X}> <{LABEL}> "007"^^<{XSD_INT}> .', (X, LABEL, "007", "literal", None, XSD_INT)),
    (f"<{X}> <{LABEL}> <{RES}Y> .", (X, LABEL, RES + "Y", "iri", None, None)),
    (f'_:b1 <{LABEL}> "x" .', ("_:b1", LABEL, "x", "literal", None, None)),
    (f"<{X}> <{LABEL}> _:n2 .", (X, LABEL, "_:n2", "bnode", None, None)),
    (f'  <{X}>\t<{LABEL}>\t"tabs"@xx-Latn .  ', (X, LABEL, "tabs", "literal", "xx-Latn", None)),
    (f'<{X}> <{LABEL}> "x" . # trailing comment', (X, LABEL, "x", "literal", None, None)),
    (f'<{X}> <{LABEL}> "x".', (X, LABEL, "x", "literal", None, None)),
    (f'<{X}> <{LABEL}> "a\\"b\\\\nc\\u00E9\\U0001F600\\t" .', (X, LABEL, 'a"b\\ncé\U0001F600\t', "literal", None, None)),
    (f'<{RES}Café> <{LABEL}> "Café"@XX .', (RES + "Café", LABEL, "Café", "literal", "XX", None)),
    ("", None),
    ("   \t ", None),
    ("# a comment line", None),
    (f'<{X}> <{LABEL}> "cut off', None),
    (f'<{X}> <{LABEL}> "no dot"', None),
    (f'<{X}> <{LABEL}> "a" . <{X}> <{LABEL}> "b" .', None),
    (f'<{RES}A B> <{LABEL}> "space in IRI" .', None),
    (f'<{X}> <{LABEL}> "bad \\q escape" .', None),
    (f'<{X}> <{LABEL}> "\\U0011FFFF" .', None),
    (f'"literal" <{LABEL}> "as subject" .', None),
    (f'<{X}> "p" "literal predicate" .', None),
]


def test_loader_keeps_exactly_the_valid_statements(spark):
    df = dump(spark, [line for line, _ in CASES])
    got = {r["line_id"]: tuple(r)[1:] for r in load_triples(df).collect()}
    for i, (line, want) in enumerate(CASES, start=1):
        assert got.get(i) == want, line


def test_quarantine_accounts_for_every_dropped_line(spark):
    df = dump(spark, [line for line, _ in CASES])
    q = {r["line_id"]: r["reason"] for r in quarantine(df, "label_dump").collect()}
    kept = {r["line_id"] for r in load_triples(df).collect()}
    assert not (set(q) & kept)
    assert set(q) | kept == set(range(1, len(CASES) + 1))
    assert q[11] == "blank" and q[12] == "blank" and q[13] == "comment"
    assert {q[i] for i in range(14, 22)} == {"malformed"}


def test_long_literal_does_not_overflow(spark):
    text = "ab\\\"c " * 40000
    df = dump(spark, [f'<{X}> <{LABEL}> "{text}"@xx .'])
    (o,) = [r["o"] for r in load_triples(df).collect()]
    assert len(o) == 5 * 40000 and o.startswith('ab"c ')


def test_repeated_lines_are_kept(spark):
    line = f'<{X}> <{LABEL}> "same"@xx .'
    assert load_triples(dump(spark, [line, line, line])).count() == 3


literal_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(literal_text, min_size=1, max_size=8))
def test_export_then_load_is_identity(spark, texts):
    rows = [(i, X, LABEL, t, "literal", "xx" if i % 2 else None, None) for i, t in enumerate(texts)]
    triples = spark.createDataFrame(
        rows, "line_id bigint, s string, p string, o string, o_kind string, o_lang string, o_datatype string")
    lines = export_lines(triples, keep=["line_id"]).withColumnRenamed("line", "line")
    again = load_triples(lines.select("line_id", F.col("line")))
    assert sorted(map(tuple, again.collect())) == sorted(rows)


def test_ingest_report_counts_every_line_once(spark, tmp_path):
    from lexigraph.plans import jobs as J
    from tests.dumps import REDIRECTS, write_folder
    root = str(tmp_path / "dumps")
    good = f'<{X}> <{LABEL}> "x"@xx .'
    # made-up dumps: repeated, blank, comment and broken lines; one dump has no valid line at all
    write_folder(spark, root,
                 label_dump=[good, good, "", "# note", f'<{X}> <{LABEL}> "cut'],
                 redirect_dump=[f"<{X}> <{REDIRECTS}> <{RES}Y> .", "   "],
                 disambig_dump=["# only a comment", "garbage"],
                 textlink_dump=[])
    got = {r["dump"]: tuple(r)[2:] for r in J.ingest_dumps(spark, root).collect()}
    assert got == {"label_dump": (5, 2, 1, 1, 1, 1),
                   "redirect_dump": (2, 1, 1, 1, 0, 0),
                   "disambig_dump": (2, 0, 0, 0, 1, 1)}
