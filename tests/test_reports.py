"""Documents for readers: Turtle written out in full, and samples of the stored lines."""

from __future__ import annotations

import os

from lexigraph.config import DEFAULT_CONFIG, LEXICAL_SENSE, RDF_TYPE, REFERENCE, SYNONYM, WRITTEN_REP
from lexigraph.operators.documents import turtle_documents
from lexigraph.operators.graph import TRIPLE
from lexigraph.plans import jobs as J


def test_turtle_document(spark):
    lex = DEFAULT_CONFIG.lex_ns
    rows = [("g", lex + "ls_a", RDF_TYPE, LEXICAL_SENSE, "iri", None, None), ("g", lex + "ls_a", RDF_TYPE, LEXICAL_SENSE, "iri", None, None),
            ("g", lex + "ls_a", SYNONYM, lex + "ls_c", "iri", None, None), ("g", lex + "ls_a", SYNONYM, lex + "ls_b-c", "iri", None, None),
            ("g", lex + "cf_a", WRITTEN_REP, 'say "a"\n', "literal", "xx", None), ("g", "_:x", REFERENCE, "http://a/b", "iri", None, None)]
    doc = turtle_documents(spark.createDataFrame(rows, "group_key string, " + ", ".join(f"{c} string" for c in TRIPLE)), DEFAULT_CONFIG).first()
    assert doc.n_triples == 5
    assert doc.document == """@prefix ontolex: <http://www.w3.org/ns/lemon/ontolex#> .
@prefix lexinfo: <http://www.lexinfo.net/ontology/2.0/lexinfo#> .
@prefix lex: <https://lex.example/xx/> .
@prefix dct: <http://purl.org/dc/terms/> .
@prefix frac: <http://www.w3.org/nl/lemon/frac#> .

_:x ontolex:reference <http://a/b> .

lex:cf_a ontolex:writtenRep "say \\"a\\"\\n"@xx .

lex:ls_a a ontolex:LexicalSense ;
    lexinfo:synonym <https://lex.example/xx/ls_b-c> , lex:ls_c .
"""


def test_report_shows_stored_lines(spark, sf0001):
    report = J.example_report(spark, sf0001).collect()
    assert {(r.lexicon, r.side) for r in report} >= {("labels_lex_entries", "input"), ("textlinks", "input"), ("labels_lex_entries", "output"), ("redirects_syn", "output")}
    stored = {r.line.strip() for t in J.DUMPS for r in spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).select("line").collect()}
    assert all(line in stored for r in report if r.side == "input" for line in r.document.split("\n"))
    assert all(r.document.startswith("@prefix") for r in report if r.side == "output")
