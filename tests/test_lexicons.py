"""The five lexicons on hand-made dumps: worked examples and odd inputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lexigraph import config as V
from lexigraph.config import LexConfig
from lexigraph.operators import anchors as A
from lexigraph.operators import graph as G
from lexigraph.operators import ontolex as O
from lexigraph.plans import build
from lexigraph.plans import lexicons as X
from lexigraph.sources import sinks
from tests.dumps import RES, disambiguates, dump, label, mention_lines, redirect, uses

MK = LexConfig(lang="mk")
NS = MK.lex_ns


def triples(df):
    return {(r["s"], r["p"], r["o"]) for r in df.collect()}


# --- worked examples ---------------------------------------------------------------------

def test_label_lexicon_one_entry_one_sense(spark):
    labels = dump(spark, [label("Бенцов_автомобил", "Бенцов автомобил", "mk")])
    t = triples(X.label_lexicon_triples(labels, MK))
    le, cf, ls = NS + "le_Бенцов_автомобил", NS + "cf_Бенцов_автомобил", NS + "ls_Бенцов_автомобил_sense1"
    assert t == {
        (le, V.RDF_TYPE, V.LEXICAL_ENTRY), (le, V.CANONICAL_FORM, cf),
        (cf, V.WRITTEN_REP, "Бенцов автомобил"), (le, V.SENSE, ls),
        (ls, V.RDF_TYPE, V.LEXICAL_SENSE), (ls, V.REFERENCE, RES + "Бенцов_автомобил"),
    }


def test_disambiguation_page_owns_three_senses(spark):
    names = ["Самба", "Самба_(софтвер)", "Самба_(танц)"]
    page = "Самба_(појаснување)"
    labels = dump(spark, [label(n, n.replace("_", " "), "mk") for n in names + [page]])
    dis = dump(spark, [disambiguates(page, n) for n in names])
    t = triples(X.disambiguation_triples(dis, labels, MK))
    assert len(t) == 14
    senses = {o for s, p, o in t if s == NS + "le_Самба" and p == V.SENSE}
    assert senses == {NS + "ls_Самба_sense1", NS + "ls_Самба_(софтвер)_sense1", NS + "ls_Самба_(танц)_sense1"}
    topics = {o for _, p, o in t if p == V.SUBJECT}
    assert topics == {"софтвер", "танц"}


def test_redirect_synonym_set_of_four_words(spark):
    aliases = ["Алфонсо_ди_Борџија", "Папа_Каликстиј_III", "Папа_Каликстус_III"]
    target = "Папа_Каликст_III"
    labels = dump(spark, [label(n, n.replace("_", " "), "mk") for n in aliases + [target]])
    reds = dump(spark, [redirect(a, target) for a in aliases])
    t = triples(X.redirect_synonym_triples(reds, labels, MK))
    assert len(t) == 36
    syn = [(s, o) for s, p, o in t if p == V.SYNONYM]
    assert len(syn) == 12 and all(s != o for s, o in syn)
    assert not [1 for _, p, _ in t if p == V.FREQUENCY]


def test_anchor_synonyms_with_counts_and_filter(spark):
    lines = uses("БМВ", "БМВ", 18, 0) + uses("BMW", "БМВ", 1, 100)
    tl = dump(spark, lines)
    t = triples(O.emit_synsets(X.textlinks_synonyms(tl, MK), MK))
    assert len(t) == 22
    values = sorted(o for _, p, o in t if p == V.RDF_VALUE)
    assert values == ["1", "18"]
    on = MK.with_filter(True)
    assert len(triples(O.emit_synsets(X.textlinks_synonyms(tl, on), on))) == 10


def test_anchor_polysemy_numbers_senses_by_target(spark):
    lines = (uses("житата", "Житарица", 1, 0) + uses("житата", "Житни_култури", 1, 10)
             + uses("житата", "Жито", 3, 20))
    tl = dump(spark, lines)
    empty = dump(spark, [])
    poly = X.textlinks_polysemy(tl, empty, MK)
    rows = sorted((r["sense_no"], r["target"], r["freq"]) for r in poly.collect())
    assert rows == [(1, RES + "Житарица", 1), (2, RES + "Житни_култури", 1), (3, RES + "Жито", 3)]
    assert len(triples(O.emit_polysemy(poly, MK))) == 24
    on = MK.with_filter(True)
    assert X.textlinks_polysemy(tl, empty, on).count() == 3


# --- odd behaviour -----------------------------------------------------------------------

def test_mention_takes_smallest_link_and_anchor(spark):
    s = f"<{RES}P?char=1,2>"
    lines = [f"{s} <{MK.link_predicate}> <{RES}B> .", f"{s} <{MK.link_predicate}> <{RES}A> .",
             f'{s} <{MK.anchor_predicate}> "y" .', f'{s} <{MK.anchor_predicate}> "x" .']
    t = X.textlink_tables(dump(spark, lines), MK)
    assert [(r["anchor"], r["link"]) for r in t.pairs.collect()] == [("x", RES + "A")]
    both = sorted((r["anchor"], r["link"]) for r in A.pair_mention_anchors(t.rows, t.pairs).collect())
    assert both == [("x", RES + "A"), ("y", RES + "A")]


def test_filter_keeps_floored_mean_and_never_empties_a_group(spark):
    counts = spark.createDataFrame(
        [("g1", "a", 3), ("g1", "b", 1), ("g1", "c", 1), ("g2", "a", 18), ("g2", "b", 1),
         ("g3", "a", -1), ("g3", "b", -1)], "anchor string, link string, freq bigint")
    kept = {(r["anchor"], r["link"]) for r in A.filter_unreliable(counts).collect()}
    assert kept == {("g1", "a"), ("g1", "b"), ("g1", "c"), ("g2", "a"), ("g3", "a"), ("g3", "b")}


def test_redirects_apply_one_hop_after_numbering(spark):
    tl = dump(spark, uses("w", "A", 2, 0) + uses("w", "B", 1, 10))
    reds = dump(spark, [redirect("A", "B"), redirect("B", "C")])
    rows = sorted((r["sense_no"], r["raw_target"], r["target"], r["freq"])
                  for r in X.textlinks_polysemy(tl, reds, MK).collect())
    assert rows == [(1, RES + "A", RES + "B", 2), (2, RES + "B", RES + "C", 1)]


def test_two_resources_with_one_label_share_a_sense_iri(spark):
    labels = dump(spark, [label("Bank_(river)", "bank"), label("Bank_(money)", "bank")])
    t = triples(X.label_lexicon_triples(labels, MK))
    refs = {o for s, p, o in t if s == NS + "ls_bank_sense1" and p == V.REFERENCE}
    assert refs == {RES + "Bank_(river)", RES + "Bank_(money)"}


def test_candidate_form_is_written_with_the_page_headword(spark):
    labels = dump(spark, [label("Mercury_(disambiguation)", "Mercury (disambiguation)"),
                          label("Quicksilver", "Quicksilver")])
    dis = dump(spark, [disambiguates("Mercury_(disambiguation)", "Quicksilver")])
    rows = X.disambiguation_polysemy(dis, labels, MK)
    t = triples(O.emit_disambiguations(rows, MK))
    assert (NS + "cf_Quicksilver", V.WRITTEN_REP, "Mercury") in t
    own = triples(O.emit_disambiguations(rows, MK, own_written_rep=True))
    assert (NS + "cf_Quicksilver", V.WRITTEN_REP, "Quicksilver") in own


def test_label_fan_out_uses_all_alias_labels_and_the_smallest_target_label(spark):
    labels = dump(spark, [label("A", "a1"), label("A", "a2"), label("T", "t1"), label("T", "t2")])
    reds = dump(spark, [redirect("A", "T")])
    words = sorted(r["word"] for r in X.redirect_synonyms(reds, labels).collect())
    assert words == ["a1", "a2", "t1"]


def test_unlinked_anchor_gets_an_entry_and_unanchored_link_nothing(spark):
    tl = dump(spark, mention_lines("1,2", "lonely", None) + mention_lines("3,4", None, "Nowhere"))
    poly = X.textlinks_polysemy(tl, dump(spark, []), MK)
    assert [(r["word"], r["sense_no"], r["target"]) for r in poly.collect()] == [("lonely", None, None)]
    assert len(triples(O.emit_polysemy(poly, MK))) == 3
    assert X.textlinks_synonyms(tl, MK).count() == 0


def test_repeated_label_line_repeats_its_graph_until_merged(spark, tmp_path):
    line = label("Twice", "twice")
    g = X.label_lexicon_triples(dump(spark, [line, line]), MK)
    assert g.count() == 12
    merged = G.merge_distinct([G.export_lines(g)])
    assert merged.count() == 6


def test_space_and_underscore_words_are_distinct_synonyms(spark):
    tl = dump(spark, uses("a b", "T", 1, 0) + uses("a_b", "T", 1, 10))
    t = triples(O.emit_synsets(X.textlinks_synonyms(tl, MK), MK))
    assert (NS + "ls_a_b_sense1", V.SYNONYM, NS + "ls_a_b_sense1") in t


def test_input_language_tag_is_replaced_by_the_run_tag(spark):
    g = X.label_lexicon_triples(dump(spark, [label("X", "x", "de")]), MK)
    tags = {r["o_lang"] for r in g.where(F.col("o_kind") == "literal").collect()}
    assert tags == {"mk"}


def test_write_twice_one_file_keeps_the_second_result(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="lexigraph-write-"), "out.nt")
    sinks.write_lines(spark.createDataFrame([("first",)], "line string"), path, one_file=True)
    second = spark.createDataFrame([(f"l{i}",) for i in range(50)], "line string").repartition(4)
    sinks.write_lines(second, path, one_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert sorted(r["line"] for r in sinks.read_lines(spark, path).collect()) == sorted(f"l{i}" for i in range(50))


def test_text_links_without_redirects_build_nothing(spark, caplog):
    dumps = X.Dumps(labels=dump(spark, [label("A", "a")]), textlinks=dump(spark, uses("a", "A", 1, 0)))
    with caplog.at_level("WARNING"):
        out = build.lexicon_triples(dumps, MK)
    assert set(out) == {"labels_lex_entries"}
    assert "without redirects" in caplog.text


def test_closure_resolution_follows_chains_and_merges_senses(spark, tmp_path):
    from lexigraph.plans import jobs as J
    from tests.dumps import write_folder
    d = write_folder(
        spark, str(tmp_path),
        # made-up dump: w links to A (x2), B and C; A -> B -> C is a chain, D <-> E a two-cycle
        textlink_dump=uses("w", "A", 2, 0) + uses("w", "B", 1, 10) + uses("w", "D", 1, 20) + uses("v", "Z", 1, 30),
        redirect_dump=[redirect("A", "B"), redirect("B", "C"), redirect("D", "E"), redirect("E", "D")])
    got = sorted((r["word"], r["target"], r["n_senses"], r["freq"], tuple(r["raw_targets"]))
                 for r in J.resolved_textlinks_polysem(spark, d).collect())
    assert got == [("v", RES + "Z", 1, 1, (RES + "Z",)),
                   ("w", RES + "C", 2, 3, (RES + "A", RES + "B")),
                   ("w", RES + "D", 1, 1, (RES + "D",))]


def test_label_languages_ignore_tag_case_and_accept_subtags(spark, tmp_path):
    from lexigraph.plans import jobs as J
    from tests.dumps import write_folder
    d = write_folder(spark, str(tmp_path), label_dump=[
        label("A", "a", "XX"), label("A", "a", "de"), label("B", "b", "xx-Latn"), label("C", "c", "de"),
        label("C", "c2", "en"), f'<{RES}D> <{V.RDF_TYPE}> "plain" .', f"<{RES}E> <{V.RDF_TYPE}> <{RES}F> ."])
    got = {r["resource"]: (r["labels"], r["tags"], r["in_run_language"])
           for r in J.label_language_report(spark, d).collect()}
    assert got == {RES + "A": (2, ["XX", "de"], True), RES + "B": (1, ["xx-Latn"], True),
                   RES + "C": (2, ["de", "en"], False), RES + "D": (1, [], True)}
