"""String rules of the lexicon: headwords, qualifiers, IRI labels, minted slugs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexigraph.functions.text import headword, iri_label, jtrim, qualifier, sense_iri, slug

R = "http://kb.example/resource/"


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, head, qual", [
    ("a (b) c (d)", "a  c", "b"),
    ("a (b (c))", "a )", "b (c"),
    ("a ()", "a ()", None),
    ("(x)", "", "x"),
    ("plain", "plain", None),
    ("Samba (software)", "Samba", "software"),
    ("\t Mercury (planet) ", "Mercury", "planet"),
])
def test_headword_and_qualifier(spark, text, head, qual):
    assert _one(spark, headword, text) == head
    assert _one(spark, qualifier, text) == qual


def test_jtrim_removes_control_characters_only(spark):
    assert _one(spark, jtrim, "\x00\t a b \r\n\x1f") == "a b"
    # U+00A0 is not below U+0021, so it stays, as with Java's String.trim.
    assert _one(spark, jtrim, " x ") == " x "


@pytest.mark.parametrize("iri, text", [
    (R + "Caf%C3%A9", "Café"),
    (R + "AC/DC", "DC"),
    (R + "C++", "C  "),
    (R + "Who?_x", "Who"),
    (R + "A%5FB", "A B"),
    (R + "100%", "100%"),
    (R + "Frag#ment", "Frag"),
    (R + "Žito_(grain)", "Žito (grain)"),
])
def test_iri_label(spark, iri, text):
    assert _one(spark, iri_label, iri) == text


@pytest.mark.parametrize("text, out", [
    ("a  b", "a__b"),
    ('12" nail', "12%22_nail"),
    ('50% "x"', "50%25_%22x%22"),
    ("a%20b", "a%20b"),
    ("C#", "C#"),
    ("AC/DC", "AC/DC"),
    ("tab\there", "tab_here"),
    ("a{b}", "a%7Bb%7D"),
    ("žito [x]", "žito_%5Bx%5D"),
])
def test_slug(spark, text, out):
    assert _one(spark, slug, text) == out


def test_sense_iri_numbers_inside_the_slug(spark):
    got = spark.createDataFrame([("a b", 3)], "w string, n int").select(
        sense_iri("https://lex.example/xx/", F.col("w"), F.col("n")).alias("s")).first()["s"]
    assert got == "https://lex.example/xx/ls_a_b_sense3"
