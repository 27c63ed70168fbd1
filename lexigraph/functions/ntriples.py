"""N-Triples terms as Spark column expressions: line grammar, unescaping, rendering.

A line is ``S P O .`` with an optional ``#`` comment.  Parsing splits the trimmed
line at the first two runs of blanks (subjects and predicates never contain one),
checks the two short head terms with small patterns, and matches the object part
with one anchored pattern.  All further extraction is plain substring arithmetic.

The literal body pattern uses possessive quantifiers, so a literal of any length is
matched without backtracking (the alternation form recurses per character and
overflows the stack on long literals).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# IRI body: no space, control character or any of <>"{}|^`\ .
IRI_BODY = r'[^\x00-\x20<>"{}|^`\\]*+'
IRI = "<" + IRI_BODY + ">"

_PN_START = r"\p{L}\p{N}_:"
_PN_CHARS = _PN_START + r"\-\u00B7\u0300-\u036F\u203F\u2040"
BNODE = "_:[" + _PN_START + "](?:[" + _PN_CHARS + ".]*[" + _PN_CHARS + "])?"

# Escapes allowed in literals.  Code points above U+10FFFF and lone UTF-16 surrogate
# halves are not characters, so such escapes make the line malformed; a high half
# followed by a low one stands for one character.
ECHAR = r"""\\[tbnrf"'\\]"""
SURROGATES = r"\\u[dD][89abAB][0-9A-Fa-f]{2}\\u[dD][c-fC-F][0-9A-Fa-f]{2}"
UCHAR4 = r"\\u(?![dD][89a-fA-F])[0-9A-Fa-f]{4}|" + SURROGATES
UCHAR8 = r"\\U(?!0000[dD][89a-fA-F])(?:000[0-9A-Fa-f]{5}|0010[0-9A-Fa-f]{4})"
LITERAL_BODY = (
    r'[^"\\\n\r]*+(?:(?:' + ECHAR + "|" + UCHAR4 + "|" + UCHAR8 + r')[^"\\\n\r]*+)*+'
)
LANG_TAG = r"[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
LITERAL = '"' + LITERAL_BODY + '"(?:@' + LANG_TAG + r"|\^\^" + IRI + ")?"

OBJECT = "(?:" + IRI + "|" + BNODE + "|" + LITERAL + ")"

# The part after the predicate: object, optional blanks, the final dot, and an
# optional comment.  `\z` is the true end of the text.
OBJECT_PART = r"(?s)\A(" + OBJECT + r")[ \t]*+\.(?:[ \t]*+#.*)?\z"
SUBJECT_TERM = r"\A(?:" + IRI + "|" + BNODE + r")\z"
PREDICATE_TERM = r"\A" + IRI + r"\z"

# Tokens of an escaped literal body: an escape, or a run of plain text.
UNESCAPE_TOKENS = SURROGATES + r"|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\.|[^\\]++"

_SIMPLE_ESCAPES = {
    "t": "\t",
    "b": "\b",
    "n": "\n",
    "r": "\r",
    "f": "\f",
    '"': '"',
    "'": "'",
    "\\": "\\",
}


def _unescape_token(tok: Column) -> Column:
    code_point = F.decode(F.unhex(F.lpad(F.substring(tok, 3, 8), 8, "0")), "UTF-32")
    pair = F.decode(F.unhex(F.replace(tok, F.lit("\\u"), F.lit(""))), "UTF-16BE")
    out = F.when(~tok.startswith("\\"), tok).when(F.length(tok) == 12, pair)
    out = out.when(tok.startswith("\\u") | tok.startswith("\\U"), code_point)
    for k, v in _SIMPLE_ESCAPES.items():
        out = out.when(tok == "\\" + k, F.lit(v))
    return out


def unescape_literal(body: Column) -> Column:
    """Unescape a validated literal body in one pass, so ``\\\\n`` stays a
    backslash followed by ``n``.  Rows without a backslash pass unchanged."""
    tokens = F.regexp_extract_all(body, F.lit(UNESCAPE_TOKENS), 0)
    decoded = F.array_join(F.transform(tokens, _unescape_token), "")
    return F.when(body.contains("\\"), decoded).otherwise(body)


def escape_literal(text: Column) -> Column:
    """Escape literal text for output: backslash first, then quote, newline,
    carriage return and tab; all other text stays raw UTF-8."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def render_object(o: Column, kind: Column, lang: Column, datatype: Column) -> Column:
    """The object term as written in a line."""
    literal = F.concat(
        F.lit('"'),
        escape_literal(o),
        F.lit('"'),
        F.when(lang.isNotNull(), F.concat(F.lit("@"), lang))
        .when(datatype.isNotNull(), F.concat(F.lit("^^<"), datatype, F.lit(">")))
        .otherwise(F.lit("")),
    )
    return (
        F.when(kind == "iri", F.concat(F.lit("<"), o, F.lit(">")))
        .when(kind == "bnode", o)
        .otherwise(literal)
    )


def render_node(v: Column) -> Column:
    """A subject or predicate term: blank nodes as stored, IRIs in brackets."""
    return F.when(v.startswith("_:"), v).otherwise(F.concat(F.lit("<"), v, F.lit(">")))


def render_line(s: Column, p: Column, o: Column, kind: Column, lang: Column,
                datatype: Column) -> Column:
    """One N-Triples line ``S P O .`` with single spaces."""
    return F.concat_ws(
        " ", render_node(s), render_node(p), render_object(o, kind, lang, datatype), F.lit(".")
    )
