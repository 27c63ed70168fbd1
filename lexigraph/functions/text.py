"""String rules of the lexicon as Spark column expressions.

All of them stay inside the JVM (built-in functions, whole-stage codegen); the few
that need higher-order functions are guarded by ``when`` so that only the rare rows
that need them leave the generated code path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Java's String.trim removes: U+0000 to U+0020.
JTRIM_CHARS = "".join(chr(c) for c in range(0x21))

# A bracketed part: shortest non-empty text between "(" and ")".  `(?d)` makes "."
# stop only at "\n", the usual line-terminator convention of regular expressions.
BRACKETS = r"(?d)\((.+?)\)"

# White-space characters that become "_" in minted identifiers.
SLUG_SPACES = " \t\n\u000b\u000c\r"

# Characters that may not appear raw in a minted IRI.
UNSAFE_CLASS = r"[\x00-\x1F\x7F<>\"{}|\\^`\[\]]"
NEEDS_ESCAPE = UNSAFE_CLASS + r"|%(?![0-9A-Fa-f]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jtrim(c: Column | str) -> Column:
    """Remove characters U+0000-U+0020 at both ends (other Unicode spaces stay)."""
    return F.btrim(_col(c), F.lit(JTRIM_CHARS))


def headword(c: Column | str) -> Column:
    """Delete every bracketed part, then jtrim; inner double spaces stay."""
    return jtrim(F.regexp_replace(_col(c), BRACKETS, ""))


def qualifier(c: Column | str) -> Column:
    """Text of the first bracketed part, untrimmed, or NULL."""
    return F.nullif(F.regexp_extract(_col(c), BRACKETS, 1), F.lit(""))


def iri_label(c: Column | str) -> Column:
    """Readable label of an IRI: last path segment without query or fragment,
    form-decoded as UTF-8 (the raw segment when decoding fails), "_" to space."""
    seg = F.regexp_extract(F.substring_index(_col(c), "/", -1), r"^[^?#]*", 0)
    plain = F.try_url_decode(seg)
    # Bytes that are no UTF-8 decode to the replacement character instead of failing.
    broken = plain.contains("\ufffd") & ~seg.rlike("(?i)\ufffd|%EF%BF%BD")
    return F.translate(F.when(plain.isNull() | broken, seg).otherwise(plain), "_", " ")


def slug(c: Column | str) -> Column:
    """Local name of a minted IRI.

    White space becomes "_".  When the text then holds an unsafe character or a
    "%" that does not start a percent escape, every unsafe character and every "%"
    is percent-encoded; otherwise the text is left as it is.
    """
    spaced = F.translate(_col(c), SLUG_SPACES, "_" * len(SLUG_SPACES))
    encoded = F.array_join(
        F.transform(
            F.split(spaced, ""),
            lambda ch: F.when(
                ch.rlike(r"^(?:" + UNSAFE_CLASS + r"|%)$"),
                F.concat(F.lit("%"), F.upper(F.hex(ch))),
            ).otherwise(ch),
        ),
        "",
    )
    return F.when(spaced.rlike(NEEDS_ESCAPE), encoded).otherwise(spaced)


def entry_iri(lex_ns: str, word: Column | str) -> Column:
    """LE(w): the lexical entry of a word."""
    return F.concat(F.lit(lex_ns + "le_"), slug(word))


def form_iri(lex_ns: str, word: Column | str) -> Column:
    """CF(w): the canonical form of a word."""
    return F.concat(F.lit(lex_ns + "cf_"), slug(word))


def sense_iri(lex_ns: str, word: Column | str, sense_no: Column | int = 1) -> Column:
    """LS(w, n): the n-th sense of a word; the number is part of the slugged text."""
    n = F.lit(sense_no) if isinstance(sense_no, int) else sense_no
    return F.concat(
        F.lit(lex_ns + "ls_"),
        slug(F.concat(_col(word), F.lit("_sense"), n.cast("string"))),
    )
