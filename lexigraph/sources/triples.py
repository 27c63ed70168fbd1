"""Load raw N-Triples dump lines into the triple table, and keep the rejects aside.

The loader is a narrow projection: no shuffle, one pass of the line pattern per
row, column pruning down to the raw ``line`` and ``line_id`` columns.  Lines are
judged alone, so partitions of any size and any order give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import ntriples as nt
from ..functions.text import jtrim

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "o_lang", "o_datatype"]


def parse_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None,
                with_validity: bool = False) -> DataFrame:
    """Parse raw lines; keep only well-formed single statements.

    Returns ``keep`` columns followed by s, p, o, o_kind, o_lang, o_datatype.  With
    ``with_validity`` every input row is returned with ``trimmed`` and ``valid``
    columns instead, for callers that also classify the rejects.
    """
    keep = list(keep if keep is not None else ["line_id"])
    df = lines.select(*keep, jtrim(F.col(line_col)).alias("__trimmed"))
    parts = F.split(F.col("__trimmed"), r"[ \t]+", 3)
    df = df.select(
        *keep,
        "__trimmed",
        F.get(parts, 0).alias("__s_tok"),
        F.get(parts, 1).alias("__p_tok"),
        F.regexp_extract(F.coalesce(F.get(parts, 2), F.lit("")), nt.OBJECT_PART, 1).alias("__obj"),
    )
    s_tok, p_tok, obj = F.col("__s_tok"), F.col("__p_tok"), F.col("__obj")
    valid = F.coalesce(
        (obj != "") & s_tok.rlike(nt.SUBJECT_TERM) & p_tok.rlike(nt.PREDICATE_TERM),
        F.lit(False),
    )
    first = F.substring(obj, 1, 1)
    kind = F.when(first == "<", "iri").when(first == "_", "bnode").otherwise("literal")
    suffix = F.substring_index(obj, '"', -1)
    body = F.expr("substring(__obj, 2, length(__obj) - length(substring_index(__obj, '\"', -1)) - 2)")
    inner = F.expr("substring(__obj, 2, length(__obj) - 2)")
    s = F.when(s_tok.startswith("<"), F.expr("substring(__s_tok, 2, length(__s_tok) - 2)")).otherwise(s_tok)
    p = F.expr("substring(__p_tok, 2, length(__p_tok) - 2)")
    o = (
        F.when(kind == "iri", inner)
        .when(kind == "bnode", obj)
        .otherwise(nt.unescape_literal(body))
    )
    lang = F.when((kind == "literal") & suffix.startswith("@"), F.substring(suffix, 2, 1 << 30))
    datatype = F.when(
        (kind == "literal") & suffix.startswith("^^"),
        F.expr("substring(substring_index(__obj, '\"', -1), 4, length(substring_index(__obj, '\"', -1)) - 4)"),
    )
    terms = [
        F.when(valid, s).alias("s"),
        F.when(valid, p).alias("p"),
        F.when(valid, o).alias("o"),
        F.when(valid, kind).alias("o_kind"),
        F.when(valid, lang).alias("o_lang"),
        F.when(valid, datatype).alias("o_datatype"),
    ]
    # The parsed terms leave through a one-row generator.  Filters on its output
    # (validity here, predicates in callers) cannot be pushed below a generator,
    # so the optimizer does not copy the parse into every filter: each line is
    # parsed exactly once.
    parsed = df.select(*keep, F.inline(F.array(F.struct(
        F.col("__trimmed").alias("trimmed"), valid.alias("valid"), *terms))))
    if with_validity:
        return parsed
    return parsed.where(F.col("valid")).select(*keep, *TRIPLE_COLUMNS)


def load_triples(dump: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Triple table of a raw dump: one row per well-formed statement line, repeats
    kept.  Columns: ``keep`` (default line_id), s, p, o, o_kind, o_lang, o_datatype."""
    return parse_lines(dump, keep=keep)


def reject_reason(trimmed: Column) -> Column:
    """Why a rejected line was dropped: blank, comment or malformed."""
    return (
        F.when(trimmed == "", "blank")
        .when(trimmed.startswith("#"), "comment")
        .otherwise("malformed")
    )


def classify_lines(dump: DataFrame, keep: list[str]) -> DataFrame:
    """Every input row with its triple terms (NULL when rejected) and a ``reason``
    column that is NULL for kept lines."""
    parsed = parse_lines(dump, keep=keep, with_validity=True)
    return parsed.withColumn(
        "reason", F.when(~F.col("valid"), reject_reason(F.col("trimmed")))
    ).drop("trimmed")


def quarantine(dump: DataFrame, dump_name: str) -> DataFrame:
    """The lines the loader drops, with the reason, tagged with the dump name."""
    keep = ["line_id", "src_file", "line_no", "line"]
    classified = classify_lines(dump, keep=keep)
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(dump_name).alias("dump"), *keep, "reason"
    )
