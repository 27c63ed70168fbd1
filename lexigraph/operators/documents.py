"""Render sub-graphs as whole documents: N-Triples or Turtle, one row per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as V
from ..config import LexConfig
from ..functions import ntriples as nt
from .graph import export_lines


def ntriples_documents(triples: DataFrame, group_key: str = "group_key") -> DataFrame:
    """One row per group: its distinct N-Triples lines, sorted, joined by newlines."""
    lines = export_lines(triples, keep=[group_key]).distinct()
    g = lines.groupBy(group_key).agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.array_join(F.array_sort(F.collect_list("line")), "\n").alias("document"),
    )
    return g.select(group_key, "n_triples", "document")


def _turtle_term(v: Column, prefixes: list[tuple[str, str]], is_predicate: bool = False) -> Column:
    """An IRI as a prefixed name when its local part is letters, digits and "_",
    else in brackets; blank nodes as stored; ``rdf:type`` as ``a``."""
    out = F.when(v.startswith("_:"), v)
    if is_predicate:
        out = out.when(v == V.RDF_TYPE, F.lit("a"))
    for name, ns in prefixes:
        local = F.substring(v, len(ns) + 1, 1 << 30)
        out = out.when(
            v.startswith(ns) & (F.length(v) > len(ns)) & local.rlike(r"^[\p{L}\p{N}_]+$"),
            F.concat(F.lit(name + ":"), local),
        )
    return out.otherwise(F.concat(F.lit("<"), v, F.lit(">")))


def turtle_documents(triples: DataFrame, cfg: LexConfig, group_key: str = "group_key") -> DataFrame:
    """One Turtle document per group: prefix lines, then one block per subject
    with its predicates and objects, everything sorted.  Three aggregations
    (by subject and predicate, by subject, by group) build it bottom-up."""
    prefixes = V.turtle_prefixes(cfg)
    header = "".join(f"@prefix {n}: <{ns}> .\n" for n, ns in prefixes)
    t = triples.select(group_key, *nt_cols()).distinct()
    obj = F.when(F.col("o_kind") == "literal",
                 nt.render_object(F.col("o"), F.col("o_kind"), F.col("o_lang"), F.col("o_datatype"))
                 ).otherwise(_turtle_term(F.col("o"), prefixes))
    t = t.select(group_key, _turtle_term(F.col("s"), prefixes).alias("ts"),
                 _turtle_term(F.col("p"), prefixes, True).alias("tp"), obj.alias("to"))
    by_pred = t.groupBy(group_key, "ts", "tp").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.array_sort(F.collect_list("to")), " , ").alias("objs"))
    by_subj = by_pred.groupBy(group_key, "ts").agg(
        F.sum("n").alias("n"),
        F.array_join(F.array_sort(F.collect_list(F.concat_ws(" ", "tp", "objs"))), " ;\n    ").alias("body"))
    docs = by_subj.groupBy(group_key).agg(
        F.sum("n").cast("bigint").alias("n_triples"),
        F.array_join(F.array_sort(F.collect_list(F.concat(F.col("ts"), F.lit(" "), F.col("body"), F.lit(" .")))),
                     "\n\n").alias("body"))
    return docs.select(group_key, "n_triples",
                       F.concat(F.lit(header + "\n"), F.col("body"), F.lit("\n")).alias("document"))


def nt_cols() -> list[str]:
    return ["s", "p", "o", "o_kind", "o_lang", "o_datatype"]
