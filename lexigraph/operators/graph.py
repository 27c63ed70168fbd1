"""Generic operations on triple tables: projections, splits, unions, groupings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import UNIT_SEP
from ..functions import ntriples as nt

TRIPLE = ["s", "p", "o", "o_kind", "o_lang", "o_datatype"]


def project_labels(triples: DataFrame) -> DataFrame:
    """(line_id, resource, label) for every statement with a literal object,
    whatever its predicate, tag or datatype."""
    return triples.where(F.col("o_kind") == "literal").select(
        "line_id", F.col("s").alias("resource"), F.col("o").alias("label")
    )


def project_edges(triples: DataFrame, source: str = "source", target: str = "target") -> DataFrame:
    """(line_id, source, target) for every statement with an IRI object."""
    return triples.where(F.col("o_kind") == "iri").select(
        "line_id", F.col("s").alias(source), F.col("o").alias(target)
    )


def split_by_predicate(triples: DataFrame, predicate: str) -> DataFrame:
    """Tag every statement ``match`` when its predicate equals ``predicate``,
    else ``rest``; both sides come from one scan."""
    side = F.when(F.col("p") == predicate, "match").otherwise("rest")
    return triples.select(side.alias("side"), "line_id", "s", "p", "o")


def union_triples(tables: dict[str, DataFrame]) -> DataFrame:
    """Concatenate triple tables, tagging each row with its table name; repeats kept."""
    tagged = [df.select(F.lit(name).alias("dump"), *df.columns) for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def merge_distinct(line_tables: list[DataFrame]) -> DataFrame:
    """Distinct union of several line tables (column ``line``); exact text identity."""
    merged = reduce(lambda a, b: a.unionByName(b), [t.select("line") for t in line_tables])
    return merged.distinct()


def group_by_subject(triples: DataFrame) -> DataFrame:
    """One row per subject with all its (p, o) statements, repeats kept, sorted.

    The statements of a subject are gathered by one hash shuffle on ``s``; the
    array is as large as the subject's statement count.
    """
    stmt = F.concat(F.col("p"), F.lit(UNIT_SEP), F.col("o"))
    return triples.groupBy("s").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_list(stmt)).alias("statements")
    )


def dedup_within_group(triples: DataFrame, group_key: str = "group_key") -> DataFrame:
    """Each group's triples as a set; a triple may still repeat across groups."""
    return triples.dropDuplicates([group_key, *TRIPLE])


def export_lines(triples: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Render each triple row as an N-Triples line (column ``line``)."""
    keep = keep or []
    line = nt.render_line(*(F.col(c) for c in TRIPLE))
    return triples.select(*keep, line.alias("line"))


def flatten_graphs(triples: DataFrame, group_key: str = "group_key") -> tuple[DataFrame, DataFrame]:
    """Collect each group's distinct triples into one row of sorted lines, and
    expand that form again.  Returns (collected, expanded)."""
    lines = export_lines(triples, keep=[group_key])
    collected = lines.groupBy(group_key).agg(
        F.array_sort(F.collect_set("line")).alias("triples")
    ).withColumn("n", F.size("triples").cast("bigint"))
    expanded = collected.select(group_key, F.explode("triples").alias("line"), "n")
    return collected, expanded


def limit_rows(df: DataFrame, n: int, order: list[str | Column]) -> DataFrame:
    """First ``n`` rows in a fixed order; ``n <= 0`` means all rows."""
    return df.orderBy(*order).limit(n) if n > 0 else df


def sample_groups(triples: DataFrame, n: int, group_key: str = "group_key") -> DataFrame:
    """All triples of the first ``n`` groups in key order.  """
    keys = triples.select(group_key).distinct().orderBy(group_key).limit(n)
    return triples.join(keys, group_key, "left_semi")


def filter_group_size(df: DataFrame, key: str, lo: int, hi: int) -> DataFrame:
    """Rows of the groups whose row count lies in [lo, hi], with that ``size``."""
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("size")).where(F.col("size").between(lo, hi))
    return df.join(sizes, key).select(*df.columns, "size")
