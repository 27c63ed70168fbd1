"""Build small raw dump tables from N-Triples lines written in a test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigraph.config import LexConfig

RES = "http://kb.example/resource/"
CFG = LexConfig()
LABEL = CFG.label_predicate
REDIRECTS = CFG.redirects_predicate
DISAMBIGUATES = CFG.disambiguates_predicate
ANCHOR = CFG.anchor_predicate
LINK = CFG.link_predicate


def dump(spark: SparkSession, lines: list[str], src: str = "test/shard-000.nt.bz2",
         first_id: int = 1) -> DataFrame:
    """A raw dump table (line_id, src_file, line_no, line) holding ``lines``."""
    rows = [(first_id + i, src, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, src_file string, line_no bigint, line string")


def label(name: str, text: str, tag: str = "xx") -> str:
    return f'<{RES}{name}> <{LABEL}> "{text}"@{tag} .'


def redirect(alias: str, target: str) -> str:
    return f"<{RES}{alias}> <{REDIRECTS}> <{RES}{target}> ."


def disambiguates(page: str, target: str) -> str:
    return f"<{RES}{page}> <{DISAMBIGUATES}> <{RES}{target}> ."


def mention_lines(mention: str, anchor: str | None, target: str | None) -> list[str]:
    """The anchor and link statements of one mention (either may be left out)."""
    s = f"<{RES}Page?dbpv=2026-03&nif=phrase&char={mention}>"
    out = []
    if anchor is not None:
        out.append(f'{s} <{ANCHOR}> "{anchor}" .')
    if target is not None:
        out.append(f"{s} <{LINK}> <{RES}{target}> .")
    return out


def uses(anchor: str, target: str, n: int, start: int) -> list[str]:
    """``n`` mentions of ``anchor`` linking to ``target``, offsets from ``start``."""
    out = []
    for i in range(n):
        out += mention_lines(f"{start + i},{start + i + 1}", anchor, target)
    return out


def write_folder(spark: SparkSession, root: str, **tables: list[str]) -> str:
    """Write each named list of lines as ``<root>/<name>.parquet``; returns root."""
    for name, lines in tables.items():
        dump(spark, lines, src=f"{name}/shard-000.nt.bz2").write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
