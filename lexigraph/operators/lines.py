"""Operations on raw dump lines, before parsing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import jtrim


def clean_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trim every line (U+0000-U+0020 at both ends) and drop the empty ones."""
    keep = keep if keep is not None else ["line_id"]
    trimmed = lines.select(*keep, jtrim(F.col("line")).alias("line"))
    return trimmed.where(F.col("line") != "")


def prefilter_lines(lines: DataFrame, substrings: list[str]) -> DataFrame:
    """Lines that contain any of ``substrings`` as a plain, case-sensitive
    substring.  An empty list keeps nothing."""
    if not substrings:
        return lines.where(F.lit(False))
    cond = reduce(lambda a, b: a | b, [F.col("line").contains(s) for s in substrings])
    return lines.where(cond)
