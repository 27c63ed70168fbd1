"""Repeatable bounded samples of keyed rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def hash_share(key: str | Column, share: float) -> Column:
    """True for about this share of the keys, always the same ones."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30))


def about(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows picked by the hash of their key, or all when there are fewer."""
    total = rows.count()
    return rows if total <= most else rows.where(hash_share(key, most / total))
