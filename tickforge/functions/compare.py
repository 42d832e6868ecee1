"""Comparisons that treat values within a relative tolerance as equal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def greater(a: Column, b: Column, rel_tol: float) -> Column:
    """``a > b`` by more than ``rel_tol`` of the larger magnitude; null gives false."""
    scale = F.greatest(F.abs(a), F.abs(b))
    return F.coalesce((a - b) > F.lit(rel_tol) * scale, F.lit(False))


def indicator(cond: Column, value: float) -> Column:
    return F.when(cond, F.lit(value)).otherwise(F.lit(0.0))
