"""Score ladders held as data and compiled to one CASE expression each.

A ladder is a tuple of steps ``(op, threshold, points)``; the first step whose
strict comparison holds adds its points, and no step adds 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Step = tuple[str, float, float]


def ladder(value: Column, steps: Sequence[Step]) -> Column:
    """Points of the first matching step (0 when none matches)."""
    expr = None
    for op, threshold, points in steps:
        cond = value > threshold if op == ">" else value < threshold
        expr = F.when(cond, F.lit(float(points))) if expr is None \
            else expr.when(cond, F.lit(float(points)))
    return expr.otherwise(F.lit(0.0))


def clamp(value: Column, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Clamp a non-null value to [lo, hi]; NULL stays NULL."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(lo)), F.lit(hi)))
