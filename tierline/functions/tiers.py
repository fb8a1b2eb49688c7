"""Loyalty classes: the LTV bounds that define them and the discount each one earns.

The class of a value is the highest class whose lower bound the value reaches. The
bounds, not the labels, define the order (there is no class D), and everything
below the lowest bound, negative values included, is class A.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loyalty classes and the lowest LTV (whole currency units) at which each starts,
# highest first. Values below every bound fall into BASE_CLASS.
TIERS: tuple[tuple[str, int], ...] = (
    ("SS", 90_000_000),
    ("S", 60_000_000),
    ("F", 30_000_000),
    ("E", 15_000_000),
    ("C", 5_000_000),
    ("B", 1_000_000),
)
BASE_CLASS = "A"

# Discount percentage granted to each loyalty class.
DISCOUNTS: Mapping[str, int] = {"A": 0, "B": 5, "C": 10, "E": 15, "F": 20, "S": 25, "SS": 30}


def ordered_tiers(tiers: Sequence[tuple[str, int]] = TIERS) -> list[tuple[str, int]]:
    """Tiers sorted by bound, highest first, whatever order the caller gave."""
    return sorted(tiers, key=lambda t: t[1], reverse=True)


def classify(ltv: Column, tiers: Sequence[tuple[str, int]] = TIERS, base: str = BASE_CLASS) -> Column:
    """Class label of an LTV column: a single CASE expression, evaluated once per row."""
    expr = None
    for label, bound in ordered_tiers(tiers):
        cond = ltv >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(base) if expr is None else expr.otherwise(F.lit(base))


def discount(label: Column, discounts: Mapping[str, int] = DISCOUNTS) -> Column:
    """Discount percentage of a class label; null for labels outside the table.

    Labels match exactly, case included.
    """
    expr = None
    for name, pct in discounts.items():
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(pct)) if expr is None else expr.when(cond, F.lit(pct))
    return (F.lit(None) if expr is None else expr).cast("int")


def classify_value(ltv: int, tiers: Sequence[tuple[str, int]] = TIERS, base: str = BASE_CLASS) -> str:
    """Plain-Python twin of :func:`classify`, for per-row helpers in pandas code."""
    for label, bound in ordered_tiers(tiers):
        if ltv >= bound:
            return label
    return base
