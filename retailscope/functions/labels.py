"""Rule-based labels over record fields, all built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the segment reports.
UNDER_35 = "Under 35"
BETWEEN_35_50 = "Between 35-50"
OVER_50 = "Over 50"

# Ordinal codes of the membership tiers, lowest tier first.
MEMBERSHIP_CODES = {"Bronze": 0, "Silver": 1, "Gold": 2}

# Satisfaction levels, and the rating the producer treats as neutral.
SATISFIED = "Satisfied"
NEUTRAL = "Neutral"
UNSATISFIED = "Unsatisfied"
NEUTRAL_RATING = 4.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: str | Column = "age") -> Column:
    """Band of an age; NULL and ages above 50 fall into ``Over 50``."""
    a = _col(age)
    return (
        F.when(a < 35, F.lit(UNDER_35))
        .when((a >= 35) & (a <= 50), F.lit(BETWEEN_35_50))
        .otherwise(F.lit(OVER_50))
    )


def membership_code(tier: str | Column = "membership_type") -> Column:
    """0, 1, 2 for Bronze, Silver, Gold matched exactly; NULL for anything else."""
    t = _col(tier)
    expr = None
    for name, code in MEMBERSHIP_CODES.items():
        expr = (F.when if expr is None else expr.when)(t == F.lit(name), F.lit(code))
    return expr.cast("int")


def is_missing(c: str | Column, floating: bool = False) -> Column:
    """NULL, or NaN for a floating-point column."""
    x = _col(c)
    return (x.isNull() | F.isnan(x)) if floating else x.isNull()


def satisfaction_from_rating(rating: str | Column = "average_rating") -> Column:
    """Satisfied above 4.0, Neutral at 4.0, Unsatisfied below; NULL for NULL or NaN."""
    r = _col(rating)
    return (
        F.when(r.isNull() | F.isnan(r), F.lit(None).cast("string"))
        .when(r > NEUTRAL_RATING, F.lit(SATISFIED))
        .when(r == NEUTRAL_RATING, F.lit(NEUTRAL))
        .otherwise(F.lit(UNSATISFIED))
    )


def is_at_risk(
    days: str | Column = "days_since_last_purchase",
    level: str | Column = "satisfaction_level",
    min_days: int = 30,
    level_value: str = UNSATISFIED,
) -> Column:
    """Inactive for more than ``min_days`` and labelled ``level_value`` exactly.

    NULL in either field yields NULL, which a filter treats as false.
    """
    return (_col(days) > F.lit(min_days)) & (_col(level) == F.lit(level_value))
