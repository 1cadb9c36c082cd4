"""Column-level building blocks: units, guards, bins, risk rules, hashing.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_", "micros", "hours_between", "nan_to_null", "clip", "util_ratio",
    "anonymize", "right_closed_bins", "risk_score", "risk_class", "RISK_LABELS",
    "risk_label", "FIXED_PROBABILITIES", "fixed_probability", "class_delay_hours",
    "delay_costs", "trimmed_lower", "trimmed_upper", "HOUR_MICROS", "argmax3",
]

HOUR_MICROS = 3_600_000_000

# Delay-risk class names by class index.
RISK_LABELS = ["Low", "Medium", "High"]

# Fixed (low, medium, high) probabilities of the heuristic scorer, by class.
FIXED_PROBABILITIES = {
    0: (0.7, 0.25, 0.05),
    1: (0.25, 0.6, 0.15),
    2: (0.1, 0.3, 0.6),
}

# Expected delay hours implied by a predicted class: low, medium, high.
CLASS_DELAY_HOURS = (0.25, 1.25, 3.0)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(col_(ts))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in hours; null when either side is null."""
    return (micros(later) - micros(earlier)) / F.lit(float(HOUR_MICROS))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that null is the only missing marker downstream."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def clip(c: str | Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip to [lo, hi]; nulls stay null."""
    out = col_(c)
    if hi is not None:
        out = F.least(out, F.lit(hi))
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    return F.when(col_(c).isNull(), None).otherwise(out)


def util_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den clipped to [0, 1], with division by zero read the way a float does.

    A zero denominator gives +inf for a positive numerator (clipped to 1),
    -inf for a negative one (clipped to 0) and nothing for 0/0; null inputs
    give null.
    """
    n, d = col_(num), col_(den)
    ratio = F.when(d != 0, n / d) \
        .when(n > 0, F.lit(1.0)) \
        .when(n < 0, F.lit(0.0))
    return F.when(n.isNull() | d.isNull(), None).otherwise(clip(ratio, 0.0, 1.0))


def anonymize(c: str | Column, salt: str) -> Column:
    """First 16 hex characters of SHA-256 over salt followed by the value's text."""
    return F.substring(F.sha2(F.concat(F.lit(salt), col_(c).cast("string")), 256), 1, 16)


def right_closed_bins(c: str | Column, edges: list[float], labels: list[str],
                      open_top: bool = True) -> Column:
    """Label by intervals (e0, e1], (e1, e2], ...; above the last edge gets the
    last label when ``open_top``; values at or below e0 and nulls get null."""
    x = col_(c)
    out = None
    for i, label in enumerate(labels):
        lo = edges[i]
        hi = edges[i + 1] if i + 1 < len(edges) else None
        cond = x > lo if hi is None else (x > lo) & (x <= hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def risk_score(util: str | Column, wait: str | Column) -> Column:
    """Heuristic delay-risk score 0.6*util + 0.4*min(wait/100, 1)."""
    return F.lit(0.6) * col_(util) + F.lit(0.4) * F.least(col_(wait) / F.lit(100.0), F.lit(1.0))


def risk_class(score: str | Column) -> Column:
    """Class 0 below 0.4, 1 below 0.7, else 2; null score gives null."""
    s = col_(score)
    return F.when(s.isNull(), None).when(s < 0.4, 0).when(s < 0.7, 1).otherwise(2).cast("int")


def risk_label(cls: str | Column) -> Column:
    """Low / Medium / High for class 0 / 1 / 2, else null."""
    c = col_(cls)
    return F.when(c == 0, RISK_LABELS[0]).when(c == 1, RISK_LABELS[1]).when(c == 2, RISK_LABELS[2])


def fixed_probability(cls: str | Column, which: int) -> Column:
    """The heuristic's fixed probability of class ``which`` given the predicted class."""
    c = col_(cls)
    return (F.when(c == 0, FIXED_PROBABILITIES[0][which])
            .when(c == 1, FIXED_PROBABILITIES[1][which])
            .when(c == 2, FIXED_PROBABILITIES[2][which])).cast("double")


def class_delay_hours(cls: str | Column) -> Column:
    """Expected delay hours of a predicted class (0.25 / 1.25 / 3.0)."""
    c = col_(cls)
    return (F.when(c == 0, CLASS_DELAY_HOURS[0]).when(c == 1, CLASS_DELAY_HOURS[1])
            .when(c == 2, CLASS_DELAY_HOURS[2])).cast("double")


def delay_costs(hours: str | Column, fuel_rate: str | Column | float,
                co2_rate: str | Column | float) -> dict[str, Column]:
    """Fuel, penalty (5000/h beyond 2 h), opportunity (2000/h) and CO2 of a delay."""
    h = col_(hours)
    fuel_rate = F.lit(fuel_rate) if isinstance(fuel_rate, (int, float)) else col_(fuel_rate)
    co2_rate = F.lit(co2_rate) if isinstance(co2_rate, (int, float)) else col_(co2_rate)
    fuel = h * fuel_rate
    penalty = F.when(h.isNull(), None).when(h > 2, F.lit(5000.0) * (h - 2)).otherwise(F.lit(0.0))
    opportunity = F.lit(2000.0) * h
    co2_kg = h * co2_rate
    return {
        "fuel_cost_usd": fuel,
        "penalty_cost_usd": penalty,
        "opportunity_cost_usd": opportunity,
        "total_delay_cost_usd": fuel + penalty + opportunity,
        "co2_emission_kg": co2_kg,
        "co2_emission_tonnes": co2_kg / F.lit(1000.0),
    }


def trimmed_lower(c: str | Column) -> Column:
    return F.lower(F.trim(col_(c)))


def trimmed_upper(c: str | Column) -> Column:
    return F.upper(F.trim(col_(c)))


def argmax3(p0: Column, p1: Column, p2: Column) -> Column:
    """Index of the largest of three values, the lower index on ties."""
    return (F.when((p0 >= p1) & (p0 >= p2), 0).when(p1 >= p2, 1).otherwise(2)).cast("int")
