"""Scorecard primitives compiled to plain Spark ``Column`` expressions.

Every rule stays JVM-side (no Python UDF), so whole-stage code generation covers the
scoring projections.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    ">": lambda c, t: c > t,
    ">=": lambda c, t: c >= t,
    "<": lambda c, t: c < t,
    "<=": lambda c, t: c <= t,
}


def ladder(value: Column, steps: Sequence[tuple[str, float, object]], default: object) -> Column:
    """First-match threshold ladder.

    ``steps`` is a list of ``(op, threshold, result)``; the first step whose comparison holds
    gives the result.  A NULL ``value`` satisfies no step and takes ``default``.
    """
    expr = None
    for op, threshold, result in steps:
        cond = _OPS[op](value, F.lit(threshold))
        expr = F.when(cond, F.lit(result)) if expr is None else expr.when(cond, F.lit(result))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def weighted_sum(terms: Iterable[tuple[float, Column]]) -> Column:
    """``w1*x1 + w2*x2 + ...`` summed left to right as doubles.

    The order matters: thresholds such as ``> 0.6`` are applied to the exact double the
    sum produces, so terms are added in the order given.
    """
    total = None
    for weight, col in terms:
        term = F.lit(float(weight)) * col.cast("double")
        total = term if total is None else total + term
    return total


def flag(predicate: Column) -> Column:
    """``[p]``: 1.0 when ``predicate`` is true, else 0.0 (NULL counts as false)."""
    return F.when(predicate, F.lit(1.0)).otherwise(F.lit(0.0))


def clamp_unit(value: Column) -> Column:
    """Clamp to [0, 1] while keeping NULL as NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
    )


def round_half_away(value: Column, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(value, digits)


def lookup(key: Column, mapping: Mapping[str, float]) -> Column:
    """Exact-text lookup in a small literal table; keys outside it give NULL."""
    expr = None
    for k, v in mapping.items():
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr
