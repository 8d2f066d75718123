"""Residual financing: the financing gap funded by one-year local bills, rolled over.

``R(P-1) = 0`` and ``R(t) = R(t-1) * (1 + r(t-1)/100) + gap(t)`` for ``t >= P``,
with ``r`` the bill rate. The recurrence has a closed form: with
``F(t) = prod(1 + r(s)/100 for s in P..t-1)`` (1 in ``P``),
``R(t) = F(t) * sum(gap(s) / F(s) for s in P..t)``, so it is two running
windows instead of a loop. A missing gap makes that year and every later one
missing, a missing rate only the later ones; ``R`` may be negative.

Interest due on it is ``R(t-1) * r(t-1) / 100``, 0 in ``P`` and wherever that
product is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtflow.functions.series import YEAR, by_year, div, running


def residual_financing(df: DataFrame, gap: str, rate: str, out: str = "residual") -> DataFrame:
    """Adds ``out``: the rolled-over residual, from ``P-1`` (0) to the last year; missing before."""
    p = F.col("projection_year")
    in_proj = F.col(YEAR) >= p
    growth = F.when(in_proj, F.lit(1.0) + F.col(rate) / F.lit(100.0)).otherwise(F.lit(1.0))
    # The rate of year t first matters in t + 1.
    no_rate = F.lag(rate, 1).over(by_year()).isNull() & (F.col(YEAR) > p)
    df = df.withColumn("_missing", F.when(in_proj & (F.col(gap).isNull() | no_rate), 1).otherwise(0))
    df = df.withColumns(
        {
            "_grown": F.product(growth).over(running()),
            "_missing_any": F.sum("_missing").over(running()),
        }
    )
    w = by_year()
    df = df.withColumns(
        {
            "_factor": F.lag("_grown", 1, 1.0).over(w),
        }
    )
    df = df.withColumn(
        "_scaled", F.sum(F.when(in_proj, div(gap, "_factor")).otherwise(F.lit(0.0))).over(running())
    )
    ok = F.col("_missing_any") == 0
    value = (
        F.when(F.col(YEAR) == p - 1, F.lit(0.0))
        .when(in_proj & ok, F.col("_factor") * F.col("_scaled"))
    )
    return df.withColumn(out, value).drop(
        "_grown", "_missing", "_missing_any", "_factor", "_scaled"
    )


def residual_interest(df: DataFrame, residual: str, rate: str, out: str = "interest") -> DataFrame:
    """Adds ``out``: last year's residual times last year's rate, from ``P`` on; 0 in ``P``."""
    w = by_year()
    due = F.lag(F.col(residual) * F.col(rate) / F.lit(100.0), 1).over(w)
    p = F.col("projection_year")
    value = F.when(F.col(YEAR) == p, F.lit(0.0)).when(F.col(YEAR) > p, F.coalesce(due, F.lit(0.0)))
    return df.withColumn(out, value)
