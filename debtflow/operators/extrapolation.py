"""Extending series by their own past growth.

For a series ``x`` on a scenario's dense year axis, the anchor is the last
year with a value, or a year that the caller chooses (a number, or a column
such as the projection year). A growth rate exists for year ``t`` when ``x(t)``
and ``x(t-1)`` are both present and ``x(t-1)`` is not 0; the trend is the
arithmetic mean of the last ``periods`` such rates up to ``offset`` years before
the anchor. After the anchor, ``x(t) = x(anchor) * (1 + g)^(t - anchor)``,
whatever was delivered there; earlier gaps stay. An anchor outside the
scenario's years leaves the series as it is.

Everything is a window over one scenario's years, so it runs inside the
panel's partitioning with no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtflow.functions.series import KEY, YEAR, div, lag, whole_series


def trend_columns(
    df: DataFrame,
    x: str,
    periods: int = 5,
    prefix: str | None = None,
    anchor: Column | int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Add ``<p>_anchor_year``, ``<p>_anchor_value``, ``<p>_growth``, ``<p>_n_rates``."""
    p = prefix or x
    val = F.col(x)
    prev = lag(x)
    rate = F.when(val.isNotNull() & prev.isNotNull() & (prev != 0), div(val, prev) - F.lit(1.0))
    later = Window.partitionBy(*KEY).orderBy(YEAR).rowsBetween(1, Window.unboundedFollowing)
    whole = whole_series()
    possible = val.isNotNull() if anchor is None else F.col(YEAR) == anchor
    df = df.withColumns(
        {
            f"_{p}_rate": rate,
            f"{p}_anchor_year": F.max(F.when(possible, F.col(YEAR))).over(whole),
        }
    )
    early = F.col(YEAR) <= F.col(f"{p}_anchor_year") - offset
    df = df.withColumn(f"_{p}_rate", F.when(early, F.col(f"_{p}_rate")))
    df = df.withColumns(
        {
            f"_{p}_later": F.count(f"_{p}_rate").over(later),
            f"{p}_anchor_value": F.max(
                F.when(F.col(YEAR) == F.col(f"{p}_anchor_year"), val)
            ).over(whole),
        }
    )
    recent = F.when(F.col(f"_{p}_later") < periods, F.col(f"_{p}_rate"))
    df = df.withColumns(
        {
            f"{p}_growth": F.avg(recent).over(whole),
            f"{p}_n_rates": F.count(recent).over(whole).cast("int"),
        }
    )
    return df.drop(f"_{p}_rate", f"_{p}_later")


def extrapolate(
    df: DataFrame,
    cols: list[str],
    periods: int = 5,
    drop_anchor: bool = False,
    keep_trend: bool = False,
    anchor: Column | int | None = None,
    offset: int = 0,
) -> DataFrame:
    """Replace each of ``cols`` by its geometric extension past its anchor year.

    Adds ``<col>_extended``: true on years after the anchor that received a
    value. ``drop_anchor`` also blanks the anchor year itself, for comparison
    with spreadsheets that extend from the year after it. An all-missing series
    is left unchanged.
    """
    for x in cols:
        df = trend_columns(df, x, periods, prefix=x, anchor=anchor, offset=offset)
        after = F.col(YEAR) > F.col(f"{x}_anchor_year")
        grown = F.col(f"{x}_anchor_value") * F.pow(
            F.lit(1.0) + F.col(f"{x}_growth"),
            (F.col(YEAR) - F.col(f"{x}_anchor_year")).cast("double"),
        )
        new = F.when(after, grown).otherwise(F.col(x))
        if drop_anchor:
            new = F.when(F.col(YEAR) == F.col(f"{x}_anchor_year"), F.lit(None)).otherwise(new)
        df = df.withColumns({x: new, f"{x}_extended": F.coalesce(after & grown.isNotNull(), F.lit(False))})
        if not keep_trend:
            df = df.drop(f"{x}_anchor_year", f"{x}_anchor_value", f"{x}_growth", f"{x}_n_rates")
    return df
