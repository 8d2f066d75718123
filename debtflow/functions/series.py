"""Column builders for annual series on a dense year axis.

A panel has one row per ``(entity, scenario, year)`` with every year of the
scenario's horizon present, so a shift by one row is a shift by one year.
The column builders return plain expressions that stay inside whole-stage code
generation. Only :func:`apply_series_function`, for users' own pandas functions, runs Python.

Conventions used throughout the model:

* ``z(x)`` turns a missing value into 0; every other missing value propagates.
* ``div(a, b)`` is missing when ``b`` is 0 or missing (never an error or inf).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

KEY = ("entity", "scenario")
YEAR = "year"


def as_col(x: Column | str | float | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


# Window specifications are built once per shape and reused: each build is
# several calls into the JVM, and a model uses thousands of shifted series.
@lru_cache(maxsize=None)
def by_year(*extra: str) -> WindowSpec:
    """Rows of one series (scenario plus ``extra`` keys) in year order."""
    return Window.partitionBy(*KEY, *extra).orderBy(YEAR)


@lru_cache(maxsize=None)
def whole_series(*extra: str) -> WindowSpec:
    """All rows of one series, unordered: for per-series constants."""
    return Window.partitionBy(*KEY, *extra)


@lru_cache(maxsize=None)
def running(*extra: str, order: str = YEAR) -> WindowSpec:
    return (
        Window.partitionBy(*KEY, *extra)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


@lru_cache(maxsize=None)
def all_rows(*extra: str, order: str = YEAR) -> WindowSpec:
    return (
        Window.partitionBy(*KEY, *extra)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def with_others_packed(df: DataFrame, read: Iterable[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` of ``df``, which adds or changes columns and reads only ``read``; all others pass through it as one struct.

    Every window copies its rows column by column, and a struct counts as one column.
    """
    read = set(read)
    others = [c for c in df.columns if c not in read]
    if len(others) < 2:
        return step(df)
    done = step(df.select(*[c for c in df.columns if c in read], F.struct(*others).alias("_others")))
    return done.select(*[c for c in done.columns if c != "_others"], "_others.*")


def z(x: Column | str) -> Column:
    """Zero-fill: a missing value counts as 0."""
    return F.coalesce(as_col(x), F.lit(0.0))


def div(a: Column | str | float, b: Column | str | float) -> Column:
    """Division that is missing, not an error, when the divisor is 0 or missing."""
    return F.try_divide(as_col(a), as_col(b))


def lag(x: Column | str, n: int = 1, default: float | None = None, *extra: str) -> Column:
    """Value ``n`` years earlier; ``default`` applies only past the first year."""
    return F.lag(as_col(x), n, default).over(by_year(*extra))


def floor_round(x: Column | str, digits: int = 6, floor: float | None = None) -> Column:
    """Optional floor, then rounding half to even; a missing value stays missing."""
    c = as_col(x)
    if floor is not None:
        c = F.when(c < F.lit(floor), F.lit(float(floor))).otherwise(c)
    return F.bround(c, digits) + F.lit(0.0)


def running_total(x: Column | str, *extra: str, reverse: bool = False) -> Column:
    """Cumulative sum forwards (or backwards); a missing row stays missing."""
    c = as_col(x)
    if reverse:
        w = (
            Window.partitionBy(*KEY, *extra)
            .orderBy(F.col(YEAR).desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    else:
        w = running(*extra)
    return F.when(c.isNotNull(), F.sum(c).over(w))


def compound_factor(rate_pct: Column | str, *extra: str) -> Column:
    """Cumulative product of ``1 + rate/100`` up to this year; a missing rate is skipped and its own year missing."""
    rate = as_col(rate_pct)
    return F.when(rate.isNotNull(), F.product(F.lit(1.0) + rate / F.lit(100.0)).over(running(*extra)))


def forward_fill(x: Column | str, *extra: str) -> Column:
    """Last known value carried forward."""
    return F.last(as_col(x), ignorenulls=True).over(running(*extra))


def value_in_year(x: Column | str, year: Column, *extra: str) -> Column:
    """A series' value in one given year, repeated on every row of the series."""
    return F.max(F.when(F.col(YEAR) == year, as_col(x))).over(whole_series(*extra))


def runoff(stock: str, payment: str, *extra: str) -> Column:
    """Opening stock in the year before projections less cumulative payments.

    ``stock(P-1) - sum(z(payment(s)) for s in P..t)`` for ``t >= P-1``; missing
    before ``P-1``, and in every year when the opening stock is missing. There
    is no floor. Both arguments name columns computed in an earlier stage.
    """
    p = F.col("projection_year")
    opening = value_in_year(stock, p - 1, *extra)
    paid = F.sum(F.when(F.col(YEAR) >= p, z(payment)).otherwise(F.lit(0.0))).over(
        running(*extra)
    )
    return F.when(F.col(YEAR) >= p - 1, opening - paid)


def remaining_npv(
    x: Column | str,
    q: Column,
    *extra: str,
    order: str = YEAR,
    base: Column | None = None,
    zero_fill: bool = True,
) -> Column:
    """Value at ``t`` of the flows strictly after ``t``: ``sum x(s) / q^(s-t)``, 0 in the last row.

    Computed in linear time: flows are discounted to a base point (the
    projection year by default), summed over the following rows, and brought
    back to ``t``. ``order`` names the time column (a year or a loan age).
    With ``zero_fill`` off, a missing flow in the next row makes the value
    missing, as in a plain backward recursion.
    """
    if base is None:
        base = F.col("projection_year")
    i = (F.col(order) - base).cast("double")
    flow = z(x) if zero_fill else as_col(x)
    after = (
        Window.partitionBy(*KEY, *extra)
        .orderBy(order)
        .rowsBetween(1, Window.unboundedFollowing)
    )
    discounted = F.sum(flow / F.pow(q, i)).over(after)
    value = F.pow(q, i) * F.coalesce(discounted, F.lit(0.0))
    if zero_fill:
        return value
    nxt = F.lead(as_col(x), 1, 0.0).over(Window.partitionBy(*KEY, *extra).orderBy(order))
    return F.when(nxt.isNotNull(), value)


def apply_series_function(panel: DataFrame, name: str, function: Callable, **params) -> DataFrame:
    """Add (or replace) series ``name``, computed by a user's pandas function of one scenario's whole panel.

    ``function(table, **params)`` gets all years of one scenario in order, with
    the year as index, and returns a pandas Series of values by year. A year
    that it leaves out is missing. It also sees the series that it replaces. A scenario's panel is a few dozen rows, so
    each call is small however many scenarios there are.
    """

    def with_series(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(YEAR)
        values = function(table.set_index(YEAR), **params)
        return table.assign(**{name: values.reindex(table[YEAR]).to_numpy(dtype=float)})

    schema = StructType([*panel.drop(name).schema.fields, StructField(name, DoubleType())])
    return panel.groupBy(*KEY).applyInPandas(with_series, schema)


def slice_years(df: DataFrame, start: Column | int | None = None, end: Column | int | None = None) -> DataFrame:
    """Rows with ``start <= year <= end``; a bound is a year, a column (such as the projection year) or open."""
    if start is not None:
        df = df.filter(F.col(YEAR) >= start)
    return df if end is None else df.filter(F.col(YEAR) <= end)


def merge_series(rows: DataFrame, base: str, other: str) -> DataFrame:
    """Each entity's long rows of scenario ``base``, completed by the series that only ``other`` has.

    ``origin`` names the scenario that a row comes from. Added rows are limited
    to years in which the entity's base has a value of some series.
    """
    in_base = F.max(F.col("scenario") == base)
    both = rows.filter(F.col("scenario").isin(base, other)).repartition("entity")
    marked = both.withColumns(
        {
            "_known_series": in_base.over(Window.partitionBy("entity", "variable")),
            "_known_year": in_base.over(Window.partitionBy("entity", YEAR)),
        }
    )
    added = ~F.col("_known_series") & F.col("_known_year")
    kept = marked.filter((F.col("scenario") == base) | added)
    return kept.select("entity", "variable", YEAR, "value", F.col("scenario").alias("origin"))
