"""The input panel: one row per scenario and year, one column per series.

* :func:`year_spine` lays out each scenario's dense year axis with its
  settings (horizon, debt basis, discount rate). A year without data is a
  row of missing values; years outside the horizon never appear.
* :func:`to_panel` pivots curated values into series columns.
* :func:`build_input_panel` joins the two and extends the exchange rates.

The curated values arrive hash-partitioned by the scenario key; the pivot,
the spine join and all windows keep that partitioning (see
:mod:`debtflow.config`), so building the panel costs one shuffle of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtflow.functions.series import KEY, YEAR, with_others_packed
from debtflow.operators.extrapolation import extrapolate

SETTINGS = ("first_year", "projection_year", "last_year", "residency_based", "discount_rate")
EXTRAPOLATED = ("ENDE", "ENDA")


def year_spine(scenarios: DataFrame, start: str = "first_year", end: str = "last_year") -> DataFrame:
    """One row per scenario and year ``start..end``, with the scenario's settings."""
    return scenarios.select(
        *KEY,
        *SETTINGS,
        F.explode(F.sequence(F.col(start), F.col(end))).alias(YEAR),
    ).filter(F.col(start) <= F.col(end))


def to_panel(rows: DataFrame, variables: list[str], value: Column | None = None) -> DataFrame:
    """Long rows pivoted to one column per series (only ``variables``).

    ``value`` aggregates the rows of one cell; without it, a cell has one row, with its ``value``.
    """
    return (
        rows.groupBy(*KEY, YEAR)
        .pivot("variable", variables)
        .agg(F.first("value") if value is None else value)
    )


def complete_years(curated: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each scenario's year axis with the number of delivered and blank series per year."""
    counts = curated.groupBy(*KEY, YEAR).agg(
        F.count(F.when(F.col("value").isNotNull(), F.col("variable"))).alias("n_series"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("n_null"),
    )
    spine = year_spine(scenarios)
    return spine.join(counts, [*KEY, YEAR], "left").select(
        *KEY,
        YEAR,
        F.when(F.col(YEAR) < F.col("projection_year"), F.lit("history"))
        .otherwise(F.lit("projection"))
        .alias("period"),
        F.coalesce("n_series", F.lit(0)).cast("long").alias("n_series"),
        F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
    )


def missing_inputs(curated: DataFrame, scenarios: DataFrame, variables: list[str]) -> DataFrame:
    """Every ``(entity, scenario, variable)`` of the catalog with no curated row in any year.

    Per scenario, the delivered codes are gathered into a set (bounded by the
    catalog size) and subtracted from the catalog; no pair of tables is
    multiplied out.
    """
    delivered = curated.groupBy(*KEY).agg(F.collect_set("variable").alias("delivered"))
    declared = F.array(*[F.lit(v) for v in variables])
    return (
        scenarios.select(*KEY)
        .join(delivered, list(KEY), "left")
        .select(
            *KEY,
            F.explode(
                F.array_except(declared, F.coalesce("delivered", F.array().cast("array<string>")))
            ).alias("variable"),
        )
    )


def build_input_panel(
    curated: DataFrame,
    scenarios: DataFrame,
    variables: list[str],
    drop_anchor: bool = False,
    keep_trend: bool = False,
    value: Column | None = None,
) -> DataFrame:
    """Dense panel of every declared input series, exchange rates extended to the last year.

    ``value`` is as in :func:`to_panel`.
    """
    wide = to_panel(curated, variables, value)
    panel = year_spine(scenarios).join(wide, [*KEY, YEAR], "left")
    rates = [c for c in EXTRAPOLATED if c in variables]

    def extended(df: DataFrame) -> DataFrame:
        return extrapolate(df, rates, drop_anchor=drop_anchor, keep_trend=keep_trend)

    return with_others_packed(panel, [*KEY, YEAR, *rates], extended)


def attach_settings(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each scenario's horizon, debt basis and discount rate on every row of ``df``.

    Scenarios grow with the data, so the join is left to the planner, which
    broadcasts them only when measured small.
    """
    return df.join(scenarios.select(*KEY, *SETTINGS), list(KEY))
