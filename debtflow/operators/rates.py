"""Interest-rate curves and instrument terms per scenario.

Domestic instruments take their rate from a curve quoted by year. Per
scenario a curve is cut to the projection years and carried forward over
gaps; quotes before the projection year are never carried in. Domestic
foreign-currency issues are projected at one flat rate: the mean of the
filled curve over the first eleven projection years.

The curve table and the instrument list are fixed dimensions: curves are
broadcast, and the instrument list is expanded per row from a bounded literal
array, so per-scenario work stays inside the scenario partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtflow.functions.series import KEY, YEAR
from debtflow.sources.dimensions import Instrument

# Years of projection, after the first, that the flat domestic FX rate averages over.
AVERAGE_RATE_SPAN = 10


def expand_instruments(
    df: DataFrame, instruments: list[Instrument], terms: DataFrame, *keep: str
) -> DataFrame:
    """Each row of ``df`` repeated once per listed instrument, with the instrument's terms.

    The codes come from the bounded instrument list; the terms come from the
    broadcast instrument table, so the rows keep ``df``'s partitioning.
    """
    if not instruments:
        raise ValueError("no instruments to expand over")
    codes = F.explode(F.array(*[F.lit(i.instrument) for i in instruments])).alias("instrument")
    return df.select(*keep, codes).join(terms, "instrument")


def carried_quotes(rate_curves: DataFrame) -> DataFrame:
    """Per curve, the latest quote known in every year from ``first_quote`` to its last one.

    ``quotes`` lists each such quote with its own year. Missing quotes are left out (broadcast: a fixed dimension).
    """
    quoted = rate_curves.filter(F.col("rate").isNotNull() & ~F.isnan("rate"))
    found = quoted.groupBy(F.col("instrument").alias("rate_curve")).agg(
        F.min(YEAR).alias("first_quote"), F.max(YEAR).alias("last_quote"), F.sort_array(F.collect_set(F.struct(YEAR, "rate"))).alias("found")
    )
    latest = F.transform(
        F.sequence("first_quote", "last_quote"),
        lambda year: F.element_at(F.filter("found", lambda quote: quote[YEAR] <= year), -1),
    )
    return F.broadcast(found.select("rate_curve", "first_quote", latest.alias("quotes")))


def carried_rate() -> Column:
    """The latest quote of a row's year, unless it is older than the projections."""
    latest = F.get("quotes", F.least(F.col(YEAR) - F.col("first_quote"), F.size("quotes") - 1))
    return F.when(latest[YEAR] >= F.col("projection_year"), latest["rate"])


def filled_rate_curves(
    years: DataFrame, instruments: list[Instrument], terms: DataFrame, rate_curves: DataFrame
) -> DataFrame:
    """Per scenario, domestic instrument and year ``P..T``: the carried-forward curve rate.

    ``years`` holds scenario-year rows with ``projection_year`` (a spine or
    the panel itself); only years from the projection year are used.
    """
    domestic = [i for i in instruments if i.market == "domestic"]
    proj = (
        years.filter(F.col(YEAR) >= F.col("projection_year"))
        .select(*KEY, YEAR, "projection_year", "last_year")
        .repartition(*KEY)
    )
    grid = expand_instruments(proj, domestic, terms, *KEY, YEAR, "projection_year", "last_year")
    return grid.join(carried_quotes(rate_curves), "rate_curve", "left").select(
        *KEY, "instrument", YEAR, carried_rate().alias("rate"), "projection_year", "last_year", "currency"
    )


def average_domestic_rate(filled: DataFrame, span: int = AVERAGE_RATE_SPAN) -> DataFrame:
    """Flat rate of each domestic FX instrument: mean filled rate over ``P..min(P+span, T)``."""
    return (
        filled.filter(
            (F.col("currency") == "fc") & (F.col(YEAR) <= F.col("projection_year") + span)
        )
        .groupBy(*KEY, "instrument")
        .agg(F.avg("rate").alias("rate"))
    )


def instrument_terms(
    scenarios: DataFrame, instruments: list[Instrument], terms: DataFrame, average_rates: DataFrame
) -> DataFrame:
    """Every instrument's terms and ledger path for every scenario."""
    grid = expand_instruments(
        scenarios.select(*KEY, "discount_rate"), instruments, terms, *KEY, "discount_rate"
    )
    avg = average_rates.select(*KEY, "instrument", F.col("rate").alias("average_rate"))
    joined = grid.join(avg, [*KEY, "instrument"], "left")
    rate = (
        F.when(F.col("market") == "external", F.col("fixed_rate"))
        .when(F.col("currency") == "fc", F.col("average_rate"))
        .otherwise(F.lit(None).cast("double"))
    )
    return joined.select(
        *KEY,
        "instrument",
        "path",
        rate.alias("rate"),
        "grace",
        "maturity",
        "profile",
        "sub_group",
        "creditor_group",
        "discount_rate",
    )
