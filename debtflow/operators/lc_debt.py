"""Local-currency ledgers of new domestic borrowing, vintage by vintage.

Each year's local-currency issue of an instrument is a vintage: amount ``V``
issued in year ``v`` at that year's curve rate, fixed for its life. A vintage
lives from ``v`` to ``min(v + M, T)``; at age ``a = t - v`` it repays
``V/(M-G)`` when ``G+1 <= a <= M``, so its stock is
``V - V/(M-G) * clamp(a - G, 0, M - G)`` and its interest is last year's
stock times the rate (none in the issue year). USD values use the panel's
exchange rates: stocks at end-of-period ``ENDE``, flows at period-average
``ENDA``. A vintage's PV is the lesser of its USD stock and its discounted
remaining USD service, taken per vintage before any sum.

A vintage emits at most ``M + 1`` rows (no grid of every vintage against
every year). A scenario's exchange rates join its vintages as one array, and
the curves are broadcast, so nothing leaves the scenario partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtflow.functions.series import KEY, YEAR, div, z
from debtflow.operators.fx_debt import LEDGER_SETTINGS, discount_factor
from debtflow.operators.rates import carried_quotes, carried_rate
from debtflow.sources.dimensions import Instrument, lc_instruments

VINTAGE = (*KEY, "instrument", "issue_year")


def lc_flows(panel: DataFrame, instruments: list[Instrument], terms: DataFrame) -> DataFrame:
    """Per scenario, LC-path instrument and year ``P..T``: the raw disbursement (LCU, may be missing)."""
    proj = panel.filter(F.col(YEAR) >= F.col("projection_year"))
    cols = set(panel.columns)
    entries = []
    for i in lc_instruments(instruments):
        d = F.col(i.disbursement_series) if i.disbursement_series in cols else F.lit(None)
        entries.append(F.struct(F.lit(i.instrument).alias("instrument"), d.cast("double").alias("disbursement")))
    rows = proj.select(
        *KEY, YEAR, *LEDGER_SETTINGS, "ENDE", "ENDA", F.explode(F.array(*entries)).alias("d")
    ).select(*KEY, YEAR, *LEDGER_SETTINGS, "ENDE", "ENDA", "d.*")
    return rows.join(terms.select("instrument", "rate_curve", "grace", "maturity", "creditor_group"), "instrument")


def debt_vintages(flows: DataFrame, rate_curves: DataFrame) -> DataFrame:
    """One row per issue with a delivered amount (zero included), with its issue-year rate."""
    issued = flows.filter(F.col("disbursement").isNotNull())
    return issued.join(carried_quotes(rate_curves), "rate_curve", "left").select(
        *KEY,
        "instrument",
        F.col(YEAR).alias("issue_year"),
        F.col("disbursement").alias("amount"),
        carried_rate().alias("rate"),
        "grace",
        "maturity",
        "creditor_group",
        *LEDGER_SETTINGS,
    )


def lc_vintage_schedule(vintages: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Each vintage over its life ``v..min(v+M, T)``, in LCU and in USD, with ``npv_usd``, its remaining service discounted.

    A vintage reads the exchange rates of its life from its scenario's array of
    years, which have no gaps, so that vintages are neither joined nor sorted by year.
    """
    rates = F.sort_array(F.collect_list(F.struct(YEAR, "ENDE", "ENDA")))
    of_scenario = exchange_rates.groupBy(*KEY).agg(rates.alias("rates"))
    v, g, m = F.col("issue_year"), F.col("grace"), F.col("maturity")
    life = F.slice("rates", v - F.col("rates")[0][YEAR] + 1, F.least(m, F.col("last_year") - v) + 1)
    unit = F.col("amount") / (m - g).cast("double")

    def repaid(age: Column) -> Column:
        return F.when((age >= g + 1) & (age <= m), unit).otherwise(F.lit(0.0))

    def stock(age: Column) -> Column:
        return F.col("amount") - unit * F.least(F.greatest(age - g, F.lit(0)), m - g)

    def interest(age: Column) -> Column:
        return F.when(age == 0, F.lit(0.0)).otherwise(stock(age - 1) * F.col("rate") / F.lit(100.0))

    def discount(year: Column) -> Column:
        return F.pow(discount_factor(), (year - F.col("projection_year")).cast("double"))

    def discounted(x: Column, age: Column) -> Column:
        return z(div(repaid(age), x["ENDA"]) + div(interest(age), x["ENDA"])) / discount(x[YEAR])

    def later(x: Column, age: Column) -> Column:
        return F.aggregate(F.slice("service", age + 2, m + 1), F.lit(0.0), lambda total, due: total + due)

    rows = vintages.join(of_scenario, list(KEY), "left").withColumn("life", life).drop("rates")
    rows = rows.withColumn("service", F.transform("life", discounted)).withColumn("later", F.transform("life", later))
    rows = rows.select(*vintages.columns, "later", F.posexplode("life").alias("age", "x"))
    age = F.col("age")
    return rows.select(
        *vintages.columns,
        F.col("x")[YEAR].alias(YEAR),
        repaid(age).alias("amortization"),
        stock(age).alias("stock"),
        interest(age).alias("interest"),
        div(repaid(age), F.col("x.ENDA")).alias("amortization_usd"),
        div(stock(age), F.col("x.ENDE")).alias("stock_usd"),
        div(interest(age), F.col("x.ENDA")).alias("interest_usd"),
        (discount(F.col("x")[YEAR]) * F.col("later")[age]).alias("npv_usd"),
    ).withColumn("debt_service_usd", F.col("amortization_usd") + F.col("interest_usd"))


def lc_vintage_pv(schedule: DataFrame) -> DataFrame:
    """Adds ``pv_usd``: the lesser of a vintage's stock and its discounted remaining service."""
    return schedule.withColumn("pv_usd", F.least("stock_usd", "npv_usd"))


LC_MEASURES = (
    "amortization",
    "stock",
    "interest",
    "amortization_usd",
    "stock_usd",
    "interest_usd",
    "debt_service_usd",
    "pv_usd",
)


def lc_debt_ledger(flows: DataFrame, vintage_pv: DataFrame) -> DataFrame:
    """Per LC-path instrument and year ``P..T``: disbursement and measures summed over vintages.

    ``issue_value`` is the PV, at issue, of what the instrument borrows in the year.
    """
    sums = vintage_pv.groupBy(*KEY, "instrument", YEAR).agg(
        *[F.sum(c).alias(c) for c in LC_MEASURES],
        F.sum(F.when(F.col(YEAR) == F.col("issue_year"), F.col("pv_usd"))).alias("issue_value"),
    )
    base = flows.select(
        *KEY,
        "instrument",
        YEAR,
        *LEDGER_SETTINGS,
        "creditor_group",
        "disbursement",
        div("disbursement", "ENDA").alias("disbursement_usd"),
    )
    joined = base.join(sums, [*KEY, "instrument", YEAR], "left")
    return joined.select(
        *KEY,
        "instrument",
        YEAR,
        *LEDGER_SETTINGS,
        "creditor_group",
        "disbursement",
        "disbursement_usd",
        *[z(c).alias(c) for c in [*LC_MEASURES, "issue_value"]],
    )
