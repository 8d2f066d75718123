"""Foreign-currency ledgers of new borrowing.

External loans and domestic foreign-currency issues are projected one ledger
per instrument with fixed terms: grace ``G``, maturity ``M``, rate ``r``
(percent) and the scenario's discount factor ``q = 1 + discount_rate/100``.

* Unit loan: 100 borrowed at age 0, repaid ``100/(M-G)`` a year at ages
  ``G+1..M`` (or by a repayment profile), with interest on last year's stock.
  Its value at age 0 per 100 borrowed, ``u``, prices each year's borrowing.
* Amortization: with ``C(t)`` the cumulative disbursement from ``P``,
  ``A(t) = (C(t-G-1) - C(t-M-1)) / (M-G)`` (equal principal on all past
  disbursements; a profile changes only ``u``).
* Stock ``N = round(max(C - cumsum(A), 0), 6)``, interest ``I = N(t-1)*r/100``
  with none in the first year, service ``S = A + I``.
* PV: ``V(t) = max(q V(t-1) - S(t), 0) + D(t) u/100`` from ``V(P-1) = 0``.

Every step is a window over one ``(scenario, instrument)`` series. Terms
differ by instrument, and window offsets must be constants, so shifted
cumulative sums are read from the series' own array of cumulative values.
The floored PV recurrence is solved in closed form (Lindley's recursion):
with ``i = t - P`` and ``a = D u / 100``,
``Z = cumsum((q a(t-1) - S(t)) / q^i)`` and
``V = q^i (Z - min(0, running_min(Z))) + a``.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtflow.functions.series import KEY, YEAR, all_rows, floor_round, running, z
from debtflow.operators.rates import expand_instruments
from debtflow.sources.dimensions import Instrument, fx_instruments
from debtflow.sources.tables import collect_dimension

LEDGER_SETTINGS = ("projection_year", "last_year", "residency_based", "discount_rate")


def discount_factor() -> Column:
    return F.lit(1.0) + F.col("discount_rate") / F.lit(100.0)


def _with_rate(rows: DataFrame, average_rates: DataFrame) -> DataFrame:
    """Attach each row's interest rate: fixed for external loans, the flat curve mean otherwise."""
    avg = average_rates.select(*KEY, "instrument", F.col("rate").alias("average_rate"))
    joined = rows.join(avg, [*KEY, "instrument"], "left")
    return joined.withColumn(
        "rate",
        F.when(F.col("market") == "external", F.col("fixed_rate")).otherwise(F.col("average_rate")),
    ).drop("average_rate", "fixed_rate")


def unit_loan_schedule(
    scenarios: DataFrame,
    instruments: list[Instrument],
    terms: DataFrame,
    average_rates: DataFrame,
    repayment_profiles: DataFrame,
) -> DataFrame:
    """Repayment, stock, interest and remaining PV of 100 borrowed, by instrument and age ``0..T-P``."""
    settings = scenarios.select(*KEY, "projection_year", "last_year", "discount_rate").repartition(*KEY)
    grid = expand_instruments(
        settings, fx_instruments(instruments), terms, *KEY, "projection_year", "last_year", "discount_rate"
    ).withColumn("age", F.explode(F.sequence(F.lit(0), F.col("last_year") - F.col("projection_year"))))
    grid = _with_rate(grid, average_rates)
    profiles = F.broadcast(repayment_profiles.select("profile", "age", "pct"))
    grid = grid.join(profiles, ["profile", "age"], "left")
    g, m, age = F.col("grace"), F.col("maturity"), F.col("age")
    equal = F.when((age >= g + 1) & (age <= m), F.lit(100.0) / (m - g)).otherwise(F.lit(0.0))
    amort = F.when(F.col("profile").isNull(), equal).otherwise(z("pct"))
    grid = grid.withColumn("amortization", amort)
    grid = grid.withColumn(
        "stock", F.lit(100.0) - F.sum("amortization").over(running("instrument", order="age"))
    )
    prev_stock = F.lag("stock", 1).over(Window.partitionBy(*KEY, "instrument").orderBy("age"))
    grid = grid.withColumn(
        "interest",
        F.when(age == 0, F.lit(0.0)).otherwise(prev_stock * F.col("rate") / F.lit(100.0)),
    ).withColumn("debt_service", F.col("amortization") + F.col("interest"))
    q = discount_factor()
    after = Window.partitionBy(*KEY, "instrument").orderBy("age").rowsBetween(1, Window.unboundedFollowing)
    discounted = F.sum(F.col("debt_service") / F.pow(q, age.cast("double"))).over(after)
    last_age = F.col("last_year") - F.col("projection_year")
    pv = F.when(age == last_age, F.lit(0.0)).otherwise(F.pow(q, age.cast("double")) * discounted)
    return grid.withColumn("pv", pv).select(
        *KEY, "instrument", "age", "amortization", "stock", "interest", "debt_service", "pv"
    )


def unit_pv(schedule: DataFrame) -> DataFrame:
    """``u``: the unit loan's value at disbursement per 100 borrowed."""
    return schedule.filter(F.col("age") == 0).select(*KEY, "instrument", F.col("pv").alias("u"))


def repayment_plans(instruments: list[Instrument], repayment_profiles: DataFrame) -> DataFrame:
    """Per FX-path instrument, what 100 borrowed repay at each age (``repaid``) and owe just before (``owed``).

    After the last listed age nothing is repaid. Plans are the same in all scenarios (broadcast: a fixed dimension).
    """
    profiles: dict[str, dict[int, float]] = {}
    for row in collect_dimension(repayment_profiles.select("profile", "age", "pct")):
        profiles.setdefault(row["profile"], {})[row["age"]] = row["pct"] or 0.0
    plans = []
    for i in fx_instruments(instruments):
        equal = dict.fromkeys(range(i.grace + 1, i.maturity + 1), 100.0 / (i.maturity - i.grace))
        parts = equal if i.profile is None else profiles.get(i.profile, {})
        repaid = [parts.get(age, 0.0) for age in range(max(parts, default=0) + 2)]
        plans.append((i.instrument, repaid, [100.0, *(100.0 - total for total in accumulate(repaid[:-1]))]))
    schema = "instrument string, repaid array<double>, owed array<double>"
    return F.broadcast(repayment_profiles.sparkSession.createDataFrame(plans, schema))


def loan_values(
    scenarios: DataFrame,
    instruments: list[Instrument],
    terms: DataFrame,
    average_rates: DataFrame,
    repayment_profiles: DataFrame,
) -> DataFrame:
    """Per scenario and FX-path instrument: its ``rate``, and ``u``, what :func:`unit_pv` finds from the whole schedule."""
    settings = ("projection_year", "last_year", "discount_rate")
    grid = expand_instruments(scenarios.repartition(*KEY), fx_instruments(instruments), terms, *KEY, *settings)
    loans = _with_rate(grid, average_rates).join(repayment_plans(instruments, repayment_profiles), "instrument")
    years = F.col("last_year") - F.col("projection_year")
    ages = loans.withColumn("age", F.explode(F.sequence(F.lit(0), years)))
    age = F.col("age")
    interest = F.get("owed", F.least(age, F.size("owed") - 1)) * F.col("rate") / F.lit(100.0)
    service = F.coalesce(F.get("repaid", age), F.lit(0.0)) + interest
    # Nothing is due at age 0; that row only gives a loan of the last year its value, 0.
    due = F.when(age > 0, service / F.pow(discount_factor(), age.cast("double"))).when(years == 0, F.lit(0.0))
    return ages.groupBy(*KEY, "instrument").agg(F.first("rate").alias("rate"), F.sum(due).alias("u"))


def fx_flows(panel: DataFrame, instruments: list[Instrument], terms: DataFrame, values: DataFrame) -> DataFrame:
    """Per scenario, FX-path instrument and year ``P..T``: zero-filled disbursement, grace, maturity, ``rate`` and ``u``.

    A scenario's :func:`loan_values` are joined to its panel rows as one array. Each
    row is then fanned out to the FX-path instruments (a bounded literal
    list of codes and their disbursement series) and joined to the broadcast
    instrument table, so the rows stay in the panel's scenario partitioning.
    """
    loan = F.struct("instrument", "rate", "u")
    of_scenario = values.groupBy(*KEY).agg(F.sort_array(F.collect_list(loan)).alias("loans"))
    proj = panel.filter(F.col(YEAR) >= F.col("projection_year")).join(of_scenario, list(KEY), "left")
    cols = set(panel.columns)
    entries = []
    for i in sorted(fx_instruments(instruments), key=lambda i: i.instrument):
        d = F.col(i.disbursement_series) if i.disbursement_series in cols else F.lit(None)
        entries.append(d.cast("double"))
    rows = proj.select(*KEY, YEAR, *LEDGER_SETTINGS, "loans", F.posexplode(F.array(*entries)).alias("position", "disbursement"))
    loan = F.get("loans", F.col("position"))
    return rows.select(
        *KEY, YEAR, *LEDGER_SETTINGS, loan["instrument"].alias("instrument"), z("disbursement").alias("disbursement"),
        loan["rate"].alias("rate"), loan["u"].alias("u"),
    ).join(terms.select("instrument", "grace", "maturity"), "instrument")


def with_creditors(ledger: DataFrame, terms: DataFrame) -> DataFrame:
    """Adds each instrument's place in the creditor hierarchy.

    Done after the ledger's windows, which would otherwise sort these texts with every row.
    """
    return ledger.join(terms.select("instrument", "market", "currency", "sub_group", "creditor_group", "path"), "instrument")


def _cumulative_at(arr: Column, year: Column) -> Column:
    """Cumulative disbursement in ``year`` from the series' array, 0 before the projection year."""
    idx = year - F.col("projection_year") + 1
    return F.when(idx >= 1, F.try_element_at(arr, idx.cast("int"))).otherwise(F.lit(0.0))


def fx_amortization(flows: DataFrame) -> DataFrame:
    """Adds ``amortization``: equal principal on every past disbursement."""
    df = flows.withColumn("_cum", F.sum("disbursement").over(running("instrument")))
    df = df.withColumn("_cum_all", F.collect_list("_cum").over(all_rows("instrument")))
    g, m, t = F.col("grace"), F.col("maturity"), F.col(YEAR)
    amort = (_cumulative_at(F.col("_cum_all"), t - g - 1) - _cumulative_at(F.col("_cum_all"), t - m - 1)) / (
        m - g
    ).cast("double")
    return df.withColumn("amortization", amort).drop("_cum_all")


def fx_debt_ledger(flows: DataFrame) -> DataFrame:
    """Adds amortization, stock, interest and debt service to FX-path flows."""
    df = fx_amortization(flows)
    df = df.withColumn(
        "stock",
        floor_round(F.col("_cum") - F.sum("amortization").over(running("instrument")), 6, floor=0.0),
    ).drop("_cum")
    prev = F.lag("stock", 1).over(Window.partitionBy(*KEY, "instrument").orderBy(YEAR))
    df = df.withColumn(
        "interest",
        F.when(F.col(YEAR) == F.col("projection_year"), F.lit(0.0)).otherwise(
            prev * F.col("rate") / F.lit(100.0)
        ),
    )
    return df.withColumn("debt_service", F.col("amortization") + F.col("interest"))


def fx_debt_pv(ledger: DataFrame, unit_values: DataFrame | None = None) -> DataFrame:
    """Adds ``pv``: the floored yearly PV recurrence, solved with running sums and minima.

    ``unit_values`` gives ``u`` by scenario and instrument; without it, ``u`` is a column of the ledger.
    """
    df = ledger if unit_values is None else ledger.join(unit_values, [*KEY, "instrument"], "left")
    q = discount_factor()
    i = (F.col(YEAR) - F.col("projection_year")).cast("double")
    a = F.col("disbursement") * F.col("u") / F.lit(100.0)
    w = Window.partitionBy(*KEY, "instrument").orderBy(YEAR)
    df = df.withColumn("_a", a)
    df = df.withColumn(
        "_inc", (q * F.lag("_a", 1, 0.0).over(w) - F.col("debt_service")) / F.pow(q, i)
    )
    run = running("instrument")
    df = df.withColumn("_z", F.sum("_inc").over(run)).withColumn(
        "_gaps", F.sum(F.when(F.col("_inc").isNull(), 1).otherwise(0)).over(run)
    )
    df = df.withColumn("_zmin", F.min("_z").over(run))
    v = F.pow(q, i) * (F.col("_z") - F.least(F.lit(0.0), F.col("_zmin"))) + F.col("_a")
    pv = F.when(F.col("_gaps") == 0, floor_round(v, 6, floor=0.0))
    return df.withColumn("pv", pv).drop("_a", "_inc", "_z", "_gaps", "_zmin")


FX_LEDGER_COLUMNS = (
    "entity",
    "scenario",
    "instrument",
    "year",
    "disbursement",
    "amortization",
    "stock",
    "interest",
    "debt_service",
)
