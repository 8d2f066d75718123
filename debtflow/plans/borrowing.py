"""Analyses of new borrowing: its cost and risk, its creditors, room for more of it, and the effect of data revisions.

Each job takes a Spark session and an input folder, like those of
:mod:`debtflow.plans.queries`, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.functions.series import KEY, YEAR, slice_years, z
from debtflow.operators.old_debt import OLD_CREDITORS
from debtflow.operators.panel import year_spine
from debtflow.plans.analyses import HEADLINE_RATIOS, THRESHOLDS, stressed_ratios
from debtflow.plans.model import DebtModel
from debtflow.sources.curation import first_and_current_values

BASELINE = "baseline"
#: Debt service, in USD millions, above which a borrower counts as paying a creditor.
LEAST_SERVICE = 0.000001
#: Percentage points by which planned loans must raise a ratio; less is the rounding of stocks.
LEAST_EFFECT = 1e-8


def portfolio_cost_and_risk(spark: SparkSession, path: str) -> DataFrame:
    """Stock, average rate and maturity, share due next year and foreign-currency share of new borrowing, by year.

    Every disbursement is followed on its own, from its year to the last one
    after which a part of it is still due, beyond the scenario's horizon as well.
    """
    m = DebtModel(spark, path).of_instruments()
    fx = m.fx_flows.filter("disbursement <> 0").select(
        *KEY, F.col(YEAR).alias("issued"), F.col("disbursement").alias("amount"), "rate", "grace", "maturity", "last_year", F.lit(True).alias("foreign")
    )
    lc = m.vintages.filter("amount <> 0").select(
        *KEY, F.col("issue_year").alias("issued"), "amount", "rate", "grace", "maturity", "last_year", F.lit(False).alias("foreign")
    )
    last = F.least(F.col("issued") + F.col("maturity") - 1, F.col("last_year"))
    loans = fx.unionByName(lc).withColumn(YEAR, F.explode(F.sequence("issued", last)))
    age, grace, maturity = F.col(YEAR) - F.col("issued"), F.col("grace"), F.col("maturity")
    # Equal parts fall due at the ages grace + 1 to maturity; those after this year are left.
    part = F.col("amount") / (maturity - grace) / F.when(F.col("foreign"), 1.0).otherwise(F.col("ENDE"))
    next_due = F.greatest(age, grace) + 1
    left = part * (maturity - next_due + 1)
    rates = m.input_panel.select(*KEY, YEAR, F.expr("nullif(ENDE, 0)").alias("ENDE"))
    owed = loans.join(rates, [*KEY, YEAR], "left").select(
        *KEY, YEAR, "rate", "foreign", left.alias("owed"),
        (left * ((next_due + maturity) / 2 - age)).alias("owed_years"), F.when(age >= grace, part).alias("due"),
    )
    with_rate, foreign = F.when(F.col("rate").isNotNull(), F.col("owed")), F.when(F.col("foreign"), F.col("owed"))
    sums = owed.groupBy(*KEY, YEAR).agg(
        F.sum("owed").alias("stock"), F.sum(with_rate * F.col("rate")).alias("cost"), F.sum(with_rate).alias("priced"),
        F.sum("owed_years").alias("owed_years"), F.sum("due").alias("due"), F.sum(foreign).alias("foreign"),
    )
    years = slice_years(year_spine(m.scenarios), F.col("projection_year")).select(*KEY, YEAR)
    any_stock = F.round("stock", 6) != 0

    def per(value, total):
        return F.when(any_stock, F.try_divide(value, total))

    return years.join(sums, [*KEY, YEAR], "left").select(
        *KEY, YEAR, z("stock").alias("stock"),
        per(F.col("cost"), F.col("priced")).alias("average_rate"),
        per(F.col("owed_years"), F.col("stock")).alias("average_maturity"),
        per(100 * z("due"), F.col("stock")).alias("due_next_year"),
        per(100 * z("foreign"), F.col("stock")).alias("foreign_share"),
    )


def creditor_flows(spark: SparkSession, path: str) -> DataFrame:
    """What each external creditor lends to and receives from all borrowers' baselines, by year."""
    of_baseline = F.col("scenario") == BASELINE
    whole = DebtModel(spark, path)
    m = DebtModel(spark, path, scenarios=whole.scenarios.filter(of_baseline), curated=whole.curated.filter(of_baseline))
    lending = {i.disbursement_series for i in m.instruments if i.path == "fx"}
    m = m.reading(lending | {f"OLD_{c}" for c in OLD_CREDITORS})
    old = F.array(*[F.struct(F.lit(c).alias("creditor"), z(f"OLD_{c}").alias("old_service")) for c in OLD_CREDITORS])
    years = slice_years(m.input_panel, F.col("projection_year")).select(*KEY, YEAR, F.inline(old))
    new = m.fx_ledger.select(
        *KEY, YEAR, F.regexp_replace("instrument", "^NEW_", "").alias("creditor"), "disbursement", F.col("debt_service").alias("new_service")
    )
    flows = years.join(new, [*KEY, YEAR, "creditor"], "left")
    service = z("old_service") + z("new_service")
    pays = service > LEAST_SERVICE
    top = F.min(F.when(pays, F.struct((-service).alias("order"), "entity"))).alias("top")
    sums = [F.sum(z(c)).alias(c) for c in ("disbursement", "old_service", "new_service")]
    total = flows.groupBy("creditor", YEAR).agg(F.count_if(pays).alias("borrowers"), top, *sums)
    received = F.col("old_service") + F.col("new_service")
    return total.select(
        "creditor", YEAR, "borrowers", "disbursement", "old_service", "new_service",
        (received - F.col("disbursement")).alias("net_flow"), F.col("top.entity").alias("top_borrower"),
        F.try_divide(-100 * F.col("top.order"), received).alias("top_share"),
    )


def revision_impact(spark: SparkSession, path: str) -> DataFrame:
    """Headline ratios by the values first delivered and by the current ones, and how many inputs differ.

    Both versions run in one model, in which a scenario's key is its name and the version.
    """
    t = DebtModel(spark, path).tables
    cells = first_and_current_values(t.observations, t.scenarios, t.series_catalog)

    def version(name: str):
        return F.struct("scenario", F.lit(name).alias("version"))

    values = F.inline(F.array(*[F.struct(version(v).alias("scenario"), F.col(v).alias("value")) for v in ("first", "current")]))
    settings = [c for c in t.scenarios.columns if c != "scenario"]
    both = t.scenarios.select(*settings, F.explode(F.array(version("first"), version("current"))).alias("scenario"))
    panel = DebtModel(spark, path, scenarios=both, curated=cells.select("entity", "variable", YEAR, values)).panel(HEADLINE_RATIOS.values())
    named = F.inline(F.array(*[F.struct(F.lit(n).alias("indicator"), F.col(c).alias("ratio")) for n, c in HEADLINE_RATIOS.items()]))
    ratios = panel.select("entity", "scenario.*", YEAR, named).groupBy(*KEY, "indicator", YEAR).agg(
        *[F.max(F.when(F.col("version") == v, F.col("ratio"))).alias(f"{v}_ratio") for v in ("first", "current")]
    )
    revised = cells.groupBy(*KEY).agg(F.count_if(~F.col("first").eqNullSafe(F.col("current"))).alias("revised_inputs"))
    return ratios.join(revised, list(KEY), "left").select(
        *KEY, "indicator", YEAR, "first_ratio", "current_ratio", (F.col("current_ratio") - F.col("first_ratio")).alias("change"),
        F.coalesce("revised_inputs", F.lit(0)).alias("revised_inputs"),
    )


def borrowing_space(spark: SparkSession, path: str, thresholds: Mapping[str, float] = THRESHOLDS) -> DataFrame:
    """By how much each scenario can scale its planned external loans before a ratio exceeds its threshold.

    Debt, its present value and its service are sums over loans, so every ratio is a
    straight line in the factor; the model runs once without the loans and once as planned.
    """
    m = DebtModel(spark, path)
    loans = [i.disbursement_series for i in m.instruments if i.market == "external"]
    runs = {"without": {s: f"0D * {s}" for s in loans}, "planned": {}}
    named = F.inline(F.array(*[F.struct(F.lit(n).alias("indicator"), F.col(n).alias("ratio"), F.lit(t).alias("threshold")) for n, t in thresholds.items()]))
    ratios = stressed_ratios(spark, path, runs, delay=0).select(*KEY, "shock", YEAR, named)
    lines = ratios.groupBy(*KEY, "indicator", "threshold", YEAR).agg(
        *[F.max(F.when(F.col("shock") == run, F.col("ratio"))).alias(run) for run in runs]
    )
    exceeded = F.col("without") > F.col("threshold")
    slope = F.col("planned") - F.col("without")
    factor = F.when(~exceeded & (slope > LEAST_EFFECT), (F.col("threshold") - F.col("without")) / slope)
    found = lines.groupBy(*KEY, "indicator").agg(
        F.count("without").alias("known"),
        F.min(F.when(exceeded, F.col(YEAR))).alias("first_exceeded"),
        F.min(F.when(factor.isNotNull(), F.struct(factor.alias("factor"), F.col(YEAR)))).alias("limit"),
    )
    planned = m.reading(loans).input_panel.filter(F.col(YEAR) >= F.col("projection_year")).groupBy(*KEY).agg(
        F.sum(sum((z(s) for s in loans), F.lit(0.0))).alias("loans")
    )
    status = (
        F.when(F.col("known") == 0, F.lit(None))
        .when(F.col("first_exceeded").isNotNull(), "exceeded")
        .when(F.col("limit").isNull(), "unlimited")
        .otherwise("limited")
    )
    limited = F.when(F.col("status") == "limited", F.col("limit"))
    return found.withColumn("status", status).join(planned, list(KEY)).select(
        *KEY, "indicator", "status", limited["factor"].alias("max_factor"),
        F.coalesce("first_exceeded", limited[YEAR]).alias("binding_year"),
        ((limited["factor"] - 1) * F.col("loans")).alias("space"),
    )
