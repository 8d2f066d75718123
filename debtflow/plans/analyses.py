"""Analyses on top of the debt model: stress tests, comparisons, reconciliation and series tools.

Each job takes a Spark session and an input folder, like those of
:mod:`debtflow.plans.queries`, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.config import new_folder
from debtflow.functions.series import (
    KEY,
    YEAR,
    apply_series_function as add_series,
    compound_factor as compounded,
    merge_series as merged,
    running_total as accumulated,
    slice_years as between_years,
    z,
)
from debtflow.operators.panel import attach_settings, missing_inputs
from debtflow.operators.rollups import EXTERNAL_TOTAL, MEASURES, NEW_MLT, instrument_rows
from debtflow.plans.model import DebtModel
from debtflow.sources.dimensions import catalog_variables
from debtflow.sources.sheets import current_lines, ingest_input_sheets, line_values

#: Headline ratios in percent, and the panel series that hold them.
BURDEN_RATIOS = {
    "pv_to_gdp": "ble_35",
    "pv_to_exports": "ble_36",
    "pv_to_revenue": "ble_37",
    "service_to_exports": "ble_39",
    "service_to_revenue": "ble_40",
}
HEADLINE_RATIOS = {"debt_to_gdp": "ble_12", **BURDEN_RATIOS}

#: What each shock does to input series, from the year after the first projection year on.
SHOCKS = {
    "depreciation": {"ENDE": "ENDE * 1.3D", "ENDA": "ENDA * 1.3D", "NGDPD": "NGDPD / 1.3D"},
    "exports": {"BX": "BX * 0.9D", "BCA": "BCA - 0.1D * coalesce(BX, 0D)"},
}
UNSHOCKED = "none"

#: Percent above which a ratio signals debt distress.
THRESHOLDS = {"pv_to_gdp": 40.0, "pv_to_exports": 180.0, "service_to_exports": 15.0, "service_to_revenue": 18.0}

DEBT_FLOWS = ("old_debt_service", "new_external_loans", "new_local_issues")


def _ratios(model: DebtModel, names: Mapping[str, str]) -> DataFrame:
    """Named ratios of every scenario and year, with the projection year."""
    panel = model.panel(names.values())
    return panel.select(*KEY, YEAR, "projection_year", *[F.col(code).alias(name) for name, code in names.items()])


def _by_indicator(names) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(n).alias("indicator"), F.col(n).alias("value")) for n in names]))


# series tools --------------------------------------------------------------------
def reserve_cover(table: pd.DataFrame, window: int = 3) -> pd.Series:
    """Reserves in months of imports, averaged over the last ``window`` years as far as known."""
    imports = pd.concat([table["BM"].shift(k) for k in range(window)], axis=1).mean(axis=1)
    return 12 * table["RES"] / imports.where(imports != 0)


def apply_series_function(spark: SparkSession, path: str) -> DataFrame:
    """Reserve cover in months of imports, added to the panel as a user's own series."""
    panel = DebtModel(spark, path).reading(["RES", "BM"]).input_panel.select(*KEY, YEAR, "RES", "BM")
    return add_series(panel, "reserve_cover", reserve_cover, window=3).select(*KEY, YEAR, "reserve_cover")


def compound_factor(spark: SparkSession, path: str) -> DataFrame:
    """Real growth since projections began and the discount factor, per scenario and projection year."""
    panel = DebtModel(spark, path).reading(["NGDP_RPCH"]).input_panel
    years = F.col(YEAR) - F.col("projection_year") + 1
    return between_years(panel, F.col("projection_year")).select(
        *KEY,
        YEAR,
        compounded("NGDP_RPCH").alias("growth_factor"),
        F.pow(1 + F.col("discount_rate") / 100, years).alias("discount_factor"),
    )


def running_total(spark: SparkSession, path: str) -> DataFrame:
    """Each debt flow's amount since projections began and the amount still to come."""
    m = DebtModel(spark, path)
    flows = catalog_variables(m.tables.series_catalog.filter(F.col("family").isin(*DEBT_FLOWS)))
    values = attach_settings(m.curated.filter(F.col("variable").isin(flows)), m.scenarios)
    return between_years(values, F.col("projection_year")).select(
        *KEY,
        "variable",
        YEAR,
        "value",
        accumulated("value", "variable").alias("to_date"),
        accumulated("value", "variable", reverse=True).alias("remaining"),
    )


def slice_years(spark: SparkSession, path: str, span: int = 10) -> DataFrame:
    """Curated values of the first projection year and the ``span`` years after it."""
    m = DebtModel(spark, path)
    start = F.col("projection_year")
    return between_years(attach_settings(m.curated, m.scenarios), start, start + span).select(
        *KEY, "variable", YEAR, "value"
    )


def merge_series(spark: SparkSession, path: str) -> DataFrame:
    """Baseline input sheets, completed by the series that only the borrower's update sheet has."""
    t = DebtModel(spark, path).tables
    return merged(ingest_input_sheets(t.sheet_rows, t.series_catalog), "baseline", "update")


# comparisons of scenarios --------------------------------------------------------
def scenario_deltas(spark: SparkSession, path: str) -> DataFrame:
    """Headline ratios of each stress run minus those of the baseline that it stresses, by year."""
    m = DebtModel(spark, path)
    run = F.struct("entity", "scenario", F.lit(True).alias("is_run"))
    base = F.struct(
        F.col("base_entity").alias("entity"), F.col("base_scenario").alias("scenario"), F.lit(False).alias("is_run")
    )
    sides = m.tables.simulations.select(
        "simulation_id",
        F.struct("entity", "scenario", "base_entity", "shock").alias("of"),
        F.explode(F.array(run, base)).alias("side"),
    ).select("simulation_id", "of", "side.*")
    both = sides.join(_ratios(m, HEADLINE_RATIOS), list(KEY)).groupBy("simulation_id", "of", YEAR)
    deltas = [
        (F.max(F.when(F.col("is_run"), F.col(r))) - F.max(F.when(~F.col("is_run"), F.col(r)))).alias(r)
        for r in HEADLINE_RATIOS
    ]
    known = both.agg(F.count("*").alias("_sides"), *deltas).filter(F.col("_sides") == 2)
    return known.select("simulation_id", "of.*", YEAR, *HEADLINE_RATIOS)


def ratio_fan_chart(spark: SparkSession, path: str) -> DataFrame:
    """Percentiles of each borrower's headline ratios across its scenarios, by projection year."""
    ratios = between_years(_ratios(DebtModel(spark, path), BURDEN_RATIOS), F.col("projection_year"))
    rows = ratios.select("entity", YEAR, _by_indicator(BURDEN_RATIOS).alias("r")).select("entity", YEAR, "r.*")
    shares = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    spread = rows.groupBy("entity", "indicator", YEAR).agg(
        F.count("value").alias("n_values"), F.percentile("value", F.array(*map(F.lit, shares.values()))).alias("p")
    )
    return spread.select("entity", "indicator", YEAR, "n_values", *[F.get("p", i).alias(n) for i, n in enumerate(shares)])


# stress tests --------------------------------------------------------------------
def stressed_ratios(
    spark: SparkSession, path: str, shocks: Mapping[str, Mapping[str, str]], delay: int = 1
) -> DataFrame:
    """Headline ratios of every scenario under each shock (series name to SQL expression), by projection year.

    All shocks run in one model: a scenario under a shock is one more scenario,
    whose key is the pair of both names. Shocks begin ``delay`` years after the first projection year.
    """
    m = DebtModel(spark, path)

    def under_each(df: DataFrame) -> DataFrame:
        pairs = F.array(*[F.struct("scenario", F.lit(name).alias("shock")) for name in shocks])
        rest = [c for c in df.columns if c != "scenario"]
        return df.select(*rest, F.explode(pairs).alias("scenario"))

    def shock(panel: DataFrame) -> DataFrame:
        changed = {}
        for series in {s for change in shocks.values() for s in change}:
            value = F.col(series)
            for name, change in shocks.items():
                if series in change:
                    hit = (F.col("scenario.shock") == name) & (F.col(YEAR) >= F.col("projection_year") + delay)
                    value = F.when(hit, F.expr(change[series])).otherwise(value)
            changed[series] = value
        present = {s: v for s, v in changed.items() if s in panel.columns}
        return panel.withColumns(present)

    curated = under_each(m.curated.select(*KEY, "variable", YEAR, "value"))
    read = {s for change in shocks.values() for s in change}
    stressed = DebtModel(
        spark, path, scenarios=under_each(m.scenarios), curated=curated, shock=shock, shock_series=read
    )
    ratios = between_years(_ratios(stressed, BURDEN_RATIOS), F.col("projection_year"))
    return ratios.select("entity", "scenario.*", YEAR, *BURDEN_RATIOS)


def stress_tests(spark: SparkSession, path: str) -> DataFrame:
    """Headline ratios of every scenario under a depreciation and under a loss of exports."""
    return stressed_ratios(spark, path, SHOCKS)


def distress_signals(spark: SparkSession, path: str, thresholds: Mapping[str, float] = THRESHOLDS) -> DataFrame:
    """Risk of debt distress by scenario and ratio: above the threshold as projected, only under stress, or never."""
    ratios = stressed_ratios(spark, path, {UNSHOCKED: {}, **SHOCKS})
    limit = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
    rows = ratios.select(*KEY, "shock", YEAR, _by_indicator(thresholds).alias("r")).select(*KEY, "shock", YEAR, "r.*")
    rows = rows.withColumn("threshold", limit[F.col("indicator")])
    projected = F.col("shock") == UNSHOCKED
    above = projected & (F.col("value") > F.col("threshold"))
    highest = F.max(F.when(projected & F.col("value").isNotNull(), F.struct("value", (-F.col(YEAR)).alias("before"))))
    signals = rows.groupBy(*KEY, "indicator", "threshold").agg(
        F.count_if(above).alias("years_above"),
        F.min(F.when(above, F.col(YEAR))).alias("first_year_above"),
        highest.alias("highest"),
        F.max(F.when(~projected, F.col("value"))).alias("stressed_peak"),
    )
    peak, stressed = F.col("highest.value"), F.col("stressed_peak")
    signal = (
        F.when(peak > F.col("threshold"), "high")
        .when(stressed > F.col("threshold"), "moderate")
        .when(peak.isNotNull() | stressed.isNotNull(), "low")
    )
    return signals.select(
        *KEY, "indicator", "threshold", "years_above", "first_year_above", peak.alias("peak"),
        (-F.col("highest.before")).alias("peak_year"), "stressed_peak", signal.alias("signal"),
    )


# checks and other inputs ---------------------------------------------------------
def ledger_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Instrument ledgers summed by creditor node, next to the roll-ups that should equal them."""
    m = DebtModel(spark, path).of_instruments()
    measures = F.explode(F.array(*[F.struct(F.lit(x).alias("measure"), F.col(x).alias("value")) for x in MEASURES]))
    kinds = m.terms.select("instrument", "market", "holder", "currency", "term")
    rows = instrument_rows(m.fx_ledger_pv, m.lc_ledger).join(kinds, "instrument")
    rows = rows.join(m.scenarios.select(*KEY, "residency_based"), list(KEY))
    external, abroad, foreign = F.col("market") == "external", F.col("holder") == "nonresident", F.col("currency") == "fc"
    counted = F.when(F.col("residency_based"), abroad).otherwise(foreign)
    long_term = external | ((F.col("term") == "mlt") & counted)
    nodes = F.array("sub_group", "creditor_group", F.when(external, EXTERNAL_TOTAL), F.when(long_term, NEW_MLT))
    fanned = rows.withColumn("node", F.explode(F.array_compact(nodes))).select(
        *KEY, YEAR, "node", "residency_based", measures.alias("m")
    )
    key = [*KEY, YEAR, "node", "measure"]
    ledgers = fanned.select(*KEY, YEAR, "node", "residency_based", "m.*").groupBy(*key, "residency_based")
    mlt = m.new_mlt.withColumn("node", F.lit(NEW_MLT))
    groups = m.fx_rollup.unionByName(m.lc_rollup).filter(F.col("level") != "instrument").drop("level").unionByName(mlt)
    reported = groups.select(*KEY, YEAR, "node", measures.alias("m")).select(
        *KEY, YEAR, "node", "m.measure", F.col("m.value").alias("node_total")
    )
    joined = ledgers.agg(F.sum(z("value")).alias("ledger_total")).join(reported, key, "left")
    allowed = 0.000001 * F.greatest(F.lit(1.0), F.abs("ledger_total"))
    matches = F.coalesce(F.abs(F.col("ledger_total") - F.col("node_total")) <= allowed, F.lit(False))
    return joined.select(*key, "residency_based", "ledger_total", "node_total", matches.alias("matches"))


def sheet_debt_ratios(
    spark: SparkSession, path: str, folder: str | None = None, first_year: int = 2006, last_year: int = 2070
) -> DataFrame:
    """Headline ratios and residual financing of borrowers known only from input sheets.

    Projections start after the last known stock of external debt, or in 2018.
    Writes two tables to ``folder``, by default a new one in the shared folder:
    ``series``, every series of the model for these runs, from which the ratios
    are read, and ``missing_inputs``, the declared series that a run's sheet has no line for.
    """
    folder = folder or new_folder(spark, "sheet-runs")
    t = DebtModel(spark, path).tables
    lines = current_lines(t.sheet_rows, t.series_catalog)
    values = line_values(lines).drop("file_name")
    known_stock = (F.col("variable") == "PPG_X_MLT") & F.col(YEAR).between(first_year, last_year - 1)
    runs = values.groupBy(*KEY).agg(
        F.lit(first_year).alias("first_year"),
        F.coalesce(F.max(F.when(known_stock, F.col(YEAR))) + 1, F.lit(2018)).alias("projection_year"),
        F.lit(last_year).alias("last_year"),
        F.lit(True).alias("residency_based"),
        F.lit(5.0).alias("discount_rate"),
    )
    model = DebtModel(spark, path, scenarios=runs, curated=between_years(values, first_year, last_year))
    missing_inputs(lines, runs, model.variables).write.parquet(f"{folder}/missing_inputs")
    model.panel(model.every_series).write.parquet(f"{folder}/series")
    ratios = {**HEADLINE_RATIOS, "residual": "i5_112"}
    return spark.read.parquet(f"{folder}/series").select(*KEY, YEAR, *[F.col(c).alias(name) for name, c in ratios.items()])
