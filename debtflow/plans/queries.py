"""Runnable jobs: each takes a Spark session and an input folder and returns a DataFrame.

Every job reads the model's input tables from ``path`` (Parquet tables named
after their content) and returns a lazy result with stable columns; nothing
is collected. Jobs share :class:`~debtflow.plans.model.DebtModel`, so a job
builds only the stages its result needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.config import new_folder, shared_folder
from debtflow.functions.series import KEY, YEAR
from debtflow.operators import baseline, indicators
from debtflow.operators.extrapolation import extrapolate, trend_columns
from debtflow.operators import fx_debt as fx_ops
from debtflow.operators.fx_debt import FX_LEDGER_COLUMNS
from debtflow.operators.indicators import columns_of
from debtflow.operators.lc_debt import LC_MEASURES
from debtflow.operators.old_debt import OLD_CREDITORS, RUNOFF_PAIRS
from debtflow.operators.old_debt import debt_runoff as runoff_rows
from debtflow.operators.old_debt import old_debt_present_value as old_debt_value
from debtflow.operators.panel import complete_years as year_counts
from debtflow.operators.panel import missing_inputs, to_panel, year_spine
from debtflow.operators.rollups import MEASURES
from debtflow.operators.rollups import new_borrowing_summary as borrowing_summary
from debtflow.plans.model import DebtModel
from debtflow.sources.curation import quarantined_observations as rejected_lines
from debtflow.sources.sheets import ingest_input_sheets as sheet_values
from debtflow.sources.tables import table_path
from debtflow.streaming.upserts import file_status, read_current, start_observation_upserts

PANEL_KEY = (*KEY, YEAR)

#: Series whose trend is compared with their projections: anchor, and years before it in which growth ends.
TREND_ANCHORS = {
    **dict.fromkeys(("NGDPD", "NGDP_R", "BX", "BM", "GRG", "GE"), ("projection_year", 1)),
    "RES": (2014, 0),
    "PPG_X_MLT": (None, 0),
}


# inputs ------------------------------------------------------------------------
def curate_observations(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """One current value per scenario, series and year (latest revision wins).

    Writes the tables ``curated_values`` and ``quarantine`` (the rejected lines) to
    ``folder``, by default a new one in the shared folder, and returns the curated table.
    """
    folder = folder or new_folder(spark, "curation")
    quarantined_observations(spark, path, folder)
    DebtModel(spark, path).curated.write.parquet(f"{folder}/curated_values")
    return spark.read.parquet(f"{folder}/curated_values")


def quarantined_observations(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Observation lines rejected by curation, one per line id, with the reason; written as table ``quarantine``."""
    t = DebtModel(spark, path).tables
    table = f"{folder or new_folder(spark, 'curation')}/quarantine"
    rejected_lines(t.observations, t.scenarios, t.series_catalog).write.parquet(table)
    return spark.read.parquet(table)


def ingest_input_sheets(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Parsed annual values from the latest wide input sheet of each borrower scenario.

    Writes them as table ``sheet_values`` to ``folder`` (by default a new one in the checkpoint folder).
    """
    t = DebtModel(spark, path).tables
    table = f"{folder or new_folder(spark, 'sheets')}/sheet_values"
    sheet_values(t.sheet_rows, t.series_catalog).write.parquet(table)
    return spark.read.parquet(table)


def check_missing_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Declared input series never delivered, per scenario."""
    m = DebtModel(spark, path)
    return missing_inputs(m.curated, m.scenarios, m.variables)


def complete_years(spark: SparkSession, path: str) -> DataFrame:
    """Each scenario's dense year axis with counts of delivered and blank series."""
    m = DebtModel(spark, path)
    return year_counts(m.curated, m.scenarios)


def build_input_panel(spark: SparkSession, path: str) -> DataFrame:
    """The input panel: every declared series as a column, exchange rates extended."""
    m = DebtModel(spark, path)
    settings = ("first_year", "projection_year", "last_year", "residency_based", "discount_rate")
    return m.input_panel.select(*PANEL_KEY, *settings, *m.variables, "ENDE_extended", "ENDA_extended")


def exchange_rate_trend(spark: SparkSession, path: str) -> DataFrame:
    """Anchor year and value and trailing mean growth of ENDE and ENDA per scenario."""
    m = DebtModel(spark, path)
    wide = to_panel(m.curated.filter(F.col("variable").isin("ENDE", "ENDA")), ["ENDE", "ENDA"])
    panel = year_spine(m.scenarios).join(wide, [*PANEL_KEY], "left")
    for x in ("ENDE", "ENDA"):
        panel = trend_columns(panel, x, prefix=x)
    first = panel.filter(F.col(YEAR) == F.col("first_year"))
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(x).alias("variable"),
                    F.col(f"{x}_anchor_year").alias("anchor_year"),
                    F.col(f"{x}_anchor_value").alias("anchor_value"),
                    F.col(f"{x}_growth").alias("growth"),
                    F.col(f"{x}_n_rates").alias("n_rates"),
                )
                for x in ("ENDE", "ENDA")
            ]
        )
    ).alias("r")
    return first.select(*KEY, rows).select(*KEY, "r.*")


def extrapolated_exchange_rates(spark: SparkSession, path: str) -> DataFrame:
    """ENDE and ENDA on every horizon year, extended geometrically past the last value."""
    m = DebtModel(spark, path)
    return m.reading(["ENDE", "ENDA"]).input_panel.select(
        *PANEL_KEY,
        F.col("ENDE").alias("ende"),
        F.col("ENDA").alias("enda"),
        F.col("ENDE_extended").alias("ende_extended"),
        F.col("ENDA_extended").alias("enda_extended"),
    )


def trend_projections(
    spark: SparkSession, path: str, anchors: Mapping[str, tuple[str | int | None, int]] = TREND_ANCHORS, periods: int = 5
) -> DataFrame:
    """Each series continued by its own past growth, beside what was delivered.

    ``anchors`` gives each series' anchor (a year, a settings column such as
    ``projection_year``, or None for its last value) and how many years before it growth is measured.
    """
    panel, rows = DebtModel(spark, path).reading(anchors).input_panel, []
    for x, (anchor, offset) in anchors.items():
        year = F.col(anchor) if isinstance(anchor, str) else anchor
        panel = extrapolate(panel.withColumn(f"{x}_delivered", F.col(x)), [x], periods, keep_trend=True, anchor=year, offset=offset)
        parts = {"delivered": f"{x}_delivered", "trend": x, "anchor_year": f"{x}_anchor_year", "growth": f"{x}_growth"}
        rows.append(F.struct(F.lit(x).alias("variable"), *[F.col(c).alias(name) for name, c in parts.items()]))
    return panel.select(*PANEL_KEY, F.explode(F.array(*rows)).alias("r")).select(
        *KEY, "r.variable", YEAR, "r.delivered", "r.trend", "r.anchor_year", "r.growth"
    )


# rates and terms ---------------------------------------------------------------
def filled_rate_curves(spark: SparkSession, path: str) -> DataFrame:
    """Domestic curve rates per scenario over the projection years, carried forward."""
    return DebtModel(spark, path).filled_curves.select(*KEY, "instrument", YEAR, "rate")


def average_domestic_rate(spark: SparkSession, path: str) -> DataFrame:
    """Flat rate of each domestic foreign-currency instrument per scenario."""
    return DebtModel(spark, path).average_rates


def instrument_terms(spark: SparkSession, path: str) -> DataFrame:
    """Every instrument's terms and ledger path for every scenario."""
    return DebtModel(spark, path).scenario_terms


# FX path -----------------------------------------------------------------------
def unit_loan_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Schedule and remaining PV of 100 borrowed, by instrument and loan age."""
    return DebtModel(spark, path).unit_schedule


def unit_pv(spark: SparkSession, path: str) -> DataFrame:
    """PV at disbursement of 100 borrowed on each FX-path instrument's terms."""
    return DebtModel(spark, path).unit_values


def fx_amortization(spark: SparkSession, path: str) -> DataFrame:
    """Equal-principal amortization of past disbursements, by FX-path instrument and year."""
    return fx_ops.fx_amortization(DebtModel(spark, path).of_instruments("fx").fx_flows).select(
        *KEY, "instrument", YEAR, "disbursement", "amortization"
    )


def fx_debt_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Yearly ledger of each FX-path instrument."""
    return DebtModel(spark, path).of_instruments("fx").fx_ledger.select(*FX_LEDGER_COLUMNS)


def fx_debt_pv(spark: SparkSession, path: str) -> DataFrame:
    """PV of each FX-path instrument's outstanding new debt, by year."""
    return DebtModel(spark, path).of_instruments("fx").fx_ledger_pv.select(*KEY, "instrument", YEAR, "pv")


# LC path -----------------------------------------------------------------------
def debt_vintages(spark: SparkSession, path: str) -> DataFrame:
    """Each year's local-currency issue with its issue-year rate."""
    return DebtModel(spark, path).of_instruments("lc").vintages.select(
        *KEY, "instrument", "issue_year", "amount", "rate", "grace", "maturity"
    )


def lc_vintage_schedule(spark: SparkSession, path: str) -> DataFrame:
    """Every vintage's repayment schedule over its life, in LCU and USD."""
    return DebtModel(spark, path).of_instruments("lc").vintage_schedule.select(
        *KEY,
        "instrument",
        "issue_year",
        YEAR,
        "amortization",
        "stock",
        "interest",
        "amortization_usd",
        "stock_usd",
        "interest_usd",
        "debt_service_usd",
    )


def lc_vintage_pv(spark: SparkSession, path: str) -> DataFrame:
    """PV of every vintage in USD: the lesser of stock and discounted remaining service."""
    return DebtModel(spark, path).of_instruments("lc").vintage_pv.select(
        *KEY, "instrument", "issue_year", YEAR, "npv_usd", "pv_usd"
    )


def lc_debt_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Yearly ledger of each LC-path instrument summed over its vintages."""
    return DebtModel(spark, path).of_instruments("lc").lc_ledger.select(
        *KEY, "instrument", YEAR, "disbursement", "disbursement_usd", *LC_MEASURES
    )


# roll-ups ----------------------------------------------------------------------
def fx_financing_rollup(spark: SparkSession, path: str) -> DataFrame:
    """FX ledgers rolled up by instrument, sub-group, creditor group and external total."""
    return DebtModel(spark, path).of_instruments("fx").fx_rollup


def lc_financing_rollup(spark: SparkSession, path: str) -> DataFrame:
    """LC ledgers rolled up by instrument and creditor group, in USD."""
    return DebtModel(spark, path).of_instruments("lc").lc_rollup


def new_external_debt(spark: SparkSession, path: str) -> DataFrame:
    """New external borrowing over all external creditor groups."""
    return DebtModel(spark, path).of_instruments("fx").new_external


def new_mlt_debt(spark: SparkSession, path: str) -> DataFrame:
    """New MLT external debt on the scenario's debt basis."""
    return DebtModel(spark, path).of_instruments().new_mlt


def new_borrowing_summary(spark: SparkSession, path: str) -> DataFrame:
    """Stock, service and PV of all new borrowing, in USD, by scenario and year."""
    m = DebtModel(spark, path).of_instruments()
    return borrowing_summary(m.fx_ledger_pv, m.lc_ledger)


def instrument_measure(
    spark: SparkSession, path: str, instrument: str = "NEW_IDA1", measure: str = "pv"
) -> DataFrame:
    """One instrument's ledger measure as an annual series (USD), missing before projections."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")
    m = DebtModel(spark, path)
    known = {i.instrument: i for i in m.instruments}
    if instrument not in known:
        raise ValueError(f"unknown instrument {instrument!r}")
    m = m.of_instruments(known[instrument].path)
    if known[instrument].path == "fx":
        rows = m.fx_ledger_pv.filter(F.col("instrument") == instrument).select(
            *PANEL_KEY, F.col(measure).alias("value")
        )
    else:
        usd = {"disbursement": "disbursement_usd"}.get(measure, f"{measure}_usd")
        rows = m.lc_ledger.filter(F.col("instrument") == instrument).select(
            *PANEL_KEY, F.col(usd).alias("value")
        )
    return year_spine(m.scenarios).select(*PANEL_KEY).join(rows, list(PANEL_KEY), "left")


# old debt ----------------------------------------------------------------------
def old_debt_present_value(spark: SparkSession, path: str) -> DataFrame:
    """PV of old external debt service by creditor and in total."""
    m = DebtModel(spark, path)
    return old_debt_value(m.reading(f"OLD_{c}" for c in OLD_CREDITORS).input_panel, m.scenarios)


def debt_runoff(spark: SparkSession, path: str) -> DataFrame:
    """Run-off of old debt stocks less cumulative scheduled principal."""
    m = DebtModel(spark, path)
    series = sorted({name for pair in RUNOFF_PAIRS for name in pair})
    return runoff_rows(m.reading(series).input_panel, m.scenarios)


def residual_financing(spark: SparkSession, path: str) -> DataFrame:
    """The financing gap rolled over in one-year local bills, years ``P-1..T``.

    Where projections begin in a scenario's first year, ``P-1`` lies before its panel.
    """
    m = DebtModel(spark, path)
    rows = m.panel(["i5_112"]).filter(F.col(YEAR) >= F.col("projection_year") - 1)
    opening = m.scenarios.filter("projection_year = first_year").select(
        *KEY, (F.col("projection_year") - 1).alias(YEAR), F.lit(0.0).alias("residual")
    )
    return rows.select(*PANEL_KEY, F.col("i5_112").alias("residual")).unionByName(opening)


def residual_interest(spark: SparkSession, path: str) -> DataFrame:
    """Interest due on the rolled-over residual financing, years ``P..T``."""
    panel = DebtModel(spark, path).panel(["residual_financing_interest"])
    return panel.filter(F.col(YEAR) >= F.col("projection_year")).select(
        *PANEL_KEY, F.col("residual_financing_interest").alias("interest")
    )


# indicator sets ------------------------------------------------------------------
def _series_of(spark: SparkSession, path: str, stages) -> DataFrame:
    """The series that ``stages`` define, by scenario and year."""
    names = [name for name in columns_of(stages) if not name.startswith("_")]
    return DebtModel(spark, path).panel(names).select(*PANEL_KEY, *names)


def growth_and_prices(spark: SparkSession, path: str) -> DataFrame:
    """Real growth, USD deflator and its change, and depreciation."""
    return _series_of(spark, path, indicators.GROWTH_AND_PRICES).select(
        *PANEL_KEY, *indicators.GROWTH_AND_PRICES_COLUMNS
    )


def fiscal_and_trade_balances(spark: SparkSession, path: str) -> DataFrame:
    """Budget and trade deficits, primary balance, transfers, grants, FDI, other flows."""
    return _series_of(spark, path, indicators.FISCAL_AND_TRADE)


def commodity_shares(spark: SparkSession, path: str) -> DataFrame:
    """Fuel and non-fuel trade as fractions of exports and imports."""
    return _series_of(spark, path, indicators.COMMODITY_SHARES)


def revenue_and_grants(spark: SparkSession, path: str) -> DataFrame:
    """Revenue excluding grants, grants and the aid-flow memo item."""
    return _series_of(spark, path, indicators.REVENUE_AND_GRANTS).select(
        *PANEL_KEY, "mdd_45", "mdd_46", "mdd_95", "mdd_98", "mdd_104", "mdd_105", "mdd_103"
    )


def domestic_debt(spark: SparkSession, path: str) -> DataFrame:
    """Locally issued debt counted as domestic, LCU."""
    return _series_of(spark, path, indicators.DOMESTIC_DEBT).select(
        *PANEL_KEY, "i3_186", "i3_188", "i3_187", "i3_189", "i3_190", "i3_192", "i3_191"
    )


def locally_issued_external_debt(spark: SparkSession, path: str) -> DataFrame:
    """Locally issued debt counted as external, USD."""
    return _series_of(spark, path, indicators.LOCALLY_ISSUED_EXTERNAL).select(
        *PANEL_KEY, "i3_204", "i3_206", "i3_205", "i3_207", "i3_208"
    )


def old_local_debt_runoff(spark: SparkSession, path: str) -> DataFrame:
    """Run-off of old local debt by holder and currency."""
    return _series_of(spark, path, indicators.OLD_LOCAL_RUNOFF).select(
        *PANEL_KEY, "i5_162", "i5_164", "i5_163", "i5_166", "i5_168", "i5_167"
    )


def old_creditor_service(spark: SparkSession, path: str) -> DataFrame:
    """Old external debt service by creditor class and its implied interest."""
    return _series_of(spark, path, indicators.OLD_CREDITOR_SERVICE).select(
        *PANEL_KEY,
        "OLD_MULT_TOTAL",
        "OLD_OTHER_MULT_TOTAL",
        "OLD_PARIS_CLUB_TOTAL",
        "OLD_NON_PARIS_CLUB_TOTAL",
        "OLD_BILATERAL_TOTAL",
        "OLD_COMMERCIAL_TOTAL",
        "edd_42",
        "edd_44",
    )


def old_external_service(spark: SparkSession, path: str) -> DataFrame:
    """Old external service including locally issued debt held abroad."""
    return _series_of(spark, path, indicators.OLD_EXTERNAL_SERVICE).select(
        *PANEL_KEY,
        "edd_50", "edd_51", "edd_49", "edd_53", "edd_56", "edd_57", "edd_55", "edd_61", "edd_62", "edd_63",
    )


def old_mlt_stock(spark: SparkSession, path: str) -> DataFrame:
    """Old MLT external stock excluding arrears."""
    return _series_of(spark, path, indicators.OLD_MLT_STOCK).select(*PANEL_KEY, "edd_58", "edd_67")


def short_term_external_debt(spark: SparkSession, path: str) -> DataFrame:
    """Short-term external debt: bills falling due, stock, principal and interest."""
    return _series_of(spark, path, indicators.SHORT_TERM).select(
        *PANEL_KEY,
        "i5_188", "i5_191", "i5_193", "edd_359", "edd_360", "edd_362", "edd_363", "edd_364",
        "edd_367", "edd_368",
    )


def percent_of_gdp(spark: SparkSession, path: str) -> DataFrame:
    """Trade, transfer and FDI flows as percent of GDP."""
    return _series_of(spark, path, indicators.PERCENT_OF_GDP).select(
        *PANEL_KEY,
        "BX_per_GDP",
        "BM_per_GDP",
        "Trade_Deficit_per_GDP",
        "NCT_per_GDP",
        "NCTG_per_GDP",
        "NFDI_per_GDP",
    )


def external_debt_stock(spark: SparkSession, path: str) -> DataFrame:
    """Public, private and total external debt stocks."""
    return _series_of(spark, path, indicators.EXTERNAL_DEBT_STOCK).select(
        *PANEL_KEY,
        "mdd_9", "mdd_10", "mdd_8", "mdd_12", "mdd_13", "mdd_11", "mdd_6", "mdd_70", "mdd_81",
        "mdd_85", "mdd_89",
    )


def external_debt_service(spark: SparkSession, path: str) -> DataFrame:
    """External interest and amortization, public and total."""
    return _series_of(spark, path, indicators.EXTERNAL_DEBT_SERVICE).select(
        *PANEL_KEY,
        "i8_17", "edd_118", "edd_136", "edd_184", "edd_375", "mdd_19", "mdd_18", "mdd_24",
        "mdd_25", "mdd_23",
    )


def ppg_debt_pv(spark: SparkSession, path: str) -> DataFrame:
    """PV of PPG external debt: old, arrears, new and short-term parts."""
    return _series_of(spark, path, indicators.PPG_DEBT_PV)


def external_financing_need(spark: SparkSession, path: str) -> DataFrame:
    """Balance-of-payments items and the gross external financing need."""
    return _series_of(spark, path, indicators.EXTERNAL_FINANCING_NEED)


def public_financing_need(spark: SparkSession, path: str) -> DataFrame:
    """Gross public financing need before residual financing, LCU."""
    return _series_of(spark, path, indicators.PUBLIC_FINANCING_NEED).select(
        *PANEL_KEY,
        "i5_143", "i5_151", "i5_140", "i5_42", "i5_174_prime", "i5_185_prime", "i5_48_prime",
        "i5_49", "i5_47_prime", "i5_52", "i5_54", "i5_56_prime",
    )


def financing_gap(spark: SparkSession, path: str) -> DataFrame:
    """Public financing need left after external and planned domestic financing."""
    return _series_of(spark, path, indicators.FINANCING_GAP)


def public_debt_service(spark: SparkSession, path: str) -> DataFrame:
    """New domestic and total debt service including the rolled-over gap; interest bill."""
    names = (
        "i5_112", "residual_financing_interest", "i5_174", "i5_185", "i5_171", "i5_47", "i5_214",
        "mdd_21", "mdd_49",
    )
    return DebtModel(spark, path).panel(names).select(*PANEL_KEY, *names)


def external_debt_ratios(spark: SparkSession, path: str) -> DataFrame:
    """External debt as percent of GDP and its annual change."""
    return _series_of(spark, path, baseline.EXTERNAL_DEBT_RATIOS)


def current_account_flows(spark: SparkSession, path: str) -> DataFrame:
    """Non-interest current account deficit and its parts, % of GDP."""
    return _series_of(spark, path, baseline.CURRENT_ACCOUNT_FLOWS).select(
        *PANEL_KEY, "ble_17", "ble_19", "ble_20", "ble_18", "ble_21", "ble_22", "ble_23", "ble_24", "ble_31"
    )


def baseline_assumptions(spark: SparkSession, path: str) -> DataFrame:
    """Baseline macro assumptions and the effective interest rate."""
    return _series_of(spark, path, baseline.BASELINE_ASSUMPTIONS).select(
        *PANEL_KEY,
        "ble_46", "ble_48", "ble_49", "ble_50", "ble_51", "ble_52", "ble_53", "ble_54",
        "Effective_interest_rate", "ble_55", "ble_56", "ble_57", "ble_58", "ble_59", "ble_60",
        "ble_61", "ble_62", "ble_63",
    )


def debt_dynamics(spark: SparkSession, path: str) -> DataFrame:
    """Change in the external debt ratio split into its drivers."""
    return _series_of(spark, path, baseline.DEBT_DYNAMICS).select(
        *PANEL_KEY,
        "ble_43", "ble_43b", "ble_26", "ble_27", "ble_28", "ble_29", "ble_25", "ble_16", "ble_30", "ble_42",
    )


def debt_burden_ratios(spark: SparkSession, path: str) -> DataFrame:
    """Headline debt-burden ratios."""
    return _series_of(spark, path, baseline.DEBT_BURDEN_RATIOS).select(
        *PANEL_KEY,
        "ble_33", "ble_35", "ble_34", "ble_36", "ble_37", "ble_38", "mdd71", "ble_39", "ble_40", "ble_41",
    )


def grant_equivalent_financing(spark: SparkSession, path: str) -> DataFrame:
    """Grants plus the concessional part of new MLT external borrowing."""
    names = ("edd_387", "ble_65", "ble_64")
    return DebtModel(spark, path).panel(names).select(*PANEL_KEY, *names)


def domestic_debt_usd(spark: SparkSession, path: str) -> DataFrame:
    """Domestic debt stocks and service in USD."""
    return _series_of(spark, path, baseline.DOMESTIC_DEBT_USD)


def debt_composition(spark: SparkSession, path: str) -> DataFrame:
    """Debt composition memo items."""
    return _series_of(spark, path, baseline.DEBT_COMPOSITION)


def build_debt_panel(spark: SparkSession, path: str) -> DataFrame:
    """The whole model as one wide panel: inputs, ledger nodes, indicators and ratios."""
    m = DebtModel(spark, path)
    return m.panel(m.every_series)


# streaming -----------------------------------------------------------------------
def stream_observation_upserts(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Stream the observation feed into a keyed table of current values and return that table.

    Target, quarantine and progress live in ``folder``, by default one in the
    shared folder that belongs to this feed; calling the job again, also in a
    new session, goes on where it stopped. It runs until the feed is read.
    """
    source = table_path(path, "observations")
    if folder is None:
        status = file_status(spark, source)
        # A single file that was replaced is another feed; a folder grows.
        feed = f"{source} {status.getModificationTime() if status.isFile() else ''}"
        folder = f"{shared_folder(spark)}/observation-upserts-{uuid.uuid5(uuid.NAMESPACE_URL, feed).hex}"
    m = DebtModel(spark, path)
    query = start_observation_upserts(
        spark,
        source,
        m.scenarios,
        m.tables.series_catalog,
        target=f"{folder}/target",
        quarantine=f"{folder}/quarantine",
        checkpoint=f"{folder}/checkpoint",
    )
    query.awaitTermination()
    return read_current(spark, f"{folder}/target")
