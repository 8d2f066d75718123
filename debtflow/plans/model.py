"""The whole debt model for every scenario at once.

:class:`DebtModel` wires the operators into one lazy plan over the input
tables of a folder. Building a plan writes no data, except the input panel of
jobs whose ledgers read it several times. A job names
the series that it wants, and :meth:`DebtModel.panel` joins and computes only
what these depend on, down to the input series that are read from the feed:

1. curated values (one shuffle of the feed, by scenario) and the input panel;
2. filled rate curves and unit-loan values (small, per scenario and instrument);
3. FX ledgers and their PV; LC vintages, their schedules, PV and ledgers;
4. ledger series by instrument and creditor group, joined to the panel once;
5. the indicator sets, residual financing and the baseline ratios.

Every stage is keyed by scenario; joins between stages stay inside the
scenario partitioning (see :mod:`debtflow.config`). Tables that grow (observations,
scenarios, sheets) are never collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtflow.config import configure
from debtflow.functions.formulas import series_named
from debtflow.functions.series import KEY, YEAR, with_others_packed
from debtflow.operators import baseline, indicators
from debtflow.operators.fx_debt import (
    fx_debt_ledger,
    fx_debt_pv,
    fx_flows,
    loan_values,
    unit_loan_schedule,
    unit_pv,
    with_creditors,
)
from debtflow.operators.indicators import PANEL_ONLY_SETS, apply_stages, columns_of
from debtflow.operators.lc_debt import (
    debt_vintages,
    lc_debt_ledger,
    lc_flows,
    lc_vintage_pv,
    lc_vintage_schedule,
)
from debtflow.operators.old_debt import OLD_DEBT_VALUES, old_debt_present_value
from debtflow.operators.panel import EXTRAPOLATED, SETTINGS, build_input_panel, year_spine
from debtflow.operators.rates import average_domestic_rate, filled_rate_curves, instrument_terms
from debtflow.operators.residual import residual_financing, residual_interest
from debtflow.operators.rollups import (
    ISSUE,
    NEW_MLT_SERIES,
    fx_financing_rollup,
    instrument_rows,
    lc_financing_rollup,
    ledger_series,
    new_external_debt,
    new_mlt_debt,
    node_series,
)
from debtflow.sources.curation import curate_observations, current_value, valid_lines
from debtflow.sources.dimensions import catalog_variables, load_instruments, terms_table
from debtflow.sources.tables import InputTables, stored

# The bill whose curve rate rolls over the residual financing.
RESIDUAL_BILL = "New_dom_tbill_lc"

def _stages(*sets: list) -> list:
    return [stage for stages in sets for stage in stages]


# Every derived series, in the order of its evaluation around the residual financing.
BEFORE_RESIDUAL = _stages(
    *PANEL_ONLY_SETS,
    indicators.PERCENT_OF_GDP,
    OLD_DEBT_VALUES,
    NEW_MLT_SERIES,
    indicators.EXTERNAL_DEBT_STOCK,
    indicators.EXTERNAL_DEBT_SERVICE,
    indicators.PPG_DEBT_PV,
    indicators.EXTERNAL_FINANCING_NEED,
    indicators.PUBLIC_FINANCING_NEED,
    indicators.FINANCING_GAP,
)
AFTER_RESIDUAL = _stages(
    indicators.PUBLIC_DEBT_SERVICE,
    baseline.EXTERNAL_DEBT_RATIOS,
    baseline.CURRENT_ACCOUNT_FLOWS,
    baseline.BASELINE_ASSUMPTIONS,
    baseline.DEBT_DYNAMICS,
    baseline.DEBT_BURDEN_RATIOS,
    baseline.DOMESTIC_DEBT_USD,
    baseline.DEBT_COMPOSITION,
    baseline.GRANT_EQUIVALENT,
)
GAP, RESIDUAL, RESIDUAL_INTEREST = "i5_112_prime", "i5_112", "residual_financing_interest"


def _needed_formulas(stages: list, needed: set[str]) -> list[Callable]:
    """The formulas behind ``needed``, stage by stage; adds every name that they read to ``needed``."""
    kept = []
    for stage in reversed(stages):
        own = {name: formula for name, formula in stage().items() if name in needed}
        needed.update(*(series_named(formula) for formula in own.values()))
        if own:
            kept.append(lambda own=own: own)
    return kept[::-1]


class DebtModel:
    """Lazily built stages of the model over the tables in ``path``.

    ``series`` limits the input panel to these input series. ``scenarios`` and
    ``curated`` (``entity, scenario, variable, year, value``) replace the
    folder's own settings and observations, and ``shock`` changes the finished
    input panel, of which it reads ``shock_series``, before anything is derived from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        drop_anchor: bool = False,
        series: Iterable[str] | None = None,
        scenarios: DataFrame | None = None,
        curated: DataFrame | None = None,
        shock: Callable[[DataFrame], DataFrame] | None = None,
        shock_series: Iterable[str] = (),
    ):
        self.spark = configure(spark)
        self.tables = InputTables(spark, path)
        self.drop_anchor = drop_anchor
        self.series = None if series is None else sorted(series)
        self.scenarios = self.tables.scenarios if scenarios is None else scenarios
        self.shock, self.shock_series = shock, set(shock_series)
        self.replaced = curated

    def reading(self, series: Iterable[str]) -> DebtModel:
        """The same model over just these input series."""
        return DebtModel(
            self.spark, self.tables.path, self.drop_anchor, series, self.scenarios, self.replaced,
            self.shock, self.shock_series,
        )

    def of_instruments(self, path: str | None = None) -> DebtModel:
        """The model over what the ledgers read: disbursements (of one ledger path) and exchange rates."""
        flows = {i.disbursement_series for i in self.instruments if path in (None, i.path)}
        model = self.reading(flows | (set() if path == "fx" else set(EXTRAPOLATED)))
        return model if path == "fx" else model.with_stored_panel()

    def with_stored_panel(self) -> DebtModel:
        """This model, its input panel written once for the ledgers, which read it several times."""
        self.input_panel = stored(self.input_panel, "input-panel")
        return self

    # dimensions -------------------------------------------------------------
    @cached_property
    def instruments(self):
        return load_instruments(self.tables.instruments)

    @cached_property
    def terms(self) -> DataFrame:
        return terms_table(self.tables.instruments)

    @cached_property
    def variables(self) -> list[str]:
        return catalog_variables(self.tables.series_catalog)

    # inputs -----------------------------------------------------------------
    @cached_property
    def curated(self) -> DataFrame:
        t = self.tables
        if self.replaced is not None:
            return self.replaced
        return curate_observations(t.observations, t.scenarios, t.series_catalog)

    @cached_property
    def input_panel(self) -> DataFrame:
        """Input series by scenario and year; the feed is filtered to them before it is shuffled.

        The pivot itself picks the latest revision of each cell, so the cells are grouped once.
        """
        t, series = self.tables, self.variables
        feed, value = self.replaced, None
        if feed is None:
            feed, value = valid_lines(t.observations, t.scenarios, t.series_catalog), current_value()
        if self.series is not None:
            feed, series = feed.filter(F.col("variable").isin(self.series)), self.series
        panel = build_input_panel(feed, self.scenarios, series, drop_anchor=self.drop_anchor, value=value)
        return self.shock(panel) if self.shock else panel

    # rates and terms --------------------------------------------------------
    @cached_property
    def filled_curves(self) -> DataFrame:
        return filled_rate_curves(
            year_spine(self.scenarios), self.instruments, self.terms, self.tables.rate_curves
        )

    @cached_property
    def average_rates(self) -> DataFrame:
        return average_domestic_rate(self.filled_curves)

    @cached_property
    def scenario_terms(self) -> DataFrame:
        return instrument_terms(self.scenarios, self.instruments, self.terms, self.average_rates)

    @cached_property
    def unit_schedule(self) -> DataFrame:
        return unit_loan_schedule(
            self.scenarios, self.instruments, self.terms, self.average_rates, self.tables.repayment_profiles
        )

    @cached_property
    def unit_values(self) -> DataFrame:
        return unit_pv(self.unit_schedule)

    # FX path ----------------------------------------------------------------
    @cached_property
    def loan_values(self) -> DataFrame:
        return loan_values(
            self.scenarios, self.instruments, self.terms, self.average_rates, self.tables.repayment_profiles
        )

    @cached_property
    def fx_flows(self) -> DataFrame:
        return fx_flows(self.input_panel, self.instruments, self.terms, self.loan_values)

    @cached_property
    def fx_ledger(self) -> DataFrame:
        return fx_debt_ledger(self.fx_flows)

    @cached_property
    def fx_ledger_pv(self) -> DataFrame:
        return with_creditors(fx_debt_pv(self.fx_ledger), self.terms)

    # LC path ----------------------------------------------------------------
    @cached_property
    def lc_flows(self) -> DataFrame:
        return lc_flows(self.input_panel, self.instruments, self.terms)

    @cached_property
    def vintages(self) -> DataFrame:
        return debt_vintages(self.lc_flows, self.tables.rate_curves)

    @cached_property
    def vintage_schedule(self) -> DataFrame:
        return lc_vintage_schedule(self.vintages, self.input_panel)

    @cached_property
    def vintage_pv(self) -> DataFrame:
        return lc_vintage_pv(self.vintage_schedule)

    @cached_property
    def lc_ledger(self) -> DataFrame:
        return lc_debt_ledger(self.lc_flows, self.vintage_pv)

    # roll-ups and old debt --------------------------------------------------
    @cached_property
    def fx_rollup(self) -> DataFrame:
        return fx_financing_rollup(self.fx_ledger_pv)

    @cached_property
    def lc_rollup(self) -> DataFrame:
        return lc_financing_rollup(self.lc_ledger)

    @cached_property
    def new_external(self) -> DataFrame:
        return new_external_debt(self.fx_rollup)

    @cached_property
    def new_mlt(self) -> DataFrame:
        return new_mlt_debt(self.fx_rollup, self.lc_rollup, self.scenarios)

    @cached_property
    def old_pv(self) -> DataFrame:
        return old_debt_present_value(self.input_panel, self.scenarios)

    # panels -----------------------------------------------------------------
    @cached_property
    def every_series(self) -> list[str]:
        """All series of the model: inputs, ledgers by instrument and group, and derived series."""
        derived = [*columns_of(BEFORE_RESIDUAL), RESIDUAL, RESIDUAL_INTEREST, *columns_of(AFTER_RESIDUAL)]
        ledgers = [name for name in ledger_series(self.instruments) if not name.endswith(ISSUE)]
        names = [*self.variables, *ledgers, *derived]
        return [name for name in dict.fromkeys(names) if not name.startswith("_")]

    def panel(self, wanted: Iterable[str]) -> DataFrame:
        """``wanted`` series (and the settings) by scenario and year, computing only what they depend on."""
        wanted = list(wanted)
        needed = set(wanted)
        after = _needed_formulas(AFTER_RESIDUAL, needed)
        rolls_over = bool(needed & {RESIDUAL, RESIDUAL_INTEREST})
        needed.update([GAP] if rolls_over else [])
        before = _needed_formulas(BEFORE_RESIDUAL, needed)
        from_ledgers = [name for name in ledger_series(self.instruments) if name in needed]
        inputs = {v for v in self.variables if needed & {v, f"{v}_extended"}}
        if from_ledgers:
            inputs |= {i.disbursement_series for i in self.instruments} | set(EXTRAPOLATED)
        model = self.reading(inputs | self.shock_series)
        if from_ledgers:
            model = model.with_stored_panel()
        df = model.input_panel
        if from_ledgers:
            ledgers = instrument_rows(model.fx_ledger_pv, model.lc_ledger)
            df = df.join(node_series(ledgers, from_ledgers), [*KEY, YEAR], "left")
        df = apply_stages(df, before)
        if rolls_over:
            df = with_others_packed(df, [*KEY, YEAR, "projection_year", GAP], self._rolled_over)
        return apply_stages(df, after).select(*KEY, YEAR, *SETTINGS, *wanted)

    def _rolled_over(self, panel: DataFrame) -> DataFrame:
        """Adds the residual financing of the panel's gap, and the interest on it."""
        bill = self.filled_curves.filter(F.col("instrument") == RESIDUAL_BILL)
        df = panel.join(bill.select(*KEY, YEAR, F.col("rate").alias("_bill_rate")), [*KEY, YEAR], "left")
        df = residual_financing(df, GAP, "_bill_rate", out=RESIDUAL)
        df = residual_interest(df, RESIDUAL, "_bill_rate", out=RESIDUAL_INTEREST)
        return df.withColumn(RESIDUAL_INTEREST, F.coalesce(RESIDUAL_INTEREST, F.lit(0.0)))
