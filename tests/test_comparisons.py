"""Comparisons of scenarios, borrowers and creditors, recomputed in pandas from the model's own results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from debtflow.plans import analyses, borrowing
from debtflow.plans import queries as jobs

KEY = ["entity", "scenario"]


@pytest.fixture(scope="module")
def ratios(spark, sf0001) -> pd.DataFrame:
    """All headline ratios by scenario and year."""
    panel = jobs.DebtModel(spark, sf0001).panel(analyses.HEADLINE_RATIOS.values()).toPandas()
    return panel.rename(columns={code: name for name, code in analyses.HEADLINE_RATIOS.items()})


@pytest.fixture(scope="module")
def settings(spark, sf0001) -> pd.DataFrame:
    return spark.read.parquet(f"{sf0001}/scenarios.parquet").toPandas()


def test_deltas_are_run_minus_baseline(spark, sf0001, ratios, tmp_path):
    for path in ("observations", "scenarios", "series_catalog", "instruments", "rate_curves", "repayment_profiles"):
        (tmp_path / f"{path}.parquet").symlink_to(f"{sf0001}/{path}.parquet")
    # Made up for the test: two runs against one baseline, and one without a baseline.
    (a, b, c) = ratios[KEY].drop_duplicates().sort_values(KEY).to_numpy().tolist()[:3]
    rows = [(1, *b, *a, "x"), (2, *c, *a, None), (3, *b, None, None, "y")]
    kind = "simulation_id long, entity string, scenario string, base_entity string, base_scenario string, shock string"
    spark.createDataFrame(rows, kind).write.parquet(f"{tmp_path}/simulations.parquet")
    found = analyses.scenario_deltas(spark, str(tmp_path)).toPandas().sort_values(["simulation_id", "year"])
    by_key = {k: x.set_index("year") for k, x in ratios.groupby(KEY)}
    names = list(analyses.HEADLINE_RATIOS)
    baseline = by_key[tuple(a)][names]
    want = pd.concat([(by_key[tuple(run)][names] - baseline).loc[by_key[tuple(run)].index.intersection(baseline.index)] for run in (b, c)])
    assert np.allclose(found[names].astype(float), want.astype(float), equal_nan=True)
    assert set(found.simulation_id) == {1, 2}


def test_fan_chart_holds_percentiles(spark, sf0001, ratios):
    found = analyses.ratio_fan_chart(spark, sf0001).toPandas()
    projected = ratios[ratios.year >= ratios.projection_year]
    for row in found.sample(200, random_state=1).itertuples():
        x = projected[(projected.entity == row.entity) & (projected.year == row.year)][row.indicator].dropna()
        assert row.n_values == len(x)
        if len(x):
            assert np.allclose([row.p10, row.p25, row.p50, row.p75, row.p90], np.percentile(x, [10, 25, 50, 75, 90]))


def test_signals_follow_the_thresholds(spark, sf0001, ratios):
    found = analyses.distress_signals(spark, sf0001).toPandas()
    stressed = analyses.stress_tests(spark, sf0001).toPandas()
    projected = ratios[ratios.year >= ratios.projection_year]
    assert len(found) == 4 * len(ratios[KEY].drop_duplicates())
    for row in found.itertuples():
        x, y = (t[(t.entity == row.entity) & (t.scenario == row.scenario)].set_index("year")[row.indicator].dropna() for t in (projected, stressed))
        above = x[x > row.threshold]
        assert row.years_above == len(above) and (above.empty or row.first_year_above == above.index.min())
        assert x.empty or (np.isclose(row.peak, x.max()) and row.peak_year == x[x == x.max()].index.min())
        want = "high" if len(above) else "moderate" if (y > row.threshold).any() else "low" if len(x) + len(y) else None
        assert (row.signal if isinstance(row.signal, str) else None) == want


def test_portfolio_matches_a_loop_over_loans(spark, sf0001, settings):
    found = borrowing.portfolio_cost_and_risk(spark, sf0001).toPandas().set_index([*KEY, "year"])
    terms = jobs.instrument_terms(spark, sf0001).toPandas().set_index([*KEY, "instrument"])
    currency = spark.read.parquet(f"{sf0001}/instruments.parquet").toPandas().set_index("instrument").currency
    rates = jobs.extrapolated_exchange_rates(spark, sf0001).toPandas().set_index([*KEY, "year"]).ende
    fx = jobs.fx_amortization(spark, sf0001).toPandas().assign(issue_year=lambda x: x.year, amount=lambda x: x.disbursement, rate=np.nan)
    horizon = settings.set_index(KEY).last_year
    parts = defaultdict(list)
    for loan in pd.concat([fx, jobs.debt_vintages(spark, sf0001).toPandas()]).itertuples():
        key = (loan.entity, loan.scenario)
        term = terms.loc[(*key, loan.instrument)]
        foreign = currency[loan.instrument] == "fc"
        due = [loan.issue_year + a for a in range(term.grace + 1, term.maturity + 1)]
        for year in range(loan.issue_year, min(horizon[key], due[-1]) + 1):
            rate = 1 if foreign else rates[(*key, year)]
            # Without an exchange rate, local debt counts as 0.
            unit = loan.amount / len(due) / rate if rate > 0 else 0.0
            later = [y - year for y in due if y > year]
            parts[*key, year].append((unit * len(later), term.rate if foreign else loan.rate, unit * sum(later), unit * (1 in later), foreign))
    assert len(found) == len(parts)
    for key, rows in parts.items():
        owed, rate, years, due, foreign = (np.array(x, float) for x in zip(*rows, strict=True))
        priced = ~np.isnan(rate)
        want = [owed.sum(), (owed * rate)[priced].sum() / owed[priced].sum(), *(np.array([years.sum(), 100 * due.sum(), 100 * (owed * foreign).sum()]) / owed.sum())]
        assert np.allclose(found.loc[key].astype(float), want), key


def test_creditors_add_up_over_baselines(spark, sf0001):
    found = borrowing.creditor_flows(spark, sf0001).toPandas()
    ledger = jobs.fx_debt_ledger(spark, sf0001).where("scenario = 'baseline' and instrument like 'NEW%'").toPandas()
    ledger["creditor"] = ledger.instrument.str.removeprefix("NEW_")
    old = jobs.curate_observations(spark, sf0001).where("scenario = 'baseline' and variable like 'OLD%'").toPandas()
    old["creditor"] = old.variable.str.removeprefix("OLD_")
    both = ledger.merge(old[["entity", "creditor", "year", "value"]], how="left", on=["entity", "creditor", "year"]).fillna({"value": 0})
    both["service"] = both.value + both.debt_service
    assert len(found) == len(both[["creditor", "year"]].drop_duplicates()) == 24 * both.year.nunique()
    for row in found.itertuples():
        x = both[(both.creditor == row.creditor) & (both.year == row.year)].sort_values(["service", "entity"], ascending=[False, True])
        assert np.isclose(row.net_flow, x.service.sum() - x.disbursement.sum()) and np.isclose(row.old_service, x.value.sum())
        assert row.borrowers == (x.service > 1e-6).sum()
        if row.borrowers:
            assert row.top_borrower == x.entity.iloc[0] and np.isclose(row.top_share, 100 * x.service.iloc[0] / x.service.sum())


def test_revisions_compare_two_whole_runs(spark, sf0001, ratios, tmp_path):
    """The first versions alone, as a feed of their own, give the first ratios."""
    found = borrowing.revision_impact(spark, sf0001).toPandas()
    for name in ("scenarios", "series_catalog", "instruments", "rate_curves", "repayment_profiles"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    lines = spark.read.parquet(f"{sf0001}/observations.parquet").withColumn("variable", F.trim("variable"))
    cell = ["entity", "scenario", "variable", "year"]
    first = lines.groupBy(*cell).agg(F.min_by(F.struct("obs_id", "value", "loaded_at", "source_file", "note"), F.struct("loaded_at", "obs_id")).alias("x"))
    first.select(*cell, "x.*").write.parquet(f"{tmp_path}/observations.parquet")
    before = jobs.DebtModel(spark, str(tmp_path)).panel(analyses.HEADLINE_RATIOS.values()).toPandas()
    before = before.rename(columns={code: name for name, code in analyses.HEADLINE_RATIOS.items()})
    for table, column in ((before, "first_ratio"), (ratios, "current_ratio")):
        long = table.melt([*KEY, "year"], list(analyses.HEADLINE_RATIOS), "indicator", "want")
        merged = found.merge(long, on=[*KEY, "year", "indicator"])
        assert len(merged) == len(found) and np.allclose(merged[column], merged.want, equal_nan=True)
    assert (found.revised_inputs > 0).any() and (found.change.abs() > 0).any()


def test_ratio_reaches_its_threshold_at_the_largest_factor(spark, sf0001):
    found = borrowing.borrowing_space(spark, sf0001).toPandas()
    limited = found[found.status == "limited"].head(3)
    assert len(limited)
    loans = [i.disbursement_series for i in jobs.DebtModel(spark, sf0001).instruments if i.market == "external"]
    factors = {f"{row.Index} {side}": row.max_factor * side for row in limited.itertuples() for side in (0.999, 1.001)}
    runs = {name: {s: f"{factor!r}D * {s}" for s in loans} for name, factor in factors.items()}
    table = analyses.stressed_ratios(spark, sf0001, runs, delay=0).toPandas()
    for row in limited.itertuples():
        for side in (0.999, 1.001):
            run = table[(table.entity == row.entity) & (table.scenario == row.scenario) & (table.shock == f"{row.Index} {side}")]
            above = run[run[row.indicator] > analyses.THRESHOLDS[row.indicator]].year
            assert above.empty if side < 1 else row.binding_year in set(above)
