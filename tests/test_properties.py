"""Properties of the model that hold whatever the data: reconciliation, brute force, plan shape."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from debtflow.functions.formulas import c, lag, lead
from debtflow.functions.series import KEY
from debtflow.operators.indicators import apply_stages
from debtflow.operators.rollups import EXTERNAL_GROUPS, MEASURES
from debtflow.plans import queries as jobs
from debtflow.plans.model import DebtModel
from debtflow.sources.curation import curate_observations


@pytest.fixture(scope="module")
def model(spark, both_bases):
    return DebtModel(spark, both_bases)


def test_fx_subtotals_add_up(model):
    ledger = model.fx_ledger_pv.toPandas()
    nodes = model.fx_rollup.toPandas().set_index(["entity", "scenario", "node", "year"])
    for group, rows in ledger.groupby("creditor_group"):
        want = rows.groupby(["entity", "scenario", "year"])[list(MEASURES)].sum()
        got = nodes.xs(group, level="node")[list(MEASURES)].loc[want.index]
        assert np.allclose(got.to_numpy(), want.to_numpy(), atol=1e-6)
    external = ledger[ledger.creditor_group.isin(EXTERNAL_GROUPS)]
    want = external.groupby(["entity", "scenario", "year"])[list(MEASURES)].sum()
    got = nodes.xs("NEW_EXT", level="node")[list(MEASURES)].loc[want.index]
    assert np.allclose(got.to_numpy(), want.to_numpy(), atol=1e-6)


def test_new_mlt_debt_on_both_bases(model):
    fx = model.fx_rollup.toPandas()
    lc = model.lc_rollup.toPandas()
    basis = model.scenarios.select("entity", "scenario", "residency_based").toPandas()
    mlt = model.new_mlt.toPandas().merge(basis, on=["entity", "scenario"])
    assert set(mlt.residency_based) == {True, False}
    nodes = pd.concat([fx, lc]).set_index(["entity", "scenario", "year", "node"])[list(MEASURES)]

    def node(name, keys):
        return nodes.xs(name, level="node").reindex(keys).fillna(0.0).to_numpy()

    keys = pd.MultiIndex.from_frame(mlt[["entity", "scenario", "year"]])
    res = mlt.residency_based.to_numpy()[:, None]
    want = node("NEW_EXT", keys) + node("New_dom_nr_fc", keys) + np.where(
        res, node("New_dom_nr_lc", keys), node("New_dom_fc", keys)
    )
    assert np.allclose(mlt[list(MEASURES)].to_numpy(), want, atol=1e-6)


def test_fx_amortization_brute_force(model):
    rows = model.fx_ledger_pv.select(
        "entity", "scenario", "instrument", "year", "disbursement", "amortization", "grace", "maturity"
    ).toPandas()
    for _, g in rows.groupby(["entity", "scenario", "instrument"]):
        d = dict(zip(g.year, g.disbursement))
        grace, maturity = int(g.grace.iloc[0]), int(g.maturity.iloc[0])
        for t, got in zip(g.year, g.amortization):
            want = sum(v / (maturity - grace) for y, v in d.items() if grace + 1 <= t - y <= maturity)
            assert got == pytest.approx(want, abs=1e-6)


def test_vintage_pv_never_exceeds_stock(model):
    bad = model.vintage_pv.filter(F.col("pv_usd") > F.col("stock_usd") + 1e-9).count()
    assert bad == 0


def test_curation_ignores_partitioning_and_row_order(spark, sf0001):
    key = ["entity", "scenario", "variable", "year", "value", "loaded_at", "obs_id"]
    base = sorted(tuple(r) for r in jobs.curate_observations(spark, sf0001).select(*key).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        model = DebtModel(spark, sf0001)
        t = model.tables
        shuffled = t.observations.orderBy(F.rand(7))
        other = curate_observations(shuffled, t.scenarios, t.series_catalog)
        assert sorted(tuple(r) for r in other.select(*key).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


PLAN_QUERIES = [
    "curate_observations",
    "ingest_input_sheets",
    "fx_debt_pv",
    "lc_debt_ledger",
    "old_debt_present_value",
    "public_debt_service",
    "debt_dynamics",
]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_stay_in_the_jvm_and_window_by_scenario(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            keys = line.rsplit("], [", 2)[-2] if "], [" in line else ""
            assert "entity" in keys and "scenario" in keys, line


@pytest.mark.parametrize("name", ["exchange_rate_trend", "commodity_shares", "old_debt_present_value"])
def test_feed_is_filtered_to_the_needed_series_before_it_is_shuffled(spark, sf0001, name):
    tables = spark.sql("SHOW TABLES").count()
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    feed = next(i for i, line in enumerate(plan.splitlines()) if "FileScan" in line and "obs_id" in line)
    above = plan.splitlines()[feed - 3 : feed]
    assert any("Filter" in line and (" IN " in line or "INSET" in line) for line in above), above
    assert spark.sql("SHOW TABLES").count() == tables


def test_loan_values_equal_the_schedules_present_value(model):
    assert model.loan_values.select(*KEY, "instrument", "u").exceptAll(model.unit_values).count() == 0
    assert model.loan_values.count() == model.unit_values.count()


def test_ledger_sorts_no_creditor_names_and_groups_cells_once(spark, sf0001, model):
    # A ledger's rows are sorted for its windows; the names join them only afterwards.
    assert "creditor_group" not in model.fx_ledger.columns
    assert "first(value" not in jobs.fx_debt_pv(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()


def test_series_across_years_share_windows(spark):
    """Series of later sets that wait for no other shift are computed in the window of the first ones."""
    years = spark.range(2000, 2004).selectExpr("'A' AS entity", "'s' AS scenario", "int(id) AS year", "double(id - 1999) AS x", "id AS y", "'t' AS t")
    stages = [
        lambda: {"last": lag("x")},
        lambda: {"growth": c("x") - c("last")},
        lambda: {"double": 2.0 * c("x")},
        lambda: {"double_last": lag("double"), "next": lead("x")},
    ]
    df = apply_stages(years, stages)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1
    rows = df.orderBy("year").select("y", "t", "last", "growth", "double", "double_last", "next").collect()
    assert [tuple(row) for row in rows] == [
        (2000, "t", None, None, 2.0, None, 2.0),
        (2001, "t", 1.0, 1.0, 4.0, 2.0, 3.0),
        (2002, "t", 2.0, 1.0, 6.0, 4.0, 4.0),
        (2003, "t", 3.0, 1.0, 8.0, 6.0, None),
    ]
