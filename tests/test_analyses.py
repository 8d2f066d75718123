"""Comparisons, stress tests and series tools."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from debtflow.functions.series import merge_series
from debtflow.plans import analyses
from debtflow.plans import queries as jobs


def test_ledgers_add_up_to_their_nodes(spark, both_bases):
    table = analyses.ledger_reconciliation(spark, both_bases).toPandas()
    assert set(table.residency_based) == {True, False}
    assert table.matches.all() and {"NEW_EXT", "NEW_MLT"} <= set(table.node)


def test_shock_without_effect_gives_the_plain_ratios(spark, both_bases):
    key = ["entity", "scenario", "year"]
    shocks = {"none": {}, "exports": {"BX": "BX * 0.9D"}}
    table = analyses.stressed_ratios(spark, both_bases, shocks).toPandas()
    plain = jobs.debt_burden_ratios(spark, both_bases).toPandas().set_index(key)
    same = table[table.shock == "none"].set_index(key)
    want = plain.loc[same.index]
    assert np.allclose(same.pv_to_gdp, want.ble_35, equal_nan=True)
    assert np.allclose(same.service_to_exports, want.ble_39, equal_nan=True)
    other = table[table.shock == "exports"].set_index(key).loc[same.index]
    changed = other.pv_to_exports / same.pv_to_exports
    assert changed.dropna().round(6).isin([1.0, round(1 / 0.9, 6)]).all() and (changed > 1.1).any()


def test_running_total_and_compound_factor(spark, sf0001):
    table = analyses.running_total(spark, sf0001).toPandas().sort_values("year")
    for _, rows in table.groupby(["entity", "scenario", "variable"]):
        known = rows.dropna(subset=["value"])
        assert np.allclose(known.to_date, known.value.cumsum())
        assert np.allclose(known.to_date + known.remaining - known.value, known.value.sum())
    factors = analyses.compound_factor(spark, sf0001).toPandas().sort_values("year")
    rates = jobs.curate_observations(spark, sf0001).where("variable = 'NGDP_RPCH'").toPandas()
    merged = factors.merge(rates, how="left", on=["entity", "scenario", "year"])
    for _, rows in merged.groupby(["entity", "scenario"]):
        known = rows.dropna(subset=["value"])
        assert np.allclose(known.growth_factor, (1 + known.value / 100).cumprod())
        assert rows.growth_factor.isna().equals(rows.value.isna())


def test_reserve_cover_skips_missing_imports():
    table = pd.DataFrame({"RES": [10.0, 10.0, 10.0, None], "BM": [None, 20.0, 40.0, 40.0]})
    assert analyses.reserve_cover(table).tolist() == pytest.approx([np.nan, 6.0, 4.0, np.nan], nan_ok=True)


def test_merge_keeps_the_base_and_adds_only_new_series(spark):
    rows = [
        ("A", "baseline", "x", 2000, 1.0),
        ("A", "update", "x", 2001, 9.0),
        ("A", "update", "y", 2000, 2.0),
        ("A", "update", "y", 2001, 3.0),
        ("B", "update", "x", 2000, 4.0),
    ]
    long = spark.createDataFrame(rows, "entity string, scenario string, variable string, year int, value double")
    got = sorted(tuple(r) for r in merge_series(long, "baseline", "update").collect())
    assert got == [("A", "x", 2000, 1.0, "baseline"), ("A", "y", 2000, 2.0, "update")]


def test_curation_writes_both_tables(spark, sf0001, tmp_path):
    kept = jobs.curate_observations(spark, sf0001, str(tmp_path / "run"))
    assert spark.read.parquet(str(tmp_path / "run" / "curated_values")).count() == kept.count() > 0
    assert spark.read.parquet(str(tmp_path / "run" / "quarantine")).count() > 0
