"""Single series, trends and sheets, against plain loops over small made-up tables."""

from __future__ import annotations

import csv
import io

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from debtflow.functions.series import apply_series_function, slice_years
from debtflow.operators.extrapolation import extrapolate
from debtflow.plans import analyses
from debtflow.plans import queries as jobs
from debtflow.sources.sheet_files import read_sheet_files, sheet_cells

KEY = ["entity", "scenario", "year"]


def panel_of(spark, values: dict[str, list], first: int = 2000, projection: int = 2006):
    rows = [("A", s, first + i, projection, v) for s, series in values.items() for i, v in enumerate(series)]
    return spark.createDataFrame(rows, "entity string, scenario string, year int, projection_year int, x double")


@pytest.mark.parametrize("anchor,offset,periods", [(None, 0, 5), ("projection_year", 1, 5), (2004, 0, 2), (2004, 2, 3), (2050, 0, 5)])
def test_extrapolation_from_any_anchor(spark, anchor, offset, periods):
    series = {
        "plain": [1.0, 2.0, 3.0, 5.0, 8.0, 9.0, 12.0, 20.0, None, None],
        "gaps": [4.0, None, 2.0, 0.0, 3.0, 6.0, None, 7.0, 7.0, 1.0],
        "none": [None] * 10,
    }
    column = F.col(anchor) if isinstance(anchor, str) else anchor
    found = extrapolate(panel_of(spark, series), ["x"], periods, keep_trend=True, anchor=column, offset=offset).toPandas()
    for name, x in series.items():
        known = [i for i, v in enumerate(x) if v is not None]
        a = {None: known[-1] if known else None, "projection_year": 6, 2004: 4, 2050: None}[anchor]
        rates = [x[t] / x[t - 1] - 1 for t in range(1, 10) if a is not None and t <= a - offset and x[t] is not None and x[t - 1]]
        growth = np.mean(rates[-periods:]) if rates else None
        want = list(x)
        for t in range(10 if a is None else a + 1, 10):
            want[t] = None if growth is None or x[a] is None else x[a] * (1 + growth) ** (t - a)
        got = found[found.scenario == name].sort_values("year")
        assert np.allclose(got.x.astype(float), np.array(want, float), equal_nan=True), name
        assert got.x_growth.isna().all() if growth is None else np.allclose(got.x_growth, growth)


def test_trend_projections_keep_what_was_delivered(spark, sf0001):
    table = jobs.trend_projections(spark, sf0001).toPandas()
    values = jobs.curate_observations(spark, sf0001).toPandas()
    merged = table.merge(values, how="left", on=[*KEY, "variable"])
    assert np.allclose(merged.delivered, merged.value, equal_nan=True)
    history = table[table.year <= table.anchor_year]
    assert np.allclose(history.delivered, history.trend, equal_nan=True)
    assert set(table.loc[table.variable == "RES", "anchor_year"].dropna()) <= {2014}
    assert not table.duplicated([*KEY, "variable"]).any()


def test_slices_have_closed_and_open_bounds(spark):
    panel = panel_of(spark, {"s": [float(i) for i in range(10)]})

    def years(*bounds) -> list[int]:
        return sorted(r.year for r in slice_years(panel, *bounds).collect())

    assert years(2003, 2005) == [2003, 2004, 2005]
    assert years(None, 2001) == [2000, 2001]
    assert years(F.col("projection_year")) == [2006, 2007, 2008, 2009]
    assert years(2005, 2004) == []


def test_registered_slice_has_eleven_years(spark, sf0001):
    found = analyses.slice_years(spark, sf0001).toPandas()
    values = jobs.curate_observations(spark, sf0001).toPandas()
    settings = spark.read.parquet(f"{sf0001}/scenarios.parquet").toPandas()
    merged = values.merge(settings[["entity", "scenario", "projection_year"]])
    want = merged[(merged.year - merged.projection_year).between(0, 10)]
    columns = [*KEY, "variable"]
    pd.testing.assert_frame_equal(
        found.sort_values(columns)[[*columns, "value"]].reset_index(drop=True),
        want.sort_values(columns)[[*columns, "value"]].reset_index(drop=True),
    )


def test_series_function_sees_one_scenario_in_order(spark):
    panel = panel_of(spark, {"a": [3.0, 1.0, 2.0], "b": [10.0, 20.0, 30.0]}).repartition(3)

    def since_first(table: pd.DataFrame, factor: float) -> pd.Series:
        return (factor * (table["x"] - table["x"].iloc[0])).iloc[1:]

    for name in ("new", "x"):
        found = {(r.scenario, r.year): r[name] for r in apply_series_function(panel, name, since_first, factor=2.0).collect()}
        assert found == {
            ("a", 2000): None, ("a", 2001): -4.0, ("a", 2002): -2.0, ("b", 2000): None, ("b", 2001): 20.0, ("b", 2002): 40.0,
        }


def test_measures_come_from_either_ledger(spark, sf0001):
    bill = "New_dom_tbill_lc"
    cases = (("NEW_IDA1", "stock", jobs.fx_debt_ledger, "stock"), (bill, "interest", jobs.lc_debt_ledger, "interest_usd"))
    for instrument, measure, ledger, column in cases:
        found = jobs.instrument_measure(spark, sf0001, instrument, measure).toPandas()
        rows = ledger(spark, sf0001).where(F.col("instrument") == instrument).toPandas()
        merged = found.merge(rows, how="left", on=KEY)
        assert len(found) == jobs.complete_years(spark, sf0001).count()
        assert np.allclose(merged.value, merged[column], equal_nan=True) and (merged.value > 0).any()
    with pytest.raises(ValueError, match="measure"):
        jobs.instrument_measure(spark, sf0001, bill, "profit")


def test_residual_starts_at_zero_before_the_first_year(spark, sf0001, tmp_path):
    """Made up for the test: one scenario whose projections begin in its first year."""
    for name in ("observations", "series_catalog", "instruments", "rate_curves", "repayment_profiles"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    scenarios = spark.read.parquet(f"{sf0001}/scenarios.parquet").orderBy("scenario_id").limit(2)
    moved = F.when(F.col("scenario_id") == F.lit(scenarios.first().scenario_id), F.col("projection_year")).otherwise(F.col("first_year"))
    scenarios.withColumn("first_year", moved).write.parquet(f"{tmp_path}/scenarios.parquet")
    found = jobs.residual_financing(spark, str(tmp_path)).toPandas().merge(scenarios.toPandas(), on=["entity", "scenario"])
    first = found.groupby(["entity", "scenario"]).year.min()
    assert (first == found.groupby(["entity", "scenario"]).projection_year.first() - 1).all() and len(first) == 2
    assert (found[found.year == found.projection_year - 1].residual == 0).all()
    assert not found.duplicated(KEY).any()


def write_sheet(path, rows: list[list]) -> None:
    text = io.StringIO()
    csv.writer(text).writerows(rows)
    path.write_text(text.getvalue(), encoding="utf-8")


def test_each_sheet_has_its_own_years(spark, tmp_path):
    write_sheet(tmp_path / "a.csv", [["variable", 2001, 2002], ["BX", "1.5", ""], [" BM ", "n/a", " 2e3 "], ["bx", 7, 7]])
    (tmp_path / "more").mkdir()
    write_sheet(tmp_path / "more" / "b.csv", [["2003", "note", "variable", "2001"], [5, "x, \"y\"\nz", "BX", 6], [8, "", "BM"], ["", "", "BX", "-"]])
    write_sheet(tmp_path / "c.csv", [])
    catalog = spark.createDataFrame([("BX",), ("BM",)], "variable string")
    found = read_sheet_files(spark, str(tmp_path), catalog).collect()
    assert {(r.file_name.rpartition("/")[2], *r[1:]) for r in found} == {
        ("a.csv", "BX", 2001, 1.5), ("a.csv", "BM", 2002, 2000.0), ("b.csv", "BM", 2003, 8.0),
    }
    assert list(sheet_cells("no,header\n1,2")) == []


def test_sheet_runs_write_all_series_and_missing_inputs(spark, sf0001, tmp_path):
    ratios = analyses.sheet_debt_ratios(spark, sf0001, str(tmp_path / "runs")).toPandas()
    series = spark.read.parquet(str(tmp_path / "runs" / "series"))
    missing = spark.read.parquet(str(tmp_path / "runs" / "missing_inputs")).toPandas()
    assert series.count() == len(ratios) == 65 * len(ratios[["entity", "scenario"]].drop_duplicates())
    assert len(series.columns) > 500
    lines = spark.read.parquet(f"{sf0001}/sheet_rows.parquet").toPandas()
    lines["variable"] = lines.variable.str.strip()
    latest = lines.sort_values(["delivered_at", "file_name"]).groupby(["entity", "scenario"]).file_name.last()
    declared = set(spark.read.parquet(f"{sf0001}/series_catalog.parquet").toPandas().variable)
    for run in set(map(tuple, ratios[["entity", "scenario"]].to_numpy())):
        there = set(lines[lines.file_name == latest[run]].variable)
        listed = missing[(missing.entity == run[0]) & (missing.scenario == run[1])]
        assert set(listed.variable) == declared - there
