"""Hand-worked cases for the ledger, present-value and rollover operators.

The expected numbers were calculated by hand from the model's definitions
(discount rate 5%, projection from 2018) and are checked to 6 decimals.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from debtflow.functions.series import remaining_npv, runoff
from debtflow.operators.extrapolation import extrapolate
from debtflow.operators.fx_debt import fx_debt_ledger, fx_debt_pv, unit_loan_schedule, unit_pv
from debtflow.operators.lc_debt import lc_vintage_pv, lc_vintage_schedule
from debtflow.operators.rates import average_domestic_rate, filled_rate_curves
from debtflow.operators.residual import residual_financing, residual_interest
from debtflow.sources.dimensions import load_instruments, terms_table

KEY = {"entity": "E1", "scenario": "base"}


def by_year(df, col):
    return {r["year"]: r[col] for r in df.select("year", col).collect()}


def instruments_df(spark, rows):
    cols = [
        "instrument", "market", "currency", "holder", "disbursement_series", "rate", "rate_curve",
        "grace", "maturity", "profile", "sub_group", "creditor_group", "term",
    ]
    schema = (
        "instrument string, market string, currency string, holder string, disbursement_series string,"
        " rate double, rate_curve string, grace int, maturity int, profile string, sub_group string,"
        " creditor_group string, term string"
    )
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def loan(code, rate, grace, maturity, profile=None):
    return {
        "instrument": code, "market": "external", "currency": "fc", "disbursement_series": code,
        "rate": rate, "grace": grace, "maturity": maturity, "profile": profile,
        "creditor_group": "NEW_COM", "term": "mlt",
    }


def scenarios_df(spark, p=2018, t=2070, first=2010, rate=5.0):
    return spark.createDataFrame(
        [Row(**KEY, first_year=first, projection_year=p, last_year=t, residency_based=True, discount_rate=rate)]
    )


def empty_rates(spark):
    return spark.createDataFrame([], "entity string, scenario string, instrument string, rate double")


def profiles_df(spark):
    # The blend profile: 3.3% of principal at ages 6-25 and 6.8% at ages 26-30.
    rows = [Row(profile="blend", age=a, pct=3.3) for a in range(6, 26)]
    rows += [Row(profile="blend", age=a, pct=6.8) for a in range(26, 31)]
    return spark.createDataFrame(rows)


def test_unit_pv_cases(spark):
    specs = [
        loan("A", 5.0, 1, 5),
        loan("B", 0.25, 5, 10),
        loan("C", 9.0, 9, 12),
        loan("D", 2.0, 5, 30),
        loan("E", 2.0, 5, 30, profile="blend"),
    ]
    idf = instruments_df(spark, specs)
    insts = load_instruments(idf)
    sched = unit_loan_schedule(scenarios_df(spark), insts, terms_table(idf), empty_rates(spark), profiles_df(spark))
    u = {r["instrument"]: r["u"] for r in unit_pv(sched).collect()}
    assert u["A"] == pytest.approx(100.0, abs=1e-6)
    assert u["B"] == pytest.approx(69.452907, abs=1e-6)
    assert u["C"] == pytest.approx(133.188534, abs=1e-6)
    assert u["D"] == pytest.approx(66.503138, abs=1e-6)
    assert u["E"] == pytest.approx(64.549953, abs=1e-6)


def fx_flows(spark, disbursements, grace=1, maturity=3, rate=2.0):
    rows = [
        Row(
            **KEY, year=y, projection_year=2018, last_year=2022, residency_based=True, discount_rate=5.0,
            instrument="L", market="external", currency="fc", grace=grace, maturity=maturity,
            sub_group="NEW_X", creditor_group="NEW_COM", path="fx", rate=rate, disbursement=float(d),
        )
        for y, d in zip(range(2018, 2023), disbursements)
    ]
    return spark.createDataFrame(rows)


@pytest.mark.parametrize(
    "u, expected_pv",
    [
        (93.126012, [93.126012, 142.345319, 96.462585, 24.285714, 0.0]),
        (60.0, [60.0, 91.0, 42.55, 0.0, 0.0]),
    ],
)
def test_fx_ledger_and_floored_pv(spark, u, expected_pv):
    ledger = fx_debt_ledger(fx_flows(spark, [100, 50, 0, 0, 0]))
    values = spark.createDataFrame([Row(**KEY, instrument="L", u=u)])
    out = fx_debt_pv(ledger, values).orderBy("year").collect()
    assert [r["amortization"] for r in out] == pytest.approx([0, 0, 50, 75, 25])
    assert [r["stock"] for r in out] == pytest.approx([100, 150, 100, 25, 0])
    assert [r["interest"] for r in out] == pytest.approx([0, 2, 3, 2, 0.5])
    assert [r["pv"] for r in out] == pytest.approx(expected_pv, abs=1e-6)


def test_fx_pv_matches_step_by_step_recurrence(spark):
    disb = [100, 0, 250, 10, 0]
    ledger = fx_debt_ledger(fx_flows(spark, disb, grace=0, maturity=2, rate=7.0))
    values = spark.createDataFrame([Row(**KEY, instrument="L", u=40.0)])
    out = fx_debt_pv(ledger, values).orderBy("year").collect()
    v, q, expected = 0.0, 1.05, []
    for r in out:
        v = max(q * v - r["debt_service"], 0.0) + r["disbursement"] * 40.0 / 100.0
        expected.append(round(max(v, 0.0), 6))
    assert [r["pv"] for r in out] == pytest.approx(expected, abs=1e-6)


def test_lc_vintage_schedule_and_pv(spark):
    vintages = spark.createDataFrame(
        [
            Row(
                **KEY, instrument="V", issue_year=2018, amount=1000.0, rate=12.0, grace=1, maturity=2,
                creditor_group="New_dom_lc", projection_year=2018, last_year=2030,
                residency_based=True, discount_rate=5.0,
            )
        ]
    )
    fx = spark.createDataFrame(
        [Row(**KEY, year=y, ENDA=a, ENDE=e) for y, a, e in [(2018, 10.0, 10.5), (2019, 11.0, 11.5), (2020, 12.0, 12.5)]]
    )
    out = lc_vintage_pv(lc_vintage_schedule(vintages, fx)).orderBy("year").collect()
    assert [r["year"] for r in out] == [2018, 2019, 2020]
    assert [r["amortization"] for r in out] == pytest.approx([0, 0, 1000])
    assert [r["interest"] for r in out] == pytest.approx([0, 120, 120])
    assert [r["stock_usd"] for r in out] == pytest.approx([95.238095, 86.956522, 0], abs=1e-6)
    assert [r["npv_usd"] for r in out] == pytest.approx([95.045695, 88.888889, 0], abs=1e-6)
    assert [r["pv_usd"] for r in out] == pytest.approx([95.045695, 86.956522, 0], abs=1e-6)


def series_df(spark, values, start=2017):
    rows = [
        ("E1", "base", start + i, 2018, 5.0, None if v is None else float(v)) for i, v in enumerate(values)
    ]
    schema = "entity string, scenario string, year int, projection_year int, discount_rate double, x double"
    return spark.createDataFrame(rows, schema)


def test_remaining_npv(spark):
    df = series_df(spark, [0, 10, 20, 30])
    q = F.lit(1.05)
    got = by_year(df.withColumn("pv", remaining_npv("x", q)), "pv")
    assert [got[y] for y in range(2017, 2021)] == pytest.approx([53.579527, 46.258503, 28.571429, 0], abs=1e-6)


def test_remaining_npv_with_gap(spark):
    df = series_df(spark, [0, 10, None, 30])
    q = F.lit(1.05)
    out = df.withColumns(
        {"pv": remaining_npv("x", q), "strict": remaining_npv("x", q, zero_fill=False)}
    )
    pv, strict = by_year(out, "pv"), by_year(out, "strict")
    assert [pv[y] for y in range(2017, 2021)] == pytest.approx([35.438937, 27.210884, 28.571429, 0], abs=1e-6)
    assert strict[2018] is None
    assert strict[2017] == pytest.approx(35.438937, abs=1e-6)


def test_extrapolation_keeps_the_anchor(spark):
    df = series_df(spark, [100, 110, 132, None, None], start=2018)
    kept = by_year(extrapolate(df, ["x"]), "x")
    dropped = by_year(extrapolate(df, ["x"], drop_anchor=True), "x")
    assert [kept[y] for y in (2020, 2021, 2022)] == pytest.approx([132, 151.8, 174.57])
    assert dropped[2020] is None
    assert dropped[2021] == pytest.approx(151.8)


def test_runoff(spark):
    rows = [
        Row(**KEY, year=2017, projection_year=2018, stock=100.0, pay=None),
        Row(**KEY, year=2018, projection_year=2018, stock=None, pay=30.0),
        Row(**KEY, year=2019, projection_year=2018, stock=None, pay=None),
        Row(**KEY, year=2020, projection_year=2018, stock=None, pay=90.0),
    ]
    df = spark.createDataFrame(rows, "entity string, scenario string, year int, projection_year int, stock double, pay double")
    got = by_year(df.withColumn("out", runoff("stock", "pay")), "out")
    assert [got[y] for y in range(2017, 2021)] == pytest.approx([100, 70, 70, -20])


def test_residual_financing_and_interest(spark):
    rows = [Row(**KEY, year=2017, projection_year=2018, gap=None, r=None)]
    rows += [
        Row(**KEY, year=y, projection_year=2018, gap=g, r=r)
        for y, g, r in [(2018, 100.0, 19.0), (2019, 50.0, 18.0), (2020, -200.0, 17.0), (2021, 0.0, 16.0)]
    ]
    df = spark.createDataFrame(rows, "entity string, scenario string, year int, projection_year int, gap double, r double")
    out = residual_interest(residual_financing(df, "gap", "r", out="resid"), "resid", "r", out="due")
    R, I = by_year(out, "resid"), by_year(out, "due")
    assert R[2017] == 0
    assert [R[y] for y in range(2018, 2022)] == pytest.approx([100, 169, -0.58, -0.6786])
    assert [I[y] for y in range(2018, 2022)] == pytest.approx([0, 19, 30.42, -0.0986])


def test_residual_financing_missing_gap_blanks_later_years(spark):
    rows = [Row(**KEY, year=2017, projection_year=2018, gap=None, r=10.0)]
    rows += [
        Row(**KEY, year=y, projection_year=2018, gap=g, r=10.0)
        for y, g in [(2018, 1.0), (2019, None), (2020, 1.0)]
    ]
    df = spark.createDataFrame(rows, "entity string, scenario string, year int, projection_year int, gap double, r double")
    R = by_year(residual_financing(df, "gap", "r", out="resid"), "resid")
    assert R[2018] == pytest.approx(1.0)
    assert R[2019] is None and R[2020] is None


def test_average_rate_over_eleven_years(spark):
    specs = [
        {"instrument": "BILL", "market": "domestic", "currency": "fc", "disbursement_series": "BILL",
         "rate_curve": "BILL", "grace": 0, "maturity": 1, "creditor_group": "g", "term": "st"},
        {"instrument": "BOND", "market": "domestic", "currency": "fc", "disbursement_series": "BOND",
         "rate_curve": "BOND", "grace": 1, "maturity": 2, "creditor_group": "g", "term": "mlt"},
    ]
    idf = instruments_df(spark, specs)
    curves = spark.createDataFrame(
        [Row(instrument="BILL", year=2018 + i, rate=float(r)) for i, r in enumerate([5, 4, 3, 2, 1, 1])]
        + [Row(instrument="BOND", year=2018 + i, rate=float(r)) for i, r in enumerate([8, 7, 6])]
        + [Row(instrument="BOND", year=2016, rate=99.0)]
    )
    spine = scenarios_df(spark).select(
        "entity", "scenario", "projection_year", "last_year",
        F.explode(F.sequence(F.col("first_year"), F.col("last_year"))).alias("year"),
    )
    filled = filled_rate_curves(spine, load_instruments(idf), terms_table(idf), curves)
    avg = {r["instrument"]: r["rate"] for r in average_domestic_rate(filled).collect()}
    assert avg["BILL"] == pytest.approx(21 / 11)
    assert avg["BOND"] == pytest.approx(69 / 11)
