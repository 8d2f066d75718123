"""The whole-model panel against the model's definitions, evaluated in pandas on both debt bases."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from debtflow.plans import queries as jobs

KEY = ["entity", "scenario"]

# Series by definition. z: missing counts as 0; lag: previous year; d: division, missing where the divisor is 0;
# res: first value on the residency basis, else the second; proj: first value in history, second in projections.
DEFINITIONS = """
mdd_9 = proj(z(PPG_X_MLT) + i3_204, edd_67 + z(EXT_ARREARS) + NEW_MLT_NOM)
mdd_10 = proj(z(PPG_X_ST) + i3_206, z(PPG_X_ST) + edd_362)
mdd_8 = mdd_9 + mdd_10
mdd_11 = z(P_X_MLT) + z(P_X_ST)
mdd_6 = mdd_8 + mdd_11
mdd_70 = d(100 * mdd_11, mdd_56)
mdd_81 = mdd_8 * mdd_59
mdd_85 = res(d(100 * i3_204, mdd_6), 0 * year)
mdd_89 = mdd_10 + mdd_13
edd_118 = NEW_MLT
edd_136 = NEW_MLT_INT + NEW_MLT_DP
edd_375 = edd_62 + NEW_MLT_DP + edd_367
mdd_19 = proj(z(X_PPG_INT) + i3_207, edd_63 + NEW_MLT_INT + edd_368)
mdd_18 = mdd_19 + z(X_P_INT)
mdd_24 = proj(z(X_PPG_AMT) + i3_208, edd_375)
mdd_23 = mdd_24 + z(X_P_AMT)
edd_230 = OLD_EXT_PV + edd_58
edd_366 = z(PPG_X_ST) + edd_362
edd_371 = edd_230 + z(EXT_ARREARS) + z(NEW_MLT_PV) + edd_366
mdd_74 = -mdd_28 - mdd_34 + mdd_23 + lag(mdd_89)
mdd_75 = mdd_12 - lag(mdd_12) + mdd_13 + mdd_25
mdd_77 = mdd_74 - mdd_75 - mdd_10 - edd_118
i5_143 = res(z(DS_dom_lc) + z(DS_dom_fc) * ENDA, z(DS_dom_lc))
i5_174_prime = res((New_dom_lc_INT + New_dom_lc_st_INT + New_dom_fc_INT + New_dom_fc_st_INT) * ENDA, (New_dom_lc_INT + New_dom_lc_st_INT) * ENDA)
i5_185_prime = res((New_dom_lc_DP + New_dom_lc_st_DP + New_dom_fc_DP + New_dom_fc_st_DP) * ENDA, (New_dom_lc_DP + New_dom_lc_st_DP) * ENDA)
i5_47_prime = i5_174_prime + i5_185_prime + edd_136 * ENDA
i5_52 = z(lag(PPG_X_ST)) * ENDA * 1.1 + New_dom_nr_tbill_lc_DP + New_dom_nr_tbill_lc_INT + (New_dom_nr_tbill_fc_DP + New_dom_nr_tbill_fc_INT) * ENDA
i5_54 = -z(GCFP) + z(G_CL) - z(GCDRNM) + z(G_DCF)
i5_56_prime = GE - GRG + i5_42 + i5_47_prime + i5_52 + i5_54
i5_79 = res((New_dom_lc + New_dom_lc_st + New_dom_nr_lc + New_dom_nr_lc_st) * ENDA, (New_dom_lc + New_dom_lc_st) * ENDA)
i5_62 = (OLD_IMF + NEW_IMF_DP + NEW_IMF_INT - NEW_IMF) * ENDA
i5_112_prime = i5_56_prime - ((NEW_EXT + z(PPG_X_ST)) * ENDA + z(PBAF) + i5_62) - i5_79
i5_174 = i5_174_prime + residual_financing_interest
i5_171 = i5_174 + i5_185
i5_214 = i5_143 + i5_174
mdd_21 = proj(d(i3_189, ENDA), d(i5_214, ENDA))
mdd_49 = (mdd_19 + mdd_21) * ENDA
ble_13 = d(100 * mdd_81, mdd_56 * mdd_60)
ble_12 = ble_13 + mdd_70
ble_15 = ble_12 - lag(ble_12)
ble_17 = d(-100 * (mdd_18 + mdd_28), mdd_56)
ble_19 = d(100 * mdd_29, mdd_56)
ble_18 = d(100 * mdd_30, mdd_56) - ble_19
ble_23 = ble_17 - ble_18 + d(100 * mdd_31, mdd_56)
ble_33 = d(100 * edd_371, mdd_56)
ble_34 = ble_33 + mdd_70
ble_36 = d(100 * ble_33, ble_19)
ble_37 = d(100 * ble_33, mdd_98)
ble_38 = d(100 * (lag(mdd_13) + mdd_18 + mdd_23), mdd_29)
mdd71 = d(100 * (lag(mdd_13) + z(X_P_INT) + mdd_25), mdd_29)
ble_39 = ble_38 - mdd71
ble_40 = d(ble_39 * mdd_29, mdd_95)
ble_51 = d(edd_371 - lag(edd_371), lag(mdd_56))
ble_52 = 100 * (d(mdd_57, lag(mdd_57)) - 1)
ble_53 = 100 * (mdd_111 - 1)
ble_54 = d(100 * mdd_18, lag(ble_12) / 100 * lag(mdd_56))
ble_26 = (1 + ble_52 / 100) * (1 + ble_53 / 100)
ble_27 = d(ble_54 / 100 * lag(ble_12), ble_26)
ble_28 = d(-ble_52 / 100 * lag(ble_12), ble_26)
ble_29 = d((-ble_53 / 100 * (1 + ble_52 / 100) + lag(ble_43) * (-mdd_114 / 100) * (1 + ble_54 / 100)) * lag(ble_12), ble_26)
ble_16 = ble_17 + ble_24 + ble_27 + ble_28 + ble_29
ble_30 = ble_15 - ble_16
ble_42 = ble_17 - ble_15
ble_65 = mdd_104 + edd_118
ble_64 = d(100 * (mdd_104 + edd_118 - edd_387), mdd_56)
FC_DEBT_TOTAL = PPG_X_MLT + PPG_X_ST + D_dom_fc + D_dom_nr_fc
OLD_DEBT_RESIDENCY_TOTAL = i5_162 + i5_163 + i5_166 + i5_167
MLT_DEBT_TOTAL_YE = mdd_9 + mdd_12
""".strip().splitlines()


@pytest.fixture(scope="module")
def panel(spark, both_bases) -> pd.DataFrame:
    table = jobs.build_debt_panel(spark, both_bases).toPandas()
    return table.sort_values([*KEY, "year"]).reset_index(drop=True)


def test_definitions_hold(panel):
    assert set(panel.residency_based) == {True, False}
    keys, projected = [panel[k] for k in KEY], panel.year >= panel.projection_year
    names = {
        "z": lambda x: x.fillna(0.0),
        "lag": lambda x: x.groupby(keys).shift(1),
        "d": lambda a, b: a / b.where(b != 0),
        "res": lambda a, b: a.where(panel.residency_based, b),
        "proj": lambda a, b: b.where(projected, a),
        **{c: panel[c] for c in panel.columns},
    }
    wrong = []
    for line in DEFINITIONS:
        name, definition = line.split(" = ")
        want = eval(definition, {}, names)
        if not np.isclose(panel[name], want.astype(float), rtol=1e-7, atol=1e-6, equal_nan=True).all():
            wrong.append(name)
    assert wrong == []


def test_residual_rolls_over_with_interest(panel, spark, both_bases):
    rates = jobs.filled_rate_curves(spark, both_bases).where("instrument = 'New_dom_tbill_lc'").toPandas()
    rate = rates.set_index([*KEY, "year"]).rate
    for key, rows in panel.groupby(KEY):
        residual = 0.0
        for row in rows[rows.year >= rows.projection_year].itertuples():
            first = row.year == row.projection_year
            growth = 1.0 if first else 1 + rate.get((*key, row.year - 1), np.nan) / 100
            residual = residual * growth + row.i5_112_prime
            assert row.i5_112 == pytest.approx(residual, rel=1e-9, abs=1e-5, nan_ok=True)


def test_panel_has_every_series(panel, spark, both_bases):
    catalog = {r.variable for r in spark.read.parquet(f"{both_bases}/series_catalog.parquet").collect()}
    assert catalog <= set(panel.columns)
    assert {"NEW_IDA1_PV", "NEW_PC_NOM", "NEW_EXT_INT", "New_dom_nr_lc_st_DP", "OLD_IDA1_PV", "BX_per_GDP"} <= set(panel.columns)
    assert not [c for c in panel.columns if c.startswith("_") or "__" in c]


def test_ledgers_share_one_reading_of_the_feed(spark, sf0001):
    files = jobs.debt_burden_ratios(spark, sf0001).inputFiles()
    assert any("input-panel" in f for f in files)
    assert not [f for f in files if "observations" in f]
