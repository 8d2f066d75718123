"""Each query with SQL beside its code is compared with DuckDB running that SQL over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

from debtflow.plans import queries as jobs
from debtflow.sources.tables import TABLES

LIBRARY = Path(__file__).resolve().parents[1] / "debtflow"
SQL_FILES = {p.stem: p for p in sorted(LIBRARY.rglob("*.sql"))}


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def normalize(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]")
    return out.sort_values(key).reset_index(drop=True)


# Stocks are rounded to 6 decimals, so noise of 1e-11 in a running sum can flip
# the last digit; through interest and the PV recursion that stays within 1e-5 per
# instrument, and within 1e-4 once summed over the external instruments.
ATOL = {"fx_debt_pv": 1e-5, "new_external_debt": 1e-4}


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str], atol: float = 1e-6) -> None:
    assert sorted(got.columns) == sorted(want.columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got, want = normalize(got, key), normalize(want[got.columns], key)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x, y = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            ok = np.isclose(x, y, rtol=1e-9, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {np.count_nonzero(~ok)} values differ, e.g. {x[~ok][:3]} vs {y[~ok][:3]}"
        else:
            missing = "<missing>"
            assert (a.astype(object).where(a.notna(), missing) == b.astype(object).where(b.notna(), missing)).all(), c


KEYS = {
    "curate_observations": ["entity", "scenario", "variable", "year"],
    "quarantined_observations": ["obs_id"],
    "ingest_input_sheets": ["entity", "scenario", "variable", "year"],
    "check_missing_inputs": ["entity", "scenario", "variable"],
    "complete_years": ["entity", "scenario", "year"],
    "filled_rate_curves": ["entity", "scenario", "instrument", "year"],
    "average_domestic_rate": ["entity", "scenario", "instrument"],
    "exchange_rate_trend": ["entity", "scenario", "variable"],
    "extrapolated_exchange_rates": ["entity", "scenario", "year"],
    "unit_pv": ["entity", "scenario", "instrument"],
    "fx_debt_ledger": ["entity", "scenario", "instrument", "year"],
    "fx_debt_pv": ["entity", "scenario", "instrument", "year"],
    "old_debt_present_value": ["entity", "scenario", "creditor", "year"],
    "debt_runoff": ["entity", "scenario", "stock_series", "year"],
    "lc_debt_ledger": ["entity", "scenario", "instrument", "year"],
    "new_borrowing_summary": ["entity", "scenario", "year"],
    "growth_and_prices": ["entity", "scenario", "year"],
    "percent_of_gdp": ["entity", "scenario", "year"],
    "fiscal_and_trade_balances": ["entity", "scenario", "year"],
    "commodity_shares": ["entity", "scenario", "year"],
    "revenue_and_grants": ["entity", "scenario", "year"],
    "old_creditor_service": ["entity", "scenario", "year"],
    "domestic_debt": ["entity", "scenario", "year"],
    "locally_issued_external_debt": ["entity", "scenario", "year"],
    "short_term_external_debt": ["entity", "scenario", "year"],
    "old_local_debt_runoff": ["entity", "scenario", "year"],
    "fx_amortization": ["entity", "scenario", "instrument", "year"],
    "debt_vintages": ["entity", "scenario", "instrument", "issue_year"],
    "instrument_terms": ["entity", "scenario", "instrument"],
    "unit_loan_schedule": ["entity", "scenario", "instrument", "age"],
    "old_external_service": ["entity", "scenario", "year"],
    "domestic_debt_usd": ["entity", "scenario", "year"],
    "old_mlt_stock": ["entity", "scenario", "year"],
    "new_external_debt": ["entity", "scenario", "year"],
}


@pytest.mark.parametrize("name", sorted(SQL_FILES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_its_sql(spark, data_root, name, folder):
    if not (data_root / folder).exists():
        pytest.skip(f"no {folder} tables")
    path = str(data_root / folder)
    want = run_sql(SQL_FILES[name].read_text(), path)
    got = getattr(jobs, name)(spark, path).toPandas()
    assert_frames_match(got, want, KEYS[name], ATOL.get(name, 1e-6))
