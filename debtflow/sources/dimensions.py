"""Fixed dimensions: the series catalog and the borrowing instruments.

Instruments come in two ledger paths. External loans and domestic
foreign-currency issues are projected as one loan per instrument with fixed
terms (the ``fx`` path); domestic local-currency issues are projected vintage
by vintage, each issue keeping the rate of its year (the ``lc`` path).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtflow.sources.tables import collect_dimension


@dataclass(frozen=True)
class Instrument:
    instrument: str
    market: str
    currency: str
    holder: str | None
    disbursement_series: str
    rate: float | None
    rate_curve: str | None
    grace: int
    maturity: int
    profile: str | None
    sub_group: str | None
    creditor_group: str
    term: str

    @property
    def path(self) -> str:
        return "fx" if self.market == "external" or self.currency == "fc" else "lc"


def instrument_path(market: Column, currency: Column) -> Column:
    """``fx`` for external instruments and domestic foreign-currency ones, else ``lc``."""
    return F.when((market == "external") | (currency == "fc"), F.lit("fx")).otherwise(F.lit("lc"))


def terms_table(instruments: DataFrame) -> DataFrame:
    """The instrument dimension with its ledger path, broadcast (a fixed 41-row table)."""
    return F.broadcast(
        instruments.select(
            "instrument",
            "market",
            "currency",
            "holder",
            "disbursement_series",
            F.col("rate").alias("fixed_rate"),
            "rate_curve",
            "grace",
            "maturity",
            "profile",
            "sub_group",
            "creditor_group",
            "term",
            instrument_path(F.col("market"), F.col("currency")).alias("path"),
        )
    )


def load_instruments(instruments: DataFrame) -> list[Instrument]:
    """The instrument dimension, validated: ``0 <= grace < maturity``."""
    fields = list(Instrument.__dataclass_fields__)
    rows = collect_dimension(instruments.select(*fields))
    out = []
    for r in rows:
        inst = Instrument(**r.asDict())
        if not (0 <= inst.grace < inst.maturity):
            raise ValueError(
                f"instrument {inst.instrument}: need 0 <= grace < maturity, "
                f"got {inst.grace} and {inst.maturity}"
            )
        out.append(inst)
    return sorted(out, key=lambda i: i.instrument)


def catalog_variables(series_catalog: DataFrame) -> list[str]:
    """Declared input series codes, in a stable order."""
    rows = collect_dimension(series_catalog.select("variable"))
    return sorted({r["variable"] for r in rows})


def fx_instruments(instruments: list[Instrument]) -> list[Instrument]:
    return [i for i in instruments if i.path == "fx"]


def lc_instruments(instruments: list[Instrument]) -> list[Instrument]:
    return [i for i in instruments if i.path == "lc"]
