"""Debt that exists before the projection year.

* :func:`old_debt_present_value`: value of each old creditor's scheduled
  service, ``sum z(flow(s)) / q^(s-t)`` over ``t < s <= T``, and the total
  over creditors (``OLD_EXT_PV``).
* :func:`debt_runoff`: an opening stock in ``P-1`` less cumulative scheduled
  principal from ``P``, with no floor.

Both work on the long form (one series per row group) with windows inside the
scenario partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtflow.functions.formulas import Formula, lit, remaining_value, z
from debtflow.functions.series import KEY, YEAR, remaining_npv, runoff
from debtflow.operators.fx_debt import discount_factor

# The 24 old external creditors; creditor c's scheduled service is series OLD_c.
OLD_CREDITORS = (
    "IMF", "IDA1", "IDA2", "MULTI1", "MULTI2", "MULTI3",
    "OTH_MULTI1", "OTH_MULTI2", "OTH_MULTI3",
    "PC1", "PC2", "PC3", "PC4", "PC5",
    "NPC1", "NPC2", "NPC3", "NPC4", "NPC5",
    "COM1", "COM2", "COM3", "COM4", "COM5",
)
OLD_TOTAL = "OLD_EXT_PV"



def _value(flow) -> Formula:
    return Formula(f"(CASE WHEN year >= projection_year - 2 THEN {remaining_value(flow).sql} END)")


# PV of each old creditor's scheduled service, and of all creditors together, as panel series.
OLD_DEBT_VALUES = [
    lambda: {f"OLD_{name}_PV": _value(f"OLD_{name}") for name in OLD_CREDITORS}
    | {OLD_TOTAL: _value(sum((z(f"OLD_{name}") for name in OLD_CREDITORS), lit(0.0)))}
]
# Old-debt stocks and the scheduled principal that runs them off.
RUNOFF_PAIRS = (
    ("D_dom_lc", "DS_p_dom_lc"),
    ("D_dom_fc", "DS_p_dom_fc"),
    ("D_dom_nr_lc", "DS_p_dom_nr_lc"),
    ("D_dom_nr_fc", "DS_p_dom_nr_fc"),
    ("PPG_X_MLT", "OLD_TOTAL_P"),
)


def _series(panel: DataFrame, name: str):
    return F.col(name) if name in panel.columns else F.lit(None).cast("double")


def old_debt_present_value(
    panel: DataFrame, scenarios: DataFrame, start_offset: int = -2
) -> DataFrame:
    """PV by scenario, creditor and year ``P+start_offset..T``, plus the ``OLD_EXT_PV`` total.

    Years of that range before the scenario's first year have no flows, so
    they are laid out on their own spine and count as 0.
    """
    start = F.least(F.col("first_year"), F.col("projection_year") + start_offset)
    spine = scenarios.select(
        *KEY,
        "projection_year",
        "last_year",
        "discount_rate",
        F.explode(F.sequence(start, F.col("last_year"))).alias(YEAR),
    ).repartition(*KEY)
    flows = panel.select(
        *KEY,
        YEAR,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("creditor"), _series(panel, f"OLD_{c}").cast("double").alias("flow"))
                    for c in OLD_CREDITORS
                ]
            )
        ).alias("f"),
    ).select(*KEY, YEAR, "f.creditor", "f.flow")
    grid = spine.withColumn("creditor", F.explode(F.array(*[F.lit(c) for c in OLD_CREDITORS])))
    long = grid.join(flows, [*KEY, YEAR, "creditor"], "left")
    pv = long.withColumn("pv", remaining_npv("flow", discount_factor(), "creditor"))
    pv = pv.filter(F.col(YEAR) >= F.col("projection_year") + start_offset)
    per_creditor = pv.select(*KEY, "creditor", YEAR, "pv")
    total = pv.groupBy(*KEY, YEAR).agg(F.sum("pv").alias("pv")).select(
        *KEY, F.lit(OLD_TOTAL).alias("creditor"), YEAR, "pv"
    )
    return per_creditor.unionByName(total)


def debt_runoff(panel: DataFrame, scenarios: DataFrame, pairs=RUNOFF_PAIRS) -> DataFrame:
    """Outstanding old debt per stock series and year ``P-1..T``.

    Years come from each scenario's own spine, so ``P-1`` is present even
    when it lies before the scenario's first year (its values are then
    missing, like every later year's).
    """
    spine = scenarios.select(
        *KEY,
        "projection_year",
        F.explode(
            F.sequence(F.least(F.col("first_year"), F.col("projection_year") - 1), F.col("last_year"))
        ).alias(YEAR),
    ).repartition(*KEY)
    values = panel.select(
        *KEY,
        YEAR,
        *[_series(panel, c).cast("double").alias(c) for c in sorted({x for pair in pairs for x in pair})],
    )
    wide = spine.join(values, [*KEY, YEAR], "left")
    long = wide.select(
        *KEY,
        YEAR,
        "projection_year",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("stock_series"),
                        F.lit(p).alias("payment_series"),
                        F.col(s).alias("stock"),
                        F.col(p).alias("payment"),
                    )
                    for s, p in pairs
                ]
            )
        ).alias("r"),
    ).select(*KEY, YEAR, "projection_year", "r.*")
    out = long.withColumn("outstanding", runoff("stock", "payment", "stock_series"))
    return out.filter(F.col(YEAR) >= F.col("projection_year") - 1).select(
        *KEY, "stock_series", YEAR, "payment_series", "outstanding"
    )
