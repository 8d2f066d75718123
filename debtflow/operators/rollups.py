"""Rolling ledgers up the creditor hierarchy.

Nodes of the foreign-currency hierarchy are each instrument, each sub-group,
each creditor group, and ``NEW_EXT``, the external total over the groups
``NEW_MULTI``, ``NEW_OB`` and ``NEW_COM``. The local-currency hierarchy has
instruments and groups only. Each node carries five USD measures:
disbursement, interest, amortization, pv and stock, summed with missing
values as 0.

A ledger row is fanned out to the nodes it belongs to (at most four) and
summed per scenario, node and year: one aggregation inside the scenario
partitioning, whatever the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtflow.functions.formulas import Formula, by_basis, c
from debtflow.functions.series import KEY, YEAR, z
from debtflow.sources.dimensions import Instrument

MEASURES = ("disbursement", "interest", "amortization", "pv", "stock")
# Series-name suffix of each measure when a node becomes a panel series.
MEASURE_SUFFIX = {"disbursement": "", "interest": "_INT", "amortization": "_DP", "pv": "_PV", "stock": "_NOM"}
# Working series: PV at issue of the year's borrowing.
ISSUE = "__ISSUE"
# Creditor groups whose instruments make up the external total.
EXTERNAL_GROUPS = ("NEW_MULTI", "NEW_OB", "NEW_COM")
EXTERNAL_TOTAL = "NEW_EXT"
NEW_MLT = "NEW_MLT"
ROLLUP_COLUMNS = ("entity", "scenario", "level", "node", "year", *MEASURES)


def _node(level: str, node: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), node.alias("node"))


def _rollup(rows: DataFrame, nodes: list[Column]) -> DataFrame:
    fanned = rows.select(
        *KEY, YEAR, *MEASURES, F.explode(F.filter(F.array(*nodes), lambda n: n["node"].isNotNull())).alias("n")
    )
    return fanned.groupBy(*KEY, "n.level", "n.node", YEAR).agg(
        *[F.sum(z(m)).alias(m) for m in MEASURES]
    ).select(*ROLLUP_COLUMNS)


def fx_financing_rollup(fx_ledger_pv: DataFrame) -> DataFrame:
    """FX-path ledgers summed by instrument, sub-group, creditor group and external total."""
    total = F.when(F.col("creditor_group").isin(*EXTERNAL_GROUPS), F.lit(EXTERNAL_TOTAL))
    nodes = [
        _node("instrument", F.col("instrument")),
        _node("sub_group", F.col("sub_group")),
        _node("group", F.col("creditor_group")),
        _node("total", total),
    ]
    rows = fx_ledger_pv.filter(F.col("path") == "fx") if "path" in fx_ledger_pv.columns else fx_ledger_pv
    return _rollup(rows, nodes)


def lc_financing_rollup(lc_ledger: DataFrame) -> DataFrame:
    """LC-path ledgers (USD measures) summed by instrument and creditor group."""
    rows = lc_ledger.select(
        *KEY,
        YEAR,
        "instrument",
        "creditor_group",
        F.col("disbursement_usd").alias("disbursement"),
        F.col("interest_usd").alias("interest"),
        F.col("amortization_usd").alias("amortization"),
        F.col("pv_usd").alias("pv"),
        F.col("stock_usd").alias("stock"),
    )
    nodes = [_node("instrument", F.col("instrument")), _node("group", F.col("creditor_group"))]
    return _rollup(rows, nodes)


def new_external_debt(fx_rollup: DataFrame) -> DataFrame:
    """The ``NEW_EXT`` node: new external borrowing over all external creditor groups."""
    return fx_rollup.filter(F.col("node") == EXTERNAL_TOTAL).select(*KEY, YEAR, *MEASURES)


def new_mlt_debt(fx_rollup: DataFrame, lc_rollup: DataFrame, settings: DataFrame) -> DataFrame:
    """New MLT external debt on the scenario's basis.

    ``NEW_EXT`` + group ``New_dom_nr_fc`` + (residency basis: LC group
    ``New_dom_nr_lc``; currency basis: FX group ``New_dom_fc``). ``settings``
    gives ``residency_based`` per scenario.
    """
    fx = fx_rollup.filter(F.col("node").isin(EXTERNAL_TOTAL, "New_dom_nr_fc", "New_dom_fc")).withColumn(
        "side", F.lit("fx")
    )
    lc = lc_rollup.filter(F.col("node") == "New_dom_nr_lc").withColumn("side", F.lit("lc"))
    rows = fx.unionByName(lc).join(settings.select(*KEY, "residency_based"), list(KEY))
    counts = (
        F.col("node").isin(EXTERNAL_TOTAL, "New_dom_nr_fc")
        | (F.col("residency_based") & (F.col("side") == "lc"))
        | (~F.col("residency_based") & (F.col("node") == "New_dom_fc"))
    )
    return (
        rows.filter(counts)
        .groupBy(*KEY, YEAR)
        .agg(*[F.sum(m).alias(m) for m in MEASURES])
        .select(*KEY, YEAR, *MEASURES)
    )


def instrument_rows(fx_ledger_pv: DataFrame, lc_ledger: DataFrame) -> DataFrame:
    """All instruments' ledgers with the same USD measures, and the PV at issue of the year's borrowing."""
    fx = fx_ledger_pv.select(
        *KEY, YEAR, "instrument", "sub_group", "creditor_group", *MEASURES,
        (F.col("disbursement") * F.col("u") / 100.0).alias("issue_value"),
    )
    lc = lc_ledger.select(
        *KEY, YEAR, "instrument", F.lit(None).cast("string").alias("sub_group"), "creditor_group",
        *[F.col(f"{m}_usd").alias(m) for m in MEASURES], "issue_value",
    )
    return fx.unionByName(lc)


def ledger_series(instruments: list[Instrument]) -> list[str]:
    """Names of all ledger series: ``<node>``, ``_INT``, ``_DP``, ``_PV``, ``_NOM`` and ``__ISSUE``.

    An instrument has no series under its own name: that is its disbursement, an input series.
    """
    codes = sorted({i.instrument for i in instruments})
    groups = sorted({g for i in instruments for g in (i.sub_group, i.creditor_group) if g} | {EXTERNAL_TOTAL})
    suffixes = MEASURE_SUFFIX.values()
    return [c + s for c in codes for s in suffixes if s] + [g + s for g in groups for s in (*suffixes, ISSUE)]


def node_series(ledgers: DataFrame, wanted: list[str]) -> DataFrame:
    """The ``wanted`` ledger series as columns, one row per scenario and projection year.

    Each instrument's measures are added to its own node, its sub-group, its
    creditor group and the external total, with missing values as 0.
    """
    measures = {**MEASURE_SUFFIX, "issue_value": ISSUE}

    def source(series: str) -> tuple[str, str]:
        # The longest suffix that fits: the disbursement has none.
        measure = max((m for m, s in measures.items() if series.endswith(s)), key=lambda m: len(measures[m]))
        return series.removesuffix(measures[measure]), measure

    sources = {series: source(series) for series in wanted}
    nodes = sorted({node for node, _ in sources.values()})
    used = sorted({measure for _, measure in sources.values()})
    external = F.when(F.col("creditor_group").isin(*EXTERNAL_GROUPS), EXTERNAL_TOTAL)
    # Without repeats: an instrument that bears the name of its group is added once.
    places = F.array_intersect(F.array("instrument", "sub_group", "creditor_group", external), F.array(*map(F.lit, nodes)))
    rows = ledgers.repartition(*KEY).select(*KEY, YEAR, *used, F.explode(places).alias("node"))
    # One more measure than needed, as columns are named after their measure only where there are several.
    totals = [*[F.sum(z(m)).alias(m) for m in used], F.count(F.lit(1)).alias("rows")]
    wide = rows.groupBy(*KEY, YEAR).pivot("node", nodes).agg(*totals)
    return wide.select(*KEY, YEAR, *[F.col(f"{node}_{m}").alias(series) for series, (node, m) in sources.items()])


def _mlt(suffix: str) -> Formula:
    """External borrowing plus locally issued debt that counts as external on the scenario's basis."""
    local = by_basis(f"New_dom_nr_lc{suffix}", f"New_dom_fc{suffix}")
    return c(f"{EXTERNAL_TOTAL}{suffix}") + c(f"New_dom_nr_fc{suffix}") + local


# New MLT external debt, and ``edd_387``, the PV at issue of the year's new MLT borrowing.
NEW_MLT_SERIES = [
    lambda: {NEW_MLT + suffix: _mlt(suffix) for suffix in MEASURE_SUFFIX.values()} | {"edd_387": _mlt(ISSUE)}
]


def new_borrowing_summary(fx_ledger_pv: DataFrame, lc_ledger: DataFrame) -> DataFrame:
    """All instruments' USD disbursement, amortization, interest, service, stock and pv by year."""
    fx = fx_ledger_pv.select(
        *KEY, YEAR, "disbursement", "amortization", "interest", "stock", "pv"
    )
    lc = lc_ledger.select(
        *KEY,
        YEAR,
        F.col("disbursement_usd").alias("disbursement"),
        F.col("amortization_usd").alias("amortization"),
        F.col("interest_usd").alias("interest"),
        F.col("stock_usd").alias("stock"),
        F.col("pv_usd").alias("pv"),
    )
    sums = fx.unionByName(lc).groupBy(*KEY, YEAR).agg(
        F.sum(z("disbursement")).alias("disbursement"),
        F.sum(z("amortization")).alias("amortization"),
        F.sum(z("interest")).alias("interest"),
        F.sum(z("stock")).alias("stock"),
        F.sum(z("pv")).alias("pv"),
    )
    return sums.select(
        *KEY,
        YEAR,
        "disbursement",
        "amortization",
        "interest",
        (F.col("amortization") + F.col("interest")).alias("debt_service"),
        "stock",
        "pv",
    )
