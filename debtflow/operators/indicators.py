"""Indicator sets: the model's derived series on the scenario-year panel.

Each set is ``name(panel) -> panel`` and adds its series as columns. Series
keep the standard workbook codes (``mdd_*``, ``edd_*``, ``i3_*``, ``i5_*``) so
results line up with the debt-sustainability templates analysts use; the
docstring of each set says what they mean. Every division returns missing on a zero or missing divisor,
``z`` marks explicit zero-filling and all other missing values propagate.

Sets are evaluated in order; each set's stages reference only columns of
earlier stages, so a stage is one ``withColumns`` projection and a shift of a
derived series lands in a later stage. Every window is partitioned by the
scenario key, so the whole chain runs inside one partitioning.

Some formulas are kept exactly as the model defines them even where the
accounting looks inconsistent: ``mdd_103`` adds USD grants to LCU revenue;
``edd_362``, ``edd_363`` and ``edd_364`` mix LCU and USD bills and count new
bills as interest; ``i5_52`` adds USD ledger values to LCU ones; the
currency-basis stocks of ``domestic_debt`` omit non-resident FX debt that its
service includes; and the short-term rate is a fixed 10%.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from debtflow.functions.formulas import (
    Formula,
    by_basis,
    c,
    div,
    lag,
    lag0,
    lead,
    lit,
    looks_across_years,
    runoff,
    series_named,
    splice,
    to_column,
    z,
)
from debtflow.functions.series import KEY, YEAR, with_others_packed
from debtflow.operators.panel import SETTINGS

Stage = Mapping[str, Formula | Column]

# Interest rate on short-term external debt, percent.
SHORT_TERM_RATE = 10.0


def apply_stages(df: DataFrame, stages: list[Callable[[], Stage]]) -> DataFrame:
    """Add the series of all stages; later stages read earlier ones.

    Series that look across years wait until no other series can be computed, and
    are then computed together: each such turn is a window over the whole panel.
    """
    left = {name: formula for stage in stages for name, formula in stage().items()}
    reads = {name: series_named(formula) for name, formula in left.items()}

    def add(df: DataFrame) -> DataFrame:
        while left:
            ready = {name: formula for name, formula in left.items() if reads[name].isdisjoint(left)}
            turn = {name: formula for name, formula in ready.items() if not looks_across_years(formula)} or ready
            df = df.withColumns({name: to_column(left.pop(name)) for name in turn})
        return df

    return with_others_packed(df, {*KEY, YEAR, *SETTINGS}.union(*reads.values()), add)


def columns_of(stages: list[Callable[[], Stage]]) -> list[str]:
    out: list[str] = []
    for stage in stages:
        out.extend(stage().keys())
    return out


#: Real growth, USD deflator and its change, and currency depreciation.
#:
#: ``mdd_56``/``mdd_57`` zero-filled GDP in USD and real GDP, ``mdd_59``/``mdd_60``
#: zero-filled end-period and average exchange rates, ``mdd_110`` the USD
#: deflator index and ``mdd_111`` its ratio to last year (not a percent),
#: ``mdd_113`` USD per LCU and ``mdd_114`` nominal depreciation in percent.
GROWTH_AND_PRICES = [
    lambda: {
        "mdd_56": z("NGDPD"),
        "mdd_57": z("NGDP_R"),
        "mdd_59": z("ENDE"),
        "mdd_60": z("ENDA"),
        "NGDP_R_growth": 100.0 * (div("NGDP_R", lag("NGDP_R")) - 1.0),
        "GDP_Deflator_Index_USD": div(100.0 * c("NGDPD"), "NGDP_R"),
    },
    lambda: {
        "mdd_110": div(100.0 * c("mdd_56"), "mdd_57"),
        "mdd_113": div(1.0, "mdd_60"),
        "GDP_Deflator_Index_USD_growth": 100.0
        * (div("GDP_Deflator_Index_USD", lag("GDP_Deflator_Index_USD")) - 1.0),
    },
    lambda: {
        "mdd_111": div("mdd_110", lag("mdd_110")),
        "mdd_114": -100.0 * (div("mdd_113", lag("mdd_113")) - 1.0),
    },
]
GROWTH_AND_PRICES_COLUMNS = [
    "mdd_56", "mdd_57", "mdd_59", "mdd_60", "mdd_110", "mdd_111", "mdd_113", "mdd_114",
    "NGDP_R_growth", "GDP_Deflator_Index_USD", "GDP_Deflator_Index_USD_growth",
]


def other_flows() -> Column:
    """Other debt-creating flows: privatization and relief reduce debt, contingent liabilities add."""
    return -z("GCFP") + z("G_CL") - z("GCDRNM") + z("G_DCF")


#: Budget and trade deficits, primary balance, transfers, grants, FDI (inflows negative), other flows.
FISCAL_AND_TRADE = [
    lambda: {
        "Budget_Deficit": c("GE") - c("GRG"),
        "pub_prim_bal": c("GRG") - c("GE"),
        "Trade_Deficit": c("BM") - c("BX"),
        "NCT": -c("BIT"),
        "NCTG": -c("BITG"),
        "NFDI": -c("BFD"),
        "other_debt_creating_reducing_flow": other_flows(),
    }
]


#: Fuel and non-fuel trade as fractions (not percents) of exports and imports.
COMMODITY_SHARES = [
    lambda: {
        "comf_Share_ex_ex": div("Com_fuel_ex", "BX"),
        "comnf_Share_ex_ex": div("Com_nfuel_ex", "BX"),
        "comf_Share_im_im": div("Com_fuel_im", "BM"),
        "comnf_Share_im_im": div("Com_nfuel_im", "BM"),
        "comf_Share_im_ex": div("Com_fuel_im", "BX"),
        "comnf_Share_im_ex": div("Com_nfuel_im", "BX"),
    }
]


#: Revenue excluding grants in USD (``mdd_95``) and % of GDP (``mdd_98``), grants in USD
#: (``mdd_104``), and the aid-flow memo item ``mdd_103`` (adds USD to LCU, as the model does).
REVENUE_AND_GRANTS = [
    lambda: {"mdd_45": z("GRG"), "mdd_46": z("GRGG")},
    lambda: {
        "mdd_95": div(c("mdd_45") - c("mdd_46"), "mdd_60"),
        "mdd_104": div("mdd_46", "mdd_60"),
        "mdd_105": c("mdd_45"),
    },
    lambda: {"mdd_98": div(100.0 * c("mdd_95"), "mdd_56"), "mdd_103": c("mdd_104") + c("mdd_105")},
]


#: Locally issued debt counted as domestic on the scenario's basis, LCU: stock ``i3_186``
#: (ST ``i3_188``, MLT ``i3_187``), interest ``i3_189``, principal ``i3_190`` (ST ``i3_192``,
#: MLT ``i3_191``). Currency-basis stocks omit non-resident FX debt, as the model does.
DOMESTIC_DEBT = [
    lambda: {
        "i3_186": by_basis(z("D_dom_lc"), z("D_dom_lc") + z("D_dom_fc") * c("ENDE")),
        "i3_188": by_basis(z("D_dom_lc_st"), z("D_dom_lc_st") + z("D_dom_fc_st") * c("ENDE")),
        "i3_189": by_basis(z("DS_dom_lc"), z("DS_dom_lc") + z("DS_dom_fc") * c("ENDE")),
        "i3_190": by_basis(z("DS_p_dom_lc"), z("DS_p_dom_lc") + z("DS_p_dom_fc") * c("ENDE")),
        "i3_192": by_basis(
            lag(z("D_dom_lc_st")), lag(z("D_dom_lc_st")) + lag(z("D_dom_fc_st")) * c("ENDA")
        ),
    },
    lambda: {"i3_187": c("i3_186") - c("i3_188"), "i3_191": c("i3_190") - c("i3_192")},
]


#: Locally issued debt counted as external, USD: stock ``i3_204`` (ST ``i3_206``, MLT
#: ``i3_205``), interest ``i3_207``, principal ``i3_208``.
LOCALLY_ISSUED_EXTERNAL = [
    lambda: {
        "i3_204": by_basis(div(z("D_dom_nr_lc"), "ENDE") + z("D_dom_nr_fc"), z("D_dom_fc")),
        "i3_206": by_basis(div(z("D_dom_nr_lc_st"), "ENDE") + z("D_dom_nr_fc_st"), z("D_dom_fc_st")),
        "i3_207": by_basis(div(z("DS_dom_nr_lc"), "ENDA") + z("DS_dom_nr_fc"), z("DS_dom_fc")),
        "i3_208": by_basis(div(z("DS_p_dom_nr_lc"), "ENDA") + z("DS_p_dom_nr_fc"), z("DS_p_dom_fc")),
    },
    lambda: {"i3_205": c("i3_204") - c("i3_206")},
]


#: Run-off of old local debt: residents' LCU ``i5_162`` and FX ``i5_164`` (USD) / ``i5_163``
#: (LCU); non-residents' LCU ``i5_166`` and FX ``i5_168`` / ``i5_167``.
OLD_LOCAL_RUNOFF = [
    lambda: {
        "i5_162": runoff("D_dom_lc", "DS_p_dom_lc"),
        "i5_164": runoff("D_dom_fc", "DS_p_dom_fc"),
        "i5_166": runoff("D_dom_nr_lc", "DS_p_dom_nr_lc"),
        "i5_168": runoff("D_dom_nr_fc", "DS_p_dom_nr_fc"),
    },
    lambda: {"i5_163": c("i5_164") * c("ENDE"), "i5_167": c("i5_168") * c("ENDE")},
]


def _zsum(*names: str) -> Column:
    total = lit(0.0)
    for n in names:
        total = total + z(n)
    return total


#: Old external debt service by creditor class; ``edd_42`` all creditors, ``edd_44`` interest.
OLD_CREDITOR_SERVICE = [
    lambda: {
        "OLD_MULT_TOTAL": _zsum("OLD_IMF", "OLD_IDA1", "OLD_IDA2", "OLD_MULTI1", "OLD_MULTI2", "OLD_MULTI3"),
        "OLD_OTHER_MULT_TOTAL": _zsum("OLD_OTH_MULTI1", "OLD_OTH_MULTI2", "OLD_OTH_MULTI3"),
        "OLD_PARIS_CLUB_TOTAL": _zsum(*[f"OLD_PC{i}" for i in range(1, 6)]),
        "OLD_NON_PARIS_CLUB_TOTAL": _zsum(*[f"OLD_NPC{i}" for i in range(1, 6)]),
        "OLD_COMMERCIAL_TOTAL": _zsum(*[f"OLD_COM{i}" for i in range(1, 6)]),
    },
    lambda: {"OLD_BILATERAL_TOTAL": c("OLD_PARIS_CLUB_TOTAL") + c("OLD_NON_PARIS_CLUB_TOTAL")},
    lambda: {
        "edd_42": c("OLD_MULT_TOTAL")
        + c("OLD_OTHER_MULT_TOTAL")
        + c("OLD_BILATERAL_TOTAL")
        + c("OLD_COMMERCIAL_TOTAL")
    },
    lambda: {"edd_44": c("edd_42") - z("OLD_TOTAL_P")},
]


#: Old external service including locally issued debt held abroad, USD: total ``edd_61``,
#: principal ``edd_62``, interest ``edd_63``.
OLD_EXTERNAL_SERVICE = [
    lambda: {
        "edd_50": by_basis(div(z("DS_dom_nr_lc") + z("DS_p_dom_nr_lc"), "ENDA"), 0.0),
        "edd_51": by_basis(z("DS_dom_nr_fc") + z("DS_p_dom_nr_fc"), 0.0),
        "edd_53": by_basis(z("DS_dom_fc") + z("DS_p_dom_fc"), 0.0),
        "edd_56": by_basis(
            div(z("DS_p_dom_nr_lc"), "ENDA") + z("DS_p_dom_nr_fc"), z("DS_p_dom_fc") + z("DS_p_dom_nr_fc")
        ),
        "edd_57": by_basis(
            div(z("DS_dom_nr_lc"), "ENDA") + z("DS_dom_nr_fc"), z("DS_dom_fc") + z("DS_dom_nr_fc")
        ),
    },
    lambda: {"edd_49": c("edd_50") + c("edd_51"), "edd_55": c("edd_56") + c("edd_57")},
    lambda: {"edd_61": c("edd_42") + c("edd_55"), "edd_62": z("OLD_TOTAL_P") + c("edd_56")},
    lambda: {"edd_63": c("edd_61") - c("edd_62")},
]


#: Old locally issued external stock ``edd_58`` and old MLT stock excluding arrears ``edd_67``.
OLD_MLT_STOCK = [
    lambda: {"edd_58": by_basis(div("i5_166", "ENDE") + c("i5_168"), c("i5_164"))},
    lambda: {
        "_edd_67_stock": c("PPG_X_MLT") + c("i3_205") - z("EXT_ARREARS"),
        "_edd_67_paid": c("OLD_TOTAL_P") - (c("edd_58") - lag("edd_58")),
    },
    lambda: {"edd_67": runoff("_edd_67_stock", "_edd_67_paid")},
]


#: Short-term external debt: bills falling due (``i5_188``, ``i5_191``, ``i5_193``), stock
#: ``edd_359``, interest at 10% ``edd_360``, locally issued stock ``edd_362`` (missing in the
#: last year, as it looks one year ahead), principal ``edd_367`` and interest ``edd_368``.
SHORT_TERM = [
    lambda: {
        "i5_188": div(lag(z("New_dom_tbill_fc")), "ENDA") * lag("ENDA"),
        "i5_191": lag(z("New_dom_nr_tbill_lc")),
        "i5_193": div(lag(z("New_dom_nr_tbill_fc")), "ENDA") * lag("ENDA"),
        "edd_359": z("PPG_X_ST"),
        "edd_360": z(lit(SHORT_TERM_RATE / 100.0) * lag("PPG_X_ST")),
        "edd_364": by_basis(
            c("New_dom_nr_tbill_fc") + div("New_dom_nr_tbill_lc", "ENDA"), c("New_dom_tbill_fc")
        ),
    },
    lambda: {
        "edd_362": by_basis(
            lead("i5_191") + div(lead("i5_193"), "ENDE"), div(lead("i5_188"), "ENDE")
        ),
        "edd_363": by_basis(c("i5_191") + div("i5_193", "ENDA"), div("i5_188", "ENDA")),
        "edd_368": c("edd_360") + c("edd_364"),
    },
    lambda: {"edd_367": lag("edd_359") + c("edd_363")},
]


#: PPG (``mdd_8`` = MLT ``mdd_9`` + ST ``mdd_10``), private (``mdd_11``) and total (``mdd_6``)
#: external stocks, spliced from history into projections; private % of GDP ``mdd_70``, PPG in
#: LCU ``mdd_81``, locally issued share ``mdd_85``, total ST ``mdd_89``.
EXTERNAL_DEBT_STOCK = [
    lambda: {
        "mdd_9": splice(
            z("PPG_X_MLT") + c("i3_204"), c("edd_67") + z("EXT_ARREARS") + c("NEW_MLT_NOM")
        ),
        "mdd_10": splice(z("PPG_X_ST") + c("i3_206"), z("PPG_X_ST") + c("edd_362")),
        "mdd_12": z("P_X_MLT"),
        "mdd_13": z("P_X_ST"),
    },
    lambda: {
        "mdd_8": c("mdd_9") + c("mdd_10"),
        "mdd_11": c("mdd_12") + c("mdd_13"),
        "mdd_89": c("mdd_10") + c("mdd_13"),
    },
    lambda: {
        "mdd_6": c("mdd_8") + c("mdd_11"),
        "mdd_70": div(100.0 * c("mdd_11"), "mdd_56"),
        "mdd_81": c("mdd_8") * c("mdd_59"),
    },
    lambda: {"mdd_85": by_basis(div(100.0 * c("i3_204"), "mdd_6"), 0.0)},
]


#: External interest (PPG ``mdd_19``, total ``mdd_18``) and amortization (PPG ``mdd_24``,
#: private ``mdd_25``, total ``mdd_23``), spliced from history into projections.
EXTERNAL_DEBT_SERVICE = [
    lambda: {
        "i8_17": lit(0.0),
        "edd_118": c("NEW_MLT"),
        "edd_136": c("NEW_MLT_INT") + c("NEW_MLT_DP"),
        "edd_184": c("NEW_MLT_DP"),
        "mdd_25": z("X_P_AMT"),
    },
    lambda: {
        "edd_375": c("edd_62") + c("edd_184") + c("edd_367"),
        "mdd_19": splice(
            z("X_PPG_INT") + c("i3_207"), c("edd_63") + c("NEW_MLT_INT") + c("edd_368") + c("i8_17")
        ),
    },
    lambda: {
        "mdd_18": c("mdd_19") + z("X_P_INT"),
        "mdd_24": splice(z("X_PPG_AMT") + c("i3_208"), c("edd_375")),
    },
    lambda: {"mdd_23": c("mdd_24") + c("mdd_25")},
]


#: PV of PPG external debt ``edd_371``: old MLT ``edd_230``, arrears ``edd_265``, new MLT
#: ``edd_267`` and short-term debt at face value ``edd_366``.
PPG_DEBT_PV = [
    lambda: {
        "edd_230": c("OLD_EXT_PV") + c("edd_58"),
        "edd_265": z("EXT_ARREARS"),
        "edd_267": z("NEW_MLT_PV"),
        "edd_366": z("PPG_X_ST") + c("edd_362"),
        "edd_370": lit(0.0),
    },
    lambda: {
        "edd_371": c("edd_230") + c("edd_265") + c("edd_267") + c("edd_366") + c("edd_370")
    },
]


#: Balance-of-payments items, gross external financing need ``mdd_74``, private financing
#: ``mdd_75``, the public share ``mdd_76`` and what is left after ST and new MLT ``mdd_77``.
EXTERNAL_FINANCING_NEED = [
    lambda: {
        "mdd_28": z("BCA"),
        "mdd_29": z("BX"),
        "mdd_30": z("BM"),
        "mdd_31": z("BIT"),
        "mdd_32": z("BITG"),
        "mdd_34": z("BFD"),
        "mdd_35": z("BE"),
    },
    lambda: {
        "mdd_74": -c("mdd_28") - c("mdd_34") + c("mdd_23") + lag("mdd_89"),
        "mdd_75": c("mdd_12") - lag("mdd_12") + c("mdd_13") + c("mdd_25"),
    },
    lambda: {"mdd_76": c("mdd_74") - c("mdd_75")},
    lambda: {"mdd_77": c("mdd_76") - c("mdd_10") - c("edd_118")},
]


#: Gross public financing need before residual financing ``i5_56_prime``, LCU: primary
#: deficit, old service ``i5_42``, new service ``i5_47_prime``, ST service ``i5_52`` and other
#: flows ``i5_54``.
PUBLIC_FINANCING_NEED = [
    lambda: {
        "i5_143": by_basis(z("DS_dom_lc") + z("DS_dom_fc") * c("ENDA"), z("DS_dom_lc")),
        "i5_151": by_basis(z("DS_p_dom_lc") + z("DS_p_dom_fc") * c("ENDA"), z("DS_p_dom_lc")),
        "i5_174_prime": by_basis(
            (c("New_dom_lc_INT") + c("New_dom_lc_st_INT") + c("New_dom_fc_INT") + c("New_dom_fc_st_INT"))
            * c("ENDA"),
            (c("New_dom_lc_INT") + c("New_dom_lc_st_INT")) * c("ENDA"),
        ),
        "i5_185_prime": by_basis(
            (c("New_dom_lc_DP") + c("New_dom_lc_st_DP") + c("New_dom_fc_DP") + c("New_dom_fc_st_DP"))
            * c("ENDA"),
            (c("New_dom_lc_DP") + c("New_dom_lc_st_DP")) * c("ENDA"),
        ),
        "i5_49": c("edd_136") * c("ENDA"),
        "i5_52": z(lag("PPG_X_ST")) * c("ENDA") * (1.0 + SHORT_TERM_RATE / 100.0)
        + c("New_dom_nr_tbill_lc_DP")
        + c("New_dom_nr_tbill_lc_INT")
        + (c("New_dom_nr_tbill_fc_DP") + c("New_dom_nr_tbill_fc_INT")) * c("ENDA"),
        "i5_54": other_flows(),
    },
    lambda: {
        "i5_140": c("i5_143") + c("i5_151"),
        "i5_48_prime": c("i5_174_prime") + c("i5_185_prime"),
    },
    lambda: {
        "i5_42": c("i5_140") + c("edd_61") * c("ENDA"),
        "i5_47_prime": c("i5_48_prime") + c("i5_49"),
    },
    lambda: {
        "i5_56_prime": (c("GE") - c("GRG")) + c("i5_42") + c("i5_47_prime") + c("i5_52") + c("i5_54")
    },
]


#: Need met locally ``i5_64_prime`` and the financing gap after planned LCU issuance
#: ``i5_112_prime``; ``i5_79`` planned issuance, ``i5_62`` net IMF payments.
FINANCING_GAP = [
    lambda: {
        "i5_79": by_basis(
            (c("New_dom_lc") + c("New_dom_lc_st") + c("New_dom_nr_lc") + c("New_dom_nr_lc_st")) * c("ENDA"),
            (c("New_dom_lc") + c("New_dom_lc_st")) * c("ENDA"),
        ),
        "i5_62": (c("OLD_IMF") + c("NEW_IMF_DP") + c("NEW_IMF_INT") - c("NEW_IMF")) * c("ENDA"),
    },
    lambda: {
        "i5_64_prime": c("i5_56_prime")
        - ((c("NEW_EXT") + z("PPG_X_ST")) * c("ENDA") + z("PBAF") + c("i5_62"))
    },
    lambda: {"i5_112_prime": c("i5_64_prime") - c("i5_79")},
]


#: Domestic service including the rolled-over gap (interest ``i5_174``, principal ``i5_185``,
#: total ``i5_171``), all new service ``i5_47``, domestic interest ``i5_214`` (LCU) and
#: ``mdd_21`` (USD), and the public interest bill ``mdd_49`` (LCU).
PUBLIC_DEBT_SERVICE = [
    lambda: {
        "i5_174": c("i5_174_prime") + c("residual_financing_interest"),
        "i5_185": c("i5_185_prime") + lag0("i5_112"),
    },
    lambda: {"i5_171": c("i5_174") + c("i5_185"), "i5_214": c("i5_143") + c("i5_174")},
    lambda: {
        "i5_47": c("i5_171") + c("i5_49"),
        "mdd_21": splice(div("i3_189", "ENDA"), div("i5_214", "ENDA")),
    },
    lambda: {"mdd_49": (c("mdd_19") + c("mdd_21")) * c("ENDA")},
]


#: Trade, transfer and FDI flows as percent of GDP, on panel values without zero-fill.
PERCENT_OF_GDP = [
    lambda: {
        "BX_per_GDP": div(100.0 * c("BX"), "NGDPD"),
        "BM_per_GDP": div(100.0 * c("BM"), "NGDPD"),
        "Trade_Deficit_per_GDP": div(100.0 * (c("BM") - c("BX")), "NGDPD"),
        "NCT_per_GDP": div(100.0 * (-c("BIT")), "NGDPD"),
        "NCTG_per_GDP": div(100.0 * (-c("BITG")), "NGDPD"),
        "NFDI_per_GDP": div(100.0 * (-c("BFD")), "NGDPD"),
    }
]


# Which sets use the ledgers; the rest need only the input panel.
PANEL_ONLY_SETS = [
    GROWTH_AND_PRICES,
    FISCAL_AND_TRADE,
    COMMODITY_SHARES,
    REVENUE_AND_GRANTS,
    DOMESTIC_DEBT,
    LOCALLY_ISSUED_EXTERNAL,
    OLD_LOCAL_RUNOFF,
    OLD_CREDITOR_SERVICE,
    OLD_EXTERNAL_SERVICE,
    OLD_MLT_STOCK,
    SHORT_TERM,
]
