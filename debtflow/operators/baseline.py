"""Baseline ratios: debt to GDP, current account, assumptions, debt dynamics, burdens.

These sets sit on top of the indicator sets and give the model's headline
numbers. Definitions follow the standard debt-sustainability identities:

* the change in the external debt ratio splits into an interest contribution
  ``r/(1+g)(1+p)``, a growth contribution ``-g/(1+g)(1+p)``, a price and
  exchange-rate contribution, and a residual (``debt_dynamics``);
* burdens are PV of PPG external debt to GDP, exports and revenue, and debt
  service to exports and revenue (``debt_burden_ratios``).

Repairs to the declared forms: growth rates use the previous year (not the
next); the deflator's growth is ``100*(ratio-1)``; the effective interest rate
divides by last year's debt stock in USD; the goods-and-services deficit is
imports less exports; ``ble_43b`` is the residual need over GDP (the declared
form reused the name ``ble_43``); ``ble_35`` is PV of PPG debt to GDP;
``mdd71`` is private debt service to exports.
"""

from __future__ import annotations

from debtflow.functions.formulas import c, div, lag, runoff, z

#: PPG ``ble_13``, private ``ble_14`` and total ``ble_12`` external debt, % of GDP; change ``ble_15``.
EXTERNAL_DEBT_RATIOS = [
    lambda: {"ble_13": div(100.0 * c("mdd_81"), c("mdd_56") * c("mdd_60")), "ble_14": c("mdd_70")},
    lambda: {"ble_12": c("ble_13") + c("ble_14")},
    lambda: {"ble_15": c("ble_12") - lag("ble_12")},
]


#: Non-interest current account deficit ``ble_17`` and its parts, FDI ``ble_24`` and
#: exceptional financing ``ble_31``, % of GDP.
CURRENT_ACCOUNT_FLOWS = [
    lambda: {
        "ble_17": div(-100.0 * (c("mdd_18") + c("mdd_28")), "mdd_56"),
        "ble_19": div(100.0 * c("mdd_29"), "mdd_56"),
        "ble_20": div(100.0 * c("mdd_30"), "mdd_56"),
        "ble_21": div(-100.0 * c("mdd_31"), "mdd_56"),
        "ble_22": div(-100.0 * c("mdd_32"), "mdd_56"),
        "ble_24": div(-100.0 * c("mdd_34"), "mdd_56"),
        "ble_31": div(-100.0 * c("mdd_35"), "mdd_56"),
    },
    lambda: {"ble_18": c("ble_20") - c("ble_19")},
    lambda: {"ble_23": c("ble_17") - c("ble_18") - c("ble_21")},
]


#: Nominal ``ble_49``, real ``ble_52`` and deflator ``ble_53`` growth, effective interest rate
#: ``ble_54``, export and import growth, and aid memo items.
BASELINE_ASSUMPTIONS = [
    lambda: {
        "ble_46": div(100.0 * c("ble_19"), "mdd_56"),
        "ble_48": c("mdd_56"),
        "ble_49": 100.0 * (div("mdd_56", lag("mdd_56")) - 1.0),
        "ble_50": c("edd_371"),
        "ble_51": div(c("edd_371") - lag("edd_371"), lag("mdd_56")),
        "ble_52": 100.0 * (div("mdd_57", lag("mdd_57")) - 1.0),
        "ble_53": 100.0 * (c("mdd_111") - 1.0),
        "ble_54": div(100.0 * c("mdd_18"), lag("ble_12") / 100.0 * lag("mdd_56")),
        "ble_55": 100.0 * (div("mdd_29", lag("mdd_29")) - 1.0),
        "ble_56": 100.0 * (div("mdd_30", lag("mdd_30")) - 1.0),
        "ble_57": -c("ble_21"),
        "ble_58": -c("ble_24"),
        "ble_59": c("mdd_114"),
        "ble_60": c("mdd_98"),
        "ble_61": c("mdd_103"),
        "ble_62": c("mdd_104"),
        "ble_63": c("mdd_105"),
    },
    lambda: {"Effective_interest_rate": c("ble_54")},
]


#: Change in the external debt ratio: interest ``ble_27``, growth ``ble_28``, price and
#: exchange rate ``ble_29``, identified flows ``ble_16``, residual ``ble_30``.
DEBT_DYNAMICS = [
    lambda: {
        "ble_43": c("mdd_85") / 100.0,
        "ble_43b": div("mdd_77", "mdd_56"),
        "ble_26": (1.0 + c("ble_52") / 100.0) * (1.0 + c("ble_53") / 100.0),
    },
    lambda: {
        "ble_27": div((c("ble_54") / 100.0) * lag("ble_12"), "ble_26"),
        "ble_28": div(-(c("ble_52") / 100.0) * lag("ble_12"), "ble_26"),
        "ble_29": div(
            (
                -(c("ble_53") / 100.0) * (1.0 + c("ble_52") / 100.0)
                + lag("ble_43") * (-c("mdd_114") / 100.0) * (1.0 + c("ble_54") / 100.0)
            )
            * lag("ble_12"),
            "ble_26",
        ),
    },
    lambda: {"ble_25": c("ble_27") + c("ble_28") + c("ble_29")},
    lambda: {"ble_16": c("ble_17") + c("ble_24") + c("ble_25"), "ble_42": c("ble_17") - c("ble_15")},
    lambda: {"ble_30": c("ble_15") - c("ble_16")},
]


#: PV of PPG external debt to GDP ``ble_33``, exports ``ble_36`` and revenue ``ble_37``;
#: debt service to exports (total ``ble_38``, PPG ``ble_39``) and PPG service to revenue ``ble_40``.
DEBT_BURDEN_RATIOS = [
    lambda: {
        "ble_33": div(100.0 * c("edd_371"), "mdd_56"),
        "ble_38": div(100.0 * (lag("mdd_13") + c("mdd_18") + c("mdd_23")), "mdd_29"),
        "mdd71": div(100.0 * (lag("mdd_13") + z("X_P_INT") + c("mdd_25")), "mdd_29"),
        "ble_41": c("mdd_74"),
    },
    lambda: {"ble_35": c("ble_33"), "ble_39": c("ble_38") - c("mdd71")},
    lambda: {
        "ble_34": c("ble_35") + c("mdd_70"),
        "ble_36": div(100.0 * c("ble_35"), "ble_19"),
        "ble_37": div(100.0 * c("ble_35"), "mdd_98"),
        "ble_40": div(c("ble_39") * c("mdd_29"), "mdd_95"),
    },
]


#: Grants plus new MLT borrowing ``ble_65`` and its grant-equivalent share of GDP ``ble_64``
#: (``edd_387``, the PV at issue of the year's new MLT borrowing, must be on the panel).
GRANT_EQUIVALENT = [
    lambda: {
        "ble_65": c("mdd_104") + c("edd_118"),
        "ble_64": div(100.0 * (c("mdd_104") + c("edd_118") - c("edd_387")), "mdd_56"),
    }
]


#: Domestic debt in USD: stocks at end-period rates, flows at period-average rates.
DOMESTIC_DEBT_USD = [
    lambda: {
        "DOM_USD_OUTSTANDING": div("i3_186", "ENDE"),
        "DOM_USD_OUTSTANDING_ST": div("i3_188", "ENDE"),
        "DOM_USD_OUTSTANDING_MLT": div("i3_187", "ENDE"),
        "DOM_USD_INT": div("i3_189", "ENDA"),
        "DOM_USD_PRIN": div("i3_190", "ENDA"),
        "DOM_USD_PRIN_ST": div("i3_192", "ENDA"),
        "DOM_USD_PRIN_MLT": div("i3_191", "ENDA"),
    }
]


#: Foreign-currency total, old local debt total, external run-off without local issues and
#: the MLT total at year end.
DEBT_COMPOSITION = [
    lambda: {
        "FC_DEBT_TOTAL": c("PPG_X_MLT") + c("PPG_X_ST") + c("D_dom_fc") + c("D_dom_nr_fc"),
        "OLD_DEBT_RESIDENCY_TOTAL": c("i5_162") + c("i5_163") + c("i5_166") + c("i5_167"),
        "EVOLUTION_DEBT_EXCL_LOCAL": runoff("PPG_X_MLT", "OLD_TOTAL_P"),
        "MLT_DEBT_TOTAL_YE": c("mdd_9") + c("mdd_12"),
    }
]
