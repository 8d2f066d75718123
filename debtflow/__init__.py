"""debtflow: a Spark-native debt-sustainability model.

From annual macroeconomic series and loan terms, debtflow projects repayment
schedules for foreign- and local-currency borrowing, discounts them to present
value, rolls them up by creditor and derives debt stocks, debt service,
financing gaps and debt-burden ratios, for any number of borrowers and
scenarios in one job.

Every table is keyed by ``(entity, scenario)``; a scenario is just more rows.
The model is a chain of DataFrame transformations built from Spark's own
joins, windows and aggregations, so Catalyst plans all of it.
"""

__version__ = "0.1.0"
