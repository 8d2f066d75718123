"""Formula building for the indicator sets, as Spark SQL expression text.

The indicator sets define a few hundred series with ordinary arithmetic,
zero-fills, safe divisions, shifts and debt-basis branches. Building each as a
tree of PySpark ``Column`` objects costs one call into the JVM per node;
building it as SQL text and handing it to ``F.expr`` costs one call per series.
:class:`Formula` wraps such text and supports the arithmetic operators, and
the helpers below mirror :mod:`debtflow.functions.series` (same semantics):

* ``z(x)`` zero-fills, ``div(a, b)`` is missing on a zero or missing divisor;
* ``lag``/``lead`` shift within the scenario's years;
* ``by_basis`` and ``splice`` pick the debt-basis and history/projection branch;
* ``runoff`` is the opening stock in ``P-1`` less cumulative payments.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SERIES = "PARTITION BY entity, scenario ORDER BY year"
_RUNNING = f"{_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
# In year order like the others, so that Spark evaluates them all in one window.
_WHOLE = f"{_SERIES} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class Formula:
    """A series definition as Spark SQL text, combinable with ``+ - * /`` and unary ``-``."""

    __slots__ = ("sql",)

    def __init__(self, sql: str):
        self.sql = sql

    def _op(self, op: str, other, reverse: bool = False) -> Formula:
        o = as_formula(other).sql
        return Formula(f"({o} {op} {self.sql})" if reverse else f"({self.sql} {op} {o})")

    def __add__(self, other):
        return self._op("+", other)

    def __radd__(self, other):
        return self._op("+", other, reverse=True)

    def __sub__(self, other):
        return self._op("-", other)

    def __rsub__(self, other):
        return self._op("-", other, reverse=True)

    def __mul__(self, other):
        return self._op("*", other)

    def __rmul__(self, other):
        return self._op("*", other, reverse=True)

    def __truediv__(self, other):
        """Division by a constant; use :func:`div` where the divisor can be 0 or missing."""
        return self._op("/", other)

    def __neg__(self):
        return Formula(f"(- {self.sql})")

    def column(self) -> Column:
        return F.expr(self.sql)


def series_named(definition: Formula | Column) -> set[str]:
    """Every word of a definition; the series that it reads are among them."""
    return set(re.findall(r"\w+", definition.sql if isinstance(definition, Formula) else str(definition)))


def looks_across_years(definition: Formula | Column) -> bool:
    """Whether a definition reads other years than its own."""
    return " over " in (definition.sql if isinstance(definition, Formula) else str(definition)).lower()


def lit(x: float) -> Formula:
    text = repr(float(x))
    return Formula(f"CAST('{text}' AS DOUBLE)" if ("e" in text or "n" in text) else f"({text}D)")


def c(name: str) -> Formula:
    """A series of the panel by name."""
    return Formula(f"`{name}`")


def as_formula(x) -> Formula:
    if isinstance(x, Formula):
        return x
    if isinstance(x, str):
        return c(x)
    return lit(x)


def z(x) -> Formula:
    return Formula(f"coalesce({as_formula(x).sql}, 0.0D)")


def div(a, b) -> Formula:
    return Formula(f"try_divide({as_formula(a).sql}, {as_formula(b).sql})")


def lag(x, n: int = 1, default: float | None = None) -> Formula:
    d = "" if default is None else f", {lit(default).sql}"
    return Formula(f"lag({as_formula(x).sql}, {n}{d}) OVER ({_SERIES})")


def lead(x, n: int = 1, default: float | None = None) -> Formula:
    d = "" if default is None else f", {lit(default).sql}"
    return Formula(f"lead({as_formula(x).sql}, {n}{d}) OVER ({_SERIES})")


def lag0(x) -> Formula:
    return lag(x, 1, 0.0)


def by_basis(residency, currency) -> Formula:
    return Formula(
        f"(CASE WHEN residency_based THEN {as_formula(residency).sql} ELSE {as_formula(currency).sql} END)"
    )


def splice(history, projection) -> Formula:
    return Formula(
        f"(CASE WHEN year < projection_year THEN {as_formula(history).sql} "
        f"ELSE {as_formula(projection).sql} END)"
    )


def runoff(stock: str, payment: str) -> Formula:
    """``stock(P-1) - sum(z(payment(s)) for s in P..t)`` from ``P-1`` on; both are column names."""
    opening = f"max(CASE WHEN year = projection_year - 1 THEN `{stock}` END) OVER ({_WHOLE})"
    paid = (
        f"sum(CASE WHEN year >= projection_year THEN coalesce(`{payment}`, 0.0D) ELSE 0.0D END) "
        f"OVER ({_RUNNING})"
    )
    return Formula(f"(CASE WHEN year >= projection_year - 1 THEN ({opening} - {paid}) END)")


def remaining_value(x) -> Formula:
    """Value at ``t`` of the flows of later years, discounted at the scenario's rate; missing flows count as 0."""
    factor = "power(1.0D + discount_rate / 100.0D, year - projection_year)"
    later = f"({_SERIES} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    return Formula(f"({factor} * coalesce(sum({z(x).sql} / {factor}) OVER {later}, 0.0D))")


def to_column(x) -> Column:
    return x.column() if isinstance(x, Formula) else x
