"""Number parsing and formatting for landed text and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal: optional sign, digits with an optional point (or a
# point followed by digits), optional exponent.  No spaces, no NaN/inf words.
FINITE_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

_MAX_FRACTION_DIGITS = 20


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_finite_double(token: Column | str) -> Column:
    """The token as a double when it is a finite decimal literal, else null."""
    t = _c(token)
    value = t.try_cast("double")
    ok = t.rlike(FINITE_NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def shortest_repr(x: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, at least one
    fractional digit (``27.0``, ``4218.01235``, ``318.075903``).

    For each fraction width p = 1, 2, ... the value is rounded exactly
    (HALF_EVEN on the binary value) and the first width whose text parses back
    to the same double wins.  ``coalesce`` stops at the first hit, so typical
    measurements cost a handful of formats.  The result is positional notation,
    which is what Python prints for magnitudes in [1e-4, 1e16).
    """
    c = _c(x)
    candidates = []
    for p in range(1, _MAX_FRACTION_DIGITS + 1):
        text = _format(c, "0." + "0" * p)
        candidates.append(F.when(text.try_cast("double") == c, text))
    return F.coalesce(*candidates, c.cast("string"))


def whole_number_repr(x: Column | str) -> Column:
    """A whole-valued double as integer digits followed by ``.0`` (``-33.0``)."""
    c = _c(x)
    return F.concat(_format(c, "0"), F.lit(".0"))


def format_percent(ratio: Column | str, digits: int = 2) -> Column:
    """``ratio * 100`` rounded half to even on its exact value, then ``%``."""
    c = _c(ratio)
    return F.concat(_format(c * F.lit(100.0), "0." + "0" * digits), F.lit("%"))


def _format(c: Column, pattern: str) -> Column:
    """``format_number`` with a ``DecimalFormat`` pattern (HALF_EVEN, exact)."""
    return F.call_function("format_number", c, F.lit(pattern))
