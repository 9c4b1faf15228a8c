"""Decimal rounding that matches Python's ``round`` exactly.

Python rounds half to even on the *exact* binary value of a double, so
``round(2.675, 2) == 2.67`` (2.675 is stored as 2.67499999...).  Spark's ``bround``
first converts through the shortest decimal string and therefore disagrees on
many inputs that end in a 5.  Exact JVM-side forms are used instead:

* 0 digits: ``rint`` (IEEE round-half-even on the binary value);
* n digits, fast path: ``s = x * 10^n`` is within half an ulp of the exact
  product, so unless ``s`` lies within a few ulps of a half-way point its
  nearest integer ``k`` is the exact answer and ``k / 10^n`` (one correctly
  rounded division) is the double Python returns;
* n digits, near half-way points and huge magnitudes: ``format_number`` with a
  fixed ``0.000..`` pattern, whose ``DecimalFormat`` rounds HALF_EVEN on the
  exact binary expansion, read back as a double.  ``CASE`` evaluates it only
  for those rows.

``DecimalFormat`` mishandles values smaller than one unit of the last place
(``5e-06`` at 5 digits gives 0); those are rounded directly: the result is
one unit (with the value's sign) when the magnitude reaches half a unit on the
exact value, else 0.

Adding ``0.0`` turns a ``-0.0`` result into ``0.0``, so keys group and print
the same way for tiny negative inputs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.text import _format


def round_half_even(col: Column | str, digits: int = 0) -> Column:
    """Round ``col`` to ``digits`` decimal places, half to even on the exact value.

    Null stays null.  ``digits`` must be a non-negative integer.
    """
    if digits < 0:
        raise ValueError("digits must be >= 0")
    c = F.col(col) if isinstance(col, str) else col
    if digits == 0:
        rounded = F.rint(c)
    else:
        unit = 10.0 ** -digits
        half = 0.5 * unit
        # is the double nearest to half a unit above the exact decimal half?
        above = Decimal(half) > Decimal(5) * Decimal(10) ** -(digits + 1)
        reaches = F.abs(c) >= F.lit(half) if above else F.abs(c) > F.lit(half)
        small = F.when(reaches, F.signum(c) * F.lit(unit)).otherwise(F.lit(0.0))
        scale = 10.0 ** digits
        scaled = c * F.lit(scale)
        nearest = F.rint(scaled)
        # distance of the scaled value from the nearest half-way point, against
        # a few ulps of it (2^-50 relative)
        near_half = F.abs(F.abs(scaled - nearest) - F.lit(0.5)) <= F.abs(scaled) * F.lit(2.0 ** -50)
        exact = _format(c, "0." + "0" * digits).cast("double")
        rounded = (F.when(F.abs(c) < F.lit(unit), small)
                   .when(near_half | (F.abs(scaled) >= F.lit(2.0 ** 52)), exact)
                   .otherwise(nearest / F.lit(scale)))
    return rounded + F.lit(0.0)
