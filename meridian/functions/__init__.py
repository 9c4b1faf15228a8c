"""Column -> Column building blocks, all evaluated JVM-side by built-in expressions."""

from meridian.functions.geo import EARTH_RADIUS_M, sphere_distance
from meridian.functions.rounding import round_half_even
from meridian.functions.text import (
    FINITE_NUMBER_PATTERN,
    format_percent,
    parse_finite_double,
    shortest_repr,
    whole_number_repr,
)

__all__ = [
    "EARTH_RADIUS_M",
    "FINITE_NUMBER_PATTERN",
    "format_percent",
    "parse_finite_double",
    "round_half_even",
    "shortest_repr",
    "sphere_distance",
    "whole_number_repr",
]
