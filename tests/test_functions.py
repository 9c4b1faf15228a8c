import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meridian.functions import (
    format_percent,
    parse_finite_double,
    round_half_even,
    shortest_repr,
    sphere_distance,
)


def _one(spark, col, value, schema="x double"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_round_half_even_edge_cases(spark):
    rows = spark.createDataFrame([(86.5,), (87.5,), (-0.3,), (2.675,), (0.125,), (None,)], "x double")
    got = rows.select(round_half_even("x", 0).alias("r0"), round_half_even("x", 2).alias("r2")).collect()
    assert [r.r0 for r in got] == [86.0, 88.0, 0.0, 3.0, 0.0, None]
    assert math.copysign(1.0, got[2].r0) == 1.0
    assert [r.r2 for r in got] == [86.5, 87.5, -0.3, 2.67, 0.12, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([0, 2, 5]))
def test_round_half_even_matches_python(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", digits)).collect()]
    assert got == [round(v, digits) + 0.0 for v in values]


def test_round_half_even_on_exact_halves(spark):
    values = [k / 2e5 for k in range(-2001, 2001, 2)] + [x + 0.000005 for x in (86.49, 104.5, 1.0)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 5)).collect()]
    assert got == [round(v, 5) + 0.0 for v in values]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(min_value=1e-3, max_value=1e7, allow_nan=False), min_size=1, max_size=30))
def test_shortest_repr_matches_python(spark, values):
    values = values + [-v for v in values]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(shortest_repr("x")).collect()]
    assert got == [repr(v) for v in values]


def test_shortest_repr_examples(spark):
    df = spark.createDataFrame([(4218.01235,), (27.0,), (318.075903,), (0.1,)], "x double")
    assert [r[0] for r in df.select(shortest_repr("x")).collect()] == ["4218.01235", "27.0", "318.075903", "0.1"]


def test_sphere_distance_edge_cases(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 180.0, 0.0),
                                  (None, 0.0, 1.0, 0.0), (10.0, 45.0, -71.0, 42.0)],
                                 "a double, b double, c double, d double")
    got = [r[0] for r in rows.select(sphere_distance("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - 111194.68) < 0.01
    assert abs(got[2] - math.pi * 6370986.0) < 1e-6
    assert got[3] is None
    back = rows.select(sphere_distance("c", "d", "a", "b")).collect()[4][0]
    assert math.isclose(back, got[4], rel_tol=1e-12)


def test_format_percent(spark):
    df = spark.createDataFrame([(0.8307,), (0.0,), (0.12345,), (0.00004,)], "x double")
    got = [r[0] for r in df.select(format_percent("x")).collect()]
    assert got == [f"{v:.2%}" for v in (0.8307, 0.0, 0.12345, 0.00004)]


def test_parse_finite_double(spark):
    # made-up tokens covering the bad forms landed files contain
    tokens = ["1.5", "-2e3", "+.5", "NaN", "inf", "", "1.2.3", "--", "n/a", " 1", "1e999"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r[0] for r in df.select(parse_finite_double("t")).collect()]
    assert got == [1.5, -2000.0, 0.5, None, None, None, None, None, None, None, None]
    assert _one(spark, F.lit(1.0), 0.0) == 1.0


def test_round_half_even_next_to_half_way_points(spark):
    import random
    random.seed(11)
    values = []
    for _ in range(3000):
        tie = (2 * random.randint(-10**9, 10**9) + 1) / 2e5
        values += [tie, math.nextafter(tie, math.inf), math.nextafter(tie, -math.inf)]
    values += [2.0 ** 53 / 1e5 + 0.5, 1e12 + 0.123456, -9.87654321e10]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 5)).collect()]
    assert got == [round(v, 5) + 0.0 for v in values]
