"""Pulse periods against the strengths of all trial periods, and planted pulses with gaps."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.operators import periodicity
from meridian.operators.periodicity import pulse_periods, strength
from meridian.plans import signals
from oracle import duck


def all_strengths(times, per_peak=20):
    """Frequencies from 2 / span to 2, both included, and their exact strengths."""
    times = np.asarray(times) - min(times)
    span = times.max()
    grid = np.append(np.arange(2 / span, 2, 1 / (per_peak * span)), 2.0)
    ones = np.ones(len(times))
    return span, grid, np.concatenate([strength(times, ones, part) for part in np.array_split(grid, 1 + len(grid) // 2000)])


def agrees(period, got, times):
    if max(times) - min(times) < 1:
        return period is None and got is None
    span, grid, found = all_strengths(times)
    padded = np.concatenate([[-1], found, [-1]])
    peak = (padded[1:-1] >= padded[:-2]) & (padded[1:-1] >= padded[2:])
    sure = 1 / grid[peak & (found >= 0.92 * found.max())].min()
    possible = 1 / grid[peak & (found >= 0.88 * found.max())]
    near = np.abs(possible - period) <= possible ** 2 / (10 * span) * 1.6  # the grid itself is half a step off
    return near.any() and period >= sure * (1 - 0.16 * sure / span) and np.abs(found[peak & (found >= 0.88 * found.max())][near] - got).min() < 0.02


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_periods_of_all_sources(spark, tables, request):
    base = request.getfixturevalue(tables)
    rows = duck(base).execute(f"""SELECT station_id, frequency, ascension, declination, list(time ORDER BY time)
        FROM {signals._CELLS} c WHERE time IS NOT NULL GROUP BY ALL HAVING count(*) >= 10""").fetchall()
    got = {tuple(r[:4]): r for r in signals.station_pulse_periods(spark, base).collect()}
    assert set(got) == {r[:4] for r in rows}
    wrong = [(r[:4], got[r[:4]]) for r in rows if got[r[:4]].timed_count != len(r[4])
             or not agrees(got[r[:4]].period, got[r[:4]].strength, r[4])]
    assert wrong == []


def test_planted_pulses_are_found_in_any_number_of_bands(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = []
    for key, period in enumerate([1.7, 12.25, 61.0]):
        pulses = np.arange(0, 3000, period)
        kept = np.repeat(pulses[rng.random(len(pulses)) < 0.6], 2)  # missed ones and repeated ones
        rows += [(key, float(1e5 + t + rng.normal(0, period / 60))) for t in kept]
    rows += [(8, 5.0 + i / 100) for i in range(20)] + [(9, float(i)) for i in range(9)] + [(1, None)]
    df = spark.createDataFrame(rows, "key int, time double")
    monkeypatch.setattr(periodicity, "BAND_STEPS", 1000)
    got = {r.key: r for r in pulse_periods(df, ["key"]).collect()}
    assert set(got) == {0, 1, 2, 8} and got[8].period is None and got[8].strength is None
    for key, period in enumerate([1.7, 12.25, 61.0]):
        assert got[key].period == pytest.approx(period, abs=period ** 2 / 30000) and got[key].strength > 0.9
    assert pulse_periods(df.filter(F.lit(False)), ["key"]).collect() == []


def test_band_strengths_agree_with_the_exact_ones():
    times = np.sort(np.random.default_rng(5).uniform(0, 8600, 12))
    times -= times[0]
    for first, last in ((7, 9), (7, 5000), (60000, 68000)):
        got = periodicity._band_strengths(times, np.ones(12), times[-1], first, last)
        exact = strength(times, np.ones(12), np.arange(first, last + 1) / (periodicity.STEPS_PER_PEAK * times[-1]))
        assert np.abs(got - exact).max() < 1e-4
