"""Pulse periods by phase: how well a trial period lines up the times of a source.

The strength of a period ``P`` is the length of the mean of the unit vectors at the angles ``2 pi t / P``: 1 when
all times are a whole number of periods apart, near 0 when they have nothing to do with ``P``.  Missing or repeated
pulses hardly change it, while they distort the mean gap between detections.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STEPS_PER_PEAK = 4  # trial frequencies across the width of a peak, 1 / span
BAND_STEPS = 1 << 16  # trial frequencies of one task
FINENESS = 16  # ticks per turn of the fastest phase
SPREAD = 6  # bins over which a time is spread for the Fourier transform
SHAPE = np.pi * np.sqrt((0.75 * SPREAD) ** 2 - 0.8)  # of the Kaiser-Bessel window, for two bins per trial frequency

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def strength(times: np.ndarray, counts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Exact strength of each frequency (1 / period)."""
    turns = np.exp(-2j * np.pi * np.outer(frequencies, times))
    return np.abs(turns @ counts) / counts.sum()


def _band_strengths(times: np.ndarray, counts: np.ndarray, span: float, first: int, last: int) -> np.ndarray:
    """Strengths of the trial frequencies ``first`` to ``last``, in steps of ``1 / (STEPS_PER_PEAK * span)``.

    The phases are taken against the middle of the band, so that what is left turns slowly and one Fourier
    transform over twice as many bins as frequencies gives all of them.  Every time is spread over a few bins by a
    Kaiser-Bessel window, whose known transform is divided out again; what remains is an error below 0.0001.
    """
    step = 1 / (STEPS_PER_PEAK * span)
    length = 1 << int(np.ceil(np.log2(2 * max(last - first + 2, 2 * SPREAD))))
    middle = (first + last) // 2
    at = times * step * length
    bins = np.floor(at - SPREAD / 2).astype(np.int64)[:, None] + np.arange(1, SPREAD + 1)
    off = (bins - at[:, None]) * (2 / SPREAD)
    turned = (counts * np.exp(-2j * np.pi * ((times * (middle * step)) % 1.0)))[:, None] * np.i0(
        SHAPE * np.sqrt(np.maximum(1 - off * off, 0)))
    bins = bins.ravel() % length
    sums = np.bincount(bins, turned.real.ravel(), length) + 1j * np.bincount(bins, turned.imag.ravel(), length)
    wanted = np.arange(first - middle, last - middle + 1)
    root = np.sqrt(SHAPE ** 2 - (np.pi * SPREAD * wanted / length) ** 2)
    return np.abs(np.fft.fft(sums))[wanted % length] * root / (SPREAD * np.sinh(root) * counts.sum())


def candidate_periods(times: np.ndarray, counts: np.ndarray, span: float, shortest: float,
                      band: int) -> list[tuple[float, float]]:
    """Periods at a local maximum of the strength, longest first, each stronger than all longer ones of the band.

    Whatever share of the greatest strength is asked for later, the longest period that reaches it is among them.
    """
    step = 1 / (STEPS_PER_PEAK * span)
    lowest, highest = 2 / span, 1 / shortest
    begin, end = 2 * STEPS_PER_PEAK, int(np.floor(highest / step + 1e-9))
    first = begin + band * BAND_STEPS
    last = min(first + BAND_STEPS - 1, end)
    around = _band_strengths(times, counts, span, first - 1, last + 1)
    below, here, above = around[:-2], around[1:-1], around[2:]
    peak = (here >= below) & (here >= above)
    if first == begin:
        peak[0] = len(here) < 2 or here[0] >= above[0]
    if last == end:
        peak[-1] = True  # decided below, together with the shortest period itself
    at = np.flatnonzero(peak)
    bend = np.maximum(2 * here[at] - below[at] - above[at], 1e-12)
    height = here[at] + np.clip((above[at] - below[at]) ** 2 / (8 * bend), 0, 0.03)
    best = np.maximum.accumulate(np.concatenate([[-1.0], height]))
    found = []
    for k in at[(height > best[:-1]) | (at == len(here) - 1)]:
        near = np.clip((first + k + np.linspace(-1, 1, 17)) * step, lowest, highest)
        exact = strength(times, counts, near)
        top = int(exact.argmax())
        inside = 0 < top < len(near) - 1 or near[top] in (lowest, highest)
        if inside:
            found.append((float(1 / near[top]), float(exact[top])))
    return found


def _search(keys: Sequence[str], shortest: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        start, span, band = group[["start", "span", "band"]].iloc[0]
        found = candidate_periods((group["time"] - start).to_numpy(), group["times"].to_numpy(np.float64), span,
                                  shortest, int(band))
        out = pd.DataFrame(found, columns=["period", "strength"])
        for at, key in enumerate(keys):
            out.insert(at, key, group[key].iloc[0])
        return out

    return run


def pulse_periods(rows: DataFrame, keys: Sequence[str], time_col: str = "time", least_count: int = 10,
                  shortest: float = 0.5, share: float = 0.9) -> DataFrame:
    """Per group of ``keys`` with ``least_count`` times or more: ``timed_count``, ``period`` and ``strength``.

    ``period`` is the longest one between ``shortest`` and half the group's time span whose strength is a local
    maximum of at least ``share`` of the greatest; a plain maximum would often be a fraction of the true period.
    Groups that span less than two of the shortest periods have none.  Null times are ignored.

    Times are first counted in ticks of a sixteenth of the shortest period, before the shuffle, so a group takes
    memory by the length of its observation, not by its rows.  Trial frequencies are dealt over tasks in bands.
    """
    keys = list(keys)
    rows = rows.filter(F.col(time_col).isNotNull())
    spans = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("timed_count"), F.min(time_col).alias("start"),
                                     (F.max(time_col) - F.min(time_col)).alias("span"))
             .filter(F.col("timed_count") >= least_count))
    ticks = (rows.groupBy(*keys, F.floor(F.col(time_col) * (FINENESS / shortest)).alias("_tick"))
             .agg(F.avg(time_col).alias("time"), F.count(F.lit(1)).alias("times")))
    searched = spans.filter(F.col("span") >= 2 * shortest)
    steps = F.col("span") * (STEPS_PER_PEAK / shortest) - 2 * STEPS_PER_PEAK
    bands = F.sequence(F.lit(0), F.floor(steps / BAND_STEPS).cast("int"))
    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField("period", T.DoubleType()),
                           T.StructField("strength", T.DoubleType())])
    found = (ticks.join(searched, keys).withColumn("band", F.explode(bands)).groupBy(*keys, "band")
             .applyInPandas(_search(keys, shortest), schema))
    peaks = F.sort_array(F.collect_list(F.struct("period", "strength")), asc=False)
    longest = (found.groupBy(*keys).agg(peaks.alias("_peaks"), F.max("strength").alias("_most"))
               .withColumn("_best", F.filter("_peaks", lambda p: p.strength >= share * F.col("_most"))[0])
               .select(*keys, "_best.period", "_best.strength"))
    return spans.join(longest, keys, "left").select(*keys, "timed_count", "period", "strength")
