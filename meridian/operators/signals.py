"""Detection-log operators: cells, fine keys, periods, search boxes and medians.

A detection is a row ``(detection_id, frequency, ascension, declination, time)``.
Its *cell* is each axis rounded to a whole number and its *fine key* each axis
rounded to 5 decimals, both half to even on the exact binary value.  Axes are
plain numbers: no wrap-around or sky-range validation.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.functions.rounding import round_half_even
from meridian.operators.graph import connected_components
from meridian.operators.selection import exact_medians
from meridian.session import stored

AXES = ("frequency", "ascension", "declination")
CELL_DIGITS = 0
FINE_DIGITS = 5
# Search boxes are indexed by cells of 4 ** n units on each axis, the smallest of one fine-key step.
FINEST_LEVEL = -8


def distinct_detections(df: DataFrame, id_col: str = "detection_id") -> DataFrame:
    """One row per detection id (repeated deliveries are identical copies)."""
    return df.dropDuplicates([id_col])


def with_rounded_axes(df: DataFrame, digits: int, axes: Sequence[str] = AXES,
                      suffix: str = "") -> DataFrame:
    """Replace (or, with ``suffix``, add) each axis rounded to ``digits`` places."""
    return df.withColumns({f"{a}{suffix}": round_half_even(F.col(a), digits) for a in axes})


def located(df: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Rows with a value on every axis."""
    cond = None
    for a in axes:
        c = F.col(a).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def cells(detections: DataFrame, extra: Sequence[str] = ("time",)) -> DataFrame:
    """Distinct located detections keyed by their whole-unit cell."""
    cols = ["detection_id", *AXES, *extra]
    return with_rounded_axes(located(distinct_detections(detections.select(*cols))), CELL_DIGITS)


def fine_keys(detections: DataFrame, extra: Sequence[str] = ("time",)) -> DataFrame:
    """Distinct located detections with axes replaced by their 5-decimal key."""
    cols = ["detection_id", *AXES, *extra]
    return with_rounded_axes(located(distinct_detections(detections.select(*cols))), FINE_DIGITS)


def cell_stats(keyed: DataFrame, keys: Sequence[str] = AXES, time_col: str = "time") -> DataFrame:
    """Per key: blip_count, timed_count, first/last time and the mean gap.

    The mean of consecutive differences telescopes to
    ``(last - first) / (timed_count - 1)``, so no sort is needed and the
    aggregation is fully partial (map-side) even for a hot cell.
    """
    return (keyed.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("blip_count"),
                 F.count(time_col).alias("timed_count"),
                 F.min(time_col).alias("first_time"),
                 F.max(time_col).alias("last_time"))
            .withColumn("mean_gap", mean_gap(F.col("first_time"), F.col("last_time"), F.col("timed_count"))))


def mean_gap(first: Column, last: Column, n: Column) -> Column:
    """``(last - first) / (n - 1)``, null below two timed detections."""
    return F.when(n >= 2, (last - first) / (n - F.lit(1)).cast("double"))


def densest(stats: DataFrame, keys: Sequence[str] = AXES, by: Sequence[str] = (),
            carry: Sequence[str] = ()) -> DataFrame:
    """The key with the highest blip_count (per ``by`` group); ties go to the
    smallest key.  A max-of-struct aggregation: partial, no window, no sort."""
    order = F.struct(F.col("blip_count"), *[(-F.col(k)).alias(f"_n{k}") for k in keys],
                     *[F.col(c) for c in (*keys, *carry)])
    best = stats.groupBy(*by).agg(F.max(order).alias("_best")).filter(F.col("_best").isNotNull())
    return best.select(*by, *[F.col(f"_best.{c}").alias(c) for c in (*keys, "blip_count", *carry)])


def touching_cells(cells: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Links ``(a, b)`` between whole-unit cells at most 1 apart on every axis, each cell also with itself.

    ``cells`` holds one row per cell.  Every cell is dealt to half of its neighbours' places (the other
    half finds it) and joined on the exact place, so the work grows with the cells, not with their pairs.
    """
    half = [step for step in product((-1.0, 0.0, 1.0), repeat=len(axes)) if step >= (0.0,) * len(axes)]
    places = F.explode(F.array(*[F.struct(*[(F.col(a) + d).alias(a) for a, d in zip(axes, step)]) for step in half]))
    cell = F.struct(*axes)
    return (cells.select(cell.alias("a"), places.alias("_place"))
            .join(cells.select(cell.alias("b")), F.col("_place") == F.col("b")).select("a", "b"))


def cell_sources(keyed: DataFrame, least_count: int = 2) -> DataFrame:
    """``cell`` (a struct of the axes), ``source`` (its source's first cell) and ``blip_count``.

    ``keyed`` holds detections by whole-unit cell.  Cells with fewer than ``least_count`` detections are
    left out; the others belong to one source when chains of touching cells join them.
    """
    busy = (keyed.groupBy(*AXES).agg(F.count(F.lit(1)).alias("blip_count"))
            .filter(F.col("blip_count") >= least_count))
    busy = stored(busy, "busy-cells")
    sources = connected_components(touching_cells(busy))
    return (busy.select(F.struct(*AXES).alias("cell"), "blip_count")
            .join(sources, F.col("cell") == F.col("node"))
            .select("cell", F.col("component").alias("source"), "blip_count"))


def boxes_frame(boxes: DataFrame) -> DataFrame:
    """Search boxes with ``box_id`` and ``<axis>_lo``/``<axis>_hi`` bounds."""
    return boxes.select("box_id", *[f"{a}_{s}" for a in AXES for s in ("lo", "hi")])


def in_box(axes_prefix: str = "") -> Column:
    """Every axis between its box's ``lo`` and ``hi``, both ends inclusive."""
    cond = None
    for a in AXES:
        c = F.col(f"{axes_prefix}{a}").between(F.col(f"{a}_lo"), F.col(f"{a}_hi"))
        cond = c if cond is None else cond & c
    return cond


def envelope_filter(df: DataFrame, boxes: DataFrame, slack: float = 1e-5) -> DataFrame:
    """Pre-filter raw axis values to the union envelope of the boxes.

    Box tests read rounded keys, which Parquet cannot evaluate.  A raw
    ``between`` widened by one rounding step is implied by the exact test and
    is pushed down to the scan, so row groups outside every box are skipped.
    """
    aggs = []
    for a in AXES:
        aggs += [F.min(F.least(f"{a}_lo", f"{a}_hi")), F.max(F.greatest(f"{a}_lo", f"{a}_hi"))]
    env = boxes.agg(*aggs).first()
    if env is None or env[0] is None:
        return df.limit(0)
    cond = None
    for i, a in enumerate(AXES):
        c = F.col(a).between(F.lit(env[2 * i] - slack), F.lit(env[2 * i + 1] + slack))
        cond = c if cond is None else cond & c
    return df.filter(cond)


def box_members(detections: DataFrame, boxes: DataFrame, extra: Sequence[str] = ("time",)) -> DataFrame:
    """(box_id, detection) for every box holding the detection's fine key.

    Both ends are inclusive; inverted boxes hold nothing.
    """
    b = boxes_frame(boxes)
    raw = envelope_filter(detections.select("detection_id", *AXES, *extra), b)
    keyed = fine_keys(raw, extra)
    return range_join_boxes(keyed, b).select("box_id", "detection_id", *AXES, *extra)


def range_join_boxes(keyed: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join keyed detections to every box that holds them, by an index over all three axes.

    On each axis a box gets the smallest cells that are at least as long as itself, so it touches two of them
    at most and eight places in all.  Detections look up their place once for each combination of cell sizes in
    use and are tested against the boxes there only.  The plan is the same for any number of boxes.
    """
    def place(value: Column, level: Column) -> Column:
        return F.floor(value / F.pow(F.lit(4.0), level)).cast("long")

    proper = [F.col(f"{a}_lo") <= F.col(f"{a}_hi") for a in AXES]
    sizes = {f"_size_{a}": F.greatest(F.lit(FINEST_LEVEL), F.ceil(F.log(4.0, F.col(f"{a}_hi") - F.col(f"{a}_lo")))).cast("int")
             for a in AXES}
    indexed = boxes.filter(proper[0] & proper[1] & proper[2]).withColumns(sizes)
    used = [tuple(r) for r in indexed.select(*sizes).distinct().collect()]
    for a in AXES:
        ends = [place(F.col(f"{a}_{end}"), F.col(f"_size_{a}")) for end in ("lo", "hi")]
        indexed = indexed.withColumn(f"_at_{a}", F.explode(F.sequence(*ends)))
    schema = "array<struct<" + ",".join(f"{name}:int" for name in sizes) + ">>"
    levels = F.from_json(F.lit(json.dumps([dict(zip(sizes, u)) for u in used])), schema)
    here = keyed.withColumn("_sizes", F.explode(levels)).select(*keyed.columns, "_sizes.*")
    here = here.withColumns({f"_at_{a}": place(F.col(a), F.col(f"_size_{a}")) for a in AXES})
    keys = [*sizes, *[f"_at_{a}" for a in AXES]]
    return here.join(indexed, keys).filter(in_box()).drop(*keys)


def box_counts(members: DataFrame, boxes: DataFrame, count_col: str = "blip_count") -> DataFrame:
    """Members per box, 0 for boxes that hold nothing (one row per box)."""
    counts = members.groupBy("box_id").agg(F.count(F.lit(1)).alias(count_col))
    return (boxes.select("box_id").join(counts, "box_id", "left")
            .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint")))


def box_medians(members: DataFrame, prefix: str = "median_") -> DataFrame:
    """Exact per-box, per-axis medians of the fine keys (distributed selection)."""
    long = members.select("box_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("axis"), F.col(a).alias("value")) for a in AXES])).alias("_p"))
    long = long.select("box_id", "_p.axis", "_p.value")
    med = exact_medians(long, ["box_id", "axis"], "value", out_col="m")
    return med.groupBy("box_id").agg(*[
        F.first(F.when(F.col("axis") == a, F.col("m")), ignorenulls=True).alias(f"{prefix}{a}") for a in AXES])


def sigma_boxes(centres: DataFrame, sigma: float, n_sigmas: Sequence[float]) -> DataFrame:
    """Boxes centre +/- n * sigma on every axis, bounds rounded to 5 decimals, with their ``n_sigma``.

    ``centres`` has ``box_id`` and ``centre_<axis>``; rows without a centre give no box."""
    boxes = centres.filter(F.col(f"centre_{AXES[0]}").isNotNull()).withColumn(
        "_n", F.explode(F.array(*[F.struct(F.lit(float(n)).alias("n_sigma"), F.lit(float(n) * float(sigma)).alias("half"))
                                  for n in n_sigmas])))
    return boxes.select("box_id", "_n.n_sigma", *[
        round_half_even(bound, FINE_DIGITS).alias(f"{a}_{side}") for a in AXES
        for side, bound in (("lo", F.col(f"centre_{a}") - F.col("_n.half")), ("hi", F.col(f"centre_{a}") + F.col("_n.half")))])


def _sigma_label(n: float) -> str:
    return f"count_{int(n) if float(n).is_integer() else n}sigma"


def refine_boxes(detections: DataFrame, boxes: DataFrame, sigma: float = 0.1,
                 n_sigmas: Sequence[float] = (3, 1)) -> DataFrame:
    """Per box: wide count, median centre (5 decimals), then counts in the
    n-sigma boxes around that centre.

    The log is read twice, each time only where the boxes in question lie.
    """
    members = stored(box_members(detections, boxes, extra=()), "box-members")
    wide = members.groupBy("box_id").agg(F.count(F.lit(1)).alias("wide_count"))
    medians = box_medians(members, prefix="m_")
    centres = stored(boxes.select("box_id").join(medians, "box_id", "left").select(
        "box_id", *[round_half_even(F.col(f"m_{a}"), FINE_DIGITS).alias(f"centre_{a}") for a in AXES]), "box-centres")
    tight = stored(sigma_boxes(centres, sigma, n_sigmas), "sigma-boxes")
    near = fine_keys(envelope_filter(detections.select("detection_id", *AXES), tight), extra=())
    counts = range_join_boxes(near, tight).groupBy("box_id").agg(
        *[F.count_if(F.col("n_sigma") == float(n)).alias(_sigma_label(n)) for n in n_sigmas])
    found = centres.join(wide, "box_id", "left").join(counts, "box_id", "left")
    return found.select("box_id", F.coalesce("wide_count", F.lit(0)).cast("bigint").alias("wide_count"),
                        *[f"centre_{a}" for a in AXES],
                        *[F.coalesce(_sigma_label(n), F.lit(0)).cast("bigint").alias(_sigma_label(n)) for n in n_sigmas])
