"""Repeating-source search over a detection log.

Table ``detections(detection_id, station_id, ascension, declination, time,
frequency, received_at)``; repeated deliveries of a detection are identical
rows and count once.  ``search_boxes(box_id, label, <axis>_lo, <axis>_hi)``
holds closed candidate boxes.

Cells (whole-unit rounding) find the densest source and its period; fine keys
(5-decimal rounding) place detections in search boxes, whose median centres
seed tighter 3-sigma and 1-sigma boxes.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.rounding import round_half_even
from meridian.functions.text import shortest_repr, whole_number_repr
from meridian.operators.ordering import consecutive_rows, dense_sequence
from meridian.operators.periodicity import pulse_periods
from meridian.operators.relational import ranked_top_k
from meridian.operators.signals import (
    AXES,
    box_counts,
    box_medians,
    box_members,
    cell_sources,
    cell_stats,
    cells,
    densest,
    distinct_detections,
    envelope_filter,
    fine_keys,
    located,
    mean_gap,
    refine_boxes,
)
from meridian.session import output_path, read_table, stored, unique_table_name
from meridian.sources.sinks import write_table, write_text_lines, write_text_lines_by_key

log = logging.getLogger(__name__)

# The example box and cell the single-box and single-cell reports look at.
EXAMPLE_BOX = {"frequency": (4217.0, 4219.0), "ascension": (60.0, 62.0), "declination": (11.0, 13.0)}
EXAMPLE_CELL = {"frequency": 4218.0, "ascension": 61.0, "declination": 12.0}
SIGMA = 0.1
AUTO_TOP_CELLS = 10


def _detections(spark, base):
    return read_table(spark, base, "detections")


def _boxes(spark, base):
    return read_table(spark, base, "search_boxes")


# ---------------------------------------------------------------- cells

def rounded_source_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct detection's whole-unit cell key and 5-decimal fine key."""
    d = distinct_detections(_detections(spark, base).select("detection_id", *AXES))
    return d.select("detection_id",
                    *[round_half_even(F.col(a), 0).alias(f"{a}_0") for a in AXES],
                    *[round_half_even(F.col(a), 5).alias(f"{a}_5") for a in AXES])


def source_cell_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct located detections per whole-unit cell."""
    return (cells(_detections(spark, base), extra=()).groupBy(*AXES)
            .agg(F.count(F.lit(1)).alias("blip_count")))


def strongest_source(spark: SparkSession, base: str) -> DataFrame:
    """The busiest cell with its count and period estimate (mean gap)."""
    stats = cell_stats(cells(_detections(spark, base)))
    return densest(stats, carry=("timed_count", "first_time", "last_time", "mean_gap"))


def ranked_source_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every cell as a '(F, A, D): N' line, busiest first, written to a text folder."""
    counts = source_cell_counts(spark, base)
    ranked = dense_sequence(counts, [F.col("blip_count").desc(), *[F.col(a) for a in AXES]], "rank")
    line = F.concat(F.lit("("), whole_number_repr("frequency"), F.lit(", "), whole_number_repr("ascension"),
                    F.lit(", "), whole_number_repr("declination"), F.lit("): "),
                    F.col("blip_count").cast("string"))
    report = ranked.select("rank", line.alias("line"))
    path = out_dir or output_path(spark, "ranked_source_report")
    write_text_lines(report, "line", path, order_cols=["rank"])
    log.info("ranked source report written to %s", path)
    return report


def source_detections(spark: SparkSession, base: str, cell: dict | None = None) -> DataFrame:
    """Distinct detections whose whole-unit cell equals ``cell``."""
    cell = cell or EXAMPLE_CELL
    d = _detections(spark, base).select("detection_id", "station_id", *AXES, "time")
    # A value rounds to c only if it lies in [c - 0.5, c + 0.5]; this raw,
    # pushable range narrows the scan before the exact rounding test.
    for a in AXES:
        d = d.filter(F.col(a).between(cell[a] - 0.5, cell[a] + 0.5))
    for a in AXES:
        d = d.filter(round_half_even(F.col(a), 0) == F.lit(float(cell[a])))
    return distinct_detections(d)


def source_time_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per cell, each timed detection's gap to the previous one in time order.

    The rows are numbered in (cell, time, id) order by a range-partitioned sort and compared with their
    neighbours in short runs, so a hot cell is spread over many tasks.
    """
    keyed = cells(_detections(spark, base)).filter(F.col("time").isNotNull())
    numbered = dense_sequence(keyed, [*[F.col(a) for a in AXES], F.col("time"), F.col("detection_id")], "seq")
    same = F.struct(*[F.col(f"row.{a}") for a in AXES]) == F.struct(*[F.col(f"previous.{a}") for a in AXES])
    return (consecutive_rows(numbered, "seq").filter(same)
            .select(*[f"row.{c}" for c in (*AXES, "detection_id", "time")], (F.col("row.time") - F.col("previous.time")).alias("gap")))


def cell_mean_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per cell with timed detections: count, first and last time, mean gap."""
    keyed = cells(_detections(spark, base)).filter(F.col("time").isNotNull())
    return cell_stats(keyed).select(*AXES, "timed_count", "first_time", "last_time", "mean_gap")


def station_cell_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per station and cell: distinct detections, timed ones and the mean gap."""
    keyed = cells(_detections(spark, base), extra=("time", "station_id"))
    return cell_stats(keyed, keys=("station_id", *AXES)).select(
        "station_id", *AXES, "blip_count", "timed_count", "mean_gap")


def station_pulse_periods(spark: SparkSession, base: str) -> DataFrame:
    """Each source's pulse period as every station sees it, found by phase: a missed or repeated pulse
    distorts the mean gap but not the phase."""
    keyed = cells(_detections(spark, base), extra=("time", "station_id"))
    return pulse_periods(keyed, ("station_id", *AXES))


def station_strongest_sources(spark: SparkSession, base: str) -> DataFrame:
    """Each station's busiest cell and its period from that station's detections."""
    keyed = cells(_detections(spark, base), extra=("time", "station_id"))
    stats = cell_stats(keyed, keys=("station_id", *AXES))
    best = densest(stats, by=("station_id",), carry=("timed_count", "mean_gap"))
    return best.select("station_id", *AXES, "blip_count", "timed_count", "mean_gap")


def detections_by_time(spark: SparkSession, base: str) -> DataFrame:
    """All distinct detections numbered in time order (null times last)."""
    d = distinct_detections(_detections(spark, base).select(
        "detection_id", "station_id", "time", *AXES))
    seq = dense_sequence(d, [F.col("time").asc_nulls_last(), F.col("detection_id")], "seq")
    return seq.select("seq", "detection_id", "station_id", "time", *AXES)


def repeating_source_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every repeating source once, also one whose detections scatter over a cell's edge.

    A source is a chain of touching cells with two or more detections each.  It is named by its first
    cell and described by its cells, detections, median centre and mean gap.

    All of a source's figures come from one aggregation that combines before the shuffle.  Its medians
    count the distinct fine keys of an axis, at most 100,000 per unit, so a source with most of the
    detections needs no more memory than others.
    """
    rows = located(distinct_detections(_detections(spark, base).select("detection_id", *AXES, "time")))
    cell = F.struct(*[round_half_even(F.col(a), 0).alias(a) for a in AXES])
    keyed = stored(rows.select(cell.alias("cell"), "time", *[round_half_even(F.col(a), 5).alias(a) for a in AXES]),
                   "detection-cells")
    sources = stored(cell_sources(keyed.select("cell.*")), "cell-sources")
    figures = (keyed.join(sources.select("cell", "source"), "cell").groupBy("source")
               .agg(F.count(F.lit(1)).alias("blip_count"), *[F.median(a).alias(f"centre_{a}") for a in AXES],
                    F.count("time").alias("timed_count"),
                    mean_gap(F.min("time"), F.max("time"), F.count("time")).alias("mean_gap")))
    extent = sources.groupBy("source").agg(F.count(F.lit(1)).alias("cells"))
    return figures.join(extent, "source").select(
        "source.*", "cells", "blip_count", *[f"centre_{a}" for a in AXES], "timed_count", "mean_gap")


# ---------------------------------------------------------------- boxes

def box_filter_detections(spark: SparkSession, base: str, box: dict | None = None) -> DataFrame:
    """Distinct detections whose fine key lies inside ``box`` (inclusive)."""
    box = box or EXAMPLE_BOX
    bounds = spark.createDataFrame([(0, *[v for a in AXES for v in box[a]])],
                                   ["box_id", *[f"{a}_{s}" for a in AXES for s in ("lo", "hi")]])
    raw = envelope_filter(_detections(spark, base).select("detection_id", *AXES, "time"), bounds)
    keyed = fine_keys(raw)
    for a in AXES:
        keyed = keyed.filter(F.col(a).between(F.lit(box[a][0]), F.lit(box[a][1])))
    return keyed.select("detection_id", *AXES, "time")


def box_membership(spark: SparkSession, base: str) -> DataFrame:
    """(box_id, detection_id) for every search box holding the detection."""
    return box_members(_detections(spark, base), _boxes(spark, base), extra=()).select(
        "box_id", "detection_id")


def box_detection_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct detections per search box, 0 for empty boxes."""
    boxes = _boxes(spark, base)
    counts = box_counts(box_members(_detections(spark, base), boxes, extra=()), boxes)
    return boxes.select("box_id", "label").join(counts, "box_id", "left").select(
        "box_id", "label", "blip_count")


def box_time_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per box and fine key inside it: count and ascending list of times."""
    members = box_members(_detections(spark, base), _boxes(spark, base)).filter(F.col("time").isNotNull())
    return (members.groupBy("box_id", *AXES)
            .agg(F.count(F.lit(1)).alias("blip_count"), F.sort_array(F.collect_list("time")).alias("times")))


def box_median_centres(spark: SparkSession, base: str) -> DataFrame:
    """Per box: member count and exact per-axis medians of the fine keys."""
    boxes = _boxes(spark, base)
    members = box_members(_detections(spark, base), boxes, extra=())
    counts = box_counts(members, boxes)
    return counts.join(box_medians(members), "box_id", "left").select(
        "box_id", "blip_count", *[f"median_{a}" for a in AXES])


def candidate_refinement(spark: SparkSession, base: str) -> DataFrame:
    """Per box: wide count, median centre, then 3-sigma and 1-sigma counts."""
    return refine_boxes(_detections(spark, base), _boxes(spark, base), SIGMA, (3, 1)).select(
        "box_id", "wide_count", *[f"centre_{a}" for a in AXES], "count_3sigma", "count_1sigma")


def box_key_periods(spark: SparkSession, base: str) -> DataFrame:
    """Per search box and fine key inside it: timed detections, first and last
    time and the mean gap, the period estimate the time lists are read for."""
    members = box_members(_detections(spark, base), _boxes(spark, base)).filter(F.col("time").isNotNull())
    return cell_stats(members, keys=("box_id", *AXES)).select(
        "box_id", *AXES, F.col("timed_count"), "first_time", "last_time", "mean_gap")


def _report_line(df: DataFrame) -> DataFrame:
    times = F.array_join(F.transform("times", lambda t: shortest_repr(t)), ", ")
    line = F.concat(F.lit("("), shortest_repr("frequency"), F.lit(", "), shortest_repr("ascension"),
                    F.lit(", "), shortest_repr("declination"), F.lit("): Count = "),
                    F.col("blip_count").cast("string"), F.lit(", Times = ["), times, F.lit("]"))
    return df.select("box_id", line.alias("line"))


def candidate_box_reports(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One report line per box and fine key; each box's lines in its own folder."""
    lines = _report_line(box_time_lists(spark, base))
    path = out_dir or output_path(spark, "candidate_box_reports")
    write_text_lines_by_key(lines, "box_id", "line", path)
    log.info("candidate box reports written to %s", path)
    return lines


def auto_candidate_refinement(spark: SparkSession, base: str) -> DataFrame:
    """Refine the ten busiest cells: wide box of +/-1 around each, median
    centre, then 3-sigma and 1-sigma counts."""
    counts = source_cell_counts(spark, base)
    order = [F.col("blip_count").desc(), *[F.col(a) for a in AXES]]
    top = ranked_top_k(counts, order, AUTO_TOP_CELLS, rank_col="rank").withColumn("rank", F.col("rank").cast("bigint"))
    top = spark.createDataFrame(top.collect(), top.schema)  # at most ten rows
    boxes = top.select(F.col("rank").cast("int").alias("box_id"),
                       *[c for a in AXES for c in ((F.col(a) - 1).alias(f"{a}_lo"), (F.col(a) + 1).alias(f"{a}_hi"))])
    refined = refine_boxes(_detections(spark, base), boxes, SIGMA, (3, 1))
    return (top.join(refined, top["rank"] == refined["box_id"], "inner")
            .select("rank", *AXES, "wide_count", *[f"centre_{a}" for a in AXES], "count_3sigma", "count_1sigma"))


def signal_search_job(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The whole search: returns the strongest source and writes the ranked
    cell report, per-box time-list reports and the refinement table."""
    root = out_dir or output_path(spark, "signal_search")
    ranked_source_report(spark, base, out_dir=f"{root}/ranked_cells")
    candidate_box_reports(spark, base, out_dir=f"{root}/box_reports")
    write_table(candidate_refinement(spark, base), unique_table_name("candidate_refinement"))
    return strongest_source(spark, base)


# ---------------------------------------------------------------- sketches

def approx_distinct_cells(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct cells and distinct fine keys.

    Keys are hashed to 64 bits first; duplicates hash alike, so repeats never
    move the estimate.  The sketch merges map-side: memory is fixed by ``rsd``.
    """
    d = located(_detections(spark, base).select(*AXES))
    cell = F.xxhash64(*[round_half_even(F.col(a), 0) for a in AXES])
    fine = F.xxhash64(*[round_half_even(F.col(a), 5) for a in AXES])
    return d.agg(F.approx_count_distinct(cell, rsd).cast("double").alias("distinct_cells"),
                 F.approx_count_distinct(fine, rsd).cast("double").alias("distinct_fine_keys"))


def heavy_hitter_cells(spark: SparkSession, base: str, share: float = 0.005) -> DataFrame:
    """Cells holding at least ``share`` of all distinct located detections.

    Counts come from the partial (map-side combined) cell aggregation, so
    they are exact, which satisfies any error bound; the total is one
    aggregate over those counts, read back as one number.
    """
    counts = source_cell_counts(spark, base)
    total = counts.agg(F.sum("blip_count")).first()[0] or 0
    return (counts.filter(F.col("blip_count") >= F.lit(share * float(total)))
            .select(*AXES, F.col("blip_count").alias("approx_count")))


def approx_box_medians(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Per box: exact count and approximate per-axis medians (bounded-memory
    quantile sketches, rank error at most n / ``accuracy``)."""
    boxes = _boxes(spark, base)
    members = box_members(_detections(spark, base), boxes, extra=())
    meds = members.groupBy("box_id").agg(
        *[F.percentile_approx(a, 0.5, accuracy).alias(f"median_{a}") for a in AXES])
    return (box_counts(members, boxes).join(meds, "box_id", "left")
            .select("box_id", "blip_count", *[f"median_{a}" for a in AXES]))


# ---------------------------------------------------------------- DuckDB SQL

def _r0(c):
    return f"(round_even({c}, 0) + 0.0)"


def _r5(c):
    return f"(CAST(printf('%.5f', {c}) AS DOUBLE) + 0.0)"


_DISTINCT = "(SELECT DISTINCT detection_id, station_id, ascension, declination, time, frequency FROM detections)"
_CELLS = f"""(SELECT detection_id, station_id, time, {_r0('frequency')} AS frequency,
  {_r0('ascension')} AS ascension, {_r0('declination')} AS declination FROM {_DISTINCT} d
  WHERE frequency IS NOT NULL AND ascension IS NOT NULL AND declination IS NOT NULL)"""
_FINE = f"""(SELECT detection_id, time, {_r5('frequency')} AS frequency,
  {_r5('ascension')} AS ascension, {_r5('declination')} AS declination FROM {_DISTINCT} d
  WHERE frequency IS NOT NULL AND ascension IS NOT NULL AND declination IS NOT NULL)"""
_MEMBERS = f"""(SELECT b.box_id, f.* FROM {_FINE} f JOIN search_boxes b
  ON f.frequency BETWEEN b.frequency_lo AND b.frequency_hi
 AND f.ascension BETWEEN b.ascension_lo AND b.ascension_hi
 AND f.declination BETWEEN b.declination_lo AND b.declination_hi)"""

ROUNDED_SOURCE_KEYS_SQL = f"""
SELECT detection_id, {_r0('frequency')} AS frequency_0, {_r0('ascension')} AS ascension_0,
       {_r0('declination')} AS declination_0, {_r5('frequency')} AS frequency_5,
       {_r5('ascension')} AS ascension_5, {_r5('declination')} AS declination_5
FROM {_DISTINCT} d
"""

SOURCE_CELL_COUNTS_SQL = f"""
SELECT frequency, ascension, declination, count(*) AS blip_count FROM {_CELLS} c
GROUP BY frequency, ascension, declination
"""

# Chains of touching cells are followed step by step from every cell (test-sized inputs only).
REPEATING_SOURCE_CATALOG_SQL = f"""
WITH RECURSIVE fine AS (
  SELECT c.frequency AS f, c.ascension AS a, c.declination AS d, k.time, k.frequency, k.ascension, k.declination
  FROM {_CELLS} c JOIN {_FINE} k USING (detection_id)),
busy AS (SELECT f, a, d FROM fine GROUP BY f, a, d HAVING count(*) >= 2),
reached(f, a, d, rf, ra, rd) AS (
  SELECT f, a, d, f, a, d FROM busy
  UNION
  SELECT r.f, r.a, r.d, b.f, b.a, b.d FROM reached r JOIN busy b
    ON b.f BETWEEN r.rf - 1 AND r.rf + 1 AND b.a BETWEEN r.ra - 1 AND r.ra + 1 AND b.d BETWEEN r.rd - 1 AND r.rd + 1),
source AS (SELECT f, a, d, min(row(rf, ra, rd)) AS name FROM reached GROUP BY f, a, d)
SELECT name[1] AS frequency, name[2] AS ascension, name[3] AS declination, count(DISTINCT row(f, a, d)) AS cells,
       count(*) AS blip_count, median(fine.frequency) AS centre_frequency, median(fine.ascension) AS centre_ascension,
       median(fine.declination) AS centre_declination, count(time) AS timed_count,
       CASE WHEN count(time) >= 2 THEN (max(time) - min(time)) / (count(time) - 1) END AS mean_gap
FROM fine JOIN source USING (f, a, d) GROUP BY name
"""

_CELL_STATS = f"""(SELECT frequency, ascension, declination, count(*) AS blip_count, count(time) AS timed_count,
  min(time) AS first_time, max(time) AS last_time,
  CASE WHEN count(time) >= 2 THEN (max(time) - min(time)) / (count(time) - 1) END AS mean_gap
  FROM {_CELLS} c GROUP BY frequency, ascension, declination)"""

STRONGEST_SOURCE_SQL = f"""
SELECT frequency, ascension, declination, blip_count, timed_count, first_time, last_time, mean_gap
FROM {_CELL_STATS} s ORDER BY blip_count DESC, frequency, ascension, declination LIMIT 1
"""

RANKED_SOURCE_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY blip_count DESC, frequency, ascension, declination) AS rank,
       '(' || CAST(CAST(frequency AS BIGINT) AS VARCHAR) || '.0, ' || CAST(CAST(ascension AS BIGINT) AS VARCHAR)
       || '.0, ' || CAST(CAST(declination AS BIGINT) AS VARCHAR) || '.0): ' || CAST(blip_count AS VARCHAR) AS line
FROM ({SOURCE_CELL_COUNTS_SQL}) s
"""

SOURCE_DETECTIONS_SQL = f"""
SELECT detection_id, station_id, frequency, ascension, declination, time FROM {_DISTINCT} d
WHERE {_r0('frequency')} = 4218 AND {_r0('ascension')} = 61 AND {_r0('declination')} = 12
"""

SOURCE_TIME_GAPS_SQL = f"""
SELECT frequency, ascension, declination, detection_id, time, gap FROM (
  SELECT *, time - lag(time) OVER (PARTITION BY frequency, ascension, declination
                                   ORDER BY time, detection_id) AS gap
  FROM {_CELLS} c WHERE time IS NOT NULL) t WHERE gap IS NOT NULL
"""

CELL_MEAN_GAPS_SQL = f"""
SELECT frequency, ascension, declination, count(time) AS timed_count, min(time) AS first_time,
       max(time) AS last_time,
       CASE WHEN count(time) >= 2 THEN (max(time) - min(time)) / (count(time) - 1) END AS mean_gap
FROM {_CELLS} c WHERE time IS NOT NULL GROUP BY frequency, ascension, declination
"""

STATION_CELL_COUNTS_SQL = f"""
SELECT station_id, frequency, ascension, declination, count(*) AS blip_count, count(time) AS timed_count,
       CASE WHEN count(time) >= 2 THEN (max(time) - min(time)) / (count(time) - 1) END AS mean_gap
FROM {_CELLS} c GROUP BY station_id, frequency, ascension, declination
"""

STATION_STRONGEST_SOURCES_SQL = f"""
SELECT station_id, frequency, ascension, declination, blip_count, timed_count, mean_gap FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id
                               ORDER BY blip_count DESC, frequency, ascension, declination) AS rn
  FROM ({STATION_CELL_COUNTS_SQL}) s) t WHERE rn = 1
"""

DETECTIONS_BY_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY time ASC NULLS LAST, detection_id) AS seq, detection_id, station_id,
       time, frequency, ascension, declination FROM {_DISTINCT} d
"""

BOX_FILTER_DETECTIONS_SQL = f"""
SELECT detection_id, frequency, ascension, declination, time FROM {_FINE} f
WHERE frequency BETWEEN 4217 AND 4219 AND ascension BETWEEN 60 AND 62 AND declination BETWEEN 11 AND 13
"""

BOX_MEMBERSHIP_SQL = f"SELECT box_id, detection_id FROM {_MEMBERS} m"

BOX_DETECTION_COUNTS_SQL = f"""
SELECT b.box_id, b.label, count(m.detection_id) AS blip_count
FROM search_boxes b LEFT JOIN {_MEMBERS} m ON b.box_id = m.box_id GROUP BY b.box_id, b.label
"""

BOX_COUNTS_ONLY_SQL = f"SELECT box_id, blip_count FROM ({BOX_DETECTION_COUNTS_SQL}) c"

BOX_TIME_LISTS_SQL = f"""
SELECT box_id, frequency, ascension, declination, count(*) AS blip_count, list(time ORDER BY time) AS times
FROM {_MEMBERS} m WHERE time IS NOT NULL GROUP BY box_id, frequency, ascension, declination
"""

BOX_KEY_PERIODS_SQL = f"""
SELECT box_id, frequency, ascension, declination, count(*) AS timed_count, min(time) AS first_time,
       max(time) AS last_time,
       CASE WHEN count(*) >= 2 THEN (max(time) - min(time)) / (count(*) - 1) END AS mean_gap
FROM {_MEMBERS} m WHERE time IS NOT NULL GROUP BY box_id, frequency, ascension, declination
"""

BOX_MEDIAN_CENTRES_SQL = f"""
SELECT b.box_id, count(m.detection_id) AS blip_count, median(m.frequency) AS median_frequency,
       median(m.ascension) AS median_ascension, median(m.declination) AS median_declination
FROM search_boxes b LEFT JOIN {_MEMBERS} m ON b.box_id = m.box_id GROUP BY b.box_id
"""

CANDIDATE_REFINEMENT_SQL = f"""
WITH c AS (
  SELECT box_id, blip_count AS wide_count, {_r5('median_frequency')} AS cf, {_r5('median_ascension')} AS ca,
         {_r5('median_declination')} AS cd FROM ({BOX_MEDIAN_CENTRES_SQL}) x),
f AS {_FINE},
s3 AS (SELECT c.box_id, count(f.detection_id) AS n FROM c JOIN f
       ON f.frequency BETWEEN {_r5('c.cf - 0.3')} AND {_r5('c.cf + 0.3')}
      AND f.ascension BETWEEN {_r5('c.ca - 0.3')} AND {_r5('c.ca + 0.3')}
      AND f.declination BETWEEN {_r5('c.cd - 0.3')} AND {_r5('c.cd + 0.3')} GROUP BY c.box_id),
s1 AS (SELECT c.box_id, count(f.detection_id) AS n FROM c JOIN f
       ON f.frequency BETWEEN {_r5('c.cf - 0.1')} AND {_r5('c.cf + 0.1')}
      AND f.ascension BETWEEN {_r5('c.ca - 0.1')} AND {_r5('c.ca + 0.1')}
      AND f.declination BETWEEN {_r5('c.cd - 0.1')} AND {_r5('c.cd + 0.1')} GROUP BY c.box_id)
SELECT c.box_id, c.wide_count, c.cf AS centre_frequency, c.ca AS centre_ascension, c.cd AS centre_declination,
       coalesce(s3.n, 0) AS count_3sigma, coalesce(s1.n, 0) AS count_1sigma
FROM c LEFT JOIN s3 ON c.box_id = s3.box_id LEFT JOIN s1 ON c.box_id = s1.box_id
"""
