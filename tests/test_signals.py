import random
import statistics

import pytest
from pyspark.sql import functions as F

from meridian.operators.ordering import carried_forward, consecutive_rows, dense_sequence
from meridian.plans import signals
from oracle import assert_same_rows, duck

from helpers import write_tables

CASES = [
    (signals.rounded_source_keys, signals.ROUNDED_SOURCE_KEYS_SQL),
    (signals.source_cell_counts, signals.SOURCE_CELL_COUNTS_SQL),
    (signals.strongest_source, signals.STRONGEST_SOURCE_SQL),
    (signals.ranked_source_report, signals.RANKED_SOURCE_REPORT_SQL),
    (signals.source_detections, signals.SOURCE_DETECTIONS_SQL),
    (signals.source_time_gaps, signals.SOURCE_TIME_GAPS_SQL),
    (signals.cell_mean_gaps, signals.CELL_MEAN_GAPS_SQL),
    (signals.station_cell_counts, signals.STATION_CELL_COUNTS_SQL),
    (signals.station_strongest_sources, signals.STATION_STRONGEST_SOURCES_SQL),
    (signals.detections_by_time, signals.DETECTIONS_BY_TIME_SQL),
    (signals.box_filter_detections, signals.BOX_FILTER_DETECTIONS_SQL),
    (signals.box_membership, signals.BOX_MEMBERSHIP_SQL),
    (signals.box_detection_counts, signals.BOX_DETECTION_COUNTS_SQL),
    (signals.box_time_lists, signals.BOX_TIME_LISTS_SQL),
    (signals.box_median_centres, signals.BOX_MEDIAN_CENTRES_SQL),
    (signals.candidate_refinement, signals.CANDIDATE_REFINEMENT_SQL),
    (signals.signal_search_job, signals.STRONGEST_SOURCE_SQL),
    (signals.box_key_periods, signals.BOX_KEY_PERIODS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), duck(odd), sql)


DET = "detection_id bigint, station_id int, ascension double, declination double, time double, " \
      "frequency double, received_at timestamp"
BOX = "box_id int, label string, frequency_lo double, frequency_hi double, ascension_lo double, " \
      "ascension_hi double, declination_lo double, declination_hi double"


def _det(rows):
    return [(i, s, a, d, t, f, None) for i, s, a, d, t, f in rows]


def test_gaps_and_periods(spark, tmp_base):
    rows = _det([(1, 1, 10.2, 20.1, 5.0, 100.4), (2, 1, 10.1, 20.2, 1.0, 100.3), (3, 1, 9.9, 19.8, 3.0, 99.7),
                 (4, 1, 10.0, 20.0, 3.0, 100.0), (4, 1, 10.0, 20.0, 3.0, 100.0),  # a repeated delivery
                 (5, 2, 50.0, 50.0, 7.0, 300.0), (6, 2, 86.5, 0.0, None, 1.0)])
    base = write_tables(spark, tmp_base, {"detections": (rows, DET), "search_boxes": ([], BOX)})
    gaps = sorted(r.gap for r in signals.source_time_gaps(spark, base).collect())
    assert gaps == [0.0, 2.0, 2.0]
    means = {(r.frequency, r.ascension, r.declination): r for r in signals.cell_mean_gaps(spark, base).collect()}
    assert means[(100.0, 10.0, 20.0)].mean_gap == pytest.approx(4 / 3)
    assert means[(300.0, 50.0, 50.0)].mean_gap is None
    best = signals.strongest_source(spark, base).collect()
    assert [(b.blip_count, b.timed_count, b.mean_gap) for b in best] == [(4, 4, pytest.approx(4 / 3))]
    # 86.5 rounds to even 86; the null time still counts toward blip_count
    counts = {(r.frequency, r.ascension, r.declination): r.blip_count
              for r in signals.source_cell_counts(spark, base).collect()}
    assert counts[(1.0, 86.0, 0.0)] == 1
    assert sum(counts.values()) == 6


def test_boxes_inclusive_empty_and_inverted(spark, tmp_base):
    rows = _det([(1, 1, 10.0, 20.0, 1.0, 100.0), (2, 1, 11.0, 21.0, 2.0, 101.0), (3, 1, 10.000004, 20.0, 3.0, 100.0)])
    boxes = [(1, "edge", 100.0, 101.0, 10.0, 11.0, 20.0, 21.0), (2, "empty", 0.0, 1.0, 0.0, 1.0, 0.0, 1.0),
             (3, "inverted", 101.0, 100.0, 10.0, 11.0, 20.0, 21.0), (4, "point", 100.0, 100.0, 10.0, 10.0, 20.0, 20.0)]
    base = write_tables(spark, tmp_base, {"detections": (rows, DET), "search_boxes": (boxes, BOX)})
    counts = {r.box_id: r.blip_count for r in signals.box_detection_counts(spark, base).collect()}
    assert counts == {1: 3, 2: 0, 3: 0, 4: 2}
    med = {r.box_id: r for r in signals.box_median_centres(spark, base).collect()}
    assert med[1].median_frequency == 100.0 and med[2].median_frequency is None
    ref = {r.box_id: r for r in signals.candidate_refinement(spark, base).collect()}
    assert ref[2].count_3sigma == 0 and ref[1].count_1sigma <= ref[1].count_3sigma
    lines = {r.box_id: r.line for r in signals.candidate_box_reports(spark, base).collect()}
    assert lines[4] == "(100.0, 10.0, 20.0): Count = 2, Times = [1.0, 3.0]"


def test_dense_sequence_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 5000)
    seq = dense_sequence(df, [F.col("k").desc()], "seq").collect()
    assert sorted(r.seq for r in seq) == list(range(1, 5001))
    assert all(r.k == 5000 - r.seq for r in seq)


def test_report_folders_written(spark, sf0001, tmp_path):
    out = str(tmp_path / "ranked")
    report = signals.ranked_source_report(spark, sf0001, out_dir=out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(r.line for r in report.collect())
    counts = [int(x.rsplit(": ", 1)[1]) for x in lines]
    assert counts == sorted(counts, reverse=True)


def test_sketches_close_to_exact(spark, sf001):
    exact = signals.source_cell_counts(spark, sf001)
    n_cells = exact.count()
    est = signals.approx_distinct_cells(spark, sf001).first()
    assert abs(est.distinct_cells - n_cells) <= 0.05 * n_cells
    total = exact.agg(F.sum("blip_count")).first()[0]
    hh = {(r.frequency, r.ascension, r.declination) for r in signals.heavy_hitter_cells(spark, sf001).collect()}
    counts = {(r.frequency, r.ascension, r.declination): r.blip_count for r in exact.collect()}
    must = {k for k, v in counts.items() if v >= 0.005 * total}
    assert must <= hh
    assert all(counts[k] >= 0.004 * total for k in hh)
    exact_med = {r.box_id: r for r in signals.box_median_centres(spark, sf001).collect()}
    approx = {r.box_id: r for r in signals.approx_box_medians(spark, sf001).collect()}
    assert {k: v.blip_count for k, v in approx.items()} == {k: v.blip_count for k, v in exact_med.items()}


def test_box_index_equals_testing_every_box(spark, sf001):
    from meridian.operators import signals as ops
    keyed = ops.fine_keys(signals._detections(spark, sf001).select("detection_id", *ops.AXES, "time"))
    rng = random.Random(4)
    rows = [[getattr(r, a) for a in ops.AXES] for r in keyed.orderBy("detection_id").limit(300).collect()]
    made_up = [(1000 + i, *[v for x in row for v in (x - rng.choice([0.0, 0.25, 1.0, 30.0]), x + rng.choice([0.0, 2.0, 500.0]))])
               for i, row in enumerate(rows)]
    bounds = ops.boxes_frame(signals._boxes(spark, sf001))
    bounds = bounds.union(spark.createDataFrame(made_up, bounds.schema))
    got = sorted((r.box_id, r.detection_id) for r in ops.range_join_boxes(keyed, bounds).collect())
    tested = sorted((r.box_id, r.detection_id) for r in keyed.join(F.broadcast(bounds), ops.in_box()).collect())
    assert got == tested and len(got) > 10000


def test_gaps_sum_to_span(spark, sf001):
    spans = {(r.frequency, r.ascension, r.declination): r.last_time - r.first_time
             for r in signals.cell_mean_gaps(spark, sf001).collect()}
    sums = (signals.source_time_gaps(spark, sf001).groupBy("frequency", "ascension", "declination")
            .agg(F.sum("gap").alias("s")).collect())
    assert sums
    for r in sums:
        assert r.s == pytest.approx(spans[(r.frequency, r.ascension, r.declination)], abs=1e-6)


def test_edge_source_is_split_by_cells_and_regained_by_refinement(spark, tmp_base):
    import random
    random.seed(3)
    rows, i = [], 0
    # made-up log: 40 pulses 2.5 s apart on a cell edge (ascension 86.5), plus sparse noise
    for k in range(40):
        i += 1
        rows.append((i, 1, 86.5 + random.gauss(0, 0.1), 68.1 + random.gauss(0, 0.1), 2.5 * k,
                     4448.0 + random.gauss(0, 0.1), None))
    for _ in range(200):
        i += 1
        rows.append((i, 1, random.uniform(0, 360), random.uniform(-90, 90), random.uniform(0, 100),
                     random.uniform(1000, 5000), None))
    boxes = [(1, "wide", 4447.0, 4449.0, 85.0, 88.0, 67.0, 69.0)]
    base = write_tables(spark, tmp_base, {"detections": (rows, DET), "search_boxes": (boxes, BOX)})
    best = signals.strongest_source(spark, base).first()
    assert best.blip_count < 40
    ref = signals.candidate_refinement(spark, base).first()
    assert ref.wide_count >= 40 and ref.count_3sigma >= 36 and ref.count_1sigma <= ref.count_3sigma
    assert abs(ref.centre_ascension - 86.5) < 0.1


def test_approx_box_medians_rank_bound(spark, sf001):
    import bisect
    import math as m
    members = {}
    for r in duck(sf001).execute(
            f"SELECT box_id, frequency, ascension, declination FROM {signals._MEMBERS} x").fetchall():
        members.setdefault(r[0], []).append(r[1:])
    for row in signals.approx_box_medians(spark, sf001).collect():
        vals = members.get(row.box_id, [])
        assert row.blip_count == len(vals)
        if not vals:
            assert row.median_frequency is None
            continue
        n = len(vals)
        for i, axis in enumerate(("frequency", "ascension", "declination")):
            column = sorted(v[i] for v in vals)
            got = row[f"median_{axis}"]
            lo, hi = bisect.bisect_left(column, got), bisect.bisect_right(column, got)
            assert lo < hi, "reported value is not a member value"
            # the value's 1-based ranks lo+1..hi must reach within ceil(0.01 n) of n / 2
            c = m.ceil(0.01 * n)
            assert lo + 1 <= n / 2 + c and hi >= n / 2 - c


def test_values_are_carried_over_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "a", "a", "a", "b", None]), i, rng.choice([None, *range(50)])) for i in range(600)] + [("c", 900, 1)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(7)
    scanned = carried_forward(df, ["g"], ["i"], last=["v", "i"], greatest=["v"], total=["v"]).collect()
    got = {r.i: (r.prev_v, r.prev_i, r.most_v, r.sum_v) for r in scanned}
    seen = {}
    for g, i, v in rows:
        before = seen.setdefault(g, [])
        known = [x for _, x in before if x is not None]
        assert got[i] == ((before[-1][1], before[-1][0]) if before else (None, None)) + (max(known, default=None), sum(known) if known else None)
        before.append((i, v))
    assert carried_forward(df.limit(0), ["g"], ["i"], last=["v"]).collect() == []


@pytest.mark.parametrize("rows", [0, 1, 2, 10, 11, 95])
def test_rows_meet_their_predecessor_once(spark, rows):
    numbered = spark.range(1, rows + 1).repartition(3).selectExpr("id AS seq", "CAST(id AS string) AS name")
    got = sorted((r.row.seq, r.row.name, r.previous.seq, r.previous.name) for r in consecutive_rows(numbered, "seq", 5).collect())
    assert got == [(i, str(i), i - 1, str(i - 1)) for i in range(2, rows + 1)]
