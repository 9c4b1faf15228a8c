"""The catalogue of repeating sources: SQL over whole tables and small made-up sources on cell edges."""

import pytest

from meridian.plans import signals
from oracle import assert_same_rows, duck

from helpers import write_tables

DET = "detection_id bigint, ascension double, declination double, time double, frequency double"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, tables, request):
    base = request.getfixturevalue(tables)
    assert_same_rows(signals.repeating_source_catalog(spark, base), duck(base), signals.REPEATING_SOURCE_CATALOG_SQL)


def test_sources_on_edges_count_once(spark, tmp_base):
    edge = [(i, 10.45 + i % 2 / 10, 5.0, 2.0 * i, 100.2) for i in range(8)]  # cells 10 and 11
    corner = [(20 + i, 0.4 + i // 2, 0.4 + i // 2, None, 7.0) for i in range(4)]  # cells that share a corner
    apart = [(30 + i, 2.6 + 2 * (i // 2), 60.0, 1.0, 7.0) for i in range(4)]  # an empty cell between
    single = [(40, 12.0, 5.0, 1.0, 100.0), (41, None, 5.0, 1.0, 100.0)]
    base = write_tables(spark, tmp_base, {"detections": (edge + edge[:3] + corner + apart + single, DET)})
    got = {(r.frequency, r.ascension, r.declination): r for r in signals.repeating_source_catalog(spark, base).collect()}
    assert set(got) == {(100.0, 10.0, 5.0), (7.0, 0.0, 0.0), (7.0, 3.0, 60.0), (7.0, 5.0, 60.0)}
    source = got[100.0, 10.0, 5.0]
    assert (source.cells, source.blip_count, source.timed_count, source.mean_gap) == (2, 8, 8, 2.0)
    assert source.centre_ascension == pytest.approx(10.5)
    assert (got[7.0, 0.0, 0.0].cells, got[7.0, 0.0, 0.0].timed_count, got[7.0, 0.0, 0.0].mean_gap) == (2, 0, None)


def test_no_detections(spark, tmp_base):
    base = write_tables(spark, tmp_base, {"detections": ([], DET)})
    assert signals.repeating_source_catalog(spark, base).collect() == []
