"""Physical-plan checks: the jobs keep their work JVM-side and spread."""

import pytest

from meridian.plans import delivery, plates, signals, training_logs

JVM_ONLY = [
    delivery.top_delivery_zones, delivery.zone_demand, delivery.top_zones_per_depot,
    delivery.depot_demand_summary, delivery.customers_in_depot_range,
    signals.source_cell_counts, signals.strongest_source, signals.station_strongest_sources,
    signals.source_time_gaps, signals.detections_by_time, signals.box_time_lists,
    signals.box_membership, signals.approx_distinct_cells,
    plates.plate_neighbor_mean, plates.plate_pass_residual,
    training_logs.smoothed_history, training_logs.run_summary,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", JVM_ONLY, ids=[f.__name__ for f in JVM_ONLY])
def test_no_python_and_no_cartesian(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in plan, f"{fn.__name__}: {node}"


@pytest.mark.parametrize("fn", [signals.detections_by_time, signals.source_time_gaps, signals.ranked_source_report],
                         ids=["detections_by_time", "source_time_gaps", "ranked_source_report"])
def test_global_numbering_uses_no_window(spark, sf0001, tmp_path, fn):
    df = fn(spark, sf0001, out_dir=str(tmp_path / "r")) if fn is signals.ranked_source_report else fn(spark, sf0001)
    assert "Window" not in _plan(df)


def test_box_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(signals.box_filter_detections(spark, sf0001))
    assert "PushedFilters: [IsNotNull(frequency)" in plan and "GreaterThanOrEqual(frequency" in plan


def test_radius_filter_runs_on_the_zone_side(spark, sf0001):
    df = delivery.delivery_radius_rows(spark, sf0001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # children print below their join: the distance test sits under the join
    join_at = optimized.index("Join Inner")
    assert "< 100000.0" in optimized[join_at:]
    assert "< 100000.0" not in optimized[:join_at]


def test_line_totals_are_partial_aggregations(spark, sf0001):
    plan = _plan(delivery.zone_demand(spark, sf0001))
    assert plan.count("HashAggregate") >= 6
