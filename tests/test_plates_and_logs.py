import pytest
from meridian.plans import plates, training_logs
from oracle import assert_same_rows, duck

from helpers import write_tables

CASES = [
    (plates.plate_neighbor_mean, plates.PLATE_NEIGHBOR_MEAN_SQL),
    (plates.plate_max_change, plates.PLATE_MAX_CHANGE_SQL),
    (plates.plate_pass_residual, plates.PLATE_PASS_RESIDUAL_SQL),
    (training_logs.latest_fit_history, training_logs.LATEST_FIT_HISTORY_SQL),
    (training_logs.smoothed_history, training_logs.SMOOTHED_HISTORY_SQL),
    (training_logs.mae_threshold_epoch, training_logs.MAE_THRESHOLD_EPOCH_SQL),
    (training_logs.run_summary, training_logs.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, sf001, odd, fn, sql, which):
    base = sf001 if which == "sf0.01" else odd
    assert_same_rows(fn(spark, base), duck(base), sql)


CELLS = "plate_id bigint, snapshot int, i int, j int, value double"


def test_plane_unchanged_and_spike(spark, tmp_base):
    plane = [(1, 0, i, j, 2.0 * i + 3.0 * j) for i in range(6) for j in range(6)]
    spike = [(2, 0, i, j, 4.0 if (i, j) == (2, 2) else 0.0) for i in range(5) for j in range(5)]
    holes = [(3, 0, i, j, None if (i, j) == (1, 1) else 1.0) for i in range(4) for j in range(4) if (i, j) != (2, 2)]
    base = write_tables(spark, tmp_base, {"plate_cells": (plane + spike + holes, CELLS)})
    out = {(r.plate_id, r.i, r.j): r for r in plates.plate_neighbor_mean(spark, base).collect()}
    assert all(out[(1, i, j)].value == pytest.approx(2.0 * i + 3.0 * j) for i in range(6) for j in range(6))
    assert out[(2, 2, 2)].value == 0.0 and out[(2, 1, 2)].value == 1.0 and out[(2, 0, 2)].interior is False
    # beside a null or a missing cell a cell is not interior and keeps its value;
    # a null cell with four valued neighbours is interior and gets their mean
    assert out[(3, 1, 2)].interior is False and out[(3, 2, 1)].interior is False
    assert out[(3, 1, 1)].interior is True and out[(3, 1, 1)].value == 1.0
    res = {(r.plate_id, r.snapshot): r for r in plates.plate_pass_residual(spark, base).collect()}
    assert res[(1, 0)].residual == pytest.approx(0.0, abs=1e-12) and res[(2, 0)].residual == 4.0


def test_max_change_counts_only_pairs(spark, tmp_base):
    rows = [(1, 0, 0, 0, 1.0), (1, 1, 0, 0, 3.5), (1, 0, 0, 1, None), (1, 1, 0, 1, 9.0), (1, 0, 1, 1, 2.0),
            (2, 0, 0, 0, 1.0)]
    base = write_tables(spark, tmp_base, {"plate_cells": (rows, CELLS)})
    got = {r.plate_id: (r.compared, r.max_change) for r in plates.plate_max_change(spark, base).collect()}
    assert got == {1: (1, 2.5), 2: (0, None)}


HIST = "run_id bigint, epoch int, mae double, val_mae double, logged_at timestamp"


def test_latest_record_after_restart(spark, tmp_base):
    import datetime
    t0 = datetime.datetime(2026, 1, 1)
    rows = [(1, 1, 0.5, 0.6, t0), (1, 2, 0.4, None, t0), (1, 2, 0.09, 0.08, t0 + datetime.timedelta(hours=1)),
            (1, 2, 0.09, 0.08, t0 + datetime.timedelta(hours=1)), (2, 1, 0.3, None, t0)]
    base = write_tables(spark, tmp_base, {"fit_history": (rows, HIST)})
    latest = {(r.run_id, r.epoch): r.mae for r in training_logs.latest_fit_history(spark, base).collect()}
    assert latest == {(1, 1): 0.5, (1, 2): 0.09, (2, 1): 0.3}
    summary = {r.run_id: r for r in training_logs.run_summary(spark, base).collect()}
    assert summary[1].restarted is True and summary[2].restarted is False
    assert (summary[1].best_val_mae, summary[1].best_val_epoch) == (0.08, 2)
    assert summary[2].best_val_mae is None
    first = {r.run_id: r for r in training_logs.mae_threshold_epoch(spark, base).collect()}
    assert first[1].first_epoch_mae == 2 and first[1].first_epoch_smooth_val is None
