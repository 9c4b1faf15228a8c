"""Landing folder loaded in steps, with stops between, against a plain count of its lines (made-up files)."""

import re

from meridian.streaming.landing import load_landing_folder, loaded_files, quarantined_lines

FILES = {
    "scans/blips_1.dat": "1 2 3 4\n1 2  3 4\n\n5 6 7 8\r\n1 2 3 nan\n",
    "scans/notes.txt": "1 2 3 4\n",
    "cloud/space_1.dat": "1,2,3,4,5,6\n1,2,3,4,5\n1e3,-2,.5,4.,5,6\n",
    "motion/train_X_1.csv": "\ufefft,x0\n1,2\n3,x\n5,6\n7,8\n",
    "motion/train_Y_1.csv": "x,y\n1,2\n3,4\n5,6,7\n7,8\n",
    "motion/train_X_2.csv": "t,x0\n1,2\n3,4\n",
    "motion/train_Y_2.csv": "x,y\n1,2\n",
    "motion/train_X_3.csv": "t,x0\n1,2\n",
}
ACCOUNT = {
    "scans/blips_1.dat": ("scan", 5, 2, 3), "cloud/space_1.dat": ("point", 3, 2, 1),
    "motion/train_X_1.csv": ("motion", 5, 2, 2), "motion/train_Y_1.csv": ("motion", 5, 2, 2),
    "motion/train_X_2.csv": ("motion", 3, 0, 2), "motion/train_Y_2.csv": ("motion", 2, 0, 1),
    "motion/train_X_3.csv": ("motion", 2, 0, 1),
}


def short(name):
    return re.search(r"[^/]+/[^/]+$", name).group()


def account(df):
    rows = [(short(r.file_name), (r.kind, r.lines, r.accepted, r.rejected)) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def land(folder, names):
    for name in names:
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(FILES[name].encode())


def test_files_arrive_in_steps(spark, tmp_path):
    folder, out = tmp_path / "landing", str(tmp_path / "out")
    names = sorted(FILES, reverse=True)  # targets before features
    land(folder, names[:4])
    first = account(load_landing_folder(spark, str(folder), out, max_files=1))
    assert all(first[n][1] == ACCOUNT[n][1] for n in first)
    land(folder, names[4:])
    assert account(load_landing_folder(spark, str(folder), out, max_files=2)) == ACCOUNT
    assert account(load_landing_folder(spark, str(folder), out)) == ACCOUNT  # nothing new
    refused = [(short(r.file_name), r.line_no) for r in quarantined_lines(spark, out).collect()]
    assert len(refused) == len(set(refused)) == sum(a[3] for a in ACCOUNT.values())
    samples = spark.read.parquet(f"{out}/motion").collect()
    assert sorted((r.position, r.features, r.targets) for r in samples) == [(1, [1, 2], [1, 2]), (4, [7, 8], [7, 8])]
    assert spark.read.parquet(f"{out}/scan").count() == spark.read.parquet(f"{out}/point").count() == 2


def test_a_batch_that_failed_midway_is_replayed(spark, tmp_path, monkeypatch):
    from pyspark.errors import StreamingQueryException

    import meridian.streaming.landing as landing
    folder, out = tmp_path / "landing", str(tmp_path / "out")
    land(folder, FILES)
    given, calls = landing._completed_pairs, []

    def fails_once(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped for this test")
        return given(*args)

    monkeypatch.setattr(landing, "_completed_pairs", fails_once)
    try:
        load_landing_folder(spark, str(folder), out, max_files=2)
    except StreamingQueryException:
        pass
    assert len(calls) == 3
    assert account(load_landing_folder(spark, str(folder), out, max_files=2)) == ACCOUNT
    assert account(loaded_files(spark, out)) == ACCOUNT
