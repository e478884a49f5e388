"""Machine reports against plain Python on small rows, made up for the tests."""

import datetime as dt
import json

from kerf.operators import machines as M
from kerf.plans import loads
from kerf.streaming.topics import RECORD_SCHEMA

DAY = dt.datetime(2026, 3, 1)


def records(spark, sent):
    rows = [(b"k", json.dumps(doc).encode(), "mc.telemetry", 0, i, DAY + dt.timedelta(hours=h), 0) for i, (h, doc) in enumerate(sent)]
    return spark.createDataFrame(rows + rows[:1], RECORD_SCHEMA)


def log(spark, envelopes):
    rows = [("f", i, json.dumps({**e, "RowsData": []})) for i, e in enumerate(envelopes)]
    return spark.createDataFrame(rows + rows[:1], "path string, line_no long, value string")


def test_silences(spark):
    sent = [(0, {"machine": "A"}), (7, {"machine": "A"}), (13, {"machine": "A"}), (1, {"machine": "B"}), (9, {"machine": 5})]
    got = {(r.machine, r.silent_from, r.silent_until) for r in M.silences(records(spark, sent)).collect()}
    assert got == {("A", DAY, DAY + dt.timedelta(hours=7)), ("B", DAY + dt.timedelta(hours=1), None)}
    assert M.silences(records(spark, sent).limit(0)).count() == 0


def test_busy_days_count_overlaps_once(spark):
    cuts = [("A", "2026-03-01 23:00:00", "2026-03-02 01:00:00"), ("A", "2026-03-02 00:30:00", "2026-03-02 00:40:00"),
            ("A", "2026-03-02 00:50:00", "2026-03-02 01:00:10"), ("A", "2026-03-02 05:00:00", "2026-03-02 05:00:00"),
            ("B", "2026-03-01 1:00:00", "2026-03-01 02:00:00"), (None, "2026-03-01 01:00:00", "2026-03-01 02:00:00"),
            ("B", "2026-02-30 01:00:00", "2026-03-01 02:00:00"), ("B", "2026-03-01 00:00:00", "2026-03-01 00:00:01")]
    lines = log(spark, [dict(zip(("MachineID", "StartTime", "EndTime"), c)) for c in cuts])
    got = {(r.MachineID, r.day, r.busy_s) for r in M.busy_days(lines).collect()}
    assert got == {("A", dt.date(2026, 3, 1), 3600), ("A", dt.date(2026, 3, 2), 3610), ("B", dt.date(2026, 3, 1), 1)}


def test_alarms_take_the_last_cut(spark):
    alarm = {"code": "E1"}
    sent = [(1, {"machine": "A", "alarm": alarm}), (50, {"machine": "A", "alarm": {"code": 7}}), (0.5, {"machine": "A", "alarm": alarm}),
            (3, {"machine": "B", "alarm": alarm}), (3, {"alarm": alarm}), (3, {"machine": "A", "alarm": None}), (4, {"machine": "A", "alarm": alarm})]
    cuts = [("A", "c2", "2026-03-01 01:00:00"), ("A", "c1", "2026-03-01 01:00:00"), ("A", "c3", "2026-03-01 02:00:00"), ("A", "c4", "soon")]
    lines = log(spark, [dict(zip(("MachineID", "CutID", "StartTime"), c)) for c in cuts])
    got = {r.offset: (r.machine, r.code, r.CutID, r.StartTime) for r in M.alarms_with_last_cut(records(spark, sent), lines).collect()}
    third = ("c3", "2026-03-01 02:00:00")
    assert got == {0: ("A", "E1", "c1", "2026-03-01 01:00:00"), 1: ("A", None, *third), 2: ("A", "E1", None, None),
                   3: ("B", "E1", None, None), 4: (None, "E1", None, None), 6: ("A", "E1", *third)}


def test_strict_load_leaves_out_files_with_bad_lines(spark, odd):
    items = loads.logs_to_table(spark, odd).groupBy("path").count()
    whole = {r.path: r["count"] for r in items.collect()}
    strict = loads.strict_file_load(spark, odd).collect()
    loose = {r.path: r for r in loads.strict_file_load(spark, odd, on_error="quarantine").collect()}
    assert {r.loaded for r in strict} == {True, False}
    for r in strict:
        assert r.loaded == (r.n_bad == 0) == (r.first_bad_line is None)
        assert r.n_items == (whole.get(r.path, 0) if r.loaded else 0)
        assert loose[r.path].loaded and loose[r.path].n_items == whole.get(r.path, 0)
