"""Added reporting queries against Python models on the odd tables."""

from collections import Counter, defaultdict

import duckdb

import line_rules as R
from kerf.plans import calls, logs, topics
from test_records_documents import telemetry_model


def test_bad_lines_by_reason(spark, odd):
    rows = spark.read.parquet(f"{odd}/log_lines.parquet").collect()
    lines = {(r.path, r.line_no): r for r in rows}
    want = Counter(r.dt for r in lines.values() if R.parse_line(r.value)[0] == "bad")
    got = Counter()
    for r in logs.bad_lines_by_reason(spark, odd).collect():
        assert r.reason
        got[r.dt] += r.n_lines
    assert got == want


def test_machine_daily_items(spark, odd):
    rows = spark.read.parquet(f"{odd}/log_lines.parquet").collect()
    lines = {(r.path, r.line_no): r for r in rows}
    want = defaultdict(lambda: [0, 0])
    for r in lines.values():
        kind, p = R.parse_line(r.value)
        if kind != "good":
            continue
        for it in p["items"]:
            w = want[(p["envelope"].get("MachineID"), r.dt)]
            w[0] += 1
            w[1] += R.above(dict(it).get("CompleteRate"), 20)
    got = {(r.MachineID, r.dt): [r.n_items, r.n_above] for r in logs.machine_daily_items(spark, odd).collect()}
    assert got == dict(want)


def test_telemetry_events_by_machine(spark, odd):
    good, _ = telemetry_model(spark.read.parquet(f"{odd}/topic_messages.parquet").collect())
    want = defaultdict(lambda: [0, 0])
    for d in good.values():
        m = d.get("machine") if isinstance(d.get("machine"), str) else None
        e = d.get("event") if isinstance(d.get("event"), str) else None
        want[(m, e)][0] += 1
        want[(m, e)][1] += isinstance(d.get("alarm"), dict)
    got = {(r.machine, r.event): [r.n_records, r.n_alarms]
           for r in topics.telemetry_events_by_machine(spark, odd).collect()}
    assert got == dict(want)


def test_call_legs_per_call_matches_sql(spark, odd):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW call_records AS SELECT * FROM read_parquet('{odd}/call_records.parquet')")
    want = sorted(con.execute(calls.CALL_LEGS_SQL).fetchall(), key=repr)
    got = sorted((tuple(r) for r in calls.call_legs_per_call(spark, odd).collect()), key=repr)
    assert got == want


def test_late_records_by_partition(spark, odd):
    from kerf.operators.messages import late_records
    rows = spark.read.parquet(f"{odd}/topic_messages.parquet").collect()
    recs = defaultdict(dict)
    for r in rows:
        recs[(r.topic, r.partition)][r.offset] = r.timestamp
    want = {}
    for k, offs in recs.items():
        seen, late, lag = None, 0, 0.0
        for o in sorted(offs):
            t = offs[o]
            if seen is not None and t < seen:
                late += 1
                lag = max(lag, (seen - t).total_seconds())
            seen = t if seen is None else max(seen, t)
        want[k] = (len(offs), late, lag)
    for block in (1 << 20, 7):
        got = {(r.topic, r.partition): (r.n_records, r.n_late, r.max_lag_s)
               for r in late_records(spark.read.parquet(f"{odd}/topic_messages.parquet"), block=block).collect()}
        assert set(got) == set(want)
        for k in want:
            assert got[k][:2] == want[k][:2] and abs(got[k][2] - want[k][2]) < 1e-6
    assert any(v[1] > 0 for v in want.values())


def test_program_item_stats(spark, odd):
    import math
    rows = spark.read.parquet(f"{odd}/log_lines.parquet").collect()
    lines = {(r.path, r.line_no): r.value for r in rows}
    want = defaultdict(list)
    counts = Counter()
    for v in lines.values():
        kind, p = R.parse_line(v)
        if kind != "good":
            continue
        for it in p["items"]:
            d = dict(it)
            counts[d.get("Program")] += 1
            t = d.get("ItemValue")
            if t is not None and R.above(t, -math.inf):
                want[d.get("Program")].append(float(t.strip(" \t\n\x0b\f\r")))
    got = {r.Program: r for r in logs.program_item_stats(spark, odd).collect()}
    assert set(got) == set(counts)
    for prog, n in counts.items():
        g, nums = got[prog], want.get(prog, [])
        assert (g.n_items, g.n_numeric) == (n, len(nums))
        if nums:
            assert g.min_value == min(nums) and g.max_value == max(nums)
            assert abs(g.mean_value - sum(nums) / len(nums)) < 1e-9 * max(1.0, abs(g.mean_value))
        else:
            assert g.min_value is None and g.mean_value is None


def test_alarm_codes_by_day(spark, odd):
    import datetime as dt
    rows = spark.read.parquet(f"{odd}/topic_messages.parquet").collect()
    good, _ = telemetry_model(rows)
    stamp = {(r.topic, r.partition, r.offset): r.timestamp for r in rows}
    want = Counter()
    for k, d in good.items():
        if isinstance(d.get("alarm"), dict):
            code = d["alarm"].get("code")
            ts = stamp[k]
            day = (ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).date()
            want[(day, code if isinstance(code, str) else None)] += 1
    got = {(r.day, r.code): r.n_records for r in topics.alarm_codes_by_day(spark, odd).collect()}
    assert got == dict(want) and got
