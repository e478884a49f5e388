"""Reports against plain Python, on small rows made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from kerf.operators import machines as M
from kerf.operators.calls import peak_legs
from kerf.operators.columns import column_types
from kerf.operators.documents import parse_documents
from kerf.operators.envelopes import bad_line_templates, discover_columns
from kerf.operators.history import add_to_history, machine_events, read_history
from kerf.operators.quoted_index import find_lines, store_lines
from kerf.operators.summaries import daily_summaries, moving_quantiles, range_quantiles
from kerf.streaming import jobs as J
from kerf.streaming.topics import RECORD_SCHEMA, read_record_files

START = dt.datetime(2026, 3, 1)
LINES = "path string, dt date, line_no long, value string"


def log(spark, texts):
    return spark.createDataFrame([(f"f{i % 3}", START.date(), i, text) for i, text in enumerate(texts)] * 2, LINES)


def test_peak_legs(spark):
    rng, rows = random.Random(3), []
    for _ in range(400):
        at = START + dt.timedelta(seconds=rng.randrange(3 * 86400) // 900 * 900)
        rows.append((rng.choice(["1", "1", "2", " 2"]), str(at), str(rng.choice([1, 900, 1800, 5000, 86400]))))
    odd = [(None, str(START), "5"), ("3", "2026-03-01 1:00:00", "5"), ("3", "2026-02-30 01:00:00", "5"), ("3", None, "5"),
           *[("3", str(START), d) for d in (None, "", "0", "-5", "+5", "1.5", " 5", "86401", "9" * 30)], ("4", "2026-03-01 23:59:59", "0001"), ("5", "2026-03-01 23:59:59", "2")]
    expected, second = {}, dt.timedelta(seconds=1)
    for switch in {r[0] for r in rows}:
        legs = [(dt.datetime.fromisoformat(at), dt.datetime.fromisoformat(at) + int(d) * second) for s, at, d in rows if s == switch]
        for day in {(t - k).date() for a, b in legs for t, k in ((a, 0 * second), (b, second))} | {(a + 86400 * second).date() for a, b in legs if b - a == 86400 * second and a.time() != dt.time()}:
            midnight = dt.datetime.combine(day, dt.time())
            moments = sorted({max(a, midnight) for a, b in legs if b > midnight and a < midnight + 86400 * second})
            counts = [sum(a <= t < b for a, b in legs) for t in moments]
            expected[switch, day] = max(counts), moments[counts.index(max(counts))]
    expected |= {("4", START.date()): (1, START + 86399 * second), ("5", START.date()): (1, START + 86399 * second), ("5", dt.date(2026, 3, 2)): (1, dt.datetime(2026, 3, 2))}
    got = peak_legs(spark.createDataFrame(rows + odd, "swId string, callTime string, duration string")).collect()
    assert {(r.swId, r.day): (r.n_peak, r.peak_at) for r in got} == expected and len(got) == len(expected)


def test_column_types(spark):
    values = {"flag": ["true", True, None], "whole": ["-0", 12, "9223372036854775807"], "real": [1, "1.5", "9223372036854775808", "2e3"],
              "time": ["2026-03-01 00:00:00"], "text": ["020", "", " 30 ", "1e999", "NaN", "True", "2026-02-30 00:00:00", "+1", "5\n"], "none": [None], "mixed": ["1", "true"]}
    lines = log(spark, [json.dumps({"both": 1, "RowsData": [{name: v} for name, vs in values.items() for v in vs] + [{"both": "x"}]}), '{"both": "bad", "both": 1}', "", "{}"])
    got = {r.column_name: tuple(r)[1:] for r in column_types(lines).collect()}
    assert got == {"both": ("bigint", 0, 1, 0, 0, 0), "item_both": ("string", 0, 0, 0, 0, 1), "flag": ("boolean", 2, 0, 0, 0, 0), "whole": ("bigint", 0, 3, 0, 0, 0),
                   "real": ("double", 0, 1, 3, 0, 0), "time": ("timestamp", 0, 0, 0, 1, 0), "text": ("string", 0, 0, 0, 0, 9), "none": (None, 0, 0, 0, 0, 0), "mixed": ("string", 1, 1, 0, 0, 0)}
    assert got.keys() == {r.column_name for r in discover_columns(lines).collect()}


def test_quantiles_from_daily_summaries(spark):
    day = F.date_add(F.lit("2026-03-01").cast("date"), F.when(F.col("id") % 7 == 0, 9).otherwise(F.col("id") % 3).cast("int"))
    rows = spark.range(200_000).select(F.when(F.col("id") % 5 == 0, "b").otherwise("a").alias("group"), day.alias("dt"), F.pmod(F.xxhash64("id"), F.lit(50_000)).cast("double").alias("value"))
    rows = rows.union(spark.sql("select 'c', date'2026-03-05', 1d union all select 'c', date'2026-03-11', 3d union all select 'c', date'2026-03-12', 4d"))
    stored, plain = daily_summaries(rows).checkpoint(), {}
    for r in rows.collect():
        plain.setdefault((r.group, r.dt), []).append(r.value)
    got = moving_quantiles(stored, 7, [0.5, 0.99]).collect()
    assert {(r.group, r.dt) for r in got} == plain.keys() and len(got) == len(plain)
    whole = range_quantiles(stored, "2026-03-02", "2026-03-09", [0.5, 0.99]).collect()
    for r, first, last in [*((r, r.dt - dt.timedelta(days=6), r.dt) for r in got), *((r, dt.date(2026, 3, 2), dt.date(2026, 3, 9)) for r in whole)]:
        values = [v for (g, d), vs in plain.items() if g == r.group and first <= d <= last for v in vs]
        n, (p50, p99) = len(values), r.quantiles
        assert r.n_values == n and {p50, p99} <= set(values)
        assert sum(v < p50 for v in values) <= 0.505 * n and sum(v > p50 for v in values) <= 0.505 * n
        assert sum(v < p99 for v in values) <= 0.995 * n and sum(v > p99 for v in values) <= 0.015 * n


def test_find_lines_reads_only_files_that_hold_the_text(spark, scratch):
    texts = [f'{{"CutID":"C{i // 2}","n":"{i % 7}"}}' for i in range(400)] + ['cut "C5" and "C6', 'C7', '"c8"', '""', '"', "", 'x"C9"C10"']
    said, folder = [], f"{scratch}/index"
    store_lines(log(spark, texts).coalesce(1).orderBy("line_no"), folder, lines_per_file=50)
    wanted = ["C5", "C6", "C7", "C8", "C9", "C10", "missing", ""]
    got = find_lines(spark, folder, wanted, said.append).collect()
    expected = {(w, i, text) for w in wanted for i, text in enumerate(texts) if f'"{w}"' in text}
    assert {(r.found, r.line_no, r.value) for r in got} == expected and len(got) == len(expected)
    read, total = int(said[0].split()[0]), int(said[0].split()[2])
    assert 0 < read <= 3 < total
    assert find_lines(spark, folder, ["missing"], said.append).count() == 0 and said[1].startswith("0 of")
    with pytest.raises(ValueError):
        find_lines(spark, folder, ['a"b'])


def test_bad_lines_share_a_wording(spark):
    texts = ['{"M":"a","RowsData":[{"P":"1"},{"P":"2","Q":', '{"M":"b\\"c", "RowsData": [{"P":"7"}, {"P', '{"M":"a","RowsData":5}', '{"M":"b","RowsData":61}', "error 12", "error 7", "", '{"M":"good"}']
    got = {r.template: (r.n_lines, r.path, r.line_no) for r in bad_line_templates(log(spark, texts)).collect()}
    assert got == {'{"M":"*","RowsData":[ {*} {...': (2, "f0", 0), '{"M":"*","RowsData":0}': (2, "f0", 3), "error 0": (2, "f1", 4)}


@pytest.fixture(scope="module")
def telemetry(spark):
    rng, rows = random.Random(5), []
    for offset in range(500):
        at = START + dt.timedelta(minutes=30 * rng.randrange(960))
        doc = {"machine": rng.choice(["A", "A", "B", None]), "event": rng.choice(["IDLE", None]), "alarm": rng.choice([{"code": "E"}, None])}
        rows.append((offset % 2, offset, at, doc))
    records = [(None, json.dumps(d).encode(), "mc.telemetry", p, o, at, 0) for p, o, at, d in rows]
    return rows, spark.createDataFrame(records + records[:50], RECORD_SCHEMA)


def bodies(spark, docs):
    return parse_documents(spark.createDataFrame(list(enumerate(map(json.dumps, docs))), "doc_no long, body string"), "body")


def test_maintenance_effect(spark, telemetry):
    rows, records = telemetry
    docs = [{"kind": "maintenance", "machine": m, "at": str(START + dt.timedelta(hours=h))} for m in ("A", "B", "new") for h in (0, 1, 100, 168, 170, 300, 312, 480)]
    odd = [{"kind": "Maintenance", "machine": "A", "at": str(START)}, {"kind": "maintenance", "machine": 5, "at": str(START)}, {"kind": "maintenance", "machine": "A", "at": "soon"}, {}]
    times, week = [at for _, _, at, _ in rows], dt.timedelta(days=7)
    expected = set()
    for i, d in enumerate(docs):
        at = dt.datetime.fromisoformat(d["at"])
        alarms = [t for _, _, t, a in rows if a["machine"] == d["machine"] and a["alarm"]]
        expected.add((i, d["machine"], at, sum(at - week <= t < at for t in alarms), sum(at <= t < at + week for t in alarms), min(times) <= at - week and at + week <= max(times)))
    got = M.maintenance_effect(bodies(spark, docs + odd), records).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {r.comparable for r in got} == {True, False}


def test_history_grows_only_by_what_is_new(spark, telemetry, scratch):
    rows, records = telemetry
    envelopes = ['{"MachineID":"A","StartTime":"2026-03-01 01:00:00","EndTime":"2026-03-01 02:00:00"}', '{"MachineID":"A","StartTime":"soon"}', '{"StartTime":"2026-03-01 01:00:00"}', "bad"]
    lines = log(spark, [*envelopes, envelopes[0]])
    noted = bodies(spark, [{"machine": "A", "at": "2026-03-02 00:00:00", "kind": 5}, {"machine": "B", "at": "never"}, {"at": "2026-03-02 00:00:00"}])
    expected = {(d["machine"], at, "telemetry", d["event"], f"mc.telemetry-{p}-{o}") for p, o, at, d in rows if d["machine"]}
    expected |= {("A", START + dt.timedelta(hours=h), "log", kind, f"f0:0:{kind}") for h, kind in ((1, "StartTime"), (2, "EndTime"))}
    expected.add(("A", START + dt.timedelta(days=1), "document", None, "0"))
    folder = f"{scratch}/history"
    for part in (records.where("offset < 100"), records, records):
        add_to_history(machine_events(lines, part, noted), folder)
    got = read_history(spark, folder).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    one = read_history(spark, folder, "A")
    assert {tuple(r) for r in one.collect()} == {r for r in expected if r[0] == "A"}
    assert "PartitionFilters: [isnotnull(slot" in one._jdf.queryExecution().toString()


@pytest.mark.parametrize("in_order", [True, False])
def test_strict_load_stops_at_the_first_bad_record(spark, scratch, in_order):
    bad = {(0, 40): b"nope", (0, 70): None, (1, 0): b"[1]"}
    rows = [(None, bad.get((p, o), b'{"a": 1}'), "mc.telemetry", p, o, START, 0) for o in range(100) for p in range(3)]
    starts = range(0, 100, 25) if in_order else range(75, -1, -25)
    for start in starts:  # one file after the other, as files are streamed by age; 30 offsets, so that some are sent again
        spark.createDataFrame([r for r in rows if start <= r[4] < start + 30], RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    store = J.DocumentStore(f"{scratch}/documents", f"{scratch}/checkpoint", on_error="fail")
    for _ in range(2):  # a restart adds nothing
        got = J.strict_topic_load(read_record_files(spark, f"{scratch}/topic"), store, report=lambda text: None).collect()
        assert {tuple(r) for r in got} == {(0, 40, 40, "not a JSON object"), (1, 0, 0, "not a JSON object"), (2, 100, None, None)}
    if in_order:
        written = spark.read.parquet(f"{scratch}/documents").where("kind = 'doc'")
        assert written.where("partition = 0").agg(F.max("offset")).first()[0] == 39 and written.where("partition = 1").count() == 0
    with pytest.raises(ValueError):
        J.DocumentStore("a", "b", on_error="ignore")
