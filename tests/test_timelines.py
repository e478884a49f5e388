"""Reports along a machine's time against plain Python, on made-up telemetry with one busy machine."""

import datetime as dt
import json
import math
import random

import pytest

from kerf.operators import machines as M
from kerf.operators.changes import change_points
from kerf.session import shared_dir
from kerf.streaming import jobs as J
from kerf.streaming.status import StatusCollection, keep_machine_status
from kerf.streaming.topics import RECORD_SCHEMA, read_record_files

START = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def sent():
    """(partition, offset, time, document) in the order of arrival, some of it days late, with equal times."""
    rng, rows = random.Random(9), []
    for offset in range(700):
        late = rng.choice([0] * 9 + [rng.randrange(60)])
        at = START + dt.timedelta(minutes=offset // 2 * rng.choice([3, 3, 4])) - dt.timedelta(hours=late)
        doc = {"machine": rng.choice(["A", "A", "A", "B", "C", 7, None]), "event": rng.choice(["CUT_END", "IDLE", "IDLE", None, 3]), "no": offset, "log_time": "old"}
        if rng.random() < 0.4:
            doc["alarm"] = rng.choice([{"code": "E1"}, {"code": 5}, {}, None, "E1"])
        rows.append((rng.randrange(2), offset, at, doc))
    return rows


@pytest.fixture(scope="module")
def records(spark, sent):
    rows = [(b"k", json.dumps(d).encode(), "mc.telemetry", p, o, at, 0) for p, o, at, d in sent]
    rows += [*rows[:20], (b"k", b"nope", "mc.telemetry", 0, 9000, START, 0), (b"k", None, "mc.telemetry", 0, 9001, START, 0), (b"k", b'{machine: "Z"}', "other", 0, 1, START, 0)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def by_machine(sent):
    out = {}
    for p, o, at, d in sorted(sent, key=lambda r: (r[2], r[0], r[1])):
        if isinstance(d["machine"], str):
            out.setdefault(d["machine"], []).append((at, p, o, d))
    return out


def stream(spark, records, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('topic')}/files"
    records.repartition(5, "offset").write.parquet(folder)
    return read_record_files(spark, folder, files_per_batch=1)


def code(doc):
    return doc["alarm"].get("code") if isinstance(doc["alarm"].get("code"), str) else None


def test_alarm_sequences(records, sent):
    expected = set()
    for machine, docs in by_machine(sent).items():
        told = [r for r in docs if isinstance(r[3].get("alarm"), dict) or r[3]["event"] == "CUT_END"]
        for (at, p, o, d), (at2, p2, o2, d2) in zip(told, told[1:]):
            if isinstance(d.get("alarm"), dict) and isinstance(d2.get("alarm"), dict) and at2 - at <= dt.timedelta(hours=2):
                expected.add((machine, p, o, at, code(d), p2, o2, at2, code(d2)))
    got = M.alarm_sequences(records, hours=2).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected and expected


def test_alarm_sessions_from_a_stream(spark, records, sent, tmp_path_factory):
    root = tmp_path_factory.mktemp("times")
    expected = set()
    for machine, docs in by_machine(sent).items():
        bursts = []
        for at, *_, d in docs:
            if isinstance(d.get("alarm"), dict):
                if bursts and at - bursts[-1][-1] < dt.timedelta(minutes=10):
                    bursts[-1].append(at)
                else:
                    bursts.append([at])
        expected |= {(machine, b[0], b[-1], len(b)) for b in bursts}
    source = stream(spark, records, tmp_path_factory)
    for _ in range(2):  # a restart adds nothing
        told = J.collect_telemetry_times(source, f"{root}/records", f"{root}/checkpoint")
        assert {tuple(r) for r in M.alarm_sessions(told).collect()} == expected
    runs = set()
    for machine, docs in by_machine(sent).items():
        states = []
        for at, p, o, d in docs:
            if isinstance(d["event"], str):
                if states and states[-1][0] == d["event"]:
                    states[-1][-1] += 1
                else:
                    states.append([d["event"], p, o, at, 1])
        ends = [s[3] for s in states[1:]] + [None]
        runs |= {(machine, e, p, o, at, end, n) for (e, p, o, at, n), end in zip(states, ends)}
    assert {tuple(r) for r in M.state_changes(told).collect()} == runs


@pytest.mark.parametrize("every", [50, 2])
def test_status_keeps_the_newest_document(spark, records, sent, tmp_path_factory, every):
    root, delivered = tmp_path_factory.mktemp("status"), {}

    def deliver(docs):
        for r in docs.collect():
            key = (r.timestamp, r.partition, r.offset)
            assert r._id not in delivered or delivered[r._id][0] <= key
            delivered[r._id] = (key, r.doc)

    store = StatusCollection(f"{root}/documents", f"{root}/checkpoint", deliver, snapshot_every=every)
    source = stream(spark, records, tmp_path_factory)
    expected = {m: (docs[-1][:3], {k: v for k, v in docs[-1][3].items() if k != "log_time"}) for m, docs in by_machine(sent).items()}
    for _ in range(2):
        got = keep_machine_status(source, store).collect()
        assert {r._id: ((r.timestamp, r.partition, r.offset), json.loads(r.doc)) for r in got} == expected and len(got) == len(expected)
    assert {m: (key, json.loads(doc)) for m, (key, doc) in delivered.items()} == expected


def split(values, total, v, least=5):
    """All splits of one stretch of (at, value), sorted, and the means of its final parts."""
    best = None
    for i in range(least, len(values) - least + 1):
        if values[i - 1][0] < values[i][0]:
            a, b = [x for _, x in values[:i]], [x for _, x in values[i:]]
            gain = (sum(a) / len(a) - sum(b) / len(b)) ** 2 * len(a) * len(b) / len(values)
            if best is None or gain > best[0] * (1 + 1e-9):
                best = gain, i
    if best is None or best[0] <= 2 * v * math.log(total):
        return [(values[0][0], sum(x for _, x in values) / len(values))]
    return split(values[:best[1]], total, v) + split(values[best[1]:], total, v)


def test_change_points(spark):
    shared_dir(spark)
    rng, groups = random.Random(7), {"same": [(i, 0.1) for i in range(40)], "few": [(1, 1.0), (2, 50.0)], "once": [(5, float(i)) for i in range(30)]}
    for name in "ab":
        levels = [rng.choice([10, 12, 30]) for _ in range(6)]
        groups[name] = sorted((i * 9_000 + rng.randrange(3) * 9_000, levels[i // 50] + rng.gauss(0, 1)) for i in range(300))
    rows = [(g, at, v) for g, values in groups.items() for at, v in values]
    rng.shuffle(rows)
    expected = {}
    for g, values in groups.items():
        mean = sum(v for _, v in values) / len(values)
        parts = split(values, len(values), sum((v - mean) ** 2 for _, v in values) / len(values)) if g != "same" else [0]
        expected |= {(g, b[0]): (a[1], b[1]) for a, b in zip(parts, parts[1:])}
    got = {(r.group, r.at): (r.mean_before, r.mean_after) for r in change_points(spark.createDataFrame(rows, "group string, at long, value double")).collect()}
    assert got.keys() == expected.keys() and len(got) >= 4
    assert all(got[k] == pytest.approx(expected[k]) for k in got)
    assert change_points(spark.createDataFrame([], "group string, at long, value double")).count() == 0
