"""Call records, documents and broker-record jobs against Python models."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import lenient_json as LJ
from kerf.operators import calls as C
from kerf.operators import documents as D
from kerf.operators import messages as M
from kerf.plans import calls, documents, topics

NAMES = ["callId", "oCallId", "callTime", "duration", "calltype", "swId"]


# ------------------------------------------------------------ call records


def test_call_records_small(spark):
    # Call legs made up for the test, plus short, long, null-element and null arrays.
    rows = [
        ("f1", 1, ["7700123401", "0", "2026-03-04 06:07:08", "35", "3", "44"]),
        ("f1", 2, ["7700123401", "0", "2026-03-04 06:07:08", "36", "4", "44"]),
        ("f1", 2, ["7700123401", "0", "2026-03-04 06:07:08", "36", "4", "44"]),
        ("f1", 3, [" 7700123402", "0"]),
        ("f1", 4, ["1", "2", "3", "4", "5", "6", "7"]),
        ("f1", 5, ["1", None, "3", "4", "5", "6"]),
        ("f1", 6, None),
    ]
    df = spark.createDataFrame(rows, "source string, line_no long, fields array<string>")
    named = {r.line_no: tuple(r)[2:] for r in C.name_positions(df, NAMES).collect()}
    assert named == {
        1: ("7700123401", "0", "2026-03-04 06:07:08", "35", "3", "44"),
        2: ("7700123401", "0", "2026-03-04 06:07:08", "36", "4", "44"),
        3: (" 7700123402", "0", None, None, None, None),
        5: ("1", None, "3", "4", "5", "6"),
    }
    bad = {r.line_no: (r.n_fields, r.reason) for r in C.quarantine_bad_records(df, NAMES).collect()}
    assert set(bad) == {4, 6} and bad[4][0] == 7 and bad[6][0] is None and all(b[1] for b in bad.values())
    prof = {(r.n_fields, r.has_null): r.n_records for r in C.arity_profile(df).collect()}
    assert prof == {(6, False): 2, (2, False): 1, (7, False): 1, (6, True): 1, (None, None): 1}


def test_call_record_jobs_on_odd(spark, odd):
    raw = spark.read.parquet(f"{odd}/call_records.parquet").collect()
    recs = {(r.source, r.line_no): r.fields for r in raw}
    good = {k: v for k, v in recs.items() if v is not None and len(v) <= 6}
    named = {(r.source, r.line_no): tuple(r)[2:] for r in calls.call_records_to_table(spark, odd).collect()}
    assert named == {k: tuple(v + [None] * (6 - len(v))) for k, v in good.items()}
    bad = {(r.source, r.line_no) for r in calls.quarantine_bad_call_records(spark, odd).collect()}
    assert bad == set(recs) - set(good)
    assert calls.dedupe_call_records(spark, odd).count() == len(recs)


# --------------------------------------------------------------- documents


# Hand-typed and malformed document bodies, made up for the tests.
BODIES = [
    (1, "{probe: 7}"), (2, "{probe: 70}"), (3, '{"a":1,"b":{"c":[1,2]},"n":null}'),
    (4, '{"log_time":"old","x":{"log_time":5}}'), (5, "{}"), (6, "[1]"), (7, "nope"), (8, None),
    (9, ""), (10, "{'single': 1}"), (11, '{"a":1,"a":2}'), (12, '{"a":{"b":1,"b":2}}'),
    (13, '{"a":1} extra'), (14, '{"t":"caf\\u00e9","u":"☕"}'), (15, '{"big":123456789012345678901}'),
    (16, '{"x":NaN}'), (17, '{"x":-Infinity}'), (18, '{"x":012}'), (19, ' {a: [1, {b: "c"}]} '),
]


@pytest.fixture(scope="module")
def bodies(spark):
    return spark.createDataFrame(BODIES, "doc_no long, body string")


def model_doc(body):
    if body is None:
        return None
    try:
        v = LJ.loads(body)
    except (LJ.Bad, ValueError):
        return None
    return v if isinstance(v, dict) else None


def test_parse_documents_small(bodies):
    got = {r.doc_no: (json.loads(r.j) if r.j else None, r.reason)
           for r in D.parse_documents(bodies, "body").select("doc_no", F.to_json("doc").alias("j"), "reason").collect()}
    for n, body in BODIES:
        want = model_doc(body)
        assert got[n][0] == want, body
        assert (got[n][1] is None) == (want is not None)
    assert got[1][0] == {"probe": 7}


def test_stamp_documents_small(spark, bodies):
    clock = F.to_timestamp(F.lit("2026-04-01 00:00:00"))
    p = D.parse_documents(bodies, "body").where(F.col("doc").isNotNull())
    rows = {r.doc_no: r for r in p.select("doc_no", F.inline(F.array(D.stamp(F.col("doc"), clock)))).collect()}
    assert rows[4].replaced is True and json.loads(rows[4].doc) == {"x": {"log_time": 5}}
    assert rows[5].replaced is False and json.loads(rows[5].doc) == {}
    assert all(str(r.log_time) == "2026-04-01 00:00:00" for r in rows.values())


def test_document_jobs_on_odd(spark, odd, scratch):
    raw = {r.doc_no: r.body for r in spark.read.parquet(f"{odd}/doc_texts.parquet").collect()}
    want = {n: model_doc(b) for n, b in raw.items()}
    want = {n: d for n, d in want.items() if d is not None}
    stored = {r.doc_no: json.loads(r.doc)
              for r in documents.documents_batch_write(spark, odd, f"{scratch}/coll").collect()}
    assert stored == want
    stamped = {r.doc_no: r for r in documents.stamp_documents(spark, odd).collect()}
    assert set(stamped) == set(want)
    for n, d in want.items():
        assert stamped[n].replaced == ("log_time" in d)
        assert json.loads(stamped[n].doc) == {k: v for k, v in d.items() if k != "log_time"}
    lines = {r._id: r for r in documents.documents_to_json_lines(spark, odd, f"{scratch}/lines").collect()}
    assert set(lines) == set(want)
    assert all(str(r.log_time) == "2026-04-01 00:00:00" for r in lines.values())
    text = spark.read.text(f"{scratch}/lines").collect()
    first = json.loads(text[0].value)
    assert first["log_time"] == {"$date": "2026-04-01T00:00:00.000Z"} and "_id" in first


# ------------------------------------------------------------- broker records


def test_decode_replaces_ill_formed_bytes(spark):
    rows = [(b"k", b"ok \xc3\xa9"), (None, b"\xff\xfe"), (b"\xe2\x82", None), (b"x", b"a\xf0\x80\x80z")]
    df = spark.createDataFrame(
        [(k, v, "t", 0, i, None, 0) for i, (k, v) in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    got = {r.offset: (r.key, r.value, r.value_ok) for r in M.decode_messages(df).collect()}
    for i, (k, v) in enumerate(rows):
        wk = k.decode("utf-8", "replace") if k is not None else None
        wv = v.decode("utf-8", "replace") if v is not None else None
        ok = None if v is None else (wv == v.decode("utf-8", "ignore") and "�" not in wv)
        assert got[i] == (wk, wv, ok)
    assert got[1][1] == "��"


def telemetry_model(odd_rows):
    """Distinct telemetry records: good documents and bad ones."""
    recs = {}
    for r in odd_rows:
        if r.topic == "mc.telemetry":
            recs[(r.topic, r.partition, r.offset)] = r.value
    good, bad = {}, set()
    for k, v in recs.items():
        doc = None
        if v is not None:
            try:
                doc = model_doc(bytes(v).decode("utf-8"))
            except UnicodeDecodeError:
                doc = None
        if doc is None:
            bad.add(k)
        else:
            good[k] = doc
    return good, bad


def test_telemetry_jobs_on_odd(spark, odd):
    rows = spark.read.parquet(f"{odd}/topic_messages.parquet").collect()
    good, bad = telemetry_model(rows)
    fields = {(r.partition, r.offset): r for r in topics.parse_documents(spark, odd).collect()}
    assert set(fields) == {(p, o) for (_, p, o) in good}
    for (_, p, o), d in good.items():
        f = fields[(p, o)]
        rd = d.get("readings") if isinstance(d.get("readings"), dict) else {}
        gas = rd.get("gas") if isinstance(rd.get("gas"), dict) else {}
        rpm = rd.get("rpm")
        kpa = gas.get("kPa")
        assert f.machine == (d["machine"] if isinstance(d.get("machine"), str) else None)
        assert f.event == (d["event"] if isinstance(d.get("event"), str) else None)
        assert f.rpm == (rpm if isinstance(rpm, int) and not isinstance(rpm, bool) else None)
        want_kpa = float(kpa) if isinstance(kpa, (int, float)) and not isinstance(kpa, bool) else None
        assert f.gas_kpa == pytest.approx(want_kpa) if want_kpa is not None else f.gas_kpa is None
        assert f.n_load == (len(rd["load"]) if isinstance(rd.get("load"), list) else None)
        assert f.has_alarm == isinstance(d.get("alarm"), dict)
    q = {(r.topic, r.partition, r.offset) for r in topics.quarantine_bad_messages(spark, odd).collect()}
    assert q == bad


def test_partition_counts_on_odd(spark, odd):
    rows = spark.read.parquet(f"{odd}/topic_messages.parquet").collect()
    want = defaultdict(lambda: [0, set(), set(), set()])
    for r in rows:
        w = want[(r.topic, r.partition)]
        w[0] += 1
        w[1].add(r.offset)
        if r.key is None:
            w[2].add(r.offset)
        if r.value is None:
            w[3].add(r.offset)
    got = {(r.topic, r.partition): r for r in topics.message_counts_by_partition(spark, odd).collect()}
    assert set(got) == set(want)
    for k, (n, offs, nk, nv) in want.items():
        g = got[k]
        assert (g.n_rows, g.n_records, g.min_offset, g.max_offset, g.n_null_key, g.n_null_value) == (
            n, len(offs), min(offs), max(offs), len(nk), len(nv))
    assert topics.dedupe_redelivered_messages(spark, odd).count() == len({(r.topic, r.partition, r.offset) for r in rows})


def test_envelope_message_layouts_and_names(spark, odd):
    import line_rules as R
    rows = spark.read.parquet(f"{odd}/topic_messages.parquet").collect()
    recs = {(r.partition, r.offset): r.value for r in rows if r.topic == "mc.cutparam"}
    layouts, names, first = Counter(), Counter(), {}
    for v in recs.values():
        kind, p = "bad", None
        if v is not None:
            try:
                kind, p = R.parse_line(bytes(v).decode("utf-8"))
            except UnicodeDecodeError:
                kind = "bad"
        if kind != "good":
            layouts["bad"] += 1
            continue
        layouts[p["layout"]] += 1
        for i, k in enumerate(p["keys"]):
            if k != "RowsData":
                names[("envelope", k)] += 1
                first[("envelope", k)] = min(first.get(("envelope", k), i), i)
        seen = set()
        for it in p["items"]:
            for i, (k, _) in enumerate(it):
                first[("item", k)] = min(first.get(("item", k), i), i)
                seen.add(k)
        for k in seen:
            names[("item", k)] += 1
    assert {r.layout: r.n_records for r in topics.topic_layout_profile(spark, odd).collect()} == dict(layouts)
    got = {(r.source, r.name): (r.n_records, r.first_pos) for r in topics.topic_discover_columns(spark, odd).collect()}
    assert got == {k: (names[k], first[k]) for k in names}


def test_write_documents_typed_and_lines(spark, scratch):
    from kerf.sinks.documents import write_documents
    docs = spark.createDataFrame([('{"test":1}',), ('{"test":2,"x":"a"}',)], "doc string")
    write_documents(docs, f"{scratch}/typed", fmt="parquet", schema="test int, x string")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/typed").collect()) == [(1, None), (2, "a")]
    write_documents(docs, f"{scratch}/lines")
    assert sorted(json.loads(r.value)["test"] for r in spark.read.text(f"{scratch}/lines").collect()) == [1, 2]
    with pytest.raises(ValueError):
        write_documents(docs, f"{scratch}/x", fmt="parquet")


def test_batch_write_appends_to_existing_collection(spark, bodies, scratch):
    from kerf.plans.documents import write_collection
    first = write_collection(bodies, f"{scratch}/coll")
    second = write_collection(bodies, f"{scratch}/coll")
    assert first.written == first.stored == second.written == second.stored > 0
    assert first.bad.count() == len(BODIES) - first.written


def test_stamp_clock_is_utc_in_any_session_zone(spark, odd):
    import datetime as dt
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        row = documents.stamp_documents(spark, odd).select(F.unix_timestamp("log_time").alias("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.t == int(dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc).timestamp())
