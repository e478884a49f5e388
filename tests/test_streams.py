"""Stream jobs over small record files: batches, restarts and replays."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from kerf.streaming import jobs as J
from kerf.streaming.sinks import JsonLinesRowWriter
from kerf.streaming.topics import RECORD_SCHEMA, read_record_files

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

# Broker records written as three files (three micro-batches); the payloads
# are made up for the tests.  Offset 3 of partition 0 is redelivered in the
# third file, and offset 11 of the envelope topic is redelivered too.
FILES = [
    [
        (b"M1", b'{"machine":"M1","event":"CUT_START","readings":{"rpm":100,"load":[1,2],"gas":{"kPa":2.5}},"alarm":null}',
         "mc.telemetry", 0, 1),
        (b"M2", b"{machine: 'M2', seq: 3}", "mc.telemetry", 0, 2),
        (None, b'{"machine":"M3","log_time":"old","alarm":{"code":"E1"}}', "mc.telemetry", 0, 3),
        (b"M4", b"[1]", "mc.telemetry", 1, 1),
        (b"M5", None, "mc.telemetry", 1, 2),
    ],
    [
        (b"M6", b'{"machine":"M6","event":"\xff\xfe"}', "mc.telemetry", 1, 3),
        (b"M7", b'{"a":1,"a":2}', "mc.telemetry", 1, 4),
        (b"M8", b"{}", "mc.telemetry", 2, 1),
        (b"L1", b'{"MachineID":"L1","RowsData":[{"Program":"P","CompleteRate":"25"},{"Program":"Q","CompleteRate":"20"}]}',
         "mc.cutparam", 0, 10),
        (b"L2", b'{"RowsData":[{"Program":"R","CompleteRate":" 30 "}],"MachineID":"L2","CutID":"C2"}',
         "mc.cutparam", 0, 11),
    ],
    [
        (None, b'{"machine":"M3","log_time":"old","alarm":{"code":"E1"}}', "mc.telemetry", 0, 3),
        (b"L2", b'{"RowsData":[{"Program":"R","CompleteRate":" 30 "}],"MachineID":"L2","CutID":"C2"}',
         "mc.cutparam", 0, 11),
        (b"L3", b'{"MachineID":"L3","RowsData":"oops"}', "mc.cutparam", 1, 10),
        (b"L4", None, "mc.cutparam", 1, 11),
        (b"L5", b'{"MachineID":"L5","RowsData":[]}', "mc.cutparam", 1, 12),
    ],
]

GOOD_TELEMETRY = {(0, 1), (0, 2), (0, 3), (2, 1)}
BAD_TELEMETRY = {(1, 1), (1, 2), (1, 3), (1, 4)}


@pytest.fixture()
def landing(spark, scratch):
    folder = f"{scratch}/landing"
    for i, rows in enumerate(FILES):
        recs = [(k, v, t, p, o, T0 + dt.timedelta(minutes=i), 0) for k, v, t, p, o in rows]
        spark.createDataFrame(recs, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def store(scratch):
    return J.DocumentStore(f"{scratch}/records", f"{scratch}/ck")


def test_append_exactly_once(spark, landing, scratch):
    recs = read_record_files(spark, landing)
    out = J.append_messages_to_files(recs, f"{scratch}/out", f"{scratch}/ck", runs=2)
    assert out.count() == sum(len(f) for f in FILES)
    vals = {(r.topic, r.partition, r.offset, r.value) for r in out.collect()}
    assert ("mc.telemetry", 1, 3, '{"machine":"M6","event":"��"}') in vals
    assert ("mc.telemetry", 1, 2, None) in vals


def test_documents_stream_restart_and_counts(spark, landing, scratch):
    recs = read_record_files(spark, landing)
    s = store(scratch)
    docs = J.topic_to_documents(recs, s, report_every_s=1.0, report=lambda m: None)
    got = {(r.partition, r.offset): r for r in docs.collect()}
    assert set(got) == GOOD_TELEMETRY
    assert got[(0, 1)]._id == "mc.telemetry-0-1"
    assert json.loads(got[(0, 2)].doc) == {"machine": "M2", "seq": 3}
    assert json.loads(got[(0, 3)].doc) == {"machine": "M3", "alarm": {"code": "E1"}}
    assert len(s.totals) == 3
    # A restart from the same checkpoint finds nothing new.
    J.topic_to_documents(recs, s, report_every_s=1.0, report=lambda m: None)
    assert s.documents(spark).count() == len(GOOD_TELEMETRY)
    c = s.counts(spark).first()
    assert (c.n_rows, c.n_records, c.n_good, c.n_bad) == (9, 8, 4, 4)
    bad = {(r.partition, r.offset): r.reason for r in s.bad(spark).collect()}
    assert set(bad) == BAD_TELEMETRY and all(bad.values())


def test_replayed_batch_replaces_its_output(spark, landing, scratch):
    s = store(scratch)
    batch = spark.read.parquet(landing)
    write = J.documents_writer(s, clock=dt.datetime(2026, 4, 1))
    write(batch, 0)
    write(batch, 0)
    docs = s.documents(spark)
    assert docs.count() == len(GOOD_TELEMETRY)
    assert {str(r.log_time) for r in docs.collect()} == {"2026-04-01 00:00:00"}


def test_resume_equals_uninterrupted(spark, landing, scratch):
    recs = read_record_files(spark, landing)
    one = store(f"{scratch}/one")
    full = {(r._id, r.doc) for r in J.topic_to_documents(recs, one, report=lambda m: None).collect()}
    two = store(f"{scratch}/two")
    resumed = {(r._id, r.doc) for r in J.resume_documents_stream(recs, two, stop_after_batches=1).collect()}
    assert resumed == full


def test_envelope_stream_and_quarantine(spark, landing, scratch):
    recs = read_record_files(spark, landing)
    table = J.EnvelopeTable(f"{scratch}/rows", f"{scratch}/ck")
    rows = J.envelopes_to_table(recs, table, ["MachineID", "CutID"], ["Program", "CompleteRate"], runs=2)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(0, 10, 0, "L1", None, "P", "25"), (0, 10, 1, "L1", None, "Q", "20"),
                   (0, 11, 0, "L2", "C2", "R", " 30 ")]
    bad = {(r.partition, r.offset) for r in table.bad(spark).collect()}
    assert bad == {(1, 10), (1, 11)}
    above = J.EnvelopeTable(f"{scratch}/a_rows", f"{scratch}/a_ck")
    kept = J.envelopes_to_table(recs, above, ["MachineID"], ["CompleteRate"], keep_item=J.items_above())
    assert sorted((r.offset, r.item_pos) for r in kept.collect()) == [(10, 0), (11, 0)]


def test_console_and_row_sink(spark, landing, scratch):
    recs = read_record_files(spark, landing)
    shown = J.show_batches(recs, f"{scratch}/ck1", keep=f"{scratch}/shown")
    assert shown.count() == sum(len(f) for f in FILES)
    rows = J.custom_row_sink(recs, f"{scratch}/rows", f"{scratch}/ck2", writer=JsonLinesRowWriter(f"{scratch}/rows"))
    assert rows.count() == sum(len(f) for f in FILES)
    assert rows.where(F.col("key").isNull()).count() == 2


def test_running_count_from_committed_batches(spark, landing, scratch):
    import time
    from kerf.streaming.sinks import ProgressCounter
    recs = read_record_files(spark, landing)
    counter = ProgressCounter("appended-test")
    messages = []
    J.append_messages_to_files(recs, f"{scratch}/out", f"{scratch}/ck", runs=2, report_every_s=0.5,
                               report=messages.append, counter=counter)
    deadline = time.monotonic() + 30
    while counter.totals.get("rows", 0) < sum(len(f) for f in FILES) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert counter.totals["rows"] == sum(len(f) for f in FILES)
    assert messages


def test_console_sink_prints_every_batch(spark, landing, scratch):
    from kerf.streaming.sinks import to_console
    q = to_console(J.decoded(spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)),
                   checkpoint=f"{scratch}/ck", available_now=True)
    q.awaitTermination()
    assert q.exception() is None
    assert sum(p["numInputRows"] for p in q.recentProgress) == sum(len(f) for f in FILES)
