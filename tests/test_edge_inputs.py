"""Inputs that stored tables rarely hold: empty topics, clashing names, reruns.  All rows are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from kerf.operators import envelopes as E
from kerf.operators import flat as FL
from kerf.plans import documents, loads
from kerf.sinks.documents import write_documents
from kerf.streaming import jobs as J
from kerf.streaming.sinks import JsonLinesRowWriter, read_row_files
from kerf.streaming.topics import RECORD_SCHEMA, read_record_files


def lines(spark, *values):
    return spark.createDataFrame([("p", i, dt.date(2026, 3, 1), v) for i, v in enumerate(values)],
                                 "path string, line_no long, dt date, value string")


def test_names_that_differ_by_case_or_equal_a_key(spark):
    df = FL.flatten_discovered(lines(spark, '{"path":"x","RowsData":[{"Note":"a","note":"b","it\'s":"c"}]}'))
    assert df.columns == ["path", "line_no", "item_pos", "path_2", "Note", "note_2", "it's"]
    assert [tuple(r) for r in df.select("path", "path_2", "Note", "note_2").collect()] == [("p", "x", "a", "b")]


def test_segments_keep_nested_order(spark):
    value = '{"o":{"b":1,"a":{"d":"[","c":[{"z":1,"y":null}]}},"s":"{\\"k","n":null,"RowsData":[{"q":{"b":1,"a":2}}]}'
    segs = [r.seg for r in E.envelope_segments(lines(spark, value)).orderBy("seg_pos").collect()]
    assert segs == [value.split(',"RowsData"')[0] + "}", "{}", '{"q":{"b":1,"a":2}}']


def test_body_keeps_its_id_and_reruns_replace(spark, scratch):
    bodies = [(1, '{"_id":"x","a":1}'), (2, "nope"), (3, "{}")]
    spark.createDataFrame(bodies, "doc_no long, body string").write.parquet(f"{scratch}/doc_texts.parquet")
    for _ in range(2):
        rows = documents.documents_batch_write(spark, scratch, f"{scratch}/docs").collect()
        assert {r.doc_no: json.loads(r.doc) for r in rows} == {1: {"_id": "x", "a": 1}, 3: {}} and len(rows) == 2
        rows = documents.documents_to_json_lines(spark, scratch, f"{scratch}/lines").collect()
        assert {r._id: json.loads(r.doc) for r in rows} == {1: {"a": 1}, 3: {}} and len(rows) == 2


def test_streams_over_an_empty_topic(spark, scratch):
    spark.createDataFrame([], RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic")
    records = read_record_files(spark, f"{scratch}/topic")
    store = J.DocumentStore(f"{scratch}/a", f"{scratch}/ck_a")
    assert J.topic_to_documents(records, store).count() == 0
    assert tuple(J.count_messages(records, store).first()) == (0, 0, 0, 0)
    table = J.EnvelopeTable(f"{scratch}/b", f"{scratch}/ck_b")
    assert J.envelopes_to_table(records, table, ["MachineID"], ["Program"]).count() == table.bad(spark).count() == 0
    assert J.append_messages_to_files(records, f"{scratch}/c", f"{scratch}/ck_c").count() == 0
    assert J.show_batches(records, f"{scratch}/ck_d", keep=f"{scratch}/d").count() == 0
    assert J.custom_row_sink(records, f"{scratch}/e", f"{scratch}/ck_e").count() == 0


def test_last_report_counts_stored_documents_and_other_stores_get_them(spark, scratch):
    row = (b"k", b'{"a":1}', "mc.telemetry", 0, 1, dt.datetime(2026, 3, 1), 0)
    spark.createDataFrame([row, row, (*row[:4], 2, *row[5:])], RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic")
    records = read_record_files(spark, f"{scratch}/topic")
    for _ in range(2):  # the second store stands for a new process on the same checkpoint
        said = []
        store = J.DocumentStore(f"{scratch}/a", f"{scratch}/ck", deliver=lambda docs: write_documents(
            docs, f"{scratch}/orc", fmt="orc", schema="a int"))
        assert J.topic_to_documents(records, store, report=said.append).count() == 2
        assert said[-1].endswith("documents=2 bad=0")
    assert sorted((r._id, r.a) for r in spark.read.orc(f"{scratch}/orc").collect()) == [("mc.telemetry-0-1", 1), ("mc.telemetry-0-2", 1)]


def test_row_files_of_a_retried_epoch_replace_the_first_ones(spark, scratch):
    for n_partitions in (3, 1):
        writer = JsonLinesRowWriter(f"file:{scratch}/rows")
        for partition in range(n_partitions):
            writer.open(partition, 0)
            for i in range(partition, 6, n_partitions):
                writer.process(spark.range(i, i + 1).first())
            writer.close(None)
    assert sorted(r.id for r in read_row_files(spark, f"{scratch}/rows", "id long").collect()) == list(range(6))


def test_daily_load_takes_only_changed_days(spark, odd, scratch):
    value = '{"MachineID":"A","RowsData":[{"Program":"P"}]}'
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    spark.read.parquet(f"{odd}/field_lists.parquet").write.parquet(f"{scratch}/field_lists.parquet")
    logs = f"{scratch}/log_lines.parquet"

    def land(day, line_no):
        lines(spark, value).withColumns({"dt": F.lit(day), "line_no": F.lit(line_no).cast("long"), "path": F.lit(str(day))}).write.mode("append").parquet(logs)

    def loads_per_day():
        ledger = spark.read.parquet(f"{scratch}/daily/loaded")
        return [ledger.where(F.col("dt") == day).count() for day in days]

    land(days[0], 1), land(days[1], 1)
    for expected, rows in (([1, 1], 2), ([1, 1], 2), ([1, 2], 3)):
        if rows == 3:
            land(days[1], 2)
        assert loads.daily_log_load(spark, scratch, f"{scratch}/daily").count() == rows
        assert loads_per_day() == expected
