"""Reading landed log files: partition pruning, name globs, line numbers."""

import os
import re

from pyspark.sql import functions as F

from kerf.plans.loads import logs_to_table_from_files
from kerf.sources.logs import glob_regex, read_log_lines

# Envelope lines written to files by the test; made up for the test.
DAY1 = [
    '{"MachineID":"M1","CutID":"C1","RowsData":[{"Program":"P1","ItemValue":"1.5","CompleteRate":"25"}]}',
    "",
    '{"RowsData":[{"Program":"P2","CompleteRate":"20"}],"MachineID":"M2","Status":"OK"}',
    '{"MachineID":"M3","RowsData":"oops"}',
]
DAY2 = ['{"MachineID":"M4","RowsData":[{"Program":"P4"},{"Program":"P5"}],"EndTime":"t"}']


def land(root):
    for day, name, lines in [("2026-03-01", "cutparam-00.log", DAY1), ("2026-03-02", "cutparam-01.log", DAY2),
                             ("2026-03-02", "notes.txt", ["x"]), ("2026-03-03", "cutparam-02.log", DAY2)]:
        os.makedirs(f"{root}/dt={day}", exist_ok=True)
        with open(f"{root}/dt={day}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_glob_regex():
    assert re.match(glob_regex("cutparam-*.log"), "cutparam-07.log")
    assert not re.match(glob_regex("cutparam-*.log"), "cutparam-07.log.gz")
    assert re.match(glob_regex("a?c"), "abc")


def test_read_lines_numbers_and_prunes(spark, scratch):
    land(scratch)
    df = read_log_lines(spark, scratch, "2026-03-01", "2026-03-02", "cutparam-*.log")
    rows = sorted((r.dt.isoformat(), os.path.basename(r.path), r.line_no, r.value) for r in df.collect())
    want = [("2026-03-01", "cutparam-00.log", i + 1, v) for i, v in enumerate(DAY1)]
    want += [("2026-03-02", "cutparam-01.log", 1, DAY2[0])]
    assert rows == sorted(want)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_line_numbers_survive_small_splits(spark, scratch):
    os.makedirs(f"{scratch}/dt=2026-03-01", exist_ok=True)
    with open(f"{scratch}/dt=2026-03-01/cutparam-00.log", "w") as fh:
        for i in range(1, 400):
            fh.write('{"n":%d}\n' % i)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        df = read_log_lines(spark, scratch)
        rows = df.select("line_no", F.get_json_object("value", "$.n").cast("long").alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 399 and all(r.line_no == r.n for r in rows)


def test_logs_to_table_from_files(spark, scratch):
    land(f"{scratch}/logs")
    table = logs_to_table_from_files(spark, f"{scratch}/logs", "2026-03-01", "2026-03-02",
                                     table="kerf_files_load", out_dir=f"{scratch}/out")
    got = sorted((os.path.basename(r.path), r.line_no, r.item_pos, r.MachineID, r.Status, r.Program)
                 for r in table.collect())
    assert got == [("cutparam-00.log", 1, 0, "M1", None, "P1"), ("cutparam-00.log", 3, 0, "M2", "OK", "P2"),
                   ("cutparam-01.log", 1, 0, "M4", None, "P4"), ("cutparam-01.log", 1, 1, "M4", None, "P5")]
    bad = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(os.path.basename(r.path), r.line_no) for r in bad] == [("cutparam-00.log", 4)]
    spark.sql("DROP TABLE kerf_files_load")
