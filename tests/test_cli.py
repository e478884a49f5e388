"""The command-line entry point, run in-process on small inputs."""

import datetime as dt
import os

from kerf.__main__ import main, parser
from kerf.streaming.topics import RECORD_SCHEMA


def test_parser_defaults():
    args = parser().parse_args(["console", "--servers", "b:9092", "--topic", "t", "--checkpoint", "c"])
    assert args.starting is None and not args.once
    args = parser().parse_args(["documents", "--files", "f", "--checkpoint", "c", "--folder", "d"])
    assert args.starting == "earliest"


def test_console_and_documents_commands(spark, scratch, capsys):
    # Two records made up for the test: one document, one malformed value.
    recs = [(b"M1", b'{machine: "M1", event: "IDLE"}', "mc.telemetry", 0, 1, dt.datetime(2026, 3, 1), 0),
            (b"M2", b"{", "mc.telemetry", 0, 2, dt.datetime(2026, 3, 1), 0)]
    spark.createDataFrame(recs, RECORD_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in")
    assert main(["console", "--files", f"{scratch}/in", "--checkpoint", f"{scratch}/c1", "--once",
                 "--with-key"], spark) == 0
    out = capsys.readouterr().out
    assert "-------- batch 0" in out
    assert main(["documents", "--files", f"{scratch}/in", "--checkpoint", f"{scratch}/c2", "--once",
                 "--folder", f"{scratch}/docs", "--report-every", "1"], spark) == 0
    rows = spark.read.parquet(f"{scratch}/docs").where("kind = 'doc'").collect()
    assert [r._id for r in rows] == ["mc.telemetry-0-1"]


def test_load_logs_command(spark, scratch, capsys):
    os.makedirs(f"{scratch}/logs/dt=2026-03-01")
    with open(f"{scratch}/logs/dt=2026-03-01/cutparam-00.log", "w") as fh:
        fh.write('{"MachineID":"M1","RowsData":[{"Program":"P1"},{"Program":"P2"}]}\n')
    assert main(["load-logs", "--root", f"{scratch}/logs", "--table", "kerf_cli_load",
                 "--out", f"{scratch}/out"], spark) == 0
    assert "kerf_cli_load: 2 rows" in capsys.readouterr().out
    spark.sql("DROP TABLE kerf_cli_load")
