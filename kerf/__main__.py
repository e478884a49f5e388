"""Command-line entry point: ``python -m kerf <command> ...`` (or spark-submit).

Commands:

* ``console``   -- stream broker records and print each micro-batch's values
  as text, replaying from the earliest record; with ``--with-key``, keys and
  values of records arriving after the start.
* ``documents`` -- stream telemetry records into the document store with a
  running message count.
* ``load-logs`` -- flatten landed log files of a day range into a managed
  table, a CSV export and a quarantine folder.
* ``daily-load``-- load the stored log table one ``dt`` at a time into a
  ``dt``-partitioned table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from kerf.streaming import jobs, topics


def _records(spark: SparkSession, args) -> DataFrame:
    if args.files:
        return topics.read_record_files(spark, args.files, files_per_batch=args.files_per_batch)
    if not (args.servers and args.topic):
        raise SystemExit("give --servers and --topic, or --files")
    return topics.read_topic(spark, args.servers, args.topic, starting=args.starting)


def _stream_args(p: argparse.ArgumentParser, starting: str | None) -> None:
    p.add_argument("--servers", help="comma-separated broker list")
    p.add_argument("--topic", help="topic (or comma-separated topics) to subscribe to")
    p.add_argument("--starting", default=starting, choices=[topics.EARLIEST, topics.LATEST],
                   help="first run's start position (a restart resumes from the checkpoint)")
    p.add_argument("--files", help="folder of record files instead of a broker")
    p.add_argument("--files-per-batch", type=int, default=1)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--once", action="store_true", help="process what is available, then stop")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="kerf", description=__doc__.split("\n\n")[0])
    sub = top.add_subparsers(dest="command", required=True)

    c = sub.add_parser("console", help="print every micro-batch of decoded records")
    _stream_args(c, None)
    c.add_argument("--with-key", action="store_true")
    c.add_argument("--rows", type=int, default=20)
    c.add_argument("--interval", default=None, help="processing-time trigger, e.g. '5 seconds'")

    d = sub.add_parser("documents", help="store telemetry records as stamped documents")
    _stream_args(d, topics.EARLIEST)
    d.add_argument("--folder", required=True, help="document store folder")
    d.add_argument("--report-every", type=float, default=60.0)

    lg = sub.add_parser("load-logs", help="flatten landed log files into a table, CSV and quarantine")
    lg.add_argument("--root", required=True, help="folder holding dt=YYYY-MM-DD/ sub-folders")
    lg.add_argument("--start")
    lg.add_argument("--end")
    lg.add_argument("--glob", default="cutparam-*.log")
    lg.add_argument("--table", required=True)
    lg.add_argument("--out", required=True, help="new folder for the CSV export and quarantine")

    dl = sub.add_parser("daily-load", help="load the stored log table one dt at a time")
    dl.add_argument("--tables", required=True, help="folder holding log_lines.parquet and field_lists.parquet")
    dl.add_argument("--root", required=True, help="folder of the partitioned table, quarantine and ledger")
    return top


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"kerf-{args.command}").getOrCreate()
    if args.command == "console" and args.starting is None:
        # The value replay starts from the earliest record; the key-and-value
        # view shows only records that arrive after it starts.
        args.starting = topics.LATEST if args.with_key else topics.EARLIEST
    if args.command == "console":
        cols = ("topic", "partition", "offset", "key", "value") if args.with_key else (
            "topic", "partition", "offset", "value")
        jobs.show_batches(_records(spark, args), args.checkpoint, cols, rows=args.rows,
                          available_now=args.once, interval=args.interval)
    elif args.command == "documents":
        store = jobs.DocumentStore(args.folder, args.checkpoint)
        if args.once:
            jobs.topic_to_documents(_records(spark, args), store, report_every_s=args.report_every)
        else:
            q = jobs.start_documents_stream(_records(spark, args), store, available_now=False)
            jobs.await_with_reports(q, args.report_every,
                                    lambda: print("messages={} good={} bad={}".format(*store.running())))
    elif args.command == "load-logs":
        from kerf.plans.loads import logs_to_table_from_files
        df = logs_to_table_from_files(spark, args.root, args.start, args.end, table=args.table,
                                      out_dir=args.out, name_glob=args.glob)
        print(f"table {args.table}: {df.count()} rows")
    elif args.command == "daily-load":
        from kerf.plans.loads import daily_log_load
        df = daily_log_load(spark, args.tables, root=args.root)
        print(f"{args.root}/table: {df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
