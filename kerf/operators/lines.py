"""Line-level work on landed log lines: repeats, numbering, re-sent text.

A log line is identified by ``(path, line_no)``; rows sharing both are
copies of the same line (a file landed twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerf.functions.text import is_blank

LINE_KEY = ["path", "line_no"]

# Lines per numbering block: a window task never holds more than this many
# lines, however large a single file grows.
NUMBERING_BLOCK = 1 << 20


def dedupe_lines(lines: DataFrame, key=LINE_KEY) -> DataFrame:
    """One row per line identity.

    Rows sharing ``key`` are whole copies, so removing identical rows keeps
    exactly one per identity.  Grouping on every column needs no aggregate
    buffer, so Spark plans a hash aggregate with a partial (map-side) step:
    a file landed many times ships each line once per map task, and no
    input is sorted.
    """
    return lines.distinct()


def number_records(lines: DataFrame, block: int = NUMBERING_BLOCK) -> DataFrame:
    """Dense zero-based record number of every distinct line within its file.

    ``record_no`` counts the distinct lines of the same path with a smaller
    ``line_no``.  A plain ``row_number()`` over ``partitionBy(path)`` would
    sort a whole file in one task; instead lines are cut into fixed
    ``line_no`` blocks, blocks are counted, a running sum over the (small)
    per-file block counts gives each block's first number, and rows are
    numbered inside their block only.
    """
    d = (lines.select("path", "line_no").dropDuplicates(LINE_KEY)
         .withColumn("_blk", F.floor(F.col("line_no") / F.lit(block))))
    counts = d.groupBy("path", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("path", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("path", "_blk").orderBy("line_no")
    return (d.join(offsets, ["path", "_blk"])
            .select("path", "line_no",
                    (F.col("_off") + F.row_number().over(inner) - 1).cast("bigint").alias("record_no")))


def dedupe_resent_envelopes(lines: DataFrame) -> DataFrame:
    """Each distinct non-blank line text with its first occurrence.

    Returns ``path`` and ``line_no`` of the first line carrying the text
    (smallest path in code-point order, then smallest ``line_no``), the text
    and ``n_copies``, the number of distinct lines carrying it.  Texts are
    compared exactly; string order in Spark is UTF-8 byte order, which is
    code-point order.  Both steps are partial aggregates, so a text repeated
    on a huge number of lines is combined map-side before each shuffle.
    """
    per_line = (lines.where(~is_blank(F.col("value")))
                .select("value", "path", "line_no").dropDuplicates(["value", "path", "line_no"]))
    firsts = per_line.groupBy("value").agg(
        F.min(F.struct("path", "line_no")).alias("_first"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return firsts.select(F.col("_first.path").alias("path"), F.col("_first.line_no").alias("line_no"),
                         "value", "n_copies")


def number_file_lines(text: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based position within its file) to raw text lines.

    ``text`` comes from a text scan with a ``path`` column, before any
    shuffle.  A scan task reads each file chunk in order, so inside a chunk
    ``monotonically_increasing_id`` increases by one per line.  Chunks are
    counted (one small row per chunk), a running sum over each file's
    chunks gives every chunk its first line number, and rows add their
    offset inside the chunk -- no task ever holds a whole file.  Ids depend
    only on the scan's partitioning, so a recomputed task gets the same
    numbers.
    """
    t = text.withColumn("_chunk", F.col("_metadata.file_block_start")).withColumn(
        "_id", F.monotonically_increasing_id())
    chunks = t.groupBy("path", "_chunk").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = chunks.select("path", "_chunk", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (t.join(starts, ["path", "_chunk"])
            .withColumn("line_no", (F.col("_start") + F.col("_id") - F.col("_first") + 1).cast("bigint"))
            .drop("_chunk", "_id", "_first", "_start"))


def number_rows(df: DataFrame, order: list, name: str = "row_pos") -> DataFrame:
    """Add ``name``, each row's 0-based position in ``order`` (a unique key).

    A global ``row_number()`` would sort everything in one task.  Instead the
    input is checkpointed to the shared folder (so the range sampling does
    not recompute it), range-partitioned on the key (a hot file or value is
    split across tasks), sorted inside each range, and checkpointed again so
    row ids stay fixed if a task is retried.  Per-range counts --
    one row per partition, a proven small bound -- give each range's first
    position, which is broadcast back.
    """
    from kerf.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    cols = df.columns
    # Materialize the input once: range partitioning samples its input in a
    # separate job, which would otherwise run the whole upstream (a JSON
    # parse of every line) a second time.
    base = df.checkpoint(eager=True)
    ranged = (base.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).orderBy("_pid").collect()
    offsets, total = [], 0
    for r in counts:
        offsets.append((r["_pid"], total))
        total += r["_n"]
    off = spark.createDataFrame(offsets, "_pid int, _off bigint")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranged.join(F.broadcast(off), "_pid").select((F.col("_off") + local).alias(name), *cols)


def number_in_source_order(rows: DataFrame, name: str = "row_pos", block: int = 1 << 16) -> DataFrame:
    """Sort item rows by (path, line_no, item_pos) and add ``name``, each row's 0-based position.

    Rows are counted per file and block of ``line_no`` first; running sums of
    these counts, one row per file and then per block, give each block its
    first position, and rows are numbered inside their block only.  Nothing
    is stored on the way: the counting pass reads no more than it needs.
    """
    keyed = rows.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block)))
    counts = keyed.groupBy("path", "_blk").agg(F.count("*").alias("_n"))
    earlier = (Window.unboundedPreceding, -1)
    files = counts.groupBy("path").agg(F.sum("_n").alias("_n")).select(
        "path", F.coalesce(F.sum("_n").over(Window.orderBy("path").rowsBetween(*earlier)), F.lit(0)).alias("_file"))
    blocks = counts.select("path", "_blk", F.coalesce(F.sum("_n").over(Window.partitionBy("path").orderBy("_blk").rowsBetween(*earlier)), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy("path", "_blk").orderBy("line_no", "item_pos"))
    return (keyed.withColumn("_own", inside).join(blocks.join(files, "path"), ["path", "_blk"])
            .select((F.col("_file") + F.col("_first") + F.col("_own") - 1).alias(name), *rows.columns).orderBy(name))
