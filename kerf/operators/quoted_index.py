"""Finding stored lines by a text that stands in double quotes, without reading all files.

The lines are stored once, together with an index that names the files in
which each quoted text occurs.  It holds a 64-bit hash per text and file and
is sorted by it, so a search reads a few row groups of the index and then
only the files it names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted_texts(line: Column) -> Column:
    """Every text directly between two double quotes of a line."""
    parts = F.split(line, '"', -1)
    return F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0)))


def store_lines(lines: DataFrame, folder: str, lines_per_file: int = 50_000) -> None:
    """Write ``lines`` (with a text column ``value``) and their index into the new ``folder``.

    Lines stay in the order of the input, so a file holds neighbours.
    """
    lines.write.option("maxRecordsPerFile", lines_per_file).parquet(f"{folder}/lines")
    stored = lines.sparkSession.read.parquet(f"{folder}/lines")
    texts = stored.select(F.col("_metadata.file_name").alias("file"), F.explode(F.array_distinct(quoted_texts(F.col("value")))).alias("text"))
    places = texts.select(F.xxhash64("text").alias("hash"), "file").distinct()
    places.repartitionByRange("hash").sortWithinPartitions("hash").write.parquet(f"{folder}/quoted")


def find_lines(spark: SparkSession, folder: str, wanted: Sequence[str], report: Callable[[str], None] = print) -> DataFrame:
    """The distinct stored lines that hold a ``wanted`` text in double quotes, once for each such text.

    Adds the column ``found``.  Reports how many of the files were read.
    Wanted texts must not hold a double quote themselves.
    """
    if any('"' in text for text in wanted):
        raise ValueError("a wanted text can't hold a double quote")
    stored = spark.read.parquet(f"{folder}/lines")
    texts = F.array(*[F.lit(text) for text in wanted]).cast("array<string>")
    hashes = [r.hash for r in spark.range(1).select(F.explode(texts).alias("text")).select(F.xxhash64("text").alias("hash")).collect()]
    files = [r.file for r in spark.read.parquet(f"{folder}/quoted").where(F.col("hash").isin(hashes)).select("file").distinct().collect()]
    report(f"{len(files)} of {len(stored.inputFiles())} files read")
    near = spark.read.schema(stored.schema).parquet(*[f"{folder}/lines/{file}" for file in files]) if files else stored.where(F.lit(False))
    return near.select("*", F.explode(F.array_intersect(texts, quoted_texts(F.col("value")))).alias("found")).distinct()
