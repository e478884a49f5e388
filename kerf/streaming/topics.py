"""Streaming sources with the broker record schema.

On a cluster the source is Kafka (``format("kafka")``).  The same jobs run
on any streaming DataFrame with the Kafka record columns, for example a
folder of Parquet files written with that schema, which is how the jobs are
exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a Kafka source row.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

EARLIEST, LATEST = "earliest", "latest"


def read_topic(spark: SparkSession, servers: str, topics: str, starting: str = LATEST,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` (comma-separated) on the brokers ``servers``.

    ``starting`` is ``latest`` (only records arriving after the first start;
    the default) or ``earliest`` (replay the retained topic).  It applies to
    a query's first run only; a restart resumes from the checkpoint.  Extra
    ``options`` (security, ``maxOffsetsPerTrigger``...) pass through.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_record_files(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream a folder of Parquet files holding broker records.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; a
    restart with the same checkpoint skips files already committed.  A file
    source always starts from the earliest file.
    """
    return (spark.readStream.schema(RECORD_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
