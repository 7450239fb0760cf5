"""Change-log and table-copy sources, batch and streaming.

The change log is a set of transport records (``key, value, topic,
partition, offset, timestamp, timestampType``). Two transports give them:

* ``files``: a Parquet folder (or file) holding such records, the tested path.
  Partitioning the stored log by ``topic`` lets a topic filter prune files.
* ``kafka``: Spark's Kafka source; this only chooses the format and options.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.schemas import RECORD_SCHEMA
from changeflow.session import table_path, write_table


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def change_records(spark: SparkSession, base: str) -> DataFrame:
    """The stored change log (``change_records``) under ``base``, as a batch."""
    return read_table(spark, base, "change_records")


def change_records_stream(spark: SparkSession, base: str, topics: Sequence[str] | None = None, **options):
    """The stored change log under ``base`` as a file stream (see :func:`change_stream_source`)."""
    # as a pattern, the path gives the rows of a single file and those of a folder of part files
    return change_stream_source(spark, table_path(base, "change_record[s]"), topics, **options)


def with_places(recs: DataFrame) -> DataFrame:
    """Stored records with the file they are in and their place in it, as ``_file`` and ``_row``.

    These name one row even where a log holds a record twice. Records that don't
    come straight from files are stored first.
    """
    def placed(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))

    try:
        return placed(recs)
    except AnalysisException:
        return placed(write_table(recs, "records"))


def rows_at(placed: DataFrame, chosen: DataFrame) -> DataFrame:
    """The records of :func:`with_places` that the narrow table ``chosen`` names, with its further columns.

    The records are shuffled once and neither sorted nor grouped before that, as a
    task that reads a well compressed file would have to hold all its values.
    """
    place = ["_file", "_row"]
    return placed.join(chosen.hint("shuffle_hash"), place).drop(*place)


def _topic_filter(df: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    return df if not topics else df.where(F.col("topic").isin(*topics))


def change_stream_source(
    spark: SparkSession,
    path_or_servers: str,
    topics: Sequence[str] | None = None,
    transport: str = "files",
    files: str | None = None,
    **options,
):
    """Subscribe to change-log topics; yields transport records without end.

    With ``transport="files"`` new Parquet files in the folder
    ``path_or_servers`` are picked up as they arrive; ``files`` is a glob that
    selects the log's files in a shared folder, and ``maxFilesPerTrigger`` and
    the like pass through. With ``transport="kafka"`` it names the bootstrap
    servers and the topics are subscribed to; ``startingOffsets`` and other
    options pass through.
    """
    if transport == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", path_or_servers)
        reader = reader.option("subscribe", ",".join(topics or []))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files:
        reader = reader.option("pathGlobFilter", files)
    for k, v in options.items():
        reader = reader.option(k, v)
    return _topic_filter(reader.parquet(path_or_servers), topics)
