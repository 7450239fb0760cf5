"""Session helpers: UTC time zone and the shared work folder."""

from __future__ import annotations

import functools
import os
import uuid

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All change-log times are UTC; make Spark render and truncate them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir). Where
    nothing is configured, a new folder under ``/tmp`` of the cluster's default
    file system is registered, so later calls agree; on a cluster whose default
    is a machine's own disk that can't work, and the setting is asked for.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a SparkContext (e.g. Spark Connect) name the folder in their conf
        return spark.conf.get("spark.checkpoint.dir").rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    else:
        default = sc._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        if default.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(f"/tmp/changeflow-{uuid.uuid4().hex}")
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, name: str, path: str | None = None, by: Sequence[str] = (), gather: bool = True) -> DataFrame:
    """Write ``df`` as a table, replacing what ``path`` holds, and read it back.

    Without a path the table goes to a new folder of the shared folder. ``by``
    names the columns that make its folders; unless ``gather`` is false, rows of one
    folder are brought together first, which makes fewer files.
    """
    path = path or run_dir(df.sparkSession, name)
    rows = df.hint("rebalance", *by) if by and gather else df
    rows.write.mode("overwrite").partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def table_path(base: str, name: str) -> str:
    """Path of a parquet table ``name`` under the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def utc_query(fn):
    """Mark a query function: it runs with the session time zone set to UTC.

    Change-log times are UTC instants; hour and day truncation must not move
    with the caller's local zone.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        use_utc(spark)
        return fn(spark, *args, **kwargs)

    return run
