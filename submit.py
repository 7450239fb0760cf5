"""Run a continuous job over a change log with ``spark-submit submit.py JOB ...``.

Jobs:
  console   print every insert
  counts    store the number of inserts of each 10-second window, once it is closed
  times     store the time of every insert through a row writer on the executors
  inserts   store every insert
  archive   copy the topics, record by record, to a folder or to other brokers

``--source`` and ``--target`` are folders, or with ``--source-transport kafka``,
``--target-transport kafka`` or ``mongodb`` a list of brokers or a connection URI.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from changeflow.session import use_utc
from changeflow.sources.records import change_stream_source
from changeflow.streaming import pipelines
from changeflow.streaming.sinks import DocumentTarget, change_log_publish_sink, run_to_completion

JOBS = ["console", "counts", "times", "inserts", "archive"]


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source", required=True, help="folder of change records, or brokers")
    parser.add_argument("--source-transport", choices=["files", "kafka"], default="files")
    parser.add_argument("--topic", action="append", help="topic to read; may be given several times")
    parser.add_argument("--from-start", action="store_true", help="begin at the brokers' earliest records, not the next ones")
    parser.add_argument("--target", help="where results go; not for the console")
    parser.add_argument("--target-transport", choices=["files", "kafka", "mongodb"], default="files")
    parser.add_argument("--database", default="local")
    parser.add_argument("--collection", help="default: the job's name")
    parser.add_argument("--checkpoint", help="folder from which a restarted job goes on; only the console can do without")
    parser.add_argument("--once", action="store_true", help="handle what is there now, then stop")
    args = parser.parse_args(argv)
    if args.job != "console" and not (args.target and args.checkpoint):
        parser.error(f"{args.job} needs --target and --checkpoint")
    if args.job != "console" and args.target_transport not in {"archive": ("files", "kafka"), "times": ("files",)}.get(args.job, ("files", "mongodb")):
        parser.error(f"{args.job} can't write to {args.target_transport}")
    return args


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the job that the arguments describe."""
    use_utc(spark)
    options = {"startingOffsets": "earliest"} if args.source_transport == "kafka" and args.from_start else {}
    records = change_stream_source(spark, args.source, args.topic or ["shopdb.inventory.customers"], args.source_transport, **options)
    trigger = {"availableNow": True} if args.once else None
    if args.job == "console":
        return pipelines.inserts_to_console(records, trigger, **({"checkpointLocation": args.checkpoint} if args.checkpoint else {}))
    if args.job == "archive":
        return change_log_publish_sink(records, args.target, args.checkpoint, args.target_transport, trigger)
    target = DocumentTarget(args.target, args.database, args.collection or args.job, args.target_transport)
    if args.job == "times":
        return pipelines.insert_times_to_store(records, pipelines.time_document_writer(target.path), args.checkpoint, trigger)
    job = pipelines.insert_counts_to_store if args.job == "counts" else pipelines.inserts_to_store
    return job(records, target, args.checkpoint, trigger=trigger)


if __name__ == "__main__":
    run_to_completion(start(SparkSession.builder.appName("changeflow").getOrCreate(), arguments()))
