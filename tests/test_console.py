"""The console job prints every insert, and only inserts, as (op, ts_ms, ts_s)."""

import os
import subprocess
import sys
import textwrap

from helpers import record, records_df

# A made-up customer change pair for the test.
INSERT = {"payload": {"before": None, "after": {"id": 204, "email": "mira@example.com"},
                      "op": "c", "ts_ms": 1741080600250}}
UPDATE = {"payload": {"before": {"id": 204}, "after": {"id": 204, "email": "mira@example.org"},
                      "op": "u", "ts_ms": 1741080661750}}

SCRIPT = textwrap.dedent("""
    import sys
    from pyspark.sql import SparkSession
    from changeflow.sources.records import change_stream_source
    from changeflow.streaming.pipelines import inserts_to_console
    from changeflow.streaming.sinks import run_to_completion

    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "2").getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    stream = change_stream_source(spark, sys.argv[1])
    run_to_completion(inserts_to_console(stream, trigger={"availableNow": True},
                                         checkpointLocation=sys.argv[2]))
""")


def test_console_prints_inserts_only(spark, workdir):
    log = os.path.join(workdir, "log")
    records_df(spark, [record(INSERT, offset=0), record(UPDATE, offset=1), record(None, offset=2)]) \
        .coalesce(1).write.parquet(log)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    out = subprocess.run([sys.executable, "-c", SCRIPT, log, os.path.join(workdir, "checkpoint")],
                         capture_output=True, text=True, timeout=300, env=env)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "|c|1741080600250|2025-03-04 09:30:00.25|" in out.stdout
    assert "1741080661750" not in out.stdout
