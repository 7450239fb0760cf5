"""Jobs started from the command line, and the options that brokers and document stores are given."""

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest

import submit
from changeflow.sources.records import change_stream_source
from helpers import record, records_df

# A made-up customer row for the test.
INSERT = {"payload": {"before": None, "after": {"id": 204, "email": "mira@example.com"}, "op": "c", "ts_ms": 1741080600250}}
TOPIC = "shopdb.inventory.customers"


class Recorder:
    """Stands in for Spark's readers and writers and notes the calls made on them."""

    def __init__(self):
        self.calls, self.isStreaming = {}, True

    def __getattr__(self, name):
        if name in ("readStream", "writeStream"):
            return self

        def call(*args, **kwargs):
            self.calls.update({args[0]: args[1]} if name == "option" else {name: args or kwargs})
            return self
        return call


@pytest.fixture
def log(spark, sf001, workdir):
    spark.read.parquet(f"{sf001}/change_records.parquet").write.parquet(f"{workdir}/log")
    return f"{workdir}/log"


def test_submitted_console_job_prints_inserts(spark, workdir):
    records_df(spark, [record(INSERT)]).write.parquet(f"{workdir}/log")
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    out = subprocess.run([sys.executable, submit.__file__, "console", "--source", f"{workdir}/log", "--once"], capture_output=True, text=True, timeout=300, env=env)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "|c|1741080600250|2025-03-04 09:30:00.25|" in out.stdout


@pytest.mark.parametrize("args", [["counts"], ["counts", "--target", "x"], ["archive", "--target", "x", "--checkpoint", "y", "--target-transport", "mongodb"],
                                  ["times", "--target", "x", "--checkpoint", "y", "--target-transport", "kafka"]])
def test_incomplete_or_unfit_arguments_are_rejected(args):
    with pytest.raises(SystemExit):
        submit.arguments([*args, "--source", "log"])


def test_broker_options_of_the_source():
    reader = Recorder()
    change_stream_source(SimpleNamespace(readStream=reader), "one:9092,two:9092", [TOPIC, "other"], "kafka", startingOffsets="earliest")
    assert reader.calls == {"format": ("kafka",), "kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": f"{TOPIC},other", "startingOffsets": "earliest", "load": {}}
