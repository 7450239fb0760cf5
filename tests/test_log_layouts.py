"""Streams over logs of any layout: part files, late partitions, replays and long batches."""

import os

import pytest
from pyspark.sql import functions as F

from changeflow.plans import erasure, replicas, snapshots
from changeflow.sources.records import change_records
from helpers import normalised, record

ONCE = {"availableNow": True}


def event(i, day=0):
    """A made-up insert for the test, appended ``day`` days after 1970."""
    text = '{"payload":{"op":"c","ts_ms":%d,"after":{"id":%d},"source":{"ts_ms":%d,"lsn":%d,"schema":"s","table":"t"}}}'
    return record(text % (i + 1, i, i + 1, i), offset=i, ts_ms=day * 86_400_000)


@pytest.mark.parametrize("rewrite", [replicas.latest_records, lambda log: erasure.erase_rows(log, log.sparkSession.range(5))])
def test_rewriting_a_log_groups_no_values(spark, sf001, rewrite):
    """A task that groups whole values holds all those of its well compressed file at once."""
    plan = rewrite(change_records(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "value#" in line]


def test_stored_tables_are_the_same_after_a_rerun(spark, sf001, workdir):
    for query in (replicas.current_state_replica, replicas.scd2_customer_history, replicas.compact_topic):
        path = f"{workdir}/{query.__name__}"
        first = normalised(query(spark, sf001, path=path).collect())
        assert normalised(query(spark, sf001, path=path).collect()) == first
        rows = replicas.stored_replica(spark, path).read(spark).where("is_set") if query is replicas.current_state_replica else spark.read.parquet(path)
        assert rows.count() == len(first)


def test_no_captured_table_gives_no_records(spark, sf001):
    assert snapshots.capture_to_topics(spark, sf001, include=["nowhere"]).count() == 0
    assert snapshots.capture_to_topics(spark, sf001, include=["archive"]).select(F.count("*")).first()[0] == 0
