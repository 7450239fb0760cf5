"""Sink and source wiring: required arguments, targets, document ids and transports."""

import pytest
from pyspark.sql import functions as F

from changeflow.sources.records import change_stream_source


def test_kafka_transport_asks_spark_for_the_kafka_source(spark):
    with pytest.raises(Exception, match="(?i)kafka"):
        change_stream_source(spark, "broker:9092", ["shopdb.inventory.customers"], transport="kafka")


def test_topic_filter_reaches_the_stream(spark, sf001, capsys):
    stream = change_stream_source(spark, sf001, ["shopdb.inventory.stock"], files="change_records.parquet")
    assert stream.isStreaming
    stream.select(F.col("topic")).explain(extended=True)
    assert "shopdb.inventory.stock" in capsys.readouterr().out
