"""Property tests: decoding undoes encoding for arbitrary customer rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.plans.fields import customer_row_images, encode_customer_events

TEXT = st.one_of(st.none(), st.text(max_size=12))
ROW = st.tuples(st.integers(min_value=-(2**62), max_value=2**62), TEXT, TEXT, TEXT, TEXT)
EVENT = st.tuples(st.sampled_from(["c", "u", "d", "r"]), st.integers(min_value=0, max_value=253402300799999), ROW, ROW)
COLUMNS = ["id", "first_name", "last_name", "email", "phone"]


def typed_rows(spark, events):
    rows = []
    for i, (op, ts, before, after) in enumerate(events):
        b = before if op in ("u", "d") else (None,) * 5
        a = after if op != "d" else (None,) * 5
        rows.append(("shopdb.inventory.customers", 0, i, op, ts, *b, *a))
    schema = ("topic string, partition int, offset long, op string, ts_ms long, "
              + ", ".join(f"before_{c} {'long' if c == 'id' else 'string'}" for c in COLUMNS) + ", "
              + ", ".join(f"after_{c} {'long' if c == 'id' else 'string'}" for c in COLUMNS))
    return spark.createDataFrame(rows, schema)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(EVENT, min_size=1, max_size=15))
def test_decode_undoes_encode(spark, events):
    rows = typed_rows(spark, events)
    encoded = encode_customer_events(rows).select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        "topic", "partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = customer_row_images(encoded)
    cols = ["offset", "op", "ts_ms", *[f"before_{c}" for c in COLUMNS], *[f"after_{c}" for c in COLUMNS]]
    assert sorted(back.select(*cols).collect()) == sorted(rows.select(*cols).collect())
