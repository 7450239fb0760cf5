"""Removing repeated rows and redelivered events.

Two notions of "the same" occur in a change log:

* a **repeated row** sits at the same ``(topic, partition, offset)``; it is the
  same record stored twice.
* a **redelivery** is the same event (equal topic, key bytes and value bytes)
  appended again at another offset.

Both are resolved with aggregations, whose map-side partial step removes most
copies before the shuffle. Events are grouped on a digest of the value bytes,
so the shuffle moves 32 bytes per record instead of the whole envelope.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["topic", "partition", "offset"]
EVENT_ID = ["topic", "key_bytes", "value_digest"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; repeated rows are identical.

    Apply it to a narrow projection (after decoding), not to raw records:
    repeated rows decode identically, and the shuffle then moves a few columns
    instead of whole envelopes. Rows are grouped on all their columns, which
    for copies is the same as grouping on the record id and keeps a hash
    aggregation; map columns are grouped by their entries.
    """
    types = dict(df.dtypes)
    maps = {c for c in df.columns if types[c].startswith("map")}
    if not maps:
        return df.distinct()
    keyed = df.select(*[F.map_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns]).distinct()
    return keyed.select(*[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in df.columns])


def distinct_events(decoded: DataFrame, columns: Sequence[str], extra: Sequence = ()) -> DataFrame:
    """Collapse copies of one event (equal topic, key bytes and value digest).

    ``decoded`` must come from ``decode_records(..., digest=True)``. Equal value
    bytes decode to equal fields, so each of ``columns`` is taken from any copy.
    Adds ``copies`` (record rows in the group) plus any ``extra`` aggregate
    columns.
    """
    keep = [c for c in columns if c not in EVENT_ID]
    # Decoded columns are functions of the value bytes, so grouping on them too
    # leaves the groups unchanged and keeps a hash aggregation with only fixed
    # width buffers. Maps cannot be grouping keys; their entry arrays can.
    types = dict(decoded.dtypes)
    maps = {c for c in keep if types[c].startswith("map")}
    keys = [F.map_entries(c).alias(c) if c in maps else F.col(c) for c in keep]
    grouped = decoded.groupBy(*EVENT_ID, *keys).agg(F.count(F.lit(1)).alias("copies"), *extra)
    return grouped.select(
        *EVENT_ID, *[F.map_from_entries(c).alias(c) if c in maps else F.col(c) for c in keep],
        "copies", *[c for c in grouped.columns if c not in EVENT_ID and c not in keep and c != "copies"],
    )
