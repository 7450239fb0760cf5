"""Decoding of change-log records into change events.

Two layers live here:

* The narrow, schema-on-read steps of the original console job: decode the
  record bytes (:func:`decode_record`), take ``payload`` out of the envelope
  (:func:`unwrap_payload`), pick top-level fields as text
  (:func:`extract_fields`) and derive the event time (:func:`event_time`).
  They use ``json_tuple``, which stays inside whole-stage code generation.
* :func:`decode_records`, the typed decoder every analysis builds on. It parses
  each value once with ``from_json`` against a pruned envelope schema and
  classifies it (``status``) so that bad records are counted, quarantined or
  skipped explicitly rather than silently.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.scalars import event_millis, json_int, millis_to_ts, utf8_text
from changeflow.schemas import CORRUPT_COLUMN, OPERATIONS, envelope_schema

# ---------------------------------------------------------------------------
# Narrow steps of the console job


def decode_record(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Record bytes to text: ``(key, value, topic)`` plus any ``keep`` columns."""
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        *[c for c in keep if c not in ("key", "value", "topic")],
    )


def unwrap_payload(df: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The envelope's ``payload`` member as JSON text; the descriptor is dropped."""
    return df.select(*keep, F.get_json_object(F.col(column), "$.payload").alias("payload"))


def extract_fields(
    df: DataFrame, fields: Sequence[str] = ("op", "ts_ms"), column: str = "payload", keep: Sequence[str] = ()
) -> DataFrame:
    """Top-level members of a JSON object column as text; missing members are null."""
    parts = F.json_tuple(F.col(column), *fields)
    return df.select(*keep, parts).toDF(*keep, *fields)


def event_time(df: DataFrame, millis: str = "ts_ms", name: str = "ts_s") -> DataFrame:
    """Add a timestamp from epoch milliseconds given as text.

    Milliseconds are kept. Anything that is not an integer in years 1970 to
    9999 gives null instead of an error, so one bad record never stops a job.
    """
    return df.withColumn(name, millis_to_ts(event_millis(F.col(millis))))


def insert_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every insert of a change log as ``(op, ts_ms, ts_s)`` (plus ``keep``).

    An insert is a record whose value is valid JSON with an object ``payload``
    whose ``op`` is exactly ``"c"``. ``ts_ms`` stays text as sent; ``ts_s`` is
    its timestamp. Repeated records each give a row.
    """
    valid = records.where(F.is_valid_utf8(F.col("value")))
    parsed = parse_envelope(F.col("value").cast("string"), images=False, source=False, transaction=False)
    shaped = valid.select(*keep, parse_once(parsed).alias("_parsed")).where(_alone(F.col("_parsed"), lambda end: end["_end"]))
    payload = F.col("_parsed")[0]["payload"]
    fields = shaped.select(*keep, payload["op"].alias("op"), payload["ts_ms"].alias("ts_ms"))
    return event_time(fields.where(F.col("op").isin("c")))


# ---------------------------------------------------------------------------
# The typed decoder

STATUS_OK = "ok"
STATUS_TOMBSTONE = "tombstone"
QUARANTINE_REASONS = ["not_json", "no_payload", "no_op", "bad_op", "bad_ts"]


def parse_once(parsed: Column) -> Column:
    """Evaluate a parse expression once per row, as a one-element generator.

    Filters on the parsed fields would otherwise be pushed below the
    projection and re-run the parser in the filter and again in the
    projection; a generator's output cannot be pushed through, so each value
    is parsed exactly once.
    """
    return F.explode(F.array(parsed))


def parse_envelope(text: Column, **parts: bool) -> Column:
    """Parse a JSON text strictly, as the first element of an array.

    A second element with a mark that no stored text can know must follow it and
    end the array (see :func:`is_json`). Text after the value, further values, a
    bracket that closes the array early or any malformed part break that; a value
    that is no object gives null.
    """
    return parse_strictly(text, _type_text(envelope_schema(**parts)))


def parse_strictly(text: Column, element: str) -> Column:
    """``[value, mark]`` of a JSON object text, as an array of the struct type ``element``, which has an ``_end`` member."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"_end":"{_END}"}}]')), f"array<{element}>", _STRICT)


def is_json(text: Column, parsed: Column) -> Column:
    """Whether ``text`` is one valid JSON value; only what gave no envelope is looked at again."""
    other = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    return F.when(parsed.isNull(), _alone(other, lambda end: end)).otherwise(_alone(parsed, lambda end: end["_end"]))


#: Ends every parsed array. It is drawn anew in each process, so no stored value can hold it.
_END = uuid.uuid4().hex
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": CORRUPT_COLUMN}


def _alone(parsed: Column, mark: Callable[[Column], Column]) -> Column:
    """Whether exactly one value stands before the end mark."""
    return F.coalesce((F.size(parsed) == 2) & (mark(F.get(parsed, F.lit(1))) == _END), F.lit(False))


def _type_text(schema) -> str:
    return schema if isinstance(schema, str) else schema.simpleString()


def last_members(image: Column) -> Column:
    """A row image in which a repeated member name keeps its last value only."""
    names, entries = F.map_keys(image), F.map_entries(image)
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    return F.when(F.size(F.array_distinct(names)) == F.size(names), image).otherwise(F.map_from_entries(last))


def is_change_topic(topic: Column, prefix: str = "shopdb") -> Column:
    """A change topic is ``<prefix>.<schema>.<table>``; markers and heartbeats are not."""
    return topic.rlike("^" + prefix.replace(".", r"\.") + r"\.[^.]+\.[^.]+$")


def decode_records(
    records: DataFrame,
    images: bool = True,
    source: bool = True,
    transaction: bool = False,
    digest: bool = False,
    prefix: str = "shopdb",
    value_text: bool = False,
) -> DataFrame:
    """Decode transport records into one row per record with the change event's fields.

    Output columns: the record's ``topic, partition, offset, timestamp``,
    ``key_bytes`` and ``key`` (UTF-8 text), ``change_topic`` (topic naming
    rule), ``status`` (``tombstone``, a quarantine reason or ``ok``) and
    ``is_event`` (a valid envelope whose payload object has an ``op``). Payload
    fields: ``op``, ``ts_ms_text``, ``event_ms``/``event_time`` and, on request,
    ``before``/``after`` (maps of column to JSON scalar text), the ``source_*``
    columns and the ``transaction_*`` columns; ``value_text`` keeps the value as
    UTF-8 text (invalid sequences as U+FFFD). ``digest`` adds ``value_digest``,
    a SHA-256 of the value bytes: records with equal topic, key and digest are
    copies of one event, and grouping on the 32-byte digest avoids shuffling the
    multi-kilobyte values themselves.
    """
    text = F.col("value").cast("string")
    parsed = parse_envelope(text, images=images, source=source, transaction=transaction)
    cols = [
        "topic", "partition", "offset", "timestamp",
        F.col("key").alias("key_bytes"),
        utf8_text(F.col("key")).alias("key"),
        F.col("value").isNull().alias("_tomb"),
        F.is_valid_utf8(F.col("value")).alias("_utf8"),
        parse_once(parsed).alias("_parsed"),
        text.alias("_text"),
    ]
    if digest:
        cols.append(F.unhex(F.sha2(F.col("value"), 256)).alias("value_digest"))
    df = records.select(*cols).withColumn("j", F.get("_parsed", F.lit(0)))

    valid_json = F.col("_utf8") & is_json(F.col("_text"), F.col("_parsed"))
    payload = F.col("j.payload")
    parsed_op = F.col("j.payload.op")
    # The parser gives any JSON value as text, so a number or object op would
    # pass as its text. Only ops that are not one of the codes (rare) are
    # checked strictly for being JSON strings.
    op_type = F.schema_of_variant(F.variant_get(F.try_parse_json(F.col("_text")), "$.payload.op", "variant"))
    op_is_text = F.when(parsed_op.isin(*OPERATIONS), F.lit(True)).otherwise(op_type == "STRING")
    op = F.when(op_is_text, parsed_op)
    ms = event_millis(F.col("j.payload.ts_ms"))
    status = (
        F.when(F.col("_tomb"), F.lit(STATUS_TOMBSTONE))
        .when(~valid_json, F.lit("not_json"))
        .when(payload.isNull(), F.lit("no_payload"))
        .when(op.isNull(), F.lit("no_op"))
        .when(~op.isin(*OPERATIONS), F.lit("bad_op"))
        .when(ms.isNull(), F.lit("bad_ts"))
        .otherwise(F.lit(STATUS_OK))
    )
    out = [
        "topic", "partition", "offset", "timestamp", "key_bytes", "key",
        is_change_topic(F.col("topic"), prefix).alias("change_topic"),
        status.alias("status"),
        (F.coalesce(valid_json, F.lit(False)) & ~F.col("_tomb") & payload.isNotNull() & op.isNotNull()).alias("is_event"),
        op.alias("op"),
        F.col("j.payload.ts_ms").alias("ts_ms_text"),
        ms.alias("event_ms"),
        millis_to_ts(ms).alias("event_time"),
    ]
    if digest:
        out.append("value_digest")
    if value_text:
        out.append(F.make_valid_utf8(F.col("_text")).alias("value_text"))
    if images:
        out += [last_members(F.col(f"j.payload.{image}")).alias(image) for image in ("before", "after")]
    if source:
        s = "j.payload.source."
        out += [
            F.col(s + "version").alias("source_version"),
            F.col(s + "connector").alias("source_connector"),
            F.col(s + "name").alias("source_name"),
            json_int(F.col(s + "ts_ms")).alias("source_ts_ms"),
            F.col(s + "snapshot").alias("source_snapshot"),
            F.col(s + "db").alias("source_db"),
            F.col(s + "sequence").alias("source_sequence"),
            F.col(s + "schema").alias("schema_name"),
            F.col(s + "table").alias("table_name"),
            json_int(F.col(s + "txId")).alias("tx_id"),
            json_int(F.col(s + "lsn")).alias("lsn"),
            json_int(F.col(s + "xmin")).alias("source_xmin"),
        ]
    if transaction:
        t = "j.payload.transaction."
        out += [
            F.col(t + "id").alias("transaction_id"),
            json_int(F.col(t + "total_order")).alias("total_order"),
            json_int(F.col(t + "data_collection_order")).alias("data_collection_order"),
        ]
    decoded = df.select(*out)
    if source:
        decoded = decoded.withColumn("source_ts", millis_to_ts(F.col("source_ts_ms")))
    return decoded


def change_events(records: DataFrame, **options) -> DataFrame:
    """Decoded change events: records on change topics whose envelope carries an op."""
    return decode_records(records, **options).where(F.col("change_topic") & F.col("is_event"))


def may_have_op(value: Column, op: str) -> Column:
    """Whether the bytes of a record value can hold an event with operation code ``op``.

    The code stands in the text as ``"c"`` or, escaped, as ``\\u0063``. A search for
    these bytes costs far less than the parser, so filter on it before decoding
    where only one operation is wanted; the decoded ``op`` still decides.
    """
    return F.contains(value, F.lit(f'"{op}"'.encode())) | F.contains(value, F.lit(f"\\u{ord(op):04x}".encode()))


def image_id(image: Column) -> Column:
    """The ``id`` member of a row image as a bigint (null when absent or not an integer)."""
    return json_int(image.getItem("id"))


__all__ = [
    "decode_record", "unwrap_payload", "extract_fields", "event_time", "insert_rows",
    "decode_records", "change_events", "may_have_op", "image_id", "is_change_topic",
]
