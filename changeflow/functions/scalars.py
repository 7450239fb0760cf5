"""Column expressions for JSON scalars, event times and record bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.schemas import MAX_EVENT_MS


def json_int(text: Column) -> Column:
    """A JSON integer given as text (digits, optional minus) as a bigint, else null.

    Out-of-range digits give null too (``try_cast``), never an error.
    """
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def event_millis(text: Column) -> Column:
    """Epoch milliseconds from a JSON integer or digit string, null unless in years 1970-9999.

    The parser hands numbers and strings alike as text, so ``1000`` and
    ``"1000"`` both pass; ``"abc"``, ``""``, fractions and exponents do not,
    and a negative integer fails the range check.
    """
    ms = json_int(text)
    return F.when((ms >= 0) & (ms < F.lit(MAX_EVENT_MS)), ms)


def millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp; integer arithmetic keeps every millisecond."""
    safe = F.when((ms >= F.lit(-MAX_EVENT_MS)) & (ms < F.lit(MAX_EVENT_MS)), ms)
    return F.timestamp_millis(safe)


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))
