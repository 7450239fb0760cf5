"""Find personal data in plain and in disguised form.

Plain identifiers are matched in the text as it is. Then transducers rewrite
look-alike characters, spelled digits and "at"/"dot" disguises, keeping for
every character where it came from; identifiers found in the rewritten text are
mapped back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from changeflow.llm.common import strings, text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind's place in KINDS, end

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DIGIT = "(?a:" + "|".join(DIGITS) + ")"
#: Cyrillic and Greek letters, and the Latin ones that they look like.
LOOKALIKES = str.maketrans("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo")
#: Full-width forms of the printable ASCII characters.
LOOKALIKES |= {0xFEE0 + code: code for code in range(0x21, 0x7F)}

OPEN, CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
DOT = rf"(?:{OPEN}dot{CLOSE}|\s+dot\s+)"
#: Rewritten in turn: runs of spelled digits, then disguised dots between word characters, then disguised at signs.
REWRITES = (
    (re.compile(rf"\b{DIGIT}\b(?:[\s,-]+(?={DIGIT}\b))?", re.I), lambda m: DIGITS[re.match("[a-z]+", m[0].lower())[0]]),
    (re.compile(r"\bplus\s+(?=[0-9])", re.I), lambda m: "+"),
    (re.compile(rf"(?<=[A-Za-z0-9]){DOT}(?=[A-Za-z0-9])", re.I), lambda m: "."),
    (re.compile(rf"(?<=[A-Za-z0-9]){OPEN}at{CLOSE}(?=[A-Za-z0-9])", re.I), lambda m: "@"),
)
#: An "at" without brackets only counts before spoken dots and a usual top-level domain.
SPOKEN_AT = re.compile(rf"(?<!\s)\s+at\s+(?=[a-z0-9-]+(?:{DOT}[a-z0-9-]+)*{DOT}(?:com|org|net|edu|gov|info|[a-z][a-z])\b)", re.I)
#: Texts without any of this have nothing to rewrite. An "at" without brackets needs a "dot" after it.
DISGUISED = (r"(?i)\b(?:dot|" + "|".join(DIGITS) + r")\b|[\[({<][^a-z0-9]*at\b|\bplu[sſ][^a-z0-9]+[0-9]"
             "|[！-～Α-οЀ-ӿ]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches: everything before an at sign that may belong to a name, and a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by start, then kind."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _rewrite(text: str, pattern: re.Pattern, to) -> tuple[str, list[tuple[int, int, int]]]:
    """Replace matches by one character each; also returns where each one stands and the range it replaces."""
    parts, moved, last, shorter = [], [], 0, 0
    for m in pattern.finditer(text):
        start, end = m.span()
        parts += text[last:start], to(m)
        moved.append((start - shorter, start, end))
        last, shorter = end, shorter + end - start - 1
    return "".join(parts) + text[last:] if moved else text, moved


def _source(start: int, end: int, rewrites: list[list[tuple[int, int, int]]]) -> tuple[int, int]:
    """The range of the source that a range of the rewritten text comes from."""
    for moved in reversed(rewrites):
        ends = []
        for place in (start, end - 1):
            i = bisect_right(moved, place, key=itemgetter(0)) - 1
            at, low, high = moved[i] if i >= 0 else (-1, -1, 0)
            ends.append((low, high) if place == at else (place - at - 1 + high, place - at + high))
        start, end = ends[0][0], ends[1][1]
    return start, end


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show after rewriting, apart from those that lie within plain ones."""
    clear, rewrites = text if text.isascii() else text.translate(LOOKALIKES), []
    for pattern, to in ((SPOKEN_AT, lambda m: "@"), *REWRITES):
        clear, moved = _rewrite(clear, pattern, to)
        if moved:
            rewrites.append(moved)
    return [] if clear == text else [
        (start, kind, end) for first, kind, last in plain_spans(clear)
        for start, end in [_source(first, last, rewrites)] if not any(s <= start and end <= e for s, _, e in plain)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _each(text: pa.Array) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Every text with its plain and its disguised spans."""
    some = pc.match_substring_regex(text, "[0-9@]").to_numpy(zero_copy_only=False)
    hidden = pc.match_substring_regex(text, DISGUISED).to_numpy(zero_copy_only=False)
    for value, may, might in zip(strings(text), some, hidden, strict=True):
        plain = plain_spans(value) if may else []
        yield value, plain, disguised_spans(value, plain) if might else []


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every document.

    Returns ``id_column``, the number of plain identifiers of each kind
    (``n_email, n_ip, n_card, n_phone``), and ``plain`` and ``spans``: all plain
    and all spans as ``kind:start:end``, joined by commas, in code points with the
    end exclusive. A null text counts as empty; further columns are ignored.
    """
    counts = [f"n_{kind}" for kind in KINDS]
    schema = T.StructType([docs.schema[id_column], *(T.StructField(c, T.LongType()) for c in counts), T.StructField("plain", T.StringType()), T.StructField("spans", T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_slices(batches, text_column):
            found = [(plain, sorted(plain + more)) for _, plain, more in _each(text)]
            yield pa.RecordBatch.from_arrays([
                rows.column(id_column), *(pa.array([sum(s[1] == k for s in plain) for plain, _ in found], pa.int64()) for k in range(len(KINDS))),
                *(pa.array([_written(x[i]) for x in found], pa.string()) for i in (0, 1))], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with each identifier replaced by its kind in brackets; nulls and other columns stay."""
    names = docs.columns

    def clean(text: str, spans: list[Span]) -> str:
        parts, last = [], 0
        for start, kind, end in sorted(spans):
            if start >= last:
                parts += text[last:start], f"[{KINDS[kind]}]"
            last = max(last, end)
        return "".join(parts) + text[last:]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_slices(batches, text_column):
            done = pa.array([clean(value, plain + more) for value, plain, more in _each(text)], pa.string())
            done = pc.if_else(rows.column(text_column).is_null(), None, done)
            yield pa.RecordBatch.from_arrays([done if n == text_column else rows.column(n) for n in names], names)

    return docs.mapInArrow(run, docs.schema)
