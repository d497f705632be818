"""Scalar column expressions for the impression log's own text rules.

All of them are built from Spark built-ins so they stay inside whole-stage
code generation; none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The targeting tag that carries the visitor id, e.g. "pos=top;jy=abc;pg=srp".
VISITOR_TAG = "jy="

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def user_id(targeting: Column | str, tag: str = VISITOR_TAG) -> Column:
    """Visitor id from ``k=v;k=v`` targeting tags.

    The first ``;``-piece that contains ``tag`` anywhere wins (so ``xjy=a``
    qualifies); the id is the text between that piece's first and second
    ``=``.  Missing tag, empty value or null targeting give ``''``: all such
    traffic of a metro forms one anonymous profile.
    """
    pieces = F.split(_col(targeting), ";")
    tagged = F.filter(pieces, lambda p: p.contains(tag))
    return F.coalesce(F.get(F.split(F.get(tagged, 0), "="), 1), F.lit(""))


def segment_tokens(field: Column | str) -> Column:
    """Distinct, text-sorted segment id tokens of one impression.

    The field splits on commas when it holds one, otherwise on pipes, so a
    mixed value keeps pipes inside its tokens.  Tokens are not trimmed
    (``' 31'`` and ``'031'`` differ from ``'31'``); the empty token is
    dropped; null gives an empty array.
    """
    s = _col(field)
    parts = F.when(s.contains(","), F.split(s, ",")).otherwise(F.split(s, "[|]"))
    tokens = F.array_sort(F.array_distinct(F.filter(parts, lambda t: t != "")))
    return F.coalesce(tokens, F.array().cast("array<string>"))


def digits_only(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits (false for null)."""
    return F.coalesce(_col(c).rlike("^[0-9]+$"), F.lit(False))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, independent of the session zone."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    m = F.unix_micros(_col(ts))
    days = (m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def file_hour(file_name: Column | str) -> Column:
    """UTC hour named by a delivery file ``imp_YYYYMMDD_HH...``; null if absent."""
    fn = _col(file_name)
    pattern = r"(?:^|/)imp_(\d{4})(\d{2})(\d{2})_(\d{2})"
    y, mo, d, h = (F.regexp_extract(fn, pattern, i).cast("int") for i in range(1, 5))
    ts = F.try_make_timestamp(y, mo, d, h, F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(fn.rlike(pattern), ts)


def parse_log_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD-HH:MM:SS`` as UTC; null when it is not such a time."""
    t = _col(text)
    pattern = r"^(\d{4})-(\d{2})-(\d{2})-(\d{2}):(\d{2}):(\d{2})$"
    y, mo, d, h, mi, sec = (F.regexp_extract(t, pattern, i).cast("int") for i in range(1, 7))
    ts = F.try_make_timestamp(y, mo, d, h, mi, sec.cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(t.rlike(pattern) & (sec < 60), ts)


def sigmoid(z: Column) -> Column:
    """Logistic function; saturates to 0 or 1 for large |z| without error."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
