"""Column expressions for syslog records.

A syslog value is ``severity,facility,time,host,tag:,message``: the message
may itself hold commas. The alert rule reads the severity from the first
*character* only, so ``10,...`` is severity 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity names by level 0-7 (lower is more severe).
SEVERITY_LABELS = ("emerg", "alert", "crit", "err", "warn", "notice", "info", "debug")

# The original program's spelling: level 3 is " err" with a leading space.
CODE_SEVERITY_LABELS = ("emerg", "alert", "crit", " err", "warn", "notice", "info", "debug")

# The alert key the project's guide asks for, colon included.
GUIDE_ALERT_KEY = "alert:"

FIELD_NAMES = ("severity", "facility", "ts_text", "host", "tag", "message")

# English month abbreviations in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_DIGITS = [str(d) for d in range(10)]


def decode_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, each invalid byte sequence as U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def first_digit(text: Column, max_digit: int = 9) -> Column:
    """The first character of ``text`` as an int when it is an ASCII digit
    ``0..max_digit``; null otherwise (null, empty, space, full-width digit, ...)."""
    head = F.substring(text, 1, 1)
    return F.when(head.isin(*_DIGITS[: max_digit + 1]), head.try_cast("int"))


def alert_severity(text: Column) -> Column:
    """Severity as the alert rule reads it: the first character, 0-7."""
    return first_digit(text, 7)


def extract_severity(value: Column) -> Column:
    """Severity of a record the way the original program read it: the numeric
    value of the first character when it is an ASCII digit (0-9), else null."""
    return first_digit(value, 9)


def severity_label(severity: Column, labels: Sequence[str] = SEVERITY_LABELS) -> Column:
    """The label of a 0-based severity; null outside the list."""
    return F.get(F.array(*[F.lit(x) for x in labels]), severity)


def alert_json(key: Column, text: Column) -> Column:
    """``{"<key>":"<text>"}``: compact JSON, non-ASCII unescaped, escaping only
    quotes, backslashes and control characters."""
    return F.to_json(F.create_map(key, text))


def alert_json_fixed_key(text: Column) -> Column:
    """The guide's alert format: ``{"alert:":"<text>"}``."""
    return alert_json(F.lit(GUIDE_ALERT_KEY), text)


def split_fields(text: Column) -> Column:
    """``struct(severity, facility, ts_text, host, tag, message)`` of raw field
    texts, split at the first five commas; null when there are fewer."""
    parts = F.split(text, ",", 6)
    fields = F.struct(*[F.get(parts, i).alias(n) for i, n in enumerate(FIELD_NAMES)])
    return F.when(F.size(parts) == 6, fields)


def int_field(field: Column) -> Column:
    """A field of one or more ASCII digits as an INT; null when not digits or too big."""
    return F.when(field.rlike(r"\A[0-9]+\z"), field.try_cast("int"))


def field_between_commas(text: Column, index: int) -> Column:
    """The text between comma ``index`` and ``index + 1`` (0-based field
    ``index``), null when the text has fewer than ``index + 1`` commas."""
    parts = F.split(text, ",", index + 2)
    return F.when(F.size(parts) == index + 2, F.get(parts, index))


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


_TS_PATTERN = (r"\A(" + "|".join(MONTHS) + r") ([0-9]{2}| [0-9]) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z")


def syslog_event_time(ts_text: Column, record_time: Column) -> Column:
    """The year-less ``Mmm dd HH:MM:SS`` time as a UTC timestamp, the year taken
    from the record time's year or its neighbours, whichever is closest.

    Null when the text does not parse or the date does not exist.
    """
    ok = ts_text.rlike(_TS_PATTERN)
    month_name = F.regexp_extract(ts_text, _TS_PATTERN, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name).cast("int")
    day = F.trim(F.regexp_extract(ts_text, _TS_PATTERN, 2)).try_cast("int")
    hh = F.regexp_extract(ts_text, _TS_PATTERN, 3).try_cast("int")
    mi = F.regexp_extract(ts_text, _TS_PATTERN, 4).try_cast("int")
    ss = F.regexp_extract(ts_text, _TS_PATTERN, 5).try_cast("int")
    year = F.year(utc_date(record_time))
    candidates = [
        F.try_make_timestamp(year + dy, month, day, hh, mi, ss, F.lit("UTC")) for dy in (-1, 0, 1)
    ]
    rec_us = F.unix_micros(record_time)
    dist = [F.abs(F.unix_micros(c) - rec_us) for c in candidates]
    # Pick the candidate with the smallest distance; nulls never win.
    options = F.array(*[F.struct(d.alias("d"), c.alias("t")) for d, c in zip(dist, candidates)])
    valid = F.filter(options, lambda o: o["t"].isNotNull())
    best = F.array_min(valid)["t"]
    return F.when(ok, best)
