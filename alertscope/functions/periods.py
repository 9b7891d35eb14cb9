"""Report periods: parsing the configured length, calendar bucketing, labels
and the time-zone header lines.

All arithmetic is on epoch seconds, so results do not depend on the Spark
session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertscope import config

DEFAULT_INVALID_SECONDS = 3 * 3600
_UNITS = {"m": 60, "h": 3600, "d": 86400}
_UNIT_WORDS = {"m": "minute", "h": "hour", "d": "day"}
_INT = re.compile(r"^\s*[+-]?\d+\s*$")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _split_period(text: str) -> tuple[int, str] | None:
    s = text.strip().lower()
    if not s or s[-1] not in _UNITS:
        return None
    number = s[:-1]
    if not _INT.match(number):
        return None
    return int(number), s[-1]


def period_seconds(text: str) -> int:
    """Length in seconds of a period such as '1h', '30m' or '2d'.

    Any other text means 3 hours. Zero or negative lengths are rejected.
    """
    parsed = _split_period(text)
    if parsed is None:
        return DEFAULT_INVALID_SECONDS
    n, unit = parsed
    if n <= 0:
        raise ValueError(f"report period must be positive: {text!r}")
    return n * _UNITS[unit]


def configured_label(text: str) -> str:
    """Human label of the configured period: 'N minute(s)', 'N hour(s)', 'N day(s)', else '1 hour'."""
    parsed = _split_period(text)
    if parsed is None:
        return "1 hour"
    n, unit = parsed
    return f"{n} {_UNIT_WORDS[unit]}{'' if n == 1 else 's'}"


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def calendar_start(ts: Column, seconds: int) -> Column:
    """Start of the calendar period holding ``ts``: UTC midnight plus whole periods."""
    secs = F.unix_seconds(ts)
    midnight = F.floor(secs / 86400) * 86400
    return F.timestamp_seconds(midnight + F.floor((secs - midnight) / seconds) * seconds)


def calendar_end(start: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(start) + seconds)


def actual_label(start: Column, end: Column) -> Column:
    """Header label from the actual length: 'under 1 minute', 'N minute(s)', 'H hour(s)' or 'Hh Mm'."""
    s = F.greatest(F.unix_seconds(end) - F.unix_seconds(start), F.lit(0))
    minutes = F.floor(s / 60)
    hours = F.floor(s / 3600)
    rem = F.floor((s % 3600) / 60)

    def plural(n: Column, word: str) -> Column:
        return F.concat(n.cast("string"), F.lit(" " + word), F.when(n == 1, F.lit("")).otherwise(F.lit("s")))

    return (
        F.when(s < 60, F.lit("under 1 minute"))
        .when(s < 3600, plural(minutes, "minute"))
        .when(rem == 0, plural(hours, "hour"))
        .otherwise(F.concat(hours.cast("string"), F.lit("h "), rem.cast("string"), F.lit("m")))
    )


def _local_seconds(ts: Column, zone: str) -> Column:
    # from_utc_timestamp shifts the instant by the zone's offset at that instant;
    # reading the shifted value as epoch seconds gives the local wall clock.
    return F.unix_seconds(F.from_utc_timestamp(ts, zone))


def _clock(local_secs: Column) -> Column:
    sod = local_secs - F.floor(local_secs / 86400) * 86400
    hour = F.floor(sod / 3600)
    minute = F.floor((sod % 3600) / 60)
    hour12 = F.when(hour == 0, F.lit(12)).when(hour > 12, hour - 12).otherwise(hour)
    ampm = F.when(hour < 12, F.lit("am")).otherwise(F.lit("pm"))
    return F.format_string("%d:%02d %s", hour12.cast("int"), minute.cast("int"), ampm)


def _date_prefix(local_secs: Column) -> Column:
    day = F.date_from_unix_date(F.floor(local_secs / 86400).cast("int"))
    months = F.array(*[F.lit(m) for m in MONTHS])
    return F.concat(F.element_at(months, F.month(day)), F.lit(" "), F.dayofmonth(day).cast("string"))


def zone_lines(start: Column, end: Column) -> Column:
    """Array of the three header lines, e.g. 'EST: 9:00 pm to 11:00 pm'.

    When start and end fall on different UTC dates every time is prefixed by
    its local 'Mon d' date.
    """
    cross_day = F.floor(F.unix_seconds(start) / 86400) != F.floor(F.unix_seconds(end) / 86400)
    lines = []
    for label, zone in config.REPORT_ZONES:
        ls, le = _local_seconds(start, zone), _local_seconds(end, zone)
        plain = F.concat(F.lit(f"{label}: "), _clock(ls), F.lit(" to "), _clock(le))
        dated = F.concat(
            F.lit(f"{label}: "), _date_prefix(ls), F.lit(" "), _clock(ls), F.lit(" to "),
            _date_prefix(le), F.lit(" "), _clock(le),
        )
        lines.append(F.when(cross_day, dated).otherwise(plain))
    return F.array(*lines)


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' of ``ts`` in UTC, whatever the session time zone."""
    secs = F.unix_seconds(ts)
    day = F.floor(secs / 86400)
    sod = secs - day * 86400
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(sod / 3600).cast("int"),
        F.floor((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
