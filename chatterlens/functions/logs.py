"""Access-log line grammar and field expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Combined log format, whole line: optional dotted-quad ip, client, remote user,
# [time], "request", three-digit status, bytes, "referer", "agent", single spaces
# between fields. Bracketed and quoted fields match lazily; (?s) lets them hold any
# character.
ACCESS_LINE = (
    r'(?s)\A(\d{1,3}(?:\.\d{1,3}){3})? ([^ ]+) ([^ ]+) \[(.*?)\] "(.*?)" (\d{3}) ([^ ]+) "(.*?)" "(.*?)"\z'
)
FIELDS = ["ip", "client", "remote_user", "time", "request", "status", "bytes", "referer", "agent"]
# Joins the nine captured fields in one regex pass; lines holding this control
# character themselves fall back to one extraction per field.
FIELD_SEP = "\u0001"
PACKED_FIELDS = FIELD_SEP.join(f"${i}" for i in range(1, len(FIELDS) + 1))
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"


def matches_access_line(value: Column) -> Column:
    return value.rlike(ACCESS_LINE)


def packed_fields(value: Column) -> Column:
    """The nine captured fields joined by :data:`FIELD_SEP` in one regex pass; equal
    to ``value`` itself when the line does not match."""
    return F.regexp_replace(value, ACCESS_LINE, PACKED_FIELDS)


def field_array(value: Column, packed: Column) -> Column:
    """``array<string>`` of the nine fields of a matching line, else null.

    ``packed`` must be a column computed once per row (see :func:`packed_fields`);
    lines that contain the separator themselves use one extraction per field.
    """
    plain = F.instr(value, FIELD_SEP) == 0
    fallback = F.array(*[F.regexp_extract(value, ACCESS_LINE, i + 1) for i in range(len(FIELDS))])
    return F.when(plain, F.when(packed != value, F.split(packed, FIELD_SEP, -1))).otherwise(
        F.when(value.rlike(ACCESS_LINE), fallback)
    )


def access_field(value: Column, name: str) -> Column:
    """Text of one field of a matching line (empty for an absent optional ip)."""
    return F.regexp_extract(value, ACCESS_LINE, FIELDS.index(name) + 1)


def log_time(time_text: Column, apply_offset: bool = False) -> Column:
    """Event time of a bracketed log time ``dd/MMM/yyyy:HH:mm:ss +zzzz``.

    The wall-clock part before the first space is read as UTC and the zone offset
    is ignored; with ``apply_offset`` the offset is applied instead. Text without a
    space, or an invalid date-time such as day 32, gives null.
    """
    has_space = F.instr(time_text, " ") > 0
    wall = F.try_to_timestamp(F.substring_index(time_text, " ", 1), F.lit(LOG_TIME_FORMAT))
    if apply_offset:
        with_zone = F.try_to_timestamp(time_text, F.lit(LOG_TIME_FORMAT + " Z"))
        return F.when(has_space, with_zone)
    return F.when(has_space, wall)


def request_url(request: Column) -> Column:
    """Second single-space piece of a request after trailing spaces are dropped, or
    ``[error]`` when there is none."""
    return F.coalesce(F.get(F.split(F.rtrim(request), " ", -1), 1), F.lit("[error]"))


def referer_host(referer: Column) -> Column:
    """Host of a referer URL: text after the first ``://`` up to ``/``, ``?``, ``:`` or
    the end, lower-cased; null when there is no ``://`` or the host is empty."""
    host = F.lower(F.regexp_extract(referer, r"://([^/?:]*)", 1))
    return F.when(F.instr(referer, "://") > 0, F.nullif(host, F.lit("")))
