"""Text handling for activity lines and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a line: ASCII white space, the
# information separators and the Unicode space and line separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
              "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

# The same set as a regular-expression character class, written with
# \x{...} escapes so that Java and RE2 engines read it alike.
WHITESPACE_CLASS = "[" + "".join("\\x{%04x}" % ord(c) for c in WHITESPACE) + "]"

TS_SECONDS_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
TS_MINUTES_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"
LONG_RE = r"^-?\d+$"
INT_RE = r"^[+-]?\d+$"
DECIMAL_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def strip_ws(c: Column) -> Column:
    """Remove white space (including Unicode spaces) at both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def parse_log_time(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-ddTHH:mm`` (seconds 0), a UTC
    wall time, to a timestamp; anything else, including impossible dates, is
    null. The offset is explicit, so the session time zone does not matter."""
    utc = F.concat(c, F.lit("+0000"))
    return (F.when(c.rlike(TS_SECONDS_RE),
                   F.try_to_timestamp(utc, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")))
            .when(c.rlike(TS_MINUTES_RE),
                  F.try_to_timestamp(utc, F.lit("yyyy-MM-dd'T'HH:mmZ"))))


def parse_long(c: Column) -> Column:
    """Digits with an optional leading minus that fit a long, else null."""
    return F.when(c.rlike(LONG_RE), c.try_cast("bigint"))


def parse_int(c: Column) -> Column:
    """An integer with an optional sign that fits an int, else null."""
    return F.when(c.rlike(INT_RE), c.try_cast("int"))


def parse_finite_decimal(c: Column) -> Column:
    """A plain decimal number that a double can hold (no NaN or infinity), else null."""
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_RE) & (F.abs(value) < float("inf")), value)


def utc_wall(ts: Column) -> Column:
    """A timestamp shifted so that the session renders its UTC wall time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def month_label(ts: Column) -> Column:
    """UTC calendar month of a timestamp as ``YYYY-MM``."""
    return F.date_format(utc_wall(ts), "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(utc_wall(ts))
