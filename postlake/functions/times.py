"""Dates, hours and time texts in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def utc(ts: Column) -> Column:
    """The wall clock time in UTC, as a timestamp without time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    return utc(ts).cast("date")


def utc_hour(ts: Column) -> Column:
    """The start of the hour, in time zones half an hour off UTC too."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``."""
    return F.substring(utc(ts).cast("string"), 1, 19)


def iso_utc(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, with ``.ffffff`` only when the microseconds are not zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.replace(utc_text(ts), F.lit(" "), F.lit("T"))
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def compact_utc(ts: Column) -> Column:
    """``YYYYMMDDTHHMMSSZ``."""
    return F.concat(F.translate(utc_text(ts), " -:", "T"), F.lit("Z"))
