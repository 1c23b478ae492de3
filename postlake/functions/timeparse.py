"""Time expressions that never depend on the session time zone.

Post times are UTC.  Instants are converted to ``TIMESTAMP_NTZ`` holding the
UTC wall-clock time, so year/month/day/hour are UTC parts whatever the
session time zone is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.schemas import HOUR_PARTS

# ISO-8601 date-time with an optional fraction and a mandatory zone.
ISO_INSTANT = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
               r"(Z|[+-]\d{2}:\d{2})$")



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def instant_to_utc_ntz(ts) -> Column:
    """An absolute TIMESTAMP as the UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), _epoch_ntz())


def utc_ntz_to_instant(ntz) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as the absolute TIMESTAMP it denotes."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _c(ntz)))


def parse_iso_utc(s) -> Column:
    """ISO-8601 text with a zone -> UTC TIMESTAMP_NTZ; NULL when invalid."""
    s = _c(s)
    ok = s.rlike(ISO_INSTANT)
    return F.when(ok, instant_to_utc_ntz(s.try_cast("timestamp")))


def render_utc(ntz) -> Column:
    """Render as 'yyyy-MM-dd HH:mm:ss' plus a non-zero fraction (no
    trailing zeros)."""
    ntz = _c(ntz)
    frac_us = F.pmod(
        F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz), F.lit(1_000_000))
    frac = F.regexp_replace(F.lpad(frac_us.cast("string"), 6, "0"), "0+$", "")
    base = F.date_format(ntz, "yyyy-MM-dd HH:mm:ss")
    return F.when(ntz.isNotNull(),
                  F.when(frac_us == 0, base).otherwise(F.concat(base, F.lit("."), frac)))


def hour_parts(ntz) -> list[Column]:
    """year, month, day, hour of a UTC TIMESTAMP_NTZ, as INT columns."""
    ntz = _c(ntz)
    return [F.year(ntz).cast("int").alias("year"),
            F.month(ntz).cast("int").alias("month"),
            F.dayofmonth(ntz).cast("int").alias("day"),
            F.hour(ntz).cast("int").alias("hour")]


def created_at_ntz(created_at) -> Column:
    """Landing ``created_at`` text ('yyyy-MM-dd HH:mm:ss[.f]', UTC) as
    TIMESTAMP_NTZ; NULL when unparseable."""
    return _c(created_at).try_cast("timestamp_ntz")


def hour_start(year="year", month="month", day="day", hour="hour") -> Column:
    """The clock hour of the partition values as a TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(_c(year), _c(month), _c(day), _c(hour),
                                F.lit(0), F.lit(0))


def hour_key(year="year", month="month", day="day", hour="hour") -> Column:
    """yyyymmddhh as a BIGINT, an order-preserving key of the hour parts."""
    return (_c(year).cast("bigint") * 1_000_000 + _c(month) * 10_000
            + _c(day) * 100 + _c(hour))


def within_hours(hours: DataFrame) -> Column:
    """A condition on the hour parts: true for the hours in ``hours``.

    It holds literals only, so a scan skips all other hour partitions.  Rows
    without complete hour parts count as one more hour.  ``hours`` is reduced to
    distinct hours first, of which a century has fewer than a million."""
    key = F.coalesce(hour_key(), F.lit(-1))
    found = [r[0] for r in hours.select(key.cast("bigint")).distinct().collect()]
    return key.isin(found) if found else F.lit(False)


__all__ = ["HOUR_PARTS", "parse_iso_utc", "render_utc", "hour_parts",
           "created_at_ntz", "hour_start", "hour_key", "instant_to_utc_ntz", "within_hours"]
