"""Time parsing and second-level labels.

Stored times are instants. Labels and dates are always rendered in UTC,
whatever the session time zone.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

SECOND_LABEL = "yyyy-MM-dd_HH-mm-ss"
DATETIME_LABEL = "yyyy-MM-dd HH:mm:ss"
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _session_tz() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


def as_utc_wall_clock(ts: Column) -> Column:
    """Shift an instant so that rendering it in the session zone shows its UTC wall clock."""
    tz = _session_tz()
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return ts
    return F.to_utc_timestamp(ts, tz)


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def _utc_fields(ts: Column):
    """UTC date text, hour, minute, second and microsecond of an instant, by epoch arithmetic."""
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(_MICROS_PER_DAY))
    of_day = us - day * F.lit(_MICROS_PER_DAY)
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    secs = F.floor(of_day / F.lit(1_000_000))
    return (date, F.floor(secs / 3600), F.floor(secs / 60) % 60, secs % 60,
            of_day % F.lit(1_000_000))


def utc_text(ts, pattern: str) -> Column:
    """Format an instant in UTC with a datetime pattern.

    The three patterns used by the library are rendered from the epoch value,
    so no time-zone rule (daylight saving included) can shift them; other
    patterns go through the session zone.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    if pattern in (SECOND_LABEL, DATETIME_LABEL, ISO_LOCAL):
        date, h, m, s, us = _utc_fields(ts)
        if pattern == SECOND_LABEL:
            return F.concat(date, F.lit("_"), _two(h), F.lit("-"), _two(m), F.lit("-"), _two(s))
        text = F.concat(date, F.lit(" " if pattern == DATETIME_LABEL else "T"), _two(h),
                        F.lit(":"), _two(m), F.lit(":"), _two(s))
        if pattern == ISO_LOCAL:
            text = F.concat(text, F.lit("."), F.lpad(us.cast("string"), 6, "0"))
        return text
    return F.date_format(as_utc_wall_clock(ts), pattern)


def second_label(ts) -> Column:
    """The ``yyyy-MM-dd_HH-mm-ss`` label of an instant, in UTC; fraction dropped."""
    return utc_text(ts, SECOND_LABEL)


def datetime_label(ts) -> Column:
    """The ``yyyy-MM-dd HH:mm:ss`` label of an instant, in UTC; fraction dropped."""
    return utc_text(ts, DATETIME_LABEL)


def utc_day(ts) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> Column:
    """Instant truncated to the UTC hour, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def utc_hour_of_day(ts) -> Column:
    """Hour of the UTC day, 0 to 23, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def parse_instant(text) -> Column:
    """ISO-8601 text to an instant; an offset is applied, no offset means UTC.

    A space may separate date and time, seconds may be missing, and a date alone is its
    midnight. Unparseable text gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    t = F.regexp_replace(t, r"^(\d{4}-\d{2}-\d{2})$", "$1T00:00:00")
    t = F.regexp_replace(t, r"(T\d{2}:\d{2})(?=$|[Zz+-])", "$1:00")
    has_zone = t.rlike(r"T.*(Z|z|[+-]\d{2}(:?\d{2})?)$")
    return F.try_to_timestamp(F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z"))))


def epoch_seconds_to_instant(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(c)
