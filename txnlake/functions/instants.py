"""Timestamp arithmetic and parsing in UTC, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Components of an ISO 8601 timestamp in extended format.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"

# Less common ISO 8601 variants omit the seconds, or all separators in the date or the time.
# Capture groups: year, month, day, hour, minute, seconds, zone.
_ISO_VARIANT_PATTERN = (
    r"\A(?=\d{4}-\d\d-|\d{8})(\d{4})-?(\d\d)-?(\d\d)[T ]"
    r"(?!\d{3,}:|\d\d:\d{3})(\d\d):?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?"
    r"(Z|[+-]\d\d(?::?\d\d)?|)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def now(clock: datetime | None = None) -> Column:
    """Return the processing time: ``clock`` if given, otherwise the query's current timestamp."""
    return F.current_timestamp() if clock is None else F.lit(clock)


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Shift ``instant`` by exactly ``duration``, regardless of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide ``value`` by ``divisor``, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def periods_since_epoch(instant: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``instant``."""
    return floor_div(F.unix_micros(instant), to_micros(period))


def floor_timestamp(instant: Column | str, period: timedelta) -> Column:
    """Round ``instant`` down to the start of its ``period``."""
    return F.timestamp_micros(periods_since_epoch(instant, period) * to_micros(period))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(periods_since_epoch(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of ``instant``, from 0 to 23."""
    return F.pmod(periods_since_epoch(instant, HOUR), F.lit(24)).cast("int")


def format_iso(instant: Column | str) -> Column:
    """``instant`` written like ``2025-04-01T01:02:03.000000+00:00``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)
    return F.date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def parse_iso(text: Column) -> Column:
    """Parse a strict ISO 8601 timestamp, returning null if invalid. The zone defaults to UTC.

    Seconds and separators are optional, as in ``2025-03-04T10:00`` and ``20250304T100000+0530``.
    """
    fallback_ts = F.when(
        text.rlike(_ISO_VARIANT_PATTERN),
        _parse_canonical_timestamp(_normalize_iso_timestamp(text)),
    )
    return F.coalesce(_parse_canonical_timestamp(text), fallback_ts)


def parse_lenient(text: Column) -> Column:
    """Parse extended-format ISO 8601, also accepting padded or abbreviated text and zone names.

    A time without a date returns null, since its value would depend on the day of the run.
    """
    has_zone = text.rlike(r":\d+(?:\.\d*)?\s*[A-Za-z+-]")
    fallback_ts = F.when(has_zone, text.try_cast("timestamp")).otherwise(
        _parse_as_utc(text)
    )
    return F.coalesce(
        _parse_canonical_timestamp(text),
        F.when(text.rlike(r"\A\s*\d{4}(?:-|\s*\z)"), fallback_ts),
    )


def _normalize_iso_timestamp(text: Column) -> Column:
    with_separators = F.regexp_replace(
        text, _ISO_VARIANT_PATTERN, "$1-$2-$3T$4:$5:$6$7"
    )
    with_seconds = F.regexp_replace(
        F.translate(with_separators, ",", "."), r":(?!\d)", ":00"
    )
    with_zone_minutes = F.regexp_replace(with_seconds, r"(?<=[+-]\d\d)\z", "00")
    return F.regexp_replace(with_zone_minutes, r"(?<=[+-]\d\d)(?=\d\d\z)", ":")


def _parse_canonical_timestamp(text: Column) -> Column:
    zoned_ts = F.coalesce(text.try_cast("timestamp"), _parse_with_large_offset(text))
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_ZONE_PATTERN}\z"), zoned_ts
    ).when(text.rlike(rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN})?\z"), _parse_as_utc(text))


def _parse_as_utc(text: Column) -> Column:
    """Parse ``text`` that has no zone as UTC. A plain cast would use the session time zone."""
    since_epoch = text.try_cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return F.timestamp_seconds(since_epoch.cast("decimal(19,6)"))


def _parse_with_large_offset(text: Column) -> Column:
    """Parse a timestamp whose UTC offset exceeds the 18-hour limit of Spark's parser."""
    offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
    local_ts = _parse_as_utc(F.left(text, F.length(text) - 6))
    return F.timestamp_micros(
        F.unix_micros(local_ts) - offset.cast("long") * to_micros(MINUTE)
    )
