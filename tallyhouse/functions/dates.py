"""Date parsing and time zone conversion, independent of the session and system time zones."""

import re
import zoneinfo
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.functions.text import first_label, text_array

_YEAR_MONTH = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Date formats commonly used in order files.
DAY_FORMATS = ("YYYY-MM-DD", "YYYY/MM/DD", "YYYYMMDD")

_DAY_PARTS = {
    "YYYY": "(?!0000)(?<year>[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "DD": "(?<day>[0-9]{2})",
}
_TIME_OF_DAY = "[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"

# Format of a city's local time in weather records.
LOCAL_TIME_FORMAT = "MM/dd/yyyy HH:mm"

# IANA aliases that Java does not support, mapped to their canonical zones.
_JAVA_UNSUPPORTED_ZONE_ALIASES = {
    "EST": "America/Panama",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def is_year_month(text: Column) -> Column:
    """Return whether ``text`` is exactly ``YYYY-MM`` with a month from 01 to 12; false for null."""
    return F.coalesce(text.rlike(_YEAR_MONTH), F.lit(False))


def to_date(text: Column, pattern: str | None = None) -> Column:
    """Parse ``text`` as a date using the Spark datetime ``pattern`` if given, otherwise strictly as ``YYYY-MM-DD``.

    Return null for other formats and invalid dates.
    """
    return (
        F.try_to_date(text, pattern)
        if pattern
        else F.when(text.rlike(_DATE), text.try_cast("date"))
    )


def day_in_formats(text: Column, formats: Sequence[str] = DAY_FORMATS) -> Column:
    """Parse trimmed ``text`` with the first of ``formats`` that yields a valid date, or return null.

    A format is ``YYYY``, ``MM`` and ``DD`` in any order, with any separators. The date may be followed by a space or
    ``T`` and a 24-hour time with optional seconds, which is validated and discarded.
    """
    if not formats:
        raise ParameterError("at least one date format is needed")
    iso_dates = (
        F.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, "${year}-${month}-${day}"),
        )
        for pattern in map(_day_pattern, formats)
    )
    return F.coalesce(*(iso_date.try_cast("date") for iso_date in iso_dates))


def _day_pattern(day_format: str) -> str:
    tokens = re.split("(YYYY|MM|DD)", day_format.upper())
    if sorted(tokens[1::2]) != sorted(_DAY_PARTS) or re.search(
        "[A-Z]", "".join(tokens[::2])
    ):
        raise ParameterError(
            f"a date format is YYYY, MM and DD, once each, and separators; got {day_format!r}"
        )
    date_regex = "".join(_DAY_PARTS.get(token) or re.escape(token) for token in tokens)
    return rf"(?U)\A\s*+{date_regex}(?:{_TIME_OF_DAY})?\s*+\z"


def extract_year_month(text: Column) -> Column:
    """Extract ``YYYY-MM`` from a ``YYYY-MM-DD`` string, or return null if it is not a valid date."""
    return F.when(to_date(text).isNotNull(), F.substring_index(text, "-", 2))


def resolve_timezone(name: Column) -> Column:
    """Resolve an exact IANA ``name`` to a Spark-compatible time zone ID. Return null for any other name.

    Spark itself also accepts offsets and abbreviations such as ``+09:00`` or ``PST``, and fails the
    whole job on a misspelled name.
    """
    is_iana_name = F.array_contains(text_array(_zone_names()), name)
    alias_target = first_label(
        (zone, name == alias) for alias, zone in _JAVA_UNSUPPORTED_ZONE_ALIASES.items()
    )
    return F.when(
        is_iana_name,
        F.try_reflect(
            F.lit("java.time.ZoneId"), F.lit("of"), F.coalesce(alias_target, name)
        ),
    )


@cache
def _zone_names() -> list[str]:
    return sorted(zoneinfo.available_timezones())


def to_local_timestamp(timestamp: Column, zone: Column) -> Column:
    """Convert ``timestamp`` to local time in ``zone``, as a ``TIMESTAMP_NTZ``."""
    return F.convert_timezone(F.lit("UTC"), zone, _to_utc_timestamp_ntz(timestamp))


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)


def format_local_time(timestamp: Column, zone: Column) -> Column:
    """Format ``timestamp`` as local time in ``zone`` using ``LOCAL_TIME_FORMAT``; null if the zone is null."""
    local_timestamp = to_local_timestamp(timestamp, zone)
    # date_format would convert through the session time zone and shift times that fall in its gaps (e.g. DST).
    text = F.to_csv(
        F.struct(local_timestamp), {"timestampNTZFormat": LOCAL_TIME_FORMAT}
    )
    return F.when(local_timestamp.isNotNull(), text)


def utc_offset_minutes(timestamp: Column, zone: Column) -> Column:
    """Return the UTC offset (local time minus UTC) of ``zone`` at ``timestamp``, in minutes."""
    offset_seconds = F.unix_seconds(
        F.from_utc_timestamp(timestamp, zone)
    ) - F.unix_seconds(timestamp)
    return (offset_seconds / 60).cast("int")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return _to_utc_timestamp_ntz(timestamp).cast("date")


def utc_hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
