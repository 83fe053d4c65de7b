"""Reading-time text, run dates and UTC dates.

Reading times are factory wall-clock times without a zone, written as
``yyyy-MM-dd HH:mm:ss``.  Parsing is strict: ``T`` or ``/`` separators, fractions
of a second, missing zero padding, spaces and impossible dates all give NULL.
The text's shape is checked first (19 characters, separators at their fixed
places, digits everywhere else); only then is it cast to TIMESTAMP_NTZ with
``try_cast``, which rejects impossible dates and times, never applies a time
zone and never fails the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Landed files are named sensor_data_<yyyyMMdd>_<token>.json; the digits are the run date.
_RUN_DATE_IN_FILE_NAME = r"sensor_data_(\d{8})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def has_reading_time_shape(text: Column) -> Column:
    """True when text is exactly dddd-dd-dd dd:dd:dd with ASCII digits d."""
    return (F.length(text) == 19) & text.rlike(_SHAPE)


def parse_reading_time(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ, else NULL."""
    text = _col(text)
    return F.when(has_reading_time_shape(text), text.try_cast("timestamp_ntz"))


def format_reading_time(ts: Column | str) -> Column:
    """Format a wall-clock time back to ``yyyy-MM-dd HH:mm:ss`` text.

    ``date_format`` would pass a TIMESTAMP_NTZ through the session time zone and
    move times inside a daylight-saving gap; the string cast never applies a zone.
    """
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def hour_start(ts: Column | str) -> Column:
    """A wall-clock time truncated to its clock hour, as TIMESTAMP_NTZ, zone-free."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def wall_clock_instant(ts: Column | str) -> Column:
    """A TIMESTAMP instant whose UTC reading equals the wall-clock TIMESTAMP_NTZ value.

    Watermarks need a zoned TIMESTAMP; building it from the fields never consults
    the session time zone.
    """
    ts = _col(ts)
    seconds = (F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600
               + F.minute(ts) * 60 + F.second(ts))
    return F.timestamp_seconds(seconds)


def instant_to_wall_clock(ts: Column | str) -> Column:
    """The TIMESTAMP_NTZ whose value is the instant's UTC reading (inverse of
    :func:`wall_clock_instant`), built from its fields without a session zone."""
    seconds = F.unix_seconds(_col(ts))
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    in_day = F.pmod(seconds, F.lit(86400))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                (in_day / 3600).cast("int"), (F.pmod(in_day, F.lit(3600)) / 60)
                                .cast("int"), F.pmod(in_day, F.lit(60)).cast("int"))


def run_date_digits(file_name: Column | str) -> Column:
    """The eight run-date digits of a landed file name (``yyyyMMdd``), or NULL."""
    digits = F.regexp_extract(_col(file_name), _RUN_DATE_IN_FILE_NAME, 1)
    return F.when(digits != "", digits)


def run_date_from_file_name(file_name: Column | str) -> Column:
    """The run date named by a landed file, never derived from reading times."""
    return F.try_to_date(run_date_digits(file_name), "yyyyMMdd")


def utc_date(instant: Column | str) -> Column:
    """Calendar date of a TIMESTAMP instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(instant)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)
