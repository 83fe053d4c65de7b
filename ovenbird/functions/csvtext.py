"""Parsing of staged CSV lines held as text.

Staged files carry the header ``sensor_id,timestamp,temperature,status,temperature_f``.
A data line is valid when, after one trailing carriage return is removed and
double quotes are honoured, it has exactly five fields, its timestamp parses
strictly and both temperatures parse as doubles.  Fields are split by Spark's own
CSV parser (``from_csv``), so quoted commas are handled on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ovenbird.functions.timetext import parse_reading_time
from ovenbird.schemas import STAGED_COLUMNS

_FIELDS_DDL = ", ".join(f"{c} STRING" for c in STAGED_COLUMNS)


def strip_carriage_return(line: Column) -> Column:
    """Remove one carriage return at the very end of the line."""
    return F.regexp_replace(line, r"\r\z", "")


def field_count(clean_line: Column) -> Column:
    """Number of comma-separated fields, not counting commas inside double quotes."""
    unquoted = F.regexp_replace(clean_line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def split_fields(clean_line: Column) -> Column:
    """The five staged fields as a struct of strings (empty text gives NULL)."""
    return F.from_csv(clean_line, _FIELDS_DDL, {"mode": "PERMISSIVE", "escape": '"'})


def typed_fields(fields: Column) -> dict[str, Column]:
    """Typed staged columns from the struct of :func:`split_fields`."""
    return {
        "sensor_id": fields["sensor_id"],
        "timestamp": parse_reading_time(fields["timestamp"]),
        "temperature": fields["temperature"].try_cast("double"),
        "status": fields["status"],
        "temperature_f": fields["temperature_f"].try_cast("double"),
    }
