"""Column expressions. Every function returns a built-in Spark ``Column``, so
the work stays inside whole-stage code generation; none of them uses a Python UDF."""

from ovenbird.functions.credit import credit_grade, credit_score, income_bonus, keyed_draw
from ovenbird.functions.temperature import (NORMAL_LIMIT_C, fahrenheit, is_anomaly,
                                            is_missing, is_normal, to_float)
from ovenbird.functions.timetext import (READING_TIME_FORMAT, format_reading_time,
                                         parse_reading_time, run_date_from_file_name,
                                         utc_date)

__all__ = [
    "NORMAL_LIMIT_C", "READING_TIME_FORMAT", "credit_grade", "credit_score",
    "fahrenheit", "format_reading_time", "income_bonus", "is_anomaly", "is_missing",
    "is_normal", "keyed_draw", "parse_reading_time", "run_date_from_file_name",
    "to_float", "utc_date",
]
