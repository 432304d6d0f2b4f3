"""Column functions shared by batch and streaming jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation.
"""

from roadgauge.functions.congestion import (
    computed_grade,
    congestion_score,
    grade_from_tenths,
    is_heavy,
    score_tenths,
    vehicle_total,
)
from roadgauge.functions.timeparse import (
    format_utc_micros,
    local_date,
    local_hour,
    parse_iso_timestamp,
    utc_date,
    utc_hour,
    weekday,
)

__all__ = [
    "computed_grade",
    "congestion_score",
    "format_utc_micros",
    "grade_from_tenths",
    "is_heavy",
    "local_date",
    "local_hour",
    "parse_iso_timestamp",
    "score_tenths",
    "utc_date",
    "utc_hour",
    "vehicle_total",
    "weekday",
]
