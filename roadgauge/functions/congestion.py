"""The congestion rule: vehicle total, weighted score and 1-5 grade.

The score is kept in integer tenths (car 10, motorbike 4, bus 25, truck 25),
so it is exact: ten motorbikes score exactly 4.0, never 3.9999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadgauge.constants import GRADE_CUTS, HEAVY_GRADE, SCORE_WEIGHTS_TENTHS, VEHICLE_NAMES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vehicle_total(car="car", motorbike="motorbike", bus="bus", truck="truck") -> Column:
    """Unweighted sum of the four class counts; null where it doesn't fit the counts' type."""
    return F.try_add(F.try_add(F.try_add(_col(car), _col(motorbike)), _col(bus)), _col(truck))


def score_tenths(car="car", motorbike="motorbike", bus="bus", truck="truck") -> Column:
    """Weighted score times ten, as an exact integer (a missing count adds 0)."""
    parts = dict(zip(VEHICLE_NAMES, (car, motorbike, bus, truck)))
    expr = None
    for name in VEHICLE_NAMES:
        term = F.coalesce(_col(parts[name]).cast("long"), F.lit(0)) * F.lit(SCORE_WEIGHTS_TENTHS[name])
        expr = term if expr is None else expr + term
    return expr


def congestion_score(car="car", motorbike="motorbike", bus="bus", truck="truck") -> Column:
    """Weighted score car + 0.4 motorbike + 2.5 bus + 2.5 truck, as a double."""
    return score_tenths(car, motorbike, bus, truck).cast("double") / F.lit(10.0)


def grade_from_tenths(tenths: Column, cuts=GRADE_CUTS) -> Column:
    """Grade 1 below the first cut, 2 below the second, ..., otherwise len(cuts) + 1."""
    expr = F.when(tenths < F.lit(cuts[0] * 10), F.lit(1))
    for i, cut in enumerate(cuts[1:], start=2):
        expr = expr.when(tenths < F.lit(cut * 10), F.lit(i))
    return expr.otherwise(F.lit(len(cuts) + 1)).cast("int")


def computed_grade(car="car", motorbike="motorbike", bus="bus", truck="truck", cuts=GRADE_CUTS) -> Column:
    """The grade the counts deserve under the congestion rule."""
    return grade_from_tenths(score_tenths(car, motorbike, bus, truck), cuts)


def is_heavy(grade: Column | str, heavy_grade: int = HEAVY_GRADE) -> Column:
    """Heavy congestion: grade 4 or 5."""
    return _col(grade) >= F.lit(heavy_grade)
