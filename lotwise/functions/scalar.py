"""Column expressions shared by the plant's queries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pounds in one kilogram: grading counts are per pound, receipt counts per kg.
KG_TO_LB = 2.20462

# Purchase order used when a packing session names none.
PLACEHOLDER_PO = "DUMMY"

# The eight calendar-date operators of the yield reports.
DATE_OPERATORS = ("equals", "notEquals", "beforeDate", "beforeOrOnDate", "afterDate",
                  "afterOrOnDate", "inDateRange", "notInDateRange")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b``, NULL when ``b`` is 0 or NULL."""
    return F.try_divide(col(a), F.nullif(col(b), F.lit(0)))


def percent(a: str | Column, b: str | Column) -> Column:
    """``a / b * 100``, NULL when ``b`` is 0 or NULL."""
    return ratio(a, b) * F.lit(100.0)


def round_half_up(c: str | Column, scale: int = 0) -> Column:
    """Round ties away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(col(c), scale)


def exact(c: str | Column) -> Column:
    """A measure as a decimal, so sums do not depend on the order of addition."""
    return col(c).cast("decimal(22,6)")


def pouches_per_carton(style: str | Column) -> Column:
    """Pouches per master carton from a packing style such as ``6x2``.

    The integer formed by the leading digits of the style's first two
    characters: ``6x2`` gives 6, ``10x1`` 10, ``100x1`` 10, ``x`` 0; NULL stays NULL.
    """
    style = col(style)
    digits = F.regexp_extract(F.substring(style, 1, 2), r"^[0-9]+", 0)
    number = F.coalesce(F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int")), F.lit(0))
    return F.when(style.isNull(), F.lit(None).cast("int")).otherwise(number)


def clean_po(po: str | Column) -> Column:
    """Customer purchase order with leading spaces removed; blank or missing gives DUMMY."""
    return F.coalesce(F.nullif(F.ltrim(col(po)), F.lit("")), F.lit(PLACEHOLDER_PO))


def _micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of a zone-less timestamp's wall-clock time."""
    return ((F.hour(ts) * 60 + F.minute(ts)) * 60 + F.second(ts)).cast("bigint") * 1_000_000 \
        + F.date_format(ts, "SSSSSS").cast("bigint")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` of zone-less timestamps.

    Computed from calendar days and time of day, so the session's time zone
    (and its daylight-saving changes) cannot shift it.
    """
    a, b = col(start), col(end)
    return (F.datediff(F.to_date(b), F.to_date(a)).cast("bigint") * 86_400_000_000
            + _micros_of_day(b) - _micros_of_day(a))


def _truncated(micros: Column, unit: int) -> Column:
    """Whole units in ``micros``, truncated toward zero."""
    whole = F.floor(F.abs(micros) / F.lit(unit)).cast("bigint")
    return F.when(micros < 0, -whole).otherwise(whole)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end``, exact to the microsecond."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return _truncated(micros_between(start, end), 60_000_000)


def whole_hours(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return _truncated(micros_between(start, end), 3_600_000_000)


def _month_index(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def _micros_into_month(ts: Column) -> Column:
    return F.dayofmonth(ts).cast("bigint") * F.lit(86_400_000_000) + _micros_of_day(ts)


def _forward_months(a: Column, b: Column) -> Column:
    short = F.when(_micros_into_month(b) < _micros_into_month(a), 1).otherwise(0)
    return (_month_index(b) - _month_index(a) - short).cast("bigint")


def whole_months(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from ``start`` to ``end``, truncated toward zero.

    A month is complete when the end's day of month and time of day reach the
    start's: 31 January to 28 February is 0, 31 May to 1 July is 1.
    """
    a, b = col(start), col(end)
    return F.when(a <= b, _forward_months(a, b)).otherwise(-_forward_months(b, a))


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A zone-less timestamp literal, built from text so that neither the
    session's nor the Python process's time zone can shift it."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: str | _dt.date | _dt.datetime) -> Column:
    """A date literal, built from text."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value[:10])
    elif isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def months_before(as_of: str | _dt.datetime, months: int) -> _dt.datetime:
    """``as_of`` minus whole calendar months, day clamped to the month's end."""
    import calendar

    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    month_index = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(month_index, 12)
    day = min(as_of.day, calendar.monthrange(year, month + 1)[1])
    return as_of.replace(year=year, month=month + 1, day=day)


def date_operator(day: str | Column, operator: str, t1: str | _dt.date,
                  t2: str | _dt.date | None = None) -> Column:
    """Predicate for one of the eight calendar-date operators on the date ``day``.

    Ranges include both ends. A range operator without ``t2``, or an unknown
    operator, is an error.
    """
    d = col(day)
    a = date_literal(t1)
    if operator in ("inDateRange", "notInDateRange"):
        if t2 is None:
            raise ValueError(f"operator {operator!r} needs two dates")
        b = date_literal(t2)
        inside = (d >= a) & (d <= b)
        return inside if operator == "inDateRange" else ((d < a) | (d > b))
    predicates = {
        "equals": d == a, "notEquals": d != a, "beforeDate": d < a,
        "beforeOrOnDate": d <= a, "afterDate": d > a, "afterOrOnDate": d >= a,
    }
    if operator not in predicates:
        raise ValueError(f"unknown date operator {operator!r}; expected one of {DATE_OPERATORS}")
    return predicates[operator]


def sorted_distinct_join(c: str | Column, sep: str) -> Column:
    """Aggregate: distinct non-NULL values ascending, joined by ``sep``; NULL if none."""
    values = F.array_sort(F.collect_set(col(c)))
    return F.when(F.size(values) > 0, F.array_join(values, sep))
