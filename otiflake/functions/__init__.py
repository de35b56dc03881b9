"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Rounding is done in exact integer arithmetic because
rounding a ``double`` is not reliably half-up (``round(201/200, 2)``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Calendar defaults of the warehouse: three years of days.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2026-12-31"

# OTIF target and the dashboard's colour bands.
OTIF_TARGET = 0.90
ORANGE_FLOOR = 0.85

# Arrow used in lane labels: U+2192 with one space on each side.
LANE_ARROW = " → "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Computed as ``sign(num) * ((2 * |num| * s + den) div (2 * den)) / s`` on
    64-bit integers (``den`` must be positive); NULL when ``den`` is 0 or NULL.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    s = 10**places
    mag = (F.lit(2) * F.abs(n) * F.lit(s) + d).cast("long")
    q = F.call_function("div", mag, F.lit(2) * d)
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(s))
    )


def rate(num: Column | str, den: Column | str) -> Column:
    """Ratio rounded half-up to 4 places, NULL when the denominator is 0."""
    return half_up_ratio(num, den, 4)


def avg2(total: Column | str, count: Column | str) -> Column:
    """Mean from a sum and a count of non-NULL values, rounded half-up to 2 places."""
    return half_up_ratio(total, count, 2)


def band(rate_col: Column | str, green: float = OTIF_TARGET, orange: float = ORANGE_FLOOR) -> Column:
    """Dashboard colour band of an OTIF rate."""
    r = _col(rate_col)
    return F.when(r >= green, "Green").when(r >= orange, "Orange").otherwise("Red")


def lane_label(origin_city: Column | str, dest_city: Column | str) -> Column:
    """``origin → dest``; NULL when either city is NULL."""
    return F.concat(_col(origin_city), F.lit(LANE_ARROW), _col(dest_city))


def date_id(d: Column | str) -> Column:
    """yyyymmdd integer key of a date."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def calendar_attributes(d: Column | str, prefix: str = "") -> list[Column]:
    """The calendar dimension's attributes of a date, as named columns.

    Week is the ISO week (Monday first), shown beside the calendar year;
    day of week runs 1 = Monday .. 7 = Sunday.
    """
    c = _col(d)
    return [
        F.year(c).alias(f"{prefix}year"),
        F.month(c).alias(f"{prefix}month"),
        F.date_format(c, "MMMM").alias(f"{prefix}month_name"),
        F.weekofyear(c).alias(f"{prefix}week_of_year"),
        F.dayofmonth(c).alias(f"{prefix}day_of_month"),
        (F.weekday(c) + 1).alias(f"{prefix}day_of_week"),
        (F.weekday(c) >= 5).alias(f"{prefix}is_weekend"),
    ]


def in_calendar(d: Column | str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    """True when a date lies in the calendar dimension's inclusive range.

    The calendar holds every day of the range, so an inner join with it is
    exactly this range filter, which Spark can push down to the scan.
    """
    return _col(d).between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def flag(cond: Column) -> Column:
    """0/1 integer flag; a NULL condition counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double (negative when ``end`` is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


# Largest row count a lookup table may have to be broadcast explicitly.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only for a table whose counted size is within ``limit`` rows.

    Beyond the limit the table is returned unchanged and Spark plans a
    shuffled join instead.
    """
    return F.broadcast(df) if rows <= limit else df


def lookup(dimension: DataFrame, *columns: str) -> DataFrame:
    """Columns of a dimension, counted first and sent to every task while they are few.

    Facts joined with it by a code then stay where they are; a shuffle would put
    all rows of a frequent code in one task.
    """
    wanted = dimension.select(*columns)
    return broadcast_if_small(wanted, wanted.count())
