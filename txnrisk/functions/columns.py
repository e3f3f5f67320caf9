"""Column expressions shared by batch and streaming code.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and works on streaming frames too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3958.8

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# The 14 merchant category labels of the source export, in alphabetical order.
CATEGORIES = [
    "entertainment",
    "food_dining",
    "gas_transport",
    "grocery_net",
    "grocery_pos",
    "health_fitness",
    "home",
    "kids_pets",
    "misc_net",
    "misc_pos",
    "personal_care",
    "shopping_net",
    "shopping_pos",
    "travel",
]
GENDERS = ["F", "M"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into null so every later comparison and aggregate skips it."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def blank_to_null(c: str | Column) -> Column:
    """Null for a string that is empty after trimming spaces."""
    c = col(c)
    return F.when(F.trim(c) != "", c)


def is_missing(c: str | Column, dtype: DataType) -> Column:
    """Type-aware missing test: null, NaN for floats, '' for strings."""
    c = col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, StringType):
        return c.isNull() | (c == "")
    return c.isNull()


def parse_timestamp(c: str | Column, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Strict text-to-timestamp: anything that does not format back to itself is null.

    Impossible dates, padding, short fields and empty text all give null
    instead of failing the job, as the raw export carries all of them.
    """
    c = col(c)
    ts = F.try_to_timestamp(c, F.lit(fmt))
    return F.when(F.date_format(ts, fmt) == c, ts)


def parse_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """Strict text-to-date with the same round-trip rule as ``parse_timestamp``."""
    c = col(c)
    d = F.to_date(F.try_to_timestamp(c, F.lit(fmt)))
    return F.when(F.date_format(d, fmt) == c, d)


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance; null when any coordinate is null."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # A rounding error can push a past 1; clamp it without least(), which skips nulls.
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def hour_of(ts: Column) -> Column:
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    """1 for Saturday or Sunday, 0 otherwise, null when the time is null."""
    return F.when(ts.isNotNull(), day_of_week(ts).isin(5, 6).cast("int"))


def age_in_years(dob: Column, ts: Column) -> Column:
    """Whole 365-day years from birth to the calendar date of the transaction."""
    return F.floor(F.datediff(F.to_date(ts), dob) / F.lit(365)).cast("int")


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is null."""
    return F.when(cond, 1).otherwise(0)


def location_mismatch(distance_km: Column, limit: float = 80.0) -> Column:
    return flag(distance_km > limit)


def foreign_transaction(distance_km: Column, limit: float = 150.0) -> Column:
    return flag(distance_km > limit)


def night_transaction(hour: Column) -> Column:
    """Hours 22-23 and 0-6 count as night for the risk flag (hour 6 included)."""
    return flag((hour >= 22) | (hour <= 6))


def log1p_guarded(c: Column) -> Column:
    """ln(1 + x), null when x is null or at most -1 (turn NaN into null first)."""
    return F.when(c > -1, F.log1p(c))


def normalize_category(c: str | Column) -> Column:
    """Lower-case, trim, and turn each space, & and / into _."""
    return F.translate(F.lower(F.trim(col(c))), " &/", "___")


def normalize_gender(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


def round_half_up(c: Column, places: int) -> Column:
    return F.round(c, places)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM
