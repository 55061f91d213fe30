"""Column expressions for taxi trips.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and predicate pushdown still sees the cleaning rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns the cleaning rule tests, in the order failures are reported.
TESTED_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")

# The eight charges whose sum is the trip total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

PICKUP = "tpep_pickup_datetime"
CALENDAR_COLUMNS = ("pickup_year", "pickup_month", "pickup_day", "pickup_hour")
HOUR_KEYS = CALENDAR_COLUMNS
MONTH_KEYS = ("pickup_year", "pickup_month")

# Money and distances carry two decimals; sums are taken exactly at this scale.
EXACT_MONEY = "decimal(18,2)"
# Wide enough for any single charge, with room for sub-cent digits.
EXACT_PART = "decimal(28,10)"


def keep_condition(columns=TESTED_COLUMNS) -> Column:
    """The cleaning rule as a filter: every tested column is above zero.

    NULL fails (a filter drops NULL) and NaN passes (Spark orders NaN above
    every number). Kept as a plain conjunction so it reaches the Parquet scan.
    """
    return reduce(lambda a, b: a & b, [F.col(c) > 0 for c in columns])


def is_kept(columns=TESTED_COLUMNS) -> Column:
    """The cleaning rule as a non-NULL boolean, for counting."""
    return F.coalesce(keep_condition(columns), F.lit(False))


def failed_checks(columns=TESTED_COLUMNS) -> Column:
    """Names of the tested columns that are NULL or not above zero, in order."""
    flags = [
        F.when(F.coalesce(F.col(c) > 0, F.lit(False)), F.lit(None)).otherwise(F.lit(c))
        for c in columns
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def calendar_parts(ts: str = PICKUP) -> dict[str, Column]:
    """Year, month, day of month and hour of a zone-less timestamp, as ints."""
    t = F.col(ts)
    return {
        "pickup_year": F.year(t),
        "pickup_month": F.month(t),
        "pickup_day": F.dayofmonth(t),
        "pickup_hour": F.hour(t),
    }


def rounded_ratio(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale`` rounded half up to two decimals.

    The divisor 0 gives NULL instead of an error; Spark rounds the shortest
    decimal form of the double, so 2.01 / 2 gives 1.01.
    """
    q = F.try_divide(numerator, denominator)
    if scale != 1.0:
        q = q * F.lit(scale)
    return F.round(q, 2)


def fare_per_mile() -> Column:
    return rounded_ratio(F.col("fare_amount"), F.col("trip_distance"))


def tip_percentage() -> Column:
    """Tip over fare (not over total), divided first and multiplied second."""
    return rounded_ratio(F.col("tip_amount"), F.col("fare_amount"), 100.0)


def _is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact_total(parts=CHARGE_COLUMNS) -> Column:
    """Sum of the charge columns, rounded half to even to two decimals.

    Parts are added as decimals of their shortest decimal form, so
    0.1 + 0.2 gives 0.3. A NULL part gives NULL; a NaN or infinite part falls
    back to double arithmetic and so yields NaN or infinity.
    """
    cols = [F.col(p) for p in parts]
    exact = reduce(lambda a, b: a + b, [c.try_cast(EXACT_PART) for c in cols])
    approx = reduce(lambda a, b: a + b, cols)
    finite = reduce(lambda a, b: a & b, [_is_finite(c) for c in cols])
    return (
        F.when(finite, F.bround(exact, 2).cast("double"))
        .otherwise(F.bround(approx, 2))
    )


def total_mismatch(computed: Column, total: Column, tolerance: str = "0.005") -> Column:
    """True when both totals are known and differ by more than ``tolerance``.

    Compared as decimals, so a difference of exactly one half cent is not a
    mismatch because of binary rounding.
    """
    both = computed.isNotNull() & total.isNotNull()
    finite = _is_finite(computed) & _is_finite(total)
    exact_diff = F.abs(computed.try_cast(EXACT_PART) - total.try_cast(EXACT_PART))
    return both & F.when(finite, exact_diff > F.lit(tolerance).cast(EXACT_PART)).otherwise(
        F.abs(computed - total) > F.lit(float(tolerance))
    )


def exact_sum_parts(col: str, prefix: str) -> list[Column]:
    """Aggregates from which :func:`exact_sum` rebuilds the sum of ``col``.

    Values that survive a round trip through ``decimal(18,2)`` are summed
    exactly; if any value does not (NaN, infinity, more decimals), the plain
    double sum is used instead. The result then does not depend on how rows
    are split over tasks, so incremental and batch runs agree exactly.
    """
    x = F.col(col)
    d = x.try_cast(EXACT_MONEY)
    round_trips = F.coalesce(d.cast("double") == x, F.lit(False))
    return [
        F.sum(d).alias(f"{prefix}_dec"),
        F.sum(x).alias(f"{prefix}_dbl"),
        F.count_if(x.isNotNull() & ~round_trips).alias(f"{prefix}_inexact"),
        F.count(x).alias(f"{prefix}_n"),
    ]


def exact_sum(prefix: str) -> Column:
    return F.when(
        F.col(f"{prefix}_inexact") == 0, F.col(f"{prefix}_dec").cast("double")
    ).otherwise(F.col(f"{prefix}_dbl"))


def exact_mean(prefix: str) -> Column:
    return F.try_divide(exact_sum(prefix), F.col(f"{prefix}_n").cast("double"))
