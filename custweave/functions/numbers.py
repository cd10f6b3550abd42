"""Cast sums to 32-bit integers with configurable overflow handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, isnan, lit, pmod, raise_error, when

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
MONEY_SUM_TYPE = "decimal(28,2)"


def _wrap_on_overflow(value: Column) -> Column:
    unsigned = pmod((value % 2**32).cast("long"), lit(2**32))
    return when(unsigned > INT_MAX, unsigned - 2**32).otherwise(unsigned).cast("int")


def _clamp_on_overflow(value: Column) -> Column:
    clamped = (
        when(isnan(value.cast("double")), 0)
        .when(value > 0, INT_MAX)
        .when(value < 0, INT_MIN)
    )
    return coalesce(value.try_cast("int"), clamped.cast("int"))


def _raise_on_overflow(value: Column) -> Column:
    message = concat(value.cast("string"), lit(" does not fit a 32-bit integer"))
    return when(overflows_int(value), raise_error(message)).otherwise(
        value.try_cast("int")
    )


OVERFLOW_POLICIES = {
    "null": lambda value: value.try_cast("int"),
    "error": _raise_on_overflow,
    "wrap": _wrap_on_overflow,
    "clamp": _clamp_on_overflow,
}


def overflows_int(value: Column) -> Column:
    """Check whether the value, truncated toward zero, is outside the 32-bit range. Returns false for null."""
    return value.isNotNull() & value.try_cast("int").isNull()


def to_int(value: Column, on_overflow: str = "null") -> Column:
    """Truncate a number toward zero and cast it to a 32-bit integer, with the same result whether or not ANSI mode is on.

    `on_overflow` controls how out-of-range values are handled:

    - `null`: return null.
    - `error`: fail the job.
    - `wrap`: wrap around modulo 2**32, matching a non-ANSI cast of integers and decimals.
    - `clamp`: clamp to the nearest bound and map NaN to 0, matching a non-ANSI cast of doubles.
    """
    if on_overflow not in OVERFLOW_POLICIES:
        raise ValueError(
            f"on_overflow must be one of {', '.join(OVERFLOW_POLICIES)}, not {on_overflow!r}"
        )
    return OVERFLOW_POLICIES[on_overflow](value)


def sum_or_zero(amount: Column) -> Column:
    """Aggregate monetary amounts into an exact sum, returning 0 if there are no non-null amounts."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM_TYPE)
