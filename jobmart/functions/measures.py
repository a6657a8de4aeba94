"""Posting measures and bands shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract_all,
    translate,
    try_divide,
    unix_micros,
    when,
)

# Experience bands as (min months, max months, dashboard label).
EXPERIENCE_BANDS = (
    (0, 0, "Sin experiencia"),
    (1, 6, "1-6 meses"),
    (7, 12, "7-12 meses"),
    (13, 24, "1-2 años"),
    (25, 60, "2-5 años"),
)
OTHER_EXPERIENCE = "Más de 5 años"

_AMOUNT_PATTERN = r"\$([0-9]++(?:\.[0-9]++)*+)"
_MICROS_PER_DAY = 86_400_000_000


def sum_openings() -> Column:
    """Sum the number of openings. Return null if no posting specifies one."""
    return F.sum("cantidad_vacantes")


def flag_is_set(flag: str) -> Column:
    """Check whether a flag equals 1. The feed also sends other numbers, which count as unset."""
    return col(flag) == 1


def experience_band(months: Column) -> Column:
    """Return the band label for ``months``. Negative values fall in the last, open-ended band."""
    labels = (
        when(months.between(low, high), label) for low, high, label in EXPERIENCE_BANDS
    )
    return coalesce(*labels, lit(OTHER_EXPERIENCE))


def pay(salary_label: Column) -> Column:
    """Average the amounts (e.g. ``$1.200.000``) in a salary label. Return null if it has none."""
    amounts = regexp_extract_all(salary_label, lit(_AMOUNT_PATTERN), 1)
    total = aggregate(
        amounts,
        lit(0.0),
        lambda acc, amount: acc + translate(amount, ".", "").cast("double"),
    )
    return try_divide(total, array_size(amounts))


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which, unlike ``/``, stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor))


def ratio_to_tenths(numerator: Column, denominator: Column) -> Column:
    """Round an integer ratio to one decimal, half away from zero; null unless denominator > 0.

    Uses integer arithmetic to avoid floating-point errors when rounding ties.
    """
    scaled_numerator = numerator.cast("decimal(30,0)") * 20
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return when(
        denominator > 0,
        quotient(scaled_numerator + rounding_offset, denominator * 2) / 10,
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date(quotient(midnight_micros, _MICROS_PER_DAY).cast("int"))
