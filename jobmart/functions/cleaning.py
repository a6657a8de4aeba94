"""Cleaning rules that convert raw feed values for storage."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    coalesce,
    lit,
    regexp_extract,
    replace,
    substring,
    transform,
    translate,
    when,
)

from jobmart.functions.json_values import JsonValue

# Mojibake (UTF-8 decoded as Latin-1) replacements for accented letters, applied in order.
# The last pair is a catch-all, so a garbled "ñ" becomes "Í±".
SECTOR_REPAIRS = (
    ("Ã³", "ó"),
    ("Ã\N{SOFT HYPHEN}", "í"),
    ("Ã©", "é"),
    ("Ãº", "ú"),
    ("Ã¡", "á"),
    ("Ã", "Í"),
)

_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DATE_LENGTH = len("yyyy-mm-dd")

# All Unicode decimal digits. They occur only in the first two planes.
_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x20000))))
_DIGIT_VALUES = "".join(str(unicodedata.decimal(digit)) for digit in _DIGITS)
_LOOSE_INTEGER_PATTERN = r"(?U)^\s*+([+-]?[0-9]++(?:_[0-9]++)*+)\s*+\z"


def clean_date(text: Column) -> Column:
    """Parse the date prefix of ``text``, ignoring any time or offset. Return null if invalid."""
    date_prefix = substring(text, 1, _DATE_LENGTH)
    return when(date_prefix.rlike(_DATE_PATTERN), date_prefix.try_cast("date"))


def repair_sector(
    text: Column, repairs: Sequence[tuple[str, str]] = SECTOR_REPAIRS
) -> Column:
    """Repair a sector name's encoding and trim whitespace. Return null for empty input."""
    repaired = text
    for mojibake, replacement in repairs:
        repaired = replace(repaired, lit(mojibake), lit(replacement))
    return when(text != "", btrim(repaired, lit(_WHITE_SPACE)))


def clean_flag(value: JsonValue) -> Column:
    """Cast a flag to an integer, returning 0 if it is empty and null if the cast fails.

    Unlike measures, flags allow any Unicode digits, underscore separators and whitespace padding.
    """
    digits = regexp_extract(
        translate(value.string, _DIGITS, _DIGIT_VALUES), _LOOSE_INTEGER_PATTERN, 1
    )
    lenient_int = replace(digits, lit("_")).try_cast("int")
    return coalesce(value.integer, when(value.is_falsy, 0), lenient_int)


def take_until_null(elements: Column) -> Column:
    """Return the elements before an array's first null, truncating a malformed list."""
    null_pos = array_position(
        transform(elements, lambda element: element.isNull()), True
    )
    return when(
        null_pos > 0, F.slice(elements, 1, (null_pos - 1).cast("int"))
    ).otherwise(elements)
