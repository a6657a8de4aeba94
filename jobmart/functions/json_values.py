"""Column expressions for inspecting and converting loosely typed JSON values."""

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    forall,
    length,
    lit,
    schema_of_variant,
    substring,
    to_json,
    try_variant_get,
    when,
)

# Spark's string representations of zero, false and empty container variants.
_ZERO_TEXTS = ("0", "0.0", "-0.0", "false")
_EMPTY_CONTAINER_TEXTS = ("[]", "{}")

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_BIGINT_DIGITS = 18


def printed(variant: Column) -> Column:
    """Cast a variant to a string. JSON null becomes SQL null."""
    return try_variant_get(variant, "$", "string")


def infer_json_type(text: Column) -> Column:
    """Infer the type of compact JSON ``text`` from its first character."""
    type_names = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    cases = (when(text.startswith(prefix), name) for prefix, name in type_names.items())
    return coalesce(*cases, lit("number"))


class JsonValue:
    """A JSON value that may be missing, null or of any type.

    Most checks need only the string from :func:`printed`, so the more expensive variant type
    lookup runs only for ambiguous text such as ``0`` versus ``"0"``. On large inputs, precompute
    that string as a column and pass it in to avoid recomputing it for every check.
    """

    def __init__(self, variant: Column, precomputed_string: Column | None = None):
        self.variant = variant
        self.printed = (
            printed(variant) if precomputed_string is None else precomputed_string
        )

    @cached_property
    def _sql_type(self) -> Column:
        return schema_of_variant(self.variant)

    @cached_property
    def json_type(self) -> Column:
        """The JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
        # Keyed by the first three letters of each SQL type that parsed JSON can have.
        type_names = {
            "STR": "string",
            "BIG": "number",
            "DEC": "number",
            "DOU": "number",
            "VOI": "null",
            "BOO": "boolean",
            "ARR": "array",
            "OBJ": "object",
        }
        type_map = create_map(
            *(lit(part) for entry in type_names.items() for part in entry)
        )
        return type_map[substring(self._sql_type, 1, 3)]

    @cached_property
    def is_string(self) -> Column:
        return self._sql_type.eqNullSafe("STRING")

    @cached_property
    def is_container(self) -> Column:
        """True for an array or an object."""
        starts_with_bracket = self.printed.startswith("[") | self.printed.startswith(
            "{"
        )
        return self.printed.isNotNull() & starts_with_bracket & ~self.is_string

    @cached_property
    def is_blank(self) -> Column:
        """True if missing, null, an empty string, zero or false."""
        return self._is_nothing_or(_ZERO_TEXTS)

    @cached_property
    def is_falsy(self) -> Column:
        """True if blank, an empty array or an empty object."""
        return self._is_nothing_or(_ZERO_TEXTS + _EMPTY_CONTAINER_TEXTS)

    def _is_nothing_or(self, literals: tuple[str, ...]) -> Column:
        is_null_or_empty = self.printed.isNull() | (self.printed == "")
        return is_null_or_empty | (self.printed.isin(*literals) & ~self.is_string)

    @cached_property
    def string(self) -> Column:
        """The value if it is a string, otherwise null."""
        return when(self.is_string, self.printed)

    @cached_property
    def text(self) -> Column:
        """The value as text: strings unchanged, other types as JSON, null if missing or null."""
        # Spark renders 12.0 as 12, but its type (decimal with scale 0) differs from an integer's.
        needs_decimal_suffix = (
            self.printed.between("-", ":")
            & (length(self.printed) <= _BIGINT_DIGITS)
            & self._sql_type.endswith(",0)")
        )
        return when(needs_decimal_suffix, concat(self.printed, lit(".0"))).otherwise(
            self.printed
        )

    @cached_property
    def integer(self) -> Column:
        """The integer value of a boolean, number (truncated) or digit string, otherwise null."""
        return when(
            self.printed.rlike(_INTEGER_PATTERN), self.printed.try_cast("int")
        ).when(
            self.printed.isNotNull() & ~self.is_string,
            try_variant_get(self.variant, "$", "int"),
        )

    @cached_property
    def indented(self) -> Column:
        """The value as JSON text, pretty-printed for an object or an array of objects."""
        objects = try_variant_get(self.variant, "$", "array<map<string,variant>>")
        candidates = (
            when(forall(objects, lambda element: element.isNotNull()), objects),
            try_variant_get(self.variant, "$", "array<variant>"),
            try_variant_get(self.variant, "$", "map<string,variant>"),
            self.variant,
        )
        return coalesce(
            *(to_json(candidate, {"pretty": "true"}) for candidate in candidates)
        )
