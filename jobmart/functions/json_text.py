"""Parse JSON text into variants, preserving values the variant type cannot represent.

Variants round huge numbers, cannot represent lone surrogates, and are built recursively. Huge
numbers and deeply nested values are therefore parsed as strings of their JSON text. With ``marked``,
these values and lone surrogates also get markers so :func:`to_lossless_json` can restore them.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    translate,
    try_parse_json,
    when,
)

# When JSON is too deeply nested for the default parser, values beyond this depth become strings.
MAX_NESTING_DEPTH = 500

_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1)),
}

# Markers are random to avoid collisions with input data.
_MARKER = f"#{uuid.uuid4().hex}"
_OPEN, _CLOSE, _BACKSLASH, _QUOTE = (_MARKER + suffix for suffix in "ocbq")

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_BRACKET_PATTERN = rf'\G(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+[\[\]{{}}]'

# Matches numbers with at least 39 digits or an exponent of at least 300.
_HUGE_NUMBER_PATTERN = (
    r"-?[1-9](?:[0-9]{38,}+(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
    r"|[0-9]*+(?:\.[0-9]++)?+[eE]\+?(?:[1-9][0-9]{3,}+|[3-9][0-9]{2}))(?=\s*+[,\]}])"
)
_HUGE_NUMBER_PREFILTER_PATTERN = r"[0-9](?:[0-9]{38}|[eE]\+?[0-9]{3})"
_OTHER_TOKEN_PATTERN = (
    rf'{_STRING_PATTERN}|[^"0-9-]++|(?!{_HUGE_NUMBER_PATTERN})[-0-9][-+.eE0-9]*+'
)

_SURROGATE_PATTERN = r"u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE_PATTERN = rf"\G((?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|\\(?!{_SURROGATE_PATTERN}).)*+)\\(?={_SURROGATE_PATTERN})"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _quote_huge_numbers(text: Column, marked: bool) -> Column:
    replacement = f'$1"{_OPEN}$2{_CLOSE}"' if marked else '$1"$2"'
    quoted = regexp_replace(
        text, rf"\G((?:{_OTHER_TOKEN_PATTERN})*+)({_HUGE_NUMBER_PATTERN})", replacement
    )
    return when(text.rlike(_HUGE_NUMBER_PREFILTER_PATTERN), quoted).otherwise(text)


def _to_json_string(value: Column, marked: bool) -> Column:
    """Encode valid JSON text as a JSON string literal."""
    escapes = {"\\": _BACKSLASH, '"': _QUOTE} if marked else {"\\": "\\\\", '"': '\\"'}
    prefix, suffix = (f'"{_OPEN}', f'{_CLOSE}"') if marked else '""'
    escaped = _apply_replacements(translate(value, "\t\n\r", "   "), escapes)
    return concat(lit(prefix), escaped, lit(suffix))


def _quote_deeply_nested_values(text: Column, marked: bool) -> Column:
    def scan_chunk(state: Column, chunk: Column) -> Column:
        is_opening = (chunk.endswith("[") | chunk.endswith("{")).cast("int")
        depth = state["depth"] + 2 * is_opening - 1
        offset = state["offset"] + length(chunk)
        extended_points = concat(state["cuts"], array(offset - is_opening))
        split_points = when(
            depth - is_opening == MAX_NESTING_DEPTH, extended_points
        ).otherwise(state["cuts"])
        return struct(
            depth.alias("depth"), offset.alias("offset"), split_points.alias("cuts")
        )

    def join_segments(state: Column) -> Column:
        def render_segment(start: Column, index: Column) -> Column:
            end = coalesce(get(state["cuts"], index + 1), length(text))
            segment = text.substr(start + 1, end - start)
            return when(index % 2 == 1, _to_json_string(segment, marked)).otherwise(
                segment
            )

        return array_join(transform(state["cuts"], render_segment), "")

    zero = lit(0)
    initial_state = struct(
        zero.alias("depth"), zero.alias("offset"), array(zero).alias("cuts")
    )
    chunks = regexp_extract_all(text, lit(_UP_TO_BRACKET_PATTERN), 0)
    return aggregate(chunks, initial_state, scan_chunk, join_segments)


def parse_trusted_json(text: Column) -> Column:
    """Parse text known to be a single JSON value into a variant, with no string length limit."""
    array_json = concat(lit("["), text, lit("]"))
    return get(from_json(array_json, "array<variant>", _JSON_PARSER_OPTIONS), 0)


def parse_with_sentinel(text: Column, sentinel: Column, marked: bool = False) -> Column:
    """Parse ``[text, sentinel]`` into a variant, or return null if it is invalid JSON.

    The parser stops after the first value, so the numeric ``sentinel`` is the second element only
    if ``text`` is exactly one value. Text rejected by the default parser gets a non-recursive
    syntax check and is parsed again if it only exceeded a size or depth limit.
    """

    def wrap_with_sentinel(value: Column) -> Column:
        return concat(lit("["), value, lit(","), sentinel, lit("]"))

    syntax_check = from_json(
        concat(lit('{"value":'), text, lit(',"seal":'), sentinel, lit("}")),
        "seal bigint",
        {**_JSON_PARSER_OPTIONS, "maxNestingDepth": str(2**31 - 1)},
    )
    text = _quote_huge_numbers(text, marked)
    if marked:
        text = regexp_replace(text, _UP_TO_LONE_SURROGATE_PATTERN, f"$1{_BACKSLASH}")
    depth_limited = _bind_once(
        text, lambda value: _quote_deeply_nested_values(value, marked)
    )
    fallback = when(
        syntax_check["seal"] == sentinel,
        parse_trusted_json(wrap_with_sentinel(depth_limited)),
    )
    return coalesce(try_parse_json(wrap_with_sentinel(text)), fallback)


def to_lossless_json(variant: Column) -> Column:
    """Serialize a marked ``variant`` to JSON text, restoring the exact original value."""
    replacements = {_QUOTE: '"', f'"{_OPEN}': "", f'{_CLOSE}"': "", _BACKSLASH: "\\"}
    return _apply_replacements(to_json(variant), replacements)


def strip_markers(text: Column) -> Column:
    """Convert a string extracted from a marked variant to its unmarked equivalent."""
    return _apply_replacements(
        regexp_replace(text, _BACKSLASH + _SURROGATE_PATTERN, "?"),
        {_OPEN: "", _CLOSE: ""},
    )
