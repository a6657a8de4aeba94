"""Validate raw records and convert them to typed postings.

Each record is assigned one of four statuses:

========  ==================================================  ==================================
status    condition                                           effect on the tables
========  ==================================================  ==================================
skipped   missing code                                        none
rejected  not an object, or a value cannot be stored          none
partial   providers are neither a list of objects nor empty   loaded, provider list truncated
ok        otherwise; invalid dates become null                loaded
========  ==================================================  ==================================
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    format_string,
    from_json,
    greatest,
    inline,
    lit,
    parse_json,
    posexplode_outer,
    struct,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
)

from jobmart.feed.pages import (
    with_columns_evaluated_once,
    deduplicate_pages,
    field,
    extract_marked_records,
    explode_page_entries,
    extract_raw_objects,
    with_fields,
)
from jobmart.functions.cleaning import (
    clean_date,
    clean_flag,
    repair_sector,
    take_until_null,
)
from jobmart.functions.json_text import (
    to_lossless_json,
    parse_trusted_json,
    strip_markers,
)
from jobmart.functions.json_values import JsonValue, infer_json_type
from jobmart.schemas import (
    ARRIVAL_ORDER,
    CODE,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    PAGE_KEYS,
    POSTING_COLUMNS,
    PROVIDER_COLUMNS,
    PROVIDER_LIST,
    SECTOR,
    TEXT_COLUMNS,
)

OK, SKIPPED, REJECTED, PARTIAL = STATUSES = ("ok", "skipped", "rejected", "partial")

_MISSING_CODE_REASON = f"{CODE.upper()} is missing or empty"
_MALFORMED_LIST_REASON = f"{PROVIDER_LIST.upper()} is not a list of objects"
_PROVIDER_PATH = f"$.{PROVIDER_LIST.upper()}"


def _raw_field(column: str) -> JsonValue:
    """Return the source field for a stored column. Feed field names are uppercase."""
    return field(column.upper())


def _extract_objects(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    return extract_raw_objects(pages, [column.upper() for column in columns])


@cache
def _convert_field(column: str) -> Column:
    raw = _raw_field(column)
    if column == CODE:
        value = when(~raw.is_falsy & ~raw.is_container, raw.text)
    elif column == SECTOR:
        value = repair_sector(raw.string)
    elif column in FLAG_COLUMNS:
        value = clean_flag(raw)
    elif column in MEASURE_COLUMNS:
        value = raw.integer
    elif column in DATE_COLUMNS:
        value = clean_date(raw.printed)
    else:
        value = raw.text
    return value.alias(column)


@cache
def _integer_conversion_error(converted: Callable[[str], Column]) -> Column:
    """Return an error for the first non-null flag or measure that failed to convert, or null."""
    errors = (
        when(
            converted(column).isNull() & _raw_field(column).printed.isNotNull(),
            f"{column.upper()} is not a 32-bit integer",
        )
        for column in FLAG_COLUMNS + MEASURE_COLUMNS
    )
    return coalesce(*errors)


def _is_provider_list_malformed() -> Column:
    has_non_object = exists("_providers", lambda provider: provider.isNull())
    raw_json = to_json(try_variant_get("record", _PROVIDER_PATH, "variant"))
    return coalesce(has_non_object, ~raw_json.isin('""', "{}"), lit(False))


@cache
def _first_validation_error() -> Column:
    """Return a record's first validation error, or null if it is valid."""
    sector = _raw_field(SECTOR)
    non_scalar_errors = (
        when(
            _raw_field(column).is_container,
            f"{column.upper()} is an array or an object",
        )
        for column in TEXT_COLUMNS
        if column != SECTOR
    )
    return coalesce(
        when(col("fields").isNull(), "the record is not an object"),
        when(_raw_field(CODE).is_falsy, _MISSING_CODE_REASON),
        _integer_conversion_error(_convert_field),
        when(~sector.is_string & ~sector.is_falsy, f"{SECTOR.upper()} is not text"),
        *non_scalar_errors,
        when(_is_provider_list_malformed(), _MALFORMED_LIST_REASON),
    )


@cache
def _provider_list() -> Column:
    def extract_text(provider: Column, index: Column, name: str) -> Column:
        path = format_string(f"{_PROVIDER_PATH}[%s].{name.upper()}", index)
        variant = try_variant_get("record", path, "variant")
        return JsonValue(variant, provider[name.upper()]).text.alias(name)

    def to_struct(provider: Column, index: Column) -> Column:
        return struct(
            *(extract_text(provider, index, name) for name in PROVIDER_COLUMNS)
        )

    return transform(take_until_null(col("_providers")), to_struct).alias(PROVIDER_LIST)


def validate(pages: DataFrame) -> DataFrame:
    """Parse, convert and validate every record in one pass without a shuffle.

    Each row has the record's position, the 18 posting columns, ``detalles_prestador`` and
    ``status``. Rows that are not ok also have a ``reason`` and the raw ``record`` as JSON text.
    A page without records yields one row with a null ``pos``, so pages can also be counted from
    the result. Duplicate pages produce duplicate rows.
    """
    return _validate_entries(explode_page_entries(pages))


def revalidate(quarantine_df: DataFrame, corrections: Mapping[str, int]) -> DataFrame:
    """Apply ``corrections`` to quarantined records' string flags, then check as :func:`validate`."""
    correction_map = from_json(lit(json.dumps(dict(corrections))), "map<string,int>")

    def apply_correction(name: Column, value: Column) -> Column:
        is_flag = name.isin([flag.upper() for flag in FLAG_COLUMNS])
        replacement = when(
            is_flag, try_element_at(correction_map, JsonValue(value).string)
        )
        return coalesce(replacement.cast("variant"), value, parse_json(lit("null")))

    raw = parse_trusted_json(col("record"))
    fields = transform_values(
        try_variant_get(raw, "$", "map<string,variant>"), apply_correction
    )
    record = coalesce(to_variant_object(fields), raw).alias("record")
    entries = quarantine_df.select(*ARRIVAL_ORDER, inline(array(struct(record))))
    return _validate_entries(
        entries.withColumns({"landed": lit(True), "readable": lit(True)})
    )


def _validate_entries(entries: DataFrame) -> DataFrame:
    provider_schema = ",".join(f"{name.upper()}:string" for name in PROVIDER_COLUMNS)
    providers = try_variant_get(
        "record", _PROVIDER_PATH, f"array<struct<{provider_schema}>>"
    )
    records = with_fields(entries, [column.upper() for column in POSTING_COLUMNS])
    # The lambdas exclude this step from whole-stage codegen, so it compiles to small methods.
    # Fusing it with the scan would generate one method too large for the JVM to optimise.
    converted_df = with_columns_evaluated_once(
        records, providers.alias("_providers")
    ).select(
        *ARRIVAL_ORDER,
        "landed",
        "readable",
        when(col("pos").isNotNull(), _first_validation_error()).alias("reason"),
        "record",
        *map(_convert_field, POSTING_COLUMNS),
        _provider_list(),
    )

    reason = col("reason")
    status = (
        when(col("pos").isNull(), None)
        .when(reason.isNull(), OK)
        .when(reason == _MISSING_CODE_REASON, SKIPPED)
        .when(reason == _MALFORMED_LIST_REASON, PARTIAL)
        .otherwise(REJECTED)
    )
    validated_df = with_columns_evaluated_once(converted_df, status.alias("status"))
    return validated_df.withColumn(
        "record", when(reason.isNotNull(), to_json("record"))
    )


def get_loadable_postings(validated_df: DataFrame) -> DataFrame:
    """Return ok and partial records as typed postings, with positions and provider lists."""
    loadable_df = validated_df.filter(col("status").isin(OK, PARTIAL))
    return loadable_df.select(*ARRIVAL_ORDER, *POSTING_COLUMNS, PROVIDER_LIST)


def explode_provider_entries(validated_df: DataFrame) -> DataFrame:
    """Return one row per provider of each loadable record, with its index in the provider list."""
    entry = posexplode_outer(PROVIDER_LIST).alias("provider_pos", "provider")
    entries = (
        get_loadable_postings(validated_df)
        .select(*ARRIVAL_ORDER, CODE, entry)
        .dropna(subset=["provider_pos"])
    )
    return entries.select(*ARRIVAL_ORDER, "provider_pos", CODE, "provider.*").distinct()


def quarantine(validated_df: DataFrame) -> DataFrame:
    """Return the distinct records that are not ok, with the code if it is a string or number."""
    record = parse_trusted_json(col("record"))
    raw_code = JsonValue(try_variant_get(record, f"$.{CODE.upper()}", "variant"))
    code = when(raw_code.json_type != "boolean", col(CODE)).alias(CODE)
    invalid_df = validated_df.filter(col("status") != OK)
    return invalid_df.select(
        *ARRIVAL_ORDER, code, "status", "reason", "record"
    ).distinct()


def count_statuses_by_page(validated_df: DataFrame) -> DataFrame:
    """Return one row per page with ``landed``, ``readable`` and record counts by status."""
    num_copies = greatest(count_if(col("pos") == 0), lit(1))
    counts = (
        (count_if(col("status") == status) / num_copies)
        .cast("bigint")
        .alias(f"n_{status}")
        for status in STATUSES
    )
    return validated_df.groupBy(*PAGE_KEYS).agg(
        bool_or("landed").alias("landed"),
        bool_or("readable").alias("readable"),
        *counts,
    )


def unnest(pages: DataFrame) -> DataFrame:
    """Explode deduplicated pages into raw records with JSON type, code (if scalar) and JSON text."""
    code = _raw_field(CODE)
    records = with_fields(
        extract_marked_records(deduplicate_pages(pages)), [CODE.upper()]
    ).select(
        *ARRIVAL_ORDER,
        when(~code.is_container, strip_markers(code.text)).alias(CODE),
        to_lossless_json(col("record")).alias("record"),
    )
    json_type = infer_json_type(col("record")).alias("json_type")
    return records.select(*ARRIVAL_ORDER, json_type, CODE, "record")


def sample(pages: DataFrame, n: int = 3) -> DataFrame:
    """Return raw records from pages 1 to ``n`` of each crawl, with the crawl's sample size."""
    records = unnest(pages.filter(col("page").between(1, n)))
    sample_size = count("*").over(Window.partitionBy("run")).alias("sample_size")
    return records.select(*ARRIVAL_ORDER, CODE, sample_size, "record")


def get_keyed_records(pages: DataFrame) -> DataFrame:
    """Return the position and raw code of each record not skipped for a missing code."""
    code = _raw_field(CODE)
    records = _extract_objects(pages, [CODE]).filter(~code.is_falsy)
    return records.select(*ARRIVAL_ORDER, code.text.alias(CODE)).distinct()


def dates(pages: DataFrame) -> DataFrame:
    """Return the cleaned publication and expiry dates of every object, loadable or not."""
    return (
        _extract_objects(pages, DATE_COLUMNS)
        .select(*ARRIVAL_ORDER, *map(_convert_field, DATE_COLUMNS))
        .distinct()
    )


def sectors(pages: DataFrame) -> DataFrame:
    """Return the raw and repaired sector of every object, loadable or not."""
    raw_sector = _raw_field(SECTOR).string.alias("raw_sector")
    return (
        _extract_objects(pages, [SECTOR])
        .select(*ARRIVAL_ORDER, raw_sector, _convert_field(SECTOR))
        .distinct()
    )


def integers(pages: DataFrame) -> DataFrame:
    """Cast the flags and measures of every object, loadable or not; ``valid`` if all succeed."""
    columns = FLAG_COLUMNS + MEASURE_COLUMNS
    converted_df = _extract_objects(pages, columns).select(
        "*", *map(_convert_field, columns)
    )
    is_valid = _integer_conversion_error(col).isNull().alias("valid")
    return converted_df.select(*ARRIVAL_ORDER, *columns, is_valid).distinct()
