"""Parse page bodies into raw records.

A page is *readable* if its body is a JSON object whose ``resultados`` is an array or absent. Its
*records* are that array's elements, of any type. Bodies are parsed as variants, which distinguish
absent fields from nulls and ``1`` from ``"1"``.

A page may be delivered more than once. Bodies make up most of the data, so the parsing functions
do not shuffle them to deduplicate. Callers deduplicate records after projecting the columns they
need, and only those that need full records start from :func:`deduplicate_pages`.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    octet_length,
    posexplode_outer,
    struct,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from jobmart.functions.json_text import parse_with_sentinel
from jobmart.functions.json_values import JsonValue
from jobmart.operators.joins import broadcast_if_small, lookup_join
from jobmart.schemas import ARRIVAL_ORDER, PAGE_KEYS

_RESULTS_PATH = "$[0].resultados"


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page key, shuffling only the bodies of pages with duplicate keys."""
    key_counts = pages.groupBy(*PAGE_KEYS).count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter(col("count") > 1).select(*PAGE_KEYS)
    )
    unique_pages = lookup_join(pages, duplicate_keys, PAGE_KEYS, "left_anti")
    return unique_pages.unionByName(
        lookup_join(pages, duplicate_keys, PAGE_KEYS, "left_semi").dropDuplicates(
            list(PAGE_KEYS)
        )
    )


def _body_sentinel() -> Column:
    """Return the end-of-body sentinel. It is the body's own hash, so the body cannot forge it."""
    return xxhash64("body")


@cache
def _parse_body(marked: bool) -> Column:
    return parse_with_sentinel(col("body"), _body_sentinel(), marked)


def _with_elements(
    pages: DataFrame, element_type: str, marked: bool = False
) -> DataFrame:
    """Add ``elements``: the page's records cast to ``element_type``, null if it is unreadable."""
    # Without this, a duplicate key in any JSON object would make the whole page unreadable.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    is_complete = try_variant_get("_parsed", "$[1]", "bigint") == _body_sentinel()
    is_object = try_variant_get("_parsed", "$[0]", "struct<>").isNotNull()
    has_no_results = (
        is_object & try_variant_get("_parsed", _RESULTS_PATH, "variant").isNull()
    )
    elements = coalesce(
        try_variant_get("_parsed", _RESULTS_PATH, f"array<{element_type}>"),
        when(has_no_results, array().cast(f"array<{element_type}>")),
    )
    parsed = pages.withColumn("_parsed", _parse_body(marked))
    return parsed.withColumn("elements", when(is_complete, elements)).drop("_parsed")


def _page_status() -> list[Column]:
    return [
        (zeroifnull(octet_length("body")) > 0).alias("landed"),
        col("elements").isNotNull().alias("readable"),
    ]


def describe_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``n_bytes``, ``landed`` (non-empty), ``readable`` and ``n_records``."""
    # Only the element count is needed, and boolean is the cheapest type to cast to.
    return _with_elements(pages, "boolean").select(
        *(name for name in pages.columns if name != "body"),
        octet_length("body").cast("bigint").alias("n_bytes"),
        *_page_status(),
        array_size("elements").alias("n_records"),
    )


def page_inventory(pages: DataFrame) -> DataFrame:
    """Return the size, readability and record count of each page with a non-empty body."""
    page_stats = describe_pages(pages.filter(col("body") != ""))
    return page_stats.select(*PAGE_KEYS, "n_bytes", "readable", "n_records").distinct()


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per ``record``, with its ``pos`` and the page status.

    A page without records produces a single row with null ``record`` and ``pos``.
    """
    with_status = _with_elements(pages, "variant").select(
        *PAGE_KEYS, *_page_status(), "elements"
    )
    entry = posexplode_outer("elements").alias("pos", "record")
    return with_status.select(*PAGE_KEYS, "landed", "readable", entry)


def raw_records(pages: DataFrame) -> DataFrame:
    """Return ``(run, page, pos, record)`` for every record of every readable page."""
    return (
        explode_page_entries(pages)
        .filter(col("pos").isNotNull())
        .select(*ARRIVAL_ORDER, "record")
    )


def extract_marked_records(pages: DataFrame) -> DataFrame:
    """Extract records like :func:`raw_records`, with markers for reconstructing the exact JSON."""
    entry = posexplode_outer("elements").alias("pos", "record")
    entries = _with_elements(pages, "variant", marked=True).select(*PAGE_KEYS, entry)
    return entries.filter(col("pos").isNotNull())


def with_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive ``columns`` via a generator so predicate pushdown cannot duplicate them."""
    return df.select("*", inline(array(struct(*columns))))


def with_fields(records: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Extract the given fields into a ``fields`` struct for :func:`field`; null for non-objects."""
    fields_ddl = ",".join(f"`{name}`:string" for name in field_names)
    fields = try_variant_get("record", "$", f"struct<{fields_ddl}>")
    return with_columns_evaluated_once(records, fields.alias("fields"))


def extract_raw_objects(pages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return records that are JSON objects, with the given fields extracted for :func:`field`."""
    return with_fields(raw_records(pages), field_names).filter(
        col("fields").isNotNull()
    )


@cache
def field(name: str) -> JsonValue:
    """Return a record's field by its case-sensitive name."""
    return JsonValue(
        try_variant_get("record", f"$['{name}']", "variant"), col("fields")[name]
    )
