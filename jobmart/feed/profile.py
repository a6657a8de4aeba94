"""Profile the raw feed's fields, types, missing values and categories.

Profiles cover records that are JSON objects, before any cleaning. Duplicate pages are counted
once, but records are not deduplicated by posting code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    substring,
    to_json,
    try_variant_get,
    when,
    zeroifnull,
)

from jobmart.feed.pages import field, extract_raw_objects, raw_records
from jobmart.functions.json_values import JsonValue, printed
from jobmart.functions.measures import ratio_to_tenths
from jobmart.operators.joins import lookup_join
from jobmart.schemas import ARRIVAL_ORDER, PAGE_KEYS, POSTING_COLUMNS, PROVIDER_LIST
from jobmart.sources.scratch import checkpoint

# Categorical feed fields whose distinct values are listed in the profile.
CATEGORICAL_FIELDS = (
    "NIVEL_ESTUDIOS",
    "TIPO_CONTRATO",
    "DEPARTAMENTO",
    "SECTOR_ECONOMICO",
    "TELETRABAJO",
    "DISCAPACIDAD",
    "RANGO_SALARIAL",
    "HIDROCARBUROS",
)
LOADED_FIELDS = tuple(column.upper() for column in (*POSTING_COLUMNS, PROVIDER_LIST))
SCALAR_TYPES = ("string", "number", "boolean")
PREVIEW_LENGTH = 80

_INITIAL_SCAN_PAGES = 16


def explode_field_values(records: DataFrame) -> DataFrame:
    """Explode each object into one row per ``field``, with its ``value`` and ``json_type``.

    ``leads`` flags the first row of each object. An empty object yields one row with a null field.
    """
    objects = records.filter(try_variant_get("record", "$", "struct<>").isNotNull())
    entries = records.sparkSession.tvf.variant_explode_outer(col("record").outer())
    return objects.lateralJoin(entries.toDF("entry", "field", "value")).select(
        *ARRIVAL_ORDER,
        (zeroifnull("entry") == 0).alias("leads"),
        "field",
        "value",
        JsonValue(col("value")).json_type.alias("json_type"),
    )


def tally_fields(
    pages: DataFrame, categorical: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Aggregate the feed in a single scan into the summary table used by the profiles below.

    Counts ``records`` by crawl, field, type, ``missing`` flag and, for categorical fields,
    ``category``. Record positions in each page are first aggregated into 64-bit bitmaps, which
    deduplicates pages without shuffling one row per record.
    """
    value = JsonValue(col("value"), col("printed"))
    is_container = col("json_type").isin("array", "object")
    is_categorical = col("field").isin(list(categorical))
    values = (
        explode_field_values(raw_records(pages))
        .withColumn(
            "printed", when(is_categorical | ~is_container, printed(col("value")))
        )
        .withColumn("missing", ~is_container & value.is_blank)
        .withColumn("category", when(is_categorical & ~value.is_falsy, value.text))
    )
    group_cols = ["leads", "field", "json_type", "missing", "category"]
    position_bit = call_function("shiftleft", lit(1).cast("bigint"), col("pos") % 64)
    bitmaps = values.groupBy(*PAGE_KEYS, floor(col("pos") / 64), *group_cols).agg(
        bit_or(position_bit).alias("bits")
    )
    return bitmaps.groupBy("run", *group_cols).agg(
        F.sum(bit_count("bits")).alias("records")
    )


def _count_objects() -> Column:
    return zeroifnull(F.sum(when(col("leads"), col("records"))))


def count_records(field_counts: DataFrame) -> DataFrame:
    """Return a single row with the total number of ``records``."""
    return field_counts.agg(_count_objects().alias("records"))


def compute_completeness(field_counts: DataFrame) -> DataFrame:
    """Count present and blank values per field, with blanks as a percentage of all records."""
    missing_count = F.sum(when(col("missing"), col("records")).otherwise(0))
    counts = field_counts.dropna(subset=["field"]).groupBy("field")
    counts = counts.agg(
        F.sum("records").alias("present"), missing_count.alias("missing")
    )
    with_total = counts.withColumn("records", count_records(field_counts).scalar())
    missing_pct = ratio_to_tenths(100 * col("missing"), col("records"))
    return with_total.withColumn("pct", missing_pct).drop("records")


def missing_values(field_counts: DataFrame) -> DataFrame:
    """Return fields with any null, empty, zero or false values, by descending missing count."""
    incomplete_fields = (
        compute_completeness(field_counts).filter(col("missing") > 0).drop("present")
    )
    return incomplete_fields.orderBy(desc("missing"), "field")


def _count_categories(values: DataFrame, fields: Sequence[str]) -> DataFrame:
    field_names = values.sparkSession.tvf.explode(lit(list(fields))).toDF("field")
    with_all_fields = values.unionByName(field_names, allowMissingColumns=True)
    return with_all_fields.groupBy("field").agg(count("value").alias("n_distinct"))


def category_values(
    pages: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Return distinct ``(field, value)`` pairs for the given fields, excluding empty values."""
    field_map = map_from_arrays(lit(list(fields)), array("fields.*"))
    entries = extract_raw_objects(pages, fields).select(
        "record", explode(field_map).alias("field", "value")
    )
    variant = try_variant_get(
        "record", concat(lit("$['"), "field", lit("']")), "variant"
    )
    value = JsonValue(variant, col("value"))
    field_values = entries.select(
        "field", when(~value.is_falsy, value.text).alias("value")
    )
    return field_values.dropna().distinct()


def category_values_from_counts(field_counts: DataFrame) -> DataFrame:
    """Return the same result as :func:`category_values` without rescanning the feed."""
    return (
        field_counts.select("field", col("category").alias("value")).dropna().distinct()
    )


def categories(
    values: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Return the sorted category ``values`` with each field's distinct count.

    A field without categories gets a single row with a null value.
    """
    counts = _count_categories(values, fields)
    empty_fields = counts.filter(col("n_distinct") == 0)
    with_counts = lookup_join(values, counts, ["field"]).unionByName(
        empty_fields, allowMissingColumns=True
    )
    return with_counts.orderBy("field", "value")


def _find_earliest_object(pages: DataFrame) -> DataFrame:
    return checkpoint(
        extract_raw_objects(pages, []).drop("fields").orderBy(*ARRIVAL_ORDER).limit(1)
    )


def find_first_record(pages: DataFrame) -> DataFrame:
    """Return the earliest record that is a JSON object, as a sample of the feed.

    Scans the first few pages and falls back to a full scan only if they contain no objects.
    """
    first_page = pages.select(*PAGE_KEYS).orderBy(*PAGE_KEYS).first()
    if first_page is not None:
        is_initial_page = (col("run") == first_page.run) & (
            col("page") < first_page.page + _INITIAL_SCAN_PAGES
        )
        sample_record = _find_earliest_object(pages.filter(is_initial_page))
        if not sample_record.isEmpty():
            return sample_record
    return _find_earliest_object(pages)


def preview(records: DataFrame) -> DataFrame:
    """Return each field of ``records`` with its JSON type and truncated value."""
    truncated_value = substring(to_json("value"), 1, PREVIEW_LENGTH).alias("preview")
    values = explode_field_values(records).dropna(subset=["field"])
    return values.select("field", col("json_type").alias("type"), truncated_value)


def pretty_print_field(
    records: DataFrame, name: str = PROVIDER_LIST.upper()
) -> DataFrame:
    """Format a nested field of ``records`` as indented JSON, or ``null`` if it is absent."""
    document = coalesce(field(name).indented, lit("null")).alias("document")
    return records.select(*ARRIVAL_ORDER, lit(name).alias("field"), document)


def build_field_profile(field_counts: DataFrame, sample_record: DataFrame) -> DataFrame:
    """Return one row per field with its completeness, category count and sample value."""
    category_counts = _count_categories(
        category_values_from_counts(field_counts), CATEGORICAL_FIELDS
    )
    sample_values = preview(sample_record).withColumnRenamed("type", "first_type")
    return (
        compute_completeness(field_counts)
        .join(category_counts, "field", "left")
        .join(sample_values, "field", "left")
    )


def detect_schema_drift(field_counts: DataFrame) -> DataFrame:
    """List each crawl's (field, type) pairs, flagging new pairs and fields that the load reads."""
    field_type_cols = ["field", "json_type"]
    non_null_fields = field_counts.dropna(subset=["field"])
    type_counts = non_null_fields.groupBy("run", *field_type_cols).agg(
        F.sum("records").alias("records")
    )
    run_totals = field_counts.groupBy("run").agg(_count_objects().alias("objects"))
    first_seen = non_null_fields.groupBy(*field_type_cols).agg(
        F.min("run").alias("first_run")
    )
    return lookup_join(
        lookup_join(type_counts, run_totals, ["run"]), first_seen, field_type_cols
    ).select(
        *type_counts.columns,
        (col("records") / col("objects")).alias("share"),
        (col("run") == col("first_run")).alias("is_new"),
        col("field").isin(*LOADED_FIELDS).alias("is_loaded"),
    )
