"""Evaluate listing searches in bulk.

A *search* is a row of the four filter columns, where null means the filter is unset. A posting
matches at most 16 searches, one per subset of its labels, so enumerating them turns matching
into an equi-join.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nullif, struct, when

from jobmart.functions.measures import quotient
from jobmart.listing.search import DEFAULT_LIMIT, listing_order
from jobmart.operators.ordering import sort_globally, row_number, with_window_columns
from jobmart.schemas import CODE, FILTER_COLUMNS


def filter_values() -> Column:
    """Combine the four filter columns into a struct, converting empty strings to null."""
    return struct(*(nullif(name, lit("")).alias(name) for name in FILTER_COLUMNS))


def explode_matching_searches(df: DataFrame) -> DataFrame:
    """Return one row per ``search`` matching a row's ``labels`` (see :func:`filter_values`)."""
    subset_masks = lit(
        [list(mask) for mask in product((False, True), repeat=len(FILTER_COLUMNS))]
    )
    exploded_df = df.withColumn("_set", explode(subset_masks))
    search_fields = []
    for index, name in enumerate(FILTER_COLUMNS):
        is_set = col("_set")[index]
        label = col("labels")[name]
        exploded_df = exploded_df.filter(~is_set | label.isNotNull())
        search_fields.append(when(is_set, label).alias(name))
    return exploded_df.withColumn("search", struct(*search_fields)).drop("_set")


def facet_counts(postings: DataFrame) -> DataFrame:
    """Count matching postings for every search with at least one match."""
    label_counts = (
        postings.groupBy(*FILTER_COLUMNS).count().withColumn("labels", filter_values())
    )
    totals = (
        explode_matching_searches(label_counts)
        .groupBy("search")
        .agg(F.sum("count").alias("total"))
    )
    return totals.select("search.*", "total")


def page_index(postings: DataFrame, page_size: int = DEFAULT_LIMIT) -> DataFrame:
    """Compute each posting's position and page number, globally and within its department."""
    sorted_df = sort_globally(
        postings.select(CODE, "departamento", "fecha_publicacion"), *listing_order()
    )
    global_ranks = with_window_columns(sorted_df, [], position=row_number())
    department_ranks = with_window_columns(
        sorted_df, ["departamento"], local=row_number()
    )
    named_department_ranks = department_ranks.filter(col("departamento") != "").select(
        CODE, "local"
    )

    def get_page_number(position_col: str) -> Column:
        return quotient(col(position_col) - 1, page_size) + 1

    return global_ranks.join(named_department_ranks, CODE, "left").select(
        CODE,
        "departamento",
        "position",
        get_page_number("position").alias("page"),
        col("local").alias("department_position"),
        get_page_number("local").alias("department_page"),
    )
