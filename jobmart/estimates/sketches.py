"""Distinct counts, quantiles and frequent items from Spark's built-in sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from jobmart.feed.pages import deduplicate_pages, raw_records
from jobmart.feed.profile import SCALAR_TYPES, explode_field_values
from jobmart.functions.json_values import JsonValue, printed
from jobmart.schemas import CODE, PROVIDER, SECTOR
from jobmart.updates.merge import explode_providers

# 2 ** 14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The count error of a frequent item is less than 3.5 / MAX_TRACKED_ITEMS of the total row count.
MAX_TRACKED_ITEMS = 16_384
# Frequent-item sketches are first merged in this many buckets, so no single task merges them all.
MERGE_BUCKETS = 256


def _distinct_sketch(column: Column | str) -> Column:
    # The sketch ignores empty strings, so add a prefix to ensure they are counted.
    return hll_sketch_agg(concat(lit("="), column), HLL_BITS)


def _distinct_estimate(column: Column | str) -> Column:
    return hll_sketch_estimate(_distinct_sketch(column))


def build_monthly_sector_sketches(postings: DataFrame) -> DataFrame:
    """Count postings and build municipality and role sketches per sector and publication month."""
    valid_postings = postings.filter(
        col(SECTOR).isNotNull() & col("fecha_publicacion").isNotNull()
    )
    return (
        valid_postings.groupBy(
            SECTOR, trunc("fecha_publicacion", "month").alias("month")
        )
        .agg(
            count("*").alias("total"),
            _distinct_sketch("municipio").alias("municipios"),
            _distinct_sketch("cargo").alias("cargos"),
        )
        .withColumn("month", date_format("month", "yyyy-MM"))
    )


def sector_coverage(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct municipalities and roles per sector and month.

    Each sector also gets an ``all`` rollup across months. ``sketches`` may contain several rows
    per month, for example from successive loads.
    """
    return (
        sketches.withColumn("month", explode(array("month", lit("all"))))
        .groupBy(SECTOR, "month")
        .agg(
            F.sum("total").alias("total"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("municipios", "cargos")
            ),
        )
    )


def estimate_provider_reach(updates: DataFrame) -> DataFrame:
    """Estimate distinct posting and municipality counts per provider across all updates."""
    return (
        explode_providers(updates, "municipio", "seen_at")
        .dropna(subset=[PROVIDER])
        .groupBy(PROVIDER)
        .agg(
            _distinct_estimate(CODE).alias("postings"),
            _distinct_estimate("municipio").alias("municipios"),
            F.max("seen_at").alias("last_seen"),
        )
    )


def estimate_experience_quantiles(postings: DataFrame) -> DataFrame:
    """Estimate p25, p50 and p90 of required months of experience per sector and education level."""
    group_cols = [SECTOR, "nivel_estudios"]
    months_col = "meses_experiencia_cargo"
    probabilities = {"p25": 0.25, "p50": 0.5, "p90": 0.9}
    quantiles = percentile_approx(
        months_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    for name in (*group_cols, months_col):
        postings = postings.filter(col(name).isNotNull())
    return postings.groupBy(*group_cols).agg(
        count("*").alias("total"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def estimate_frequent_roles(
    postings: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Estimate counts for all roles in at least ``min_support`` of postings with a non-null role.

    The result may include roles below the threshold by less than twice the sketch's error bound.
    """
    error_bound = 3.5 / MAX_TRACKED_ITEMS
    cutoff = min_support - error_bound
    if cutoff <= error_bound:
        raise ValueError(
            f"a share of {min_support} is below what the sketch can resolve"
        )
    postings_with_role = postings.filter(col("cargo").isNotNull())
    top_k = expr(f"approx_top_k(cargo, {MAX_TRACKED_ITEMS}, {MAX_TRACKED_ITEMS})")
    return (
        postings_with_role.select(
            "cargo", (spark_partition_id() % MERGE_BUCKETS).alias("lane")
        )
        .groupBy("lane")
        .agg(top_k.alias("tracked"))
        .select(inline("tracked").alias("cargo", "estimate"))
        .groupBy("cargo")
        .agg(F.sum("estimate").alias("estimate"))
        .withColumn("total", postings_with_role.agg(count("*")).scalar())
        .filter(col("estimate") >= cutoff * col("total"))
    )


def estimate_field_cardinality(pages: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of scalar values for each raw field."""
    values = explode_field_values(raw_records(deduplicate_pages(pages)))
    text = JsonValue(col("value"), col("printed")).text
    return (
        values.filter(col("json_type").isin(*SCALAR_TYPES))
        .withColumn("printed", printed(col("value")))
        .groupBy("field")
        .agg(
            count("*").alias("n_values"),
            _distinct_estimate(text).alias("n_distinct"),
        )
    )
