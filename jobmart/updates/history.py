"""History that an upsert discards: past versions, field-level changes and daily summary metrics.

Updates can be heavily skewed towards one code, so they are processed with the skew-resistant
window functions in :mod:`jobmart.operators.ordering`, comparing hashes instead of full text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    max_by,
    struct,
    when,
    zeroifnull,
)

from jobmart.functions.measures import flag_is_set, utc_date
from jobmart.functions.text import fingerprint, shrink
from jobmart.operators.latest import get_latest_records
from jobmart.operators.ordering import (
    lead,
    find_boundary_groups,
    sort_globally,
    lag,
    with_window_columns,
    running_sum,
)
from jobmart.schemas import ATTRIBUTE_COLUMNS, CODE, TEXT_COLUMNS
from jobmart.sources.scratch import checkpoint


def comparable_attributes() -> Column:
    """Return a compact struct of the attributes for comparing versions field by field."""
    return struct(
        *(
            shrink(col(name)).alias(name) if name in TEXT_COLUMNS else name
            for name in ATTRIBUTE_COLUMNS
        )
    )


def posting_history(updates: DataFrame) -> DataFrame:
    """Return every version of each posting with its validity range in update ids (SCD Type 2).

    An update starts a new version if any attribute differs from the previous update. Provider lists
    and ``seen_at`` are ignored, and reverting to earlier values creates a new version.
    """
    content_hash = col("content")
    update_id = col("update_id")
    hashed_updates = updates.select(
        CODE, update_id, fingerprint(*ATTRIBUTE_COLUMNS).alias("content")
    ).distinct()
    sorted_updates = sort_globally(hashed_updates, CODE, update_id)
    boundary_groups = find_boundary_groups(sorted_updates, [CODE])
    with_lag_lead = with_window_columns(
        sorted_updates,
        [CODE],
        boundary_groups,
        earlier=lag(content_hash),
        next_id=lead(update_id),
    )
    is_new_version = (~content_hash.eqNullSafe(col("earlier"))).cast("int")
    flagged_updates = checkpoint(
        with_lag_lead.withColumn("starts", is_new_version).drop("content", "earlier")
    )
    version_ranges = (
        with_window_columns(
            flagged_updates, [CODE], boundary_groups, version=running_sum(col("starts"))
        )
        .groupBy(CODE, "version")
        .agg(
            F.min(update_id).alias("update_id"),
            max_by("next_id", update_id).alias("to_update_id"),
            count("*").alias("n_updates"),
        )
    )
    distinct_updates = updates.dropDuplicates(["update_id"])
    return distinct_updates.join(version_ranges.drop(CODE), "update_id").select(
        CODE,
        col("version").cast("int").alias("version"),
        update_id.alias("from_update_id"),
        "to_update_id",
        "seen_at",
        "n_updates",
        *ATTRIBUTE_COLUMNS,
    )


def field_change_counts(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the updates that changed, erased or filled each attribute and the postings affected."""
    attributes = comparable_attributes().alias("new")
    stored = postings.select(CODE, attributes).join(
        updates.select(CODE).distinct(), CODE
    )
    # A stored row has a null update id, so it sorts before every update for its code.
    versions = updates.select(CODE, "update_id", attributes).distinct()
    versions = versions.unionByName(stored, allowMissingColumns=True)
    old, new = col("old"), col("new")
    sorted_versions = sort_globally(versions, CODE, "update_id")
    version_pairs = with_window_columns(
        sorted_versions,
        [CODE],
        find_boundary_groups(sorted_versions, [CODE]),
        old=lag(new),
    )

    def classify_change(name: str) -> Column:
        return (
            when(old[name].eqNullSafe(new[name]), None)
            .when(new[name].isNull(), "erased")
            .when(old[name].isNull(), "filled")
            .otherwise("changed")
        )

    field_names = lit(list(ATTRIBUTE_COLUMNS))
    change_by_field = explode(
        map_from_arrays(field_names, array(*map(classify_change, ATTRIBUTE_COLUMNS)))
    )
    field_changes = (
        version_pairs.filter(old != new)
        .select(CODE, change_by_field.alias("field", "effect"))
        .dropna()
    )

    change_types = ("changed", "erased", "filled")
    counts_per_posting = field_changes.groupBy("field", CODE).agg(
        *(
            count_if(col("effect") == change_type).alias(change_type)
            for change_type in change_types
        )
    )
    all_fields = updates.sparkSession.tvf.explode(field_names).toDF("field")
    return (
        counts_per_posting.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            *(
                zeroifnull(F.sum(change_type)).alias(change_type)
                for change_type in change_types
            ),
            count(CODE).alias("postings"),
        )
    )


def summary_by_day(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the summary metrics as of the end of each UTC day on which an update was seen.

    Instead of rebuilding a snapshot for each day, this computes each posting's daily delta from
    its previous state and takes a cumulative sum of the deltas.
    """
    metrics = {
        "total_vacantes": lit(1),
        "total_plazas": zeroifnull("cantidad_vacantes"),
        "con_teletrabajo": flag_is_set("teletrabajo"),
        "para_discapacidad": flag_is_set("discapacidad"),
        "stating_plazas": col("cantidad_vacantes").isNotNull(),
    }
    # A stored row has a null date and update id, so it sorts before every update on both.
    versions = updates.unionByName(postings, allowMissingColumns=True).select(
        CODE,
        utc_date(col("seen_at")).alias("fecha"),
        "update_id",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )

    # After deduplication a code has one row per day, so the number of days bounds every window.
    posting_window = Window.partitionBy(CODE).orderBy("fecha")
    daily_states = (
        get_latest_records(versions, [CODE, "fecha"], ["update_id"])
        .select(
            CODE,
            "fecha",
            F.max(struct("update_id", *metrics)).over(posting_window).alias("now"),
        )
        .withColumn("before", F.lag("now").over(posting_window))
    )
    daily_deltas = daily_states.groupBy("fecha").agg(
        *(
            F.sum(col(f"now.{name}") - zeroifnull(f"before.{name}")).alias(name)
            for name in metrics
        )
    )
    totals = daily_deltas.select(
        "fecha",
        *(F.sum(name).over(Window.orderBy("fecha")).alias(name) for name in metrics),
    )
    return (
        totals.dropna(subset=["fecha"])
        .withColumn(
            "total_plazas", when(col("stating_plazas") > 0, col("total_plazas"))
        )
        .drop("stating_plazas")
    )
