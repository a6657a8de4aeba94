"""Compare crawls with each other and with the stored postings.

Long text values are hashed before the shuffle, since they are only compared for equality.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    product,
    row_number,
    stack,
    struct,
    when,
    zeroifnull,
)

from jobmart.feed.records import get_loadable_postings, validate
from jobmart.functions.text import fingerprint
from jobmart.operators.joins import broadcast_if_small
from jobmart.operators.latest import get_latest_records
from jobmart.schemas import ARRIVAL_ORDER, ATTRIBUTE_COLUMNS, CODE, SECTOR
from jobmart.updates.history import comparable_attributes


def _crawl_sequence(pages: DataFrame) -> DataFrame:
    """Number crawls and link each to the next. The unpartitioned window has one row per crawl."""
    run_window = Window.orderBy("run")
    return (
        pages.select("run")
        .distinct()
        .select(
            "run",
            lead("run").over(run_window).alias("next_run"),
            lag("run").over(run_window).isNull().alias("is_first"),
            row_number().over(run_window).alias("crawl"),
        )
    )


def crawl_diff(pages: DataFrame) -> DataFrame:
    """Return the postings that appeared, disappeared or changed between consecutive crawls.

    Each record is emitted as the current version for its own crawl and as the previous version for
    the next, so a single aggregation selects each crawl's latest version and pairs the two.
    """
    versions = get_loadable_postings(validate(pages)).select(
        *ARRIVAL_ORDER, CODE, comparable_attributes().alias("v")
    )
    current_run = when(~col("is_first"), col("run"))
    run_roles = stack(lit(2), current_run, lit("now"), "next_run", lit("then"))
    stacked_versions = (
        versions.join(broadcast_if_small(_crawl_sequence(pages)), "run")
        .select(run_roles.alias("run", "role"), "page", "pos", CODE, "v")
        .dropna(subset=["run"])
    )

    def get_latest_version(role: str) -> Column:
        return max_by("v", when(col("role") == role, struct("page", "pos"))).alias(role)

    current, previous = col("now"), col("then")
    version_pairs = stacked_versions.groupBy("run", CODE).agg(
        get_latest_version("now"), get_latest_version("then")
    )
    change_type = when(previous.isNull(), "appeared").when(
        current.isNull(), "disappeared"
    )
    changed_fields = (
        when(~current[name].eqNullSafe(previous[name]), name)
        for name in sorted(ATTRIBUTE_COLUMNS)
    )
    return version_pairs.filter(~current.eqNullSafe(previous)).select(
        "run",
        CODE,
        change_type.otherwise("changed").alias("change"),
        when(change_type.isNull(), concat_ws(",", *changed_fields)).alias(
            "changed_fields"
        ),
    )


def reconcile(pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Classify each code in the latest crawl or the table as new, changed, same or not_in_crawl.

    ``last_run`` is the last crawl containing the code, which shows when a posting was withdrawn.
    """
    latest_run = pages.agg(F.max("run")).scalar()
    source_hash = when(col("run") == latest_run, fingerprint(*ATTRIBUTE_COLUMNS)).alias(
        "offered"
    )
    source = get_latest_records(
        get_loadable_postings(validate(pages)).select(
            *ARRIVAL_ORDER, CODE, source_hash
        ),
        [CODE],
        ARRIVAL_ORDER,
    )
    target = postings.select(CODE, fingerprint(*ATTRIBUTE_COLUMNS).alias("stored"))
    state = (
        when(col("stored").isNull(), "new")
        .when(col("offered").isNull(), "not_in_crawl")
        .when(col("offered") == col("stored"), "same")
        .otherwise("changed")
    )
    return (
        source.join(target, CODE, "full")
        .dropna(how="all", subset=["offered", "stored"])
        .select(CODE, state.alias("state"), col("run").alias("last_run"))
    )


def compute_survival_curves(pages: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of postings for each sector.

    Lifetime is the number of crawls from first to last appearance. Postings in the latest crawl
    are right-censored. Those in the first crawl are excluded because their start is unknown.
    """
    lifetimes = (
        get_loadable_postings(validate(pages))
        .join(broadcast_if_small(_crawl_sequence(pages)), "run")
        .groupBy(CODE)
        .agg(
            max_by(SECTOR, struct(*ARRIVAL_ORDER)).alias(SECTOR),
            (F.max("crawl") - F.min("crawl") + 1).alias("lifetime"),
            bool_and(col("next_run").isNotNull()).alias("has_ended"),
            bool_or("is_first").alias("is_older"),
        )
    )
    grouped = lifetimes.filter(~col("is_older")).groupBy(SECTOR, "lifetime")
    lifetime_window = Window.partitionBy(SECTOR).orderBy("lifetime")
    longer_lived_count = F.sum("codes").over(
        lifetime_window.rowsBetween(1, Window.unboundedFollowing)
    )
    ended_count = col("ended")
    return (
        grouped.agg(count("*").alias("codes"), count_if("has_ended").alias("ended"))
        .select(
            SECTOR,
            "lifetime",
            (ended_count + zeroifnull(longer_lived_count)).alias("at_risk"),
            ended_count,
        )
        .filter(ended_count > 0)
        .withColumn(
            "survival", product(1 - ended_count / col("at_risk")).over(lifetime_window)
        )
    )
