"""Compare search demand with the postings that were open at request time.

Requests are never joined to postings. Each posting version contributes +1 to its matching searches
on the day it opens and -1 on the day it closes, and a running sum per search gives the daily
supply. Both windows have at most one row per key and day, even for skewed codes or searches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    stack,
    unix_date,
    when,
    zeroifnull,
)

from jobmart.functions.measures import utc_date
from jobmart.listing.bulk import filter_values, explode_matching_searches
from jobmart.operators.latest import get_latest_records
from jobmart.schemas import CODE


def _compute_supply_changes(postings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the net ``change`` in open postings per ``labels`` and ``day``."""
    posting_cols = [
        CODE,
        filter_values().alias("labels"),
        unix_date("fecha_publicacion").alias("published"),
        (unix_date("fecha_vencimiento").cast("bigint") + 1).alias("expired"),
    ]
    dated_updates = updates.select(
        *posting_cols, unix_date(utc_date(col("seen_at"))).alias("day"), "update_id"
    )
    # Stored postings have a null day and update_id, so they sort first and updates supersede them.
    versions = get_latest_records(
        dated_updates, [CODE, "day"], ["update_id"]
    ).unionByName(postings.select(*posting_cols), allowMissingColumns=True)
    version_window = Window.partitionBy(CODE).orderBy("day")
    active_intervals = (
        versions.withColumn("newest", F.max("update_id").over(version_window))
        .filter(col("update_id").eqNullSafe(col("newest")))
        .withColumn("closes", least(lead("day").over(version_window), "expired"))
        .withColumn("opens", greatest("day", "published").cast("bigint"))
        .filter(col("published").isNotNull())
        .filter(col("closes").isNull() | (col("opens") < col("closes")))
    )
    boundary_events = stack(lit(2), "opens", lit(1), "closes", lit(-1)).alias(
        "day", "change"
    )
    changes = active_intervals.select("labels", boundary_events).dropna(subset=["day"])
    return changes.groupBy("labels", "day").agg(F.sum("change").alias("change"))


def compute_unmet_demand(
    requests: DataFrame, postings: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute ``requests``, ``unmet`` (zero-result requests) and ``mean_supply`` per search."""
    day = unix_date(utc_date(col("requested_at"))).alias("day")
    demand_df = requests.select(
        filter_values().alias("search"), day, lit(1).alias("asked")
    )
    supply_changes = explode_matching_searches(
        _compute_supply_changes(postings, updates)
    ).drop("labels")
    supply = zeroifnull(
        F.sum("change").over(Window.partitionBy("search").orderBy("day"))
    )
    return (
        demand_df.unionByName(supply_changes, allowMissingColumns=True)
        .groupBy("search", "day")
        .agg(F.sum("change").alias("change"), count("asked").alias("asked"))
        .withColumn("supply", supply)
        .filter(col("asked") > 0)
        .groupBy("search")
        .agg(
            F.sum("asked").alias("requests"),
            F.sum(when(col("supply") == 0, col("asked")).otherwise(0)).alias("unmet"),
            (F.sum(col("supply").cast("double") * col("asked")) / F.sum("asked")).alias(
                "mean"
            ),
        )
        .select("search.*", "requests", "unmet", col("mean").alias("mean_supply"))
    )
