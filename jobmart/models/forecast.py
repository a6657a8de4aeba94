"""Forecast daily posting counts by department.

Most departments have too few postings to estimate their own weekly seasonality, so the forecast
allocates the national level for each weekday according to each department's recent share.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    datediff,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from jobmart.sources.scratch import checkpoint

WEEK = 7
# A weekday's level is a trimmed mean over this many weeks. Dropping the highest and lowest values
# keeps a single holiday or bulk upload from skewing it.
LEVEL_WEEKS = 6
# Half-life, in days, of a posting's weight in its department's share.
SHARE_HALF_LIFE = 90


def _estimate_weekday_levels(history: DataFrame) -> DataFrame:
    """Return a single row with a map from weekday to expected national posting count."""
    week = floor(col("age") / WEEK)
    weekly = (
        F.sum(when(week == n, col("actual")).otherwise(0)) for n in range(LEVEL_WEEKS)
    )
    trimmed = F.slice(sort_array(array(*weekly)), 2, LEVEL_WEEKS - 2)
    level = aggregate(trimmed, lit(0.0), lambda total, count: total + count) / (
        LEVEL_WEEKS - 2
    )
    levels = history.groupBy(weekday("fecha").alias("weekday")).agg(
        level.alias("level")
    )
    return levels.agg(map_from_entries(collect_list(struct("weekday", "level"))))


def forecast_postings(
    postings: DataFrame, cutoff: date, horizon: int = 2 * WEEK
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` posting counts per department after ``cutoff``.

    The forecast uses only postings published on or before the cutoff.
    """
    start_date = cutoff + timedelta(1)
    end_date = cutoff + timedelta(horizon)
    publication_date = col("fecha_publicacion")
    daily_counts = checkpoint(
        postings.filter(
            col("departamento").isNotNull() & (publication_date <= end_date)
        )
        .groupBy("departamento", publication_date.alias("fecha"))
        .agg(F.count("*").alias("actual"))
    )
    history = daily_counts.withColumn("age", datediff(lit(cutoff), "fecha")).filter(
        col("age") >= 0
    )

    weight = F.sum(col("actual") * F.pow(0.5, col("age") / SHARE_HALF_LIFE)).alias(
        "weight"
    )
    share = try_divide("weight", history.agg(weight).scalar())
    level = try_element_at(_estimate_weekday_levels(history).scalar(), weekday("fecha"))
    return (
        history.groupBy("departamento")
        .agg(weight)
        .withColumn("fecha", explode(sequence(lit(start_date), lit(end_date))))
        .select("departamento", "fecha", zeroifnull(share * level).alias("forecast"))
        .join(
            daily_counts.filter(col("fecha") >= start_date),
            ["departamento", "fecha"],
            "left",
        )
        .fillna(0, subset=["actual"])
    )
