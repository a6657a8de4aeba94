"""Daily time series per department, pre-aggregated by day to keep window partitions small."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

WEEK = 7


def rolling_trend(postings: DataFrame, as_of: date, days: int = 60) -> DataFrame:
    """Count daily postings per department through ``as_of``, with week-over-week growth."""
    start_date = as_of - timedelta(days)
    lookback_start = start_date - timedelta(2 * WEEK - 1)
    published = col("fecha_publicacion")
    # Null out dates outside the range instead of filtering, so every department still gets rows.
    date_in_range = when(published.between(lookback_start, as_of), published).alias(
        "fecha"
    )
    count_entry = when(col("fecha").isNotNull(), struct("fecha", "count"))
    date_spine = (
        postings.filter(col("departamento").isNotNull())
        .groupBy("departamento", date_in_range)
        .count()
        .groupBy("departamento")
        .agg(map_from_entries(collect_list(count_entry)).alias("counts"))
        .withColumn("fecha", explode(sequence(lit(lookback_start), lit(as_of))))
    )
    daily_count = zeroifnull(try_element_at("counts", "fecha"))
    window = Window.partitionBy("departamento").orderBy("fecha")
    return (
        date_spine.select(
            "departamento",
            "fecha",
            daily_count.alias("total"),
            F.sum(daily_count)
            .over(window.rowsBetween(1 - WEEK, 0))
            .alias("last_7_days"),
            F.sum(daily_count)
            .over(window.rowsBetween(1 - 2 * WEEK, -WEEK))
            .alias("previous_7_days"),
        )
        .filter(col("fecha") >= start_date)
        .withColumn("growth", try_divide("last_7_days", "previous_7_days"))
    )


def count_open_per_day(
    postings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count open postings and openings per department for each day in a date range.

    A posting is open from publication to expiry, inclusive, or indefinitely if it has no expiry.
    Regardless of duration, it emits two delta rows: +1 when it opens, -1 the day after it closes.
    """
    open_date = greatest("fecha_publicacion", lit(start_date))
    close_date = least("fecha_vencimiento", lit(end_date))
    deltas = stack(lit(2), open_date, lit(1), date_add(close_date, 1), lit(-1))
    openings = zeroifnull("cantidad_vacantes").cast("bigint")
    daily_deltas = (
        postings.filter(
            (col("fecha_publicacion") <= end_date) & (open_date <= close_date)
        )
        .select("departamento", "cantidad_vacantes", deltas.alias("day", "step"))
        .groupBy("departamento", "day")
        .agg(
            F.sum("step").alias("postings"),
            F.sum(col("step") * openings).alias("plazas"),
        )
    )
    window = Window.partitionBy("departamento").orderBy("day")
    intervals = daily_deltas.select(
        "departamento",
        "day",
        date_sub(lead("day").over(window), 1).alias("until"),
        F.sum("postings").over(window).alias("open_postings"),
        F.sum("plazas").over(window).alias("open_plazas"),
    )
    interval_dates = explode(sequence("day", "until")).alias("fecha")
    return intervals.filter(col("open_postings") > 0).select(
        "departamento", interval_dates, "open_postings", "open_plazas"
    )
