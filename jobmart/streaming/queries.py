"""Named streaming jobs over a directory of tables.

Each job streams a table's files, stops once all available data is processed and returns the
published result. Rerunning with the same ``output`` processes only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from jobmart.sources.store import Store
from jobmart.sources.tables import (
    read_postings,
    read_stored_tables,
    read_table,
    stream_table,
)
from jobmart.streaming import activity, alerts, feed, totals


def _stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "posting_updates")


def stream_department_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain posting and opening totals per department as updates add and reassign postings."""
    postings = read_postings(spark, data_dir)
    job = totals.department_totals(
        _stream_updates(spark, data_dir), postings, Store(spark, output)
    )
    return (
        job.catch_up()
        .read(totals.DEPARTMENT_TOTALS)
        .select("departamento", "total", "plazas")
    )


def stream_top_providers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top 15 providers as updates replace postings and their provider lists."""
    tables = read_stored_tables(spark, data_dir)
    job = totals.top_providers(
        _stream_updates(spark, data_dir), tables, Store(spark, output)
    )
    return job.catch_up().read(totals.TOP_PROVIDERS)


def stream_new_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one announcement per posting that is not yet stored, based on its earliest update."""
    postings = read_postings(spark, data_dir)
    job = alerts.announce_new_postings(
        _stream_updates(spark, data_dir), postings, Store(spark, output)
    )
    return alerts.announcements(job.catch_up())


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the new postings that have matched each requested search."""
    job = alerts.search_alerts(
        _stream_updates(spark, data_dir),
        read_table(spark, data_dir, "listing_requests"),
        read_postings(spark, data_dir),
        Store(spark, output),
    )
    return job.catch_up().read(alerts.SEARCH_ALERTS)


def stream_daily_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct updates and postings per day and department, including late rows."""
    job = activity.daily_activity(
        _stream_updates(spark, data_dir), Store(spark, output)
    )
    return job.catch_up().read(activity.DAILY_ACTIVITY)


def stream_stale_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the postings that the source has not sent for more than 14 days."""
    job = activity.stale_postings(
        _stream_updates(spark, data_dir), Store(spark, output)
    )
    return activity.read_stale_postings(job.catch_up())


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each crawl session's start and end times and its page and record counts."""
    job = feed.crawl_sessions(
        stream_table(spark, data_dir, "feed_pages"), Store(spark, output)
    )
    return job.catch_up().read(feed.SESSIONS)
