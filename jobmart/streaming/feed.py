"""Streaming jobs over incoming feed pages."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, window, zeroifnull

from jobmart.clock import now
from jobmart.feed.pages import describe_pages
from jobmart.plans.load import apply_pages
from jobmart.plans.warehouse import Warehouse
from jobmart.schemas import PAGE_KEYS
from jobmart.sources.store import Draft, Store
from jobmart.streaming.batches import StreamJob, deduplicate_stream, union_with_previous

SESSIONS = "crawl_sessions"
_SLOTS = "crawl_slots"


def incremental_load(
    pages: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = now,
    ranges: DataFrame | None = None,
) -> StreamJob:
    """Load pages incrementally, producing the same tables and counters as a single batch load."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        apply_pages(warehouse, draft, batch, clock(), ranges, defer=True)

    return StreamJob(pages, warehouse, process_batch)


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(F.sum(name).alias(name) for name in ("pages", "unreadable", "records")),
    ]


def _sessionize_slots(slots: DataFrame, gap: timedelta) -> DataFrame:
    run_window = Window.partitionBy("run").orderBy("slot")
    is_new_session = col("started_at") > lag("ended_at").over(run_window) + gap
    return (
        slots.withColumn("resumes", is_new_session)
        .withColumn("session", count_if("resumes").over(run_window))
        .groupBy("run", "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


def crawl_sessions(
    pages: DataFrame, store: Store, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Sessionize each crawl run, starting a new session after inactivity longer than ``gap``.

    Pages are pre-aggregated into tumbling windows (slots) of length ``gap``, which cannot span two
    sessions. This leaves a few rows per hour regardless of crawl size, and a late page can still
    merge two sessions.
    """
    metadata_columns = ("fetched_at", "readable", "n_records")
    new_pages = deduplicate_stream(
        describe_pages(pages),
        PAGE_KEYS,
        *(F.max(name).alias(name) for name in metadata_columns),
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        slot_start = window(
            "fetched_at", f"{gap // timedelta(microseconds=1)} microseconds"
        ).start
        increments = batch.select(
            "run",
            slot_start.alias("slot"),
            col("fetched_at").alias("started_at"),
            col("fetched_at").alias("ended_at"),
            lit(1).alias("pages"),
            (~col("readable")).cast("int").alias("unreadable"),
            zeroifnull("n_records").alias("records"),
        )
        slots = (
            union_with_previous(draft, _SLOTS, increments)
            .groupBy("run", "slot")
            .agg(*_session_aggregates())
        )
        draft.replace(SESSIONS, _sessionize_slots(draft.replace(_SLOTS, slots), gap))

    return StreamJob(new_pages, store, process_batch)
