"""Streaming alerts for new postings, meaning those absent from the stored postings table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct

from jobmart.listing.bulk import filter_values, explode_matching_searches
from jobmart.operators.joins import anti_join, semi_join
from jobmart.operators.latest import earliest
from jobmart.schemas import CODE, FILTER_COLUMNS
from jobmart.sources.scratch import checkpoint, staged
from jobmart.sources.store import Draft, Store
from jobmart.streaming.batches import StreamJob, union_with_previous

ANNOUNCEMENTS = "announcements"
SEARCH_ALERTS = "search_alerts"
_POSTING_LABELS = "labellings"
_MATCHES = "matches"

_ANNOUNCEMENT_COLUMNS = (
    "seen_at",
    "titulo_vacante",
    "departamento",
    "municipio",
    "cantidad_vacantes",
)

_first_per_code = partial(earliest, keys=[CODE], order=["update_id"])


def announce_new_postings(
    updates: DataFrame, postings: DataFrame, store: Store
) -> StreamJob:
    """Announce each new posting once, using the values from its earliest update.

    If an earlier update arrives for an already announced code, a correction is appended and
    :func:`announcements` returns that row instead.
    """
    candidate = struct("update_id", "batch", *_ANNOUNCEMENT_COLUMNS)
    earliest_updates = (
        updates.withColumn("batch", current_timestamp())
        .groupBy(CODE)
        .agg(F.min(candidate).alias("first"), F.max("batch").alias("this_batch"))
        .filter(col("first.batch") == col("this_batch"))
        .select(CODE, "first.*")
        .drop("batch")
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        with staged(store.spark, batch) as staged_batch:
            draft.append(
                ANNOUNCEMENTS,
                anti_join(staged_batch, postings, [CODE]),
                _first_per_code,
            )

    return StreamJob(earliest_updates, store, process_batch)


def announcements(store: Store) -> DataFrame:
    """Return one row for each posting announced so far."""
    return _first_per_code(store.read(ANNOUNCEMENTS))


def _record_labels(draft: Draft, batch: DataFrame, postings: DataFrame) -> DataFrame:
    """Append and return the distinct label combinations of each new posting in the batch."""
    batch_labels = batch.groupBy(CODE, "labels").agg(
        F.max("seen_at").alias("last_seen")
    )
    with staged(draft.spark, batch_labels) as staged_labels:
        return draft.append(
            _POSTING_LABELS,
            anti_join(staged_labels, postings, [CODE]),
            fold=lambda df: df.dropDuplicates([CODE, "labels"]),
        )


def _update_match_counts(draft: Draft, batch_labels: DataFrame) -> DataFrame:
    """Add matching postings to each search's total, excluding those counted in earlier batches."""
    versions = batch_labels.withColumn("postings", lit(1))
    if _POSTING_LABELS in draft.before:
        previous_labels = semi_join(
            draft.before.read(_POSTING_LABELS), batch_labels, [CODE]
        )
        versions = versions.unionByName(previous_labels.withColumn("postings", lit(0)))

    last_seen = F.max("last_seen").alias("last_seen")
    increments = (
        explode_matching_searches(versions)
        .groupBy("search", CODE)
        .agg(F.min("postings").alias("postings"), last_seen)
        .drop(CODE)
    )
    totals = (
        union_with_previous(draft, _MATCHES, increments)
        .groupBy("search")
        .agg(F.sum("postings").alias("postings"), last_seen)
    )
    return draft.replace(_MATCHES, totals)


def search_alerts(
    updates: DataFrame, requests: DataFrame, postings: DataFrame, store: Store
) -> StreamJob:
    """Publish the running count of new postings matching each requested search after every batch.

    Counts are maintained for every matching search, requested or not, and only these aggregates
    are joined to the requests. This keeps popular searches from becoming hot join keys.
    """
    searches = checkpoint(requests.select(filter_values().alias("search")).distinct())

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        totals = _update_match_counts(draft, _record_labels(draft, batch, postings))
        requested_totals = totals.join(searches, "search", "left_semi")
        counts = requested_totals.select("search.*", "postings", "last_seen")
        draft.replace(SEARCH_ALERTS, counts.dropna(how="all", subset=FILTER_COLUMNS))

    return StreamJob(
        updates.select(CODE, filter_values().alias("labels"), "seen_at"),
        store,
        process_batch,
    )
