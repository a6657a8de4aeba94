"""Streaming jobs that track daily update activity and detect stale postings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, timestamp_micros, unix_micros

from jobmart.functions.measures import utc_date
from jobmart.operators.joins import semi_join
from jobmart.operators.latest import get_latest_records
from jobmart.schemas import CODE
from jobmart.sources.scratch import staged
from jobmart.sources.store import Draft, Snapshot, Store
from jobmart.streaming.batches import StreamJob, deduplicate_stream, union_with_previous

DAILY_ACTIVITY = "daily_activity"
STALE_POSTINGS = "stale_postings"
_SIGHTINGS = "sightings"
_CUTOFF = "cutoff"


def daily_activity(updates: DataFrame, store: Store) -> StreamJob:
    """Maintain exact distinct counts of updates and postings per UTC day and department."""
    group_keys = ["fecha", "departamento"]
    # A stream allows only one aggregation, so unpivot each update into an id row and a code row.
    null_id = lit(None).cast("bigint")
    null_code = lit(None).cast("string")
    unpivoted = updates.select(
        utc_date(col("seen_at")).alias("fecha"),
        "departamento",
        "seen_at",
        stack(lit(2), "update_id", null_code, null_id, CODE).alias("update_id", CODE),
    )
    deduplicated = deduplicate_stream(
        unpivoted, [*group_keys, "update_id", CODE], F.max("seen_at").alias("seen_at")
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        increments = batch.select(
            *group_keys,
            col("update_id").isNotNull().cast("int").alias("updates"),
            col(CODE).isNotNull().cast("int").alias("postings"),
            col("seen_at").alias("last_seen"),
        )
        totals = (
            union_with_previous(draft, DAILY_ACTIVITY, increments)
            .groupBy(*group_keys)
            .agg(
                F.sum("updates").alias("updates"),
                F.sum("postings").alias("postings"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        draft.replace(DAILY_ACTIVITY, totals)

    return StreamJob(deduplicated, store, process_batch)


def _aggregate_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(CODE).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )


def _filter_currently_stale(verdicts: DataFrame) -> DataFrame:
    return get_latest_records(verdicts, [CODE], ["version"]).filter("is_stale")


def _read_stale_cutoff(snapshot: Snapshot) -> int | None:
    """Return the cutoff in epoch microseconds, if any. Postings last seen before it are stale."""
    return snapshot.read(_CUTOFF).first().cutoff if _CUTOFF in snapshot else None


def stale_postings(
    updates: DataFrame, store: Store, stale_after: timedelta = timedelta(days=14)
) -> StreamJob:
    """Track postings last seen more than ``stale_after`` before the latest update in the stream.

    The load never deletes, so staleness is the only sign that a posting was withdrawn. Each batch
    appends status rows only for its own codes and those that fall behind the advancing cutoff.
    Use :func:`read_stale_postings` to read the result.
    """

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        # Store timestamps as integers so scans can use Parquet statistics to skip other days.
        seen_micros = unix_micros("seen_at")
        last_seen = col("last_seen")
        increments = batch.select(
            CODE,
            seen_micros.alias("first_seen"),
            seen_micros.alias("last_seen"),
            lit(1).alias("sightings"),
        )
        batch_sightings = draft.append(
            _SIGHTINGS, _aggregate_sightings(increments), fold=_aggregate_sightings
        )
        cutoffs = batch_sightings.select(
            (last_seen - stale_after // timedelta(microseconds=1)).alias("cutoff")
        )
        latest_cutoff = union_with_previous(draft, _CUTOFF, cutoffs).agg(
            F.max("cutoff").alias("cutoff")
        )
        draft.replace(_CUTOFF, latest_cutoff)

        sightings = draft.read(_SIGHTINGS)
        is_stale = last_seen < _read_stale_cutoff(draft)
        newly_expired = sightings.filter(
            is_stale & (last_seen >= _read_stale_cutoff(draft.before))
        )
        with staged(
            draft.spark, batch_sightings.unionByName(newly_expired).select(CODE)
        ) as affected_codes:
            statuses = _aggregate_sightings(
                semi_join(sightings, affected_codes, [CODE])
            ).withColumns({"is_stale": is_stale, "version": lit(draft.version)})
            timestamp_columns = {
                name: timestamp_micros(name) for name in ("first_seen", "last_seen")
            }
            draft.append(
                STALE_POSTINGS,
                statuses.withColumns(timestamp_columns),
                fold=_filter_currently_stale,
            )

    return StreamJob(
        deduplicate_stream(updates, ["update_id", CODE, "seen_at"]),
        store,
        process_batch,
    )


def read_stale_postings(store: Store) -> DataFrame:
    """Return currently stale postings with their first and last seen times and sighting counts."""
    return _filter_currently_stale(store.read(STALE_POSTINGS)).drop(
        "is_stale", "version"
    )
