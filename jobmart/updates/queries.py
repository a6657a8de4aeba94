"""Named queries over the typed posting updates in a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from jobmart.clock import LOAD_TIME
from jobmart.schemas import CODE, POSTING_COLUMNS, PROVIDER_LIST
from jobmart.sources.store import Store
from jobmart.sources.tables import read_links, read_postings, read_updates
from jobmart.updates import history, merge

_POSTING_LEDGER = "updates_in_vacantes"
_LINK_LEDGER = "updates_in_prestadores"


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each updated posting with its update count."""
    return merge.get_latest_versions(read_updates(spark, data_dir))


def upsert_postings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Write the upserted postings and return them, each marked as kept, updated or inserted."""
    updates = read_updates(spark, data_dir).select("update_id", *POSTING_COLUMNS)
    initial_postings = read_postings(spark, data_dir)
    with Store(spark, output).commit() as draft:
        changes = merge.with_load_time(
            merge.register_new_updates(draft, _POSTING_LEDGER, updates), load_time
        )
        current_postings = (
            draft.read("vacantes") if "vacantes" in draft else initial_postings
        )
        merged = draft.replace("vacantes", merge.upsert(current_postings, changes))
    return merge.with_merge_actions(
        merged, initial_postings, draft.read(_POSTING_LEDGER)
    )


def replace_providers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the provider links after each updated posting's list is replaced."""
    updates = read_updates(spark, data_dir).select(CODE, "update_id", PROVIDER_LIST)
    with Store(spark, output).commit() as draft:
        changes = merge.register_new_updates(draft, _LINK_LEDGER, updates)
        links = (
            draft.read("prestadores")
            if "prestadores" in draft
            else read_links(spark, data_dir)
        )
        return draft.replace("prestadores", merge.replace_links(links, changes))


def provider_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that each provider gains, loses and keeps when the updates are merged."""
    return merge.count_link_changes(
        read_links(spark, data_dir), read_updates(spark, data_dir)
    )


def posting_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each posting with its validity range."""
    versions = history.posting_history(read_updates(spark, data_dir))
    return Store(spark, output).publish("posting_history", versions)


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the updates change, erase or fill each posting column."""
    return history.field_change_counts(
        read_postings(spark, data_dir), read_updates(spark, data_dir)
    )


def summary_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's summary metrics as of the end of each day with updates."""
    return history.summary_by_day(
        read_postings(spark, data_dir), read_updates(spark, data_dir)
    )
