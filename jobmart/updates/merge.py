"""Upsert postings and replace their provider lists.

A *change* is the latest version of a posting: the 18 posting columns and its full provider
list, one row per code. It overwrites every stored value, even with nulls. No posting is deleted.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, inline, lit

from jobmart.functions.cleaning import take_until_null
from jobmart.operators.joins import lazily_salted_lookup, salted_lookup
from jobmart.operators.latest import get_latest_records, filter_newer_records
from jobmart.schemas import ATTRIBUTE_COLUMNS, CODE, PROVIDER, PROVIDER_LIST, Tables
from jobmart.sources.store import Draft


def last_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per code by arrival order (``update_id``), ignoring its dates."""
    return get_latest_records(updates, [CODE], ["update_id"])


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each posting with its distinct update count."""
    counts = updates.groupBy(CODE).agg(count_distinct("update_id").alias("n_updates"))
    versions = last_updates(
        updates.select(CODE, "update_id", "seen_at", *ATTRIBUTE_COLUMNS)
    )
    return versions.join(counts, CODE)


def with_load_time(changes: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load timestamp to ``changes`` as ``fecha_carga``."""
    return changes.withColumn("fecha_carga", lit(load_time))


def explode_providers(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each provider list into one row per entry, stopping at the first null element."""
    return versions.select(
        CODE, *extra_columns, inline(take_until_null(col(PROVIDER_LIST)))
    )


def _unchanged_postings(postings: DataFrame, changes: DataFrame) -> DataFrame:
    return postings.join(changes.select(CODE), CODE, "left_anti")


def upsert(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``postings``. Only the key column of ``changes`` is joined."""
    return _unchanged_postings(postings, changes).unionByName(
        changes.select(*postings.columns)
    )


def with_merge_actions(
    merged: DataFrame, original: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add an ``action`` column marking each merged posting as kept, updated or inserted."""
    existing = original.select(CODE, lit("updated").alias("action"))
    actions = changes.select(CODE).distinct().join(existing, CODE, "left")
    upsert_actions = actions.fillna("inserted", subset=["action"])
    return merged.join(upsert_actions, CODE, "left").fillna("kept", subset=["action"])


def register_new_updates(
    draft: Draft, ledger_name: str, updates: DataFrame
) -> DataFrame:
    """Return the latest update per code, unless the ledger already has that update or a later one.

    The update ids are appended to the ledger, making batches idempotent and order-independent.
    """
    latest_in_batch = last_updates(updates)
    latest_ids = last_updates(updates.select(CODE, "update_id"))
    draft.append(ledger_name, latest_ids, fold=last_updates)
    if ledger_name not in draft.before:
        return latest_in_batch
    return filter_newer_records(
        latest_in_batch, draft.before.read(ledger_name), CODE, ["update_id"]
    )


def replace_links(
    links: DataFrame,
    changes: DataFrame,
    join_fn: Callable[..., DataFrame] = salted_lookup,
) -> DataFrame:
    """Replace each changed posting's provider links. A null or empty list clears its links."""
    unchanged_links = join_fn(links, changes.select(CODE), [CODE], "left_anti")
    return unchanged_links.unionByName(explode_providers(changes))


def apply_changes(
    tables: Tables, changes: DataFrame, provider_lists: DataFrame | None = None
) -> Tables:
    """Apply the changes to both tables lazily, so neither is read until it is used.

    Pass ``provider_lists``, keyed by code, to supply the lists separately from the posting columns.
    """
    provider_lists = changes if provider_lists is None else provider_lists
    links = replace_links(tables.prestadores, provider_lists, lazily_salted_lookup)
    return Tables(upsert(tables.vacantes, changes), links)


def count_link_changes(links: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the updated postings that each provider would gain, lose and keep in a merge."""
    changes = last_updates(updates.select(CODE, "update_id", PROVIDER_LIST))
    old_links = salted_lookup(
        links.select(CODE, PROVIDER), changes.select(CODE), [CODE], "left_semi"
    )
    new_links = explode_providers(changes).select(CODE, PROVIDER)
    linked_before = col("was")
    linked_after = col("will_be")
    return (
        old_links.withColumn("stored", lit(True))
        .unionByName(new_links.withColumn("stored", lit(False)))
        .filter(col(PROVIDER).isNotNull())
        .groupBy(PROVIDER, CODE)
        .agg(bool_or("stored").alias("was"), bool_or(~col("stored")).alias("will_be"))
        .groupBy(PROVIDER)
        .agg(
            count_if(~linked_before).alias("gained"),
            count_if(~linked_after).alias("lost"),
            count_if(linked_before & linked_after).alias("kept"),
        )
    )
