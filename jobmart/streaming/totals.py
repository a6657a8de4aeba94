"""Incremental maintenance of report aggregates as updates overwrite postings.

Instead of rebuilding the tables, each batch retracts the superseded versions of changed postings
from the running totals and adds the new ones, so shuffle and write volume scale with batch size.
The stored tables are the initial state and must not change while a job depends on them.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from jobmart.operators.joins import lookup_join, semi_join, salted_lookup
from jobmart.operators.latest import filter_newer_records
from jobmart.reports.providers import provider_pairs, rank_providers
from jobmart.schemas import CODE, PROVIDER, PROVIDER_LIST, Tables
from jobmart.sources.scratch import staged
from jobmart.sources.store import Draft, Store
from jobmart.streaming.batches import StreamJob, union_with_previous
from jobmart.updates.merge import last_updates, explode_providers

DEPARTMENT_TOTALS = "department_totals"
TOP_PROVIDERS = "top_providers"
_PROVIDER_TOTALS = "provider_totals"
_APPLIED_UPDATES = "applied_updates"

_FACT_COLUMNS = ("departamento", "cantidad_vacantes")


class _Deltas(NamedTuple):
    """Posting versions that a batch adds to (``sign`` 1) or retracts from (-1) the totals."""

    updates: DataFrame
    stored: DataFrame
    # Affected posting codes; None for the first batch, which includes all stored postings.
    codes: DataFrame | None


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("sign", lit(sign))


def _compute_deltas(draft: Draft, batch: DataFrame, postings: DataFrame) -> _Deltas:
    stored = postings.select(CODE, *_FACT_COLUMNS)
    if _APPLIED_UPDATES not in draft.before:
        new_updates = draft.append(_APPLIED_UPDATES, last_updates(batch))
        unchanged = stored.join(new_updates, CODE, "left_anti")
        return _Deltas(_with_sign(new_updates, 1), _with_sign(unchanged, 1), codes=None)

    applied_updates = draft.before.read(_APPLIED_UPDATES)
    with staged(draft.spark, last_updates(batch)) as latest_in_batch:
        newer_records = filter_newer_records(
            latest_in_batch, applied_updates, CODE, ["update_id"]
        )
        new_updates = draft.append(_APPLIED_UPDATES, newer_records, fold=last_updates)
    superseded_updates = last_updates(semi_join(applied_updates, new_updates, [CODE]))
    superseded_stored = semi_join(stored, new_updates, [CODE]).join(
        superseded_updates, CODE, "left_anti"
    )
    update_deltas = _with_sign(new_updates, 1).unionByName(
        _with_sign(superseded_updates, -1)
    )
    return _Deltas(
        update_deltas, _with_sign(superseded_stored, -1), new_updates.select(CODE)
    )


def _apply_deltas(
    draft: Draft, name: str, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply signed deltas to the totals. ``stating`` counts postings with non-null openings."""
    sign = col("sign").cast("bigint")
    openings = col("cantidad_vacantes")
    increments = deltas.select(
        *keys,
        sign.alias("total"),
        (sign * openings).alias("plazas"),
        when(openings.isNotNull(), sign).otherwise(0).alias("stating"),
    )
    totals = (
        union_with_previous(draft, name, increments)
        .groupBy(*keys)
        .agg(
            F.sum("total").alias("total"),
            when(F.sum("stating") > 0, F.sum("plazas")).alias("plazas"),
            F.sum("stating").alias("stating"),
        )
    )
    return draft.replace(name, totals.filter(col("total") > 0))


def department_totals(
    updates: DataFrame, postings: DataFrame, store: Store
) -> StreamJob:
    """Publish posting and opening totals per department after every batch of updates."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        update_deltas, stored_deltas, _ = _compute_deltas(draft, batch, postings)
        deltas = stored_deltas.unionByName(update_deltas.drop("update_id")).dropna(
            subset=["departamento"]
        )
        _apply_deltas(draft, DEPARTMENT_TOTALS, deltas, ["departamento"])

    return StreamJob(
        updates.select(CODE, "update_id", *_FACT_COLUMNS), store, process_batch
    )


def top_providers(
    updates: DataFrame, tables: Tables, store: Store, top_n: int = 15
) -> StreamJob:
    """Publish the providers with the most postings after every batch of updates."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        update_deltas, stored_deltas, affected_codes = _compute_deltas(
            draft, batch, tables.vacantes
        )
        links = tables.prestadores.select(CODE, PROVIDER)
        if affected_codes is not None:
            links = salted_lookup(links, affected_codes, [CODE], "left_semi")
        stored_pairs = lookup_join(provider_pairs(links), stored_deltas, [CODE])
        update_pairs = explode_providers(update_deltas, *_FACT_COLUMNS, "sign").dropna(
            subset=[PROVIDER]
        )
        deltas = stored_pairs.unionByName(
            update_pairs.select(*stored_pairs.columns).distinct()
        )
        totals = _apply_deltas(
            draft, _PROVIDER_TOTALS, deltas, [PROVIDER, "departamento"]
        )
        draft.replace(
            TOP_PROVIDERS,
            rank_providers(totals.withColumnRenamed("total", "postings"), top_n),
        )

    return StreamJob(
        updates.select(CODE, "update_id", *_FACT_COLUMNS, PROVIDER_LIST),
        store,
        process_batch,
    )
