"""Deduplication to the latest or earliest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from jobmart.operators.joins import semi_join


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, struct(*order)).alias("winner")
    )
    return deduplicated.select(*keys, "winner.*")


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order`` value for each key.

    Uses an aggregate instead of a window so that each task reduces a hot key to a single row
    before the shuffle.
    """
    return _select_row_per_key(rows, keys, order, max_by)


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the full row with the lowest ``order`` value for each key."""
    return _select_row_per_key(rows, keys, order, min_by)


def filter_newer_records(
    rows: DataFrame, existing: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Keep the ``rows`` that are newer by ``order`` than all ``existing`` rows with their key."""
    sort_key = struct(*order)
    matched = semi_join(existing, rows, [key])
    existing_versions = matched.select(
        col(key).alias("_known_key"), sort_key.alias("_known_place")
    )
    is_stale = (col(key) == col("_known_key")) & (sort_key <= col("_known_place"))
    return rows.join(existing_versions, is_stale, "left_anti")
