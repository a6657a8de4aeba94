"""Ordered window functions that scale to groups of any size.

A standard window sends a whole group to one task. This module range-partitions and sorts the rows,
then splits them into slices of bounded size. Each window runs within a slice, and a second window
over one summary row per slice carries running aggregates and lag/lead values across slices::

    sorted_df = sort_globally(updates, "code", "update_id")
    with_window_columns(
        sorted_df, ["code"], total_cost=running_sum(F.col("cost")), prev_cost=lag(F.col("cost"))
    )
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    zeroifnull,
)

from jobmart.operators.joins import broadcast_if_small, lookup_join
from jobmart.sources.scratch import checkpoint

# A slice holds at most 2 ** SLICE_BITS rows.
SLICE_BITS = 14

_SEQUENCE = "_sequence"


class RunningWindowFunction(NamedTuple):
    """A window function decomposed into within-slice and cross-slice steps."""

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative(agg_func, value: Column, combine) -> RunningWindowFunction:
    start = Window.unboundedPreceding
    return RunningWindowFunction(
        within=lambda window: agg_func(value).over(window.rowsBetween(start, 0)),
        summary=agg_func(value),
        across=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=combine,
    )


def _offset_function(offset_func, boundary_agg, value: Column) -> RunningWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped = struct(value.alias("value"))
    return RunningWindowFunction(
        within=lambda window: offset_func(wrapped).over(window),
        summary=boundary_agg(wrapped, _SEQUENCE),
        across=lambda summary, window: offset_func(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def running_sum(value: Column) -> RunningWindowFunction:
    """Compute the sum of ``value`` up to and including the current row, treating nulls as 0."""
    return _cumulative(
        F.sum, value, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def running_max(value: Column) -> RunningWindowFunction:
    """Compute the maximum of ``value`` up to and including the current row."""
    return _cumulative(F.max, value, greatest)


def row_number() -> RunningWindowFunction:
    """Compute the 1-based row number within each group as a 64-bit integer."""
    return running_sum(lit(1))


def lag(value: Column) -> RunningWindowFunction:
    """Get ``value`` from the previous row, or null for the first row of a group."""
    return _offset_function(F.lag, max_by, value)


def lead(value: Column) -> RunningWindowFunction:
    """Get ``value`` from the next row, or null for the last row of a group."""
    return _offset_function(F.lead, min_by, value)


def sort_globally(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort ``df`` globally and assign sequence IDs for :func:`with_window_columns`.

    The result is checkpointed because every reader must see the same sampled range bounds.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(sorted_df.withColumn(_SEQUENCE, monotonically_increasing_id()))


def find_boundary_groups(sorted_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the distinct group keys from the first row of each slice.

    If the sort order starts with the group keys, only these groups can span a slice boundary.
    """
    first_rows = sorted_df.filter(col(_SEQUENCE) % 2**SLICE_BITS == 0)
    return broadcast_if_small(first_rows.select(*groups).distinct())


def with_window_columns(
    sorted_df: DataFrame,
    groups: Sequence[str],
    boundary_groups: DataFrame | None = None,
    **columns: RunningWindowFunction,
) -> DataFrame:
    """Add per-group window columns to the output of :func:`sort_globally`.

    For high-cardinality group keys, pass the result of :func:`find_boundary_groups` as
    ``boundary_groups`` to limit the cross-slice step to those groups.
    """
    slice_id = shiftright(_SEQUENCE, SLICE_BITS).alias("_slice")
    sliced = sorted_df.withColumn("_cell", struct(slice_id, *groups))
    cross_slice_rows = (
        sliced
        if boundary_groups is None
        else lookup_join(sliced, boundary_groups, groups, "left_semi")
    )

    cross_slice_window = Window.partitionBy(
        *(f"_cell.{name}" for name in groups)
    ).orderBy("_cell._slice")
    summaries = cross_slice_rows.groupBy("_cell").agg(
        *(func.summary.alias(name) for name, func in columns.items())
    )
    carry_values = summaries.select(
        "_cell",
        *(
            func.across(col(name), cross_slice_window).alias(f"_carried_{name}")
            for name, func in columns.items()
        ),
    )

    # The join key is also the window's partition key, so one shuffle serves both.
    local_window = Window.partitionBy("_cell").orderBy(_SEQUENCE)
    local_columns = {
        f"_near_{name}": func.within(local_window) for name, func in columns.items()
    }
    result_columns = (
        func.combine(col(f"_near_{name}"), col(f"_carried_{name}")).alias(name)
        for name, func in columns.items()
    )
    joined = sliced.join(carry_values, "_cell", "left")
    return joined.withColumns(local_columns).select(*sorted_df.columns, *result_columns)


def with_row_numbers(
    df: DataFrame, *order: Column | str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` column that numbers each group's rows by ``order``."""
    sorted_df = sort_globally(df, *groups, *order)
    return with_window_columns(sorted_df, groups, position=row_number()).drop(_SEQUENCE)
