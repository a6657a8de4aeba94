"""Join helpers for skewed keys and inputs of unknown size."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from jobmart.session import get_fixed_partition_count
from jobmart.sources.scratch import checkpoint

# Maximum number of items that Spark's approx_top_k can return.
MAX_HOT_KEYS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Hash slots per task for counting keys, sized so that few other keys collide with a hot key.
SLOTS_PER_TASK = 64


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with unique keys.

    The join is null-safe. Null-safe keys also give each side its own shuffle directly below the
    join, the only plan shape in which adaptive query execution (AQE) splits a skewed partition.
    A plain join directly on an aggregate reuses the aggregate's shuffle and is never split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], tasks: int
) -> dict[int, list[int]]:
    """Return the hashes of hot keys, grouped by the number of salts they need.

    A key is hot if it has more than half the average rows per task. Detection takes one pass,
    using a sketch whose size scales with the task count rather than the row count.
    """
    top_k = min(2 * tasks, MAX_HOT_KEYS)
    sketch = expr(f"approx_top_k(hash, {top_k}, {max(8 * top_k, 256)})")
    top_hashes, total_rows = (
        rows.select(xxhash64(*keys).alias("hash")).agg(sketch, F.count("*")).first()
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in top_hashes:
        skew_factor = 2 * tasks * (count - 1) // total_rows
        if skew_factor:
            hashes_by_salt_count[2 << skew_factor.bit_length()].append(key_hash)
    return hashes_by_salt_count


def _salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, salt_count: Column
) -> DataFrame:
    # The salt depends only on the row and its partition, so it is stable across task retries.
    salted = rows.withColumn(
        "_salt", pmod(F.hash(*rows.columns, spark_partition_id()), salt_count)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup_join`, salting each hot key according to its frequency.

    Hot key detection eagerly scans the keys of ``rows``. This is worthwhile for narrow rows such as
    links, whose repeated values compress so well that AQE's byte-based detection misses the skew.
    """
    hashes_by_salt_count = _find_hot_key_hashes(
        rows, keys, get_fixed_partition_count(rows.sparkSession)
    )
    if not hashes_by_salt_count:
        return lookup_join(rows, table, keys, how)
    cases = (
        when(xxhash64(*keys).isin(hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    )
    return _salted_lookup_join(rows, table, keys, how, coalesce(*cases, lit(1)))


def lazily_salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Build a lazy :func:`salted_lookup` that reads no data until an action runs.

    A subquery hashes the keys into slots and finds the hot slots (fewer than two per task) in one
    pass. It uses exact counts because both sides of the join must agree on the salt counts.
    """
    tasks = get_fixed_partition_count(rows.sparkSession)
    slot = pmod(xxhash64(*keys), lit(SLOTS_PER_TASK * tasks))
    slot_counts = rows.groupBy(slot.alias("slot")).count()
    skew_factor = floor(
        2 * tasks * (col("count") - 1) / slot_counts.agg(F.sum("count")).scalar()
    )
    salt_counts_by_slot = (
        slot_counts.select("slot", (4 * skew_factor).cast("int").alias("salts"))
        .filter(col("salts") > 0)
        .agg(map_from_entries(collect_list(struct("slot", "salts"))))
    )
    salt_count = coalesce(try_element_at(salt_counts_by_slot.scalar(), slot), lit(1))
    return _salted_lookup_join(rows, table, keys, how, salt_count)


def semi_join(table: DataFrame, small_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of a large ``table`` whose keys appear in ``small_df``.

    If ``small_df`` is small enough, Spark broadcasts its keys and avoids shuffling the table.
    """
    return table.join(small_df.select(*keys).distinct(), list(keys), "left_semi")


def anti_join(
    small_df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``small_df`` whose keys are missing from a large ``table``.

    An anti join can only broadcast its right side, so the table is prefiltered with a semi join.
    To avoid reading ``small_df`` twice, pass a cheaper DataFrame with all its keys as ``among``.
    """
    prefiltered = semi_join(table, small_df if among is None else among, keys)
    return lookup_join(small_df, prefiltered.select(*keys), keys, "left_anti")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` and add a broadcast hint if its measured size is within the limit."""
    table = checkpoint(table)
    (size_bytes,) = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(table) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else table


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that neither side of the join with ``df`` is broadcast.

    Spark's size estimates ignore the rows added by ``explode``, so they are unreliable after one.
    """
    return df.hint("merge")


def build_dense_grid(rows: DataFrame, columns: DataFrame, lanes: int = 32) -> DataFrame:
    """Return the Cartesian product of row and column labels for a dense cross-tab.

    Column labels are hashed into ``lanes`` buckets and row labels are replicated to every bucket,
    so the cells come from a shuffled equi-join and neither axis has to fit in one task.
    """
    replicated_rows = rows.withColumn(
        "_lane", explode(sequence(lit(0), lit(lanes - 1)))
    )
    salted_columns = columns.withColumn(
        "_lane", pmod(F.hash(*columns.columns), lit(lanes))
    )
    return replicated_rows.join(disable_broadcast(salted_columns), "_lane").drop(
        "_lane"
    )
