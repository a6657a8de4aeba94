"""Partition documents into contiguous shards, minimising the size of the largest shard.

Identical texts form a group that is never split. Groups get consecutive byte ranges, ordered by
their smallest id. A binary search finds the minimum capacity at which greedy packing fits in the
requested number of shards. Each greedy step only looks up the group covering one byte offset, so
the search reads a few small blocks of the index rather than collecting every group.
"""

from bisect import bisect_right
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, row_number, struct

from jobmart.llm.corpus import text_digest, text_or_empty
from jobmart.operators.joins import salted_lookup
from jobmart.operators.ordering import sort_globally, with_window_columns, running_sum
from jobmart.sources.scratch import checkpoint, staged

# The index is read in blocks spanning this many bytes, which also bounds the groups per block.
STRETCH_BYTES = 2**20
STRETCHES_PER_READ = 64
MAX_CACHED_GROUPS = 2**20


class Boundary(NamedTuple):
    """The byte and row offsets of a boundary between two groups."""

    byte: int
    row: int


class _GroupIndex:
    """Looks up groups by byte offset in a table of their ``start`` and ``end`` boundaries."""

    def __init__(self, groups: DataFrame):
        self._groups = groups
        self._stretches: dict[int, list[tuple[Boundary, Boundary]]] = {}
        size = col("end.byte") - col("start.byte")
        end, max_size = groups.agg(F.max("end"), F.max(size)).first()
        self.end = Boundary(*(end or (0, 0)))
        self.largest = max_size or 0

    def around(self, byte: int, stride: int) -> tuple[Boundary, Boundary]:
        """Return the nearest boundary at or before ``byte`` and the nearest at or after it.

        ``stride`` is the expected distance between lookups, used to prefetch on a cache miss.
        """
        if not 0 < byte < self.end.byte:
            boundary = self.end if byte > 0 else Boundary(0, 0)
            return boundary, boundary
        if byte // STRETCH_BYTES not in self._stretches:
            self._read(
                {
                    (byte + n * stride) // STRETCH_BYTES
                    for n in range(STRETCHES_PER_READ)
                }
            )
        groups = self._stretches[byte // STRETCH_BYTES]
        start, end = groups[bisect_right(groups, byte, key=lambda group: group[1].byte)]
        return start, (start if start.byte == byte else end)

    def _read(self, block_ids: set[int]) -> None:
        if sum(map(len, self._stretches.values())) > MAX_CACHED_GROUPS:
            self._stretches.clear()
        byte_ranges = {
            block_id: (block_id * STRETCH_BYTES, (block_id + 1) * STRETCH_BYTES)
            for block_id in block_ids
        }
        overlaps = (
            (col("end.byte") > low) & (col("start.byte") < high)
            for low, high in byte_ranges.values()
        )
        rows = self._groups.filter(reduce(or_, overlaps)).collect()
        groups = sorted((Boundary(*start), Boundary(*end)) for start, end in rows)
        for block_id, (low, high) in byte_ranges.items():
            self._stretches[block_id] = [
                (s, e) for s, e in groups if e.byte > low and s.byte < high
            ]


def _find_greedy_boundaries(
    index: _GroupIndex, capacity: int, num_shards: int
) -> list[Boundary]:
    """Pack groups greedily up to ``capacity``; return the initial boundary and each shard's end."""
    boundaries = [Boundary(0, 0)]
    for _ in range(num_shards):
        boundaries.append(index.around(boundaries[-1].byte + capacity, capacity)[0])
    return boundaries


def _find_min_capacity(index: _GroupIndex, num_shards: int) -> int:
    avg_shard_size = -(-index.end.byte // num_shards)
    low = max(avg_shard_size, index.largest)
    high = avg_shard_size + index.largest
    while low < high:
        middle = (low + high) // 2
        if _find_greedy_boundaries(index, middle, num_shards)[-1] == index.end:
            high = middle
        else:
            low = middle + 1
    return low


def _find_shard_starts(index: _GroupIndex, num_shards: int) -> list[Boundary]:
    """Return each shard's start after greedy packing at the minimum capacity and rebalancing.

    Greedy packing leaves all spare capacity in the last shards, so boundaries are moved earlier to
    spread it out. Rebalancing never pushes a shard over the capacity.
    """
    capacity = _find_min_capacity(index, num_shards)
    boundaries = _find_greedy_boundaries(index, capacity, num_shards)
    for shard in range(num_shards - 1, 0, -1):
        end = boundaries[shard + 1]
        target_size = -(-end.byte // (shard + 1))
        target_start = end.byte - target_size
        before, after = index.around(target_start, -target_size)
        nearest = (
            after
            if after < end and after.byte - target_start < target_start - before.byte
            else before
        )
        _, earliest = index.around(end.byte - capacity, -target_size)
        boundaries[shard] = min(boundaries[shard], max(nearest, earliest))
    return boundaries[:-1]


def stored_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return octet_length(text_or_empty()).cast("long") + 1


def _compute_document_boundaries(docs: DataFrame) -> DataFrame:
    """Compute the ``start`` and ``end`` boundaries of each distinct ``(doc_id, digest)``."""
    doc_sizes = docs.select(
        "doc_id", text_digest().alias("digest"), stored_size().alias("size")
    )
    doc_sizes = checkpoint(
        doc_sizes.groupBy("doc_id", "digest").agg(
            F.sum("size").alias("size"), count("*").alias("n")
        )
    )
    min_ids = doc_sizes.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    ordered = sort_globally(
        salted_lookup(doc_sizes, min_ids, ["digest"]), "first_id", "digest", "doc_id"
    )
    offsets = with_window_columns(
        ordered, [], byte=running_sum(col("size")), row=running_sum(col("n"))
    )
    start = struct(
        (col("byte") - col("size")).alias("byte"), (col("row") - col("n")).alias("row")
    )
    return checkpoint(
        offsets.select(
            "doc_id", "digest", start.alias("start"), struct("byte", "row").alias("end")
        )
    )


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it to ``docs``.

    Null text is treated as empty, and null ids sort first. A text or group larger than the average
    shard size determines the capacity, which may leave some shards empty. Duplicate rows get
    adjacent slots. Empty input returns an empty result. Existing ``shard`` or ``slot`` columns are
    replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    doc_boundaries = _compute_document_boundaries(docs)
    groups = doc_boundaries.groupBy("digest").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    with staged(
        docs.sparkSession, groups.select("start", "end").orderBy("start.byte")
    ) as staged_groups:
        shard_starts = _find_shard_starts(_GroupIndex(staged_groups), num_shards)

    byte_offsets, row_offsets = (
        lit(list(values)).cast("array<long>") for values in zip(*shard_starts)
    )
    shard = F.size(F.filter(byte_offsets, lambda byte: byte <= col("start.byte"))) - 1
    assignments = doc_boundaries.select(
        struct("doc_id", "digest").alias("key"),
        shard.alias("shard"),
        (col("start.row") - row_offsets[shard]).alias("slot"),
    )
    keyed_docs = docs.drop("shard", "slot").select(
        struct("doc_id", text_digest().alias("digest")).alias("key"),
        struct("*").alias("doc"),
    )
    # The window is partitioned by the join key, so the texts are shuffled only once.
    duplicate_idx = row_number().over(Window.partitionBy("key").orderBy("key")) - 1
    sharded = keyed_docs.join(assignments, "key").withColumn(
        "slot", col("slot") + duplicate_idx
    )
    return sharded.select("doc.*", "shard", "slot")


def write_shards(docs: DataFrame, num_shards: int, output_dir: str) -> None:
    """Write ``docs`` to a new ``output_dir`` as Parquet, partitioned by shard.

    Multiple tasks can write each shard, in slot order.
    """
    sharded = shard_documents(docs, num_shards).orderBy("shard", "slot")
    sharded.write.partitionBy("shard").parquet(output_dir)
