"""Build each distinct text's set of shared word shingles, ordered by ascending document frequency.

Texts are hash-partitioned into slices of bounded size. Each slice pre-aggregates its shingle counts
and shuffles them to buckets by shingle hash. The buckets return totals for shingles that occur at
least twice. This limits skew: a shingle found in a third of all texts costs one entry per slice.

Partial counts are keyed by the bucket and only 32 more bits of the hash. A collision can only
overestimate a total, and prefix filtering stays exact under any consistent global order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from jobmart.llm.arrays import split_bytes, flatten_bytes, release_memory, mix64
from jobmart.llm.corpus import text_digest, text_or_empty
from jobmart.session import get_fixed_partition_count

SLICE_BYTES = 4 * 2**20

_HASH_BASE = 0x9E3779B97F4A7C15
_SHINGLE_COUNTS_SCHEMA = "bucket int, slice int, keys binary, counts binary"
_SETS_SCHEMA = (
    "digest binary, copies long, size long, shared binary, prefix array<long>"
)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def hash_shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
    ``width`` words produces a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    )
    words = word_lists.values.cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_ids = words.indices.to_numpy()
    offsets = word_lists.offsets.to_pylist()

    ngrams = [hashes[word_ids]]
    for _ in range(width - 1):
        ngrams.append(ngrams[-1][:-1] * _HASH_BASE + ngrams[0][len(ngrams) :])
    for start, end in zip(offsets, offsets[1:]):
        if start == end or not vocabulary[word_ids[start]]:
            yield hashes[:0]
        else:
            size = min(width, end - start)
            yield _deduplicate_sorted(mix64(ngrams[size - 1][start : end - size + 1]))


def _keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket in the high half and the hash's low 32 bits in the rest."""
    return ((shingles >> 32) * buckets >> 32 << 32) | (shingles & 0xFFFFFFFF)


def _build_shingle_sets(
    texts: pa.Table, digests: pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    selected = texts["text"].take(
        pc.index_in(digests, texts["digest"].combine_chunks())
    )
    sets = list(hash_shingles(selected.combine_chunks(), width))
    release_memory()
    return sets


def _pack_counts(
    groups: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> list[pa.Array]:
    """Pack each run of equal ``groups`` into one row, with its keys and counts as binary."""
    offsets = np.flatnonzero(np.diff(groups, prepend=-1, append=-1))
    if not len(groups):
        offsets = np.zeros(1, np.int64)
    columns = (
        split_bytes(values.astype(np.uint32), offsets) for values in (keys, counts)
    )
    return [pa.array(groups[offsets[:-1]], pa.int32()), *columns]


def _unpack_counts(
    rows: pa.Table, group: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows built by :func:`_pack_counts` into flat arrays of groups, keys and counts."""
    keys, offsets = flatten_bytes(rows["keys"].combine_chunks())
    counts, _ = flatten_bytes(rows["counts"].combine_chunks())
    groups = rows[group].to_numpy().astype(np.int64).repeat(np.diff(offsets) // 4)
    return groups, keys.view(np.uint32), counts.view(np.uint32)


def _compute_partial_counts(
    slice_id: int, sets: list[np.ndarray], buckets: int
) -> pa.Table:
    shingles = np.concatenate([np.empty(0, np.uint64), *sets])
    keys, counts = np.unique(_keys(shingles, buckets), return_counts=True)
    bucket_ids, keys, counts = _pack_counts((keys >> 32).astype(np.int64), keys, counts)
    slice_ids = pa.repeat(pa.scalar(slice_id, pa.int32()), len(bucket_ids))
    return pa.table(
        {"bucket": bucket_ids, "slice": slice_ids, "keys": keys, "counts": counts}
    )


def _merge_partial_counts(reports: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return, per slice, the key totals greater than one."""
    slices, keys, counts = _unpack_counts(reports, "slice")
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse].clip(max=2**32 - 1)
    is_shared = totals > 1
    slice_ids, keys, counts = _pack_counts(
        slices[is_shared], keys[is_shared], totals[is_shared]
    )
    bucket_ids = pa.repeat(reports["bucket"][0], len(slice_ids))
    return pa.table(
        {"bucket": bucket_ids, "slice": slice_ids, "keys": keys, "counts": counts}
    )


def _build_ordered_sets_table(
    members: pa.Table,
    sets: list[np.ndarray],
    totals: pa.Table,
    buckets: int,
    threshold_pct: int,
) -> pa.Table:
    bucket_ids, keys, counts = _unpack_counts(totals.sort_by("bucket"), "bucket")
    shared_keys = np.append(
        bucket_ids.astype(np.uint64) << 32 | keys, np.uint64(2**64 - 1)
    )
    shared, prefixes = [], []
    for shingles in sets:
        keys = _keys(shingles, buckets)
        indices = np.searchsorted(shared_keys, keys)
        is_shared = shared_keys[indices] == keys
        # Shingles unique to this text sort first, so they count toward the prefix length.
        prefix_length = (
            np.count_nonzero(is_shared) + (-threshold_pct * len(shingles)) // 100 + 1
        )
        if prefix_length <= 0:
            is_shared[:] = False
        ordered = shingles[is_shared][
            np.argsort(counts[indices[is_shared]], kind="stable")
        ]
        shared.append(ordered.tobytes())
        prefixes.append(ordered[:prefix_length].view(np.int64))
    return pa.table(
        {
            "digest": members["digest"],
            "copies": members["copies"],
            "size": pa.array(list(map(len, sets)), pa.int64()),
            "shared": pa.array(shared, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )


def row_key(digest: Column | str) -> Column:
    """Hash rows evenly, even duplicates. Each text is read from the slice of its minimum key."""
    return xxhash64("doc_id", digest)


def build_ordered_sets(
    docs: DataFrame, distinct_texts: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return ``digest, copies, size, shared, prefix`` for each distinct text.

    ``distinct_texts`` holds each text's ``digest``, ``copies``, total ``bytes`` across copies and
    minimum :func:`row_key` as ``key``. ``size`` counts all shingles. Any two sets with at least
    ``threshold_pct`` percent similarity overlap in ``prefix``, the leading part of ``shared``.
    Both columns are empty if the text shares too few shingles to reach the threshold.
    """
    (total_bytes,) = distinct_texts.agg(F.sum("bytes")).first()
    num_slices = max(
        get_fixed_partition_count(docs.sparkSession),
        -(-(total_bytes or 0) // SLICE_BYTES),
    )

    def assign_slice(key: Column) -> Column:
        return pmod(key, lit(num_slices)).cast("int").alias("slice")

    def group_texts():
        # Both calls build the same plan, so Spark shuffles the texts once and reuses the exchange.
        rows = docs.select(
            "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
        )
        return rows.select(assign_slice(row_key("digest")), "digest", "text").groupBy(
            "slice"
        )

    def count_shingles(key: tuple, rows: pa.Table, members: pa.Table) -> pa.Table:
        return _compute_partial_counts(
            key[0].as_py(),
            _build_shingle_sets(rows, members["digest"], width),
            num_slices,
        )

    def sort_shingles(rows: pa.Table, combined: pa.Table) -> pa.Table:
        is_member = combined["digest"].is_valid()
        members = combined.filter(is_member)
        totals = combined.filter(pc.invert(is_member))
        sets = _build_shingle_sets(rows, members["digest"], width)
        return _build_ordered_sets_table(
            members, sets, totals, num_slices, threshold_pct
        )

    members = distinct_texts.select(assign_slice(col("key")), "digest", "copies")
    partial_counts = (
        group_texts()
        .cogroup(members.groupBy("slice"))
        .applyInArrow(count_shingles, _SHINGLE_COUNTS_SCHEMA)
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _merge_partial_counts, _SHINGLE_COUNTS_SCHEMA
    )
    combined = members.unionByName(totals, allowMissingColumns=True)
    return (
        group_texts()
        .cogroup(combined.groupBy("slice"))
        .applyInArrow(sort_shingles, _SETS_SCHEMA)
    )
