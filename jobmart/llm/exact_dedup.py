"""Exact deduplication: group by a 128-bit hash, then verify byte for byte.

Only hashes are shuffled to form the groups. Texts are compared only in groups with multiple rows,
and each task deduplicates its texts map-side first.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, sha2, translate, unhex

from jobmart.llm.corpus import filter_and_deduplicate, text_or_empty
from jobmart.operators.joins import broadcast_if_small, lookup_join, salted_lookup
from jobmart.sources.scratch import checkpoint

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def _content_bytes(fold_case: bool) -> Column:
    text = text_or_empty()
    if fold_case:
        text = translate(text, ascii_uppercase, ascii_lowercase)
    return text.cast("binary")


def _hash_documents(docs: DataFrame, fold_case: bool) -> DataFrame:
    return docs.select(
        "doc_id", _content_bytes(fold_case).alias("content")
    ).withColumns({"hash": unhex(md5("content")), "text_sha256": sha2("content", 256)})


def _with_group_stats(df: DataFrame, key: str, keep: str) -> DataFrame:
    """Annotate each row with the id to keep and the row count of its ``key`` group."""
    duplicate_groups = (
        df.groupBy(key)
        .agg(
            _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    return salted_lookup(df, duplicate_groups, [key], "left").select(
        "doc_id",
        "hash",
        "text_sha256",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _resolve_hash_collisions(
    hash_groups: DataFrame, docs: DataFrame, keep: str, fold_case: bool
) -> DataFrame:
    """Compare the bytes within each hash group and regroup colliding rows by content."""
    candidate_ids = broadcast_if_small(
        hash_groups.filter(col("group_size") > 1).select("doc_id")
    )
    candidates = _hash_documents(
        lookup_join(docs, candidate_ids, ["doc_id"], "left_semi"), fold_case
    )
    distinct_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    colliding_hashes = checkpoint(
        distinct_counts.filter(col("count") > 1).select("hash")
    )
    if colliding_hashes.isEmpty():
        return hash_groups
    colliding_docs = checkpoint(
        lookup_join(candidates, colliding_hashes, ["hash"], "left_semi")
    )
    verified_groups = lookup_join(hash_groups, colliding_hashes, ["hash"], "left_anti")
    return verified_groups.unionByName(
        _with_group_stats(colliding_docs, "content", keep)
    )


def find_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    Each group of identical texts keeps its ``smallest`` or ``largest`` id. With ``fold_case``, ASCII
    letters are lowercased before comparing and hashing. Texts are compared without truncation.

    Null text is treated as an empty string. A null id is kept only if its group has no other id.
    Duplicate rows each count towards ``group_size`` and get the same ``kept`` value. Empty input
    gives empty output, and other columns are ignored.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be one of {', '.join(_KEEP_AGGREGATES)}")
    docs = docs.select("doc_id", "text")
    hashes = checkpoint(_hash_documents(docs, fold_case).drop("content"))
    hash_groups = checkpoint(_with_group_stats(hashes, "hash", keep))
    return _resolve_hash_collisions(hash_groups, docs, keep, fold_case).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, unchanged. Duplicate rows appear once."""
    decisions = find_exact_duplicates(docs, keep, fold_case).withColumnRenamed(
        "text_sha256", "digest"
    )
    return filter_and_deduplicate(docs, sha2(_content_bytes(fold_case), 256), decisions)
