"""Shared helpers for reading a corpus, hashing its rows and applying keep/drop decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    md5,
    min_by,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from jobmart.operators.joins import broadcast_if_small
from jobmart.sources.scratch import compact_checkpoint, create_scratch_folder


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def text_digest() -> Column:
    """Return the first 16 bytes of the SHA-256 of ``text``, to shuffle instead of the full text."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, based only on a hash of its ``doc_id``."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared scratch folder until the application ends."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_and_deduplicate(
    docs: DataFrame, digest: Column, decisions: DataFrame
) -> DataFrame:
    """Return the deduplicated rows of ``docs`` that are marked as kept, with all their columns.

    ``decisions`` has ``(doc_id, digest, kept)`` for every row of ``docs``. Only dropped or duplicate
    keys are joined to the documents, so the joins shuffle no text as long as those keys are small
    enough to broadcast.
    """
    flagged_keys = compact_checkpoint(
        decisions.groupBy(struct("doc_id", "digest").alias("key"))
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    join_key = struct("doc_id", digest.alias("digest"))
    keyed_docs = docs.select(join_key.alias("key"), struct("*").alias("row"))
    unique_docs = keyed_docs.join(
        broadcast_if_small(flagged_keys.select("key")), "key", "left_anti"
    )
    duplicate_keys = flagged_keys.filter("kept").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs.select("row.*")
    deduplicated_docs = (
        keyed_docs.join(broadcast_if_small(duplicate_keys), "key", "left_semi")
        .groupBy("key")
        .agg(min_by("row", md5(to_json("row"))).alias("row"))
    )
    return unique_docs.union(deduplicated_docs).select("row.*")
