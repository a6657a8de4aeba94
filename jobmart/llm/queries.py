"""Queries that run the operators on a directory of tables. Each takes ``(spark, data_dir)``."""

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, lit

from jobmart.clock import LOAD_TIME
from jobmart.llm import warc
from jobmart.llm.bpe import BytePairCodec
from jobmart.llm.corpus import in_fold, read, text_or_empty
from jobmart.llm.decontamination import find_leaks
from jobmart.llm.exact_dedup import find_exact_duplicates
from jobmart.llm.jaccard_join import find_jaccard_components
from jobmart.llm.licences import scan_licences
from jobmart.llm.quality import score_quality
from jobmart.llm.sharding import shard_documents, stored_size
from jobmart.llm.token_files import read_token_files, write_token_files
from jobmart.llm.toxicity import score_toxicity, train_toxicity
from jobmart.llm.vocabulary import MULTILINGUAL_RANKS, TOKENIZER, get_vocabulary_path
from jobmart.sources.scratch import create_scratch_folder


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in documents, with each matching passage's position and similarity."""
    return find_leaks(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained with one of five folds held out."""
    docs = read(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity(docs, read(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out)


def token_file_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as encoded token files and return each document's offset and checksum."""
    output = output or f"{create_scratch_folder(spark)}/tokens"
    write_token_files(
        read(spark, data_dir), output, get_vocabulary_path(TOKENIZER), end_id=0
    )
    return read_token_files(spark, output).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the matching passages."""
    return scan_licences(read(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates (80% Jaccard on 5-word shingles) and count matches per document."""
    return find_jaccard_components(read(spark, data_dir))


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    return shard_documents(
        read(spark, data_dir).select("doc_id", "text"), num_shards
    ).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, with the largest id as each group's survivor."""
    return find_exact_duplicates(read(spark, data_dir), keep="largest", fold_case=True)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, using positive labels with one of three folds held out."""
    held_out = in_fold(3, 1)
    trusted = read(spark, data_dir, "labels").filter(~held_out & (col("quality") == 1))
    return _select_predictions(score_quality(read(spark, data_dir), trusted), held_out)


def archive_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC files, with revisit records for duplicates, and summarise the output."""
    output = output or f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(
        warc.build_page_chunks(read(spark, data_dir, "pages"), LOAD_TIME), output
    )
    return warc.summarize_archived_pages(warc.read_archives(spark, output)).drop("url")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text; return the token count and digests of the ids and the text."""
    codec = BytePairCodec(spark, get_vocabulary_path(MULTILINGUAL_RANKS))

    def sha256(buffers: Iterable) -> pa.Array:
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    @arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, decoded in codec.round_trip(batches):
            columns = {
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids_sha256": sha256(
                    tokens.values.to_numpy().astype("<u4") for tokens in ids
                ),
                "decoded_sha256": sha256(decoded.to_pylist()),
            }
            yield pa.record_batch(columns).to_struct_array()

    doc_digests = read(spark, data_dir).select(
        "doc_id", compute_digests("text").alias("digests")
    )
    return doc_digests.select("doc_id", "digests.*")
