"""Convert raw documents to token ids for training: four filtering stages, then BPE tokenization.

Each stage takes ``(spark, docs, data_dir)``. The filtering stages return the retained rows
unchanged and with all columns, so extra columns may have any name. Null and empty texts are never
flagged as toxic or contaminated, count as duplicates of one another, and produce no tokens.
Identical rows are deduplicated, ties are broken by the smallest id, long texts are not truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from jobmart.llm.bpe import BytePairCodec, encode_documents
from jobmart.llm.corpus import read
from jobmart.llm.decontamination import drop_contaminated
from jobmart.llm.exact_dedup import drop_exact_duplicates
from jobmart.llm.jaccard_join import drop_near_duplicates
from jobmart.llm.toxicity import drop_toxic, train_toxicity
from jobmart.llm.vocabulary import MULTILINGUAL_RANKS, get_vocabulary_path
from jobmart.sources.scratch import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity(docs, read(spark, data_dir, "labels")))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate byte-identical texts, keeping the smallest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document with BPE and return ``doc_id, n_tokens, ids``."""
    return encode_documents(
        docs, BytePairCodec(spark, get_vocabulary_path(MULTILINGUAL_RANKS))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read.

    Results are written to new folders under ``output``, which defaults to a shared scratch folder.
    """
    output = output or create_scratch_folder(spark)
    docs = read(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output}/{name}.parquet")
        docs = read(spark, output, name)
    return docs
