"""Toxicity scoring based on fuzzy lexicon matches weighted by context.

Training uses labelled documents to extend the lexicon, allowlist benign words that resemble its
terms, and fit a small logistic regression on the matches. Scoring is a single pass with no shuffle.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    least,
    lit,
    log,
    log1p,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from jobmart.llm.abuse_terms import (
    SEED_TERMS,
    WORD_PATTERN,
    TermFinder,
    build_fuzzy_lexicon,
    plain_form,
)
from jobmart.llm.arrays import iter_text_slices
from jobmart.llm.corpus import text_or_empty
from jobmart.sources.scratch import checkpoint

MAX_EXAMPLES = 50_000
# A term must raise the odds of a toxic label by at least this factor.
MIN_ODDS_RATIO = 10
# Minimum support: total examples to classify a word as toxic, and clean examples to allowlist it.
MIN_EXAMPLES, MIN_CLEAN_EXAMPLES = 3, 2

_HIT_TYPE = pa.struct(
    [
        ("term", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("edits", pa.int32()),
        ("weight", pa.float64()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct([("words", pa.int64()), ("hits", pa.list_(_HIT_TYPE))])


class ToxicityModel(NamedTuple):
    """Term weights from 0 (benign) to 1, and one coefficient per feature in :func:`_features`."""

    lexicon: dict[str, float]
    coefficients: tuple[float, ...]


# One explicit insult flags a sentence as toxic; a 1,000-word text needs about five.
UNTRAINED_MODEL = ToxicityModel(
    dict.fromkeys(SEED_TERMS, 1.0), (8.4, 4.0, -2.2, 0.0, 0.0)
)


def _scan_terms(docs: DataFrame, lexicon: dict[str, float]) -> Column:
    lexicon_broadcast = docs.sparkSession.sparkContext.broadcast(lexicon)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = TermFinder(lexicon_broadcast.value)
        for texts in iter_text_slices(batches):
            yield pa.array(
                [finder.scan(text) for text in texts.to_pylist()], _SCAN_RESULT_TYPE
            )

    return scan("text")


def _features(scan_result: Column) -> list[Column]:
    """Build features: intercept, hit weight, word count, exact-match terms, fuzzy-match ratio."""

    def sum_weights(hits: Column) -> Column:
        return aggregate(hits["weight"], lit(0.0), lambda acc, x: acc + x)

    hits = scan_result["hits"]
    exact_hits = F.filter(hits, lambda hit: hit["edits"] == 0)
    return [
        lit(1.0),
        log(sum_weights(hits) + 0.05),
        log(scan_result["words"] + 20),
        log1p(least(size(array_distinct(exact_hits["term"])), sum_weights(exact_hits))),
        (sum_weights(hits) - sum_weights(exact_hits)) / (sum_weights(hits) + 1),
    ]


def _score(scan_result: Column, model: ToxicityModel) -> Column:
    terms = (
        feature * coef
        for feature, coef in zip(_features(scan_result), model.coefficients)
    )
    return when(size(scan_result["hits"]) > 0, 1 / (1 + exp(-sum(terms)))).otherwise(
        0.0
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents as ``(text, toxic)``, dropping near-duplicates.

    Without deduplication, every rare word in a heavily duplicated toxic text would appear toxic.
    """

    @arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        def min_shingle_hash(words: list[bytes]) -> int:
            shingles = map(b" ".join, zip(words, words[1:], words[2:]))
            return min(map(zlib.crc32, shingles), default=zlib.crc32(b" ".join(words)))

        return pa.array(
            [min_shingle_hash(text.as_buffer().to_pybytes().split()) for text in texts],
            "int64",
        )

    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = (
        doc_labels.dropna().orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    labelled = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped_ids = (
        labelled.select("doc_id", "toxic", compute_minhash("text").alias("family"))
        .groupBy("toxic", "family")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
        .distinct()
    )
    return checkpoint(
        labelled.join(broadcast(deduped_ids), "doc_id").select("text", "toxic")
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {True: Counter(), False: Counter()}
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                counts[label].update(set(WORD_PATTERN.findall(text.as_py().lower())))
            for label, words in counts.items():
                if words:
                    columns = [
                        list(map(plain_form, words)),
                        [label] * len(words),
                        words.values(),
                    ]
                    yield pa.record_batch(
                        list(map(list, columns)), ["word", "label", "n"]
                    )

    partial_counts = examples.mapInArrow(
        count_partition, "word string, label boolean, n long"
    )
    return checkpoint(
        partial_counts.groupBy("word").agg(
            F.sum(when(col("label"), col("n")).otherwise(0)).alias("toxic"),
            F.sum(when(col("label"), 0).otherwise(col("n"))).alias("clean"),
        )
    )


def _learn_lexicon(counts: DataFrame, seed_terms: dict[str, float]) -> dict[str, float]:
    """Extend ``seed_terms`` with significant toxicity predictors and zero-weight benign matches."""
    toxic, clean = col("toxic"), col("clean")
    has_min_support = toxic + clean >= MIN_EXAMPLES
    totals = counts.agg(F.sum(toxic), F.sum(clean), count_if(has_min_support))
    total_toxic, total_clean, num_tests = totals.first()
    if not (total_toxic and total_clean and num_tests):
        return dict(seed_terms)

    def llr_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (toxic + clean) / expected_rate)
        ).otherwise(0)

    prior = total_toxic / (total_toxic + total_clean)
    meets_odds_ratio = toxic * (1 - prior) >= clean * (MIN_ODDS_RATIO * prior)
    # Log-likelihood ratio (LLR) test. By the Chernoff bound, fewer than one false positive is
    # expected across all tested words.
    is_significant = llr_term(toxic, prior) + llr_term(clean, 1 - prior) >= float(
        np.log(num_tests)
    )
    toxic_terms = counts.where(has_min_support & meets_odds_ratio & is_significant)
    lexicon = (
        dict(toxic_terms.select("word", toxic / (toxic + clean + 1)).collect())
        | seed_terms
    )

    @arrow_udf("boolean")
    def matches_lexicon(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nearest = build_fuzzy_lexicon(lexicon).nearest
        for words in batches:
            yield pa.array(
                [nearest(word) is not None for word in words.to_pylist()], pa.bool_()
            )

    is_benign = (clean >= MIN_CLEAN_EXAMPLES) & (
        toxic * (1 - prior) <= clean * (2 * prior)
    )
    allowlist = counts.where(is_benign & matches_lexicon("word")).select(
        "word", lit(0.0)
    )
    return dict(allowlist.collect()) | lexicon


def _fit_logistic_regression(
    rows: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit logistic regression with a unit L2 penalty toward ``prior``. The label column is last."""
    rows = rows[np.lexsort(rows.T)]
    features, labels, weights = rows[:, :-1], rows[:, -1], np.array(prior)

    def loss(candidate: np.ndarray) -> float:
        margins = (1 - 2 * labels) * (features @ candidate)
        return np.logaddexp(0, margins).sum() + np.square(candidate - prior).sum() / 2

    for _ in range(30):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + weights - prior
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        weights = min((weights - step / 2**exponent for exponent in range(8)), key=loss)
    return tuple(weights.tolist())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = UNTRAINED_MODEL,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train a toxicity model on ``(doc_id, toxic)`` labels, starting from ``base_model``.

    At most ``max_examples`` labelled documents are sampled by ``doc_id`` hash and used in full,
    which bounds the broadcast and model sizes. Null labels and ids are ignored, and a document with
    conflicting labels counts as toxic. With no labels, the result equals ``base_model``.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    lexicon = _learn_lexicon(_count_words_by_label(examples), base_model.lexicon)
    scanned = checkpoint(
        examples.select(_scan_terms(docs, lexicon).alias("scan"), "toxic")
    )
    training_row = array(*_features(col("scan")), col("toxic").cast("double"))
    rows = (
        scanned.where(size("scan.hits") > 0)
        .select(training_row)
        .limit(max_examples)
        .collect()
    )
    matrix = np.array([values for (values,) in rows]).reshape(
        -1, len(base_model.coefficients) + 1
    )
    return ToxicityModel(
        lexicon, _fit_logistic_regression(matrix, base_model.coefficients)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = UNTRAINED_MODEL
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1 and the lexicon ``hits`` for each row.

    The score depends only on the text, which is scanned in full. Text with no hits, including null
    or empty text, scores 0. Null ids and duplicate rows are preserved. Empty input produces empty
    output, and other columns are ignored.
    """
    scanned = docs.select("doc_id", _scan_terms(docs, model.lexicon).alias("scan"))
    return scanned.select(
        "doc_id", _score(col("scan"), model).alias("score"), "scan.hits"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = UNTRAINED_MODEL, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows whose :func:`score_toxicity` score is below ``threshold``."""
    return docs.where(_score(_scan_terms(docs, model.lexicon), model) < threshold)
