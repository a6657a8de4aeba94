"""Impute missing salary bands, sectors and experience requirements in postings.

Each model trains on labelled postings published before a cutoff and predicts all the others, so
later labelled postings serve as a holdout set. Results contain the posting code, the ``actual``
label if present, and the ``predicted`` label, which is null if there is no training data.

All three models are naive Bayes, stored as a table of observed term-label pairs. No terms or labels
are pruned, and the table is joined rather than collected to the driver. Scores are summed as
fixed-point integers, so predictions are deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    inline,
    lit,
    log,
    log1p,
    median,
    min_by,
    nullif,
    rint,
    struct,
    trim,
    when,
)

from jobmart.models.features import category_terms, word_terms
from jobmart.models.scoring import predict_labels
from jobmart.operators.joins import lookup_join, salted_lookup, disable_broadcast
from jobmart.schemas import CODE, SECTOR
from jobmart.sources.scratch import checkpoint

TRAINING_CUTOFF = date(2026, 1, 1)

SALARY_FEATURES = (
    "nivel_estudios",
    SECTOR,
    "departamento",
    "tipo_contrato",
    "meses_experiencia_cargo",
)
EXPERIENCE_FEATURES = ("nivel_estudios", "rango_salarial", "plaza_practica")

# Smoothing pseudo-count added to each term, distributed across labels by their priors.
SMOOTHING_POSTINGS = 2
FIXED_POINT_SCALE = 1_000_000


def _split(
    postings: DataFrame, label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    labelled = postings.withColumn("actual", label)
    is_training = col("actual").isNotNull() & (col("fecha_publicacion") < cutoff)
    return labelled.filter(is_training), labelled.filter(~is_training.eqNullSafe(True))


def _to_fixed_point(value: Column) -> Column:
    return rint(value * FIXED_POINT_SCALE).cast("bigint")


def _train_model(train_df: DataFrame, terms: Column) -> DataFrame:
    """Return one row per ``term``, with the log prior and positive gain of each of its ``labels``.

    Smoothing towards the prior gives a term zero gain for labels it never co-occurs with, which
    keeps the model sparse.
    """
    label = col("actual").alias("label")
    term = explode(terms).alias("term")
    total = train_df.agg(count("*")).scalar()
    priors = (
        train_df.groupBy(label)
        .count()
        .select("label", (col("count") / total).alias("p"))
    )
    counts = train_df.select(label, term).groupBy("term", "label").count()
    gain = _to_fixed_point(log1p(col("count") / (SMOOTHING_POSTINGS * col("p")))).alias(
        "gain"
    )
    entry = struct("label", _to_fixed_point(log("p")).alias("prior"), gain)
    return checkpoint(
        lookup_join(counts, priors, ["label"])
        .groupBy("term")
        .agg(collect_list(entry).alias("labels"))
    )


def _score_labels(
    train_df: DataFrame, inference_df: DataFrame, terms: Column
) -> DataFrame:
    """Compute the log ``score`` of each ``label`` that shares a term with an inference posting."""
    model = _train_model(train_df, terms)
    term = explode(terms).alias("term")
    return (
        salted_lookup(
            checkpoint(inference_df.select(CODE, term)),
            disable_broadcast(model),
            ["term"],
        )
        .select(CODE, inline("labels"))
        .groupBy(CODE, "label")
        .agg((F.max("prior") + F.sum("gain")).alias("score"))
    )


def _join_predictions(
    inference_df: DataFrame, predictions: DataFrame, fallback: Column
) -> DataFrame:
    predicted = coalesce("predicted", fallback).alias("predicted")
    return inference_df.join(predictions, CODE, "left").select(
        CODE, "actual", predicted
    )


def _classify(
    postings: DataFrame, label: Column, terms: Column, cutoff: date
) -> DataFrame:
    """Predict the most likely label, falling back to the majority class if no term is known.

    Ties are broken lexicographically.
    """
    train_df, inference_df = _split(postings, label, cutoff)
    predictions = predict_labels(inference_df, terms, _train_model(train_df, terms))
    counts = train_df.groupBy(col("actual").alias("label")).count()
    majority_class = counts.agg(min_by("label", struct(-col("count"), "label")))
    return _join_predictions(inference_df, predictions, majority_class.scalar())


def predict_salary_band(
    postings: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the salary band from the role, title and :data:`SALARY_FEATURES`."""
    label = col("rango_salarial")
    stated_band = when(label.contains("$"), trim(label))
    return _classify(postings, stated_band, category_terms(SALARY_FEATURES), cutoff)


def predict_sector(postings: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict the sector from the full text of the title, role and description."""
    return _classify(postings, nullif(SECTOR, lit("")), word_terms(), cutoff)


def predict_experience(
    postings: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict required months of experience from the role, title and :data:`EXPERIENCE_FEATURES`.

    Negative values are treated as unlabelled. The prediction is the posterior median, which
    minimizes the expected absolute error.
    """
    months = col("meses_experiencia_cargo")
    train_df, inference_df = _split(postings, when(months >= 0, months), cutoff)
    scores = _score_labels(train_df, inference_df, category_terms(EXPERIENCE_FEATURES))
    window = Window.partitionBy(CODE)
    weight = _to_fixed_point(
        exp((col("score") - F.max("score").over(window)) / FIXED_POINT_SCALE)
    )
    cumulative, total = (
        F.sum("weight").over(w) for w in (window.orderBy("label"), window)
    )
    medians = (
        scores.withColumn("weight", weight)
        .select(CODE, when(2 * cumulative >= total, col("label")).alias("upper_half"))
        .groupBy(CODE)
        .agg(F.min("upper_half").cast("double").alias("predicted"))
    )
    return _join_predictions(
        inference_df, medians, train_df.agg(median("actual")).scalar()
    )
