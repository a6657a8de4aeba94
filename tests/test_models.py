"""Evaluate the models against simple baselines on held-out postings."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from jobmart.models import forecast, imputation, markets, queries, scoring
from jobmart.sources.tables import read_postings
from tests.support import (
    assert_same_rows,
    make_df,
    make_posting,
    rows_of,
    select,
    sorted_rows,
)

LABELS = {
    "predict_salary_band": "CASE WHEN contains(rango_salarial, '$') THEN trim(rango_salarial) END",
    "predict_sector": "nullif(sector_economico, '')",
    "predict_experience": "CASE WHEN meses_experiencia_cargo >= 0 THEN meses_experiencia_cargo END",
}
EARLY = date(2025, 6, 1)


def collect_checked_predictions(spark, data_dir, name):
    """Verify the train/test split and return training labels and (actual, predicted) pairs."""
    split_sql = f"""
        SELECT codigo_vacante, {LABELS[name]} AS actual,
               (actual IS NOT NULL AND fecha_publicacion < DATE '2026-01-01') IS TRUE
        FROM vacantes
    """
    split_rows = sorted_rows(select(data_dir, split_sql))
    predictions = sorted_rows(getattr(queries, name)(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        row[:2] for row in split_rows if not row[2]
    ]
    return [label for _, label, is_training in split_rows if is_training], [
        row[1:] for row in predictions
    ]


@pytest.mark.parametrize(
    "name, margin", [("predict_salary_band", 0.2), ("predict_sector", 0.5)]
)
def test_classifiers_beat_majority_class_baseline(spark, sample_dir, name, margin):
    training_labels, pairs = collect_checked_predictions(spark, sample_dir, name)
    majority_class = max(set(training_labels), key=training_labels.count)
    gains = [
        (predicted == actual) - (majority_class == actual)
        for actual, predicted in pairs
        if actual
    ]
    assert len(gains) >= 300 and np.mean(gains) >= margin


def test_experience_model_beats_median_baseline(spark, sample_dir):
    training_labels, pairs = collect_checked_predictions(
        spark, sample_dir, "predict_experience"
    )
    actual, predicted = np.array([pair for pair in pairs if pair[0] is not None]).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.7 * np.abs(actual - np.median(training_labels)).mean()
    )


@pytest.mark.parametrize("name", LABELS)
def test_predictions_are_valid_on_edge_case_data(spark, awkward_dir, name):
    training_labels, pairs = collect_checked_predictions(spark, awkward_dir, name)
    for _, predicted in pairs:
        assert (
            0 <= predicted < math.inf
            if name == "predict_experience"
            else predicted in training_labels
        )


@pytest.mark.parametrize("name", LABELS)
def test_predictions_are_independent_of_row_order_and_held_out_labels(
    spark, sample_dir, name
):
    label_column = {
        "predict_salary_band": "rango_salarial",
        "predict_sector": "sector_economico",
    }
    label_column = label_column.get(name, "meses_experiencia_cargo")
    postings_df = read_postings(spark, sample_dir)
    predict = getattr(imputation, name)
    training_label = when(
        col("fecha_publicacion") < imputation.TRAINING_CUTOFF, col(label_column)
    )
    masked_df = postings_df.withColumn(label_column, training_label).repartition(5)
    masked_rows, unmasked_rows = (
        sorted_rows(predict(df).drop("actual")) for df in (masked_df, postings_df)
    )
    assert masked_rows == unmasked_rows


@pytest.mark.parametrize(
    "name, answer",
    [
        ("predict_salary_band", "$5"),
        ("predict_sector", "Obras"),
        ("predict_experience", pytest.approx(6, rel=0.01)),
    ],
)
def test_predictions_with_one_or_zero_training_labels(spark, name, answer):
    labels = {
        "rango_salarial": " $5",
        "sector_economico": "Obras",
        "meses_experiencia_cargo": 6,
    }
    for publication_date, expected in [(EARLY, answer), (None, None)]:
        rows = [
            make_posting("a", fecha_publicacion=publication_date, **labels),
            make_posting("b"),
        ]
        predictions_df = getattr(imputation, name)(make_df(spark, "vacantes", rows))
        assert sorted_rows(predictions_df)[-1] == ("b", None, expected)


def test_sector_model_uses_full_text_and_ignores_case(spark):
    examples = [("Minería", "CARBÓN"), ("Salud", "clínica"), ("Salud", "Clínica")]
    rows = [
        make_posting(
            str(n),
            fecha_publicacion=EARLY,
            sector_economico=sector,
            descripcion_vacante=text,
        )
        for n, (sector, text) in enumerate(examples)
    ]
    rows.append(make_posting("new", descripcion_vacante="relleno " * 10_000 + "Carbón"))
    predictions_df = imputation.predict_sector(make_df(spark, "vacantes", rows))
    assert rows_of(predictions_df) == [("new", None, "Minería")]


def held_out_pairs(spark, name, examples, num_copies=3):
    """Train on earlier-dated copies of the examples and return ``(actual, predicted)`` for each."""
    publication_dates = [EARLY] * num_copies + [imputation.TRAINING_CUTOFF]
    rows = [
        make_posting(f"{n}-{copy_index}", fecha_publicacion=publication_date, **values)
        for n, values in enumerate(examples)
        for copy_index, publication_date in enumerate(publication_dates)
    ]
    predictions_df = getattr(imputation, name)(make_df(spark, "vacantes", rows))
    return rows_of(predictions_df.select("actual", "predicted"))


@pytest.mark.parametrize(
    "name, examples",
    [
        (
            "predict_sector",
            [
                {"sector_economico": f"s{n}", "descripcion_vacante": f"w{n}"}
                for n in range(2_500)
            ],
        ),
        (
            "predict_salary_band",
            [
                {"rango_salarial": label, "nivel_estudios": label[::-1]}
                for label in (
                    "Menos de $1.200.000",
                    "Más de $1.200.000",
                    "$ 5.000.000",
                    "$",
                )
            ],
        ),
        (
            "predict_experience",
            [
                {"meses_experiencia_cargo": n % 60, "cargo": f"jefe de o{n}"}
                for n in range(3_000)
            ],
        ),
    ],
    ids=["many sectors", "labels of equal or no pay", "many occupations"],
)
def test_models_learn_all_labels_and_full_vocabulary(spark, name, examples):
    pairs = held_out_pairs(spark, name, examples)
    assert len(pairs) == len(examples) and all(
        actual == predicted for actual, predicted in pairs
    )


def shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    write_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(shuffled_rows(children.apply(n)) for n in range(children.size()))
    return child_total + (write_metric.get().value() if write_metric.isDefined() else 0)


def test_shuffled_rows_per_posting_are_bounded_regardless_of_word_count(spark):
    text = " ".join(f"w{n}" for n in range(100))
    training_rows = [
        make_posting(
            sector,
            fecha_publicacion=EARLY,
            sector_economico=sector,
            descripcion_vacante=text,
        )
        for sector in "abcde"
    ]

    def measure_shuffle(num_postings: int) -> int:
        rows = training_rows + [
            make_posting(str(n), descripcion_vacante=text) for n in range(num_postings)
        ]
        predictions_df = imputation.predict_sector(make_df(spark, "vacantes", rows))
        assert [row.predicted for row in predictions_df.collect()] == [
            "a"
        ] * num_postings
        return shuffled_rows(predictions_df._jdf.queryExecution().executedPlan())

    assert measure_shuffle(2_000) - measure_shuffle(1_000) <= 4 * 1_000


@pytest.mark.parametrize("gains_per_step", [1, 100, 2**16])
def test_sector_predictions_match_naive_bayes_across_batch_sizes(
    spark, monkeypatch, gains_per_step
):
    monkeypatch.setattr(scoring, "SLICE_BYTES", 150)
    monkeypatch.setattr(scoring, "GAINS_PER_STEP", gains_per_step)
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(90)]
    training_docs = [
        (sector, rng.sample(vocabulary[:70], 3)) for sector in "aZÁb" * 6 + "b"
    ]
    test_docs = [
        (str(n % 180), rng.sample(vocabulary, rng.randrange(5))) for n in range(200)
    ]
    test_docs.append((None, training_docs[0][1]))
    priors = {
        sector: n / len(training_docs)
        for sector, n in Counter(sector for sector, _ in training_docs).items()
    }
    counts = Counter(
        (word, sector) for sector, words in training_docs for word in words
    )

    def predict_naive_bayes(code: str | None) -> str:
        scores = {}
        for word in (
            word
            for doc_code, words in test_docs
            if code and doc_code == code
            for word in words
        ):
            for sector, prior in priors.items():
                if count := counts[word, sector]:
                    scores.setdefault(sector, round(math.log(prior) * 1e6))
                    scores[sector] += round(math.log1p(count / (2 * prior)) * 1e6)
        return min(scores, key=lambda sector: (-scores[sector], sector), default="b")

    rows = [
        make_posting(code, descripcion_vacante=" ".join(words))
        for code, words in test_docs
    ]
    for n, (sector, words) in enumerate(training_docs):
        values = {"sector_economico": sector, "descripcion_vacante": " ".join(words)}
        rows.append(make_posting(f"old {n}", fecha_publicacion=EARLY, **values))
    predictions = rows_of(imputation.predict_sector(make_df(spark, "vacantes", rows)))
    assert Counter(predictions) == Counter(
        (code, None, predict_naive_bayes(code)) for code, _ in test_docs
    )


def test_clustering_distinguishes_towns_by_rare_sectors(spark):
    rows = [
        make_posting("", departamento="d", municipio=str(town), sector_economico=sector)
        for town in range(12)
        for sector in [*map(str, range(1_100)), *[f"own {town % 6}"] * 200]
    ]
    towns = markets.cluster_towns(make_df(spark, "vacantes", rows)).collect()
    assert len({town.cluster for town in towns}) == 6
    assert sum(town.distance for town in towns) == pytest.approx(0, abs=1e-9)


FORECAST_ROWS = """
    WITH departments AS (
        SELECT departamento,
               count(*) FILTER (fecha_publicacion > DATE '2026-01-18') / 28 AS baseline
        FROM vacantes
        WHERE departamento IS NOT NULL AND fecha_publicacion <= DATE '2026-02-15'
        GROUP BY ALL
    )
    SELECT departamento, fecha, baseline, count(codigo_vacante) AS actual
    FROM (
        SELECT *, DATE '2026-02-16' + CAST(unnest(range(14)) AS INTEGER) AS fecha FROM departments
    )
    LEFT JOIN (SELECT *, fecha_publicacion AS fecha FROM vacantes) USING (departamento, fecha)
    GROUP BY ALL
"""


def test_forecast_covers_every_department_and_day(spark, data_dir):
    forecasts_df = queries.forecast_daily_postings(spark, data_dir).where(
        "forecast BETWEEN 0 AND 1e9"
    )
    assert_same_rows(
        forecasts_df.drop("forecast"), select(data_dir, FORECAST_ROWS).drop("baseline")
    )


def test_forecast_beats_trailing_mean_baseline(spark, large_sample_dir):
    forecasts = (
        queries.forecast_daily_postings(spark, large_sample_dir).toArrow().to_pandas()
    )
    comparison = forecasts.merge(select(large_sample_dir, FORECAST_ROWS).to_pandas())
    for pdf, max_error_ratio in [
        (comparison, 0.95),
        (comparison.groupby("fecha").sum(numeric_only=True), 0.4),
    ]:
        errors = pdf[["forecast", "baseline"]].sub(pdf["actual"], axis=0).abs().sum()
        assert errors["forecast"] <= max_error_ratio * errors["baseline"]


def test_forecast_ignores_outlier_week_and_future_data(spark):
    monday = date(2026, 2, 16)
    volumes = {0: 50, 1: 4, 2: 4, 3: 90, 4: 4, 5: 0, 6: 4}
    rows = [
        make_posting(
            f"{weeks_ago}-{n}",
            departamento="d",
            fecha_publicacion=monday - timedelta(weeks=weeks_ago),
        )
        for weeks_ago, volume in volumes.items()
        for n in range(volume)
    ]
    forecasts_df = forecast.forecast_postings(
        make_df(spark, "vacantes", rows), monday - timedelta(1), 2
    )
    assert sorted_rows(forecasts_df) == [
        ("d", monday, pytest.approx(4), 50),
        ("d", monday + timedelta(1), 0, 0),
    ]


def town_distances(spark, data_dir):
    """Verify each town's posting count and distance, and return clustering metrics.

    Returns the squared distances to the assigned centroid, the squared distances to all
    centroids, and the total sum of squares.
    """
    labelled_sql = """
        SELECT departamento, municipio, sector_economico FROM vacantes
        WHERE departamento <> '' AND municipio <> '' AND sector_economico <> ''
        QUALIFY count(*) OVER (PARTITION BY departamento, municipio) >= 10
    """
    counts = (
        select(data_dir, labelled_sql).to_pandas().value_counts().unstack(fill_value=0)
    )
    towns = queries.cluster_municipalities(spark, data_dir).toArrow().to_pandas()
    towns = towns.set_index(["departamento", "municipio"]).sort_index()
    assert towns["postings"].to_dict() == counts.sum(axis=1).to_dict()

    profiles = counts.loc[towns.index].div(towns["postings"], axis=0)
    centroids = profiles.groupby(towns["cluster"]).mean()
    assigned_distances = (
        (profiles.to_numpy() - centroids.loc[towns["cluster"]].to_numpy()) ** 2
    ).sum(axis=1)
    assert towns["distance"].to_numpy() == pytest.approx(assigned_distances, abs=1e-12)
    all_distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    return (
        assigned_distances,
        all_distances,
        ((profiles - profiles.mean()) ** 2).to_numpy().sum(),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_towns_are_assigned_to_nearest_of_six_centroids(spark, request, folder):
    assigned_distances, all_distances, total_sum_of_squares = town_distances(
        spark, request.getfixturevalue(folder)
    )
    assert all_distances.shape[1] == 6
    assert np.mean(assigned_distances <= all_distances.min(axis=1) + 1e-12) >= 0.95
    assert assigned_distances.sum() <= 0.8 * total_sum_of_squares


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    sector_by_town = {"a": "Minería", "b": "Minería", "c": "Salud"}
    rows = [
        make_posting(town, departamento="d", municipio=town, sector_economico=sector)
        for town, sector in sector_by_town.items()
    ]
    clustered_df = markets.cluster_towns(
        make_df(spark, "vacantes", rows), min_postings=1
    )
    a, b, c = clustered_df.orderBy("municipio").collect()
    assert a.cluster == b.cluster != c.cluster
    assert a.distance == b.distance == c.distance == 0
