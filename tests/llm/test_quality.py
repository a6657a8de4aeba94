import pytest
from pyspark.sql.functions import col

from jobmart.llm import queries
from jobmart.llm.quality import (
    build_feature_table,
    non_negative_risk,
    score_quality,
    train_quality,
)
from tests.llm.support import (
    documents,
    sort_nulls_first,
    edge_case_rows,
    generate_text,
    read_table_rows,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate text degraded by pipe separators, uppercase exclamations or word repetition."""
    words = generate_text(seed, 50 + seed % 100).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 80)][
        seed % 3
    ]


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_negative_class_risk_is_clamped_at_zero():
    assert non_negative_risk(0.9, 0.6, prior=0.5) == pytest.approx(0.05 + 0.15)
    assert non_negative_risk(0.9, 0.1, prior=0.5) == pytest.approx(0.05)


@pytest.mark.parametrize("good", [450, 1200])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, good):
    rows = [
        (
            n,
            (
                generate_text(n, 50 + n % 100)
                if n < good
                else generate_low_quality_text(n)
            ),
        )
        for n in range(1500)
    ]
    feature_table = build_feature_table(documents(spark, rows), ids(spark, range(300)))
    model = train_quality(feature_table)
    assert model.prior == pytest.approx(good / 1500, abs=0.08)
    scored = feature_table.filter("doc_id >= 300").select(
        "doc_id", model.score(col("features"))
    )
    correct = [(score >= 0.5) == (doc_id < good) for doc_id, score in scored.collect()]
    assert sum(correct) >= 0.98 * len(correct)


@pytest.mark.parametrize("trusted", [[], [*range(30), 3, None, 1000, 77777]])
def test_scores_edge_case_rows(spark, trusted):
    rows = [*((n, generate_text(n, 60)) for n in range(60)), *edge_case_rows()]
    scored = score_quality(
        documents(spark, rows), ids(spark, trusted), prior=0.8
    ).collect()
    assert sort_nulls_first((row.doc_id,) for row in scored) == sort_nulls_first(
        (doc_id,) for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert sorted(row.doc_id for row in scored if row.score == 0) == [1000, 1001, 1002]


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, []), ids(spark, [1])).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, large_sample_dir):
    ground_truth = dict(
        read_table_rows(large_sample_dir, "labels", "doc_id", "quality")
    )
    scored = (
        queries.quality_scores(spark, large_sample_dir).filter("held_out").collect()
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in scored
            if ground_truth.get(row.doc_id) == label
        ]
        assert sum(correct) >= 0.95 * len(correct) > 0
