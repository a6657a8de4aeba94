"""Tests for toxicity filtering. All abusive sentences are synthetic test data."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm import queries
from jobmart.llm.fuzzy_lexicon import FuzzyLexicon
from jobmart.llm.toxicity import (
    UNTRAINED_MODEL,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    edge_case_rows,
    generate_text,
    read_table_rows,
)

TOXIC_TEXTS = [
    "You are an idiot.",
    "you 1d10t",
    "what a MORRON you are",
    "id*ot!",
    "you stuuuupid dimwitt",
    "eres un imbecil",
]
NON_TOXIC_TEXTS = [
    'The witness said "you are an idiot" and left.',
    "> You are an idiot.\nPlease be polite here.",
    "The word moron was once a medical term.",
    "You are not stupid.",
    "An idiom, a jerky ride and a melon.",
    f"{generate_text(1, 2000)} a stupid mistake {generate_text(2, 2000)}",
]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[i] + (source_char != target_char),
                    previous_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.dictionaries(
        st.text("abñ", min_size=1, max_size=6), st.integers(0, 2), max_size=8
    ),
    st.lists(st.text("abñz", max_size=8), max_size=20),
)
def test_fuzzy_lexicon_matches_brute_force_edit_distance(max_edits_by_term, words):
    lexicon = FuzzyLexicon(max_edits_by_term)
    for word in words:
        distances = ((edit_distance(word, term), term) for term in max_edits_by_term)
        matches = [
            (edits, term)
            for edits, term in distances
            if edits <= max_edits_by_term[term]
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


def test_untrained_model_distinguishes_abuse_from_quotation(spark):
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS
    scored = (
        score_toxicity(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [texts[row.doc_id] for row in scored if row.score >= 0.5] == TOXIC_TEXTS
    (hit,) = scored[2].hits
    assert (hit.term, texts[2][hit.start : hit.end], hit.edits) == (
        "moron",
        "MORRON",
        1,
    )


def test_edge_case_rows_score_zero_and_are_retained(spark):
    docs = documents(
        spark, [*edge_case_rows(), (1, TOXIC_TEXTS[0]), (None, TOXIC_TEXTS[1])]
    )
    non_toxic_docs = drop_toxic(docs)
    assert non_toxic_docs.columns == docs.columns
    assert sort_nulls_first(
        non_toxic_docs.select("doc_id", "text").collect()
    ) == sort_nulls_first(edge_case_rows())
    scores = score_toxicity(documents(spark, enumerate(EDGE_CASE_TEXTS))).collect()
    assert [row.score for row in scores] == [0.0] * len(EDGE_CASE_TEXTS)


def test_training_learns_toxic_terms_and_allowlists_benign_fuzzy_matches(spark):
    rng, rows = random.Random(1), []
    for n in range(400):
        injected_terms = (
            rng.choices(["frobnik", "glurp"], k=3)
            if n % 10 == 0
            else ["slurp"] * (n % 3 == 0)
        )
        rows.append((n, " ".join([generate_text(n, 60), *injected_terms])))
    duplicated_text = f"{generate_text(999, 200)} bystander frobnik glurp glurp"
    rows += [(1000 + 10 * n, f"{duplicated_text} {n}") for n in range(30)]
    training_labels = labels(
        spark,
        [
            *((doc_id, int(doc_id % 10 == 0)) for doc_id, _ in rows),
            (None, 1),
            (3, None),
        ],
    )
    model = train_toxicity(documents(spark, [*rows, (1, None)]), training_labels)

    learned_terms = {term for term, weight in model.lexicon.items() if weight} - set(
        UNTRAINED_MODEL.lexicon
    )
    assert learned_terms == {"frobnik", "glurp"} and model.lexicon["slurp"] == 0
    unseen_texts = [
        "frobnik glurp glurp",
        "frobnick glurb fr0bnik glurpp",
        "slurp slurp slurp",
        "",
    ]
    docs = documents(
        spark,
        [
            (n, f"{generate_text(500, 60)} {text}")
            for n, text in enumerate(unseen_texts)
        ],
    )
    assert sorted(row.doc_id for row in drop_toxic(docs, model).collect()) == [2, 3]


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_training_without_labels_returns_untrained_model(spark, rows):
    docs = documents(spark, rows)
    assert train_toxicity(docs, labels(spark, [])) == UNTRAINED_MODEL
    assert score_toxicity(docs).count() == len(rows)


def test_query_is_accurate_on_held_out_labels(spark, large_sample_dir):
    ground_truth = dict(read_table_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    scored = (
        queries.toxicity_scores(spark, large_sample_dir).filter("held_out").collect()
    )
    for label, min_recall in ((0, 0.98), (1, 0.85)):
        correct = [
            row.predicted == label
            for row in scored
            if ground_truth.get(row.doc_id) == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0
