import re
from datetime import date
from itertools import product, takewhile

import pytest

from jobmart.listing import answers, queries, similar
from jobmart.schemas import FILTER_COLUMNS
from tests.support import (
    fold_case_and_accents,
    make_df,
    make_posting,
    scanned,
    select,
    sorted_rows,
)

ORDER_BY_CLAUSE = "ORDER BY fecha_publicacion DESC NULLS LAST, codigo_vacante"


def collect_answers(spark, requests: list[dict], postings: list[dict]) -> list[tuple]:
    input_dfs = make_df(spark, "listing_requests", requests), make_df(
        spark, "vacantes", postings
    )
    return sorted_rows(answers.answer_requests(*input_dfs))


def test_postings_beyond_requested_page_are_not_shuffled_per_search(spark):
    filter_values = dict.fromkeys(FILTER_COLUMNS, "x")
    postings = [
        make_posting(
            f"{n:04}", fecha_publicacion=date(2026, 1, 20 - n // 100), **filter_values
        )
        for n in range(2_000)
    ]
    requests = [
        {"request_id": n, "page_limit": 1, **dict(zip(FILTER_COLUMNS, values))}
        for n, values in enumerate(product(("x", None), repeat=len(FILTER_COLUMNS)))
    ]
    with scanned(spark) as stages:
        actual = collect_answers(spark, requests, postings)
    assert actual == [(n, 1, True, 2_000, "0000") for n in range(16)]
    assert max(stage.shuffled_rows for stage in stages) <= len(postings)


def test_answer_requests_handles_nulls_duplicates_and_missing_dates(spark, as_if_large):
    postings = [
        make_posting("newest", fecha_publicacion=date.max, departamento=""),
        make_posting(None, fecha_publicacion=date(2026, 1, 2)),
        *(
            make_posting(f"between {n}", fecha_publicacion=date(2025, 1, n))
            for n in range(1, 9)
        ),
        make_posting("oldest", fecha_publicacion=date.min, departamento="North"),
        *[make_posting("no date", departamento="North")] * 2,
    ]
    requests = [
        {"request_id": 1, "page_limit": 2},
        {"request_id": 2, "page": 6, "page_limit": 2, "departamento": ""},
        *[{"request_id": 3, "page": 3, "page_limit": 1, "departamento": "North"}] * 2,
        {"request_id": None, "page_limit": 1},
    ]
    assert collect_answers(spark, requests, postings) == [
        (None, 1, True, 13, "newest"),
        (1, 1, True, 13, "newest"),
        (1, 2, True, 13, None),
        (2, 1, True, 13, "oldest"),
        (2, 2, True, 13, "no date"),
        *[(3, 1, True, 3, "no date")] * 2,
    ]
    assert collect_answers(spark, requests[:1], []) == [(1, 0, True, 0, None)]
    assert collect_answers(spark, [], postings) == []


def extract_features(row):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", fold_case_and_accents(text or "")))

    role = normalize((row["cargo"] or "").strip(" ") or row["titulo_vacante"])
    return {
        "occupation": role.split(" ")[0],
        "role": role,
        "sector": normalize(row["sector_economico"]),
        "department": normalize(row["departamento"]),
        "town": normalize(row["municipio"]),
        "education": normalize(row["nivel_estudios"]),
    }


def score(left, right):
    matched = {
        attribute
        for hierarchy in similar.ATTRIBUTE_HIERARCHIES
        for attribute in takewhile(
            lambda name: left[name] and left[name] == right[name], hierarchy
        )
    }
    return (
        sum(similar.ATTRIBUTE_WEIGHTS[attribute] for attribute in matched)
        if matched & similar.REQUIRED_ANY
        else 0
    )


def test_similar_postings_match_brute_force(spark, data_dir):
    open_postings_sql = f"""
        SELECT * FROM vacantes
        WHERE DATE '2026-03-01' BETWEEN fecha_publicacion
                                    AND coalesce(fecha_vencimiento, 'infinity')
        {ORDER_BY_CLAUSE}
    """
    rows = select(data_dir, open_postings_sql).to_pylist()
    features = {row["codigo_vacante"]: extract_features(row) for row in rows}
    expected = []
    for code in sorted(features):
        scores = {
            candidate: score(features[code], features[candidate])
            for candidate in features
            if candidate != code
        }
        top_matches = sorted(filter(scores.get, scores), key=scores.get, reverse=True)[
            :5
        ]
        expected += [
            (code, rank, candidate, scores[candidate] / 13)
            for rank, candidate in enumerate(top_matches, start=1)
        ]
    assert (
        expected and sorted_rows(queries.similar_postings(spark, data_dir)) == expected
    )
