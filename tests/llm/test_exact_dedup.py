import hashlib
from collections import defaultdict

import pytest

from jobmart.llm import queries, statements
from jobmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import documents, sort_nulls_first, edge_case_rows, run_sql
from tests.support import assert_same_rows, executed_plan

# A published MD5 collision: two different texts with the same digest.
MD5_COLLISION_TEXTS = [
    f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    for letter in "AE"
]


def brute_force(rows, select_id, fold_case):
    groups = defaultdict(list)
    for doc_id, text in rows:
        content = (text or "").encode()
        groups[content.lower() if fold_case else content].append(doc_id)
    for content, ids in groups.items():
        canonical_id = select_id(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        for member_id in ids:
            yield member_id, canonical_id, len(
                ids
            ), member_id == canonical_id, hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("keep", "choose", "fold"), [("smallest", min, 0), ("largest", max, 1)]
)
def test_groups_match_brute_force(spark, keep, choose, fold):
    texts = [
        "Same",
        "sAME",
        "Same",
        "É",
        "é",
        "K",
        "K",
        "İ",
        "i̇",
        "ÀB",
        "Àb",
        *["hot"] * 60,
    ]
    rows = [*enumerate(texts), (None, "Same"), (1, "other"), *edge_case_rows()]
    actual = find_exact_duplicates(documents(spark, rows), keep, bool(fold))
    assert sort_nulls_first(actual.collect()) == sort_nulls_first(
        brute_force(rows, choose, fold)
    )


def test_md5_collisions_are_not_treated_as_duplicates(spark):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    rows = list(enumerate([*MD5_COLLISION_TEXTS, MD5_COLLISION_TEXTS[1], "x", "x"]))
    actual = find_exact_duplicates(documents(spark, rows))
    assert sort_nulls_first(actual.collect()) == sort_nulls_first(
        brute_force(rows, min, False)
    )


def test_removes_duplicates_and_preserves_columns(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (None, "b")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sort_nulls_first(deduplicated.select("doc_id", "text", "key").collect()) == [
        (None, "b", "key"),
        (1, "a", "key"),
        (3, None, "key"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    groups = queries.exact_duplicate_groups(spark, sample_dir)
    assert_same_rows(groups, run_sql(sample_dir, statements.EXACT_DUPLICATE_GROUPS))
    assert "Python" not in executed_plan(groups)
