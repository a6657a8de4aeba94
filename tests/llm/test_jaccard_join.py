import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from jobmart.llm import jaccard_join, queries, shingle_sets, statements
from jobmart.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from jobmart.llm.skipping import SkippingIndex, TokenSet
from jobmart.operators import components
from jobmart.session import configured
from tests.llm.support import (
    documents,
    sort_nulls_first,
    edge_case_rows,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, find_components


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force(rows, width=5, percent=80):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    sets = [build_shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(sets[a], sets[b], percent)]
    groups = find_components(range(len(rows)), edges)
    degrees = Counter(n for edge in edges for n in edge)
    for n in range(len(rows)):
        ids = [rows[member][0] for member in groups[n] if rows[member][0] is not None]
        yield rows[n][0], len(sets[n]), min(ids, default=None), degrees[n]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate chains and dense clusters of near-duplicates, many with shared boilerplate."""
    rng = random.Random(seed)
    texts = []
    boilerplate = generate_text(99, 25).split()
    for cluster_id in range(12):
        versions = [
            generate_text(cluster_id, rng.choice([6, 15, 60, 150])).split()
            + boilerplate * (cluster_id % 2)
        ]
        for _ in range(rng.choice([1, 4, 40])):
            words = list(rng.choice([versions[0], versions[-1]]))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = rng.choices(
                "xyz", k=rng.randrange(3)
            )
            versions.append(words)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [1, 30, 50, 80, 95, 100])
def test_skipping_index_matches_brute_force(percent):
    rng, sets = random.Random(percent), []
    for _ in range(30):
        base = set(rng.sample(range(150), rng.randint(1, 90)))
        sets += [
            base ^ set(rng.sample(range(150), rng.randrange(9))) | {7} for _ in range(8)
        ]
    rows = [
        TokenSet(len(tokens), np.array(sorted(tokens, reverse=True), np.uint64))
        for tokens in sets
    ]
    index = SkippingIndex(rows[::2], percent)
    for probe, actual in zip(sets, index.matches(rows), strict=True):
        expected = [
            n
            for n, candidate in enumerate(sets[::2])
            if is_similar(probe, candidate, percent)
        ]
        assert actual.tolist() == expected
    assert index.probed and index.derived


def test_consecutive_near_duplicates_probe_index_once():
    rows = [
        TokenSet(99, np.delete(np.arange(100, dtype=np.uint64), n)) for n in range(50)
    ]
    index = SkippingIndex(rows, 80)
    assert [len(matches) for matches in index.matches(rows)] == [50] * 50
    assert (index.probed, index.derived) == (1, 49)


@pytest.mark.parametrize(("seed", "width", "percent"), [(1, 5, 80), (2, 2, 50)])
def test_components_and_degrees_match_brute_force(
    spark, monkeypatch, seed, width, percent
):
    monkeypatch.setattr(jaccard_join, "CELL_LOAD", 8 * jaccard_join.SET_LOAD)
    monkeypatch.setattr(shingle_sets, "SLICE_BYTES", 20_000)
    rows = [
        *enumerate(generate_near_duplicates(seed)),
        *edge_case_rows(),
        (2000, "TWO\twords "),
        (2001, None),
    ]
    docs = documents(spark, rows)
    expected = sort_nulls_first(brute_force(rows, width, percent))
    assert (
        sort_nulls_first(find_jaccard_components(docs, width, percent).collect())
        == expected
    )
    without_degrees = find_jaccard_components(docs, width, percent, count_links=False)
    assert sort_nulls_first(without_degrees.collect()) == [row[:-1] for row in expected]


def test_tile_count_is_linear_in_near_duplicate_cluster_size(spark, monkeypatch):
    original_forest = jaccard_join._forest
    tile_counts = []

    def spy_forest(cells, tiles, percent):
        tile_counts.append(tiles.distinct().count())
        return original_forest(cells, tiles, percent)

    monkeypatch.setattr(jaccard_join, "_forest", spy_forest)
    monkeypatch.setattr(jaccard_join, "CELL_LOAD", 20 * jaccard_join.SET_LOAD)
    words = generate_text(1, 200).split()
    variants = (
        [*words[: n % 200], f"x{n}", *words[n % 200 + 1 :]] for n in range(2000)
    )
    deduplicated = drop_near_duplicates(
        documents(spark, enumerate(map(" ".join, variants)))
    )
    assert [row.doc_id for row in deduplicated.collect()] == [0]
    assert sum(tile_counts) < 3 * 2000 / 20


def test_near_duplicate_cluster_has_bounded_planning_and_scheduling_cost(
    spark, monkeypatch
):
    original_roots = jaccard_join._roots
    original_large_star = components._large_star
    iteration_counts = []
    partition_counts = []
    estimate_bits = []

    def spy_roots(forest):
        iteration_counts.append(0)
        roots = original_roots(forest)
        partition_counts.extend(df.rdd.getNumPartitions() for df in (forest, roots))
        size_estimate = (
            roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        estimate_bits.append(size_estimate.bit_length())
        return roots

    def spy_large_star(edges):
        iteration_counts[-1] += 1
        return original_large_star(edges)

    monkeypatch.setattr(jaccard_join, "_roots", spy_roots)
    monkeypatch.setattr(components, "_large_star", spy_large_star)
    cores = spark.sparkContext.defaultParallelism
    words = generate_text(1, 200).split()
    variants = ([*words[: n % 200], f"x{n}", *words[n % 200 + 1 :]] for n in range(400))
    settings = {
        "spark.sql.shuffle.partitions": str(3 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        deduplicated = drop_near_duplicates(
            documents(spark, enumerate(map(" ".join, variants)))
        )
        assert [row.doc_id for row in deduplicated.collect()] == [0]
    assert max(estimate_bits) <= 64
    assert max(partition_counts) <= 2 * cores
    assert iteration_counts[1:] == [0]


def test_keeps_one_document_per_group_with_inclusive_threshold(spark):
    words = [f"w{n}" for n in range(30)]
    four_shingles, five_shingles, seven_shingles = (
        " ".join(words[: num_shingles + 4]) for num_shingles in (4, 5, 7)
    )
    docs = documents(
        spark,
        [
            (2, four_shingles),
            (2, four_shingles),
            (3, five_shingles),
            (1, seven_shingles),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, statements.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
