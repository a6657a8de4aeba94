"""Check the graph queries against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from jobmart.network import identity, queries
from jobmart.operators.pagerank import pagerank
from tests.support import (
    fold_case_and_accents,
    make_df,
    find_components,
    make_link,
    rows_of,
    select,
    sorted_rows,
)


def expected_reposts(data_dir):
    codes = {
        code
        for (code,) in rows_of(select(data_dir, "SELECT codigo_vacante FROM vacantes"))
    }
    codes_by_url = defaultdict(list)
    for code, _, url in rows_of(select(data_dir, "SELECT * FROM prestadores")):
        if code in codes and url and not url.endswith("/"):
            codes_by_url[url].append(code)
    components = find_components(
        codes,
        (edge for url_codes in codes_by_url.values() for edge in pairwise(url_codes)),
    )
    return sorted(
        (code, min(component), len(component)) for code, component in components.items()
    )


def test_repost_clusters(spark, data_dir, as_if_large):
    assert sorted_rows(queries.repost_clusters(spark, data_dir)) == expected_reposts(
        data_dir
    )


def is_within_one_edit(left: str, right: str) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def expected_names(data_dir):
    counts_table = select(
        data_dir, "SELECT nombre_prestador, count(*) FROM prestadores GROUP BY 1"
    )
    counts = {
        name: n
        for name, n in rows_of(counts_table)
        if name and fold_case_and_accents(name).strip(" ")
    }
    normalized = {name: fold_case_and_accents(name).strip(" ") for name in counts}
    edges = (
        (a, b)
        for a, b in combinations(counts, 2)
        if is_within_one_edit(normalized[a], normalized[b])
    )
    return [
        (
            name,
            counts[name],
            min(component, key=lambda variant: (-counts[variant], variant)),
            len(component),
        )
        for name, component in sorted(find_components(counts, edges).items())
    ]


def test_name_clusters(spark, data_dir):
    assert sorted_rows(
        queries.provider_name_clusters(spark, data_dir)
    ) == expected_names(data_dir)


def test_provider_ranking_merges_name_variants_and_reposts(spark, data_dir):
    job_ids = {code: job_id for code, job_id, _ in expected_reposts(data_dir)}
    providers = {
        name: (canonical, num_variants)
        for name, _, canonical, num_variants in expected_names(data_dir)
    }
    codes_by_provider = defaultdict(set)
    for code, name, _ in rows_of(select(data_dir, "SELECT * FROM prestadores")):
        if code in job_ids and name in providers:
            codes_by_provider[providers[name]].add(code)
    rows = [
        (*provider, len(codes), len(set(map(job_ids.get, codes))))
        for provider, codes in codes_by_provider.items()
    ]
    expected = sorted(rows, key=lambda row: (-row[3], row[0]))[:15]
    assert rows_of(queries.top_providers_merged(spark, data_dir)) == expected


def test_name_clustering_allows_one_edit_at_any_position_but_not_transposition(spark):
    long_prefix = "bolsa de empleo " * 10
    clusters = [
        ["ab"],
        ["ba"],
        [f"{long_prefix}1", f"{long_prefix}2", f"x{long_prefix}2"],
        [f"{long_prefix}345"],
    ]
    clusters += [["\N{ROCKET}zz", "qzz", " ZZ "]]
    links_df = make_df(
        spark,
        "prestadores",
        [make_link("c", name) for cluster in clusters for name in cluster],
    )
    clustered_df = identity.cluster_provider_names(links_df).select(
        "nombre_prestador", "canonical_name"
    )
    assert dict(rows_of(clustered_df)) == {
        name: min(cluster) for cluster in clusters for name in cluster
    }


def assert_ranks(ranks_df, edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weights[
            node_index[dst], node_index[src]
        ] = weight
    weighted_degrees = weights.sum(axis=0)
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weighted_degrees
    expected_ranks = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )

    rows = sorted_rows(ranks_df)
    assert [row[:3] for row in rows] == list(
        zip(nodes, (weights > 0).sum(axis=0), weighted_degrees)
    )
    assert [row[3] for row in rows] == pytest.approx(expected_ranks, rel=0.001)
    assert sum(row[3] for row in rows) == pytest.approx(1)


def test_provider_influence_matches_exact_pagerank(spark, data_dir):
    overlap_sql = "SELECT provider_a, provider_b, shared FROM provider_overlap"
    edges = rows_of(select(data_dir, overlap_sql, uses="provider_overlap"))
    assert_ranks(queries.provider_influence(spark, data_dir), edges)


def test_pagerank_converges_on_slow_mixing_graphs(spark):
    star_edges = [("hub", f"leaf{n}", 1 + 99 * (n == 0)) for n in range(40)]
    path_edges = [(f"p{n}", f"p{n + 1}", 1) for n in range(30)]
    edges = [*star_edges, *path_edges, ("", "pair", 5)]
    assert_ranks(pagerank(spark.createDataFrame(edges, ["a", "b", "weight"])), edges)
