import numpy as np
import pytest

from jobmart.llm import decontamination, queries, simhash
from jobmart.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    edge_case_rows,
    generate_text,
    read_table_rows,
)

BENCHMARK_ITEMS = [
    generate_text(100 + n, num_words)
    for n, num_words in enumerate([5, 6, 14, 33, 60, 101, 400])
]


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def random_bits(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def test_word_hashes_are_position_independent():
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), "NAÏVE, two ONE"]
    words = simhash.split_words(texts)
    word_strings = [word for text in texts for word in simhash.split_word_strings(text)]
    assert words.hashes.tolist() == [
        simhash.split_words([word]).hashes[0] for word in word_strings
    ]
    assert len(set(words.hashes)) == len(set(word_strings))


@pytest.mark.parametrize("sizes", [[1, 13, 255], [301]])
def test_sliding_fingerprints_match_bitwise_majority(sizes):
    features = random_bits(1, 900) | np.uint64(0xFF)
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    actual = {size: [] for size in sizes}
    for size, offset, fingerprints in simhash.sliding_fingerprints(
        features, sizes, stride=300, strides=2
    ):
        assert offset == len(actual[size]) or not len(fingerprints)
        actual[size] += fingerprints.tolist()
    for size in sizes:
        votes = (
            bits[start : start + size].sum(axis=0)
            for start in range(len(features) - size + 1)
        )
        assert actual[size] == [
            sum(2**n for n in range(64) if 2 * v[n] > size) for v in votes
        ]


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed = random_bits(2, 50)
    flip_masks = [
        sum(1 << int(n) for n in rng.permutation(64)[: k % 14]) for k in range(2000)
    ]
    probes = np.resize(indexed, 2000) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(
        np.bitwise_count(probes[:, None] ^ indexed) <= radius
    ).tolist()
    assert simhash.HammingIndex(indexed, radius).search(probes) == expected


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 1500])
def test_finds_benchmark_item_spans_at_any_offset(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows, expected = edge_case_rows(), []
    for n, item in enumerate(BENCHMARK_ITEMS):
        reformatted = item.upper().replace(" ", " —\n").rstrip(".")
        prefix = f"😀 {generate_text(n, 70_000 if n == 3 else 50)} "
        rows += [
            (n, item),
            (100 + n, f"{prefix}{reformatted}! {generate_text(50 + n, n)}"),
        ]
        expected += [(n, n, 0, len(item) - 1, 1.0)]
        expected += [(100 + n, n, len(prefix), len(prefix + reformatted), 1.0)]
    items = benchmark(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (0, BENCHMARK_ITEMS[0]),
            (50, None),
            (51, "Two words"),
        ],
    )
    docs = documents(spark, rows)
    assert sort_nulls_first(find_leaks(docs, items).collect()) == sort_nulls_first(
        expected
    )

    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    assert sort_nulls_first(
        decontaminated.select("doc_id", "text").collect()
    ) == sort_nulls_first(edge_case_rows())


def test_edited_copies_match_only_above_similarity_threshold(spark):
    words = BENCHMARK_ITEMS[5].split()
    texts = [
        [*words[:50], "changed", *words[51:]],
        words[:-3],
        words[:50],
        [word if n % 8 else "changed" for n, word in enumerate(words)],
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(docs, benchmark(spark, [(None, BENCHMARK_ITEMS[5])]))
    assert dict(leaks.select("doc_id", "similarity").collect()) == {
        0: 92 / 102,
        1: 94 / 97,
    }


def test_shared_template_does_not_cause_false_positives(spark):
    template = generate_text(1, 100)
    items = [
        (n, f"{template} {' '.join(f'q{n}x{k}' for k in range(8))}") for n in range(40)
    ]
    docs = documents(
        spark, [(1, items[7][1]), (2, f"{template} {generate_text(2, 30)}")]
    )
    leaks = find_leaks(docs, benchmark(spark, items))
    assert sort_nulls_first(leaks.select("doc_id", "item_id").collect()) == [(1, 7)]


def test_empty_corpus_or_benchmark_returns_no_rows(spark):
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, enumerate(BENCHMARK_ITEMS)), benchmark(spark, [])
        ).collect()
        == []
    )


def test_query_reports_full_similarity_for_exactly_the_verbatim_matches(
    spark, sample_dir
):
    docs = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    items = dict(read_table_rows(sample_dir, "benchmark", "item_id", "text"))
    exact_matches = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    leaks = queries.benchmark_leaks(spark, sample_dir).collect()
    assert exact_matches and exact_matches == {
        (row.doc_id, row.item_id) for row in leaks if row.similarity == 1
    }


def test_span_and_similarity_account_for_insertions_and_deletions(spark):
    words = BENCHMARK_ITEMS[6].rstrip(".").split()
    longer = " ".join([*words[:200], *(f"added{n}" for n in range(20)), *words[200:]])
    shorter = " ".join(words[:200] + words[220:])
    prefix = f"{generate_text(1, 300)} "
    suffix = f" {generate_text(2, 300)}"
    docs = documents(
        spark, [(1, prefix + longer + suffix), (2, prefix + shorter + suffix)]
    )
    config = decontamination.MatchConfig(min_similarity=0.9)
    assert sort_nulls_first(
        find_leaks(docs, benchmark(spark, [(6, BENCHMARK_ITEMS[6])]), config).collect()
    ) == [
        (1, 6, len(prefix), len(prefix + longer), 392 / 420),
        (2, 6, len(prefix), len(prefix + shorter), 372 / 400),
    ]
