import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from jobmart.llm import queries, sharding
from tests.llm.support import documents, sort_nulls_first, edge_case_rows


def optimal_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum possible size of the largest shard by trying all split points."""

    @cache
    def find_min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        splits = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:split]), find_min_capacity(split, remaining_shards - 1))
            for split in splits
        )

    return find_min_capacity(0, num_shards)


def assert_valid_sharding(
    rows: list[tuple], sharded_rows: list, num_shards: int
) -> Counter:
    assert sort_nulls_first(
        (row.doc_id, row.text) for row in sharded_rows
    ) == sort_nulls_first(rows)
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
        shard_sizes[row.shard] += len((row.text or "").encode()) + 1
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())

    def get_min_doc_id(text: str) -> int:
        return min(
            (
                doc_id
                for doc_id, doc_text in rows
                if (doc_text or "") == text and doc_id is not None
            ),
            default=-1,
        )

    texts = sorted(shards_by_text, key=get_min_doc_id)
    assert [min(shards_by_text[text]) for text in texts] == sorted(
        min(shard_ids) for shard_ids in shards_by_text.values()
    )
    text_counts = Counter(text or "" for _, text in rows)
    group_sizes = [text_counts[text] * (len(text.encode()) + 1) for text in texts]
    assert max(shard_sizes.values()) == optimal_shard_capacity(group_sizes, num_shards)
    return shard_sizes


@pytest.mark.parametrize(("seed", "shards"), [(1, 1), (2, 5), (3, 8)])
def test_minimises_largest_shard_size(spark, monkeypatch, as_if_large, seed, shards):
    monkeypatch.setattr(sharding, "STRETCH_BYTES", 64)
    monkeypatch.setattr(sharding, "STRETCHES_PER_READ", 4)
    rng = random.Random(seed)
    texts = [f"{n}é" + "x" * rng.randrange(60) for n in range(70)]
    rows = list(enumerate(rng.choices(texts, k=100)))
    shard_sizes = assert_valid_sharding(
        rows, sharding.shard_documents(documents(spark, rows), shards).collect(), shards
    )
    assert len(shard_sizes) == shards


def test_handles_edge_case_rows_and_skewed_group(spark):
    rows = [*edge_case_rows(), *((n, "hot") for n in range(50))]
    assert_valid_sharding(
        rows, sharding.shard_documents(documents(spark, rows), 20).collect(), 20
    )


def test_empty_input_returns_no_rows(spark):
    assert sharding.shard_documents(documents(spark, []), 8).count() == 0


def test_written_shards_contain_all_documents(spark, tmp_path):
    rows = [(n, "x" * n) for n in range(30)]
    sharding.write_shards(documents(spark, rows), 3, f"{tmp_path}/shards")
    assert_valid_sharding(rows, spark.read.parquet(f"{tmp_path}/shards").collect(), 3)


def test_query_returns_eight_balanced_shards(spark, sample_dir):
    shard_sizes = dict(
        queries.shard_assignment(spark, sample_dir)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.1 * min(shard_sizes.values())
