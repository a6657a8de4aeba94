import random
from collections import Counter
from itertools import combinations, pairwise, product

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from jobmart.operators import ordering
from jobmart.operators.components import connected_components
from jobmart.operators.cooccurrence import count_cooccurrences
from jobmart.operators.joins import build_dense_grid, lookup_join, salted_lookup
from jobmart.operators.latest import earliest, get_latest_records, filter_newer_records
from jobmart.session import configured
from tests.support import assert_same_rows, sorted_rows


def test_deduplication_keeps_whole_rows_including_nulls(spark):
    data = [("a", 1, "x"), ("a", 2, None), ("b", 1, "y")]
    df = spark.createDataFrame(data, ["key", "n", "value"])
    assert sorted_rows(get_latest_records(df, ["key"], ["n"])) == [
        ("a", 2, None),
        ("b", 1, "y"),
    ]
    assert sorted_rows(earliest(df, ["key"], ["n"])) == [("a", 1, "x"), ("b", 1, "y")]
    existing_df = df.filter("value = 'x'")
    assert sorted_rows(filter_newer_records(df, existing_df, "key", ["n"])) == [
        ("a", 2, None),
        ("b", 1, "y"),
    ]


def test_lookup_join_matches_null_keys(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "key string")
    lookup_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, value int")
    assert sorted_rows(lookup_join(df, lookup_df, ["key"], "left")) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


def test_salted_lookup_distributes_hot_key_without_aqe(spark):
    df = spark.range(9_000).selectExpr("id", "IF(id % 2 = 0, NULL, id) AS key")
    lookup_df = df.filter("id % 3 = 0").groupBy("key").count()
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        for how in ("inner", "left_anti", "left"):
            joined_df = salted_lookup(df, lookup_df, ["key"], how)
            assert_same_rows(joined_df, lookup_join(df, lookup_df, ["key"], how))
        partition_counts = Counter(
            sorted_rows(joined_df.select(spark_partition_id(), "count"))
        )
    assert max(partition_counts.values()) < 4_500 / 2


def test_dense_grid_contains_each_combination_once(spark):
    grid_df = build_dense_grid(
        spark.range(5).toDF("row"), spark.range(7).toDF("column"), lanes=3
    )
    assert sorted_rows(grid_df) == list(product(range(5), range(7)))


def test_distributed_windows_match_native_window_functions(spark, as_if_large):
    rng = random.Random(1)
    data = [
        (
            rng.choice(["hot", "hot", None, f"cold{n}"]),
            n,
            rng.choice([None, None, -3, 1, 8]),
        )
        for n in range(200)
    ]
    df = spark.createDataFrame(data, "key string, n int, value int")
    value = col("value")
    window = Window.partitionBy("key").orderBy(desc("n"))
    expected_df = df.select(
        "*",
        row_number().over(window).cast("bigint").alias("place"),
        zeroifnull(F.sum(value).over(window)).alias("total"),
        F.max(value).over(window).alias("peak"),
        lag(value).over(window).alias("before"),
        lead(value).over(window).alias("after"),
    )
    key_sorted_df = ordering.sort_globally(df, "key", desc("n"))
    interleaved_df = ordering.sort_globally(df, desc("n"))
    for sorted_df, boundary_groups in [
        (key_sorted_df, ordering.find_boundary_groups(key_sorted_df, ["key"])),
        (interleaved_df, None),
    ]:
        actual_df = ordering.with_window_columns(
            sorted_df,
            ["key"],
            boundary_groups,
            place=ordering.row_number(),
            total=ordering.running_sum(value),
            peak=ordering.running_max(value),
            before=ordering.lag(value),
            after=ordering.lead(value),
        )
        assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_connected_components_handles_long_chain_and_hot_key(spark, as_if_large):
    chain = [f"n{number:03d}" for number in random.Random(2).sample(range(300), 300)]
    hot_key_nodes = [f"crowd{number:03d}" for number in range(200)]
    memberships = [(node, "+".join(pair)) for pair in pairwise(chain) for node in pair]
    memberships += [(node, "hot") for node in hot_key_nodes] + [("alone", "own")] * 2
    roots_df = connected_components(
        spark.createDataFrame(memberships, "node string, key string")
    )
    assert sorted_rows(roots_df) == [
        *((node, "crowd000") for node in hot_key_nodes[1:]),
        *((node, "n000") for node in sorted(chain)[1:]),
    ]


def test_counts_cooccurrences_in_small_duplicate_and_large_groups(spark, as_if_large):
    groups = ["ab", "ab", "abc", "z", "abcdefghijklmnop", "abcdefghijklmnop", "ponmlkj"]
    memberships = [
        (index, member) for index, members in enumerate(groups) for member in members
    ]
    expected = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    counts_df = count_cooccurrences(
        spark.createDataFrame(memberships, "group int, member string")
    )
    assert sorted_rows(counts_df) == sorted((*pair, n) for pair, n in expected.items())


def test_configured_restores_settings_on_exit(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    existing_key = "spark.sql.shuffle.partitions"
    with configured(spark, {unset_key: "3", existing_key: "3"}):
        assert spark.conf.get(unset_key) == spark.conf.get(existing_key) == "3"
    assert (spark.conf.get(unset_key, None), spark.conf.get(existing_key)) == (
        None,
        "8",
    )
