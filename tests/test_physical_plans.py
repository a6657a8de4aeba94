"""Tests for the physical plan properties that large-scale runs depend on."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from jobmart import catalog
from jobmart.clock import LOAD_TIME
from jobmart.feed import profile, records
from jobmart.operators import joins
from jobmart.operators.joins import anti_join, broadcast_if_small
from jobmart.operators.latest import filter_newer_records
from jobmart.reports import providers
from jobmart.schemas import Tables
from jobmart.session import configured
from jobmart.sources.scratch import staged
from jobmart.sources.tables import read_stored_tables, read_table, read_updates
from jobmart.updates import merge
from tests.support import (
    executed_plan,
    make_df,
    make_link,
    make_posting,
    sorted_rows,
    update,
)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("daily_trend", "GreaterThanOrEqual(fecha_publicacion,2025-12-31)"),
        ("salary_by_department", "Not(EqualTo(rango_salarial,A Convenir))"),
        ("sample_pages", "LessThanOrEqual(page,3)"),
        ("top_providers", "IsNotNull(nombre_prestador)"),
    ],
)
def test_pushes_down_filters_and_prunes_long_text_columns(
    spark, sample_dir, name, pushed
):
    plan = executed_plan(catalog.run(name, spark, sample_dir))
    assert pushed in plan
    assert "descripcion_vacante" not in plan and "url_detalle_vacante" not in plan


@pytest.mark.parametrize(
    "reduce",
    [
        lambda pages_df: records.quarantine(records.validate(pages_df)),
        lambda pages_df: records.explode_provider_entries(records.validate(pages_df)),
        lambda pages_df: records.count_statuses_by_page(records.validate(pages_df)),
        profile.tally_fields,
    ],
)
def test_page_body_is_parsed_once_in_jvm_before_any_shuffle(spark, sample_dir, reduce):
    plan = executed_plan(reduce(read_table(spark, sample_dir, "feed_pages")))
    downstream_plan, upstream_plan = plan.split("parseJson(concat(")
    assert "Exchange" in downstream_plan and "Exchange" not in upstream_plan
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["top_roles_per_municipality"])
def test_ranking_uses_partial_window_group_limit(spark, sample_dir, name):
    plan = executed_plan(catalog.run(name, spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_apply_changes_reads_links_lazily(spark):
    error_expr = raise_error(lit("the links were read")).cast("string")
    links_df = make_df(spark, "prestadores", [make_link("a", "p")]).withColumn(
        "codigo_vacante", error_expr
    )
    changes_df = merge.with_load_time(
        make_df(spark, "posting_updates", [update(1, "b")]), LOAD_TIME
    )
    merged = merge.apply_changes(
        Tables(make_df(spark, "vacantes", [make_posting("a")]), links_df), changes_df
    )
    assert merged.vacantes.count() == 2
    with pytest.raises(Exception, match="the links were read"):
        merged.prestadores.collect()


def test_small_batch_lookup_does_not_shuffle_large_table(spark):
    large_df = spark.range(5_000_000).withColumn("n", col("id"))
    broadcast_semi_join_pattern = re.compile(
        r"BroadcastHashJoin .*LeftSemi.*\n.* Range \(0"
    )
    with staged(spark, spark.range(-2, 2).withColumn("n", lit(0))) as batch_df:
        for result_df in (
            anti_join(batch_df, large_df, ["id"]),
            filter_newer_records(batch_df, large_df, "id", ["n"]),
        ):
            assert sorted_rows(result_df) == [(-2, 0), (-1, 0)]
            assert broadcast_semi_join_pattern.search(executed_plan(result_df))


def test_broadcasts_only_tables_within_size_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    for num_rows, is_broadcast in [(10, True), (1_000, False)]:
        plan = executed_plan(
            spark.range(5).join(broadcast_if_small(spark.range(num_rows)), "id")
        )
        assert ("BroadcastExchange" in plan) == is_broadcast


@pytest.fixture
def skewed_tables(spark, as_if_large):
    thresholds = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    links = [
        make_link("0" if n % 2 else str(n), f"provider {n}") for n in range(20_000)
    ]
    with configured(spark, thresholds):
        yield Tables(
            make_df(spark, "vacantes", [make_posting(str(n)) for n in range(100)]),
            make_df(spark, "prestadores", links),
        )


def test_top_providers_uses_skew_join_for_hot_key(skewed_tables):
    assert "skew=true" in executed_plan(providers.top_providers(skewed_tables))


def test_lookup_join_uses_skew_join_against_unmaterialized_aggregate(skewed_tables):
    links_df = skewed_tables.prestadores
    counts_df = links_df.groupBy("codigo_vacante").count()
    assert "skew=true" in executed_plan(
        joins.lookup_join(links_df, counts_df, ["codigo_vacante"])
    )
    assert "skew=true" not in executed_plan(links_df.join(counts_df, "codigo_vacante"))


def test_link_replacement_salts_hot_key(spark, skewed_tables):
    updates_df = make_df(spark, "posting_updates", [update(1, "2")])
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        merged = merge.apply_changes(
            skewed_tables, merge.with_load_time(updates_df, LOAD_TIME)
        )
        partition_counts = Counter(
            merged.prestadores.select(spark_partition_id()).collect()
        )
    assert (
        partition_counts.total() == 20_000 - 1
        and max(partition_counts.values()) < 20_000 / 5
    )
    assert "_salt" in executed_plan(
        merge.count_link_changes(skewed_tables.prestadores, updates_df)
    )


def test_key_with_one_percent_of_rows_is_salted_at_1000_partitions(spark):
    df = spark.range(200_000).select(when(col("id") % 100 > 0, col("id")).alias("key"))
    ((num_salts, hashes),) = joins._find_hot_key_hashes(
        df, ["key"], tasks=1_000
    ).items()
    assert num_salts >= 20 and len(hashes) == 1


@pytest.mark.parametrize(
    "name", ["project_postings", "unnest_records", "approx_field_cardinality"]
)
def test_only_duplicate_page_bodies_are_shuffled(spark, sample_dir, as_if_large, name):
    plan = executed_plan(catalog.run(name, spark, sample_dir))
    assert (
        re.search("BroadcastHashJoin .*LeftAnti", plan) and "SortMergeJoin" not in plan
    )
