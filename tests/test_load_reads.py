"""Check table scan counts for loads and their readers. Invalid records are synthetic."""

import re

from pyspark.sql.functions import col, least, lit, when
from jobmart.operators import joins
from jobmart.sources.scratch import staged
from tests.support import page, scanned, sorted_rows


def record(
    code: str | None, role: str | None = None, *provider_names: str | None
) -> dict:
    providers = [{"NOMBRE_PRESTADOR": name} for name in provider_names]
    return {"CODIGO_VACANTE": code, "CARGO": role, "DETALLES_PRESTADOR": providers}


def test_hot_keys_are_detected_lazily_in_one_pass(spark, as_if_large):
    keys_df = spark.range(3_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    lookup_df = spark.createDataFrame([(1,), (None,)], "key long")
    with staged(spark, keys_df) as staged_df, scanned(spark) as stages:
        unmatched_rows = sorted_rows(
            joins.lazily_salted_lookup(staged_df, lookup_df, ["key"], "left_anti")
        )
    assert unmatched_rows == [(n,) for n in range(2, 3_000) if n % 3]
    assert sum(stage.rows for stage in stages) == 2 * 3_000


def test_slot_collision_with_hot_key_does_not_duplicate_matches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "SLOTS_PER_TASK", 2)
    skewed_df = spark.range(200).select(least("id", lit(99)).alias("key"), "id")
    lookup_df = spark.range(100).select(col("id").alias("key"))
    assert sorted_rows(
        joins.lazily_salted_lookup(skewed_df, lookup_df, ["key"])
    ) == sorted_rows(skewed_df)
