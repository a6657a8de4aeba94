"""Check sketch-based estimates against exact aggregates."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, expr

from jobmart.estimates import queries, sketches
from jobmart.sources.tables import read_postings
from tests.support import assert_same_rows, rows_of, select, sorted_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(estimated_df, exact_table, *approx_columns):
    """Assert that ``approx_columns`` are within 5% or +/-2 and other columns match exactly."""
    assert estimated_df.columns == exact_table.column_names
    for estimated_row, exact_row in zip(
        sorted_rows(estimated_df), sorted_rows(exact_table), strict=True
    ):
        for column, actual, expected in zip(
            estimated_df.columns, estimated_row, exact_row
        ):
            assert actual == (
                pytest.approx(expected, rel=0.05, abs=2)
                if column in approx_columns
                else expected
            )


def test_sector_coverage(spark, data_dir):
    exact_sql = """
        SELECT sector_economico, month, count(*) AS total,
               count(DISTINCT municipio) AS municipios, count(DISTINCT cargo) AS cargos
        FROM (
            SELECT *, unnest([strftime(fecha_publicacion, '%Y-%m'), 'all']) AS month FROM vacantes
        )
        WHERE sector_economico IS NOT NULL AND fecha_publicacion IS NOT NULL
        GROUP BY ALL
    """
    estimated_df = queries.approx_sector_coverage(spark, data_dir)
    assert_estimates(estimated_df, select(data_dir, exact_sql), "municipios", "cargos")


def test_sketches_from_separate_loads_are_mergeable(spark, awkward_dir):
    postings_df = read_postings(spark, awkward_dir)
    is_remote = col("teletrabajo") == 1
    remote_df, onsite_df = (
        sketches.build_monthly_sector_sketches(postings_df.filter(c))
        for c in (is_remote, ~is_remote)
    )
    merged_df = sketches.sector_coverage(remote_df.unionByName(onsite_df))
    assert_same_rows(merged_df, queries.approx_sector_coverage(spark, awkward_dir))


def test_provider_reach(spark, data_dir):
    exact_sql = """
        SELECT provider.nombre_prestador, count(DISTINCT codigo_vacante) AS postings,
               count(DISTINCT municipio) AS municipios, max(seen_at) AS last_seen
        FROM (
            SELECT *, unnest(detalles_prestador) AS provider,
                   generate_subscripts(detalles_prestador, 1) AS place
            FROM posting_updates
        )
        WHERE list_count(detalles_prestador[:place]) = place
          AND provider.nombre_prestador IS NOT NULL
        GROUP BY ALL
    """
    estimated_df = queries.approx_provider_reach(spark, data_dir)
    assert_estimates(
        estimated_df, select(data_dir, exact_sql), "postings", "municipios"
    )


def test_field_cardinality(spark, data_dir):
    exact_sql = """
        SELECT field, count(*) AS n_values, count(DISTINCT text) AS n_distinct
        FROM raw_fields WHERE json_type IN ('string', 'number', 'boolean') GROUP BY ALL
    """
    estimated_df = queries.approx_field_cardinality(spark, data_dir)
    assert_estimates(
        estimated_df, select(data_dir, exact_sql, uses="raw_fields"), "n_distinct"
    )


def test_experience_quantiles(spark, data_dir):
    exact_sql = """
        SELECT sector_economico, nivel_estudios, list_sort(list(meses_experiencia_cargo))
        FROM vacantes
        WHERE COLUMNS(['sector_economico', 'nivel_estudios', 'meses_experiencia_cargo']) IS NOT NULL
        GROUP BY ALL
    """
    estimated_rows = sorted_rows(queries.approx_experience_quantiles(spark, data_dir))
    for row, (*group_key, months) in zip(
        estimated_rows, sorted_rows(select(data_dir, exact_sql)), strict=True
    ):
        assert row[:3] == (*group_key, len(months))
        for quantile, value in zip((0.25, 0.5, 0.9), row[3:]):
            assert value in months
            assert bisect_right(months, value) >= (quantile - 0.01) * len(months) - 1
            assert bisect_left(months, value) <= (quantile + 0.01) * len(months) + 1


def assert_frequent(estimated_df, exact_counts):
    total = sum(exact_counts.values())
    rows = rows_of(estimated_df)
    assert {role for role, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in rows
    }
    for role, estimate, reported_total in rows:
        assert exact_counts[role] >= 0.004 * total and reported_total == total
        assert abs(estimate - exact_counts[role]) <= 0.001 * total


def test_frequent_roles(spark, data_dir):
    exact_sql = (
        "SELECT cargo, count(*) FROM vacantes WHERE cargo IS NOT NULL GROUP BY ALL"
    )
    exact_counts = dict(rows_of(select(data_dir, exact_sql)))
    assert_frequent(queries.approx_frequent_roles(spark, data_dir), exact_counts)


def test_frequent_roles_when_cardinality_far_exceeds_sketch_capacity(spark):
    role_expr = "CASE WHEN id % 200 = 0 THEN '' WHEN id % 260 = 1 THEN 'rare' ELSE string(id) END"
    postings_df = spark.range(400_000, numPartitions=2).select(
        expr(role_expr).alias("cargo")
    )
    exact_counts = dict(rows_of(postings_df.groupBy("cargo").count()))
    assert_frequent(sketches.estimate_frequent_roles(postings_df), exact_counts)
