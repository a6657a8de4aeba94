"""Test queries on small synthetic datasets against manually calculated results."""

from datetime import date, timedelta

import pytest

from jobmart import catalog
from jobmart.clock import AS_OF
from tests.support import (
    START,
    make_link,
    page,
    make_posting,
    sorted_rows,
    update,
    write_tables,
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a query on the given tables and returns sorted rows of the selected columns."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        df = catalog.run(query_name, spark, write_tables(tmp_path, **tables))
        return sorted_rows(df.select(*columns.split()))

    return run_query


def record(code: str, **fields) -> dict:
    return {"CODIGO_VACANTE": code, **fields}


def days_ago(days: int) -> date:
    return AS_OF - timedelta(days)


def test_crawl_diff_compares_consecutive_crawls(result):
    providers = [{"NOMBRE_PRESTADOR": "p"}]
    pages = [
        page(1, [record("same"), record("edited", CARGO="cook"), record("gone")]),
        page(
            1,
            [
                record("edited", CARGO="cook"),
                record("same", DETALLES_PRESTADOR=providers),
            ],
            run=4,
        ),
        page(2, [record("edited", CARGO="Cook", TELETRABAJO=1), record("new")], run=4),
        page(3, [record("gone", TELETRABAJO="SI")], run=4),
        page(1, "<html>", run=5),
    ]
    assert result(
        "crawl_diff", "run codigo_vacante change changed_fields", feed_pages=pages
    ) == [
        (4, "edited", "changed", "cargo,teletrabajo"),
        (4, "gone", "disappeared", None),
        (4, "new", "appeared", None),
        (5, "edited", "disappeared", None),
        (5, "new", "disappeared", None),
        (5, "same", "disappeared", None),
    ]


def test_reconciles_stored_postings_with_latest_crawl(result):
    postings = [
        make_posting("same"),
        make_posting("edited", cargo=""),
        make_posting("earlier"),
        make_posting("never"),
    ]
    pages = [
        page(1, [record("earlier"), record("passing")]),
        page(
            1,
            [
                record("same", CARGO="x"),
                record("same"),
                record("edited"),
                record("new"),
            ],
            run=2,
        ),
    ]
    columns = "codigo_vacante state last_run"
    assert result(
        "reconcile_latest_crawl", columns, feed_pages=pages, vacantes=postings
    ) == [
        ("earlier", "not_in_crawl", 1),
        ("edited", "changed", 2),
        ("never", "not_in_crawl", None),
        ("new", "new", 2),
        ("same", "same", 2),
    ]


def test_schema_drift_flags_field_type_as_new_when_first_seen(result):
    second_crawl_page = page(
        1, [{"CARGO": "a"}, {"CARGO": None}, {"cargo": 1}, {}, 7], run=2
    )
    pages = [
        page(1, [{"CARGO": "a"}, {"CARGO": ""}]),
        second_crawl_page,
        second_crawl_page,
    ]
    columns = "run field json_type records share is_new is_loaded"
    assert result("feed_schema_drift", columns, feed_pages=pages) == [
        (1, "CARGO", "string", 2, 1.0, True, True),
        (2, "CARGO", "null", 1, 0.25, True, True),
        (2, "CARGO", "string", 1, 0.25, False, True),
        (2, "cargo", "number", 1, 0.25, True, False),
    ]


def test_posting_history_creates_new_version_when_values_revert(result):
    roles = [(1, "cook"), (2, "cook"), (2, "cook"), (5, None), (7, None), (9, "cook")]
    updates = [
        *(update(update_id, "a", cargo=role) for update_id, role in roles),
        update(3, "b"),
    ]
    columns = "codigo_vacante version from_update_id to_update_id n_updates cargo"
    assert result("posting_history", columns, posting_updates=updates) == [
        ("a", 1, 1, 5, 2, "cook"),
        ("a", 2, 5, 9, 2, None),
        ("a", 3, 9, None, 1, "cook"),
        ("b", 1, 3, None, 1, None),
    ]


def test_counts_changed_erased_and_filled_values_per_field(result):
    roles = [(1, "Cook"), (2, None), (2, None), (3, ""), (4, "")]
    updates = [update(update_id, "a", cargo=role) for update_id, role in roles]
    updates += [
        update(5, "b", cargo="clerk"),
        update(6, "b", cargo="nurse", teletrabajo=1),
    ]
    postings = [make_posting("a", cargo="cook")]
    columns = "field changed erased filled postings"
    counts = result(
        "field_change_counts", columns, vacantes=postings, posting_updates=updates
    )
    nonzero_counts = [row for row in counts if any(row[1:])]
    assert len(counts) == 17 and nonzero_counts == [
        ("cargo", 2, 1, 1, 2),
        ("teletrabajo", 1, 0, 0, 1),
    ]


def test_daily_summary_uses_latest_update_as_of_each_day(result):
    def make_update_on_day(day_offset: int, *args, **fields) -> dict:
        return update(*args, seen_at=START + timedelta(day_offset, hours=23), **fields)

    postings = [
        make_posting("a", cantidad_vacantes=1),
        make_posting("b", cantidad_vacantes=10, discapacidad=1),
    ]
    updates = [
        make_update_on_day(0, 1, "a", cantidad_vacantes=2, teletrabajo=1),
        make_update_on_day(3, 2, "a", cantidad_vacantes=100),
        make_update_on_day(1, 3, "a", cantidad_vacantes=5, teletrabajo=2),
        make_update_on_day(3, 4, "c", discapacidad=1),
    ]
    columns = "fecha total_vacantes total_plazas con_teletrabajo para_discapacidad"
    assert result(
        "summary_by_day", columns, vacantes=postings, posting_updates=updates
    ) == [
        (date(2026, 3, 2), 2, 12, 1, 1),
        (date(2026, 3, 3), 2, 15, 0, 1),
        (date(2026, 3, 5), 3, 15, 0, 2),
    ]


def test_listing_requests_are_paginated_independently(result):
    postings = [
        make_posting("a", departamento="North"),
        make_posting("b", departamento="North", fecha_publicacion=days_ago(1)),
        make_posting("C", departamento="North", fecha_publicacion=days_ago(1)),
        make_posting("d", departamento="north", fecha_publicacion=days_ago(0)),
    ]
    request_params = [
        {"departamento": "North", "tipo_contrato": ""},
        {"page": 2, "page_limit": 3},
        {"page": 2**31 - 1, "page_limit": 100},
        {"page_limit": 0},
        {"departamento": "South"},
        {"page": 0},
        {"page_limit": 101},
    ]
    requests = [
        {"request_id": n, "requested_at": START, **params}
        for n, params in enumerate(request_params)
    ]
    columns = "request_id position valid total codigo_vacante"
    assert result(
        "answer_listing_requests", columns, vacantes=postings, listing_requests=requests
    ) == [
        (0, 1, True, 3, "C"),
        (0, 2, True, 3, "b"),
        (0, 3, True, 3, "a"),
        (1, 1, True, 4, "a"),
        (2, 0, True, 4, None),
        (3, 0, True, 4, None),
        (4, 0, True, 0, None),
        (5, 0, False, None, None),
        (6, 0, False, None, None),
    ]


def test_page_index_starts_second_page_at_position_21(result):
    postings = [
        make_posting(f"n{n:02}", departamento="N", fecha_publicacion=AS_OF)
        for n in range(20)
    ]
    postings += [make_posting("a", departamento="N")]
    postings += [make_posting("z", departamento="", fecha_publicacion=days_ago(-1))]
    columns = "position codigo_vacante page department_position department_page"
    page_index = result("listing_page_index", columns, vacantes=postings)
    assert page_index[:2] == [(1, "z", 1, None, None), (2, "n00", 1, 1, 1)]
    assert page_index[19:] == [
        (20, "n18", 1, 19, 1),
        (21, "n19", 2, 20, 1),
        (22, "a", 2, 21, 2),
    ]


def test_facet_counts_include_empty_values_only_when_filter_is_unset(result):
    postings = [
        make_posting("a", departamento="N", tipo_contrato="fixed"),
        make_posting("b", departamento="N", tipo_contrato=""),
        make_posting("c", rango_salarial="low"),
    ]
    columns = "departamento nivel_estudios tipo_contrato rango_salarial total"
    assert result("listing_facet_counts", columns, vacantes=postings) == [
        (None, None, None, None, 3),
        (None, None, None, "low", 1),
        (None, None, "fixed", None, 1),
        ("N", None, None, None, 2),
        ("N", None, "fixed", None, 1),
    ]


def test_provider_concentration_sums_squared_shares_of_distinct_links(result):
    department_by_code = {"a": "N", "b": "N", "c": "S", "d": None}
    postings = [
        make_posting(code, departamento=department)
        for code, department in department_by_code.items()
    ]
    links = [make_link(*pair) for pair in "ap ap bp bq br cp cQ dp xp".split()] + [
        make_link("c", None)
    ]
    columns = "departamento links providers top_provider top_share concentration"
    assert result(
        "provider_concentration", columns, vacantes=postings, prestadores=links
    ) == [
        ("N", 4, 3, "p", 0.5, 0.375),
        ("S", 2, 2, "Q", 0.5, 0.5),
    ]


def test_geography_rollup_distinguishes_null_keys_from_subtotals(result):
    postings = [
        make_posting(
            "a", departamento="N", municipio="x", cantidad_vacantes=2, teletrabajo=1
        ),
        make_posting("b", departamento="N", cantidad_vacantes=3, teletrabajo=2),
        make_posting("c", municipio="x", discapacidad=1),
    ]
    columns = (
        "level departamento municipio total plazas con_teletrabajo para_discapacidad"
    )
    assert result("geography_rollup", columns, vacantes=postings) == [
        ("country", None, None, 3, 5, 1, 1),
        ("department", None, None, 1, None, 0, 1),
        ("department", "N", None, 2, 5, 1, 0),
        ("town", None, "x", 1, None, 0, 1),
        ("town", "N", None, 1, 3, 0, 0),
        ("town", "N", "x", 1, 2, 1, 0),
    ]


def test_sector_gap_includes_expected_count_for_pairs_without_postings(result):
    department_sector_pairs = [
        ("N", "farms"),
        ("N", "farms"),
        ("N", "mines"),
        ("S", "mines"),
        ("S", None),
    ]
    postings = [
        make_posting(str(n), departamento=department, sector_economico=sector)
        for n, (department, sector) in enumerate(department_sector_pairs)
    ]
    columns = "departamento sector_economico total expected quotient"
    assert result("sector_gap_by_department", columns, vacantes=postings) == [
        ("N", "farms", 2, 1.5, pytest.approx(4 / 3)),
        ("N", "mines", 1, 1.5, pytest.approx(2 / 3)),
        ("S", "farms", 0, 0.5, 0.0),
        ("S", "mines", 1, 0.5, 2.0),
    ]


def test_rolling_windows_include_days_before_trend_start(result):
    postings = [
        make_posting(str(n), departamento="N", fecha_publicacion=days_ago(age))
        for n, age in enumerate([-1, 0, 0, 6, 7, 13, 14, 66, 73, 74])
    ]
    postings += [make_posting("undated", departamento="S")]
    columns = "departamento fecha total last_7_days previous_7_days growth"
    trend = result("rolling_department_trend", columns, vacantes=postings)
    assert trend[0] == ("N", days_ago(60), 0, 1, 1, 1.0)
    assert trend[60] == ("N", AS_OF, 2, 3, 2, 1.5)
    assert trend[61:] == [
        ("S", days_ago(age), 0, 0, 0, None) for age in range(60, -1, -1)
    ]


def test_audit_counts_data_quality_issues_by_type(result):
    postings = [
        make_posting("a", teletrabajo=2, hidrocarburos=-1, meses_experiencia_cargo=-1),
        make_posting("b", fecha_publicacion=AS_OF, fecha_vencimiento=days_ago(1)),
        make_posting(
            "c",
            fecha_publicacion=AS_OF,
            fecha_vencimiento=AS_OF,
            meses_experiencia_cargo=0,
        ),
    ]
    links = [make_link("b", name) for name in ("p", "p", "p", "P", None, None)]
    links += [make_link("c", "p"), make_link("x", "p"), make_link("x", None)]
    columns = "codigo_vacante problem n"
    assert result(
        "audit_stored_tables", columns, vacantes=postings, prestadores=links
    ) == [
        ("a", "flag_out_of_range", 2),
        ("a", "negative_experience", 1),
        ("a", "no_provider", 1),
        ("b", "expires_before_publication", 1),
        ("b", "repeated_provider", 2),
        ("b", "unnamed_provider", 2),
        ("x", "orphan_provider", 2),
        ("x", "unnamed_provider", 1),
    ]
