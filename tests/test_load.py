"""Test batch loads on a feed with synthetic errors and hand-computed expected results."""

from datetime import date

import pytest
from jobmart.feed import records
from tests.support import make_df, page, rows_of, update


def record(code, *provider_names, **fields):
    providers = [name and {"NOMBRE_PRESTADOR": name} for name in provider_names]
    return {"CODIGO_VACANTE": code, "DETALLES_PRESTADOR": providers, **fields}


FIRST_PAGE = [
    record(
        "A",
        *("P1", "P1", "P2"),
        DEPARTAMENTO="Norte",
        CANTIDAD_VACANTES=3,
        SECTOR_ECONOMICO=" ProducciÃ³n\t",
        FECHA_PUBLICACION="2026-03-05T23:30:00-05:00",
        TELETRABAJO="1",
        PLAZA_PRACTICA=True,
    ),
    record(
        "B",
        "P1",
        CANTIDAD_VACANTES=2,
        SECTOR_ECONOMICO="  ",
        TELETRABAJO="2",
        DISCAPACIDAD=1,
    ),
    record(""),
    record("C", "P3", DEPARTAMENTO="Sur"),
    record("D", "P3", CARGO="viejo"),
]
THIRD_PAGE = [
    record("B", CANTIDAD_VACANTES=99, TELETRABAJO="SI"),
    {"CODIGO_VACANTE": "C"},
    record("D", CARGO="nuevo", DETALLES_PRESTADOR=None),
    record("E", "P2", None, "P3", DEPARTAMENTO="Este", CANTIDAD_VACANTES=4),
    {"TELETRABAJO": "SI"},
]
FEED = [
    page(1, FIRST_PAGE),
    page(3, THIRD_PAGE),
    page(4, "{}"),
    page(5, '{"resultados": ['),
]
COUNTERS = ("ultima_pagina", "insertados", "errores")


def crawl_range(range_id, first_page, last_page, **checkpoint):
    return dict(
        range_id=range_id,
        run=1,
        first_page=first_page,
        last_page=last_page,
        **checkpoint,
    )


@pytest.fixture(scope="module")
def feed(spark):
    return make_df(spark, "feed_pages", FEED + FEED[:1])


@pytest.fixture(scope="module")
def ranges(spark):
    return make_df(spark, "crawl_ranges", [crawl_range(1, 1, 5)])


def test_failed_fetch_is_ignored_when_another_attempt_succeeds(spark):
    attempts = [page(1, "<html>"), *[page(1, [record("A"), record("B")])] * 2]
    status_counts_df = records.count_statuses_by_page(
        records.validate(make_df(spark, "feed_pages", attempts))
    )
    assert rows_of(status_counts_df.select("readable", "n_ok")) == [(True, 2)]
