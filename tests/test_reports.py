"""Edge case tests for the reports, with manually calculated expected results."""

from datetime import date, timedelta
from jobmart.reports import dashboard, geography, salaries, trends
from tests.support import make_df, make_posting, rows_of, sorted_rows

TODAY = date(2026, 3, 1)


def postings(spark, *rows):
    return make_df(
        spark, "vacantes", [make_posting(str(n), **row) for n, row in enumerate(rows)]
    )


def test_daily_trend_has_60_day_lookback_and_no_upper_bound(spark):
    days = [TODAY + timedelta(offset) for offset in (1, -60, -61)] + [None]
    postings_df = postings(spark, *({"fecha_publicacion": day} for day in days))
    expected = [("2025-12-31", 1, None), ("2026-03-02", 1, None)]
    assert rows_of(dashboard.daily_trend(postings_df, TODAY)) == expected


def test_experience_band_boundaries(spark):
    months = (0, 1, 6, 7, 12, 13, 24, 25, 60, 61, -1, None)
    postings_df = postings(
        spark, *({"nivel_estudios": "", "meses_experiencia_cargo": m} for m in months)
    )
    assert rows_of(
        dashboard.experience_by_education(postings_df).drop("nivel_estudios")
    ) == [
        ("1-2 años", 2),
        ("1-6 meses", 2),
        ("2-5 años", 2),
        ("7-12 meses", 2),
        ("Más de 5 años", 2),
        ("Sin experiencia", 1),
    ]


def test_mean_experience_rounds_half_away_from_zero(spark):
    months_by_sector = {
        "a": [0, 0, 0, 1],
        "b": [0, 0, 0, -1],
        "c": [23] + [0] * 19,
        "d": [None],
    }
    rows = [
        {"sector_economico": sector, "meses_experiencia_cargo": value}
        for sector, months in months_by_sector.items()
        for value in months
    ]
    coverage_df = dashboard.sector_coverage(postings(spark, *rows))
    means = dict(
        rows_of(coverage_df.select("sector_economico", "experiencia_promedio"))
    )
    assert means == {"a": 0.3, "b": -0.3, "c": 1.2, "d": None}


def test_town_normalization_ignores_case_accents_and_unicode_form_but_not_spaces(spark):
    names = ("Peña", "PENA", "Pen\N{COMBINING TILDE}a", "Peña", "Peña ")
    postings_df = postings(spark, *({"municipio": name} for name in names))
    expected = [("pena", None, 4, None, 3), ("pena ", None, 1, None, 1)]
    assert rows_of(geography.top_normalized_towns(postings_df)) == expected


def test_median_pay_is_lower_median_weighted_by_openings(spark):
    offers = [
        ("$1.000 - $2.001", 2),
        ("Más de $9.000", 2),
        ("A Convenir", 50),
        ("$1", 0),
    ]
    rows = [
        {
            "sector_economico": "s",
            "rango_salarial": label,
            "cantidad_vacantes": openings,
        }
        for label, openings in offers
    ]
    assert rows_of(salaries.pay_by_sector(postings(spark, *rows))) == [
        ("s", 2, 4, 1500.5, 5250.25)
    ]


def test_posting_is_open_from_publication_to_expiry(spark):
    day1, day2, day3 = (TODAY + timedelta(offset) for offset in range(3))
    date_ranges = [(date(1900, 1, 1), day1), (day3, None), (day2, day1), (None, day3)]
    rows = [
        {"fecha_publicacion": start, "fecha_vencimiento": end}
        for start, end in date_ranges
    ]
    counts_df = trends.count_open_per_day(postings(spark, *rows), day1, day3)
    assert sorted_rows(counts_df) == [(None, day1, 1, 0), (None, day3, 1, 0)]
