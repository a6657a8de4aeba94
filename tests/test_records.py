"""Tests for parsing and validating pages, records and values. All malformed input is synthetic."""

import json
from datetime import date

from jobmart.feed import pages, queries, records
from tests.support import assert_same_rows, make_df, page, rows_of, select, sorted_rows

ABSENT = object()


def make_feed(spark, content):
    return make_df(spark, "feed_pages", [page(1, content)])


def run_conversion_cases(spark, transform, field, cases, column=None):
    """Apply ``transform`` to each case's raw ``field`` value and return (raw, result) pairs."""
    feed_df = make_feed(
        spark, [{} if raw is ABSENT else {field: raw} for raw, _ in cases]
    )
    results = rows_of(transform(feed_df).orderBy("pos").select(column or field.lower()))
    return [(raw, result) for (raw, _), (result,) in zip(cases, results, strict=True)]


def test_readable_page_requires_valid_json_object_with_array_or_absent_results(spark):
    record_counts = {
        '{"resultados": [1, null, {}]}': 3,
        ' {\n"resultados" : [ ]\n}\n': 0,
        '{"mensaje": "sin datos"}': 0,
        '{"RESULTADOS": [1]}': 0,
        '{"resultados": null, "resultados": [1]}': 1,
        '{"\\u0072esultados": [1]}': 1,
        '{"resultados": null}': None,
        '{"resultados": "[]"}': None,
        '{"resultados": {}}': None,
        '{"resultados": [1]} trailing': None,
        '{"resultados": [1]}]': None,
        '{"resultados": [1]},"end of page"] <html>': None,
        '{"resultados": [1]},0] <html>': None,
        '{"resultados": [1]}, {}': None,
        '{"resultados": [1,]}': None,
        '{"resultados": [NaN]}': None,
        '{"resultados": [': None,
        "{'resultados': []}": None,
        '"{}"': None,
        "[]": None,
        "null": None,
        " ": None,
    }
    feed_df = make_df(
        spark, "feed_pages", [page(n, body) for n, body in enumerate(record_counts)]
    )
    inventory_df = (
        pages.page_inventory(feed_df).orderBy("page").select("readable", "n_records")
    )
    assert rows_of(inventory_df) == [(n is not None, n) for n in record_counts.values()]


def test_duplicate_json_key_keeps_last_value(spark):
    record = '{"CODIGO_VACANTE": "", "CODIGO_VACANTE": "a", "CARGO": 1, "CARGO": null}'
    body = f'{{"resultados": [{record}]}}'
    postings_df = records.get_loadable_postings(
        records.validate(make_feed(spark, body))
    )
    assert rows_of(postings_df.select("codigo_vacante", "cargo")) == [("a", None)]


def test_parses_dates(spark):
    valid = ["2026-03-05", "2026-3-5", "2026-03-05T23:30:00-05:00", "2026-03-059"]
    invalid = [
        ABSENT,
        None,
        "",
        "2026",
        "2026-03",
        "05/03/2026",
        "0000-01-01",
        "2026-02-30",
        20260305,
    ]
    invalid += [
        "2026-3-5T10:00",
        " 2026-03-05",
        "2026-3-5 ",
        "2026-3-5\n",
        "2026-13-1",
        ["2026-3-5"],
    ]
    cases = [(raw, date(2026, 3, 5)) for raw in valid] + [
        (raw, None) for raw in invalid
    ]
    cases += [("0001-1-1", date(1, 1, 1)), ("2024-02-29", date(2024, 2, 29))]
    assert (
        run_conversion_cases(spark, records.dates, "FECHA_PUBLICACION", cases) == cases
    )


def test_normalizes_sectors(spark):
    cases = [
        (" ProducciÃ³n\t", "Producción"),
        (
            "tuberÃ\N{SOFT HYPHEN}as pÃºblicas de cafÃ© y mÃ¡s",
            "tuberías públicas de café y más",
        ),
        ("DiseÃ±o", "DiseÍ±o"),
        ("\N{NO-BREAK SPACE}\x1f a  B \N{IDEOGRAPHIC SPACE}\x85", "a  B"),
        ("\N{ZERO WIDTH SPACE}a", "\N{ZERO WIDTH SPACE}a"),
        ("  ", ""),
        *((raw, None) for raw in (ABSENT, None, "", 12, ["a"])),
    ]
    assert (
        run_conversion_cases(spark, records.sectors, "SECTOR_ECONOMICO", cases) == cases
    )


VALID_NUMBERS = [
    (" 1 ", 1),
    ("+07", 7),
    ("-2", -2),
    (1.9, 1),
    (-1.9, -1),
    (True, 1),
    (False, 0),
]
VALID_NUMBERS += [
    ("0", 0),
    (0.0, 0),
    (2**31 - 0.5, 2**31 - 1),
    (str(-(2**31)), -(2**31)),
]
INVALID_NUMBERS = [
    "SI",
    "1.0",
    "true",
    " ",
    "[]",
    [1],
    {"a": 1},
    "1__0",
    "_1",
    "1_",
    "\x1f1",
    "²",
]
INVALID_NUMBERS += [2**31, str(2**31)]
LENIENT_NUMBERS = [
    ("1\n", 1),
    ("\t1", 1),
    ("１", 1),
    ("\x85-1_0\N{NO-BREAK SPACE}", -10),
    ("٤२𝟗", 429),
]


def test_casts_flags_to_integers(spark):
    cases = (
        VALID_NUMBERS
        + LENIENT_NUMBERS
        + [(raw, 0) for raw in (ABSENT, None, "", [], {})]
    )
    cases += [(raw, None) for raw in INVALID_NUMBERS]
    assert run_conversion_cases(spark, records.integers, "TELETRABAJO", cases) == cases


def test_measures_allow_null_but_reject_empty_or_malformed_values(spark):
    assert (
        run_conversion_cases(
            spark, records.integers, "CANTIDAD_VACANTES", VALID_NUMBERS
        )
        == VALID_NUMBERS
    )
    cases = [
        (ABSENT, True),
        (None, True),
        *((raw, False) for raw in ["", [], {}, *INVALID_NUMBERS]),
    ]
    cases += [(raw, False) for raw, _ in LENIENT_NUMBERS]
    assert (
        run_conversion_cases(
            spark, records.integers, "CANTIDAD_VACANTES", cases, "valid"
        )
        == cases
    )


def test_text_fields_preserve_strings_and_stringify_other_scalars(spark):
    cases = [(" a ", " a "), ("12", "12"), (12, "12"), (12.0, "12.0"), (-1.5, "-1.5")]
    cases += [(10**25, str(10**25)), (False, "false"), ("null", "null"), (None, None)]
    assert run_conversion_cases(spark, records.validate, "CARGO", cases) == cases


def test_first_matching_validation_rule_determines_status(spark):
    def make_record(**fields):
        return {"CODIGO_VACANTE": "a", **fields}

    expected = [
        *((record, "rejected") for record in (None, "text", 7, [make_record()])),
        *(
            ({"CODIGO_VACANTE": code}, "skipped")
            for code in (None, "", 0, 0.0, False, [], {})
        ),
        ({"codigo_vacante": "a"}, "skipped"),
        ({"TELETRABAJO": "SI"}, "skipped"),
        *(
            ({"CODIGO_VACANTE": code}, "ok")
            for code in ("0", " ", "[]", "false", 12, True)
        ),
        ({"CODIGO_VACANTE": ["a"]}, "rejected"),
        (make_record(TELETRABAJO="SI", DETALLES_PRESTADOR=None), "rejected"),
        (make_record(CARGO=[]), "rejected"),
        (make_record(CARGO="[urgente]"), "ok"),
        (make_record(SECTOR_ECONOMICO=12), "rejected"),
        (make_record(SECTOR_ECONOMICO=[]), "ok"),
        (make_record(FECHA_PUBLICACION={"day": 1}), "ok"),
        *(
            (make_record(DETALLES_PRESTADOR=malformed), "partial")
            for malformed in (None, 0, False, [{}, 1])
        ),
        *(
            (make_record(DETALLES_PRESTADOR=malformed), "partial")
            for malformed in (" ", "{}", {"a": 1})
        ),
        *(
            (make_record(DETALLES_PRESTADOR=providers), "ok")
            for providers in ("", {}, [], [{}])
        ),
    ]
    validated_df = records.validate(
        make_feed(spark, [record for record, _ in expected])
    ).orderBy("pos")
    results = rows_of(validated_df.select("status", "reason", "record"))
    for (record, expected_status), (actual_status, reason, record_json) in zip(
        expected, results, strict=True
    ):
        assert actual_status == expected_status, record
        if expected_status != "ok":
            assert reason and json.loads(record_json) == record


def test_provider_list_is_truncated_at_first_non_object(spark):
    provider = {"NOMBRE_PRESTADOR": "P", "URL_DETALLE_VACANTE": ["u"]}
    record = {
        "CODIGO_VACANTE": 5,
        "DETALLES_PRESTADOR": [provider, provider, {}, "x", provider],
    }
    entries_df = records.explode_provider_entries(
        records.validate(make_feed(spark, [record]))
    )
    assert sorted_rows(entries_df.drop("run", "page", "pos")) == [
        (0, "5", "P", '["u"]'),
        (1, "5", "P", '["u"]'),
        (2, "5", None, None),
    ]


def describe_element(element):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    code = element.get("CODIGO_VACANTE") if isinstance(element, dict) else None
    if not isinstance(code, str):
        code = json.dumps(code) if isinstance(code, int | float) else None
    return json_types.get(type(element), "number"), code, element


def test_unnest_records_is_lossless(spark, data_dir):
    raw_rows = sorted_rows(
        select(data_dir, "SELECT * FROM raw_records", uses="raw_records")
    )
    unnested_rows = sorted_rows(queries.unnest_records(spark, data_dir))
    assert [(*row[:-1], json.loads(row[-1])) for row in unnested_rows] == [
        (*location, *describe_element(json.loads(record_json)))
        for *location, record_json in raw_rows
    ]


def test_sample_contains_first_three_pages_of_each_crawl(spark, data_dir):
    expected_sql = """
        SELECT run, page, pos, count(*) OVER (PARTITION BY run) AS sample_size
        FROM raw_records WHERE page BETWEEN 1 AND 3
    """
    sampled_df = queries.sample_pages(spark, data_dir).drop("codigo_vacante", "record")
    assert_same_rows(sampled_df, select(data_dir, expected_sql, uses="raw_records"))


def test_quarantine_contains_all_non_ok_records(spark, data_dir):
    expected_sql = """
        SELECT run, page, pos,
               CASE WHEN code_type IN ('string', 'number') THEN codigo_vacante END
                   AS codigo_vacante,
               status
        FROM converted_records WHERE status <> 'ok'
    """
    quarantined_df = (
        queries.quarantine_records(spark, data_dir)
        .filter("reason <> ''")
        .drop("reason")
    )
    assert_same_rows(
        quarantined_df, select(data_dir, expected_sql, uses="converted_records")
    )
