import json

import pytest

from jobmart.feed import profile, queries
from jobmart.plans import inspection
from jobmart.plans.queries import profile_feed
from jobmart.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_df,
    page,
    rows_of,
    select,
    sorted_rows,
    write_tables,
)

PROVIDERS = [{"NOMBRE_PRESTADOR": "Compañía", "SEDE": 3}]
FIRST_RECORD = {"CARGO": "x" * 100, "TELETRABAJO": 1, "DETALLES_PRESTADOR": PROVIDERS}
LATER_RECORDS = [
    {"TELETRABAJO": value}
    for value in (None, "", 0, 0.0, False, "0", " ", [], {}, "1", True)
]
PAGES = [
    page(1, ["not an object"]),
    page(2, [None, FIRST_RECORD]),
    *[page(3, LATER_RECORDS + [{}] * 4)] * 2,
]


def test_profiles_small_feed(spark):
    store = Store(spark)
    profile_df = inspection.profile_feed(make_df(spark, "feed_pages", PAGES), store)
    compact_json = '[{"NOMBRE_PRESTADOR":"Compañía","SEDE":3}]'
    assert sorted_rows(profile_df) == [
        ("CARGO", 1, 0, 0.0, None, "string", '"' + "x" * 79),
        ("DETALLES_PRESTADOR", 1, 0, 0.0, None, "array", compact_json),
        ("TELETRABAJO", 12, 5, 31.3, 4, "number", "1"),
    ]
    assert rows_of(store.read("records")) == [(16,)]
    assert rows_of(store.read("missing_values")) == [("TELETRABAJO", 5, 31.3)]
    assert json.loads(store.read("provider_example").first().document) == PROVIDERS
    categories = rows_of(store.read("categories"))
    remote_work_values = [
        value for field, value, _ in categories if field == "TELETRABAJO"
    ]
    assert remote_work_values == [" ", "0", "1", "true"]
    assert ("DEPARTAMENTO", None, 0) in categories


def test_sample_record_is_first_json_object(spark, tmp_path):
    data_dir = write_tables(tmp_path, feed_pages=PAGES[::-1])
    assert sorted_rows(queries.profile_fields(spark, data_dir).drop("preview")) == [
        ("CARGO", "string"),
        ("DETALLES_PRESTADOR", "array"),
        ("TELETRABAJO", "number"),
    ]
    ((*location, document),) = rows_of(queries.profile_nested(spark, data_dir))
    assert location == [1, 2, 1, "DETALLES_PRESTADOR"]
    assert '\n  "NOMBRE_PRESTADOR" : "Compañía"' in document


def test_find_first_record_skips_failed_crawl(spark):
    feed_df = make_df(
        spark, "feed_pages", [page(1, "<html>"), page(500, [7, FIRST_RECORD], run=2)]
    )
    assert rows_of(profile.find_first_record(feed_df).drop("record")) == [(2, 500, 1)]


@pytest.mark.parametrize(
    "value", [None, "text", [], [{"a": None}, 1, None], {"a": [1], "b": None}]
)
def test_pretty_print_preserves_any_json_value(spark, value):
    feed_df = make_df(spark, "feed_pages", [page(1, [{"DETALLES_PRESTADOR": value}])])
    assert (
        json.loads(
            profile.pretty_print_field(profile.find_first_record(feed_df))
            .first()
            .document
        )
        == value
    )


def test_full_feed_profile_matches_reference_sql(spark, data_dir):
    expected_sql = """
        SELECT field_completeness.*, n_distinct, json_type AS first_type
        FROM field_completeness
        LEFT JOIN (SELECT DISTINCT field, n_distinct FROM profile_categories) USING (field)
        LEFT JOIN (
            SELECT * FROM raw_fields WHERE [run, page, pos] = (
                SELECT min([run, page, pos]) FROM raw_records WHERE json_type(record) = 'OBJECT'
            )
        ) USING (field)
    """
    assert_same_rows(
        profile_feed(spark, data_dir).drop("preview"),
        select(data_dir, expected_sql, uses="field_completeness, profile_categories"),
    )
