"""Fuzz the feed parser against Python's ``json`` module with randomly corrupted synthetic pages."""

import json
import random

import pytest

from jobmart.feed import pages, records
from jobmart.sources.scratch import staged
from tests.support import make_df, page, rows_of

VALUES = [
    *(
        "null",
        "true",
        "0",
        "-0.0",
        "1e2",
        "1E-400",
        "12.50",
        "9" * 30,
        "2147483647.5",
        "[]",
        "{}",
    ),
    *('""', '"7"', '"\\u00f1\\n\\ud83d\\ude80"', '"\\u0000"', '"2026-3-5"', '"a\\"}]"'),
    *(
        '[{"NOMBRE_PRESTADOR": 1.0}, 2]',
        '{"a": 1, "b": [], "a": {"c": null}}',
        "[[[[0]]]]",
    ),
]
NAMES = [
    "CODIGO_VACANTE",
    "CARGO",
    "TELETRABAJO",
    "CANTIDAD_VACANTES",
    "FECHA_PUBLICACION",
]
NAMES += ["SECTOR_ECONOMICO", "DETALLES_PRESTADOR", "", "ñ", "\N{ROCKET}", "a.b", "$"]
CORRUPTION_TOKENS = [
    *'{}[],:"\\ \t\n\f\x00+-.e0x/',
    "",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
]


def random_body(rng: random.Random) -> str:
    def generate_record() -> str:
        field_names = rng.choices(NAMES, k=rng.randrange(8))
        field_names += [f"extra{i}" for i in range(rng.choice([0, 0, 0, 40]))]
        return (
            "{"
            + ", ".join(f'"{name}": {rng.choice(VALUES)}' for name in field_names)
            + "}"
        )

    body = (
        '{"resultados": ['
        + ", ".join(generate_record() for _ in range(rng.randrange(4)))
        + "]}"
    )
    for _ in range(rng.randrange(3)):
        offset = rng.choice([0, len(body), rng.randrange(len(body))])
        body = (
            body[:offset]
            + rng.choice(CORRUPTION_TOKENS)
            + body[offset + rng.randrange(2) :]
        )
    return body


def parse_elements(body: str) -> list | None:
    try:
        document = json.loads(body)
    except ValueError:
        return None
    elements = document.get("resultados", []) if isinstance(document, dict) else None
    return elements if isinstance(elements, list) else None


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(3)
    return [random_body(rng) for _ in range(5_000)]


@pytest.fixture(scope="module")
def feed(spark, bodies):
    return make_df(
        spark, "feed_pages", [page(i, body) for i, body in enumerate(bodies)]
    )


def test_readable_flag_matches_python_parser(feed, bodies):
    readable_flags = rows_of(
        pages.describe_pages(feed).orderBy("page").select("readable")
    )
    for body, (readable,) in zip(bodies, readable_flags, strict=True):
        assert readable == (parse_elements(body) is not None), body


def test_unnested_records_match_python_parser(feed, bodies):
    actual = rows_of(records.unnest(feed).orderBy("page", "pos").select("record"))
    expected = [element for body in bodies for element in parse_elements(body) or []]
    for (record_json,), element in zip(actual, expected, strict=True):
        assert json.loads(record_json) == element


def test_every_record_is_loaded_or_quarantined(feed, bodies):
    validated_df = records.validate(feed)
    loaded = rows_of(records.get_loadable_postings(validated_df))
    quarantined = rows_of(
        records.quarantine(validated_df).filter("status <> 'partial'")
    )
    assert len(loaded) + len(quarantined) == sum(
        len(parse_elements(body) or []) for body in bodies
    )


def nest_json(inner_json: str, depth: int) -> str:
    return '[{"ñ":' * (depth // 2) + inner_json + "}]" * (depth // 2)


def test_extreme_values_keep_raw_text_and_do_not_fail_the_page(spark):
    values = [
        "[" * 900 + "]" * 900,
        "[" * 1_001 + "]" * 1_001,
        "["
        + nest_json('"]\\"\\\\\\ud83d"', 50_000)
        + ',"x",'
        + nest_json("1e999", 2_000)
        + "]",
        "1e99999999999",
        "9" * 5_000,
        '"\\ud83d \\\\ud83d"',
        '"' + "x" * 21_000_000 + '"',
    ]
    raw_records = [
        f'{{"CODIGO_VACANTE":"a","TELETRABAJO":{value}}}' for value in values
    ]
    bodies = (
        f'{{"resultados": [{record}, {{"CODIGO_VACANTE": "b"}}]}}'
        for record in raw_records
    )
    feed_df = make_df(
        spark, "feed_pages", [page(i, body) for i, body in enumerate(bodies)]
    )

    with staged(spark, feed_df) as staged_df, staged(
        spark, records.validate(staged_df)
    ) as validated_df:
        quarantined_df = records.quarantine(validated_df).select(
            "codigo_vacante", "status"
        )
        assert rows_of(quarantined_df) == [("a", "rejected")] * len(raw_records)
        assert rows_of(
            records.get_loadable_postings(validated_df).select("codigo_vacante")
        ) == [("b",)] * len(raw_records)
        json_by_page = dict(
            rows_of(
                records.unnest(staged_df).filter("pos = 0").select("page", "record")
            )
        )
    assert [json_by_page[i] == record for i, record in enumerate(raw_records)] == [
        True
    ] * len(raw_records)


def test_detects_syntax_errors_in_deeply_nested_json(spark):
    fragments = ["1", '\n"a"\t', "1,", "'a'", "NaN", '"\\x"', '"\n"', "[}", "01", ""]
    bodies = [
        f'{{"resultados": [{nest_json(fragment, 3_000)}]}}' for fragment in fragments
    ]
    bodies += [f'{bodies[0]}, "more": 1', f"{bodies[0]}}}", f"1],[{bodies[0]}"]
    feed_df = make_df(
        spark, "feed_pages", [page(i, body) for i, body in enumerate(bodies)]
    )
    counts_df = pages.describe_pages(feed_df).orderBy("page").select("n_records")
    assert rows_of(counts_df) == [(1,), (1,)] + [(None,)] * (len(bodies) - 2)


def test_unnest_preserves_json_type_of_large_numbers(spark):
    raw_records = [
        str(10**40),
        f'"{10**40}"',
        '{"CODIGO_VACANTE":1e999}',
        '{"CODIGO_VACANTE":"a\\udc00"}',
    ]
    feed_df = make_df(
        spark, "feed_pages", [page(1, f'{{"resultados": [{", ".join(raw_records)}]}}')]
    )
    unnested_df = (
        records.unnest(feed_df)
        .orderBy("pos")
        .select("json_type", "codigo_vacante", "record")
    )
    types = ["number", "string", "object", "object"]
    codes = [None, None, "1e999", "a?"]
    assert rows_of(unnested_df) == list(zip(types, codes, raw_records))


def test_load_preserves_raw_text_of_large_numbers(spark):
    codes = [str(10**39 + 1), str(10**39 + 2), f"-{10**38}.5", "1e999", str(10**38 - 1)]
    role_json = json.dumps(f'a "{10**50}", 1e999]')
    records_json = ", ".join(
        f'{{"CARGO": {role_json}, "CODIGO_VACANTE": {code} }}' for code in codes
    )
    feed_df = make_df(
        spark, "feed_pages", [page(1, f'{{"resultados": [{records_json}]}}')]
    )
    loaded_df = records.get_loadable_postings(records.validate(feed_df)).orderBy("pos")
    assert rows_of(loaded_df.select("codigo_vacante", "cargo")) == [
        (c, json.loads(role_json)) for c in codes
    ]
