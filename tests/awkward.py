"""Generators for small random tables covering the edge cases that the schemas allow.

All values are synthetic, including the mojibake sector names and the malformed pages.
"""

import json
import random
from datetime import date, timedelta

from jobmart.schemas import DATE_COLUMNS, FILTER_COLUMNS, FLAG_COLUMNS, MEASURE_COLUMNS
from tests.support import START, make_link, page, update

CODES = ["a", "A", "a ", "0", "12", "ñ", "\N{FULLWIDTH TILDE}", "\N{ROCKET}"]
CODES += [f"c{number}" for number in range(110)]
HOT_CODE = CODES[0]
NAMES = [None, "", " ", "Ágil", "agil ", "Agila", "Aguila", "x", "y"]
NAMES += [f"Agencia {letter * 2}" for letter in "abcdefghijklmn"]
URLS = [
    None,
    "",
    "https://p.example/",
    *(f"https://p.example/{number}" for number in range(150)),
]
DAYS = [None, date(1900, 1, 1), date(2025, 3, 1), date(2025, 3, 2), date(2099, 12, 31)]
DAYS += [
    date(2026, 3, 1) - timedelta(age) for age in (-1, 0, 0, 0, 1, 7, 20, 60, 61, 73, 74)
]
ATTRIBUTE_VALUES = {
    "titulo_vacante": [
        None,
        "",
        "Operario de cargue",
        'Jefe "A"\n',
        "x" * 70,
        "x" * 69 + "y",
    ],
    "descripcion_vacante": [
        None,
        "",
        "ruta y bono",
        "é" * 40_000 + "1",
        "é" * 40_000 + "2",
    ],
    "nivel_estudios": [None, "", "Básica", "básica", "Técnico"],
    "rango_salarial": [
        *(None, "", "A Convenir", "A convenir", "$", "Menos de $1.200.000"),
        *(
            "$1.200.000 - $1.600.001",
            "$1.200.000 - $1.600.001 ",
            "$900",
            "Más de $10.500.000.",
        ),
    ],
    "departamento": [
        None,
        "",
        "ALTAMIRA",
        "Altamira\N{COMBINING ACUTE ACCENT}",
        *["Altamirá"] * 4,
    ],
    "municipio": [None, "", "Peña", "PENA", "Peña ", "Vado"],
    "tipo_contrato": [None, "", "Plazo indefinido", "Por obra"],
    "cantidad_vacantes": [None, None, -1, 0, 1, 3, 2**31 - 1],
    "cargo": [
        None,
        "",
        "Jefe de obra",
        "JEFE de Obra",
        "Jefe de ruta",
        "Asesor",
        "Guía",
        "Chef",
    ],
    "sector_economico": [None, "", "Minería", "minería", "Educación", "Obras"],
    "meses_experiencia_cargo": [None, -6, -1, 0, 1, 6, 7, 12, 13, 24, 25, 60, 61],
    **dict.fromkeys(FLAG_COLUMNS, [0, 0, 1, 1, 2, -1]),
    **dict.fromkeys(DATE_COLUMNS, DAYS),
}
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "0",
    0,
    0.0,
    1.9,
    12,
    12.0,
    True,
    False,
    [],
    {},
    [1],
    {"a": 1},
    2**31,
]
EDGE_CASE_VALUES += ["[]", "false", "SI", " -7 ", "1.0", "\t1_0", "-٤२"]
EDGE_CASE_VALUES += ["2026-3-5", "2026-02-30", " EducaciÃ³n\t", "DiseÃ±o"]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "[]",
    "null",
    "{}",
    '{"resultados": [',
    "{} {}",
]
MALFORMED_BODIES += ['{"resultados": null}', '{"resultados": {}}', '{"resultados": []}']


def _random_attributes(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in ATTRIBUTE_VALUES.items()}


def _code(rng: random.Random, among: int = len(CODES)) -> str:
    return HOT_CODE if rng.random() < 1 / 3 else rng.choice(CODES[:among])


def _providers(rng: random.Random, name_key: str, url_key: str) -> list | None:
    entries = [
        (
            {name_key: rng.choice(NAMES), url_key: rng.choice(URLS)}
            if rng.random() < 0.9
            else None
        )
        for _ in range(rng.randrange(5))
    ]
    return entries if rng.random() < 0.9 else None


def _random_record(rng: random.Random):
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_VALUES)
    code = _code(rng, among=20)
    values = {"codigo_vacante": code, **_random_attributes(random.Random(code))}
    values["detalles_prestador"] = _providers(
        rng, "NOMBRE_PRESTADOR", "URL_DETALLE_VACANTE"
    )
    record = {name.upper(): value for name, value in values.items()}
    for name in rng.sample([*values, *MEASURE_COLUMNS, "extra"], rng.randrange(3)):
        record[name.upper()] = rng.choice(EDGE_CASE_VALUES)
    if rng.random() < 0.2:
        name = rng.choice(list(record))
        record[name.lower()] = record.pop(name)
    return record


def _random_pages(rng: random.Random) -> list[dict]:
    bodies = list(MALFORMED_BODIES)
    for size in [70, *(rng.randrange(12) for _ in range(30))]:
        document = {"resultados": [_random_record(rng) for _ in range(size)]}
        json_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        bodies.append(json.dumps(document, default=str, **json_options))
    page_keys = rng.sample(
        [(run, n) for run in (1, 2, 5, 9) for n in range(14)], len(bodies)
    )
    pages = [
        page(
            number,
            body,
            run,
            fetched_at=START + timedelta(minutes=15 * rng.randrange(24)),
        )
        for (run, number), body in zip(page_keys, bodies)
    ]
    return [*pages, page(1, "<html>", run=3)]


def _random_ranges(rng: random.Random) -> list[dict]:
    return [
        {
            "range_id": range_id,
            "run": rng.choice([1, 2, 5, 7]),
            "first_page": (first_page := rng.randrange(-1, 16)),
            "last_page": first_page + rng.randrange(-2, 7),
            "ultima_pagina": rng.choice(
                [None, first_page - 5, first_page, first_page + 3, 99]
            ),
            "insertados": rng.choice([None, 40]),
            "errores": rng.choice([None, 2]),
        }
        for range_id in range(20)
    ]


def _random_updates(rng: random.Random) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(-50, 5_000), 200):
        code = _code(rng)
        values = _random_attributes(random.Random(code))
        for name in rng.sample(list(ATTRIBUTE_VALUES), rng.choice([0, 0, 1, 8])):
            values[name] = rng.choice(ATTRIBUTE_VALUES[name])
        values["seen_at"] = START + timedelta(hours=4 * rng.randrange(150))
        values["detalles_prestador"] = _providers(
            rng, "nombre_prestador", "url_detalle_vacante"
        )
        updates.append(update(update_id, code, **values))
    return updates


def _random_requests(rng: random.Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": START,
            "page": rng.choice([None, -1, 0, 1, 1, 2, 3, 9, 2**31 - 1]),
            "page_limit": rng.choice([None, -1, 0, 1, 3, 7, 100, 101]),
            **{
                name: rng.choice([*ATTRIBUTE_VALUES[name], "?"])
                for name in rng.sample(FILTER_COLUMNS, 2)
            },
        }
        for request_id in range(150)
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, adding shuffled duplicates where a table allows them."""
    rng = random.Random(seed)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + rng.sample(rows, len(rows) // 4)
            + [rng.choice(rows)] * (len(rows) // 3)
        )
        return rng.sample(rows, len(rows))

    stored_codes = [code for index, code in enumerate(CODES) if index % 4 != 3]
    links = [
        make_link(_code(rng), rng.choice(NAMES), rng.choice(URLS)) for _ in range(220)
    ]
    return {
        "vacantes": [
            {"codigo_vacante": code, **_random_attributes(random.Random(code))}
            | {"fecha_carga": rng.choice([None, START - timedelta(microseconds=1)])}
            for code in stored_codes
        ],
        "prestadores": with_duplicates(links),
        "feed_pages": with_duplicates(_random_pages(rng)),
        "crawl_ranges": _random_ranges(rng),
        "posting_updates": with_duplicates(_random_updates(rng)),
        "listing_requests": _random_requests(rng),
    }
