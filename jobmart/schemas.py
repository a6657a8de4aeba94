"""Table schemas and column groups shared across jobs.

Column names are in Spanish to match the feed and the dashboard: a *vacante* is a job
posting, its *plazas* are its openings, and a *prestador* is a provider that lists it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_POSTING_TYPES = {
    "codigo_vacante": _TEXT,
    "titulo_vacante": _TEXT,
    "descripcion_vacante": _TEXT,
    "nivel_estudios": _TEXT,
    "rango_salarial": _TEXT,
    "departamento": _TEXT,
    "municipio": _TEXT,
    "tipo_contrato": _TEXT,
    "cantidad_vacantes": _INT,
    "cargo": _TEXT,
    "sector_economico": _TEXT,
    "teletrabajo": _INT,
    "discapacidad": _INT,
    "hidrocarburos": _INT,
    "plaza_practica": _INT,
    "meses_experiencia_cargo": _INT,
    "fecha_vencimiento": _DATE,
    "fecha_publicacion": _DATE,
}
_PROVIDER_TYPES = {"nombre_prestador": _TEXT, "url_detalle_vacante": _TEXT}

CODE = "codigo_vacante"
SECTOR = "sector_economico"
PROVIDER = "nombre_prestador"
PROVIDER_LIST = "detalles_prestador"

POSTING_COLUMNS = tuple(_POSTING_TYPES)
PROVIDER_COLUMNS = tuple(_PROVIDER_TYPES)
ATTRIBUTE_COLUMNS = tuple(name for name in POSTING_COLUMNS if name != CODE)
TEXT_COLUMNS = tuple(name for name, dtype in _POSTING_TYPES.items() if dtype == _TEXT)
FLAG_COLUMNS = ("teletrabajo", "discapacidad", "hidrocarburos", "plaza_practica")
MEASURE_COLUMNS = ("cantidad_vacantes", "meses_experiencia_cargo")
DATE_COLUMNS = ("fecha_publicacion", "fecha_vencimiento")
FILTER_COLUMNS = ("departamento", "nivel_estudios", "tipo_contrato", "rango_salarial")

# Pages are keyed by crawl run and page number; records are further ordered by position in the page.
PAGE_KEYS = ("run", "page")
ARRIVAL_ORDER = (*PAGE_KEYS, "pos")

SCHEMAS = {
    "vacantes": _build_schema(**_POSTING_TYPES, fecha_carga=_TIME),
    "prestadores": _build_schema(codigo_vacante=_TEXT, **_PROVIDER_TYPES),
    "feed_pages": _build_schema(run=_LONG, page=_LONG, fetched_at=_TIME, body=_TEXT),
    "crawl_ranges": _build_schema(
        range_id=_LONG,
        run=_LONG,
        first_page=_LONG,
        last_page=_LONG,
        ultima_pagina=_LONG,
        insertados=_LONG,
        errores=_LONG,
        actualizado=_TIME,
    ),
    "posting_updates": _build_schema(
        update_id=_LONG,
        seen_at=_TIME,
        **_POSTING_TYPES,
        detalles_prestador=ArrayType(_build_schema(**_PROVIDER_TYPES)),
    ),
    "listing_requests": _build_schema(
        request_id=_LONG,
        requested_at=_TIME,
        page=_INT,
        page_limit=_INT,
        **dict.fromkeys(FILTER_COLUMNS, _TEXT),
    ),
}


class Tables(NamedTuple):
    """A consistent snapshot of the postings and their provider links."""

    vacantes: DataFrame
    prestadores: DataFrame
