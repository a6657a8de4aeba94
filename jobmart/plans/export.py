"""Export of the dashboard reports as JSON files."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json, get, map_values, when

from jobmart.listing.search import Search, nested_answer
from jobmart.plans.load import load_pages
from jobmart.plans.warehouse import Warehouse
from jobmart.reports import dashboard, inclusion, providers
from jobmart.schemas import Tables
from jobmart.session import run_in_parallel
from jobmart.sources.documents import read_documents
from jobmart.sources.store import Store
from jobmart.sources.tables import with_collation


class ReportOptions(NamedTuple):
    """Report settings: trend reference date, listing search criteria and label collation."""

    as_of: date
    search: Search = Search()
    collation: str | None = None


REPORTS: dict[str, Callable[[Tables, ReportOptions], DataFrame]] = {
    "summary": lambda tables, _: dashboard.summary(tables.vacantes),
    "by_department": lambda tables, _: dashboard.count_postings_by(
        tables.vacantes, "departamento"
    ),
    "by_salary": lambda tables, _: dashboard.count_postings_by(
        tables.vacantes, "rango_salarial"
    ),
    "by_education": lambda tables, _: dashboard.count_postings_by(
        tables.vacantes, "nivel_estudios"
    ),
    "by_sector": lambda tables, _: dashboard.by_sector(tables.vacantes),
    "by_contract": lambda tables, _: dashboard.count_postings_by(
        tables.vacantes, "tipo_contrato"
    ),
    "daily_trend": lambda tables, options: dashboard.daily_trend(
        tables.vacantes, options.as_of
    ),
    "by_municipality": lambda tables, _: dashboard.by_municipality(tables.vacantes),
    "salary_by_department": lambda tables, _: dashboard.salary_by_department(
        tables.vacantes
    ),
    "experience_by_education": lambda tables, _: dashboard.experience_by_education(
        tables.vacantes
    ),
    "inclusion_report": lambda tables, _: inclusion.nested_report(tables.vacantes),
    "sector_coverage": lambda tables, _: dashboard.sector_coverage(tables.vacantes),
    "top_providers": lambda tables, _: providers.top_providers(tables),
    "listing": lambda tables, options: nested_answer(tables.vacantes, options.search),
}


def report(name: str, tables: Tables, options: ReportOptions) -> DataFrame:
    """Build the named report from ``REPORTS``, applying the collation if one is set."""
    return REPORTS[name](
        with_collation(tables, options.collation) if options.collation else tables,
        options,
    )


def export_reports(
    tables: Tables,
    store: Store,
    options: ReportOptions,
    names: Sequence[str] | None = None,
) -> None:
    """Write the named reports (all by default) as UTF-8 JSON Lines, preserving row order.

    Previous exports are replaced atomically, so the dashboard never shows a partial update.
    """
    if unknown := set(names or ()) - set(REPORTS):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {list(REPORTS)}"
        )
    with store.commit() as draft:

        def export_report(name: str) -> None:
            draft.replace(name, report(name, tables, options), "json")

        run_in_parallel(
            store.spark, *(partial(export_report, name) for name in names or REPORTS)
        )


def read_exported_documents(store: Store) -> DataFrame:
    """Read each exported ``document`` with its report, position, ``label`` and ``total``."""
    totals_schema = "total bigint, total_vacantes bigint, totales struct<total: bigint>"
    total = coalesce("figures.total", "figures.total_vacantes", "figures.totales.total")
    first_value = get(map_values(from_json("document", "map<string,string>")), 0)
    label = when(
        ~col("report").isin("summary", "inclusion_report", "listing"), first_value
    )
    return (
        read_documents(store.snapshot(), list(REPORTS))
        .withColumn("figures", from_json("document", totals_schema))
        .select(
            "report", "position", label.alias("label"), total.alias("total"), "document"
        )
    )


def refresh_dashboard(
    warehouse: Warehouse,
    pages: DataFrame,
    report_store: Store,
    load_time: datetime,
    options: ReportOptions,
) -> DataFrame:
    """Load the feed, export every report from the new state, and return the provider ranking."""
    before = warehouse.tables()
    load_pages(warehouse, pages, load_time)
    after = warehouse.tables()
    export_reports(after, report_store, options)
    return providers.compare_rankings(before, after)
