"""Dashboard reports on postings. Each uses one column-pruned scan and map-side aggregation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc

from jobmart.functions.measures import (
    experience_band,
    flag_is_set,
    sum_openings,
    ratio_to_tenths,
)
from jobmart.schemas import SECTOR

NEGOTIABLE = "A Convenir"


def summary(postings: DataFrame) -> DataFrame:
    """Return one row of totals: postings, openings, remote and disability-inclusive postings."""
    return postings.agg(
        count("*").alias("total_vacantes"),
        sum_openings().alias("total_plazas"),
        count_if(flag_is_set("teletrabajo")).alias("con_teletrabajo"),
        count_if(flag_is_set("discapacidad")).alias("para_discapacidad"),
    )


def count_postings_by(
    postings: DataFrame,
    group_col: str,
    top_n: int | None = None,
    keep_null: bool = False,
) -> DataFrame:
    """Count postings by ``group_col``, highest count first, limited to ``top_n`` rows if given."""
    filtered = postings if keep_null else postings.filter(col(group_col).isNotNull())
    counts = filtered.groupBy(group_col).agg(count("*").alias("total"))
    ranked = counts.orderBy(desc("total"), group_col)
    return ranked if top_n is None else ranked.limit(top_n)


def by_sector(postings: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the top sectors by posting count."""
    return count_postings_by(postings, SECTOR, top_n)


def by_municipality(postings: DataFrame, top_n: int = 30) -> DataFrame:
    """Return the top towns by posting count.

    Towns with the same name in different departments are counted separately.
    """
    return (
        postings.filter(col("municipio").isNotNull())
        .groupBy("municipio", "departamento")
        .agg(count("*").alias("total"), sum_openings().alias("plazas"))
        .orderBy(desc("total"), "municipio", "departamento")
        .limit(top_n)
    )


def daily_trend(postings: DataFrame, as_of: date, lookback_days: int = 60) -> DataFrame:
    """Count postings and openings per publication date.

    The range starts ``lookback_days`` before ``as_of`` and includes future dates.
    """
    publication_date = col("fecha_publicacion")
    return (
        postings.filter(publication_date >= as_of - timedelta(lookback_days))
        .groupBy(publication_date)
        .agg(count("*").alias("total"), sum_openings().alias("plazas"))
        .orderBy(publication_date)
        .select(publication_date.cast("string").alias("fecha"), "total", "plazas")
    )


def _cross_tab(postings: DataFrame, group_col: str, subgroup_col: str) -> DataFrame:
    filtered = postings.filter(col(group_col).isNotNull())
    counts = filtered.groupBy(group_col, subgroup_col).agg(count("*").alias("total"))
    return counts.orderBy(group_col, desc("total"), subgroup_col)


def salary_by_department(postings: DataFrame) -> DataFrame:
    """Count postings by department and salary band, excluding negotiable salaries."""
    with_salary = postings.filter(col("rango_salarial") != NEGOTIABLE)
    return _cross_tab(with_salary, "departamento", "rango_salarial")


def experience_by_education(postings: DataFrame) -> DataFrame:
    """Count postings by education level and required experience band."""
    months = col("meses_experiencia_cargo")
    banded = postings.filter(months.isNotNull()).withColumn(
        "rango_experiencia", experience_band(months)
    )
    return _cross_tab(banded, "nivel_estudios", "rango_experiencia")


def sector_coverage(postings: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the top sectors with openings, geographic coverage and mean required experience."""
    # Pre-aggregate by town so that the two distinct counts do not expand every posting row.
    town_totals = (
        postings.filter(col(SECTOR).isNotNull())
        .groupBy(SECTOR, "departamento", "municipio")
        .agg(
            count("*").alias("postings"),
            sum_openings().alias("plazas"),
            F.sum("meses_experiencia_cargo").alias("months"),
            count("meses_experiencia_cargo").alias("stating_months"),
        )
    )
    return (
        town_totals.groupBy(SECTOR)
        .agg(
            F.sum("postings").alias("total_vacantes"),
            F.sum("plazas").alias("total_plazas"),
            count_distinct("departamento").alias("departamentos"),
            count_distinct("municipio").alias("municipios"),
            ratio_to_tenths(F.sum("months"), F.sum("stating_months")).alias(
                "experiencia_promedio"
            ),
        )
        .orderBy(desc("total_vacantes"), SECTOR)
        .limit(top_n)
    )
