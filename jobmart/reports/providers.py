"""Provider reports. A posting listed by several providers is counted in full for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, struct

from jobmart.functions.measures import sum_openings
from jobmart.operators.joins import lookup_join
from jobmart.schemas import CODE, PROVIDER, Tables


def provider_pairs(links: DataFrame) -> DataFrame:
    """Drop null providers and deduplicate (provider, posting) pairs to avoid double counting."""
    return links.filter(col(PROVIDER).isNotNull()).select(PROVIDER, CODE).distinct()


def by_provider_and_department(tables: Tables) -> DataFrame:
    """Aggregate ``postings`` and ``plazas`` by provider and department, excluding orphan links."""
    return (
        lookup_join(provider_pairs(tables.prestadores), tables.vacantes, [CODE])
        .groupBy(PROVIDER, "departamento")
        .agg(count("*").alias("postings"), sum_openings().alias("plazas"))
    )


def provider_totals(by_department: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`by_provider_and_department` to one row per provider."""
    return by_department.groupBy(PROVIDER).agg(
        F.sum("postings").alias("total_vacantes"),
        F.sum("plazas").alias("total_plazas"),
        count("departamento").alias("departamentos_cubiertos"),
    )


def rank_providers(by_department: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` rows of :func:`provider_totals` by posting count."""
    return (
        provider_totals(by_department)
        .orderBy(desc("total_vacantes"), PROVIDER)
        .limit(top_n)
    )


def top_providers(tables: Tables, top_n: int = 15) -> DataFrame:
    """Return the top providers by posting count, with their openings and department coverage."""
    return rank_providers(by_provider_and_department(tables), top_n)


def compare_rankings(before: Tables, after: Tables, top_n: int = 15) -> DataFrame:
    """Return the post-load provider ranking with pre-load posting counts as ``vacantes_antes``."""
    previous_totals = provider_totals(by_provider_and_department(before)).select(
        PROVIDER, col("total_vacantes").alias("vacantes_antes")
    )
    comparison = top_providers(after, top_n).join(previous_totals, PROVIDER, "left")
    return comparison.fillna(0, subset=["vacantes_antes"]).orderBy(
        desc("total_vacantes"), PROVIDER
    )


def concentration(tables: Tables) -> DataFrame:
    """Return each department's top provider and the Herfindahl index of all provider shares."""
    posting_count = col("postings")
    link_count = col("links")
    filtered_tables = tables._replace(
        vacantes=tables.vacantes.filter(col("departamento").isNotNull())
    )
    return (
        by_provider_and_department(filtered_tables)
        .groupBy("departamento")
        .agg(
            F.sum(posting_count).alias("links"),
            count("*").alias("providers"),
            min_by(PROVIDER, struct(-posting_count, PROVIDER)).alias("top_provider"),
            F.max(posting_count).alias("most"),
            F.sum(posting_count.cast("double") * posting_count).alias("squares"),
        )
        .select(
            "departamento",
            "links",
            "providers",
            "top_provider",
            (col("most") / link_count).alias("top_share"),
            (col("squares") / (link_count.cast("double") * link_count)).alias(
                "concentration"
            ),
        )
    )


def with_link_counts(tables: Tables) -> DataFrame:
    """Return every posting with its provider link count as ``n_prestadores``."""
    counts = tables.prestadores.groupBy(CODE).agg(count("*").alias("n_prestadores"))
    return tables.vacantes.join(counts, CODE, "left").fillna(
        0, subset=["n_prestadores"]
    )
