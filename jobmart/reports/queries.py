"""Named report queries over the stored tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobmart.clock import AS_OF
from jobmart.reports import audit, dashboard, geography, providers, salaries, trends
from jobmart.sources.tables import read_links, read_postings, read_stored_tables


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored posting with its provider link count."""
    return providers.with_link_counts(read_stored_tables(spark, data_dir))


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings, openings, remote postings and postings open to people with disabilities."""
    return dashboard.summary(read_postings(spark, data_dir))


def by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per department, in descending order."""
    return dashboard.count_postings_by(read_postings(spark, data_dir), "departamento")


def by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per salary band, including negotiable salaries, in descending order."""
    return dashboard.count_postings_by(read_postings(spark, data_dir), "rango_salarial")


def by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per required education level, in descending order."""
    return dashboard.count_postings_by(read_postings(spark, data_dir), "nivel_estudios")


def by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per employment contract type, in descending order."""
    return dashboard.count_postings_by(read_postings(spark, data_dir), "tipo_contrato")


def by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 sectors by posting count."""
    return dashboard.by_sector(read_postings(spark, data_dir))


def by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 municipalities by posting count, with their total openings."""
    return dashboard.by_municipality(read_postings(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count postings and openings per publication date, starting 60 days before ``as_of``."""
    return dashboard.daily_trend(read_postings(spark, data_dir), as_of)


def salary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of stated salary bands per department."""
    return dashboard.salary_by_department(read_postings(spark, data_dir))


def experience_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required experience per education level, grouped into six bands."""
    return dashboard.experience_by_education(read_postings(spark, data_dir))


def sector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return openings, geographic coverage and mean experience for the 15 largest sectors."""
    return dashboard.sector_coverage(read_postings(spark, data_dir))


def provider_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (provider, posting) pairs."""
    return providers.provider_pairs(read_links(spark, data_dir))


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 providers by posting count, with openings and department coverage."""
    return providers.top_providers(read_stored_tables(spark, data_dir))


def provider_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each department's postings are among providers."""
    return providers.concentration(read_stored_tables(spark, data_dir))


def by_municipality_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 municipalities by posting count, ignoring case and accents in names."""
    return geography.top_normalized_towns(read_postings(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up summary metrics at the country, department and municipality levels."""
    return geography.rollup_by_location(read_postings(spark, data_dir))


def top_roles_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five roles by posting count in each municipality."""
    return geography.top_roles(read_postings(spark, data_dir))


def sector_gap_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's share of a department's postings with its national share."""
    return geography.compute_location_quotients(read_postings(spark, data_dir))


def rolling_department_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return daily posting counts per department over 60 days, with week-over-week growth."""
    return trends.rolling_trend(read_postings(spark, data_dir), as_of)


def open_postings_per_day(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count open postings and openings per department for each of the last 365 days."""
    return trends.count_open_per_day(
        read_postings(spark, data_dir), as_of - timedelta(364), as_of
    )


def median_salary_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and mean offered pay per sector, weighted by openings."""
    return salaries.pay_by_sector(read_postings(spark, data_dir))


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored postings and provider links with data quality issues that distort reports."""
    return audit.audit_tables(read_stored_tables(spark, data_dir))
