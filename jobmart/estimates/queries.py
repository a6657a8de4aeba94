"""Named approximate queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.estimates import sketches
from jobmart.sources.store import Store
from jobmart.sources.tables import read_pages, read_postings, read_updates


def approx_sector_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly sector sketches and use them to estimate distinct municipalities and roles."""
    monthly_sketches = sketches.build_monthly_sector_sketches(
        read_postings(spark, data_dir)
    )
    return sketches.sector_coverage(
        Store(spark, output).publish("sector_sketches", monthly_sketches)
    )


def approx_provider_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posting and municipality counts per provider across all updates."""
    return sketches.estimate_provider_reach(read_updates(spark, data_dir))


def approx_experience_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of required experience per sector and education level."""
    return sketches.estimate_experience_quantiles(read_postings(spark, data_dir))


def approx_frequent_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roles that appear in at least 0.5% of postings, without counting the long tail."""
    return sketches.estimate_frequent_roles(read_postings(spark, data_dir))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw feed field."""
    return sketches.estimate_field_cardinality(read_pages(spark, data_dir))
