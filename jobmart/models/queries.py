"""Named queries that run the models on the tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from jobmart.clock import AS_OF
from jobmart.models import forecast, imputation, markets
from jobmart.sources.tables import read_postings

FORECAST_CUTOFF = AS_OF - timedelta(weeks=2)


def predict_salary_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the salary band where the salary is negotiable, missing or held out."""
    return imputation.predict_salary_band(read_postings(spark, data_dir))


def predict_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sector from the posting text where the label is missing or held out."""
    return imputation.predict_sector(read_postings(spark, data_dir))


def predict_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict months of experience where the value is missing, invalid or held out."""
    return imputation.predict_experience(read_postings(spark, data_dir))


def forecast_daily_postings(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Return a two-week forecast of daily postings per department, alongside the actual counts."""
    return forecast.forecast_postings(read_postings(spark, data_dir), cutoff)


def cluster_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster towns into six labour market types by their sector distribution."""
    return markets.cluster_towns(read_postings(spark, data_dir))
