"""Named listing queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobmart.clock import AS_OF
from jobmart.listing import answers, bulk, demand, similar
from jobmart.sources.tables import read_postings, read_table, read_updates


def listing_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute each posting's global and per-department page number for serving."""
    return bulk.page_index(read_postings(spark, data_dir))


def listing_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching postings for every combination of listing filters."""
    return bulk.facet_counts(read_postings(spark, data_dir))


def answer_listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for every request in the listing requests table."""
    requests = read_table(spark, data_dir, "listing_requests")
    return answers.answer_requests(requests, read_postings(spark, data_dir))


def similar_postings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find each open posting's top five open matches by role, sector, location and education."""
    return similar.find_similar_postings(read_postings(spark, data_dir), as_of)


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each search was requested on a day with no matching open postings."""
    requests = read_table(spark, data_dir, "listing_requests")
    postings = read_postings(spark, data_dir)
    return demand.compute_unmet_demand(
        requests, postings, read_updates(spark, data_dir)
    )
