"""Named queries over the raw feed in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.clock import LOAD_TIME
from jobmart.feed import crawls, profile, records
from jobmart.feed.pages import describe_pages, deduplicate_pages
from jobmart.schemas import PROVIDER_LIST
from jobmart.sources.scratch import checkpoint
from jobmart.sources.store import Store
from jobmart.sources.tables import read_pages, read_postings, read_table


def unnest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every raw record losslessly, with its position in the feed."""
    return records.unnest(read_pages(spark, data_dir))


def sample_pages(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Preview the raw records from the first ``n`` pages of each crawl."""
    return records.sample(read_pages(spark, data_dir), n)


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have a code. The load skips all others."""
    return records.get_keyed_records(read_pages(spark, data_dir))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's publication and expiry dates. Invalid dates become null."""
    return records.dates(read_pages(spark, data_dir))


def repair_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sector before and after encoding repair."""
    return records.sectors(read_pages(spark, data_dir))


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's flags and measures to integers and report whether all casts succeeded."""
    return records.integers(read_pages(spark, data_dir))


def project_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each loadable record to a typed, cleaned posting."""
    pages = deduplicate_pages(read_pages(spark, data_dir))
    return records.get_loadable_postings(records.validate(pages)).drop(PROVIDER_LIST)


def explode_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per provider of each loadable record."""
    return records.explode_provider_entries(
        records.validate(read_pages(spark, data_dir))
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write skipped, rejected and partial records to a table and return them with reasons."""
    quarantine_df = records.quarantine(records.validate(read_pages(spark, data_dir)))
    return Store(spark, output).publish("quarantine", quarantine_df).drop("record")


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of the feed's first record with their types and truncated values."""
    return profile.preview(profile.find_first_record(read_pages(spark, data_dir)))


def profile_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider list of the feed's first record as pretty-printed JSON."""
    return profile.pretty_print_field(
        profile.find_first_record(read_pages(spark, data_dir))
    )


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each raw field is null, empty, zero or false, in descending order."""
    field_counts = checkpoint(
        profile.tally_fields(read_pages(spark, data_dir), categorical=())
    )
    return profile.missing_values(field_counts)


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of the feed's categorical fields."""
    return profile.categories(
        checkpoint(profile.category_values(read_pages(spark, data_dir)))
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in each crawl, flagging those that are new or ignored."""
    field_counts = checkpoint(
        profile.tally_fields(read_pages(spark, data_dir), categorical=())
    )
    return profile.detect_schema_drift(field_counts)


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added, removed or changed between consecutive crawls."""
    return crawls.crawl_diff(read_pages(spark, data_dir))


def reconcile_latest_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest crawl with stored postings: unchanged, changed, new or removed."""
    return crawls.reconcile(read_pages(spark, data_dir), read_postings(spark, data_dir))


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posting survival curves per sector, with lifetimes measured in crawls."""
    return crawls.compute_survival_curves(read_pages(spark, data_dir))
