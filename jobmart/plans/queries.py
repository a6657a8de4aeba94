"""Named jobs over a directory of tables. Each writes its outputs and returns a view of them.

If ``output`` is omitted, a job writes to a scratch directory that lasts until the application ends.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import catalog
from jobmart.clock import AS_OF, LOAD_TIME
from jobmart.plans import archive, export, inspection
from jobmart.plans.warehouse import Warehouse
from jobmart.reports.providers import with_link_counts
from jobmart.schemas import CODE, PROVIDER_COLUMNS, SECTOR
from jobmart.sources import database
from jobmart.sources.database import Database
from jobmart.sources.store import Store
from jobmart.sources.tables import (
    read_pages,
    read_postings,
    read_stored_tables,
    read_table,
    read_updates,
)

# Maps non-standard flag strings seen in the feed to their 0/1 values.
FLAG_CORRECTIONS = {"SI": 1, "true": 1, "1.0": 1, "No": 0}


def profile_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the full raw feed and return each field's type, missing values and category count."""
    return inspection.profile_feed(read_pages(spark, data_dir), Store(spark, output))


def publish_to_database(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Publish both tables to a database and read back the postings with their provider counts.

    ``target`` defaults to the database in the session config, falling back to an embedded one.
    """
    target = target or Database.from_settings(spark) or Database.embedded(spark)
    database.publish(read_stored_tables(spark, data_dir), target)
    return with_link_counts(database.read_tables(spark, target))


def archive_expired_postings(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Archive expired postings and their links, and return a per-code summary of both stores."""
    live_store = Warehouse(spark, output, read_stored_tables(spark, data_dir))
    archive_store = Warehouse(spark, f"{live_store.root}/archive")
    archive.archive_expired(live_store, archive_store, as_of)
    return archive.summarize_codes(live_store.tables(), "live").union(
        archive.summarize_codes(archive_store.tables(), "archive")
    )
