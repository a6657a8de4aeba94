"""Readers for the landing folder, where a crawler writes one UTF-8 file per feed page.

Pages are stored at ``run=<crawl>/page=<number>.json`` or ``run=<crawl>/page=<number>/<any>.json``.
The batch and streaming readers both return the ``feed_pages`` columns, with the file modification
time as ``fetched_at``. Unreadable files are never silently dropped: a batch reports them and
continues. A stream never revisits files, so it fails with the file name and retries on restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, zeroifnull

from jobmart.feed.pages import page_inventory
from jobmart.schemas import PAGE_KEYS
from jobmart.session import configured
from jobmart.sources.scratch import checkpoint
from jobmart.sources.tables import file_stream_reader

_PAGE_PATH = r"/run=(-?[0-9]+)/page=(-?[0-9]+)(?:/[^/]+)?\.json$"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
_SKIP_OPTIONS = ("ignoreCorruptFiles", "ignoreMissingFiles")
# Spark adds the open cost to each file's size, so lower it to fit more small pages in each task.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def _to_page_columns(files: DataFrame) -> DataFrame:
    run, page = (
        regexp_extract("_metadata.file_path", _PAGE_PATH, group).try_cast("bigint")
        for group in (1, 2)
    )
    return files.select(
        run.alias("run"),
        page.alias("page"),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("body"),
        col("length").alias("n_bytes"),
    ).dropna(subset=["run", "page"])


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        **dict.fromkeys(_SKIP_OPTIONS, "true")
    )
    return reader.options(**_OPTIONS).load(folder)


def _listed_bytes(listing: DataFrame) -> int:
    """Return the total size in bytes from Spark's file index, without scanning the files."""
    return listing._jdf.queryExecution().analyzed().relation().location().sizeInBytes()


def _filter_page_range(
    listing: DataFrame, first_page: int | None, last_page: int | None
) -> DataFrame:
    """Filter the listing to a page range. Files are only opened if ``body`` is used."""
    files = _to_page_columns(listing)
    if first_page is not None:
        files = files.filter(col("page") >= first_page)
    if last_page is not None:
        files = files.filter(col("page") <= last_page)
    return files


def read_landed_pages(
    spark: SparkSession,
    folder: str,
    first_page: int | None = None,
    last_page: int | None = None,
) -> DataFrame:
    """Read the landed pages in an inclusive page range, skipping files that cannot be opened."""
    return _filter_page_range(_list_files(spark, folder), first_page, last_page).drop(
        "n_bytes"
    )


def pages_to_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed pages plus a null-body row per file, so loads count unreadable files."""
    pages = read_landed_pages(spark, folder)
    return pages.unionByName(pages.drop("body"), allowMissingColumns=True)


def build_file_inventory(
    spark: SparkSession,
    folder: str,
    first_page: int | None = None,
    last_page: int | None = None,
) -> DataFrame:
    """Summarize each non-empty file, marking files that cannot be opened as unreadable.

    The folder is scanned once. The listing is checked for skipped files only if the bytes read
    differ from the total listed size.
    """
    listing = _list_files(spark, folder)
    files = _filter_page_range(listing, first_page, last_page)
    with configured(spark, _SMALL_FILE_SETTINGS):
        inventory = checkpoint(page_inventory(files.drop("n_bytes")))
        (bytes_read,) = inventory.agg(zeroifnull(F.sum("n_bytes"))).first()
        if bytes_read == _listed_bytes(listing):
            return inventory
        non_empty_files = files.filter(col("n_bytes") > 0).select(*PAGE_KEYS, "n_bytes")
        skipped_files = checkpoint(
            non_empty_files.join(inventory, list(PAGE_KEYS), "left_anti")
        )
    unreadable_files = skipped_files.withColumn("readable", lit(False))
    return inventory.unionByName(unreadable_files, allowMissingColumns=True)


def stream_landed_pages(
    spark: SparkSession, folder: str, pages_per_batch: int = 100_000
) -> DataFrame:
    """Read the landed pages as a stream, oldest first."""
    reader = (
        file_stream_reader(spark, pages_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    strict_reader = reader.options(**_OPTIONS, **dict.fromkeys(_SKIP_OPTIONS, "false"))
    return _to_page_columns(strict_reader.load(folder)).drop("n_bytes")
