"""Readers for a directory of Parquet tables, each a file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collate, lit
from pyspark.sql.streaming import DataStreamReader

from jobmart.schemas import FILTER_COLUMNS, PROVIDER, SCHEMAS, SECTOR, Tables

_LABEL_COLUMNS = (*FILTER_COLUMNS, "municipio", "cargo", SECTOR)


def read_table(spark: SparkSession, data_dir: str | Tables, name: str) -> DataFrame:
    """Read a table with its declared schema, so no files are opened for schema inference.

    ``data_dir`` may also be a ``Tables`` instance from a warehouse or database.
    """
    if isinstance(data_dir, Tables):
        if name not in Tables._fields:
            raise LookupError(
                f"this query needs {name}, which is not among the stored tables"
            )
        return getattr(data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vacantes")


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prestadores")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_updates")


def read_stored_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the stored postings and provider links."""
    return Tables(read_postings(spark, data_dir), read_links(spark, data_dir))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_pages")


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of their age.

    By default, Spark skips files more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, oldest file first, picking up new files as they arrive."""
    reader = file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The braces turn the path into a glob, which lets the file source accept a single file too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def empty_tables(spark: SparkSession) -> Tables:
    """Return empty tables representing the state before the first load."""

    def create_empty_table(name: str) -> DataFrame:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in SCHEMAS[name]
        )
        return spark.range(1).select(*null_columns).limit(0)

    return Tables(*map(create_empty_table, Tables._fields))


def with_collation(tables: Tables, collation: str) -> Tables:
    """Apply a collation such as ``UNICODE_CI_AI`` to the label columns of both tables.

    Reports and filters then compare labels like a case-insensitive database. Codes still compare
    exactly. The trade-off is that label filters are no longer pushed down to the Parquet scan.
    """
    return Tables(
        tables.vacantes.withColumns(
            {name: collate(name, collation) for name in _LABEL_COLUMNS}
        ),
        tables.prestadores.withColumn(PROVIDER, collate(PROVIDER, collation)),
    )
