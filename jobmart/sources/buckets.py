"""Bucketed Parquet folders, which can be joined on the bucket column without a shuffle.

Spark stores bucketing metadata in the catalog rather than in the files, so each folder is
temporarily registered as a table while it is written or opened. The table is external, so dropping
it does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobmart.session import configured
from jobmart.sources.files import Location

# Force bucketed scans so a rewrite reads each bucket in one task and compacts its files.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"jobmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """A bucketing layout that hashes ``column`` into ``number`` buckets."""

    column: str
    number: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.number, self.column)

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new folder. Use :meth:`arrange` first, or each task writes a file per bucket."""
        spark = df.sparkSession
        writer = df.write.format("parquet").option(
            "path", Location(spark, path).absolute()
        )
        with _temporary_table(spark) as table_name, configured(
            spark, _BUCKETED_SCAN_SETTINGS
        ):
            writer.bucketBy(self.number, self.column).saveAsTable(table_name)

    def read(self, spark: SparkSession, schema_ddl: str, path: str) -> DataFrame:
        """Read a folder written with this bucket spec, using the given DDL schema."""
        location = (
            Location(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
                f" CLUSTERED BY (`{self.column}`) INTO {self.number} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)
