"""Materialize intermediate results in shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobmart.session import is_local_mode
from jobmart.sources.files import Location, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Target bytes per task when reading a compacted checkpoint.
PACKED_BYTES = 8 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set in ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobmart-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(
        spark, f"{get_shared_folder(spark).rstrip('/')}/jobmart-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted on application exit."""
    return _new_folder(spark).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def compact_checkpoint(rows: DataFrame) -> DataFrame:
    """Create a :func:`checkpoint` that keeps long pipelines cheap to plan and schedule.

    Small partitions are coalesced so the task count scales with data size. The size estimate is
    also reset: a plain checkpoint preserves it, and each join multiplies its inputs' estimates,
    so repeated self-joins would leave Spark planning with numbers millions of digits long.
    """
    spark, rows = rows.sparkSession, checkpoint(rows)
    folder = rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    num_partitions = -(-Location(spark, folder).size() // PACKED_BYTES)
    jdf = rows.coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )._jdf.toDF()
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as a temporary Parquet table that is deleted when the block exits.

    Unlike a checkpoint, this supports column pruning and gives Spark an accurate size for choosing
    a join strategy. The table is read through ``spark``, so a micro-batch does not inherit its
    stream's settings. ``options`` are passed to the Parquet writer.
    """
    folder = _new_folder(spark)
    try:
        rows.write.options(**options).parquet(f"{folder.path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    finally:
        folder.remove()
