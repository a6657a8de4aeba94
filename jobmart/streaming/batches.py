"""Helpers for committing streaming micro-batches to a store exactly once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from jobmart.session import SHUFFLE_PARTITIONS, configured, get_fixed_partition_count
from jobmart.sources.store import Draft, Store

_STATE_STORE = "spark.sql.streaming.stateStore"
# State is unbounded without a watermark, so keep it on disk (RocksDB) with changelog checkpointing.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(NamedTuple):
    """A job whose ``step`` callback writes each micro-batch of ``stream`` to a draft of ``store``.

    Spark checkpoints its progress after the draft is committed. If the job stops in between, the
    replayed batch is detected by its batch id and is not applied again.
    """

    stream: DataFrame
    store: Store
    step: Callable[[DataFrame, Draft], object]

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self.store.snapshot().batch
        if last_batch_id is None or batch_id > last_batch_id:
            with self.store.commit(batch_id) as draft:
                self.step(batch, draft)
        elif batch_id == last_batch_id:
            # A replayed batch must still be executed so that the state store advances.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.store.root} is at batch {last_batch_id}, its checkpoint at {batch_id}"
            )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        It stops after processing all available data, unless ``every`` sets a trigger interval.
        """
        spark = self.store.spark
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.store.root}/_checkpoint")
            .foreachBatch(self._apply)
            .trigger(**trigger)
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        settings[SHUFFLE_PARTITIONS] = str(get_fixed_partition_count(spark))
        with configured(spark, settings):
            return writer.start()

    def catch_up(self) -> Store:
        """Process all data that has arrived since the last run and return the store."""
        self.start().awaitTermination()
        return self.store


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting each key with ``aggregates`` in its first batch.

    ``dropDuplicates`` would shuffle every duplicate to the task that holds the key's state. Partial
    aggregation combines duplicates before the shuffle, and batch timestamps identify new keys.
    """
    timestamped = stream.withColumn("_batch", current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped.groupBy(*keys)
        .agg(is_new, *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )


def union_with_previous(draft: Draft, name: str, df: DataFrame) -> DataFrame:
    """Union ``df`` with the previously committed rows of output ``name``, if it exists."""
    return draft.before.read(name).unionByName(df) if name in draft.before else df
