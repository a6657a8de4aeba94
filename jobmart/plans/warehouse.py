"""Warehouse storage for loaded postings and their provider links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobmart.operators.latest import get_latest_records
from jobmart.schemas import CODE, PROVIDER_LIST, SCHEMAS, Tables
from jobmart.session import get_fixed_partition_count, run_in_parallel
from jobmart.sources.buckets import BucketSpec
from jobmart.sources.store import Draft, Snapshot, Store
from jobmart.sources.tables import empty_tables
from jobmart.updates.merge import apply_changes, replace_links, upsert

DEFERRED_CHANGES = "deferred_changes"

# Maximum number of deferred change batches before they are compacted into the base tables.
MAX_DEFERRED = 16


class Warehouse(Store):
    """A store that commits the postings and provider links tables together atomically.

    ``initial`` supplies the table contents until the first commit and is never modified.

    Postings are bucketed by code, so merges after the first load do not shuffle them. ``buckets``
    sets or changes the bucket count. Links are not bucketed because their codes may be skewed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        initial: Tables | None = None,
        buckets: int | None = None,
    ):
        super().__init__(spark, root)
        self.initial = initial
        self.layout = BucketSpec(CODE, buckets) if buckets else None

    def _written(self, snapshot: Snapshot) -> Tables:
        initial = (self.initial or empty_tables(self.spark))._asdict()
        return Tables(
            *(snapshot.read(t) if t in snapshot else initial[t] for t in Tables._fields)
        )

    def tables(self) -> Tables:
        """Return the latest committed tables with deferred changes merged in."""
        snapshot = self.snapshot()
        if DEFERRED_CHANGES not in snapshot:
            return self._written(snapshot)
        # Spark cannot prune columns inside the max_by struct, so deduplicate separately per table.
        deferred = snapshot.read(DEFERRED_CHANGES)
        changes = get_latest_records(deferred.drop(PROVIDER_LIST), [CODE], ["version"])
        provider_lists = get_latest_records(
            deferred.select(CODE, PROVIDER_LIST, "version"), [CODE], ["version"]
        )
        return apply_changes(self._written(snapshot), changes, provider_lists)

    def apply(self, draft: Draft, changes: DataFrame, defer: bool = False) -> None:
        """Upsert ``changes`` (one row per code) into a draft.

        With ``defer``, only the changes are written (merge-on-read), so a small batch avoids
        rewriting two large tables. Compaction runs when ``MAX_DEFERRED`` would be exceeded.
        """
        changes = changes.select(
            *SCHEMAS["vacantes"].names,
            PROVIDER_LIST,
            lit(draft.version).alias("version")
        )
        current_layout = draft.buckets("vacantes")
        if current_layout is None or self.layout not in (None, current_layout):
            self._rewrite(draft, changes)
        elif changes.isEmpty():
            return
        elif defer and len(draft.folders(DEFERRED_CHANGES)) < MAX_DEFERRED:
            draft.append(DEFERRED_CHANGES, changes)
        else:
            self._rewrite(draft, changes)

    def overwrite(self, tables: Tables) -> None:
        """Overwrite both tables with ``tables`` in a single commit."""
        with self.commit() as draft:
            layout = self._layout_for(draft)
            draft.forget(DEFERRED_CHANGES)
            self._write(
                draft, layout.arrange(tables.vacantes), tables.prestadores, layout
            )

    def _layout_for(self, draft: Draft) -> BucketSpec:
        default = BucketSpec(CODE, get_fixed_partition_count(self.spark))
        return self.layout or draft.buckets("vacantes") or default

    def _write(
        self, draft: Draft, postings: DataFrame, links: DataFrame, layout: BucketSpec
    ) -> None:
        run_in_parallel(
            self.spark,
            lambda: draft.replace("vacantes", postings, buckets=layout),
            lambda: draft.replace("prestadores", links),
        )

    def _rewrite(self, draft: Draft, changes: DataFrame) -> None:
        if DEFERRED_CHANGES in draft:
            changes = get_latest_records(
                draft.read(DEFERRED_CHANGES).unionByName(changes), [CODE], ["version"]
            )
            draft.forget(DEFERRED_CHANGES)
        postings, links = self._written(draft)
        layout = self._layout_for(draft)
        if layout != draft.buckets("vacantes"):
            postings = layout.arrange(postings)
        merged = upsert(postings, layout.arrange(changes))
        self._write(draft, merged, replace_links(links, changes), layout)
