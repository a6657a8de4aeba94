"""A versioned store for publishing multiple outputs atomically.

Plain Parquet cannot be overwritten safely, so a job writes each output to a new folder and then
records the current folders in a small, versioned manifest::

    <root>/<output>/<version>-<attempt>/part-*
    <root>/_manifests/<version>.json

A failed job commits no manifest, so the previous version remains readable. This module never
overwrites or deletes data: :meth:`Store.obsolete_folders` lists what the store's owner may expire.
Concurrent writers are not supported.
"""

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from jobmart.sources.buckets import BucketSpec
from jobmart.sources.files import Location
from jobmart.sources.scratch import create_scratch_folder

# An appended output is compacted into one folder when its folder count exceeds this limit.
MAX_FOLDERS = 16

_ATTEMPT_PATTERN = re.compile(r"(?P<version>[0-9]{8,})-[0-9a-f]{12}")


class Snapshot:
    """A store's outputs at a specific version."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    @property
    def version(self) -> int:
        """The version number, incremented on each commit."""
        return self.manifest["version"]

    @property
    def batch(self) -> int | None:
        """The ID of the last micro-batch included in this version."""
        return self.manifest["batch"]

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["outputs"]

    def folders(self, name: str) -> list[str]:
        """Return an output's folder paths, or an empty list if it does not exist."""
        if name not in self:
            return []
        return [
            f"{self.root}/{folder}"
            for folder in self.manifest["outputs"][name]["folders"]
        ]

    def buckets(self, name: str) -> BucketSpec | None:
        """Return an output's bucket spec, or None if it is not bucketed."""
        spec = self.manifest["outputs"][name]["buckets"] if name in self else None
        return BucketSpec(*spec) if spec else None

    def _open(self, name: str, folders: list[str]) -> DataFrame:
        output = self.manifest["outputs"][name]
        schema = output["schema"]
        if buckets := self.buckets(name):
            return buckets.read(self.spark, schema, *folders)
        return self.spark.read.format(output["format"]).schema(schema).load(folders)

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise LookupError(f"{self.root} holds no output called {name!r}")
        return self._open(name, self.folders(name))


class Draft(Snapshot):
    """The next version of a store, invisible to readers until committed."""

    def __init__(self, before: Snapshot, batch: int | None):
        manifest = copy.deepcopy(before.manifest)
        manifest.update(
            version=before.version + 1, batch=before.batch if batch is None else batch
        )
        super().__init__(before.spark, before.root, manifest)
        self.before = before

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        buckets: BucketSpec | None,
        kept: list[str],
    ) -> DataFrame:
        folder = f"{name}/{self.version:08d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{folder}"
        if buckets:
            buckets.write(df, path)
        else:
            df.write.format(file_format).option("ignoreNullFields", "false").save(path)
        self.manifest["outputs"][name] = {
            "format": file_format,
            "buckets": buckets,
            "folders": [*kept, folder],
            "schema": ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes),
        }
        return self._open(name, [path])

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Replace an output with ``df`` and return the written rows."""
        return self._write(name, df, file_format, buckets, kept=[])

    def append(
        self,
        name: str,
        df: DataFrame,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append ``df`` to an output and return the written rows.

        ``fold`` compacts the full output into an equivalent one. It runs when the folder count
        exceeds ``MAX_FOLDERS``, to limit how many folders a reader must open.
        """
        existing_folders = (
            self.manifest["outputs"][name]["folders"] if name in self else []
        )
        written_df = self._write(name, df, "parquet", None, existing_folders)
        if fold and len(self.folders(name)) > MAX_FOLDERS:
            self.replace(name, fold(self.read(name)))
        return written_df

    def forget(self, name: str) -> None:
        """Remove an output from this version's manifest."""
        self.manifest["outputs"].pop(name, None)


class Store:
    """A store of published outputs. ``root`` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_scratch_folder(spark)).rstrip("/")

    def _manifest(self, file_name: str) -> Location:
        return Location(self.spark, f"{self.root}/_manifests/{file_name}")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        latest_file = Location(self.spark, f"{self.root}/_manifests").last_entry(
            "*.json"
        )
        if latest_file is None:
            return Snapshot(
                self.spark, self.root, {"version": 0, "batch": None, "outputs": {}}
            )
        return Snapshot(
            self.spark, self.root, json.loads(self._manifest(latest_file).read_text())
        )

    def read(self, name: str) -> DataFrame:
        """Read an output from the latest version. Use a snapshot to read several consistently."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self, batch: int | None = None) -> Iterator[Draft]:
        """Yield a draft of the next version and commit it if the block exits without error."""
        draft = Draft(self.snapshot(), batch)
        yield draft
        temp_manifest = self._manifest(f"{uuid.uuid4().hex}.tmp")
        temp_manifest.write_text(json.dumps(draft.manifest))
        temp_manifest.rename_to(self._manifest(f"{draft.version:08d}.json"))

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace a single output in a new commit and return the written rows."""
        with self.commit() as draft:
            return draft.replace(name, df, file_format)

    def obsolete_folders(self) -> list[str]:
        """List unreferenced folders left by earlier versions and failed write attempts."""
        snapshot = self.snapshot()
        obsolete = []
        for name in Location(self.spark, self.root).subfolders():
            referenced = set(snapshot.folders(name))
            for folder in Location(self.spark, f"{self.root}/{name}").subfolders():
                path = f"{self.root}/{name}/{folder}"
                match = _ATTEMPT_PATTERN.fullmatch(folder)
                if (
                    match
                    and int(match["version"]) <= snapshot.version
                    and path not in referenced
                ):
                    obsolete.append(path)
        return obsolete
