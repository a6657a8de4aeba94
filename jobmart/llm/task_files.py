"""Streaming file I/O between tasks and a shared folder, for formats that Spark cannot write."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from jobmart.sources.files import Location

# Table of completed files. It is committed last, and Spark readers skip names starting with "_".
MANIFEST = "_manifest"


def resolve_new_folder(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an output folder, raising if it already exists."""
    location = Location(spark, path)
    if location.exists():
        raise FileExistsError(path)
    return location.absolute()


def part_file_name(suffix: str) -> str:
    """Return the current task's part file name. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))


@contextmanager
def created(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden file, renamed on success so failed attempts expose no partial output."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, given its URI or absolute path."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)
