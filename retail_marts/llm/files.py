"""Read and write binary files directly from tasks, on any shared filesystem that PyArrow supports.

Each task attempt writes to unique file names. A folder's manifest, a table committed by Spark, lists
only the files from successful attempts, so retries never expose duplicate or partially written files.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from retail_marts.sources.paths import SharedPath

MANIFEST = "manifest"


def create_output_folder(spark: SparkSession, path: str) -> SharedPath:
    """Create an output folder. Raises FileExistsError rather than overwriting a non-empty one."""
    folder = SharedPath(spark, path).absolute()
    if folder.children():
        raise FileExistsError(f"{path} is not empty")
    folder.mkdir()
    return folder


def commit_manifest(folder: SharedPath, files: DataFrame) -> DataFrame:
    (folder / MANIFEST).write_parquet(files.write)
    return read_manifest(folder)


def read_manifest(folder: SharedPath) -> DataFrame:
    return folder.spark.read.parquet(str(folder / MANIFEST))


def unique_name(stem: str, extension: str) -> str:
    return f"{stem}-{uuid.uuid4().hex}.{extension}"


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def mounted_path(uri: str) -> str | None:
    """Return the local path for a `file:` URI, or None for remote storage."""
    return (
        "/" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else None
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := mounted_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
