"""Path utilities and scratch space on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class SharedPath:
    """A file or folder on any Hadoop file system, with the few `pathlib` operations the jobs need."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    @property
    def name(self) -> str:
        return self.location.rpartition("/")[2]

    def sibling(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location.rpartition('/')[0]}/{name}")

    def absolute(self) -> SharedPath:
        fs, path = self._resolve()
        return SharedPath(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def file_size(self) -> int:
        """Return the file size in bytes, or 0 for a folder."""
        fs, path = self._resolve()
        status = fs.getFileStatus(path)
        return status.getLen() if status.isFile() else 0

    def mkdir(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def children(self) -> list[SharedPath]:
        """List this folder's entries sorted by name, skipping hidden entries as Spark does."""
        fs, path = self._resolve()
        names = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create this file with the given text."""
        temp_path = self._hidden_sibling()
        fs, path = temp_path._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path._rename(self)

    def write_parquet(self, writer: DataFrameWriter) -> None:
        """Write Parquet to this new folder. The write is atomic if the file system renames folders atomically."""
        temp_path = self._hidden_sibling()
        writer.parquet(str(temp_path))
        temp_path._rename(self)

    def hold(self, df: DataFrame) -> DataFrame:
        """Write `df` to this new folder and read it back, so that the data survives executor loss."""
        df.write.parquet(self.location)
        return self.spark.read.schema(df.schema).parquet(self.location)

    def discard(self) -> None:
        """Recursively delete a folder created by this run. Call only once nothing reads from it."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _hidden_sibling(self) -> SharedPath:
        return self.sibling(f"_draft-{uuid.uuid4().hex}")

    def _rename(self, target: SharedPath) -> None:
        fs, path = self._resolve()
        if target.exists():
            raise FileExistsError(str(target))
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self} to {target}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ScratchFolder(SharedPath):
    """A new, uniquely named folder under the shared folder that `spark.checkpoint.dir` names."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
        )
        if scope := _scope.get():
            scope.enter_context(self)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created within this context. Results must be written elsewhere."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch space and read it back, truncating its lineage to avoid recomputation on reuse."""
    return ScratchFolder(df.sparkSession, prefix).hold(df)


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="retail-marts-"))
    return sc.getCheckpointDir()
