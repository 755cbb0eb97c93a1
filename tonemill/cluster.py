"""Cluster utilities: shared storage, size limits, and distribution of this package to the executors."""

import atexit
import io
import logging
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from importlib import resources
from typing import Any, NamedTuple

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.files import Folder, task_file_system

BROADCAST_BYTES = "spark.tonemill.broadcastBytes"
BLOCK_TOKENS = "spark.tonemill.blockTokens"
SHARD_ROWS = "spark.tonemill.shardRows"
FEATURE_BYTES = "spark.tonemill.featureBytes"
BATCH_BYTES = "spark.tonemill.batchBytes"
OUTPUT_DIR = "spark.tonemill.outputDir"
WORKERS = "spark.tonemill.workers"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 128 * 1024 * 1024,
    BLOCK_TOKENS: 500_000,
    SHARD_ROWS: 32_768,
    FEATURE_BYTES: 256 * 1024 * 1024,
    BATCH_BYTES: 1024 * 1024 * 1024,
}

# Parquet options for tables kept for the duration of a job. Small row groups keep the files splittable across tasks.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
}

_log = logging.getLogger(__name__)
_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for this library's many short jobs. Any other session also works."""
    return SparkSession.builder.appName("tonemill").config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def limit(spark: SparkSession, config_key: str) -> int:
    """Return a size limit from the session config, falling back to the library default."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for large shuffles: the configured value, but at least the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder that goes away with the process.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None:
                if not sc.master.startswith("local"):
                    raise ValueError(
                        "Set spark.checkpoint.dir to a folder that all executors can reach."
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="tonemill-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def is_shared_folder_mounted(spark: SparkSession) -> bool:
    """Return whether the shared folder is locally mounted on every node, so its files can be memory-mapped."""
    return get_shared_folder(spark).startswith("file:")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_output_folder(spark: SparkSession, query_name: str) -> str:
    """Return the folder for a query's models and tables: under ``spark.tonemill.outputDir``, or a new scratch path."""
    output_dir = spark.conf.get(OUTPUT_DIR, None)
    folder = (
        f"{output_dir}/{query_name}"
        if output_dir
        else new_scratch_path(spark, query_name)
    )
    _log.info("%s writes to %s", query_name, folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, so the result is computed once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_compressed(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet and delete their shuffle files. Suits large texts and vectors."""
    path = new_scratch_path(rows.sparkSession, "table")
    with shuffles_freed(rows) as df:
        df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffles_freed(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` for use inside the ``with`` block, then delete their shuffle files.

    Spark otherwise keeps the files until the driver runs garbage collection. Only the RDD API can delete them eagerly.
    """
    spark = rows.sparkSession
    java_rdd = rows.select("*")._jdf.rdd()
    yield DataFrame(
        spark._jsparkSession.createDataFrame(java_rdd, rows._jdf.schema()), spark
    )
    java_rdd.cleanShuffleDependencies(True)


class ScratchTable:
    """A deletable alternative to :func:`materialize`, for loops that free each result once the next is written."""

    def __init__(
        self,
        rows: DataFrame,
        *partition_by: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._parent = Folder(self._spark, get_shared_folder(self._spark))
        self._name = f"scratch-{uuid.uuid4().hex}"
        self.path = self._parent / self._name
        rows.write.options(**options or {}).partitionBy(*partition_by).parquet(
            self.path
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The stored table as a DataFrame."""
        return self._spark.read.schema(self._schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the table's files. ``rows`` cannot be read afterwards."""
        self._parent.remove(self._name)


class TaskFiles(NamedTuple):
    """A subfolder of the shared folder where tasks write intermediate files for downstream tasks."""

    parent: str
    name: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "TaskFiles":
        """Return an instance with a unique folder name."""
        return cls(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")

    def write(self, name: str, content: bytes | memoryview) -> None:
        """Write a file atomically. A retried task can safely write the same content again."""
        fs, folder = task_file_system(f"{self.parent}/{self.name}")
        fs.create_dir(folder)
        with fs.open_output_stream(
            temp_path := f"{folder}/{name}.{uuid.uuid4().hex}.partial"
        ) as stream:
            stream.write(content)
        fs.move(temp_path, f"{folder}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access. Files on a locally mounted file system are memory-mapped."""
        fs, path = task_file_system(f"{self.parent}/{self.name}/{name}")
        return (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        )

    def remove(self, spark: SparkSession) -> None:
        """Delete the subfolder and all its files."""
        Folder(spark, self.parent).remove(self.name)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Using Arrow avoids a Python task on every later scan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc not in _contexts_with_package:
            folder = Folder(spark, new_scratch_path(spark, "package"))
            folder.create("tonemill-tasks.zip", _zip_package())
            sc.addPyFile(folder / "tonemill-tasks.zip")
            _contexts_with_package.add(sc)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
