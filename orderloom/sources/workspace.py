"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.files import ScratchFolder

Argument = TypeVar("Argument")
Result = TypeVar("Result")

# Compression codec for large tables: full exports and full documents.
DENSE_CODEC = "zstd"

_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def save(
    df: DataFrame, path: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as a new Parquet table, by default in the shared folder, and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics
    for planning broadcast joins. Fails if ``path`` already exists.
    """
    spark = df.sparkSession
    path = path or _new_table_path(spark)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def save_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Save the DataFrame returned by ``build`` and delete its intermediate tables."""
    path = _new_table_path(spark)
    with scratch_space(spark):
        return save(build(), path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a shared scratch folder, deleted on exit, that ``save`` writes to by default."""
    with ScratchFolder(spark, shared_folder(spark)) as folder:
        token = _scratch.set(folder)
        try:
            yield folder
        finally:
            _scratch.reset(token)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Run a few independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), argument
            )
            for argument in arguments
        ]
        return [future.result() for future in futures]


def _new_table_path(spark: SparkSession) -> str:
    return f"{_scratch.get() or shared_folder(spark)}/table-{uuid.uuid4().hex}"
