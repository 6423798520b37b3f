"""A versioned Parquet table with atomic commits.

Spark's overwrite mode clears the target before writing, and a retried append duplicates rows.
Here every write goes to a new folder and is committed by publishing a manifest that lists the
table's folders::

    <root>/data/write=<id>/[<partition>=<value>/]part-*.parquet
    <root>/versions/<number>.json

A job that fails mid-write leaves only an unreferenced folder, so it is safe to retry.
A DataFrame keeps reading the snapshot it was created from. This module never deletes data;
``unused_folders`` lists what a retention job can remove. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orderloom.schemas import TEXT, record
from orderloom.sources.files import Folder

# Number of appends after which a partition is worth compacting.
MAX_WRITES = 32

# A page is the smallest unit that a filter on a sorted column can skip.
SMALL_PAGES = {"parquet.page.row.count.limit": "2000"}


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase within each feed."""

    feed: str
    number: int = 0


class Manifest(NamedTuple):
    """Metadata for one table version: its folders and the last committed batch per feed."""

    version: int
    folders: list[str]
    last_batches: dict[str, int]

    def includes(self, batch: Batch) -> bool:
        return self.last_batches.get(batch.feed, -1) >= batch.number

    def without(self, other: "Manifest") -> "Manifest":
        """Return a copy of this manifest excluding the folders listed in ``other``."""
        excluded = set(other.folders)
        return self._replace(
            folders=[folder for folder in self.folders if folder not in excluded]
        )


def key_lookup_write_options(key: str) -> dict[str, str]:
    """Return write options that let key lookups skip row groups using Parquet Bloom filters."""
    return SMALL_PAGES | {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": "0.0001",
        f"parquet.bloom.filter.candidates.number#{key}": "8",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(2 * 2**20),
    }


class VersionedTable:
    """A versioned table under ``root``, optionally partitioned by one non-null integer column."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition: str | None = None,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition = partition
        self._write_options = write_options or {}
        self._data = Folder(spark, f"{root}/data")
        self._versions = Folder(spark, f"{root}/versions")

    def manifest(self, version: int | None = None) -> Manifest:
        """Load a version's manifest (default: latest). Version 0 is the initial empty table."""
        name = (
            self._versions.last_name("[0-9]*.json")
            if version is None
            else f"{version:012}.json"
        )
        if name is None or version == 0:
            return Manifest(0, [], {})
        return Manifest(**json.loads(self._versions.read_text(name)))

    def paths(self, version: Manifest | None = None) -> list[str]:
        """Return the data folder paths of a version (default: latest)."""
        return [
            f"{self._data.path}/{folder}"
            for folder in (version or self.manifest()).folders
        ]

    def read(self, version: Manifest | None = None) -> DataFrame:
        """Read a version of the table (default: latest)."""
        return self.read_with_origin(version).drop("origin")

    def read_with_origin(self, version: Manifest | None = None) -> DataFrame:
        """Read a version with an ``origin`` column holding the write id of each row."""
        paths = self.paths(version)
        schema = StructType([*self.schema, *record(write=TEXT)])
        if paths:
            reader = self.spark.read.schema(schema).option("basePath", self._data.path)
            df = reader.parquet(*paths)
        else:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            df = self.spark.range(1).select(*null_columns).limit(0)
        return df.select(*self.schema.names, col("write").alias("origin"))

    def append(
        self, df: DataFrame, batch: Batch | None = None, prefix: str = "w"
    ) -> None:
        """Append ``df`` to the table, using a write id that starts with ``prefix``."""
        self._commit(df, batch, keep=lambda folder: True, prefix=prefix)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(df, batch, keep=lambda folder: False)

    def rewrite(self, partitions: Iterable[int], df: DataFrame) -> None:
        """Atomically drop ``partitions`` and append ``df``, whose rows may be in any partition."""
        dropped_suffixes = tuple(f"/{self.partition}={value}" for value in partitions)
        self._commit(
            df, None, keep=lambda folder: not folder.endswith(dropped_suffixes)
        )

    def compact(
        self,
        apply_layout: Callable[[DataFrame], DataFrame],
        max_writes: int = MAX_WRITES,
    ) -> None:
        """Rewrite partitions with more than ``max_writes`` writes, using ``apply_layout``."""
        if fragmented := self.crowded(max_writes):
            self.rewrite(
                fragmented,
                apply_layout(self.read().filter(col(self.partition).isin(fragmented))),
            )

    def crowded(self, max_writes: int) -> list[int]:
        """Return the partitions fragmented across more than ``max_writes`` folders."""
        write_counts = Counter(
            int(folder.rpartition("=")[2]) for folder in self.manifest().folders
        )
        return [value for value, count in write_counts.items() if count > max_writes]

    def unused_folders(self) -> list[str]:
        """List folders left by old versions or uncommitted writes. Do not call during a write."""
        active = set(self.manifest().folders)
        active_writes = {folder.split("/")[0] for folder in active}
        unused = []
        for write_dir in self._data.names("write=*"):
            folders = (
                self._folders_of(write_dir)
                if write_dir in active_writes
                else [write_dir]
            )
            unused += [
                f"{self._data.path}/{folder}"
                for folder in folders
                if folder not in active
            ]
        return unused

    def write_files(self, df: DataFrame, prefix: str = "w") -> list[str]:
        """Write ``df`` to new, uncommitted folders and return their relative paths."""
        write_dir = f"write={prefix}{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.options(**self._write_options).parquet(
            f"{self._data.path}/{write_dir}", partitionBy=self.partition
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if self.partition is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._data.names(f"{write_dir}/{self.partition}=*")
        ]

    def _commit(
        self,
        df: DataFrame,
        batch: Batch | None,
        keep: Callable[[str], bool],
        prefix: str = "w",
    ) -> None:
        current = self.manifest()
        if batch and current.includes(batch):
            return
        folders = [*filter(keep, current.folders), *self.write_files(df, prefix)]
        if current.version and folders == current.folders and not batch:
            return
        batch_entry = {batch.feed: batch.number} if batch else {}
        updated = Manifest(
            current.version + 1, folders, current.last_batches | batch_entry
        )
        self._versions.publish_text(
            f"{updated.version:012}.json", json.dumps(updated._asdict())
        )
