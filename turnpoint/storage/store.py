"""Versioned storage for named Parquet tables, documents and models.

Each write goes to a new version directory, such as ``<name>/v000001``, and is committed by creating
a marker file. A failed job therefore leaves the previous version intact, and a table can be
overwritten by a query that reads from it. Nothing is ever deleted; `Store.superseded` lists the
versions eligible for cleanup. Concurrent writes to the same name are not supported.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnpoint.errors import DataError
from turnpoint.functions.literals import literal, quoted
from turnpoint.session import map_concurrently
from turnpoint.storage.files import Folder
from turnpoint.storage.scratch import scratch_folder

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_GLOB = "v[0-9]*"


class Store:
    """Versioned outputs under ``root``, which defaults to an application-scoped temp directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or scratch_folder(spark))

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return self._current(name) is not None

    def version(self, name: str) -> str:
        """Return the directory of the latest committed version, relative to the root."""
        version = self._current(name)
        if version is None:
            raise DataError(f"{self.folder.root} holds no finished {name}")
        return version

    def location(self, name: str) -> str:
        """Return the full path of the latest committed version."""
        return self.folder.path(self.version(name))

    def stamp(self, name: str) -> str | None:
        """Return the stamp saved with a table, or None if the table or stamp is missing."""
        return self._marker(name).get("stamp") if self.has(name) else None

    def tables(self) -> dict[str, list[str]]:
        """Return the column names of every stored table, keyed by table name."""
        names = {
            path.split("/")[0]
            for path in self.folder.matching(f"*/{_VERSION_GLOB}/{_PUBLISHED_MARKER}")
        }
        schemas = {name: self._marker(name).get("schema") for name in sorted(names)}
        return {
            name: StructType.fromJson(schema).names
            for name, schema in schemas.items()
            if schema
        }

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        check: Callable[[DataFrame], None] | None = None,
        stamp: str | None = None,
        bucket_by: str | None = None,
        plain: Iterable[str] = (),
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files.

        If ``check`` raises, the write is not committed and the previous version stays current.

        Bucketing lets readers group or window by the ``bucket_by`` column without a shuffle.
        Partition ``df`` by that column first, or every task writes a file for every bucket.
        Dictionary encoding is disabled for the high-cardinality columns listed in ``plain``.
        """
        version = self._next_version(name)
        bucket_spec = None
        writer = df.write.options(
            **{f"parquet.enable.dictionary#{c}": False for c in plain}
        )
        if bucket_by:
            bucket_spec = (
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                bucket_by,
            )
            with self._catalog_entry() as temp_table:
                writer = writer.bucketBy(*bucket_spec)
                writer.saveAsTable(
                    temp_table, "parquet", path=self.folder.path(version)
                )
        else:
            writer.parquet(self.folder.path(version))
        stored_df = self._scan(df.schema, version, [""], bucket_spec)
        if check:
            check(stored_df)
        metadata = {
            "schema": df.schema.jsonValue(),
            "parts": {"": version},
            "buckets": bucket_spec,
        }
        self._publish(version, **metadata, stamp=stamp)
        return stored_df

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored DataFrames by name."""
        stored_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        replacing: Iterable[int | date] | None = (),
    ) -> None:
        """Overwrite the partitions whose ``column`` values appear in ``df``.

        Partitions listed in ``replacing`` are cleared even if ``df`` has no rows for them.
        Pass ``replacing=None`` to overwrite the entire table.
        """
        partitions = (
            self._marker(name)["parts"]
            if replacing is not None and self.has(name)
            else {}
        )
        if not all(partition.startswith(f"{column}=") for partition in partitions):
            raise DataError(f"{name} is not partitioned by {column}")
        for value in replacing or ():
            partitions.pop(f"{column}={value}", None)
        version = self._next_version(name)
        df.write.partitionBy(column).parquet(self.folder.path(version))
        for partition_path in self.folder.matching(f"{version}/{column}=*"):
            partitions[partition_path.rpartition("/")[2]] = version
        self._publish(version, schema=df.schema.jsonValue(), parts=partitions)

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of a table, unaffected by later writes."""
        metadata = self._marker(name)
        schema = StructType.fromJson(metadata["schema"])
        partitions = metadata["parts"]
        bucket_spec = metadata.get("buckets")
        scans = [
            self._scan(
                schema,
                version,
                [p for p in partitions if partitions[p] == version],
                bucket_spec,
            )
            for version in sorted(set(partitions.values()))
        ]
        if not scans:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, scans).to(schema.toNullable())

    def write_files(self, name: str, save: Callable[[str], None]) -> None:
        """Overwrite an output in a custom format; ``save`` must create the given directory."""
        version = self._next_version(name)
        save(self.folder.path(version))
        self._publish(version)

    def write_text(self, name: str, text: str, suffix: str = "txt") -> None:
        """Write a new version of a text document."""
        version = self._next_version(name)
        self.folder.create_text(f"{version}/{name}.{suffix}", text)
        self._publish(version)

    def read_text(self, name: str, suffix: str = "txt") -> str:
        """Read the latest version of a text document."""
        return self.folder.read_text(f"{self.version(name)}/{name}.{suffix}")

    def report(self, name: str, content: Mapping[str, Any]) -> None:
        """Log summary metrics and save them as a JSON report."""
        text = json.dumps(content, indent=2, default=str)
        log.info("%s: %s", name, text)
        self.write_text(name, text, "json")

    def read_report(self, name: str) -> dict[str, Any]:
        """Read the latest version of a JSON report."""
        return json.loads(self.read_text(name, "json"))

    def superseded(self, name: str) -> list[str]:
        """List older, unreferenced version directories that a retention policy can delete."""
        current = self.version(name)
        referenced = set(self._marker(name).get("parts", {}).values())
        return [
            self.folder.path(version)
            for version in self.folder.matching(f"{name}/{_VERSION_GLOB}")
            if _parse_version_number(version) < _parse_version_number(current)
            and version not in referenced
        ]

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark bucketing requires a catalog entry."""
        temp_table = f"turnpoint_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _scan(
        self,
        schema: StructType,
        version: str,
        partitions: Sequence[str],
        bucket_spec: Sequence | None,
    ) -> DataFrame:
        base_path = self.folder.path(version)
        if bucket_spec:
            num_buckets, column = bucket_spec
            with self._catalog_entry() as temp_table:
                self.spark.sql(
                    f"CREATE TABLE {temp_table} ({schema.toNullable().toDDL()}) USING parquet "
                    f"CLUSTERED BY ({quoted(column)}) INTO {num_buckets} BUCKETS LOCATION {literal(base_path)}"
                )
                return self.spark.table(temp_table)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{partition}" for partition in partitions))

    def _current(self, name: str) -> str | None:
        markers = self.folder.matching(f"{name}/{_VERSION_GLOB}/{_PUBLISHED_MARKER}")
        return max(
            (marker.rpartition("/")[0] for marker in markers),
            key=_parse_version_number,
            default=None,
        )

    def _marker(self, name: str) -> dict[str, Any]:
        return json.loads(
            self.folder.read_text(f"{self.version(name)}/{_PUBLISHED_MARKER}")
        )

    def _next_version(self, name: str) -> str:
        version_numbers = map(
            _parse_version_number, self.folder.matching(f"{name}/{_VERSION_GLOB}")
        )
        return f"{name}/v{max(version_numbers, default=0) + 1:06d}"

    def _publish(self, version: str, **metadata: Any) -> None:
        self.folder.create_text(f"{version}/{_PUBLISHED_MARKER}", json.dumps(metadata))


def _parse_version_number(version: str) -> int:
    return int(version.rpartition("/v")[2])
