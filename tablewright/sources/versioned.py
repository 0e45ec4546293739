"""Versioned tables with atomic commits, so readers never see a partial write."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.files import StoragePath
from tablewright.sources.formats import Parquet, TableFormat

logger = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v(\d+)")


@dataclass(frozen=True)
class Version:
    """A committed write and its manifest."""

    number: int
    folder: str
    manifest: dict[str, Any]


class VersionedFolder:
    """A directory of versions ``v000001``, ``v000002`` and so on. Concurrent writers are not supported.

    A version is committed by writing its manifest, which happens last. An interrupted write therefore
    leaves the previous version current. Nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version_number in sorted(self._numbers(), reverse=True):
            version_dir = self._folder(version_number)
            manifest_path = StoragePath(self.spark, f"{version_dir}/{MANIFEST}")
            if manifest_path.exists():
                yield Version(
                    version_number, version_dir, json.loads(manifest_path.read_text())
                )

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing complete is stored at {self.path}")
        return version

    def publish(
        self, manifest: dict[str, Any], write_files: Callable[[str], None] | None = None
    ) -> Version:
        """Call ``write_files`` with the next unused version directory, then commit it by writing the manifest."""
        version_number = max(self._numbers(), default=0) + 1
        version_dir = self._folder(version_number)
        if write_files is not None:
            write_files(version_dir)
        StoragePath(self.spark, f"{version_dir}/{MANIFEST}").publish_text(
            json.dumps(manifest, default=str)
        )
        logger.info("stored %s", version_dir)
        return Version(version_number, version_dir, manifest)

    def _numbers(self) -> list[int]:
        names = StoragePath(self.spark, self.path).child_names()
        return [
            int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match
        ]

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/v{version_number:06d}"


class VersionedTable(VersionedFolder):
    """A table that stores each write as a new version, along with its schema."""

    def __init__(
        self, spark: SparkSession, path: str, table_format: TableFormat | None = None
    ) -> None:
        super().__init__(spark, path)
        self.table_format = table_format or Parquet()

    def write(self, df: DataFrame, **metadata: Any) -> DataFrame:
        """Write a new version and return the stored copy. ``metadata`` is recorded in the manifest."""
        manifest = {"schema": df.schema.jsonValue(), **metadata}
        return self.read(
            self.publish(
                manifest, lambda version_dir: self.table_format.write(df, version_dir)
            )
        )

    def adopt(self, staged_path: StoragePath, schema: StructType) -> DataFrame:
        """Move a staged directory into place as a new version. Its files must be in this table's format."""
        manifest = {"schema": schema.jsonValue()}
        return self.read(
            self.publish(
                manifest,
                lambda version_dir: staged_path.move_to(
                    StoragePath(self.spark, version_dir)
                ),
            )
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or self.current()
        return self.table_format.read(
            self.spark, version.folder, StructType.fromJson(version.manifest["schema"])
        )

    def read_or_compute(
        self,
        compute: Callable[[], DataFrame],
        refresh: bool = False,
        source: str | None = None,
    ) -> DataFrame:
        """Use the table as a cache: call ``compute`` only if no version is committed or ``refresh`` is set.

        Cache hits and misses both return the stored copy, so their results are identical. Logs a warning
        if the cached version was built from a different ``source``.
        """
        version = None if refresh else self.latest()
        if version is None:
            return self.write(compute(), source=source)
        if (cached_source := version.manifest.get("source")) != source:
            logger.warning(
                "serving %s, which was made from %s and not from %s",
                version.folder,
                cached_source,
                source,
            )
        return self.read(version)
