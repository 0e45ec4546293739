"""Output storage for a job's tables, reports and fitted models."""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Sequence
from functools import partial
from typing import Any, Protocol, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tablewright.concurrency import run_concurrently
from tablewright.files import StoragePath
from tablewright.sources.formats import TableFormat
from tablewright.sources.versioned import VersionedFolder, VersionedTable
from tablewright.workspace import new_temp_path


class Model(Protocol):
    """A dataclass of fitted parameters that can be deserialized from JSON."""

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> Self:
        """Build the model from the output of ``dataclasses.asdict``."""


AnyModel = TypeVar("AnyModel", bound=Model)


class Outputs:
    """Named outputs stored under one directory. Writing to an existing name replaces that output.

    ``folder`` defaults to a new temporary directory on the cluster's shared storage. Every write is logged.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (folder or new_temp_path(spark, "outputs")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, table_format: TableFormat | None = None
    ) -> VersionedTable:
        """Return a handle to the named table, which may not have been written yet."""
        return VersionedTable(self.spark, self.path(name), table_format)

    def has(self, name: str) -> bool:
        """Return whether the named table or model has a committed version."""
        return VersionedFolder(self.spark, self.path(name)).latest() is not None

    def read(self, name: str) -> DataFrame:
        """Read the current version of an output table."""
        return self.table(name).read()

    def deliver(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and return the stored copy."""
        return self.table(name).write(df)

    def deliver_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the stored copies by name."""
        write_tasks = [partial(self.deliver, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def deliver_parts(
        self,
        df: DataFrame,
        partition_column: str,
        partition_values: Sequence[str],
        suffix: str = "",
    ) -> dict[str, DataFrame]:
        """Partition by a column in a single pass and publish each listed partition as the table ``<value><suffix>``.

        Values must not need path escaping. Returns the stored copies by value, without the partition column.
        """
        staging_dir = self.path(f"_parts-{uuid.uuid4().hex}")
        data_df = df.drop(partition_column)

        def publish_partition(value: str) -> DataFrame:
            partition_path = StoragePath(
                self.spark, f"{staging_dir}/{partition_column}={value}"
            )
            table = self.table(f"{value}{suffix}")
            return (
                table.adopt(partition_path, data_df.schema)
                if partition_path.exists()
                else table.write(data_df.limit(0))
            )

        try:
            df.write.partitionBy(partition_column).parquet(staging_dir)
            return dict(
                zip(
                    partition_values,
                    run_concurrently(
                        self.spark,
                        *(
                            partial(publish_partition, value)
                            for value in partition_values
                        ),
                    ),
                )
            )
        finally:
            StoragePath(self.spark, staging_dir).remove()

    def save_model(self, name: str, model: Model) -> None:
        """Save a model's fitted parameters as JSON."""
        VersionedFolder(self.spark, self.path(name)).publish(dataclasses.asdict(model))

    def load_model(self, name: str, model_type: type[AnyModel]) -> AnyModel:
        """Load the latest saved version of the named model."""
        return model_type.from_dict(
            VersionedFolder(self.spark, self.path(name)).current().manifest
        )
