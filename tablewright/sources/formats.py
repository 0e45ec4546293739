"""File formats that round-trip a table losslessly."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tablewright.functions.sql import to_column_map, literal, quote
from tablewright.sources.csv import CSV_OPTIONS


class TableFormat(Protocol):
    """Interface for reading and writing a table as files in a directory."""

    def write(self, df: DataFrame, folder: str) -> None:
        """Write the table to a new directory."""

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read the table using the schema it was written with."""


class Parquet(TableFormat):
    """Parquet table format."""

    def write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(folder)


class LosslessCsv(TableFormat):
    """CSV format with headers that distinguishes nulls, empty strings and all other strings.

    The few characters that are unsafe in CSV are percent-encoded. Every row is therefore a single
    line, which keeps large files splittable, and no string can collide with the null marker.
    """

    OPTIONS = {
        **CSV_OPTIONS,
        "nullValue": "\\N",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
    }
    ENCODINGS = (
        ("%", "%25"),
        ("\\", "%5C"),
        ("\n", "%0A"),
        ("\r", "%0D"),
        ("\0", "%00"),
    )

    def write(self, df: DataFrame, folder: str) -> None:
        _replace_in_text(df, self.ENCODINGS).write.options(**self.OPTIONS).csv(folder)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        encoded_df = spark.read.schema(schema).options(**self.OPTIONS).csv(folder)
        return _replace_in_text(
            encoded_df,
            [(code, character) for character, code in reversed(self.ENCODINGS)],
        )


def _replace_in_text(
    df: DataFrame, replacements: Iterable[tuple[str, str]]
) -> DataFrame:
    string_exprs = {
        field.name: quote(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    for old, new in replacements:
        string_exprs = {
            name: f"replace({expr}, {literal(old)}, {literal(new)})"
            for name, expr in string_exprs.items()
        }
    return df.withColumns(to_column_map(string_exprs))
