"""Select, rename and reshape columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from tablewright.functions.missing import as_double, is_floating_point, value_of
from tablewright.functions.sql import (
    array_of,
    to_column_map,
    lookup,
    aliased_columns,
    quote,
    quote_all,
)

ROW_KEY_METADATA_KEY = "row_key"


def get_fields(df: DataFrame, columns: Iterable[str]) -> list[StructField]:
    """Return the schema fields of the named columns, raising ``KeyError`` for unknown names."""
    columns = list(columns)
    fields_by_name = {field.name: field for field in df.schema}
    unknown_cols = [name for name in columns if name not in fields_by_name]
    if unknown_cols:
        raise KeyError(f"no such columns: {unknown_cols}")
    return [fields_by_name[name] for name in columns]


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*quote_all(field.name for field in get_fields(df, columns)))


def remove_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, this raises ``KeyError`` for unknown names."""
    return df.drop(*(field.name for field in get_fields(df, columns)))


def drop_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Drop every column whose name ends with the suffix."""
    return df.drop(*(name for name in df.columns if name.endswith(suffix)))


def rename_columns(
    df: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Rename all columns by position, or a subset using a mapping from old to new names."""
    if isinstance(names, Mapping):
        get_fields(df, names)
        names = [names.get(name, name) for name in df.columns]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names were given for {len(df.columns)} columns")
    return df.toDF(*names)


def set_row_key(df: DataFrame, key: str) -> DataFrame:
    """Mark a column as the row key and move it to the front.

    The flag is stored in column metadata and is preserved across transforms. A row key is passed through
    but not treated as data: it is excluded from profiling, outlier scoring and row completeness.
    """
    reordered_df = select_columns(
        df, [key, *(name for name in df.columns if name != key)]
    )
    return reordered_df.withMetadata(
        key, {**df.schema[key].metadata, ROW_KEY_METADATA_KEY: True}
    )


def data_columns(df: DataFrame) -> list[str]:
    """Return the names of all columns except the row key."""
    return [
        field.name
        for field in df.schema
        if not field.metadata.get(ROW_KEY_METADATA_KEY)
    ]


def is_numeric(field: StructField) -> bool:
    """Return whether the field has a numeric type. Strings that look like numbers are categorical."""
    return isinstance(field.dataType, NumericType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric data columns."""
    return [
        field.name for field in get_fields(df, data_columns(df)) if is_numeric(field)
    ]


def categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-numeric data columns."""
    return [
        field.name
        for field in get_fields(df, data_columns(df))
        if not is_numeric(field)
    ]


def split_by_type(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split the columns into a numeric and a categorical DataFrame, each including the key."""
    keyed_df = set_row_key(df, key)
    return (
        select_columns(keyed_df, [key, *numeric_columns(keyed_df)]),
        select_columns(keyed_df, [key, *categorical_columns(keyed_df)]),
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    return df.withColumns(
        to_column_map(
            {
                field.name: value_of(field)
                for field in df.schema
                if is_floating_point(field)
            }
        )
    )


def conform_to_schema(df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Select and cast data-dependent columns to match a fixed schema, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def build_cast_expr(field: StructField) -> str:
        expr = quote(field.name) if field.name in source_types else "NULL"
        return (
            expr
            if source_types.get(field.name) == field.dataType
            else f"CAST({expr} AS {field.dataType.simpleString()})"
        )

    return df.select(
        *aliased_columns(**{field.name: build_cast_expr(field) for field in schema})
    )


def unpivot_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    carry: Sequence[str] = (),
    only: Collection[int] | None = None,
) -> DataFrame:
    """Unpivot numeric columns into ``column_index`` and ``value`` rows, dropping missing values.

    Grouping by ``column_index`` then aggregates any number of columns in a single scan. ``carry``
    lists columns to pass through, and ``only`` restricts the scan to the given column indexes.
    """
    value_exprs = [
        as_double(name) if only is None or index in only else "NULL"
        for index, name in enumerate(columns)
    ]
    unpivot_expr = f"posexplode({array_of(value_exprs or ['double(NULL)'])}) AS (column_index, value)"
    return df.selectExpr(*quote_all(carry), unpivot_expr).filter("value IS NOT NULL")


def resolve_column_names(
    df: DataFrame, columns: Sequence[str], name: str = "column_name"
) -> DataFrame:
    """Replace ``column_index`` in an unpivoted result with the column name, as the first column."""
    return df.select(
        *aliased_columns(**{name: lookup(columns, "column_index", "string")}), "*"
    ).drop("column_index")
