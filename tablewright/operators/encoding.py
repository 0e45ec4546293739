"""One-hot encoding of categorical columns as 0/1 indicator columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tablewright.functions.sql import quote, quote_all
from tablewright.operators.columns import select_columns
from tablewright.operators.filters import filter_not_null
from tablewright.operators.joins import join_group_stats
from tablewright.workspace import create_constant_table


@dataclass(frozen=True)
class OneHotEncoder:
    """A fitted encoder holding the levels to encode for each column. Missing and unseen values encode as all zeros."""

    levels: dict[str, list[Any]]

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> OneHotEncoder:
        """Restore an encoder from its serialised fields."""
        return cls(**fields)

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the encoded columns and append one ``<column>_<level>`` column per level.

        Spark and Parquet treat column names as case-insensitive, so name collisions are resolved by
        appending underscores. ``${`` is rewritten as ``$_{`` so that a value cannot trigger Spark SQL
        substitution of a config setting or an environment variable.
        """
        used_names = {name.lower() for name in df.columns}
        indicator_exprs = []
        for column_index, column in enumerate(self.levels):
            for level_index, raw_name in enumerate(self._names(column)):
                name = raw_name.replace("${", "$_{")
                while name.lower() in used_names:
                    name += "_"
                used_names.add(name.lower())
                indicator_exprs.append(
                    f"int(_level{column_index} <=> {level_index}) AS {quote(name)}"
                )
        return self._with_indexes(df).selectExpr(
            *quote_all(df.drop(*self.levels).columns), *indicator_exprs
        )

    def long_form(self, df: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Return the indicators in long format with a fixed schema: the ``carry`` columns, ``column_name`` and ``indicator``."""
        names, match_conditions = [], ["false"]
        for column_index, column in enumerate(self.levels):
            match_conditions.append(f"_level{column_index} + {len(names)} <=> _place")
            names += self._names(column)
        exploded_df = self._with_indexes(df).selectExpr(
            "*", f"posexplode(array_repeat(0, {len(names)})) AS (_place, _zero)"
        )
        names_df = create_constant_table(
            df.sparkSession, enumerate(names), "_place int, _name string"
        )
        return join_group_stats(exploded_df, names_df, ["_place"]).selectExpr(
            *quote_all(carry),
            "_name AS column_name",
            f"int({' OR '.join(match_conditions)}) AS indicator",
        )

    def with_active_indicator(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the name of the column's indicator that is 1 in each row, or null if none is or the column is not encoded."""
        if column not in self.levels:
            return df.selectExpr("*", f"string(NULL) AS {quote(name)}")
        return self._joined(df, column, self._names(column), f"{quote(name)} string")

    def _names(self, column: str) -> list[str]:
        return [f"{column}_{level}" for level in self.levels[column]]

    def _with_indexes(self, df: DataFrame) -> DataFrame:
        """Add each encoded column's level index, so that all of its indicators come from a single lookup."""
        for column_index, (column, levels) in enumerate(self.levels.items()):
            df = self._joined(
                df, column, range(len(levels)), f"_level{column_index} int"
            )
        return df

    def _joined(
        self, df: DataFrame, column: str, lookup_values: Sequence, field_ddl: str
    ) -> DataFrame:
        levels = self.levels[column]
        data_type = df.schema[column].dataType
        # A saved encoder stores dates and decimals as strings, so cast levels back to the column's type.
        stored_type = (
            "string"
            if levels and isinstance(levels[0], str)
            else data_type.simpleString()
        )
        lookup_df = create_constant_table(
            df.sparkSession,
            zip(levels, lookup_values),
            f"{quote(column)} {stored_type}, {field_ddl}",
        )
        return join_group_stats(
            df,
            lookup_df.withColumn(column, lookup_df[quote(column)].cast(data_type)),
            [column],
            "left",
        )


def fit_one_hot(
    df: DataFrame, columns: Sequence[str], drop_first: bool = True
) -> OneHotEncoder:
    """Fit an encoder on each column's sorted distinct levels. The first is redundant and dropped by default.

    Each level becomes an output column, so the encoder is about the size of the encoded table's schema.
    """
    levels = {}
    for column in columns:
        distinct_levels = sorted(
            level
            for (level,) in select_columns(filter_not_null(df, [column]), [column])
            .distinct()
            .collect()
        )
        levels[column] = distinct_levels[1:] if drop_first else distinct_levels
    return OneHotEncoder(levels)
