"""A cleaning pipeline that is fitted on one DataFrame and can be applied to any other."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from tablewright.functions.missing import value_of
from tablewright.functions.sql import (
    sum_of,
    all_of,
    literal,
    aliased_columns,
    quote_all,
    struct_of,
)
from tablewright.operators.columns import data_columns, get_fields
from tablewright.operators.grouping import aggregate_to_rows
from tablewright.operators.missing import (
    MIN_COLUMN_NON_NULL_FRACTION,
    MIN_ROW_NON_NULL_FRACTION,
    Imputer,
    fit_imputer,
    handle_missing_values,
    dense_row_condition,
)
from tablewright.operators.outliers import (
    IQR_MULTIPLIER,
    IqrBounds,
    fit_iqr_bounds_sequentially,
    within_bounds_condition,
)


@dataclass(frozen=True)
class CleaningRules:
    """Configuration of the cleaning steps, listed in the order they are applied.

    Attributes:
        keep_where: SQL predicate that filters the input rows before any other step.
        outlier_columns: columns used to filter out outlier rows, applied sequentially.
        fence_multiple: IQR multiplier that sets the distance from the quartiles to the outlier bounds.
        column_share: minimum fraction of non-null values required to keep a column.
        row_share: minimum fraction of the remaining columns that must be non-null to keep a row.
        drop_columns: columns to drop next, unless they were already dropped as sparse.
        fill_columns: columns to impute, keyed by strategy. Dropped columns are skipped.
    """

    keep_where: str = "true"
    outlier_columns: Sequence[str] = ()
    fence_multiple: float = IQR_MULTIPLIER
    column_share: float = MIN_COLUMN_NON_NULL_FRACTION
    row_share: float = MIN_ROW_NON_NULL_FRACTION
    drop_columns: Sequence[str] = ()
    fill_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)


class CleaningStage(NamedTuple):
    """One cleaning step: its filter condition and its output column expressions."""

    condition: str
    columns: dict[str, str]


@dataclass(frozen=True)
class CleaningModel:
    """Cleaning rules and their fitted parameters."""

    rules: CleaningRules
    fences: list[IqrBounds]
    dense_columns: list[str]
    imputer: Imputer

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> CleaningModel:
        """Deserialise a saved cleaning model."""
        return cls(
            CleaningRules(**fields["rules"]),
            [IqrBounds.from_dict(bounds) for bounds in fields["fences"]],
            fields["dense_columns"],
            Imputer.from_dict(fields["imputer"]),
        )

    def stages(self, df: DataFrame) -> list[CleaningStage]:
        """Return the stages: input, row filter, outlier removal, sparse data removal, column drops and imputation."""
        all_columns = {column.name: value_of(column) for column in df.schema}
        dense_fields = get_fields(df, self.dense_columns)
        data_column_names = set(data_columns(df))
        output_fields = [
            column
            for column in dense_fields
            if column.name not in self.rules.drop_columns
        ]
        return [
            CleaningStage("true", all_columns),
            CleaningStage(self.rules.keep_where, all_columns),
            CleaningStage(within_bounds_condition(self.fences), all_columns),
            CleaningStage(
                dense_row_condition(
                    [
                        column
                        for column in dense_fields
                        if column.name in data_column_names
                    ],
                    self.rules.row_share,
                ),
                {column.name: value_of(column) for column in dense_fields},
            ),
            CleaningStage(
                "true", {column.name: value_of(column) for column in output_fields}
            ),
            CleaningStage(
                "true",
                {column.name: self.imputer.filled(column) for column in output_fields},
            ),
        ]

    def transform(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Clean ``df`` with a single filter and projection. ``carry`` lists extra columns to pass through."""
        stages = self.stages(df)
        filtered_df = df.filter(all_of(stage.condition for stage in stages))
        return filtered_df.select(
            *aliased_columns(**stages[-1].columns), *quote_all(carry)
        )

    def removed_at(self, df: DataFrame) -> str:
        """Return a SQL expression for the index of the stage that drops a row, or the stage count if none does."""
        stages = self.stages(df)
        when_clauses = " ".join(
            f"WHEN ({stage.condition}) IS NOT TRUE THEN {n}"
            for n, stage in enumerate(stages)
        )
        return f"CASE {when_clauses} ELSE {len(stages)} END"

    def stage_report(self, df: DataFrame, stage_names: Sequence[str]) -> DataFrame:
        """Report the shape, null count and column names after each stage, using a single scan."""
        stages = self.stages(df)
        null_counts = {
            f"gaps_{n}": sum_of(
                [f"int({value} IS NULL)" for value in stage.columns.values()]
            )
            for n, stage in enumerate(stages)
        }
        row_stats_df = df.select(
            *aliased_columns(removed_at=self.removed_at(df), **null_counts)
        )
        stage_structs = [
            struct_of(
                stage_no=str(n),
                stage=literal(name),
                num_rows=f"count_if(removed_at > {n})",
                num_columns=str(len(stage.columns)),
                null_cells=f"coalesce(sum(if(removed_at > {n}, gaps_{n}, 0)), 0)",
                column_names=literal(",".join(sorted(stage.columns))),
            )
            for n, (name, stage) in enumerate(zip(stage_names, stages, strict=True))
        ]
        return aggregate_to_rows(row_stats_df, stage_structs)


def fit_cleaning(
    df: DataFrame, rules: CleaningRules, ignore: Sequence[str] = ()
) -> CleaningModel:
    """Fit the outlier bounds, dense columns and fill values, each on the output of the preceding steps.

    The input is scanned several times, so it should be materialised. ``ignore`` lists non-data columns
    that the row filter may reference but that are excluded from fitting.
    """
    filtered_df = df.filter(rules.keep_where).drop(*ignore)
    bounds = fit_iqr_bounds_sequentially(
        filtered_df, rules.outlier_columns, rules.fence_multiple
    )
    dense_df = handle_missing_values(
        filtered_df.filter(within_bounds_condition(bounds)),
        rules.column_share,
        rules.row_share,
    )
    remaining_columns = set(dense_df.columns) - set(rules.drop_columns)
    columns_by_strategy = {
        strategy: [name for name in columns if name in remaining_columns]
        for strategy, columns in rules.fill_columns.items()
    }
    return CleaningModel(
        rules, bounds, dense_df.columns, fit_imputer(dense_df, columns_by_strategy)
    )
