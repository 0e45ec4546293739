"""Standalone cleaning and feature engineering jobs on the full properties table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.missing import count_non_missing
from tablewright.functions.sql import literal
from tablewright.operators import counts, missing, outliers, scaling, sketches, splits
from tablewright.operators.columns import conform_to_schema, nan_to_null
from tablewright.plans.properties.rules import (
    FLOOR_AREA,
    LOCATION,
    MEDIAN_FILL_COLUMNS,
    MODE_FILL_COLUMNS,
    OUTLIER_COLUMNS,
    PARCEL_KEY,
    ROOM_BINS,
)
from tablewright.sources.catalog import (
    PROPERTIES,
    read_with_inferred_schema,
    read_table,
)
from tablewright.sources.outputs import Outputs

# The source row number, plus near-duplicates of the bathroom count and floor area columns.
DUPLICATE_COLUMNS = ("id", "calculatedbathnbr", "finishedsquarefeet12", "fullbathcnt")
KEY_NUMERIC_COLUMNS = [
    *OUTLIER_COLUMNS,
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
    "yearbuilt",
]
MEAN_FILL_COLUMNS = [FLOOR_AREA, "lotsizesquarefeet", "taxamount", "yearbuilt"]
CONSTANT_FILL_COLUMNS = [
    "unitcnt",
    "lotsizesquarefeet",
    "propertyzoningdesc",
    "propertycountylandusecode",
]


def _read_parcel_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return read_table(spark, data_dir, PROPERTIES).select(PARCEL_KEY, *columns)


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns that are less than 50% populated."""
    return nan_to_null(
        missing.drop_sparse_columns(read_table(spark, data_dir, PROPERTIES))
    )


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows that are at least 75% populated and add their missing-value counts."""
    return nan_to_null(
        missing.with_missing_counts(
            missing.drop_sparse_rows(read_table(spark, data_dir, PROPERTIES))
        )
    )


def handle_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop sparse columns, then drop rows that are sparse across the remaining columns.

    Writes ``dense``, which contains only the retained columns. In the returned DataFrame, dropped
    columns are all null and ``num_columns`` is the number of retained columns.
    """
    properties_df = read_table(spark, data_dir, PROPERTIES)
    dense_df = Outputs(spark, output_dir).deliver(
        "dense", nan_to_null(missing.handle_missing_values(properties_df))
    )
    return conform_to_schema(dense_df, properties_df.schema).selectExpr(
        "*", f"{len(dense_df.columns)} AS num_columns"
    )


def data_prep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    remove: Sequence[str] = DUPLICATE_COLUMNS,
    column_share: float = 0.6,
    row_share: float = 0.75,
) -> DataFrame:
    """Drop the given columns, then sparse columns and rows; return each parcel's non-null count and retained columns.

    Writes ``dense``, which contains only the retained columns and rows.
    """
    cleaned_df = missing.data_prep(
        read_with_inferred_schema(spark, data_dir, PROPERTIES),
        remove,
        column_share,
        row_share,
    )
    dense_df = Outputs(spark, output_dir).deliver("dense", nan_to_null(cleaned_df))
    return dense_df.selectExpr(
        PARCEL_KEY,
        f"{count_non_missing(dense_df.schema)} AS num_values",
        f"{literal(','.join(dense_df.columns))} AS kept_columns",
    )


def impute_median(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MEDIAN_FILL_COLUMNS
) -> DataFrame:
    """Impute missing values with the exact column median (default columns: lot size, assessed values and tax)."""
    return missing.impute(
        _read_parcel_columns(spark, data_dir, columns), "median", columns
    )


def impute_most_frequent(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MODE_FILL_COLUMNS
) -> DataFrame:
    """Impute missing values with the column mode (default columns: city, ZIP code and year built)."""
    return missing.impute(
        _read_parcel_columns(spark, data_dir, columns), "most_frequent", columns
    )


def impute_mean(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MEAN_FILL_COLUMNS
) -> DataFrame:
    """Impute missing values with the column mean (default columns: floor area, lot size, tax and year built)."""
    return missing.impute(
        _read_parcel_columns(spark, data_dir, columns), "mean", columns
    )


def impute_constant(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CONSTANT_FILL_COLUMNS
) -> DataFrame:
    """Impute numbers with 0 and strings with a placeholder (default columns: units, lot size, zoning and land use)."""
    return missing.impute(
        _read_parcel_columns(spark, data_dir, columns), "constant", columns
    )


def iqr_bounds(
    spark: SparkSession, data_dir: str, k: float = outliers.IQR_MULTIPLIER
) -> DataFrame:
    """Return the IQR bounds and outlier counts for each numeric column."""
    properties_df = read_table(spark, data_dir, PROPERTIES)
    return outliers.iqr_bounds_report(
        properties_df, outliers.fit_iqr_bounds(properties_df, k=k)
    )


def outlier_summary(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = KEY_NUMERIC_COLUMNS
) -> DataFrame:
    """Summarize how far the outliers in each of the given columns fall outside the IQR bounds."""
    return outliers.outlier_summary(read_table(spark, data_dir, PROPERTIES), columns)


def add_upper_outlier_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = KEY_NUMERIC_COLUMNS
) -> DataFrame:
    """Return the given columns for each parcel, with each value's distance above the upper IQR bound."""
    return outliers.add_outlier_distances(
        nan_to_null(_read_parcel_columns(spark, data_dir, columns)), columns, ["upper"]
    )


def add_lower_outlier_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = KEY_NUMERIC_COLUMNS
) -> DataFrame:
    """Return the given columns for each parcel, with each value's distance below the lower IQR bound."""
    return outliers.add_outlier_distances(
        nan_to_null(_read_parcel_columns(spark, data_dir, columns)), columns, ["lower"]
    )


def remove_outliers(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    k: float = outliers.IQR_MULTIPLIER,
) -> DataFrame:
    """Filter out parcels with outliers, one column at a time (default columns: room counts and floor area)."""
    return outliers.remove_outliers(
        _read_parcel_columns(spark, data_dir, columns), columns, k
    )


def approx_remove_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove outliers using approximate quartiles; return the bounds and retained row count for each pass.

    Writes ``kept``, the parcels that are within bounds on all three columns.
    """
    properties_df = read_table(spark, data_dir, PROPERTIES)
    bounds = outliers.fit_iqr_bounds_sequentially(
        properties_df, OUTLIER_COLUMNS, quantiles=sketches.approx_column_quantiles
    )
    Outputs(spark, output_dir).deliver(
        "kept",
        nan_to_null(properties_df.filter(outliers.within_bounds_condition(bounds))),
    )
    return outliers.outlier_removal_report(properties_df, bounds)


def cut_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each parcel's bathroom and bedroom counts."""
    parcels_df = nan_to_null(
        _read_parcel_columns(spark, data_dir, ["bathroomcnt", "bedroomcnt"])
    )
    for bin_column, (column, edges) in ROOM_BINS.items():
        parcels_df = counts.cut(parcels_df, column, edges, bin_column)
    return parcels_df


def min_max_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the parcels and min-max scale floor area, lot size, assessed value and tax, fitting on the training set.

    Writes the scaled ``train``, ``validate`` and ``test`` splits, each with the parcel key.
    """
    columns = [FLOOR_AREA, "lotsizesquarefeet", "taxvaluedollarcnt", "taxamount"]
    split_df = splits.train_validate_test_split(
        _read_parcel_columns(spark, data_dir, columns), PARCEL_KEY
    )
    scaled_df = scaling.fit_min_max(
        splits.select_split(split_df, "train"), columns
    ).transform(split_df)
    scaled_splits = Outputs(spark, output_dir).deliver_parts(
        scaled_df, "split", splits.SPLIT_NAMES
    )
    return splits.union_splits(scaled_splits).select(PARCEL_KEY, "split", *columns)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each parcel's coordinates, floor area, year built and assessed value to z-scores."""
    columns = [*LOCATION, FLOOR_AREA, "yearbuilt", "taxvaluedollarcnt"]
    parcels_df = _read_parcel_columns(spark, data_dir, columns)
    return scaling.fit_standard(parcels_df, columns).transform(parcels_df)
