"""Jobs that profile, clean and split the acquired properties."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablewright.concurrency import run_concurrently
from tablewright.functions.sql import aliased_columns
from tablewright.operators import profile, splits
from tablewright.operators.cleaning import CleaningModel, fit_cleaning
from tablewright.operators.columns import conform_to_schema, get_fields, nan_to_null
from tablewright.operators.counts import histogram
from tablewright.operators.grouping import count_rows_per_key
from tablewright.operators.outliers import within_bounds_condition
from tablewright.plans.properties.acquire import (
    acquire_properties_column_max,
    get_cached_acquisition,
)
from tablewright.plans.properties.rules import (
    HOME_CLEANING_RULES,
    MEDIAN_FILL_COLUMNS,
    MODE_FILL_COLUMNS,
    PARCEL_KEY,
    REDUNDANT_COLUMNS,
    TARGET,
)
from tablewright.plans.roll.single_units import infer_single_unit_parcels
from tablewright.sources.catalog import PROPERTIES, read_table
from tablewright.sources.outputs import Outputs
from tablewright.workspace import materialize

# The columns retained by cleaning depend on the data. Results use this fixed list, with dropped columns set to null.
PREPARED_COLUMNS = [
    "parcelid",
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "fips",
    "latitude",
    "longitude",
    "lotsizesquarefeet",
    "regionidcity",
    "regionidzip",
    "unitcnt",
    "yearbuilt",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
    "logerror",
    "transactiondate",
    "propertylandusedesc",
]

STAGE_NAMES = ["acquired", "land_use", "outliers", "sparse", "dropped", "imputed"]


def profile_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return null counts and descriptive statistics for each column of the acquired table, before cleaning.

    Writes ``column_types``, ``histograms``, ``rows_per_parcel`` and ``nulls_by_row``.
    """
    outputs = Outputs(spark, output_dir)
    acquired = get_cached_acquisition(outputs, data_dir)

    def write_reports() -> None:
        outputs.deliver_all(
            column_types=profile.column_types(acquired),
            histograms=histogram(acquired),
            rows_per_parcel=count_rows_per_key(acquired, PARCEL_KEY),
            nulls_by_row=profile.nulls_by_row(acquired),
        )

    return run_concurrently(
        spark, lambda: profile.profile_columns(acquired), write_reports
    )[0]


def prepare_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the acquired table to single-unit homes, drop outliers and sparse or redundant data, and impute nulls.

    Writes ``prepared`` with only the retained columns. ``num_columns`` is the number of those columns.
    """
    outputs = Outputs(spark, output_dir)
    acquired = get_cached_acquisition(outputs, data_dir)
    prepared = outputs.deliver("prepared", clean_homes(acquired))
    return conform_to_prepared_schema(prepared, acquired).selectExpr(
        "*", f"{len(prepared.columns)} AS num_columns"
    )


def prepare_single_unit_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the acquired parcels with a recorded or inferred unit count of one, and report every parcel's outcome.

    ``outcome`` is ``kept``, ``not_single``, ``outlier`` or ``sparse``; prepared values are null unless it is
    ``kept``. Writes ``prepared_single_units`` and ``against_land_use``, which counts the parcels gained and
    lost compared with filtering by land use.
    """
    outputs = Outputs(spark, output_dir)
    acquired, unit_flags = run_concurrently(
        spark,
        lambda: get_cached_acquisition(outputs, data_dir),
        lambda: infer_single_unit_parcels(spark, data_dir),
    )
    flag_columns = ["known_single", "single_unit", "land_use_kept"]
    # Force a sort-merge join: both sides grow with the roll, but Spark underestimates the narrow flags table and would broadcast it.
    joined = acquired.join(
        unit_flags.select(PARCEL_KEY, "known_single", "single_unit").hint("merge"),
        PARCEL_KEY,
    )
    flagged = materialize(
        joined.selectExpr(
            "*", f"coalesce({HOME_CLEANING_RULES.keep_where}, false) AS land_use_kept"
        )
    )
    cleaning_model = fit_cleaning(
        flagged,
        replace(HOME_CLEANING_RULES, keep_where="single_unit"),
        ignore=flag_columns,
    )
    diff_counts = aliased_columns(
        gained="count_if(single_unit > land_use_kept)",
        lost="count_if(single_unit < land_use_kept)",
    )
    outputs.deliver_all(
        prepared_single_units=cleaning_model.transform(flagged),
        against_land_use=flagged.agg(*diff_counts),
    )

    prepared_exprs = cleaning_model.stages(flagged)[-1].columns
    outcome_case = f"CASE {cleaning_model.removed_at(flagged)} WHEN 1 THEN 'not_single' WHEN 2 THEN 'outlier' WHEN 3 THEN 'sparse'"
    masked_exprs = {
        name: f"if(outcome = 'kept', {value}, NULL)"
        for name, value in prepared_exprs.items()
        if name != PARCEL_KEY
    }
    with_outcome = flagged.selectExpr("*", f"{outcome_case} ELSE 'kept' END AS outcome")
    schema = get_fields(
        with_outcome, [PARCEL_KEY, *flag_columns, "outcome", *PREPARED_COLUMNS[1:]]
    )
    result = conform_to_schema(
        with_outcome.select(
            PARCEL_KEY, *flag_columns, "outcome", *aliased_columns(**masked_exprs)
        ),
        schema,
    )
    return result.selectExpr(
        "*", f"if(outcome = 'kept', {len(prepared_exprs)}, NULL) AS num_columns"
    )


def columns_with_nulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the columns of the prepared table that still contain nulls after imputation."""
    return profile.columns_with_nulls(
        clean_homes(get_cached_acquisition(Outputs(spark, output_dir), data_dir))
    )


def wrangle_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Build and save a cleaned table from the source tables, and report its shape after each stage.

    This pipeline uses each parcel's maximum log error and also drops ``unitcnt``. An interrupted run
    resumes from the ``acquired_column_max`` cache if it is complete. Writes ``wrangled``, overwriting
    any previous output, and ``columns_with_nulls``.
    """
    outputs = Outputs(spark, output_dir)
    cache = outputs.table("acquired_column_max")
    acquired = cache.read_or_compute(
        lambda: acquire_properties_column_max(spark, data_dir), refresh, data_dir
    )
    cleaning_model = fit_cleaning(
        acquired,
        replace(HOME_CLEANING_RULES, drop_columns=[*REDUNDANT_COLUMNS, "unitcnt"]),
    )
    wrangled = outputs.deliver("wrangled", cleaning_model.transform(acquired))
    outputs.deliver("columns_with_nulls", profile.columns_with_nulls(wrangled))
    return cleaning_model.stage_report(acquired, STAGE_NAMES)


def split_features_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the prepared homes deterministically into training, validation and test sets.

    Writes each split in full, as ``<split>_features`` without the target, and as ``<split>_target``. If the
    target column was dropped as sparse, all target values are null.
    """
    outputs = Outputs(spark, output_dir)
    prepared = outputs.deliver(
        "prepared", clean_homes(get_cached_acquisition(outputs, data_dir))
    )
    if TARGET not in prepared.columns:
        prepared = prepared.selectExpr("*", f"double(NULL) AS {TARGET}")
    split_dfs = outputs.deliver_parts(
        splits.train_validate_test_split(prepared, PARCEL_KEY),
        "split",
        splits.SPLIT_NAMES,
    )
    output_tables = {}
    for name, df in split_dfs.items():
        output_tables[f"{name}_features"], output_tables[f"{name}_target"] = (
            splits.split_features_and_target(df, PARCEL_KEY, TARGET)
        )
    outputs.deliver_all(**output_tables)
    return splits.union_splits(split_dfs).select(PARCEL_KEY, "split", TARGET)


def prepare_properties_train_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean without data leakage: split first, fit on the training set, then transform all three splits.

    Writes ``train``, ``validate`` and ``test`` with the same retained columns.
    """
    outputs = Outputs(spark, output_dir)
    split_df = splits.train_validate_test_split(
        get_cached_acquisition(outputs, data_dir), PARCEL_KEY
    )
    cleaning_model = fit_cleaning(
        splits.select_split(split_df, "train"), HOME_CLEANING_RULES
    )
    cleaned_splits = outputs.deliver_parts(
        cleaning_model.transform(split_df, carry=["split"]), "split", splits.SPLIT_NAMES
    )
    return conform_to_schema(
        splits.union_splits(cleaned_splits),
        get_fields(split_df, [*PREPARED_COLUMNS, "split"]),
    )


def apply_saved_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit outlier bounds and imputation values on the sold homes, save them, and apply them to the full roll.

    Saves the model as ``cleaning`` so it can be reused later with ``prepare_roll``.
    """
    outputs = Outputs(spark, output_dir)
    outputs.save_model(
        "cleaning",
        fit_cleaning(get_cached_acquisition(outputs, data_dir), HOME_CLEANING_RULES),
    )
    return prepare_roll(
        read_table(spark, data_dir, PROPERTIES),
        outputs.load_model("cleaning", CleaningModel),
    )


def prepare_roll(roll: DataFrame, cleaning_model: CleaningModel) -> DataFrame:
    """Impute nulls for all single-unit homes, sold or not, and flag outliers instead of dropping them."""
    homes = nan_to_null(roll.filter(cleaning_model.rules.keep_where))
    return cleaning_model.imputer.transform(homes).selectExpr(
        PARCEL_KEY,
        f"coalesce({within_bounds_condition(cleaning_model.fences)}, false) AS inside_fences",
        *MEDIAN_FILL_COLUMNS,
        *MODE_FILL_COLUMNS,
    )


def clean_homes(acquired: DataFrame) -> DataFrame:
    """Fit the cleaning model on the full acquired table and return the cleaned table."""
    return fit_cleaning(acquired, HOME_CLEANING_RULES).transform(acquired)


def conform_to_prepared_schema(prepared: DataFrame, acquired: DataFrame) -> DataFrame:
    """Select ``PREPARED_COLUMNS`` from a prepared table, filling any dropped columns with nulls."""
    return conform_to_schema(prepared, get_fields(acquired, PREPARED_COLUMNS))
