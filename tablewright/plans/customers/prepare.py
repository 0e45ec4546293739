"""Profiling and preprocessing jobs for the customers table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright.concurrency import run_concurrently
from tablewright.functions.sql import all_of, aliased_columns
from tablewright.operators import counts, missing, ordering, outliers, profile, splits
from tablewright.operators.columns import drop_by_suffix, set_row_key
from tablewright.operators.encoding import fit_one_hot
from tablewright.operators.scaling import Scaler, fit_min_max
from tablewright.sources.catalog import CUSTOMERS, read_table
from tablewright.sources.outputs import Outputs
from tablewright.workspace import materialize

CUSTOMER_KEY = "customer_id"
NUMERIC_FEATURES = ["age", "annual_income", "spending_score"]


class PreparedCustomers(NamedTuple):
    """The cleaned customers with a ``split`` column, and the scaler fitted on the training set."""

    rows: DataFrame
    scaler: Scaler


def keyed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers table and set ``customer_id`` as its row key."""
    return set_row_key(read_table(spark, data_dir, CUSTOMERS), CUSTOMER_KEY)


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` customers in key order."""
    return ordering.head(read_table(spark, data_dir, CUSTOMERS), CUSTOMER_KEY, n)


def summarize_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return counts, descriptive statistics, value counts and both missing-value profiles in one table.

    Writes ``column_types``, ``first_rows`` and ``histograms``.
    """
    customers_df = keyed_customers(spark, data_dir)

    def write_reports() -> None:
        Outputs(spark, output_dir).deliver_all(
            column_types=profile.column_types(customers_df),
            first_rows=ordering.head(customers_df, CUSTOMER_KEY, 3),
            histograms=counts.histogram(customers_df),
        )

    return run_concurrently(
        spark, lambda: profile.summarize(customers_df), write_reports
    )[0]


def outlier_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with each numeric feature's distance beyond its upper and lower IQR bounds."""
    return outliers.add_outlier_distances(keyed_customers(spark, data_dir))


def unremarkable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no value outside the IQR bounds. Unlike outlier removal, this keeps rows with nulls."""
    scored_df = outlier_distances(spark, data_dir)
    distance_cols = [
        name for name in scored_df.columns if name.endswith(outliers.DISTANCE_SUFFIX)
    ]
    inliers_df = scored_df.filter(
        all_of(f"coalesce({name}, 0) = 0" for name in distance_cols)
    )
    return drop_by_suffix(inliers_df, outliers.DISTANCE_SUFFIX)


def train_validate_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the customers deterministically into 56% train, 24% validate and 20% test, and write each split."""
    split_df = splits.train_validate_test_split(
        keyed_customers(spark, data_dir), CUSTOMER_KEY
    )
    return splits.union_splits(
        Outputs(spark, output_dir).deliver_parts(split_df, "split", splits.SPLIT_NAMES)
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode gender, dropping the first level, and return the indicators in long format.

    Writes ``encoded``, the customers with gender replaced by one 0/1 column per encoded level.
    """
    customers_df = keyed_customers(spark, data_dir)
    encoder = fit_one_hot(customers_df, ["gender"])
    Outputs(spark, output_dir).deliver("encoded", encoder.transform(customers_df))
    return encoder.long_form(customers_df, [CUSTOMER_KEY])


def prepare_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop sparse data and outliers, split, then encode gender and scale features, fitting on the training set.

    Writes ``train``, ``validate`` and ``test`` with the same indicator columns, each split's scaled
    features as ``<split>_scaled``, and ``set_sizes``.
    """
    prepared_df, scaler = prepare(keyed_customers(spark, data_dir))
    encoder = fit_one_hot(
        splits.select_split(prepared_df, "train"),
        [name for name in ["gender"] if name in prepared_df.columns],
    )
    scaled_df = scaler.transform(prepared_df).select(
        CUSTOMER_KEY, "split", *scaler.offsets
    )
    output_store = Outputs(spark, output_dir)
    run_concurrently(
        spark,
        lambda: output_store.deliver_parts(
            encoder.transform(prepared_df), "split", splits.SPLIT_NAMES
        ),
        lambda: output_store.deliver_parts(
            scaled_df, "split", splits.SPLIT_NAMES, suffix="_scaled"
        ),
        lambda: output_store.deliver("set_sizes", splits.set_sizes(prepared_df)),
    )
    scaled_exprs = {
        name: scaler.scaled(name) if name in prepared_df.columns else "double(NULL)"
        for name in NUMERIC_FEATURES
    }
    encoded_df = encoder.with_active_indicator(prepared_df, "gender", "gender_column")
    return encoded_df.select(
        CUSTOMER_KEY, "split", "gender_column", *aliased_columns(**scaled_exprs)
    )


def prepare(customers_df: DataFrame) -> PreparedCustomers:
    """Clean and split customers that have a row key. Later steps skip any column dropped as too sparse."""
    cleaned_df = missing.handle_missing_values(customers_df)
    features = [name for name in NUMERIC_FEATURES if name in cleaned_df.columns]
    split_df = materialize(
        splits.train_validate_test_split(
            outliers.remove_outliers(cleaned_df, features), CUSTOMER_KEY
        )
    )
    return PreparedCustomers(
        split_df, fit_min_max(splits.select_split(split_df, "train"), features)
    )
