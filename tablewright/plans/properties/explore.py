"""Exploratory analysis of the drivers of log error, using the training set of the prepared homes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.concurrency import run_concurrently
from tablewright.functions.bins import interval_label
from tablewright.functions.sql import (
    array_of,
    double,
    literal,
    aliased_columns,
    struct_of,
)
from tablewright.operators import charts, cohorts, counts
from tablewright.operators.clustering.kmeans import fit_kmeans
from tablewright.operators.correlation import correlate
from tablewright.operators.filters import filter_not_null
from tablewright.operators.regression import fit_linear
from tablewright.operators.scaling import fit_standard
from tablewright.operators.splits import (
    select_split,
    set_sizes,
    train_validate_test_split,
)
from tablewright.plans.properties.acquire import get_cached_acquisition
from tablewright.plans.properties.prepare import (
    PREPARED_COLUMNS,
    clean_homes,
    conform_to_prepared_schema,
)
from tablewright.plans.properties.rules import (
    COMPARISONS,
    FLOOR_AREA,
    LOCATION,
    MEDIAN_FILL_COLUMNS,
    OUTLIER_COLUMNS,
    PARCEL_KEY,
    ROOM_BINS,
    SMALL_HOME_SQUARE_FEET,
    TARGET,
)
from tablewright.sources.outputs import Outputs
from tablewright.workspace import materialize, temporary_copy

CLUSTER_FEATURES = [*LOCATION, FLOOR_AREA, "yearbuilt"]
CORRELATION_COLUMNS = [*OUTLIER_COLUMNS, *LOCATION, "yearbuilt", *MEDIAN_FILL_COLUMNS]
REGRESSION_FEATURES = ["taxamount", FLOOR_AREA, "bathroomcnt", "bedroomcnt"]
_COMPARISON_COLUMNS = [
    PARCEL_KEY,
    TARGET,
    *(comparison.column for comparison in COMPARISONS),
]


def explore_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Acquire, prepare and split the data, then test whether log error differs by county, bathrooms and bedrooms.

    Reuses the acquisition cache in the output directory if it is complete. Writes ``set_sizes``.
    """
    outputs = Outputs(spark, output_dir)
    split_df = _prepare_and_split_homes(outputs, data_dir, _COMPARISON_COLUMNS)
    test_results, _ = run_concurrently(
        spark,
        lambda: cohorts.compare_cohorts(
            select_split(split_df, "train"), TARGET, COMPARISONS
        ),
        lambda: outputs.deliver("set_sizes", set_sizes(split_df)),
    )
    return test_results


def explore_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return histogram data for every column of the training set."""
    split_df = _prepare_and_split_homes(
        Outputs(spark, output_dir), data_dir, PREPARED_COLUMNS
    )
    return counts.distributions(select_split(split_df, "train"))


def explore_boxplots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return box plot statistics of log error in the training set by county, bathroom bin and bedroom bin."""
    train = select_split(
        _prepare_and_split_homes(
            Outputs(spark, output_dir), data_dir, _COMPARISON_COLUMNS
        ),
        "train",
    )
    labels = {
        "fips": "string(fips)",
        **{chart: interval_label(*bins) for chart, bins in ROOM_BINS.items()},
    }
    groups_expr = array_of(
        struct_of(chart=literal(chart), label=label) for chart, label in labels.items()
    )
    return charts.boxplot_stats(
        train.selectExpr(f"inline({groups_expr})", TARGET), ["chart", "label"], TARGET
    )


def explore_tax_by_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a 2D histogram of log error against tax amount in the training set, by size group and county."""
    columns = [PARCEL_KEY, TARGET, FLOOR_AREA, "fips", "taxamount"]
    split_df = _prepare_and_split_homes(Outputs(spark, output_dir), data_dir, columns)
    size_group = (
        f"if({FLOOR_AREA} <= {SMALL_HOME_SQUARE_FEET}, 'small', 'large') AS size_group"
    )
    train = select_split(split_df, "train").selectExpr("*", size_group)
    grid_counts, (mean_area,) = run_concurrently(
        spark,
        lambda: charts.scatter_density(
            train, ["taxamount"], TARGET, by=["size_group", "fips"]
        ),
        split_df.selectExpr(f"avg({FLOOR_AREA})").first,
    )
    return grid_counts.selectExpr(
        "size_group",
        "fips",
        "x_bin",
        "y_bin",
        "num_rows",
        f"{double(mean_area)} AS mean_square_feet",
    )


def cluster_error_tests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Cluster the training homes by location, size and age, then run one-vs-rest Welch's t-tests on log error.

    Writes ``train_clusters``, the training set with each parcel's cluster assignment.
    """
    outputs = Outputs(spark, output_dir)
    train = select_split(
        _prepare_and_split_homes(outputs, data_dir, PREPARED_COLUMNS), "train"
    )
    homes = filter_not_null(train, [TARGET, *CLUSTER_FEATURES])
    clustering = fit_kmeans(
        homes, CLUSTER_FEATURES, k, fit_standard(homes, CLUSTER_FEATURES)
    )
    clustered = outputs.deliver("train_clusters", clustering.model.predict(train))
    test_results = cohorts.welch_against_rest(clustered, "cluster", TARGET).drop(
        "means_differ"
    )
    return test_results.selectExpr(
        "cluster",
        f"{clustering.num_rows}L AS total_rows",
        f"{clustering.model.own_centre()} AS centre",
        *test_results.columns[1:],
    )


def correlate_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = CORRELATION_COLUMNS,
) -> DataFrame:
    """Return pairwise linear and rank correlations among log error and ``columns`` in the training set."""
    split_df = _prepare_and_split_homes(
        Outputs(spark, output_dir), data_dir, [PARCEL_KEY, TARGET, *columns]
    )
    with temporary_copy(
        filter_not_null(select_split(split_df, "train"), [TARGET])
    ) as train:
        return correlate(train, PARCEL_KEY, [TARGET, *columns])


def regress_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = REGRESSION_FEATURES,
) -> DataFrame:
    """Regress log error on tax, size, rooms and county to estimate each effect while controlling for the others.

    The model is fitted on the training set. Each term's row also includes the model's RMSE on the validation
    and test sets, and the RMSE of a baseline that predicts the training mean.
    """
    required_columns = [TARGET, "fips", *columns]
    split_df = filter_not_null(
        _prepare_and_split_homes(
            Outputs(spark, output_dir), data_dir, [PARCEL_KEY, *required_columns]
        ),
        required_columns,
    )
    fit = fit_linear(select_split(split_df, "train"), TARGET, columns, "fips")
    prediction_exprs = {
        "rmse": "prediction",
        "baseline_rmse": double(fit.solution and fit.target_mean),
    }
    rmse_exprs = {
        f"{name}_{metric}": f"sqrt(avg(if(split = '{name}', pow({TARGET} - {prediction}, 2), NULL)))"
        for metric, prediction in prediction_exprs.items()
        for name in ("validate", "test")
    }
    metrics = fit.predict(split_df).agg(*aliased_columns(**rmse_exprs)).first().asDict()
    return fit.terms().select(
        "*",
        *aliased_columns(
            train_rows=f"{fit.num_rows}L",
            **{name: double(value) for name, value in metrics.items()},
        ),
    )


def _prepare_and_split_homes(
    outputs: Outputs, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Return the prepared homes with a ``split`` column.

    The sparse-row filter reads every column, so the requested columns are materialised once and
    later passes scan only those.
    """
    acquired = get_cached_acquisition(outputs, data_dir)
    prepared = materialize(
        conform_to_prepared_schema(clean_homes(acquired), acquired).select(*columns)
    )
    return train_validate_test_split(prepared, PARCEL_KEY)
