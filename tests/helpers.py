"""Test helpers for comparing results against DuckDB, pandas and a reference k-means implementation."""

from __future__ import annotations

import math
import os
import re

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tablewright.sources import catalog

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR"}


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding errors cannot misalign two results."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9g}") if isinstance(value, float) else -math.inf
        for value in row
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, preserving their order."""
    return [row[name] for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual, expected = (
        data if isinstance(data, list) else rows(data) for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
            )
            assert a == b or is_close, f"{a!r} instead of {b!r} in {actual_row}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running ``sql`` in DuckDB on the same tables."""
    with duckdb.connect() as connection:
        for name in {
            file.removesuffix(".parquet") for file in os.listdir(data_dir)
        } & set(re.findall(r"\w+", sql)):
            path = catalog.table_path(data_dir, name)
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{file_pattern}'")
        expected = connection.sql(sql)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(data_type, data_type.upper()))
            for name, data_type in result.dtypes
        ]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types))), (
            actual_schema,
            expected.types,
        )
        assert_same_rows(result, expected.fetchall())


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read a source table with pandas, bypassing Spark."""
    return pd.read_parquet(catalog.table_path(data_dir, name))


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def standardise_columns(features: pd.DataFrame) -> pd.DataFrame:
    """Scale each column to mean 0 and population standard deviation 1, ignoring nulls. Constant columns become 0."""
    return (features - features.mean()) / features.std(ddof=0).replace(0, 1)


def squared_distances(points, centroids) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    return (
        (np.asarray(points, float)[:, None] - np.array(list(centroids), float)[None])
        ** 2
    ).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, max_iterations: int = 300
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm from the given centroids and return the final centroids, assignments and iteration count."""
    centroids = np.array(centroids, float)
    previous_assignments = None
    for iteration in range(1, max_iterations + 1):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
        if np.array_equal(assignments, previous_assignments):
            break
        previous_assignments = assignments
    return centroids, assignments, iteration


def best_inertia(points, k: int, num_runs: int = 10) -> float:
    """Return the lowest inertia over ``num_runs`` reference k-means++ runs."""
    points = np.asarray(points, float)
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(num_runs):
        centroids = [points[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (weights := squared_distances(points, centroids).min(axis=1)).any()
        ):
            centroids.append(points[rng.choice(len(points), p=weights / weights.sum())])
        inertias.append(
            squared_distances(points, run_lloyd_kmeans(points, centroids)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def inertia_of_labels(points, labels, slack: float = 0.1) -> float:
    """Return the inertia around the cluster means, asserting that no point is closer to another mean by over ``slack``."""
    points, (_, assignments) = np.asarray(points, float), np.unique(
        np.asarray(labels), return_inverse=True
    )
    distances = squared_distances(
        points,
        [
            points[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ],
    )
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert (np.sqrt(assigned_distances) - np.sqrt(distances.min(axis=1))).max() <= slack
    return assigned_distances.sum()


def assert_near_optimal_labels(points, labels, k: int, slack: float = 0.1) -> None:
    """Assert that the labels are a converged k-means solution with inertia within 5% of the best of ten reference runs."""
    assert len(set(labels)) == min(k, len(np.unique(np.asarray(points), axis=0)))
    assert (
        inertia_of_labels(points, labels, slack)
        <= 1.05 * best_inertia(points, k) + 1e-9
    )


def assert_near_optimal_centres(
    points, centroids, margin: float = 0.05, drift: float = 0.05
) -> np.ndarray:
    """Assert that the centroids are close to their cluster means with near-optimal inertia, and return the assignments."""
    points, distances = np.asarray(points, float), squared_distances(points, centroids)
    assignments = distances.argmin(axis=1)
    for cluster, centroid in enumerate(centroids):
        assert math.dist(centroid, points[assignments == cluster].mean(axis=0)) <= drift
    assert (
        distances.min(axis=1).sum()
        <= (1 + margin) * best_inertia(points, len(centroids)) + 1e-9
    )
    return assignments


def fit_least_squares(
    train: pd.DataFrame,
    target: str,
    numeric_columns: list[str],
    categorical_column: str,
):
    """Fit a reference OLS model. Return (term, coefficient, standard error, t-statistic) tuples and a predict function."""
    levels = sorted(set(train[categorical_column]))[1:]

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(df)),
                df[numeric_columns],
                *(df[categorical_column] == level for level in levels),
            ]
        )

    pseudoinverse = np.linalg.pinv(build_design_matrix(train))
    coefficients = pseudoinverse @ train[target]
    residual_variance = (
        (train[target] - build_design_matrix(train) @ coefficients) ** 2
    ).sum() / (len(train) - len(coefficients))
    std_errors = np.sqrt(residual_variance * (pseudoinverse**2).sum(axis=1))
    term_names = [
        "intercept",
        *numeric_columns,
        *(f"{categorical_column}_{int(level)}" for level in levels),
    ]
    terms = list(
        zip(
            term_names,
            coefficients.tolist(),
            std_errors.tolist(),
            (coefficients / std_errors).tolist(),
        )
    )
    return terms, lambda df: build_design_matrix(df) @ coefficients


def equal_width_bins(
    values: pd.Series, num_bins: int = 50
) -> tuple[np.ndarray, np.ndarray]:
    """Assign values to left-closed, equal-width bins and return the bin indices and lower bin edges."""
    edges = values.min() + np.arange(num_bins) * (
        (values.max() - values.min()) / num_bins
    )
    return np.searchsorted(edges, values, side="right") - 1, edges
