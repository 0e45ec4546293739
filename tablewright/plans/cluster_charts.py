"""Chart data for scatter plots of the fitted clusterings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tablewright.concurrency import run_concurrently
from tablewright.functions.sql import literal
from tablewright.operators.clustering.kmeans import fit_kmeans
from tablewright.operators.clustering.reports import cluster_grid
from tablewright.operators.scaling import fit_standard
from tablewright.plans import flowers, points
from tablewright.plans.customers import segments
from tablewright.sources.catalog import CUSTOMERS, FLOWERS, read_table

FLOWER_AXES = ["petal_width", "sepal_width"]


def cluster_charts(
    spark: SparkSession, data_dir: str, bins: int = points.GRID_BINS
) -> DataFrame:
    """Return grid counts per cluster for the customer, flower and point clusterings, in original and scaled units.

    The ``chart`` column identifies the clustering job that each row belongs to.
    """
    customers_df = read_table(spark, data_dir, CUSTOMERS)
    flowers_df = read_table(spark, data_dir, FLOWERS)
    valid_points_df = points.get_valid_points(points.read_points_csv(spark, data_dir))

    def build_chart(
        name: str,
        df: DataFrame,
        features: Sequence[str],
        axes: Sequence[str],
        k: int,
        scaled: bool = True,
    ):
        clustering = fit_kmeans(
            df, features, k, fit_standard(df, features) if scaled else None
        )
        return cluster_grid(df, clustering, *axes, bins).selectExpr(
            f"{literal(name)} AS chart", "*"
        )

    chart_dfs = run_concurrently(
        spark,
        partial(
            build_chart,
            "segment_customers",
            customers_df,
            segments.FEATURES,
            segments.FEATURES,
            k=3,
        ),
        partial(
            build_chart,
            "cluster_flowers_two_features",
            flowers_df,
            flowers.TWO_FEATURES,
            FLOWER_AXES,
            k=3,
        ),
        partial(
            build_chart,
            "cluster_flowers_three_features",
            flowers_df,
            flowers.THREE_FEATURES,
            FLOWER_AXES,
            k=3,
        ),
        partial(
            build_chart,
            "cluster_points_raw",
            valid_points_df,
            points.AXES,
            points.AXES,
            k=2,
            scaled=False,
        ),
        partial(
            build_chart,
            "cluster_points_scaled",
            valid_points_df,
            points.AXES,
            points.AXES,
            k=2,
        ),
    )
    return reduce(DataFrame.unionByName, chart_dfs)
