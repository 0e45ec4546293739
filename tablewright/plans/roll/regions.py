"""K-means clustering jobs on the properties table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.clustering.grouped import kmeans_per_group
from tablewright.operators.clustering.kmeans import fit_from_centres
from tablewright.operators.clustering.model import KMeansModel
from tablewright.operators.clustering.reports import cluster_summary
from tablewright.operators.filters import filter_not_null
from tablewright.operators.ordering import head
from tablewright.plans.properties.rules import FLOOR_AREA, LOCATION, PARCEL_KEY
from tablewright.sources.catalog import PROPERTIES, read_table


def kmeans_from_centres(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run deterministic k-means on coordinates, using the ``k`` parcels with the lowest keys as initial centroids."""
    locations_df = filter_not_null(
        read_table(spark, data_dir, PROPERTIES), LOCATION
    ).select(PARCEL_KEY, *LOCATION)
    initial_centroids = [
        coordinates for _, *coordinates in head(locations_df, PARCEL_KEY, k).collect()
    ]
    model = fit_from_centres(
        locations_df, KMeansModel.unscaled(LOCATION, initial_centroids)
    )
    return cluster_summary(spark, model).selectExpr(
        "cluster",
        *(f"centre_{name} AS {name}" for name in LOCATION),
        "num_rows",
        "inertia",
        f"{model.num_iterations} AS num_rounds",
    )


def kmeans_per_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster parcels by floor area and year built, running k-means separately for each city."""
    features = [FLOOR_AREA, "yearbuilt"]
    parcels_df = read_table(spark, data_dir, PROPERTIES).select(
        PARCEL_KEY, "regionidcity", *features
    )
    return kmeans_per_group(parcels_df, "regionidcity", features, k).drop(*features)
