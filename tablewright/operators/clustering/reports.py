"""Reports that summarise a clustering and help to choose the number of clusters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.distance import cluster_label
from tablewright.functions.missing import as_double
from tablewright.functions.sql import (
    array_of,
    double,
    literal,
    lookup,
    aliased_columns,
    quote,
)
from tablewright.operators.charts import scatter_density
from tablewright.operators.clustering.kmeans import evaluate
from tablewright.operators.clustering.model import (
    ClusteringResult,
    KMeansModel,
    predict_for_each_k,
)
from tablewright.operators.filters import filter_not_null
from tablewright.operators.ordering import sample_per_group
from tablewright.workspace import create_constant_table

# Values of k for the elbow curve and for the side-by-side comparison of cluster labels.
ELBOW_KS = range(2, 12)
SWEEP_KS = range(2, 6)


def with_cluster_label(df: DataFrame) -> DataFrame:
    """Replace the index in ``cluster`` with its label."""
    return df.withColumn("cluster", F.expr(cluster_label("cluster")))


def cluster_summary(spark: SparkSession, clustering: ClusteringResult) -> DataFrame:
    """Return one row per cluster: ``num_rows``, scaled ``centre_*``, ``mean_*`` in original units, and ``inertia``."""
    features = clustering.model.features
    centroids = zip(*(clustering.centroids(feature) for feature in features))
    rows = [
        (cluster_id, cluster.num_rows, *map(float, centre), *centroid, cluster.inertia)
        for cluster_id, (cluster, centre, centroid) in enumerate(
            zip(clustering.members, clustering.model.centres, centroids)
        )
    ]
    measure_fields = (
        f"{quote(f'{prefix}_{feature}')} double"
        for prefix in ("centre", "mean")
        for feature in features
    )
    return create_constant_table(
        spark,
        rows,
        f"cluster int, num_rows bigint, {', '.join(measure_fields)}, inertia double",
    )


def centre_table(spark: SparkSession, clustering: ClusteringResult) -> DataFrame:
    """Return each cluster's centre in the scaled units used for fitting."""
    return _select_summary_measures(spark, clustering, "centre")


def centroid_table(spark: SparkSession, clustering: ClusteringResult) -> DataFrame:
    """Return each cluster's mean in the features' original units."""
    return _select_summary_measures(spark, clustering, "mean")


def _select_summary_measures(
    spark: SparkSession, clustering: ClusteringResult, prefix: str
) -> DataFrame:
    measures = {
        feature: quote(f"{prefix}_{feature}") for feature in clustering.model.features
    }
    return cluster_summary(spark, clustering).select(
        *aliased_columns(cluster=cluster_label("cluster"), **measures), "num_rows"
    )


def elbow_curve(
    spark: SparkSession, clusterings: Mapping[int, ClusteringResult]
) -> DataFrame:
    """Return one row per ``k`` with the fitted row count, the inertia and the centres."""
    rows = [
        (k, clustering.num_rows, clustering.inertia, clustering.model.centres)
        for k, clustering in clusterings.items()
    ]
    return create_constant_table(
        spark,
        rows,
        "k int, num_rows bigint, inertia double, centres array<array<double>>",
    )


def find_elbow(inertia_by_k: Mapping[int, float]) -> int:
    """Return the ``k`` whose inertia lies furthest below the line between the curve's endpoints.

    This is the Kneedle criterion (Satopaa et al., 2011). Ties resolve to the smallest ``k``.
    """
    min_k = min(inertia_by_k)
    max_k = max(inertia_by_k)
    slope = (inertia_by_k[max_k] - inertia_by_k[min_k]) / max(max_k - min_k, 1)
    return min(
        sorted(inertia_by_k), key=lambda k: inertia_by_k[k] - slope * (k - min_k)
    )


def sweep_k(df: DataFrame, clusterings: Mapping[int, ClusteringResult]) -> DataFrame:
    """Predict every row's ``cluster`` for each ``k`` in ``SWEEP_KS``, to compare candidate clusterings."""
    return predict_for_each_k(df, {k: clusterings[k].model for k in SWEEP_KS}).drop(
        "squared_distance"
    )


def cluster_scatter(
    df: DataFrame, key: str, model: KMeansModel, points_per_cluster: int, seed: int
) -> DataFrame:
    """Build the data for a scatter plot of a clustering, in the features' original units.

    Each non-empty cluster has a deterministic sample of its rows, with ``kind`` set to ``point``, and one
    ``centroid`` row with the mean of the whole cluster. Every row includes the ``cluster_size``.
    """
    clustering = evaluate(df, model)
    cluster_size = lookup(
        [cluster.num_rows for cluster in clustering.members], "cluster", "bigint"
    )
    assigned_df = model.predict(filter_not_null(df, model.features))
    feature_exprs = {feature: as_double(feature) for feature in model.features}
    sample_df = sample_per_group(
        assigned_df, "cluster", key, points_per_cluster, seed
    ).select(
        "cluster",
        *aliased_columns(kind="'point'"),
        quote(key),
        *aliased_columns(**feature_exprs, cluster_size=cluster_size),
    )
    means = {feature: quote(f"mean_{feature}") for feature in model.features}
    non_empty_df = cluster_summary(df.sparkSession, clustering).filter("num_rows > 0")
    centroids_df = non_empty_df.select(
        "cluster", *aliased_columns(kind="'centroid'", **means, cluster_size="num_rows")
    )
    return sample_df.unionByName(centroids_df, allowMissingColumns=True)


def cluster_grid(
    df: DataFrame, clustering: ClusteringResult, x: str, y: str, bins: int
) -> DataFrame:
    """Bin all clustered rows into a 2D histogram over two features, as an alternative to a scatter plot.

    Each non-empty bin has its lower edges in original and scaled units, and three arrays in cluster order:
    the ``centres``, the bin's row counts in ``cluster_rows``, and the ``centroids`` as ``[x, y]`` in original units.
    """
    model = clustering.model
    assigned_df = model.predict(filter_not_null(df, model.features))
    grouped_by_bin = scatter_density(
        assigned_df, [x], y, by=["cluster"], bins=bins
    ).groupBy("x_bin", "y_bin")
    cluster_counts = array_of(
        f"sum(if(cluster = {cluster_id}, num_rows, 0))"
        for cluster_id in range(len(model.centres))
    )
    bin_totals_df = grouped_by_bin.agg(
        *aliased_columns(
            _rows=cluster_counts,
            num_rows="sum(num_rows)",
            x_lower="min(x_lower)",
            y_lower="min(y_lower)",
        )
    )
    offsets = model.scaler.offsets
    spans = model.scaler.spans
    scaled_edges = {
        f"{axis}_lower_fit": f"({axis}_lower - {double(offsets[feature])}) / {double(spans[feature])}"
        for axis, feature in (("x", x), ("y", y))
    }
    centroids = list(zip(clustering.centroids(x), clustering.centroids(y)))
    array_columns = aliased_columns(
        centres=f"CAST({literal(model.centres)} AS array<array<double>>)",
        cluster_rows="CAST(_rows AS array<bigint>)",
        centroids=f"CAST({literal(centroids)} AS array<array<double>>)",
    )
    return bin_totals_df.select(
        "*", *aliased_columns(**scaled_edges), *array_columns
    ).drop("_rows")


def crosstab_clusterings(df: DataFrame, **models: KMeansModel) -> DataFrame:
    """Cross-tabulate the cluster assignments of models fitted on the same features.

    Returns one row per observed combination of ``<name>_cluster`` values, with its ``num_rows``, its
    ``mean_*`` in original units and each ``<name>_centre`` in that model's scaled units.
    """
    features = next(iter(models.values())).features
    assigned_df = filter_not_null(df, features)
    for name, model in models.items():
        assigned_df = (
            model.predict(assigned_df)
            .withColumnRenamed("cluster", f"{name}_cluster")
            .drop("squared_distance")
        )
    means = {f"mean_{feature}": f"avg({as_double(feature)})" for feature in features}
    centres = {
        f"{name}_centre": model.own_centre(f"{name}_cluster")
        for name, model in models.items()
    }
    crosstab_df = assigned_df.groupBy(*(f"{name}_cluster" for name in models)).agg(
        *aliased_columns(num_rows="count(*)", **means)
    )
    return crosstab_df.select("*", *aliased_columns(**centres))
