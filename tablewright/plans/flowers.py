"""Ingestion and clustering jobs for the flower measurements dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.concurrency import run_concurrently
from tablewright.functions.sql import double
from tablewright.operators import ordering
from tablewright.operators.clustering import reports
from tablewright.operators.clustering.kmeans import (
    evaluate,
    fit_kmeans_for_each_k,
    fit_kmeans,
)
from tablewright.operators.clustering.model import ClusteringResult, KMeansModel
from tablewright.operators.clustering.points import Centres
from tablewright.operators.columns import conform_to_schema, nan_to_null, set_row_key
from tablewright.operators.scaling import fit_standard
from tablewright.sources.catalog import FLOWERS, SCHEMAS, read_table, table_path
from tablewright.sources.csv import scan_csv
from tablewright.sources.outputs import Outputs

FLOWER_KEY = "row_id"
TWO_FEATURES = ["sepal_width", "petal_width"]
THREE_FEATURES = ["sepal_width", "petal_length", "petal_width"]

SAMPLE_SIZE = 15
SAMPLE_SEED = 123

# Three proposed centres, as standardised [sepal width, petal width].
PROPOSED_CENTROIDS = [[0.9, -0.9], [-1.1, 0.05], [0.1, 1.6]]


def load_flower_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a flowers CSV export: infer types, use the first column as the row key and rename columns by position."""
    schema = StructType.fromDDL(SCHEMAS[FLOWERS])
    inferred_df = scan_csv(
        spark, csv_path, names=schema.names, text_columns=["species"]
    )
    # Measurement columns must be doubles even if they are empty or contain only integers.
    return set_row_key(conform_to_schema(inferred_df, schema), FLOWER_KEY)


def import_flowers(spark: SparkSession, csv_path: str, data_dir: str) -> None:
    """Import a flowers CSV export into a new data directory as Parquet."""
    load_flower_export(spark, csv_path).withMetadata(FLOWER_KEY, {}).write.parquet(
        table_path(data_dir, FLOWERS)
    )


def sample_n(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Return a reproducible random sample of ``n`` flowers."""
    return ordering.sample_n(_read_flowers(spark, data_dir), FLOWER_KEY, n, SAMPLE_SEED)


def cluster_flowers_two_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Cluster the flowers on standardised sepal width and petal width, and label each with its cluster.

    Writes ``labelled``, a ``sample`` of it, ``centres`` and ``centroids``.
    """
    clustering, labelled_df = _cluster(
        Outputs(spark, output_dir), _read_flowers(spark, data_dir), TWO_FEATURES, k
    )
    z_score_exprs = (
        f"{clustering.model.scaler.scaled(name)} AS {name}_z" for name in TWO_FEATURES
    )
    return labelled_df.selectExpr(FLOWER_KEY, "species", *z_score_exprs, "cluster")


def cluster_flowers_three_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Cluster the flowers on three features and return each cluster's centre, size and centroid.

    Writes ``labelled``, a ``sample`` of it, ``centres`` and ``centroids``.
    """
    clustering, _ = _cluster(
        Outputs(spark, output_dir), _read_flowers(spark, data_dir), THREE_FEATURES, k
    )
    summary_df = reports.with_cluster_label(
        reports.cluster_summary(spark, clustering).filter("num_rows > 0")
    )
    return summary_df.selectExpr(
        "cluster", f"{clustering.num_rows}L AS total_rows", *summary_df.columns[1:]
    )


def choose_k_flowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the elbow curves for the two-feature and three-feature clusterings.

    Writes ``candidates``, each flower's two-feature cluster assignment for k = 2 to 5.
    """
    flowers_df = _read_flowers(spark, data_dir)
    scaler = fit_standard(flowers_df, THREE_FEATURES)
    results_2d, results_3d = run_concurrently(
        spark,
        lambda: fit_kmeans_for_each_k(
            flowers_df, ["petal_width", "sepal_width"], reports.ELBOW_KS, scaler
        ),
        lambda: fit_kmeans_for_each_k(
            flowers_df, THREE_FEATURES, reports.ELBOW_KS, scaler
        ),
    )
    Outputs(spark, output_dir).deliver(
        "candidates",
        reports.sweep_k(flowers_df, results_2d).select(FLOWER_KEY, "k", "cluster"),
    )
    curve_2d_df = reports.elbow_curve(spark, results_2d).selectExpr(
        "'two' AS feature_set", "*"
    )
    return curve_2d_df.unionByName(
        reports.elbow_curve(spark, results_3d).selectExpr("'three' AS feature_set", "*")
    )


def cluster_centroids(
    spark: SparkSession, data_dir: str, centres: Centres = PROPOSED_CENTROIDS
) -> DataFrame:
    """Evaluate fixed centres without refitting. Return each cluster's size, inertia and centroid in original units."""
    flowers_df = _read_flowers(spark, data_dir)
    clustering = evaluate(
        flowers_df,
        KMeansModel(TWO_FEATURES, fit_standard(flowers_df, TWO_FEATURES), centres),
    )
    return reports.cluster_summary(spark, clustering).selectExpr(
        "cluster",
        "num_rows",
        *(f"mean_{name}" for name in TWO_FEATURES),
        "inertia",
        f"{double(clustering.inertia)} AS total_inertia",
    )


def _read_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, FLOWERS))


def _cluster(
    output_store: Outputs, flowers_df: DataFrame, features: list[str], k: int
) -> tuple[ClusteringResult, DataFrame]:
    clustering = fit_kmeans(flowers_df, features, k, fit_standard(flowers_df, features))
    labelled_df = reports.with_cluster_label(clustering.model.predict(flowers_df))
    output_dfs = output_store.deliver_all(
        labelled=labelled_df,
        sample=ordering.sample_n(labelled_df, FLOWER_KEY, SAMPLE_SIZE, SAMPLE_SEED),
        centres=reports.centre_table(output_store.spark, clustering),
        centroids=reports.centroid_table(output_store.spark, clustering),
    )
    return clustering, output_dfs["labelled"]
