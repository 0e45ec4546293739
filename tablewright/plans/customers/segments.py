"""Customer segmentation jobs based on k-means clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.concurrency import run_concurrently
from tablewright.functions.distance import cluster_label
from tablewright.functions.sql import aliased_columns
from tablewright.operators.clustering import reports
from tablewright.operators.clustering.kmeans import fit_kmeans_for_each_k, fit_kmeans
from tablewright.operators.clustering.model import ClusteringResult, KMeansModel
from tablewright.operators.columns import conform_to_schema, get_fields
from tablewright.operators.encoding import fit_one_hot
from tablewright.operators.scaling import Scaler, fit_standard
from tablewright.operators.splits import select_split
from tablewright.plans.customers.prepare import (
    CUSTOMER_KEY,
    NUMERIC_FEATURES,
    keyed_customers,
    prepare,
)
from tablewright.sources.outputs import Outputs

FEATURES = ["annual_income", "spending_score"]

# Centres of the five segments currently in use, as [income in thousands, spending score].
BASELINE_SEGMENT_MODEL = KMeansModel.unscaled(
    FEATURES, [[30, 25], [35, 75], [60, 45], [110, 80], [115, 20]]
)


def segment_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Segment all customers by standardised income and spending score, and add their segment's centroid.

    Writes ``labelled`` (with gender one-hot encoded but not used as a feature), ``centres`` in
    standardised units and ``centroids`` in original units.
    """
    customers_df = keyed_customers(spark, data_dir)
    clustering, encoder = run_concurrently(
        spark,
        lambda: fit_kmeans(
            customers_df, FEATURES, k, fit_standard(customers_df, FEATURES)
        ),
        lambda: fit_one_hot(customers_df, ["gender"]),
    )
    Outputs(spark, output_dir).deliver_all(
        labelled=encoder.transform(
            reports.with_cluster_label(clustering.model.predict(customers_df))
        ),
        centres=reports.centre_table(spark, clustering),
        centroids=reports.centroid_table(spark, clustering),
    )
    return _with_segments(customers_df, clustering)


def fit_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Fit a reusable segmentation model and return each segment's centre, centroid, size and inertia.

    Saves the model as ``segments``, which can be passed to the jobs that assign customers to segments.
    """
    customers_df = keyed_customers(spark, data_dir)
    clustering = fit_kmeans(
        customers_df, FEATURES, k, fit_standard(customers_df, FEATURES)
    )
    Outputs(spark, output_dir).save_model("segments", clustering.model)
    return reports.cluster_summary(spark, clustering)


def elbow_curve_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia for k = 2 to 11, to help choose the number of segments."""
    customers_df = keyed_customers(spark, data_dir)
    results_by_k = fit_kmeans_for_each_k(
        customers_df, FEATURES, reports.ELBOW_KS, fit_standard(customers_df, FEATURES)
    )
    return reports.elbow_curve(spark, results_by_k)


def kmeans_sweep_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster for k = 2 to 5, to compare the candidate segmentations."""
    customers_df = keyed_customers(spark, data_dir)
    results_by_k = fit_kmeans_for_each_k(
        customers_df, FEATURES, reports.SWEEP_KS, fit_standard(customers_df, FEATURES)
    )
    return reports.sweep_k(customers_df, results_by_k).select(
        CUSTOMER_KEY, "k", *FEATURES, "cluster"
    )


def pick_k_from_elbow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the number of segments ``k`` with the elbow method and use it to segment the customers.

    Writes ``elbow_curve`` with the selected ``k`` flagged, ``centroids`` and the ``segments`` model.
    """
    customers_df = keyed_customers(spark, data_dir)
    results_by_k = fit_kmeans_for_each_k(
        customers_df, FEATURES, reports.ELBOW_KS, fit_standard(customers_df, FEATURES)
    )
    best_k = reports.find_elbow(
        {k: result.inertia for k, result in results_by_k.items()}
    )
    output_store = Outputs(spark, output_dir)
    output_store.save_model("segments", results_by_k[best_k].model)
    output_store.deliver_all(
        elbow_curve=reports.elbow_curve(spark, results_by_k).selectExpr(
            "*", f"k = {best_k} AS is_chosen"
        ),
        centroids=reports.centroid_table(spark, results_by_k[best_k]),
    )
    return _with_segments(customers_df, results_by_k[best_k]).selectExpr(
        "*", f"{best_k} AS k"
    )


def kmeans_predict(
    spark: SparkSession, data_dir: str, model: KMeansModel = BASELINE_SEGMENT_MODEL
) -> DataFrame:
    """Assign each customer to the nearest centre of an existing segmentation model."""
    return model.predict(keyed_customers(spark, data_dir)).selectExpr(
        CUSTOMER_KEY,
        "cluster",
        f"{cluster_label('cluster')} AS cluster_label",
        "squared_distance",
    )


def cluster_scatter(
    spark: SparkSession,
    data_dir: str,
    model: KMeansModel = BASELINE_SEGMENT_MODEL,
    points_per_cluster: int = 100,
) -> DataFrame:
    """Return a small, deterministic sample of each segment along with its centroid, for plotting."""
    return reports.cluster_scatter(
        keyed_customers(spark, data_dir),
        CUSTOMER_KEY,
        model,
        points_per_cluster,
        seed=123,
    )


def segment_customers_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Fit segments on the preprocessed training set and evaluate how well they generalise to validate and test.

    Saves the ``segments`` model, including its scaler and centres. All splits are scored with the reloaded model.
    """
    customers_df = keyed_customers(spark, data_dir)
    prepared_df, scaler = prepare(customers_df)
    # A feature dropped as too sparse is added back as null, in which case no customer can be assigned.
    prepared_df = conform_to_schema(
        prepared_df,
        [*get_fields(customers_df, NUMERIC_FEATURES), prepared_df.schema["split"]],
    )
    scaler = (
        scaler
        if set(scaler.offsets) == set(NUMERIC_FEATURES)
        else Scaler.identity(NUMERIC_FEATURES)
    )
    output_store = Outputs(spark, output_dir)
    output_store.save_model(
        "segments",
        fit_kmeans(
            select_split(prepared_df, "train"), NUMERIC_FEATURES, k, scaler
        ).model,
    )

    model = output_store.load_model("segments", KMeansModel)
    by_segment = model.predict(prepared_df.dropna()).groupBy("split", "cluster")
    return by_segment.agg(
        *aliased_columns(
            num_rows="count(*)", mean_squared_distance="avg(squared_distance)"
        )
    ).selectExpr(
        "split",
        "cluster",
        "sum(num_rows) OVER (PARTITION BY split) AS split_rows",
        "num_rows",
        "mean_squared_distance",
        f"{model.own_centre()} AS centre",
    )


def _with_segments(customers_df: DataFrame, clustering: ClusteringResult) -> DataFrame:
    scaler = clustering.model.scaler
    return clustering.model.predict(customers_df).select(
        CUSTOMER_KEY,
        *aliased_columns(
            income_z=scaler.scaled("annual_income"),
            score_z=scaler.scaled("spending_score"),
            cluster=cluster_label("cluster"),
            centroid_income=clustering.own_centroid("annual_income"),
            centroid_score=clustering.own_centroid("spending_score"),
        ),
    )
