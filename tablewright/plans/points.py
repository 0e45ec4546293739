"""Jobs that parse the raw x,y point export and compare clustering with and without feature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.concurrency import run_concurrently
from tablewright.functions.distance import cluster_label
from tablewright.operators.charts import scatter_density
from tablewright.operators.clustering import reports
from tablewright.operators.clustering.kmeans import fit_kmeans_for_each_k, fit_kmeans
from tablewright.operators.counts import histogram
from tablewright.operators.ordering import with_global_row_number
from tablewright.operators.scaling import fit_standard
from tablewright.sources.catalog import POINT_LINES, read_table, table_path
from tablewright.sources.csv import parse_number_lines, scan_lines
from tablewright.sources.outputs import Outputs
from tablewright.workspace import materialize, scratch_tables, temporary_copy

LINE_KEY = "line_no"
AXES = ["x", "y"]
PARSE_STATUSES = ("ok", "incomplete", "malformed")
GRID_BINS = 50


def read_points_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export into typed points with a ``status`` of ``ok``, ``incomplete`` or ``malformed``."""
    return parse_number_lines(
        read_table(spark, data_dir, POINT_LINES), "line_text", AXES
    )


def explore_points_file(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    bins: int = GRID_BINS,
) -> DataFrame:
    """Validate a CSV file or directory of x,y points and count the valid points per grid cell.

    Each row also includes the total line count for each parse status. Writes ``points`` and
    ``rejected_lines``, which holds the text and status of each invalid line.
    """
    lines = scan_lines(spark, csv_path).selectExpr("value", "value AS line_text")
    with temporary_copy(parse_number_lines(lines, "value", AXES)) as parsed:
        output_tables = Outputs(spark, output_dir).deliver_all(
            points=parsed.filter("status = 'ok'").select(*AXES),
            rejected_lines=parsed.filter("status != 'ok'").select(
                "line_text", "status"
            ),
        )
        status_counts = dict(parsed.groupBy("status").count().collect())
    grid_counts = scatter_density(output_tables["points"], ["x"], "y", bins=bins).drop(
        "x_column"
    )
    return grid_counts.selectExpr(
        "*",
        *(
            f"{status_counts.get(status, 0)}L AS num_{status}"
            for status in PARSE_STATUSES
        ),
    )


def import_points(spark: SparkSession, csv_path: str, data_dir: str) -> None:
    """Import the lines of a CSV file or directory of x,y points into a new data directory, numbered in file order."""
    lines = scan_lines(spark, csv_path).selectExpr(
        "value AS line_text",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS id",
    )
    with scratch_tables(spark) as store:
        numbered = with_global_row_number(
            lines, ["file_path", "file_block_start", "id"], LINE_KEY, store
        )
        numbered.select(LINE_KEY, "line_text").write.parquet(
            table_path(data_dir, POINT_LINES)
        )


def cluster_points_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Cluster the points on their unscaled coordinates. Writes ``histograms`` and ``centroids``."""
    points = get_valid_points(read_points_csv(spark, data_dir))
    clustering, histograms = run_concurrently(
        spark, lambda: fit_kmeans(points, AXES, k), lambda: histogram(points, AXES)
    )
    Outputs(spark, output_dir).deliver_all(
        histograms=histograms, centroids=reports.centroid_table(spark, clustering)
    )
    centroid_exprs = (
        f"{clustering.own_centroid(axis)} AS centroid_{axis}" for axis in AXES
    )
    label_expr = f"{cluster_label('cluster')} AS cluster"
    return clustering.model.predict(points).selectExpr(
        LINE_KEY, *AXES, label_expr, *centroid_exprs
    )


def cluster_points_scaled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Cluster the standardised points, so the axis with the larger range does not dominate. Writes ``centres``."""
    points = get_valid_points(read_points_csv(spark, data_dir))
    scaler = fit_standard(points, AXES)
    clustering = fit_kmeans(points, AXES, k, scaler)
    Outputs(spark, output_dir).deliver(
        "centres", reports.centre_table(spark, clustering)
    )
    z_score_exprs = (f"{scaler.scaled(axis)} AS {axis}_z" for axis in AXES)
    return reports.with_cluster_label(clustering.model.predict(points)).selectExpr(
        LINE_KEY, *z_score_exprs, "cluster"
    )


def compare_scaling(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Cross-tabulate the cluster assignments of the raw and standardised points to show the effect of scaling."""
    points = get_valid_points(read_points_csv(spark, data_dir))
    raw_fit, scaled_fit = run_concurrently(
        spark,
        lambda: fit_kmeans(points, AXES, k),
        lambda: fit_kmeans(points, AXES, k, fit_standard(points, AXES)),
    )
    return reports.crosstab_clusterings(
        points, raw=raw_fit.model, scaled=scaled_fit.model
    ).selectExpr(
        "raw_cluster",
        "scaled_cluster",
        "num_rows",
        f"{raw_fit.num_rows}L AS total_rows",
        "mean_x",
        "mean_y",
        "raw_centre",
        "scaled_centre",
    )


def choose_k_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the elbow curve of the standardised points. Writes ``candidates``, the assignments for k = 2 to 5."""
    points = get_valid_points(read_points_csv(spark, data_dir))
    fits = fit_kmeans_for_each_k(
        points, AXES, reports.ELBOW_KS, fit_standard(points, AXES)
    )
    Outputs(spark, output_dir).deliver(
        "candidates", reports.sweep_k(points, fits).select(LINE_KEY, "k", "cluster")
    )
    return reports.elbow_curve(spark, fits)


def get_valid_points(parsed: DataFrame) -> DataFrame:
    """Return the points with status ``ok``. The input is materialised so later passes do not parse it again."""
    return materialize(parsed).filter("status = 'ok'").drop("status")
