"""Assign segments to a stream of incoming customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.distance import cluster_label
from tablewright.functions.sql import aliased_columns
from tablewright.operators.clustering.model import KMeansModel
from tablewright.operators.scaling import Scaler
from tablewright.plans.customers.prepare import CUSTOMER_KEY
from tablewright.sources.catalog import CUSTOMERS, stream_table
from tablewright.sources.outputs import Outputs
from tablewright.streaming import sinks

# The deployed segmentation model: the scaler's means and standard deviations, and three standardized centroids.
DEPLOYED_SEGMENT_MODEL = KMeansModel(
    features=["annual_income", "spending_score"],
    scaler=Scaler(
        offsets={"annual_income": 72, "spending_score": 49},
        spans={"annual_income": 37, "spending_score": 23},
    ),
    centres=[[-0.61, 0.02], [1.07, 1.28], [1.23, -1.16]],
)


def stream_assign_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model: KMeansModel = DEPLOYED_SEGMENT_MODEL,
) -> DataFrame:
    """Predict each incoming customer's segment with a fitted model and append it to ``labelled_customers``."""
    labelled_df = model.predict(stream_table(spark, data_dir, CUSTOMERS)).select(
        CUSTOMER_KEY,
        *aliased_columns(
            income_z=model.scaler.scaled("annual_income"),
            score_z=model.scaler.scaled("spending_score"),
            cluster=cluster_label("cluster"),
        ),
    )
    return sinks.append_rows(
        labelled_df, Outputs(spark, output_dir), "labelled_customers", interval
    )
