"""Fault tolerance tests: results are unaffected by task retries and cache loss, as happens on executor failure."""

import pytest
from pyspark import TaskContext

from tablewright.operators import ordering, splits
from tablewright.operators.charts import boxplot_stats
from tablewright.operators.clustering import kmeans
from tablewright.operators.clustering.grouped import kmeans_per_group
from tablewright.operators.clustering.model import KMeansModel
from tests.helpers import assert_same_rows


@pytest.fixture
def values(spark):
    return spark.range(4000, numPartitions=4).selectExpr(
        "id", "id % 3 AS g", "sin(id) AS x", "cos(id % 97) AS y"
    )


def fail_first_task_attempt(df):
    """Return the same rows as ``df``, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


OPERATORS = {
    "sort": lambda df: ordering.sort_rows(df, "y", "id"),
    "split by key": lambda df: splits.train_validate_test_split(df, "id"),
    "split by content": lambda df: splits.train_test_split(df.select("g", "y")),
    "box plots": lambda df: boxplot_stats(df, ["g"], "x"),
    "k-means per group": lambda df: kmeans_per_group(df, "g", ["x", "y"], 3),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_results(values, operator):
    assert_same_rows(operator(fail_first_task_attempt(values)), operator(values))


def test_kmeans_fit_is_unaffected_by_cache_loss(spark, values, monkeypatch):
    initial_model = KMeansModel.unscaled(["x", "y"], [[0, 0], [1, 1]])
    expected = kmeans.fit_from_centres(values, initial_model, max_iterations=3)
    original_assign = kmeans.with_nearest_in_each

    def clear_cache_and_assign(*args):
        spark.catalog.clearCache()
        return original_assign(*args)

    monkeypatch.setattr(kmeans, "with_nearest_in_each", clear_cache_and_assign)
    actual = kmeans.fit_from_centres(values, initial_model, max_iterations=3)
    assert [cluster.checksum for cluster in actual.members] == [
        cluster.checksum for cluster in expected.members
    ]
