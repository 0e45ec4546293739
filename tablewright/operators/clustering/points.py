"""Weighted points and nearest-centre assignment."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.distance import index_of, least_of, squared_distance
from tablewright.functions.sql import literal, aliased_columns, quote_all
from tablewright.operators.filters import filter_not_null

Centres = list[list[float]]

# Cached partitions are coalesced until each task computes about this many distances per pass.
# Below this, the computation takes less time than the shuffle that a second task would add.
DISTANCES_PER_TASK = 1_000_000

_owner_ids = itertools.count()


def coordinate_names(dimensions: int) -> list[str]:
    """Return the column names for a point's scaled coordinates."""
    return [f"_x{axis}" for axis in range(dimensions)]


def centre_names(k: int, dimensions: int) -> list[list[str]]:
    """Return the column names for the coordinates of ``k`` centres attached to a point."""
    return [
        [f"_c{cluster}_{axis}" for axis in range(dimensions)] for cluster in range(k)
    ]


def with_coordinates(df: DataFrame, scaled: Sequence[str]) -> DataFrame:
    """Add the given SQL expressions as coordinate columns."""
    return df.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for expr, name in zip(scaled, coordinate_names(len(scaled)))
        ),
    )


@contextmanager
def distinct_points(
    df: DataFrame, columns: Sequence[str], seed: int = 0
) -> Iterator[DataFrame]:
    """Deduplicate on ``columns``, with the row count as ``_weight``, and cache the result until the context exits.

    ``_fingerprint`` is a seeded hash of the unscaled values, so it is deterministic. Cached partitions
    are recomputed if an executor is lost.
    """
    quoted_columns = quote_all(columns)
    weighted_df = (
        filter_not_null(df, columns)
        .groupBy(*quoted_columns)
        .agg(*aliased_columns(_weight="count(*)"))
    )
    # Spark shares one cache among identical plans; a unique ``_owner`` stops a concurrent fit from unpersisting this one.
    metadata_columns = aliased_columns(
        _fingerprint=f"xxhash64({seed}L, {', '.join(quoted_columns)})",
        _owner=literal(next(_owner_ids)),
    )
    points = weighted_df.select("*", *metadata_columns).persist()
    try:
        yield points
    finally:
        points.unpersist()


def with_nearest_centre(
    points: DataFrame, centres: Sequence[Sequence[str]]
) -> DataFrame:
    """Add the nearest ``cluster`` (lowest index on ties) and the ``squared_distance`` to its centre.

    The centres are SQL expressions. Both outputs are null for a point with a missing coordinate.
    Intermediate columns are left for the caller's next projection or aggregation to drop.
    """
    if not centres:
        return points.selectExpr(
            "*", "double(NULL) AS squared_distance", "int(NULL) AS cluster"
        )
    coordinates = coordinate_names(len(centres[0]))
    distance_columns = [f"_distance{cluster}" for cluster in range(len(centres))]
    return (
        points.selectExpr(
            "*",
            *(
                f"{squared_distance(coordinates, centre)} AS {name}"
                for centre, name in zip(centres, distance_columns)
            ),
        )
        .selectExpr("*", f"{least_of(distance_columns)} AS squared_distance")
        .selectExpr("*", f"{index_of('squared_distance', distance_columns)} AS cluster")
    )


def with_nearest_in_each(
    points: DataFrame, centres_by_model: dict[int, Centres]
) -> DataFrame:
    """Like ``with_nearest_centre``, but for several models at once, returning one row per point and ``_model``.

    The centres enter the plan as a single literal, which the generated code treats as data. The code is
    therefore compiled once for all iterations and does not grow with the number of models.
    """
    largest_model = max(centres_by_model.values(), key=len)
    centre_columns = centre_names(
        len(largest_model), len(largest_model[0]) if largest_model else 0
    )
    flat_columns = [name for centre in centre_columns for name in centre]
    model_records = []
    for model_id, centres in centres_by_model.items():
        # Pad smaller models with copies of their first centre; ties resolve to the original's lower index.
        padded_centres = centres + centres[:1] * (len(largest_model) - len(centres))
        model_records.append(
            {
                "_model": model_id,
                **dict(zip(flat_columns, map(float, itertools.chain(*padded_centres)))),
            }
        )
    struct_fields = ", ".join(
        ["_model: int", *(f"{name}: double" for name in flat_columns)]
    )
    exploded_df = points.select(
        "*",
        F.inline(
            F.from_json(
                F.lit(json.dumps(model_records)), f"array<struct<{struct_fields}>>"
            )
        ),
    )
    return with_nearest_centre(exploded_df, centre_columns)


def coalesce_for_workload(points: DataFrame, num_distances: int) -> DataFrame:
    """Coalesce to about ``DISTANCES_PER_TASK`` distance computations per partition.

    Adaptive query execution does not coalesce cached partitions, so every pass would pay the overhead of each.
    """
    return points.coalesce(min(num_distances // DISTANCES_PER_TASK + 1, 2**31 - 1))
