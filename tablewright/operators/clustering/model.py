"""The fitted k-means model and its cluster statistics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tablewright.functions.sql import double, lookup, quote_all
from tablewright.operators.clustering.points import (
    Centres,
    with_coordinates,
    with_nearest_centre,
    with_nearest_in_each,
)
from tablewright.operators.scaling import Scaler

_PREDICTION_COLUMNS = ("cluster", "squared_distance")


@dataclass(frozen=True)
class KMeansModel:
    """Feature names, their scaler, and the cluster centres in scaled units, indexed from 0."""

    features: list[str]
    scaler: Scaler
    centres: Centres

    @classmethod
    def unscaled(cls, features: list[str], centres: Centres) -> KMeansModel:
        """Create a model whose centres are in the features' original units."""
        return cls(features, Scaler.identity(features), centres)

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> KMeansModel:
        """Deserialise a saved model."""
        return cls(
            fields["features"], Scaler.from_dict(fields["scaler"]), fields["centres"]
        )

    def as_points(self, df: DataFrame) -> DataFrame:
        """Add the scaled features as coordinate columns."""
        return with_coordinates(
            df, [self.scaler.scaled(feature) for feature in self.features]
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and the ``squared_distance`` to it, or nulls if a feature is missing.

        Existing prediction columns are replaced. The transformation is row-wise, so it also supports streaming.
        """
        input_df = df.drop(*_PREDICTION_COLUMNS)
        centres = [[double(value) for value in centre] for centre in self.centres]
        # The generator blocks pushdown of a downstream filter or join on the cluster. Pushdown would duplicate
        # all the scaling and distance expressions, generating code too large for the JVM to compile.
        prediction = f"inline(array(struct({', '.join(_PREDICTION_COLUMNS)})))"
        return with_nearest_centre(self.as_points(input_df), centres).selectExpr(
            *quote_all(input_df.columns), prediction
        )

    def own_centre(self, cluster: str = "cluster") -> str:
        """Return a SQL expression that looks up the centre, as an array, for the given cluster column."""
        return lookup(self.centres, cluster, "array<double>")


def predict_for_each_k(
    df: DataFrame, models_by_k: Mapping[int, KMeansModel]
) -> DataFrame:
    """Return one prediction per input row and ``k``. All models must share the same features and scaler."""
    first_model = next(iter(models_by_k.values()))
    input_df = df.drop(*_PREDICTION_COLUMNS)
    assigned_df = with_nearest_in_each(
        first_model.as_points(input_df),
        {k: model.centres for k, model in models_by_k.items()},
    )
    return assigned_df.selectExpr(
        *quote_all(input_df.columns), "_model AS k", *_PREDICTION_COLUMNS
    )


@dataclass(frozen=True)
class ClusterStats:
    """Statistics of one cluster: row count, scaled mean and sum of squared distances to the centre.

    ``checksum`` is a 64-bit digest of the set of assigned points.
    """

    num_rows: int = 0
    mean: list[float] | None = None
    inertia: float = 0.0
    checksum: int = 0


@dataclass(frozen=True)
class ClusteringResult:
    """A model and its per-cluster statistics on a given dataset."""

    model: KMeansModel
    members: list[ClusterStats]
    num_iterations: int = 0

    @property
    def num_rows(self) -> int:
        """The number of rows with no missing features."""
        return sum(cluster.num_rows for cluster in self.members)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each clustered row to its nearest centre."""
        return sum((cluster.inertia for cluster in self.members), 0.0)

    def centroids(self, feature: str) -> list[float | None]:
        """Return each cluster's mean of a feature in original units, or None for an empty cluster."""
        axis = self.model.features.index(feature)
        return [
            cluster.mean and self.model.scaler.unscaled(feature, cluster.mean[axis])
            for cluster in self.members
        ]

    def own_centroid(self, feature: str) -> str:
        """Return a SQL expression that looks up the feature's mean for a row's predicted ``cluster``."""
        return lookup(self.centroids(feature), "cluster", "double")
