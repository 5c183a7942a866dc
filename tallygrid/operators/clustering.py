"""K-means over a few standardised features, initialised to avoid poor local optima.

Spark samples a few hundred candidate centres, favouring rows far from earlier candidates (Bahmani
et al., "Scalable k-means++", 2012), and aggregates the rows by nearest candidate. K-means++ is run
with multiple restarts on that weighted summary, and the best result is refined on the full dataset
until convergence, with one aggregation per iteration.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.sql import literal
from tallygrid.operators.frames import aggregate, extend, literal_table
from tallygrid.sources.scratch import checkpoint_df

SAMPLING_ROUNDS = 3
CANDIDATES_PER_ROUND = 96
NUM_RESTARTS = 24
CONVERGENCE_TOLERANCE = 0.01

Centres = Sequence[Sequence[float]]

_MODEL_COLUMNS = {
    "cluster": "int",
    "feature": "string",
    "mean": "double",
    "deviation": "double",
    "centre": "double",
}


@dataclass(frozen=True)
class Clustering:
    """A k-means model: feature expressions, scaling parameters and centres in scaled units."""

    features: Sequence[str]
    means: Sequence[float] = ()
    deviations: Sequence[float] = ()
    centres: Centres = ()

    def scaled(self) -> list[str]:
        """Return SQL scaling each feature to mean 0 and variance 1; constant features become 0."""
        return [
            f"(({feature} - {literal(mean)}) / {literal(stddev)})" if stddev else "0D"
            for feature, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def nearest_centre(self) -> str:
        """Return a SQL expression for the zero-based index of a row's cluster."""
        return (
            _nearest_centre(self.scaled(), self.centres)
            if self.centres
            else "int(NULL)"
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per cluster and feature."""
        rows = [
            (cluster, *entry)
            for cluster, centre in enumerate(self.centres)
            for entry in zip(self.features, self.means, self.deviations, centre)
        ]
        return literal_table(spark, _MODEL_COLUMNS, rows).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> "Clustering":
        """Restore a model over ``features`` from the output of :meth:`to_table`."""
        rows = {(row.cluster, row.feature): row for row in table.collect()}
        if not rows:
            return cls(features)
        clusters = range(len(rows) // len(features))
        return cls(
            features,
            [rows[0, feature].mean for feature in features],
            [rows[0, feature].deviation for feature in features],
            [
                [rows[cluster, feature].centre for feature in features]
                for cluster in clusters
            ],
        )


def fit_clustering(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> Clustering:
    """Fit up to ``k`` clusters to the SQL expressions in ``features``, which must not be null.

    ``df`` is scanned twice, so it should be materialised or checkpointed.
    """
    stats_exprs = (
        f"struct(avg({f}), stddev_pop({f}), max({f}) - min({f}))" for f in features
    )
    means, stddevs, ranges = zip(*df.selectExpr(*stats_exprs).first())
    if means[0] is None:
        return Clustering(features)
    model = Clustering(
        features, list(means), [d if r else 0.0 for d, r in zip(stddevs, ranges)]
    )
    feature_cols = [f"x{i}" for i in range(len(features))]
    points = checkpoint_df(
        aggregate(
            df.selectExpr(*model.scaled()).toDF(*feature_cols),
            feature_cols,
            n="count(*)",
        )
    )

    summary = _compute_group_means(
        points, _nearest_centre(feature_cols, _sample_candidate_centres(points, seed))
    )
    means, weights = np.array([s.mean for s in summary]), np.array(
        [s.size for s in summary], float
    )
    rng = np.random.default_rng(seed)
    fits = [_weighted_kmeans(means, weights, k, rng) for _ in range(NUM_RESTARTS)]
    _, centres = min(fits, key=lambda fit: fit[0])
    return replace(model, centres=_refine_centres(points, sorted(centres.tolist())))


def _squared_distances(features: Sequence[str], centres: Centres) -> str:
    centre_arrays = ", ".join(
        f"array({', '.join(map(literal, centre))})" for centre in centres
    )
    sum_of_squares = " + ".join(
        f"({x} - c[{i}]) * ({x} - c[{i}])" for i, x in enumerate(features)
    )
    return f"transform(array({centre_arrays}), c -> {sum_of_squares})"


def _nearest_centre(features: Sequence[str], centres: Centres) -> str:
    argmin = "d -> int(array_position(d, array_min(d))) - 1"
    return f"transform(array({_squared_distances(features, centres)}), {argmin})[0]"


def _sample_candidate_centres(points: DataFrame, seed: int) -> Centres:
    """Sample points weighted by row count ``n`` times squared distance to the nearest candidate.

    Each point gets an exponentially distributed sort key with its weight as the rate, and each
    round selects the points with the smallest keys.
    """
    feature_cols, candidates = points.columns[:-1], []
    for round_index in range(SAMPLING_ROUNDS):
        distance = (
            f"array_min({_squared_distances(feature_cols, candidates)})"
            if candidates
            else "1"
        )
        uniform = f"(xxhash64({seed}, {round_index}, {', '.join(feature_cols)}) / pow(2, 64) + 0.5D)"
        keyed_points = extend(
            points, wait=f"try_divide(-ln({uniform}), n * {distance})"
        )
        sampled_rows = keyed_points.orderBy(keyed_points.wait.asc_nulls_last()).take(
            CANDIDATES_PER_ROUND
        )
        candidates += [
            row[: len(feature_cols)] for row in sampled_rows if row.wait is not None
        ]
    return candidates


def _compute_group_means(points: DataFrame, group_expr: str, **aggregates: str) -> list:
    """Collect the weighted ``mean``, ``size`` and any extra aggregates for each ``bucket``."""
    mean_expr = (
        f"array({', '.join(f'sum({x} * n) / sum(n)' for x in points.columns[:-1])})"
    )
    bucketed = extend(points, bucket=group_expr)
    return sorted(
        aggregate(
            bucketed, ["bucket"], mean=mean_expr, size="sum(n)", **aggregates
        ).collect()
    )


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialisation and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centre_indices: list[int] = []
    sampling_weights = weights
    while len(centre_indices) < k and sampling_weights.sum() > 0:
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[centre_indices]).min(
            axis=1
        )

    centres, cost = points[centre_indices], np.inf
    while (new_cost := weights @ squared_distances(centres).min(axis=1)) < cost:
        cost, labels = new_cost, squared_distances(centres).argmin(axis=1)
        cluster_masks = (labels == label for label in np.unique(labels))
        centres = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in cluster_masks]
        )
    return new_cost, centres


def _refine_centres(points: DataFrame, centres: Centres) -> Centres:
    """Run Lloyd's algorithm on all rows until the fraction reassigned is within tolerance.

    Every iteration that reassigns rows lowers the cost, so the loop always terminates.
    """
    feature_cols = points.columns[:-1]
    clusters = _compute_group_means(points, _nearest_centre(feature_cols, centres))
    while True:
        means = [cluster.mean for cluster in clusters]
        reassigned_expr = (
            f"sum(if(bucket = {_nearest_centre(feature_cols, centres)}, 0, n))"
        )
        clusters = _compute_group_means(
            points, _nearest_centre(feature_cols, means), moved=reassigned_expr
        )
        if sum(c.moved for c in clusters) <= CONVERGENCE_TOLERANCE * sum(
            c.size for c in clusters
        ):
            return centres
        centres = means
