"""K-means clustering of 2D points in a few passes over the data.

Spark first aggregates the rows into weighted cells on a fixed grid. That summary is small enough
to try many k-means++ initializations, and the best is then refined on the full data. MLlib is
unsuitable for the summary: its initialization ignores weights and puts most centroids on outliers.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from rowfold.functions.sql import named, struct_of

# Number of cells per axis. The summary has at most (GRID_SIZE + 2)^2 rows.
GRID_SIZE = 256
NUM_INITS = 10
GRID_ITERATIONS = 25
ROW_ITERATIONS = 2

Axes = tuple[str, str]
Centroids = Sequence[Sequence[float]]


def fit_centroids(points: DataFrame, axes: Axes, most: int, seed: int = 0) -> Centroids:
    """Return up to `most` centroids in ascending order. Scans `points` several times."""
    extent = points.selectExpr(*(f"max({axis}) - min({axis})" for axis in axes)).first()
    if extent[0] is None:
        return [(0.0, 0.0)]
    cell_exprs = {
        f"{axis}_cell": f"floor({axis} * {GRID_SIZE / (width or 1)}D)"
        for axis, width in zip(axes, extent, strict=True)
    }
    cells = _compute_group_means(
        points.select("*", *named(**cell_exprs)), list(cell_exprs), axes
    )
    rng = np.random.default_rng(seed)
    _, centroids = min(
        _fit_weighted_kmeans(cells[:, :2], cells[:, 2], most, rng)
        for _ in range(NUM_INITS)
    )
    for _ in range(ROW_ITERATIONS):
        centroids = _compute_group_means(
            with_nearest_centroid(points, axes, centroids), ["cluster_no"], axes
        )[:, :2].tolist()
    return centroids


def with_nearest_centroid(
    points: DataFrame, axes: Axes, centroids: Centroids
) -> DataFrame:
    """Add the nearest centroid's `cluster_no`, coordinates (`centre`) and squared `distance`."""
    candidates = ", ".join(
        struct_of(
            distance=f"pow({axes[0]} - {x!r}D, 2) + pow({axes[1]} - {y!r}D, 2)",
            cluster_no=str(cluster_no),
            centre=f"array({x!r}D, {y!r}D)",
        )
        for cluster_no, (x, y) in enumerate(centroids)
    )
    return points.selectExpr("*", f"inline(array(array_min(array({candidates}))))")


def _compute_group_means(
    points: DataFrame, group_cols: Sequence[str], axes: Axes
) -> np.ndarray:
    """Collect each group's mean and size, sorted ascending. The group count must be bounded."""
    aggregates = named(
        **{f"mean_{axis}": f"avg({axis})" for axis in axes}, size="count(*)"
    )
    return np.array(
        sorted(points.groupBy(*group_cols).agg(*aggregates).drop(*group_cols).collect())
    )


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, most: int, rng: np.random.Generator
) -> tuple[float, Centroids]:
    """Run weighted k-means++ once on the grid cells and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = cells[:0], weights
    while len(centroids) < most and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(GRID_ITERATIONS):
        assignments = squared_distances(centroids).argmin(axis=1)
        membership_weights = (assignments == np.unique(assignments)[:, None]) * weights
        centroids = (
            membership_weights @ cells / membership_weights.sum(axis=1, keepdims=True)
        )
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids.tolist()
