"""Brute-force reference implementation of k-means on dense NumPy feature vectors."""

import numpy as np

from smeltery.plans.retail.duckdb_sql import silver_sql
from tests.support import run_duckdb


def clean_rows(data_dir: str, table: str = "raw_transactions") -> list[dict]:
    return run_duckdb(f"FROM {silver_sql(table)}", data_dir).to_pylist()


class DenseFeatureSpace:
    """A dense feature matrix built from a dataset's clean transactions."""

    def __init__(self, rows: list[dict]):
        self.rows = rows
        self.amounts = np.array([float(row["amount"]) for row in rows])
        self.mean, self.deviation = self.amounts.mean(), self.amounts.std(ddof=1)
        distinct_categories = {row["item_category"] for row in rows}
        self.categories = [None] * (None in distinct_categories) + sorted(
            distinct_categories - {None}
        )
        self.points = self.vectors(rows)

    def vectors(self, rows: list[dict]) -> np.ndarray:
        """Encode rows as a standardised amount and a one-hot category. The last dimension flags unseen categories."""
        return np.array(
            [
                [
                    (float(row["amount"]) - self.mean) / self.deviation,
                    *(row["item_category"] == category for category in self.categories),
                    row["item_category"] not in self.categories,
                ]
                for row in rows
            ]
        )

    def centroid(self, amount: float, categorical_value: list[dict]) -> np.ndarray:
        assert [share["category"] for share in categorical_value] == self.categories
        return np.array(
            [
                (amount - self.mean) / self.deviation,
                *(share["value"] for share in categorical_value),
                0,
            ]
        )

    def fixed_start(self, k: int) -> np.ndarray:
        centroids = np.tile(self.points.mean(axis=0), (k, 1))
        centroids[:, 0] = np.quantile(self.points[:, 0], (np.arange(k) + 0.5) / k)
        return centroids

    def after_ten_steps(self, k: int) -> np.ndarray:
        centroids = self.fixed_start(k)
        for _ in range(10):
            centroids = lloyd_step(self.points, centroids)
        return centroids


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based index of each point's nearest centroid and the squared distance to it."""
    sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    min_sq_distances = sq_distances.min(axis=1)
    return (sq_distances <= min_sq_distances[:, None] + 1e-9).argmax(
        axis=1
    ), min_sq_distances


def lloyd_step(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels, _ = find_nearest_centroids(points, centroids)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else centroid
            for i, centroid in enumerate(centroids)
        ]
    )


def sizes(points: np.ndarray, centroids: np.ndarray) -> list[int]:
    return np.bincount(
        find_nearest_centroids(points, centroids)[0], minlength=len(centroids)
    ).tolist()


def mean_squared_distance(points: np.ndarray, centroids: np.ndarray) -> float:
    return find_nearest_centroids(points, centroids)[1].mean()


def davies_bouldin(points: np.ndarray, centroids: np.ndarray) -> float:
    labels, sq_distances = find_nearest_centroids(points, centroids)
    scatter = {i: np.sqrt(sq_distances[labels == i]).mean() for i in set(labels)}
    return np.mean(
        [
            max(
                (scatter[i] + scatter[j]) / np.linalg.norm(centroids[i] - centroids[j])
                for j in scatter
                if j != i
            )
            for i in scatter
        ]
    )


def silhouette_samples(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from its squared distances to all other points."""
    cluster_sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    for index, (point, label) in enumerate(zip(points, labels)):
        dist_sums = np.bincount(labels, ((points - point) ** 2).sum(axis=1))
        if cluster_sizes[label] > 1:
            intra_dist = dist_sums[label] / (cluster_sizes[label] - 1)
            inter_dist = min(
                dist_sums[j] / cluster_sizes[j]
                for j in np.flatnonzero(cluster_sizes)
                if j != label
            )
            scores[index] = (inter_dist - intra_dist) / max(inter_dist, intra_dist)
    return scores


def assert_converged_clustering(points: np.ndarray, segments: np.ndarray) -> float:
    """Assert that there are five segments and k-means has nearly converged. Return their mean squared distance."""
    assert set(segments) == {1, 2, 3, 4, 5}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(1, 6)]
    )
    cost = ((points - centroids[segments - 1]) ** 2).sum(axis=1).mean()
    assert (find_nearest_centroids(points, centroids)[0] + 1 == segments).mean() >= 0.95
    assert mean_squared_distance(points, lloyd_step(points, centroids)) > 0.99 * cost
    assert len({(*point, segment) for point, segment in zip(points, segments)}) == len(
        set(map(tuple, points))
    )
    return cost
