"""Dense NumPy reference implementations of the distributed algorithms, for small inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.compare import run_duckdb_query


def pivot_to_dense(long_df: pd.DataFrame, value_col: str) -> pd.DataFrame:
    """Pivot long-format (`cell_id`, `gene`, value) rows into a cell-by-gene matrix."""
    return long_df.pivot(index="cell_id", columns="gene", values=value_col)


def compute_log_matrices(data_dir: str) -> dict[str, pd.DataFrame]:
    """Return the dense matrix of log values for each dataset, including zeros."""
    long_df = run_duckdb_query("dense_matrix", data_dir).to_pandas()
    return {
        name: pivot_to_dense(dataset_df, "log_value")
        for name, dataset_df in long_df.groupby("dataset")
    }


def compute_principal_axes(
    matrix: np.ndarray, max_components: int = 50
) -> tuple[np.ndarray, np.ndarray]:
    """Run exact PCA and return the top explained variances and their principal axes as columns."""
    k = min(max_components, len(matrix) - 1, matrix.shape[1] - 1)
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    return singular_values[:k] ** 2 / (len(matrix) - 1), axes[:k].T


def find_nearest_neighbors(
    queries: np.ndarray, references: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest references, breaking ties by lowest index."""
    distances = np.array(
        [np.sqrt(np.square(references - query).sum(axis=1)) for query in queries]
    )
    indices = distances.argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def predict_nearest_centroid(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    """Predict each test row's label from the nearest class centroid, as a baseline for classifiers."""
    classes = np.unique(labels)
    return classes[
        find_nearest_neighbors(
            test,
            np.array([train[labels == label].mean(axis=0) for label in classes]),
            1,
        )[0][:, 0]
    ]


def compute_modularity(
    weights: np.ndarray, communities: np.ndarray, resolution: float = 0.5
) -> float:
    """Compute the modularity of a community assignment from a symmetric edge weight matrix."""
    degree_fractions = weights.sum(axis=1) / weights.sum()
    return float(
        (
            (
                weights / weights.sum()
                - resolution * np.outer(degree_fractions, degree_fractions)
            )
            * (communities[:, None] == communities)
        ).sum()
    )


def find_best_modularity(
    weights: np.ndarray, resolution: float = 0.5, n_restarts: int = 5
) -> float:
    """Return the best modularity over several sequential Louvain-style runs on the full matrix."""
    degree_fractions = weights.sum(axis=1) / weights.sum()
    rng = np.random.default_rng(0)

    def move_nodes(gains: np.ndarray, communities: np.ndarray) -> np.ndarray:
        gains = gains - np.diag(gains.diagonal())
        for node in np.concatenate(
            [rng.permutation(len(communities)) for _ in range(8)]
        ):
            communities[node] = np.bincount(
                communities, gains[node], len(communities)
            ).argmax()
        return np.unique(communities, return_inverse=True)[1]

    gains = weights / weights.sum() - resolution * np.outer(
        degree_fractions, degree_fractions
    )
    modularities = []
    for _ in range(n_restarts):
        communities = np.arange(len(weights))
        for _ in range(4):
            communities = move_nodes(gains, communities)
            membership = np.eye(communities.max() + 1)[communities]
            communities = move_nodes(
                membership.T @ gains @ membership, np.arange(membership.shape[1])
            )[communities]
        modularities.append(compute_modularity(weights, communities, resolution))
    return max(modularities)


def is_connected(weights: np.ndarray) -> bool:
    """Return whether every node is reachable from the first node."""
    visited = np.arange(len(weights)) == 0
    for _ in weights:
        visited |= weights[visited].any(axis=0)
    return bool(visited.all())
