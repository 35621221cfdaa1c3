"""Labelled rows for fitting: a bounded sample, looked up by id inside the tasks that read the texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default bound on labelled rows used for fitting; all other statistics cover all documents.
MOST_LABELS = 200_000


def labelled_sample(labels: DataFrame, key: str, label: str, most: int = MOST_LABELS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ids and their 0/1 labels: all labelled rows, or the ``most`` of smallest hash. Rows without id or label are left out."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).cast("long").alias("id")).agg(F.max(label).cast("int").alias("y"))
    rows = known.orderBy(F.xxhash64("id"), "id").limit(most).toArrow().to_pandas()
    rows = rows.sort_values("id")
    return rows["id"].to_numpy(np.int64), rows["y"].to_numpy(np.int64)


def look_up(ids: np.ndarray, labels: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Label of each wanted id, -1 where it has none."""
    if not len(ids):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    return np.where(ids[at] == wanted, labels[at], -1)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression of ``y`` on the columns of ``x`` and a constant, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.column_stack((x, np.ones(len(x)))) @ w, -30, 30)))
