"""Linear support vector machines on sparse rows, and bounded training samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each class is sampled in so many parts, which keeps every ranking short.
SAMPLE_PARTS = 8

Row = tuple[np.ndarray, np.ndarray]


def sample_by_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each class, chosen by a hash of their key.

    ``rows`` should be narrow. Spark cuts every ranking short before it shuffles,
    so a class that holds most rows is no burden.
    """
    order = F.xxhash64(F.col(key).cast("string"), F.lit("sample"))
    part = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(SAMPLE_PARTS))
    ranked = rows.withColumn("_part", part).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(label, "_part").orderBy(order)))
    return ranked.where(F.col("_rank") <= max(1, per_class // SAMPLE_PARTS)).drop("_rank", "_part")


def fit_hinge(rows: list[Row], labels: np.ndarray, width: int, cost: float = 1.0, passes: int = 30, seed: int = 7,
              weights: np.ndarray | None = None) -> np.ndarray:
    """Weights of a squared-hinge-loss linear model by dual coordinate descent.

    Each step solves the dual for one row and keeps the weight vector in step.
    The last weight is the constant term. ``labels`` are 1 and -1; ``weights``
    scale the cost of rows.
    """
    w = np.zeros(width + 1)
    alpha = np.zeros(len(rows))
    slack = 0.5 / (cost * (np.ones(len(rows)) if weights is None else weights))
    curve = np.array([float(v @ v) + 1.0 for _, v in rows]) + slack
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        most = 0.0
        for i in rng.permutation(len(rows)):
            at, values = rows[i]
            slope = labels[i] * (w[at] @ values + w[-1]) - 1 + slack[i] * alpha[i]
            new = max(0.0, alpha[i] - slope / curve[i])
            change = (new - alpha[i]) * labels[i]
            if change:
                most = max(most, abs(slope))
                w[at] += change * values
                w[-1] += change
                alpha[i] = new
        if most < 0.01:
            break
    return w


def margins(rows: list[Row], w: np.ndarray) -> np.ndarray:
    return np.array([w[at] @ values + w[-1] for at, values in rows])


def fit_sigmoid(margin: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities."""
    x = np.stack([margin, np.ones_like(margin)], 1)
    n_pos = positive.sum()
    target = np.where(positive, (n_pos + 1) / (n_pos + 2), 1 / (len(positive) - n_pos + 2))
    beta = np.zeros(2)
    for _ in range(steps):
        p = logistic(x @ beta)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        move = np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * beta)
        beta = beta + np.clip(move, -5, 5)
        if np.abs(move).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
