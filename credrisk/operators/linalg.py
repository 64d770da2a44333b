"""Principal directions of an ARRAY<DOUBLE> column, with Spark ML doing the heavy part.

Spark ML's PCA builds the d x d covariance with a tree aggregate of per-task
Gramians, so only d x d numbers reach the driver whatever the row count.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def principal_components(df: DataFrame, array_col: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Column means and the k leading unit components (columns of a d x k matrix).

    Each component is signed so that its entry of largest absolute value is positive.
    """
    vec = df.select(array_to_vector(F.col(array_col)).alias("_v"))
    model = PCA(k=k, inputCol="_v", outputCol="_pc").fit(vec)
    comps = np.array(model.pc.toArray(), dtype=float)
    for j in range(comps.shape[1]):
        i = int(np.argmax(np.abs(comps[:, j])))
        if comps[i, j] < 0:
            comps[:, j] = -comps[:, j]
    mean = np.array(vec.select(Summarizer.mean(F.col("_v")).alias("m")).first()["m"].toArray(), dtype=float)
    return mean, comps


def dot(array_col: str, weights: np.ndarray, offset: np.ndarray | None = None):
    """sum_i (x[i] - offset[i]) * w[i] as one built-in expression."""
    off = offset if offset is not None else np.zeros(len(weights))
    total = F.lit(0.0)
    for i, w in enumerate(weights):
        total = total + (F.col(array_col)[i] - F.lit(float(off[i]))) * F.lit(float(w))
    return total
