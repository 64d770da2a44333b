"""Two-component principal projection of encoded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from credrisk.operators.linalg import dot, principal_components


def pca_projection(df: DataFrame, features: str = "features", keep: tuple[str, ...] = ("id", "default_flg"),
                   k: int = 2) -> DataFrame:
    """keep columns plus pc1..pck: centred rows projected on the leading components.

    Components are unit eigenvectors of the sample covariance, each signed so
    that its largest entry is positive; the projections have mean 0 and
    sample variances equal to the eigenvalues.
    """
    mean, vecs = principal_components(df, features, k)
    return df.select(*keep, *[dot(features, vecs[:, j], mean).alias(f"pc{j + 1}") for j in range(k)])
