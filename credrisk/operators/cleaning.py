"""Joining applications to labels and building the analysis and modelling tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credrisk.functions.columns import with_nan_as_null
from credrisk.schema import APPLICATION_COLUMNS, FEATURES, KEY, LABEL, UNUSED_COLUMNS

JOINED_COLUMNS = [n for n, _ in APPLICATION_COLUMNS] + [LABEL]
MODELLING_COLUMNS = [KEY, *FEATURES, LABEL]


def join_labels(applications: DataFrame, labels: DataFrame, null_safe: bool = False) -> DataFrame:
    """Inner equi-join of applications and labels on ``id``.

    Repeated ids multiply rows and null ids never match, as in any SQL
    inner join; with ``null_safe`` a null id matches a null id, as a pandas
    merge does.  When both inputs carry a ``_rk`` row key, the joined row gets
    a key combining the two, so each joined row stays distinguishable.
    Catalyst chooses broadcast or sort-merge; AQE splits a skewed id.
    """
    a_cols = [F.col(f"a.{n}") for n, _ in APPLICATION_COLUMNS]
    out = [*a_cols, F.col(f"l.{LABEL}")]
    if "_rk" in applications.columns and "_rk" in labels.columns:
        out.append(F.xxhash64(F.col("a._rk"), F.col("l._rk")).alias("_rk"))
    return (applications.alias("a")
            .join(labels.alias("l"), F.col("a.id").eqNullSafe(F.col("l.id")) if null_safe
                  else F.col("a.id") == F.col("l.id"), "inner")
            .select(*out))


def drop_unknown_checked(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns, failing on a name that is not there (Spark ignores those)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    return df.drop(*names)


def analysis_rows(joined: DataFrame) -> DataFrame:
    """Complete labelled rows of the segment study.

    NaN is turned into NULL, then a row with a null in any of the 20 joined
    columns is removed; the label is cast to int.
    """
    keep = [c for c in joined.columns if c == "_rk"]
    df = with_nan_as_null(joined.select(*JOINED_COLUMNS, *keep))
    return df.dropna(how="any", subset=JOINED_COLUMNS).withColumn(LABEL, F.col(LABEL).cast("int"))


def modelling_table(joined: DataFrame, missing: str = "drop", extra: Sequence[str] = ()) -> DataFrame:
    """The training table: id, the 15 features and the integer label.

    ``application_dt``, ``sample_cd`` and ``gender_cd`` are dropped and NaN
    is treated as null.  With ``missing="drop"`` (the default) a row with a
    null in any kept column is removed; with ``missing="impute"`` only rows
    without an id or label are removed and the encoder fills the features.
    Values stay as stored.  Columns named in ``extra`` are kept as well; a
    null in them removes no row.
    """
    if missing not in ("drop", "impute"):
        raise ValueError(f"missing must be 'drop' or 'impute', not {missing!r}")
    keep = [*extra, *[c for c in joined.columns if c == "_rk"]]
    dropped = drop_unknown_checked(joined, [c for c in UNUSED_COLUMNS if c != KEY and c not in extra])
    df = with_nan_as_null(dropped.select(*MODELLING_COLUMNS, *keep))
    subset = MODELLING_COLUMNS if missing == "drop" else [KEY, LABEL]
    return df.dropna(how="any", subset=subset).withColumn(LABEL, F.col(LABEL).cast("int"))
