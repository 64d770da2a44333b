"""Feature statistics, encoding, splits, folds, oversampling and projections of the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credrisk.functions.columns import nan_to_null
from credrisk.operators.features import fit_categories, fit_encoder, fit_medians
from credrisk.operators.pca import pca_projection as project
from credrisk.operators.sampling import stratified_folds as assign_folds
from credrisk.operators.smote import smote
from credrisk.plans.reference_sql import MODELLING_TABLE_SQL, is_nan_sql
from credrisk.plans.training import SEED, encode, split_rows, training_rows
from credrisk.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from credrisk.session import stored
from credrisk.sources.tables import read_applications


def impute_median_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median of each numeric feature over the training table, and how many application cells it fills."""
    medians = fit_medians(training_rows(spark, base_dir), NUMERIC_FEATURES)
    apps = read_applications(spark, base_dir)
    filled = apps.agg(*[F.count_if(nan_to_null(F.col(c).cast("double")).isNull()).alias(c) for c in NUMERIC_FEATURES]).first()
    return spark.createDataFrame([(c, medians[c], int(filled[c])) for c in NUMERIC_FEATURES],
                                 "feature string, median double, filled bigint")


def impute_mode_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent value of each categorical feature (ties to the smallest) and its count."""
    modes, counts, _ = fit_categories(training_rows(spark, base_dir), CATEGORICAL_FEATURES)
    return spark.createDataFrame([(c, modes[c], counts[c]) for c in CATEGORICAL_FEATURES],
                                 "feature string, mode string, n bigint")


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, population standard deviation and scale (1 when the deviation is 0) per numeric feature."""
    state = fit_encoder(training_rows(spark, base_dir))
    return spark.createDataFrame([(c, state.means[c], state.stds[c], state.scale(c)) for c in NUMERIC_FEATURES],
                                 "feature string, mean double, std double, scale double")


def one_hot_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted levels of each categorical feature with their one-hot slot."""
    _, _, levels = fit_categories(training_rows(spark, base_dir), CATEGORICAL_FEATURES)
    rows = [(c, lvl, i) for c in CATEGORICAL_FEATURES for i, lvl in enumerate(levels[c])]
    return spark.createDataFrame(rows, "feature string, level string, slot int")


def feature_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name of every position of the encoded vector, numeric block first."""
    names = fit_encoder(training_rows(spark, base_dir)).feature_names()
    return spark.createDataFrame(list(enumerate(names)), "position int, name string")


def encoded_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table as vectors.  Its rows are stored before encoding, when they take a fraction of the space."""
    rows = stored(training_rows(spark, base_dir), "training-rows")
    return encode(rows, fit_encoder(rows))


def encode_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every training row as a numeric vector: imputed and scaled numbers, then one-hot categories."""
    return encoded_rows(spark, base_dir).select("id", LABEL, "features")


def stratified_split(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """80/20 train/test assignment with exact stratified quotas."""
    return split_rows(spark, base_dir, seed).select("id", LABEL, "split")


def stratified_folds(spark: SparkSession, base_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """k stratified cross-validation folds of near-equal size and label mix."""
    return assign_folds(training_rows(spark, base_dir), LABEL, k, seed).select("id", LABEL, "fold")


def smote_balance(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Encoded training rows plus synthetic minority rows until the classes are equal."""
    return smote(encoded_rows(spark, base_dir), LABEL, "features", seed)


def _balanced_train(spark: SparkSession, base_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    train = split_rows(spark, base_dir, seed).where(F.col("split") == "train").drop("split")
    enc = encode(train, fit_encoder(train))
    return enc, smote(enc, LABEL, "features", seed, store_new=True)


def class_balance_after_smote(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Class counts and shares of the training part before and after oversampling."""
    before, after = _balanced_train(spark, base_dir, seed)

    def shares(df: DataFrame, stage: str) -> DataFrame:
        c = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
        # One row per class reaches this window.
        return c.select(F.lit(stage).alias("stage"), LABEL, "n",
                        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))

    return shares(before, "before").unionByName(shares(after, "after"))


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoded training rows on their first two principal components."""
    return project(encoded_rows(spark, base_dir), "features", ("id", LABEL))


def pca_balanced_projection(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """The oversampled training part projected on its own first two principal components."""
    _, after = _balanced_train(spark, base_dir, seed)
    return project(after, "features", ("id", LABEL, "synthetic"))


# Reference SQL (DuckDB) stating what the statistics jobs return.

_M = MODELLING_TABLE_SQL

IMPUTE_MEDIAN_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, (SELECT median({c}) FROM ({_M})) AS median, "
    f"(SELECT count(*) FILTER (WHERE {c} IS NULL OR {is_nan_sql(c)}) FROM application_info) AS filled"
    for c in NUMERIC_FEATURES)

IMPUTE_MODE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS mode, count(*) AS n FROM ({_M}) GROUP BY {c} "
    f"ORDER BY n DESC, {c} LIMIT 1)" for c in CATEGORICAL_FEATURES)

STANDARD_SCALE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS std, "
    f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM ({_M})" for c in NUMERIC_FEATURES)

ONE_HOT_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, "
    f"CAST(row_number() OVER (ORDER BY {c}) - 1 AS INTEGER) AS slot FROM (SELECT DISTINCT {c} FROM ({_M}))"
    for c in CATEGORICAL_FEATURES)

FEATURE_NAMES_SQL = f"""
WITH lv AS ({" UNION ALL ".join(
    f"SELECT {i} AS f, 'cat__{c}_' || CAST({c} AS VARCHAR) AS name, row_number() OVER (ORDER BY {c}) AS r "
    f"FROM (SELECT DISTINCT {c} FROM ({_M}))" for i, c in enumerate(CATEGORICAL_FEATURES))}),
nm AS ({" UNION ALL ".join(f"SELECT -1 AS f, 'num__{c}' AS name, {i} AS r" for i, c in enumerate(NUMERIC_FEATURES))}
       UNION ALL SELECT f, name, r FROM lv)
SELECT CAST(row_number() OVER (ORDER BY f, r) - 1 AS INTEGER) AS position, name FROM nm"""
