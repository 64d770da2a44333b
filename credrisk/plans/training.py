"""Training, tuning and evaluation jobs of the default models.

Every job starts from the training table (applications joined to labels,
complete rows).  Rows carry a key taken from the scan (file path and row
position), so splits, folds and oversampling draws are repeatable for a seed
and spread even exact copies over many tasks.  Statistics are fitted on the
training rows only.  Reused intermediate tables are stored in the shared
folder, which cuts their lineage and survives executor loss.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.operators import models
from credrisk.operators.cleaning import join_labels, modelling_table
from credrisk.operators.features import EncoderState, FeatureEncoderModel, encoded_array, fit_encoder
from credrisk.operators.penalty_search import f1_of_fits, fit_strengths
from credrisk.operators.profiling import infer_roles
from credrisk.operators.sampling import stratified_folds as assign_folds, stratified_split as assign_split
from credrisk.operators.smote import smote
from credrisk.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, SERVED_C
from credrisk.session import files_key, path_exists, path_key, stored, work_path
from credrisk.sources.tables import read_applications, read_labels

SEED = 42
TEST_FRACTION = 0.2
# Inverse regularisation grid of the logistic search: 20 values 10^(-4 + 6i/19).
C_GRID = [10 ** (-4 + 6 * i / 19) for i in range(20)]


def training_rows(spark: SparkSession, base_dir: str, missing: str = "drop", extra: Sequence[str] = ()) -> DataFrame:
    """The training table with the ``_rk`` row key; ``missing="impute"`` keeps incomplete feature rows.

    Jobs that go over it more than once store it, or each pass joins the tables again.
    """
    joined = join_labels(read_applications(spark, base_dir, row_key=True), read_labels(spark, base_dir, row_key=True))
    return modelling_table(joined, missing, extra)


def split_rows(spark: SparkSession, base_dir: str, seed: int = SEED, extra: Sequence[str] = ()) -> DataFrame:
    """Training rows with ``split`` ('train' / 'test'), stored.

    ``extra`` application columns go along; they change neither the rows nor their split.
    """
    rows = stored(training_rows(spark, base_dir, extra=extra), "training-rows")
    return stored(assign_split(rows, LABEL, TEST_FRACTION, seed), "split-rows")


def encode(df: DataFrame, state: EncoderState) -> DataFrame:
    keep = [c for c in ["id", LABEL, "_rk"] if c in df.columns]
    return df.select(*keep, encoded_array(state).alias("features"))


def _vectors(encoded: DataFrame) -> DataFrame:
    """What a classifier is fitted to: label and vector alone, since the vectors are most of what is written."""
    return models.with_vectors(encoded).select(LABEL, models.VECTOR)


@dataclass
class FittedModel:
    pipeline: PipelineModel
    state: EncoderState
    n_train: int
    n_fitted: int


def fit_pipeline(train: DataFrame, estimator_factory, oversample: bool = True, seed: int = SEED,
                 numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES, trees: bool = False, weights: bool = False) -> FittedModel:
    """Fit encoder statistics on ``train``, oversample the encoded rows, fit the classifier.

    ``estimator_factory(n_rows)`` builds the Spark ML estimator.  The returned
    pipeline is encoder + classifier; the oversampling step is used only
    while fitting and is not part of it.  ``trees`` deals the rows for a tree
    learner, and ``weights`` adds class weights.
    """
    state = fit_encoder(train, numeric, categorical)
    encoded = encode(train, state)
    n_train = train.count()
    # Encoding the stored rows once more costs less than writing and reading their vectors.
    fitted = _vectors(smote(encoded, LABEL, "features", seed, store_new=True) if oversample else encoded)
    n_fit = fitted.count()
    if trees:
        fitted = models.dealt_for_trees(fitted, n_fit)
    if weights:
        fitted = models.class_weights(fitted)
    clf = estimator_factory(n_fit).fit(fitted)
    encoder = FeatureEncoderModel(state=state.to_json(), outputCol=models.VECTOR)
    return FittedModel(PipelineModel(stages=[encoder, clf]), state, n_train, n_fit)


def _served_factory(c: float = SERVED_C, max_iter: int = 100, tol: float = 1e-4):
    return lambda n: models.logistic(c, n, LABEL, max_iter, tol)


def _quality_row(spark: SparkSession, fm: FittedModel, test: DataFrame, n_train: int) -> DataFrame:
    scored = models.score(fm.pipeline, test).select(LABEL, "probability_default", "predicted").checkpoint()
    f1, auc = models.holdout_quality(scored)
    n_test = test.count()
    return spark.createDataFrame([(n_train, n_test, f1, auc)], "n_train bigint, n_test bigint, test_f1 double, test_auc double")


def served_model_path(spark: SparkSession, name: str = "served", base_dir: str | None = None, seed: int = SEED) -> str:
    """Where a model is saved by default, below ``models/<name>`` in the shared folder.

    The folder's name holds the seed of the split and a key of the training
    files, so a model is never evaluated on rows it was trained on: another
    seed or changed files lead to another folder.
    """
    if not base_dir:
        return work_path(spark, "models", name)
    files = [*read_applications(spark, base_dir).inputFiles(), *read_labels(spark, base_dir).inputFiles()]
    return work_path(spark, "models", name, f"{path_key(base_dir)}-{files_key(spark, files)}-seed{seed}")


def fit_served(train: DataFrame, seed: int = SEED) -> FittedModel:
    """Fit the served model's preprocessing, oversampling and regression to training rows."""
    return fit_pipeline(train, _served_factory(), oversample=True, seed=seed)


def train_served(spark: SparkSession, base_dir: str, seed: int = SEED) -> tuple[FittedModel, DataFrame]:
    """Fit the served model on the stratified 80% part; returns it with the split table."""
    rows = split_rows(spark, base_dir, seed)
    return fit_served(rows.where(F.col("split") == "train"), seed), rows


def train_served_model(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Train the served model, save it (overwriting), and report hold-out F1 and AUC.

    Preprocessing has fixed roles; the minority class is oversampled before
    the L2 logistic fit with C = 0.03359818286283781.
    """
    fm, rows = train_served(spark, base_dir, seed)
    fm.pipeline.write().overwrite().save(model_dir or served_model_path(spark, "served", base_dir, seed))
    return _quality_row(spark, fm, rows.where(F.col("split") == "test"), fm.n_train)


def saved_model(spark: SparkSession, base_dir: str, name: str, train, seed: int = SEED) -> PipelineModel:
    """The model saved as ``name`` for the files of ``base_dir`` and ``seed``, with its preprocessing.

    Only when its folder is absent is it trained first, by ``train(spark, base_dir, path, seed)``, which saves
    it; a damaged model or a storage error stops the job.
    """
    path = served_model_path(spark, name, base_dir, seed)
    if not path_exists(spark, path):
        train(spark, base_dir, path, seed)
    return models.load_model(path)


def served_model(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = SEED) -> PipelineModel:
    """The served model to score with.

    A given ``model_dir`` is loaded as it is, and a missing one stops the job.
    Without one, it is the model saved for ``base_dir``, as :func:`saved_model` finds it.
    """
    return models.load_model(model_dir) if model_dir else saved_model(spark, base_dir, "served", train_served_model, seed)


def train_unbalanced_logistic(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                              seed: int = SEED) -> DataFrame:
    """The earlier model: same preprocessing, no oversampling, C = 1.0, up to 1,000 iterations; saved."""
    rows = split_rows(spark, base_dir, seed)
    fm = fit_pipeline(rows.where(F.col("split") == "train"), _served_factory(1.0, 1000), oversample=False, seed=seed)
    fm.pipeline.write().overwrite().save(model_dir or served_model_path(spark, "unbalanced", base_dir, seed))
    return _quality_row(spark, fm, rows.where(F.col("split") == "test"), fm.n_train)


def inferred_roles(df: DataFrame) -> tuple[list[str], list[str]]:
    roles = infer_roles(df.schema, exclude=["id", LABEL, "_rk", "split", "fold"])
    return [c for c, _, r, _ in roles if r == "numeric"], [c for c, _, r, _ in roles if r == "categorical"]


def draw_grid(seed: int = SEED, draws: int = 10) -> list[float]:
    """``draws`` distinct grid values, repeatable for a seed, in grid order."""
    picks = sorted(random.Random(seed).sample(range(len(C_GRID)), draws))
    return [C_GRID[i] for i in picks]


def cross_validated_f1(train: DataFrame, cs: list[float], k: int = 5, seed: int = SEED, numeric=NUMERIC_FEATURES,
                       categorical=CATEGORICAL_FEATURES, max_iter: int = 100, parallelism: int = 4) -> dict[float, float]:
    """Mean class-1 F1 over k stratified folds for each C.

    Each fold fits its encoder and oversampling on the other folds once, and all
    C values are then fitted to that table together.  Folds run as concurrent
    Spark jobs.
    """
    folds = stored(assign_folds(train, LABEL, k, seed), "folds")

    def judge(f: int) -> list[float]:
        fit_part = folds.where(F.col("fold") != f)
        state = fit_encoder(fit_part, numeric, categorical)
        balanced = smote(encode(fit_part, state), LABEL, "features", seed, store_new=True)
        return f1_of_fits(encode(folds.where(F.col("fold") == f), state), fit_strengths(balanced, cs, LABEL, max_steps=max_iter), LABEL)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        by_fold = list(pool.map(judge, range(k)))
    return {c: sum(scores) / k for c, scores in zip(cs, zip(*by_fold))}


def tune_logistic_c(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Cross-validated class-1 F1 for ten drawn grid values of C, ranked."""
    rows = split_rows(spark, base_dir, seed)
    scores = cross_validated_f1(rows.where(F.col("split") == "train").drop("split"), draw_grid(seed), 5, seed)
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame([(c, f, i + 1) for i, (c, f) in enumerate(ranked)], "c double, mean_f1 double, rank int")


def train_tuned_logistic(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Roles inferred from types, C chosen by cross-validated F1, then oversampling and the final fit; saved."""
    rows = split_rows(spark, base_dir, seed)
    train = rows.where(F.col("split") == "train").drop("split")
    numeric, categorical = inferred_roles(train)
    scores = cross_validated_f1(train, draw_grid(seed), 5, seed, numeric, categorical, max_iter=1000)
    best_c, cv_f1 = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    fm = fit_pipeline(train, _served_factory(best_c, 1000), True, seed, numeric, categorical)
    fm.pipeline.write().overwrite().save(model_dir or served_model_path(spark, "tuned", base_dir, seed))
    q = _quality_row(spark, fm, rows.where(F.col("split") == "test"), fm.n_train).first()
    return spark.createDataFrame([(best_c, cv_f1, q["n_train"], q["n_test"], q["test_f1"], q["test_auc"])],
                                 "best_c double, cv_f1 double, n_train bigint, n_test bigint, test_f1 double, test_auc double")


#: Settings of the tree models.
BOOSTED_DEEP = {"depth": 9, "rate": 0.05, "trees": 300}
BOOSTED_BINNED = {"depth": 6, "rate": 0.03, "trees": 500, "bins": 128}
FOREST = {"trees": 300, "depth": 12, "min_leaf": 1, "features": "sqrt", "bootstrap": True, "weight": "_w"}


def _tree_preset(spark: SparkSession, base_dir: str, name: str, factory, model_dir: str | None, seed: int,
                 weights: bool = False) -> DataFrame:
    rows = split_rows(spark, base_dir, seed)
    fm = fit_pipeline(rows.where(F.col("split") == "train"), factory, True, seed, trees=True, weights=weights)
    fm.pipeline.write().overwrite().save(model_dir or served_model_path(spark, name, base_dir, seed))
    return _quality_row(spark, fm, rows.where(F.col("split") == "test"), fm.n_fitted)


def boosted_trees_deep_preset(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Gradient-boosted trees: depth 9, rate 0.05, 300 trees, on the oversampled training part; saved."""
    return _tree_preset(spark, base_dir, "boosted-deep", lambda n: models.boosted_trees(**BOOSTED_DEEP), model_dir, seed)


def boosted_trees_binned_preset(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Gradient-boosted trees: depth 6, rate 0.03, 500 trees, 128 bins, on the oversampled training part; saved."""
    return _tree_preset(spark, base_dir, "boosted-binned", lambda n: models.boosted_trees(**BOOSTED_BINNED), model_dir, seed)


def random_forest_balanced(spark: SparkSession, base_dir: str, model_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Class-weighted random forest: 300 trees, depth 12, square-root features, bootstrap; saved."""
    return _tree_preset(spark, base_dir, "forest", lambda n: models.random_forest(**FOREST), model_dir, seed, weights=True)
