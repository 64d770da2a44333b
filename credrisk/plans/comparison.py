"""Tuned comparison of four classifier families on one oversampled training set.

The training part is split, encoded and oversampled once, as for the served
model.  Each family draws distinct points of its grid, scores each point by
mean class-1 F1 over stratified folds of the oversampled rows, refits the
best point on all of them, and is judged on the untouched test part.  Fold
fits of all families run as concurrent Spark jobs from driver threads.
"""

from __future__ import annotations

import itertools
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from credrisk.operators import metrics, models
from credrisk.operators.features import fit_encoder
from credrisk.operators.sampling import stratified_folds
from credrisk.operators.smote import smote
from credrisk.plans.training import C_GRID, SEED, encode, split_rows
from credrisk.schema import LABEL
from credrisk.session import new_output_dir

# Search spaces of the four families: parameter name -> candidate values.
GRIDS = {
    "logistic": {"C": C_GRID},
    "boosted_deep": {"max_depth": [7, 9, 10], "learning_rate": [0.02, 0.05, 0.1], "n_estimators": [200, 300, 400]},
    "boosted_binned": {"iterations": [300, 500, 800], "learning_rate": [0.01, 0.03, 0.05], "depth": [4, 6, 8],
                       "border_count": [64, 128]},
    "random_forest": {"n_estimators": [100, 300, 500], "max_depth": [8, 12, 15], "min_samples_leaf": [1, 5, 10],
                      "max_features": ["sqrt", "log2", "all"], "bootstrap": [True, False]},
}
# (grid points drawn, cross-validation folds) per family.
SEARCH = {"logistic": (10, 5), "boosted_deep": (10, 4), "boosted_binned": (5, 4), "random_forest": (5, 4)}


def grid_points(family: str) -> list[dict]:
    grid = GRIDS[family]
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


def draw_points(family: str, seed: int = SEED) -> list[dict]:
    points = grid_points(family)
    draws = SEARCH[family][0]
    return [points[i] for i in sorted(random.Random(f"{seed}:{family}").sample(range(len(points)), draws))]


def estimator(family: str, params: dict, n_rows: int):
    if family == "logistic":
        return models.logistic(params["C"], n_rows, LABEL)
    if family == "boosted_deep":
        return models.boosted_trees(params["max_depth"], params["learning_rate"], params["n_estimators"])
    if family == "boosted_binned":
        return models.boosted_trees(params["depth"], params["learning_rate"], params["iterations"],
                                    params["border_count"])
    return models.random_forest(params["n_estimators"], params["max_depth"], params["min_samples_leaf"],
                                "all" if params["max_features"] == "all" else params["max_features"],
                                params["bootstrap"], "_w")


def _f1(model, rows: DataFrame) -> float:
    scored = models.default_probability(model.transform(rows)).withColumn(
        "predicted", (F.col("probability_default") > 0.5).cast("int"))
    return float(metrics.f1_from_counts(metrics.confusion_counts(scored, LABEL, "predicted")).first()["f1"])


def run_experiment(spark: SparkSession, base_dir: str, seed: int = SEED, parallelism: int = 4) -> dict:
    """All parts of the experiment: leaderboard, class shares, winner importances."""
    rows = split_rows(spark, base_dir, seed)
    train = rows.where(F.col("split") == "train").drop("split")
    state = fit_encoder(train)
    encoded = encode(train, state).checkpoint()
    balanced = models.class_weights(models.with_vectors(smote(encoded, LABEL, "features", seed))).checkpoint()
    n_bal = balanced.count()
    test = models.with_vectors(encode(rows.where(F.col("split") == "test").drop("split"), state)).checkpoint()
    folds = {k: stratified_folds(balanced.drop("_rk") if "_rk" in balanced.columns else balanced, LABEL, k, seed)
             .checkpoint() for k in sorted({f for _, f in SEARCH.values()})}

    tasks = []
    for family, (_, k) in SEARCH.items():
        for i, params in enumerate(draw_points(family, seed)):
            for f in range(k):
                tasks.append((family, i, params, k, f))

    def fit_fold(task):
        family, i, params, k, f = task
        fit_rows = folds[k].where(F.col("fold") != f)
        model = estimator(family, params, fit_rows.count()).fit(fit_rows)
        return family, i, _f1(model, folds[k].where(F.col("fold") == f))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(fit_fold, tasks))
    board = []
    for family in SEARCH:
        points = draw_points(family, seed)
        means = [sum(s for fam, j, s in results if fam == family and j == i) / SEARCH[family][1]
                 for i in range(len(points))]
        best = max(range(len(points)), key=lambda i: (means[i], -i))
        model = estimator(family, points[best], n_bal).fit(balanced)
        scored = models.score(model, test)
        f1, auc = models.holdout_quality(scored)
        board.append((family, {k: str(v) for k, v in points[best].items()}, means[best], f1, auc, model))
    board.sort(key=lambda r: (-r[3], r[0]))
    leaderboard = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], i + 1) for i, r in enumerate(board)],
        "model string, best_params map<string,string>, cv_f1 double, test_f1 double, test_auc double, rank int")
    winner = board[0][5]
    names = state.feature_names()
    if isinstance(winner, (GBTClassificationModel, RandomForestClassificationModel)):
        imp = winner.featureImportances.toArray()
        order = sorted(range(len(imp)), key=lambda j: (-imp[j], j))[:20]
        importances = spark.createDataFrame([(r + 1, names[j], float(imp[j])) for r, j in enumerate(order)],
                                            "rank int, name string, importance double")
    else:
        importances = spark.createDataFrame([], "rank int, name string, importance double")

    def shares(df: DataFrame, stage: str) -> DataFrame:
        c = df.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
        return c.select(F.lit(stage).alias("stage"), LABEL, "n",
                        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))

    return {"leaderboard": leaderboard, "importances": importances,
            "class_shares": shares(encoded, "before").unionByName(shares(balanced, "after"))}


def model_comparison_experiment(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                seed: int = SEED) -> DataFrame:
    """Leaderboard of the four tuned families by hold-out class-1 F1.

    Class shares and the winner's importances are written next to it under
    ``out_dir`` (default: a new folder below ``reports/model_comparison`` in the shared folder).
    """
    parts = run_experiment(spark, base_dir, seed)
    target = out_dir or new_output_dir(spark, "reports", "model_comparison")
    for name in ("leaderboard", "importances", "class_shares"):
        parts[name].write.parquet(f"{target}/{name}")
    return spark.read.parquet(f"{target}/leaderboard")


def feature_importance(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """The twenty largest importances of the comparison winner; empty when it is the logistic model."""
    return run_experiment(spark, base_dir, seed)["importances"]
