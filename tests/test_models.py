import numpy as np
import pytest
from pyspark.sql import functions as F

from credrisk.operators import models
from credrisk.operators.metrics import classification_report
from credrisk.plans import feature_study as fs
from credrisk.plans import training as tr
from tests.oracle import plan


def newton_logistic(x, y, c, iters=50):
    """Minimise C * sum(log-loss) + 0.5 * |w|^2 with a free intercept."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = c * xb.T @ (p - y) + reg @ w
        hess = c * (xb * (p * (1 - p))[:, None]).T @ xb + reg
        w -= np.linalg.solve(hess, grad)
    return w


def test_report_with_no_positive_prediction(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (0, 0)], "y int, p int")
    rows = {r["label"]: r for r in classification_report(df, "y", "p").collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["f1"] == 0.0 and rows["1"]["support"] == 1
    assert rows["accuracy"]["precision"] == pytest.approx(2 / 3)


def test_unbalanced_model_quality(spark, sf001):
    q = tr.train_unbalanced_logistic(spark, sf001).first()
    assert q["test_auc"] >= 0.68


def test_class_balance_after_oversampling(spark, sf001):
    rows = {(r["stage"], r["default_flg"]): r for r in fs.class_balance_after_smote(spark, sf001).collect()}
    majority = max(rows[("before", 0)]["n"], rows[("before", 1)]["n"])
    assert rows[("after", 0)]["n"] == rows[("after", 1)]["n"] == majority
    assert rows[("after", 1)]["share"] == 0.5


def test_scoring_laws(spark, sf001):
    from credrisk.plans import intake, scoring

    decisions = scoring.score_requests_batch(spark, sf001)
    valid = intake.parse_score_requests(spark, sf001).where(F.size("errors") == 0)
    assert decisions.count() == valid.count()
    assert decisions.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert decisions.where(F.col("approved") != (F.col("probability") <= 0.5)).count() == 0
    by_caller = scoring.approval_rate_by_caller(spark, sf001)
    assert by_caller.agg(F.sum("n_scored")).first()[0] == decisions.count()
    book = scoring.score_application_table(spark, sf001)
    assert book.count() == spark.read.parquet(f"{sf001}/application_info.parquet").count()


def test_form_decisions_match_request_decisions(spark, sf0001):
    from credrisk.plans import scoring
    from credrisk.schema import FEATURES
    from credrisk.sources import forms

    model = tr.served_model(spark, sf0001)
    built = forms.answers_to_requests(spark.read.parquet(f"{sf0001}/form_answers.parquet"), 42).where("ok")
    direct = scoring.decide(model, built.select("answer_id", *FEATURES)).select("answer_id", "approved")
    got = scoring.score_form_answers(spark, sf0001).select("answer_id", "approved")
    assert sorted(got.collect()) == sorted(direct.collect())


def test_approval_by_score_bin_covers_the_book(spark, sf001):
    from credrisk.plans import scoring

    rows = scoring.approval_rate_by_score_bin(spark, sf001).orderBy("bin").collect()
    apps = spark.read.parquet(f"{sf001}/application_info.parquet")
    scored = apps.where(F.col("Score_bki").isNotNull() & ~F.isnan("Score_bki")).count()
    assert sum(r["n"] for r in rows) == scored
    assert all(0 <= r["approval_rate"] <= 1 for r in rows)
    assert [r["bin"] for r in rows] == list(range(1, len(rows) + 1))
    # Riskier scores are approved less often.
    assert rows[0]["approval_rate"] > rows[-1]["approval_rate"]


def test_scoring_with_a_missing_model_stops(spark, sf0001):
    from credrisk.plans import scoring

    with pytest.raises(Exception):
        scoring.score_requests_batch(spark, sf0001, model_dir=tr.served_model_path(spark, "missing-model"))


def test_a_damaged_model_stops_scoring_and_is_not_replaced(spark, sf0001, tmp_path):
    from credrisk.plans import scoring

    (tmp_path / "metadata").mkdir()
    with pytest.raises(Exception):
        scoring.score_requests_batch(spark, sf0001, model_dir=str(tmp_path))
    assert [p.name for p in tmp_path.iterdir()] == ["metadata"]


def test_balanced_jobs_have_equal_classes(spark, sf0001):
    for job in (fs.smote_balance, fs.pca_balanced_projection):
        sizes = [r["count"] for r in job(spark, sf0001).groupBy("default_flg").count().collect()]
        assert len(sizes) == 2 and sizes[0] == sizes[1]


def test_cross_validation_scores_each_penalty_on_unseen_folds(spark, sf0001):
    train = tr.split_rows(spark, sf0001).where("split = 'train'").drop("split")
    scores = tr.cross_validated_f1(train, [1e-9, 0.03], k=2)
    assert set(scores) == {1e-9, 0.03} and all(0 <= f1 <= 1 for f1 in scores.values())


def test_tree_rows_are_dealt_evenly(spark):
    rows = spark.range(0, 8000, numPartitions=64).where("id < 1000 OR id % 7 = 0")
    sizes = [len(part) for part in models.dealt_for_trees(rows, 2000).rdd.glom().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) <= 1.2 * sum(sizes) / len(sizes)
    assert models.dealt_for_trees(rows, 1000 * models.TREE_ROWS_PER_TASK).rdd.getNumPartitions() == 1000


def test_passes_over_training_rows_read_only_their_columns(spark, sf0001):
    for rows in (tr.split_rows(spark, sf0001), fs.encoded_rows(spark, sf0001)):
        assert "ReadSchema: struct<default_flg:int>" in plan(rows.select("default_flg"))
