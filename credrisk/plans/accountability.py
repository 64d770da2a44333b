"""Account for the served model's decisions: reasons for declined applicants, and equal treatment of groups."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.operators import models
from credrisk.plans.intake import parsed_requests
from credrisk.plans.monitoring import first_valid
from credrisk.plans.scoring import decide
from credrisk.plans.training import SEED, served_model, split_rows
from credrisk.schema import LABEL
from credrisk.sources.tables import read_applications

#: Most reasons that a declined applicant is given.
REASONS = 4


def contributions(model: PipelineModel) -> dict[str, Column]:
    """How much each feature of a row scored by ``model`` moves its log-odds of default.

    A logistic model adds up one part per encoded slot.  A feature's contribution is the sum of its slots'
    parts, minus the mean of that sum over the rows the model was trained on.
    """
    encoder, classifier = model.stages
    state, weights = encoder.encoder_state(), classifier.coefficients.toArray().tolist()
    if len(state.slot_means) != len(weights):
        raise ValueError("the saved model lacks the means of its training rows; train it again")
    slots = vector_to_array(F.col(models.VECTOR))
    found = {}
    for feature, places in state.feature_slots().items():
        usual = sum(weights[i] * state.slot_means[i] for i in places)
        found[feature] = sum((F.lit(weights[i]) * slots[i] for i in places), F.lit(0.0)) - F.lit(usual)
    return found


def largest_reasons(parts: dict[str, Column], most: int = REASONS) -> Column:
    """The features with the largest contributions above 0, largest first, ties by name."""
    items = F.array(*[F.struct((-part).alias("less"), F.lit(name).alias("feature")) for name, part in parts.items()])
    return F.slice(F.array_sort(F.filter(items, lambda item: item["less"] < 0)), 1, most)


def decline_reasons(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Name up to four features that told most against each declined request: request_id, rank, feature, contribution.

    Reasons come from the model that decides, and are worked out row by row before deliveries of a request are compared.
    """
    model = served_model(spark, base_dir, model_dir)
    decided = decide(model, parsed_requests(spark, base_dir))
    reasons = F.when(~F.col("approved"), largest_reasons(contributions(model)))
    first = first_valid(decided.withColumn("reasons", reasons), ["reasons"])
    return (first.select("request_id", F.posexplode("reasons").alias("at", "reason"))
            .select("request_id", (F.col("at") + 1).alias("rank"), "reason.feature", (-F.col("reason.less")).alias("contribution")))


def _by_group(df: DataFrame, *columns: str) -> DataFrame:
    """One row per row and group it belongs to: attribute, value and the given columns."""
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    groups = F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value"))
                       for name, value in (("gender_cd", F.col("gender_cd")), ("age", decade))])
    return df.select(F.explode(groups).alias("group"), *columns).select("group.*", *columns).where(F.col("value").isNotNull())


def approval_fairness_audit(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Compare the served model's approvals between women and men, and between age decades.

    Per group: n applications, the share approved, that share over the share of all other groups of the attribute, and,
    among test applicants who repaid, their number and the share that the model would have declined.
    """
    model = served_model(spark, base_dir, seed=seed)
    applications = _by_group(decide(model, read_applications(spark, base_dir)), "approved")
    groups = applications.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"), F.count_if("approved").alias("yes"))
    everyone = groups.groupBy("attribute").agg(F.sum("n").alias("all_n"), F.sum("yes").alias("all_yes"))

    test = split_rows(spark, base_dir, seed, extra=["gender_cd"]).where((F.col("split") == "test") & (F.col(LABEL) == 0))
    repaid = (_by_group(decide(model, test), "approved").groupBy("attribute", "value")
              .agg(F.count(F.lit(1)).alias("n_repaid"), F.avg((~F.col("approved")).cast("double")).alias("wrongly_declined_share")))

    share = F.col("yes") / F.col("n")
    others = F.try_divide((F.col("all_yes") - F.col("yes")).cast("double"), F.col("all_n") - F.col("n"))
    return (groups.join(everyone, "attribute").join(repaid, ["attribute", "value"], "left")
            .select("attribute", "value", "n", share.alias("approved_share"), F.try_divide(share, others).alias("approval_ratio"),
                    F.coalesce("n_repaid", F.lit(0)).cast("long").alias("n_repaid"), "wrongly_declined_share"))
