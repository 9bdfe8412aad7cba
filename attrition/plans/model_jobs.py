"""Jobs that use the stored ensemble or train a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.functions import expressions as X
from attrition.operators import calibration as CA
from attrition.operators import ensemble as E
from attrition.operators import evaluation as EV
from attrition.operators import explanations as EX
from attrition.operators import extract as XT
from attrition.operators import reservation_effect as RE
from attrition.operators import reservations as RS
from attrition.operators import training as TR
from attrition.plans.topic_jobs import load_ensemble
from attrition.sources import tables
from attrition.sources import workspace


def model_tree_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stored tree: weight, size, depth, largest slot used, well-formedness."""
    return E.tree_summary(tables.model_nodes(spark, base_dir), tables.model_trees(spark, base_dir))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the ensemble's total split gain per feature slot."""
    return E.feature_importance(tables.model_nodes(spark, base_dir))


def scored_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean extract row scored with the stored ensemble."""
    return EV.score_extract(tables.extract(spark, base_dir), load_ensemble(spark, base_dir))


def score_subscriber_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean extract row with margin, churn probability, class and its true label."""
    return scored_extract(spark, base_dir).select(
        "subscriber_id", "extract_date", "state", "label", "margin", "p1", "churn_prediction"
    )


def model_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of true against predicted class over the scored extract, all four cells."""
    return EV.confusion_matrix(scored_extract(spark, base_dir))


def model_auc_on_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank AUC and log loss of the ensemble's churn probability on the extract."""
    return EV.auc_and_log_loss(scored_extract(spark, base_dir))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged rows, precision and recall at probability thresholds 0.1 to 0.9."""
    return EV.threshold_sweep(scored_extract(spark, base_dir))


def calibration_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean churn probability against observed churn rate in ten probability bands."""
    return EV.calibration_by_decile(scored_extract(spark, base_dir))


def risk_by_state_from_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state: mean probability, predicted churn share and observed churn rate."""
    return EV.risk_by_state(scored_extract(spark, base_dir))


def score_drift_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract month: mean probability, predicted churn share and observed churn rate."""
    return EV.score_drift_by_month(scored_extract(spark, base_dir))


def cumulative_gains_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of churners caught by calling subscribers from the highest probability band down."""
    return EV.cumulative_gains(scored_extract(spark, base_dir))


def top_risk_subscribers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the five subscribers most likely to churn on their latest extract."""
    return EV.top_risk_subscribers_by_state(scored_extract(spark, base_dir))


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = scored_extract(spark, base_dir).select("subscriber_id", "extract_date", "p1", "margin", "state")
    return EV.current_rows(scored)


def reservations_of_at_risk_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations made by subscribers currently predicted to churn."""
    return RS.of_at_risk_subscribers(tables.reservations(spark, base_dir), _current(spark, base_dir))


def at_risk_without_reservation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers predicted to churn who have no reservation at all."""
    return RS.at_risk_without_reservation(tables.reservations(spark, base_dir), _current(spark, base_dir))


def explain_at_risk_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each subscriber currently predicted to churn, what every feature adds to the model's margin."""
    scored = scored_extract(spark, base_dir)
    # Columns in the order that decides between rows of one month: the probability, then the day minutes.
    others = [c for c in S.FEATURES if c != "total_day_minutes"]
    current = EV.current_rows(scored.select("subscriber_id", "extract_date", "p1", "total_day_minutes", "margin", *others))
    contributions = EX.path_contributions(tables.model_nodes(spark, base_dir), tables.model_trees(spark, base_dir))
    return EX.explain_rows(current.where("margin > 0"), contributions)


def _train_and_reload(spark: SparkSession, clean: DataFrame, model_dir: str | None):
    path = model_dir or workspace.fresh_dir(spark, "churn-model")
    TR.model_save(TR.gbt_train(clean), path)
    return TR.model_load(path)


def train_churn_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the cleaned extract, save with its layout, reload, and score the training rows."""
    train = TR.training_rows(XT.clean_extract(tables.extract(spark, base_dir)))
    model = _train_and_reload(spark, train, model_dir)
    return TR.gbt_score(train, model).select(
        "subscriber_id",
        "extract_date",
        F.when(F.col("churn") == "true", 1.0).otherwise(0.0).alias("label"),
        "p1",
        "prediction",
    )


def score_extract_with_trained_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train a model, then score each subscriber's latest cleaned extract row."""
    clean = XT.clean_extract(tables.extract(spark, base_dir))
    model = _train_and_reload(spark, TR.training_rows(clean), model_dir)
    others = [c for c in clean.columns if c not in ("subscriber_id", "extract_date")]
    latest = clean.groupBy("subscriber_id").agg(F.max(F.struct("extract_date", *others)).alias("r"))
    rows = latest.select("subscriber_id", "r.*")
    scored = TR.gbt_score(rows, model)
    return scored.select(
        "subscriber_id",
        "extract_date",
        "p1",
        F.when(F.col("p1") > 0.5, F.lit("True")).otherwise(F.lit("False")).alias("churn_prediction"),
    )


def retrain_and_promote_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on all months but the latest, and compare the new model with the stored one on the latest.

    If the new model ranks churners better, it is saved with its layout and
    label mapping to ``model_dir``, a folder that must not exist yet.
    Otherwise nothing is saved and the stored model stays in place, also when
    the earlier months lack a class and there is no new model.
    """
    ensemble = load_ensemble(spark, base_dir)
    rows = TR.training_rows(XT.clean_extract(tables.extract(spark, base_dir)))
    latest = F.col("extract_date").eqNullSafe(F.lit(rows.agg(F.max("extract_date")).first()[0]))
    train = rows.where(~latest)
    judged = E.score(rows.where(latest), ensemble).withColumnRenamed("p1", "p1_stored")
    model = TR.gbt_train(train) if train.select("churn").distinct().count() == 2 else None
    judged = TR.gbt_score(judged, model) if model else judged.withColumn("p1", F.lit(None).cast("double"))
    path = workspace.fresh_dir(spark, "model-comparison")
    judged.select(
        "subscriber_id", "extract_date", X.label_class("churn").alias("label"), "p1_stored", F.col("p1").alias("p1_new")
    ).write.parquet(path)
    compared = spark.read.parquet(path)
    better = model is not None and _rank_auc(compared, "p1_new") > _rank_auc(compared, "p1_stored")
    if better:
        model.save(model_dir or workspace.fresh_dir(spark, "promoted-model"))
    return compared.withColumn("promoted", F.lit("new" if better else "stored"))


def _rank_auc(compared: DataFrame, p1: str) -> float:
    """Rank AUC of a probability against ``label``; 0 where a class is missing."""
    text = F.when(F.col("label") == 1, "true").otherwise("false")
    return EV.auc_and_log_loss(compared.select(text.alias("label"), F.col(p1).alias("p1"))).first()["auc"] or 0.0


def churn_reasons_by_service_calls_and_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed and predicted churn for the two strongest drivers together."""
    return EV.churn_reasons(scored_extract(spark, base_dir))


def reservation_follow_up_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether subscribers at risk who made a reservation churned afterwards."""
    return RS.follow_up_outcome(tables.reservations(spark, base_dir), scored_extract(spark, base_dir), tables.extract(spark, base_dir))


def calibrate_churn_probability(spark: SparkSession, base_dir: str, calibration: str | None = None) -> DataFrame:
    """Churn probabilities of the latest month, corrected by what earlier months showed.

    The learnt function is saved under ``calibration`` as ``model``, for the scorer to
    apply, with the squared errors on the latest month before and after as ``errors``.
    """
    path = calibration or workspace.fresh_dir(spark, "calibration")
    scored = EV.with_true_class(scored_extract(spark, base_dir)).select(
        "subscriber_id", "extract_date", F.col("actual").alias("label"), F.round("p1", 9).alias("p1")
    )
    latest = F.col("extract_date").eqNullSafe(F.lit(scored.agg(F.max("extract_date")).first()[0]))
    model = CA.fit_calibration(scored.where(~latest))
    tested = CA.calibrate(scored.where(latest), model)
    if model is not None:
        model.save(f"{path}/model")
    CA.squared_errors(tested).write.parquet(f"{path}/errors")
    return tested


def reservation_effect_on_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn after a reservation beside churn of similar subscribers who made none."""
    return RE.reservation_effect(tables.extract(spark, base_dir), tables.reservations(spark, base_dir))
