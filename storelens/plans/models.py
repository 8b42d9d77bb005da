"""Churn models over a folder of bronze tables: fit once, save, and use the saved model from then on.

A saved model is a folder with the fitted `model` and the `rows` that it was fitted and tested on. Reports take the `path` of
one; without it they fit and save a new one first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import DEFAULT_AS_OF
from storelens.functions.exprs import date_lit
from storelens.operators import churn, features
from storelens.plans import reports
from storelens.plans.reports import AsOf
from storelens.session import new_run_folder
from storelens.sources.sinks import materialize

DRIFT_DATES = ("2025-12-31", "2026-03-31", "2026-04-30")


def save_churn_model(spark: SparkSession, root: str, path: str | None = None,
                     observation_date: AsOf = features.OBSERVATION_DATE) -> str:
    """Fit the 12-feature churn model and save it in the new folder `path`, with its training rows and holdout."""
    path = path or new_run_folder(spark, "churn_model")
    rows = reports.churn_training_data(spark, root, observation_date).withColumn("is_holdout", churn.holdout_flag())
    rows.write.parquet(f"{path}/rows")
    trained = spark.read.parquet(f"{path}/rows").filter("not is_holdout")
    churn.fit_churn_model(trained, churn.POINT_IN_TIME_FEATURES).save(f"{path}/model")
    return path


def save_basic_churn_model(spark: SparkSession, root: str, path: str | None = None, as_of: AsOf = DEFAULT_AS_OF) -> str:
    """Fit the legacy six-feature churn model on every row and save it, with the rows, in the new folder `path`."""
    path = path or new_run_folder(spark, "basic_churn_model")
    reports.churn_features(spark, root, as_of).write.parquet(f"{path}/rows")
    churn.fit_churn_model(spark.read.parquet(f"{path}/rows"), churn.BASIC_FEATURES).save(f"{path}/model")
    return path


def load_churn_model(spark: SparkSession, path: str) -> tuple[PipelineModel, DataFrame]:
    """A saved model and its rows."""
    return PipelineModel.load(f"{path}/model"), spark.read.parquet(f"{path}/rows")


def score_training_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the 12-feature model saved in `path` with label, holdout flag and churn probability; nothing is fitted."""
    model, rows = load_churn_model(spark, path)
    return churn.score_rows(model, rows, churn.POINT_IN_TIME_FEATURES)


def train_churn_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Save the 12-feature model; return every training row with its label, holdout flag and fitted churn probability."""
    return score_training_rows(spark, save_churn_model(spark, root, path))


def train_basic_churn_model(spark: SparkSession, root: str, path: str | None = None, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Save the six-feature model; return every feature row with its label and fitted churn probability."""
    model, rows = load_churn_model(spark, save_basic_churn_model(spark, root, path, as_of))
    return churn.churn_probability(model, rows, churn.BASIC_FEATURES).select("customer_id", "churn_label", "churn_probability")


def predict_churn(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Basic churn features scored: predicted label, probability and both class probabilities."""
    model, rows = load_churn_model(spark, path or save_basic_churn_model(spark, root, as_of=as_of))
    rows = reports.churn_features(spark, root, as_of) if path else rows
    return churn.predict_churn(model, rows).select("customer_id", "predicted_churn_label", "churn_probability",
                                                   "predicted_probs")


def churn_retention_actions(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Buying customers scored for churn with risk band, retention action, priority and value segment."""
    model, _ = load_churn_model(spark, path or save_basic_churn_model(spark, root, as_of=as_of))
    return churn.churn_retention_actions(model, reports.customer_360(spark, root, as_of))


def evaluate_churn_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and ROC AUC of the saved model on its holdout."""
    return churn.evaluate_churn_model(score_training_rows(spark, path or save_churn_model(spark, root)))


def churn_confusion_matrix(spark: SparkSession, root: str, threshold: float = 0.5, path: str | None = None) -> DataFrame:
    """Counts by expected and predicted label over all training rows."""
    return churn.churn_confusion_matrix(score_training_rows(spark, path or save_churn_model(spark, root)), threshold)


def churn_roc_curve(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Recall and false-positive rate at thresholds 0.05 to 0.95."""
    return churn.churn_roc_curve(score_training_rows(spark, path or save_churn_model(spark, root)))


def churn_global_explain(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Mean absolute linear contribution of each of the twelve features."""
    model, rows = load_churn_model(spark, path or save_churn_model(spark, root))
    return churn.churn_global_explain(model, rows, churn.POINT_IN_TIME_FEATURES)


def score_saved_churn_model(spark: SparkSession, root: str, path: str, as_of: AsOf = DEFAULT_AS_OF) -> DataFrame:
    """Score the customers who bought in the 180 days up to `as_of` with the churn model saved in `path`."""
    rows = reports.churn_training_data(spark, root, as_of, outcome_days=0).filter(F.col("customer_id").isNotNull())
    p = F.col("churn_probability")
    risk = F.when(p >= 0.8, "Critical").when(p >= 0.6, "High").when(p >= 0.4, "Medium").otherwise("Low")
    return churn.churn_probability(PipelineModel.load(f"{path}/model"), rows, churn.POINT_IN_TIME_FEATURES).select(
        "customer_id", "order_count", "lifetime_value", "recency_days", "return_count", p,
        (p >= 0.5).cast("int").alias("predicted_churn_label"), risk.alias("churn_risk"))


def churn_scoring_saved_model(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, path: str | None = None) -> DataFrame:
    """Save a churn model, evaluate it on its holdout, then score today's customers from it.

    The measures are written beside the model, and the scores with the time of the run under `scores`.
    """
    path = save_churn_model(spark, root, path)
    evaluate_churn_model(spark, root, path).write.parquet(f"{path}/evaluation")
    scores = score_saved_churn_model(spark, root, path, as_of)
    scores.withColumn("prediction_timestamp", F.current_timestamp()).write.parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores").select(*scores.columns)


def churn_model_drift(spark: SparkSession, root: str, dates: Sequence[str] = DRIFT_DATES, path: str | None = None) -> DataFrame:
    """How well a churn model fitted at the first of `dates` predicts the customers of that and of later dates.

    The model is fitted once. Each date's customers are scored from the saved model, and the scores written beside it.
    """
    path = save_churn_model(spark, root, path, dates[0])
    model = PipelineModel.load(f"{path}/model")
    found = []
    for date in dates:
        rows = reports.churn_training_data(spark, root, date).withColumn("is_holdout", F.lit(False))
        churn.score_rows(model, rows, churn.POINT_IN_TIME_FEATURES).write.parquet(f"{path}/scores/{date}")
        scored = spark.read.parquet(f"{path}/scores/{date}")
        found.append(churn.measure_scores(scored).select(
            date_lit(date).alias("observation_date"), "customers", "churned_customers", "mean_churn_probability", "precision",
            "recall", "log_loss", "roc_auc"))
    return materialize(reduce(DataFrame.unionByName, found), "churn_model_drift")
