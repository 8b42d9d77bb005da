"""Churn classification with MLlib logistic regression, its evaluation and scoring rules.

Fitting aggregates gradients on the executors (MLlib's tree aggregation);
only the small coefficient vector lives on the driver. The holdout is chosen
by a hash of `customer_id`, so it does not depend on partitioning or order.
Metrics are single aggregates over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT_IN_TIME_FEATURES = ["order_count", "lifetime_value", "avg_order_value", "total_units", "category_diversity",
                          "product_diversity", "store_diversity", "recency_days", "customer_tenure_days",
                          "monthly_purchase_frequency", "return_count", "refund_amount"]
BASIC_FEATURES = ["order_count", "lifetime_value", "avg_order_value", "recency_days", "category_diversity",
                  "return_count"]
LABEL = "churn_label"

# Fixed retention texts, one per rule of `retention_actions`, in rule order.
RETENTION_ACTIONS = [
    "Executive outreach with a personalised loyalty offer",
    "Send a win-back offer",
    "Offer a targeted discount and loyalty bonus",
    "Send a personalised re-engagement campaign",
    "Send product recommendations",
    "Maintain regular engagement",
]


def holdout_flag(fraction: float = 0.2, key: str = "customer_id") -> Column:
    """True for about `fraction` of keys, decided by a hash of the key alone."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(10000)) < F.lit(int(round(fraction * 10000)))


def _features_double(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select("*", *[F.col(f).cast("double").alias(f"_f_{f}") for f in features])


def class_weights(df: DataFrame, label: str = LABEL) -> dict[int, float]:
    """Weight n / (2 * n_class) per class; fails when only one class is present."""
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect() if r[0] is not None}
    if len(counts) < 2 or min(counts.values()) == 0:
        raise ValueError(f"churn model needs both label classes; found {sorted(counts)} in the training rows")
    n = sum(counts.values())
    return {c: n / (2.0 * k) for c, k in counts.items()}


def fit_churn_model(train: DataFrame, features: Sequence[str], max_iter: int = 50, tol: float = 1e-6,
                    label: str = LABEL) -> PipelineModel:
    """Class-weighted logistic regression with an intercept; NULL features take the column mean."""
    weights = class_weights(train, label)
    data = _features_double(train, features).withColumn(
        "_weight", F.when(F.col(label) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0])))
    data = data.withColumn("_label", F.col(label).cast("double"))
    cols = [f"_f_{f}" for f in features]
    imputer = Imputer(inputCols=cols, outputCols=[f"_i_{f}" for f in features], strategy="mean")
    assembler = VectorAssembler(inputCols=[f"_i_{f}" for f in features], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_weight", maxIter=max_iter,
                            tol=tol, fitIntercept=True, standardization=True, regParam=0.0)
    return Pipeline(stages=[imputer, assembler, lr]).fit(data)


def churn_probability(model: PipelineModel, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """`rows` with `churn_probability` (probability of label 1) and `_p0` appended."""
    scored = model.transform(_features_double(rows, features))
    probs = vector_to_array(F.col("probability"))
    out = scored.select(*rows.columns, probs[1].alias("churn_probability"), probs[0].alias("_p0"))
    return out


def predict_churn(model: PipelineModel, rows: DataFrame, features: Sequence[str] = BASIC_FEATURES,
                  threshold: float = 0.5) -> DataFrame:
    """Predicted label and class probabilities for each row."""
    scored = churn_probability(model, rows, features)
    p1 = F.coalesce(F.col("churn_probability"), F.lit(0.0))
    probs = F.array(F.struct(F.lit(1).alias("label"), p1.alias("prob")),
                    F.struct(F.lit(0).alias("label"), F.col("_p0").alias("prob")))
    return scored.select(*rows.columns, F.when(p1 >= threshold, 1).otherwise(0).cast("int")
                         .alias("predicted_churn_label"), p1.alias("churn_probability"),
                         probs.alias("predicted_probs"))


def train_and_score(train: DataFrame, features: Sequence[str], holdout_fraction: float | None = 0.2,
                    max_iter: int = 50) -> tuple[PipelineModel, DataFrame]:
    """Fit on the non-holdout rows; return the model and every row with `is_holdout` and its probability."""
    flagged = train.withColumn("is_holdout", holdout_flag(holdout_fraction) if holdout_fraction else F.lit(False))
    model = fit_churn_model(flagged.filter(~F.col("is_holdout")), features, max_iter)
    return model, score_rows(model, flagged, features)


def score_rows(model: PipelineModel, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Labelled rows with `is_holdout`, reduced to customer, label, that flag and the model's churn probability."""
    return churn_probability(model, rows, features).select(
        "customer_id", F.col(LABEL).cast("int").alias(LABEL), "is_holdout", "churn_probability")


def _confusion(p: Column, y: Column, t: float) -> list[Column]:
    pos = p >= F.lit(t)
    return [F.count_if(pos & (y == 1)), F.count_if(pos & (y == 0)), F.count_if(~pos & (y == 0)),
            F.count_if(~pos & (y == 1))]


def evaluate_churn_model(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and exact ROC AUC over the holdout rows."""
    return measure_scores(scored.filter("is_holdout"), threshold).select(
        "precision", "recall", "accuracy", "f1_score", "log_loss", "roc_auc")


def measure_scores(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The same measures over all rows of `scored`, with their number, the churned among them and the mean probability."""
    p, y = F.col("churn_probability"), F.col(LABEL)
    tp, fp, tn, fn = _confusion(p, y, threshold)
    clipped = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(y * F.log(clipped) + (1 - y) * F.log(1 - clipped))
    agg = scored.agg(tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn"), F.avg(loss).alias("log_loss"),
                   F.count_if(y == 1).alias("churned_customers"), F.count_if(y == 0).alias("_neg"),
                     F.count("*").alias("customers"), F.avg(p).alias("mean_churn_probability"))
    # Exact area: numBins=0 keeps every distinct score (tied scores form one ROC step, counting half).
    pos_neg = agg.select("churned_customers", "_neg").first()
    auc = None
    if pos_neg and pos_neg[0] and pos_neg[1]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="_y",
                                            metricName="areaUnderROC", numBins=0).evaluate(
            scored.select(F.col("churn_probability"), y.cast("double").alias("_y")))
    div = F.try_divide
    precision = div(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    recall = div(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    total = (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("double")
    f1 = div(2 * precision * recall, precision + recall)
    return agg.select("customers", "churned_customers", "mean_churn_probability", precision.alias("precision"), recall.alias("recall"),
                      div((F.col("tp") + F.col("tn")).cast("double"), total).alias("accuracy"),
                      f1.alias("f1_score"), F.col("log_loss"), F.lit(auc).cast("double").alias("roc_auc"))


def churn_confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows for expected labels 0 and 1 with counts predicted 0 and 1."""
    p, y = F.col("churn_probability"), F.col(LABEL)
    tp, fp, tn, fn = _confusion(p, y, threshold)
    agg = scored.agg(tp.alias("tp"), fp.alias("fp"), tn.alias("tn"), fn.alias("fn"))
    rows = F.array(F.struct(F.lit(0).alias("expected_label"), F.col("tn").alias("predicted_0"),
                            F.col("fp").alias("predicted_1")),
                   F.struct(F.lit(1).alias("expected_label"), F.col("fn").alias("predicted_0"),
                            F.col("tp").alias("predicted_1")))
    return agg.select(F.inline(rows))


ROC_THRESHOLDS = [round(i / 20, 2) for i in range(1, 20)]


def churn_roc_curve(scored: DataFrame, thresholds: Sequence[float] = ROC_THRESHOLDS) -> DataFrame:
    """Recall and false-positive rate at each threshold, with the four confusion counts.

    One pass: all thresholds' counts are conditional counts of one aggregate.
    """
    p, y = F.col("churn_probability"), F.col(LABEL)
    aggs = []
    for i, t in enumerate(thresholds):
        for name, c in zip(("tp", "fp", "tn", "fn"), _confusion(p, y, t)):
            aggs.append(c.alias(f"{name}{i}"))
    agg = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("true_positives"),
                              F.col(f"fp{i}").alias("false_positives"), F.col(f"tn{i}").alias("true_negatives"),
                              F.col(f"fn{i}").alias("false_negatives")) for i, t in enumerate(thresholds)])
    out = agg.select(F.inline(rows))
    return out.select(
        "threshold",
        F.try_divide(F.col("true_positives").cast("double"),
                     (F.col("true_positives") + F.col("false_negatives")).cast("double")).alias("recall"),
        F.try_divide(F.col("false_positives").cast("double"),
                     (F.col("false_positives") + F.col("true_negatives")).cast("double")).alias("false_positive_rate"),
        "true_positives", "false_positives", "true_negatives", "false_negatives")


def coefficients(model: PipelineModel) -> list[float]:
    """Fitted weights on the original feature scale (the logistic stage is last)."""
    return list(model.stages[-1].coefficients.toArray())


def churn_global_explain(model: PipelineModel, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Mean |w_f * (x_f - mean x_f)| per feature over `rows`; a NULL value counts as the mean."""
    w = coefficients(model)
    x = _features_double(rows, features)
    means = x.agg(*[F.avg(f"_f_{f}").alias(f) for f in features])
    joined = x.select(*[f"_f_{f}" for f in features])
    mean_row = means.first()
    terms = []
    for f, wf in zip(features, w):
        centred = F.coalesce(F.col(f"_f_{f}") - F.lit(mean_row[f]), F.lit(0.0))
        terms.append(F.avg(F.abs(F.lit(float(wf)) * centred)).alias(f))
    agg = joined.agg(*terms)
    rows_ = F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.lit(0.0)).alias("attribution"))
                      for f in features])
    return agg.select(F.inline(rows_))


def retention_actions(scored: DataFrame) -> DataFrame:
    """Risk band, retention action, priority and value segment from `churn_probability` and `lifetime_value`."""
    p, v = F.col("churn_probability"), F.col("lifetime_value")
    risk = F.when(p >= 0.8, "Critical").when(p >= 0.6, "High").when(p >= 0.4, "Medium").otherwise("Low")
    a = RETENTION_ACTIONS
    action = (F.when((p >= 0.8) & (v >= 100000), a[0]).when(p >= 0.8, a[1]).when((p >= 0.6) & (v >= 25000), a[2])
              .when(p >= 0.6, a[3]).when(p >= 0.4, a[4]).otherwise(a[5]))
    priority = (F.when((p >= 0.8) & (v >= 100000), 1).when((p >= 0.6) & (v >= 25000), 2).when(p >= 0.4, 3)
                .otherwise(4))
    segment = (F.when(v >= 100000, "High Value").when(v >= 25000, "Medium Value").when(v > 0, "Standard Value")
               .otherwise("No Value"))
    return scored.select("*", risk.alias("churn_risk"), action.alias("recommended_retention_action"),
                         priority.cast("int").alias("retention_priority"), segment.alias("customer_value_segment"))


def churn_retention_actions(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Score customer profiles that have bought with the basic model, then apply the retention rules."""
    rows = profiles.filter(F.col("customer_id").isNotNull() & F.col("recency_days").isNotNull()).select(
        "customer_id", F.col("total_orders").alias("order_count"),
        F.col("customer_lifetime_value").alias("lifetime_value"), F.col("average_order_value").alias("avg_order_value"),
        "recency_days", F.col("unique_categories_purchased").alias("category_diversity"),
        F.col("total_returns").alias("return_count"))
    scored = predict_churn(model, rows, BASIC_FEATURES).drop("predicted_probs")
    return retention_actions(scored)
