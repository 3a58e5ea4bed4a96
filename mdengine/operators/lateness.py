"""A late-delivery model: learn from delivered order lines which open lines
are likely to arrive after their promised date.

Features are built with DataFrame expressions; the supplier's and the
material's historical late rates are target encodings computed on older
lines than those it learns from (smoothed towards the overall rate, so a supplier with
few lines borrows from the mean).  A logistic regression from Spark ML is
fitted on executors.  Lines delivered on or after ``holdout_from`` (by
promised date) are held out to measure the model before it scores open lines.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_exactly
from ..session import materialize, scratch_path

NUMERIC = ["lead_days", "log_qty", "log_price", "promised_month", "promised_weekday",
           "supplier_late_rate", "material_late_rate"]
CATEGORICAL = ["plant", "risk_category"]
PREDICTION_COLUMNS = ["po_number", "line_number", "material_id", "supplier_id",
                      "promised_delivery_date", "late_probability", "predicted_late"]


def delivery_lines(po_header: DataFrame, po_line: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines of orders not cancelled, with order date, plant, supplier risk
    and the label ``late`` (null while undelivered)."""
    heads = (po_header.filter(~is_exactly("status", "CANCELLED"))
             .select("po_number", "supplier_id", "po_date", "plant"))
    risk = (suppliers.groupBy("supplier_id")
            .agg(F.min("risk_category").alias("risk_category")))
    lines = po_line.select("po_number", "line_number", "material_id", "quantity_ordered",
                           "unit_price_usd", "promised_delivery_date", "actual_delivery_date")
    return (lines.join(heads, "po_number").join(risk, "supplier_id", "left")
            .withColumn("late", F.when(F.col("actual_delivery_date").isNotNull(),
                                       (F.col("actual_delivery_date")
                                        > F.col("promised_delivery_date")).cast("double"))))


def _rate(train: DataFrame, key: str, prior: float, weight: float) -> DataFrame:
    return (train.groupBy(key)
            .agg(((F.sum("late") + F.lit(prior * weight)) / (F.count(F.lit(1)) + F.lit(weight)))
                 .alias(f"{key.split('_')[0]}_late_rate")))


def _features(lines: DataFrame, sup_rate: DataFrame, mat_rate: DataFrame, prior: float) -> DataFrame:
    return (lines.join(sup_rate, "supplier_id", "left").join(mat_rate, "material_id", "left")
            .select("*",
                    F.datediff("promised_delivery_date", "po_date").cast("double").alias("lead_days"),
                    F.log1p(F.greatest(F.coalesce("quantity_ordered", F.lit(0)), F.lit(0))
                            .cast("double")).alias("log_qty"),
                    F.log1p(F.greatest(F.coalesce(F.col("unit_price_usd").cast("double"), F.lit(0.0)),
                                       F.lit(0.0))).alias("log_price"),
                    F.month("promised_delivery_date").cast("double").alias("promised_month"),
                    F.dayofweek("promised_delivery_date").cast("double").alias("promised_weekday"))
            .fillna({"supplier_late_rate": prior, "material_late_rate": prior, "lead_days": 0.0})
            .fillna("UNKNOWN", subset=CATEGORICAL))


@dataclass
class LatenessModel:
    pipeline: PipelineModel | None
    supplier_rates: DataFrame
    material_rates: DataFrame
    prior: float
    holdout_auc: float | None
    holdout_rows: int
    holdout_late_rate: float | None
    holdout_mean_probability: float | None
    holdout_log_loss: float | None = None

    def score(self, lines: DataFrame, threshold: float = 0.5) -> DataFrame:
        feats = lines if self.pipeline is None else _features(lines, self.supplier_rates, self.material_rates, self.prior)
        return (self.score_features(feats, lines.columns)
                .withColumn("predicted_late", F.col("late_probability") >= threshold))

    def score_features(self, feats: DataFrame, keep: list[str]) -> DataFrame:
        """Late probability of lines that have their features already, beside the columns ``keep``."""
        if self.pipeline is None:
            # Nothing to learn from (no delivered lines, or a single outcome):
            # every line gets the observed late rate.
            return feats.select(*keep, F.lit(self.prior).cast("double").alias("late_probability"))
        return self.pipeline.transform(feats).select(*keep, vector_to_array("probability")[1].alias("late_probability"))


def fit_lateness_model(lines: DataFrame, fit_from: _dt.date, holdout_from: _dt.date,
                       smoothing: float = 20.0, max_iter: int = 50) -> LatenessModel:
    """Fit on delivered lines promised from ``fit_from`` up to ``holdout_from``;
    measure AUC, calibration and log loss on those promised later.  Late rates
    of suppliers and materials come from lines promised before ``fit_from``, so
    no line's own outcome is among its features."""
    delivered = lines.filter(F.col("late").isNotNull())
    older = delivered.filter(F.col("promised_delivery_date") < F.lit(fit_from))
    recent = delivered.filter(F.col("promised_delivery_date") >= F.lit(fit_from))
    in_fit, held_out = (F.col("promised_delivery_date") < F.lit(holdout_from),
                        (F.col("promised_delivery_date") >= F.lit(holdout_from)))
    seen = recent.filter(in_fit).agg(F.count(F.lit(1)).alias("n"), F.avg("late").alias("rate")).first()
    prior = 0.0 if seen["rate"] is None else float(seen["rate"])
    # One row per supplier and per material, stored once and reused by every
    # scoring pass.
    sup_rate = materialize(_rate(older, "supplier_id", prior, smoothing), "lateness-suppliers")
    mat_rate = materialize(_rate(older, "material_id", prior, smoothing), "lateness-materials")
    # Fitting and measuring pass over these rows many times, so they are joined with the rates once.
    feats = materialize(_features(recent, sup_rate, mat_rate, prior).select(
        "promised_delivery_date", "late", *NUMERIC, *CATEGORICAL), "lateness-features")
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"),
              VectorAssembler(inputCols=NUMERIC + [f"{c}_vec" for c in CATEGORICAL],
                              outputCol="features", handleInvalid="keep"),
              LogisticRegression(featuresCol="features", labelCol="late", maxIter=max_iter,
                                 regParam=0.01)]
    pipeline = None
    if seen["n"] and 0.0 < prior < 1.0:
        fitted = Pipeline(stages=stages).fit(feats.filter(in_fit))
        # Store the fitted model in the checkpoint folder and score with the
        # stored copy: it survives the session, and it carries no training
        # summary (which holds the session and cannot be shipped to executors).
        path = scratch_path(lines.sparkSession, "lateness-model")
        fitted.write().overwrite().save(path)
        pipeline = PipelineModel.load(path)
    model = LatenessModel(pipeline, sup_rate, mat_rate, prior, None, 0, None, None)
    scored = model.score_features(feats.filter(held_out), ["late"])
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("late").alias("rate"),
                       F.avg("late_probability").alias("mean_p"),
                       F.avg(-F.log(F.when(F.col("late") == 1, F.col("late_probability"))
                                    .otherwise(1 - F.col("late_probability")))).alias("loss")).first()
    model.holdout_rows = int(stats["n"])
    if model.holdout_rows:
        model.holdout_late_rate = float(stats["rate"])
        model.holdout_mean_probability = float(stats["mean_p"])
        model.holdout_log_loss = stats["loss"]
        labels = scored.select(F.col("late").alias("label"),
                               F.col("late_probability").alias("rawPrediction"))
        if labels.select("label").distinct().count() > 1:
            model.holdout_auc = BinaryClassificationEvaluator(
                rawPredictionCol="rawPrediction", labelCol="label").evaluate(labels)
    return model


def predict_open_lines(model: LatenessModel, lines: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Late probability for each undelivered line."""
    open_lines = lines.filter(F.col("actual_delivery_date").isNull())
    return model.score(open_lines, threshold).select(*PREDICTION_COLUMNS)
