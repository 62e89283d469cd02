"""A fraud classifier trained on payment features and the payment fraud label.

Features are the per-payment bucket features and rule scores of the payment scorecard plus a
few payload fields; the model is a Spark ML logistic regression (distributed L-BFGS over tree
aggregation), so training scales with the cluster.  Payments are split by event time: the
earliest ``train_fraction`` of the time range trains, the rest is held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The producer's incoming risk_score (and the composite built on it) is derived partly from
# the fraud label itself, so both are left out to keep the label from leaking into features.
NUMERIC_FEATURES = [
    "amount", "transaction_count_1hr", "transaction_count_24hr",
    "avg_transaction_amount_24hr", "stddev_transaction_amount_24hr", "distinct_locations_24hr",
    "max_transaction_amount_7d", "avg_transaction_amount_7d", "merchant_transaction_count_24hr",
    "amount_zscore", "velocity_risk_score", "amount_spike_risk", "time_pattern_risk",
    "merchant_risk_score", "location_change_risk",
]
FLAG_FEATURES = ["is_online"]


def model_frame(scored: DataFrame) -> DataFrame:
    """Numeric feature columns with NULLs as 0 plus ``label`` (1.0 for fraud)."""
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    cols.update({c: F.coalesce(F.col(c), F.lit(False)).cast("double") for c in FLAG_FEATURES})
    cols["label"] = F.col("is_fraud").cast("double")
    return scored.withColumns(cols)


def pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + FLAG_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr])


def time_split(df: DataFrame, train_fraction: float = 0.75) -> DataFrame:
    """Tag rows ``train`` or ``holdout`` by event time (one global min/max aggregate)."""
    us = F.unix_micros(F.col("event_timestamp"))
    bounds = df.agg(F.min(us).alias("lo"), F.max(us).alias("hi")).first()
    cut = bounds["lo"] + int((bounds["hi"] - bounds["lo"]) * train_fraction)
    return df.withColumn("split", F.when(us <= F.lit(cut), "train").otherwise("holdout"))


def train_and_score(scored_payments: DataFrame, train_fraction: float = 0.75):
    """Fit on the training period; return (model, scored rows, holdout ROC AUC)."""
    data = time_split(model_frame(scored_payments.where(F.col("is_fraud").isNotNull())),
                      train_fraction)
    model: PipelineModel = pipeline().fit(data.where(F.col("split") == "train"))
    predicted = model.transform(data)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(
        predicted.where(F.col("split") == "holdout")
    )
    out = predicted.select(
        "transaction_id", "user_id", "event_timestamp", "is_fraud", "split",
        vector_to_array("probability")[1].alias("fraud_model_score"),
        (F.col("prediction") == 1.0).alias("predicted_fraud"),
        "composite_fraud_score",
        F.lit(auc).alias("holdout_auc"),
    )
    return model, out, auc
