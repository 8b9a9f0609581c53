"""Satisfaction classifier jobs: fit on train rows, evaluate on test rows."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import classification as clf
from retailscope.operators import records
from retailscope.plans.modelling import prepare


def _fitted(spark: SparkSession, data_dir: str, job: str):
    p = prepare(spark, data_dir, job, save=False)
    train = clf.classifier_input(p.train)
    model = clf.fit_classifier(train)
    return p, model


def satisfaction_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weights of the fitted multinomial logistic regression."""
    p, model = _fitted(spark, data_dir, "satisfaction_fit")
    labels = list(p.model.stages[0].labelsArray[3])
    return clf.coefficients(spark, model, labels, clf.feature_names())


def _predictions(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    p, model = _fitted(spark, data_dir, job)
    return clf.predict(model, clf.classifier_input(p.test))


def satisfaction_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class, raw scores and probabilities of every test row."""
    out = _predictions(spark, data_dir, "satisfaction_predict")
    return out.select(
        "customer_id",
        F.col(clf.LABEL).alias("label"),
        "prediction",
        vector_to_array("rawPrediction").alias("raw_scores"),
        vector_to_array("probability").alias("probabilities"),
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows predicted correctly."""
    return clf.accuracy(_predictions(spark, data_dir, "accuracy"))


def prediction_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(prediction, label) of every test row, as doubles."""
    pairs = clf.prediction_label_pairs(_predictions(spark, data_dir, "prediction_label_pairs"))
    return records.filter_not_null(pairs, ["prediction", "label"])
