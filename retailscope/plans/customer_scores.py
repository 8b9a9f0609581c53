"""Every customer's scores from all models, stored and joined to the records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.labels import is_at_risk
from retailscope.operators import classification as clf
from retailscope.operators import clustering as kmeans
from retailscope.operators import isolation_forest as iforest
from retailscope.operators import records
from retailscope.plans import anomalies, clustering
from retailscope.schema import RECORD_FIELDS
from retailscope.sources.tables import customer_snapshot


def model_scores(spark: SparkSession, data_dir: str, trained: anomalies.Trained) -> DataFrame:
    """(customer_id, cluster, predicted_satisfaction, anomaly, anomaly_score) of every complete record.

    A customer of an unknown tier has no cluster.
    """
    prepared = trained.prepared
    classifier = clf.fit_classifier(clf.classifier_input(prepared.train))
    levels = F.array(*[F.lit(level) for level in prepared.model.stages[0].labelsArray[3]])
    predicted = clf.predict(classifier, clf.classifier_input(iforest.score(trained.forest, prepared.transformed)))
    vectors = kmeans.clustering_features(customer_snapshot(spark, data_dir))
    clusters = kmeans.assign_clusters(kmeans.fit_kmeans(vectors, clustering.K, clustering.SEED), vectors)
    scores = predicted.select(
        "customer_id", F.get(levels, F.col("prediction").cast("int")).alias("predicted_satisfaction"), "anomaly", "anomaly_score"
    )
    return scores.join(clusters.select("customer_id", "cluster"), "customer_id", "left")


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, predicted satisfaction and anomaly of every complete customer record.

    The scores are stored as a table keyed by customer_id, next to the models that
    made them, and the result joins that table to the records.
    """
    trained = anomalies.train(spark, data_dir, "score_customers")
    path = trained.forest_path.rsplit("/", 1)[0] + "/scores"
    model_scores(spark, data_dir, trained).write.parquet(path)
    complete = records.complete_records(customer_snapshot(spark, data_dir).select(*RECORD_FIELDS))
    scored = records.attach_scores(complete, spark.read.parquet(path), ["customer_id"])
    return scored.select(
        *RECORD_FIELDS,
        F.coalesce(is_at_risk(), F.lit(False)).alias("at_risk"),
        "cluster",
        "predicted_satisfaction",
        "anomaly",
        "anomaly_score",
    )
