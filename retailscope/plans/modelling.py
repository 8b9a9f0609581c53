"""Model input: complete records, the train/test split and the fitted
feature preprocessing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import features, label_index, projection, records, split
from retailscope.schema import CATEGORICAL_FIELDS, NON_ID_FIELDS, RECORD_FIELDS
from retailscope.sources.tables import customer_snapshot
from retailscope.workspace import run_dir


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records with their 'train' or 'test' split."""
    complete = records.complete_records(customer_snapshot(spark, data_dir).select(*RECORD_FIELDS))
    return split.with_split(complete)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, split) of every complete record."""
    return split_records(spark, data_dir).select("customer_id", "split")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and the width of the modelling table (10 fields)."""
    return split.split_counts(split_records(spark, data_dir), len(NON_ID_FIELDS))


@dataclass
class Prepared:
    """Split rows, the preprocessing fitted on their train part, where it is
    saved, and every row transformed by it."""

    rows: DataFrame
    model: PipelineModel
    path: str
    transformed: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.transformed.where(F.col("split") == split.TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.transformed.where(F.col("split") == split.TEST)


def prepare(
    spark: SparkSession, data_dir: str, job: str, overwrite: bool = False, save: bool = True
) -> Prepared:
    """Fits the preprocessing on the train rows only, saves it for serving
    (unless ``save`` is false) and transforms train and test rows."""
    rows = split_records(spark, data_dir)
    model = features.fit_preprocessing(rows.where(F.col("split") == split.TRAIN))
    path = f"{run_dir(spark, job)}/preprocessing"
    if save:
        features.save_model(model, path, overwrite=overwrite)
    return Prepared(rows, model, path, model.transform(rows))


def _feature_rows(p: Prepared) -> DataFrame:
    return features.as_arrays(p.transformed, "features", "scaled_features")


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four categorical indexes of every complete record, ranked by the train rows."""
    rows = split_records(spark, data_dir).select("customer_id", "split", *CATEGORICAL_FIELDS)
    ranks = label_index.rank_labels(rows.where(F.col("split") == split.TRAIN), CATEGORICAL_FIELDS)
    return label_index.index_labels(rows, ranks, CATEGORICAL_FIELDS).select("customer_id", "split", *features.INDEXED)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-feature vector of every complete record."""
    p = prepare(spark, data_dir, "assemble_features", save=False)
    return _feature_rows(p).select("customer_id", "split", "features")


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten features divided by their train standard deviations."""
    p = prepare(spark, data_dir, "scale_features", save=False)
    return _feature_rows(p).select("customer_id", "split", "scaled_features")


def feature_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits, saves and applies the preprocessing; raw and scaled features."""
    p = prepare(spark, data_dir, "feature_preprocessing")
    return _feature_rows(p).select("customer_id", "split", "features", "scaled_features")


def preprocessing_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transforms with the preprocessing read back from storage."""
    p = prepare(spark, data_dir, "preprocessing_save_load")
    loaded = features.load_preprocessing(p.path)
    out = features.as_arrays(loaded.transform(p.rows), "features", "scaled_features")
    return out.select("customer_id", "split", "features", "scaled_features")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the scaled features, fitted on train."""
    p = prepare(spark, data_dir, "pca_projection", save=False)
    model = projection.fit_projection(p.train)
    return projection.project(model, p.transformed).select("customer_id", "split", "pc1", "pc2")


# DuckDB SQL stating what the jobs above return.
_COMPLETE = (
    "gender IS NOT NULL AND age IS NOT NULL AND city IS NOT NULL AND membership_type IS NOT NULL "
    "AND total_spend IS NOT NULL AND NOT isnan(total_spend) AND items_purchased IS NOT NULL "
    "AND average_rating IS NOT NULL AND NOT isnan(average_rating) AND discount_applied IS NOT NULL "
    "AND days_since_last_purchase IS NOT NULL AND satisfaction_level IS NOT NULL"
)

SPLIT_SQL = f"""
SELECT customer_id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS UBIGINT)
  % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM customer_snapshot WHERE {_COMPLETE}
"""

SPLIT_COUNTS_SQL = f"""
SELECT s.split, CAST(count(r.customer_id) AS BIGINT) AS row_count, 10 AS column_count
FROM (VALUES ('train'), ('test')) s(split) LEFT JOIN ({SPLIT_SQL}) r ON r.split = s.split
GROUP BY s.split
"""

_SPLIT_ROWS = f"""
SELECT c.*, s.split FROM customer_snapshot c JOIN ({SPLIT_SQL}) s USING (customer_id)
"""


def _index_sql(col: str) -> str:
    return f"""
  (SELECT v, CAST(row_number() OVER (ORDER BY n DESC, v) - 1 AS DOUBLE) AS idx
   FROM (SELECT {col} AS v, count(*) AS n FROM ({_SPLIT_ROWS}) WHERE split = 'train' GROUP BY {col})) {col}_labels
"""


def _indexed_sql() -> str:
    cats = ["gender", "city", "membership_type", "satisfaction_level"]
    joins = " ".join(f"LEFT JOIN {_index_sql(c)} ON r.{c} = {c}_labels.v" for c in cats)
    sizes = ", ".join(
        f"(SELECT CAST(count(DISTINCT {c}) AS DOUBLE) FROM ({_SPLIT_ROWS}) WHERE split = 'train') AS {c}_n"
        for c in cats
    )
    idx = ", ".join(f"coalesce({c}_labels.idx, n.{c}_n) AS {c}_index" for c in cats)
    return f"SELECT r.*, {idx} FROM ({_SPLIT_ROWS}) r {joins} CROSS JOIN (SELECT {sizes}) n"


INDEX_CATEGORICALS_SQL = f"""
SELECT customer_id, split, gender_index, city_index, membership_type_index, satisfaction_level_index
FROM ({_indexed_sql()})
"""

_FEATURE_LIST = (
    "CAST(age AS DOUBLE), total_spend, CAST(items_purchased AS DOUBLE), "
    "CASE WHEN discount_applied THEN 1.0 ELSE 0.0 END, average_rating, "
    "CAST(days_since_last_purchase AS DOUBLE), gender_index, city_index, membership_type_index, "
    "satisfaction_level_index"
)

ASSEMBLE_FEATURES_SQL = f"""
SELECT customer_id, split, [{_FEATURE_LIST}] AS features FROM ({_indexed_sql()})
"""

SCALE_FEATURES_SQL = f"""
WITH f AS (SELECT customer_id, split, [{_FEATURE_LIST}] AS features FROM ({_indexed_sql()})),
sd AS (
  SELECT list_transform(range(1, 11), lambda i: 0.0) AS zero,
         [{", ".join(f"stddev_samp(features[{i}])" for i in range(1, 11))}] AS s
  FROM f WHERE split = 'train'
)
SELECT customer_id, split,
       list_transform(range(1, 11), lambda i: CASE WHEN sd.s[i] = 0 OR sd.s[i] IS NULL THEN 0.0
                                              ELSE f.features[i] / sd.s[i] END) AS scaled_features
FROM f CROSS JOIN sd
"""

FEATURE_PREPROCESSING_SQL = f"""
WITH f AS (SELECT customer_id, split, [{_FEATURE_LIST}] AS features FROM ({_indexed_sql()})),
sd AS (
  SELECT [{", ".join(f"stddev_samp(features[{i}])" for i in range(1, 11))}] AS s
  FROM f WHERE split = 'train'
)
SELECT customer_id, split, features,
       list_transform(range(1, 11), lambda i: CASE WHEN sd.s[i] = 0 OR sd.s[i] IS NULL THEN 0.0
                                              ELSE f.features[i] / sd.s[i] END) AS scaled_features
FROM f CROSS JOIN sd
"""
