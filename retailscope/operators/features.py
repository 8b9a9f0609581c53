"""Feature preprocessing with Spark ML: index, assemble, scale.

Fitting reads the training rows in a few distributed aggregations (label
frequencies per categorical column, then per-feature moments) and returns a
small model; transforming is a stateless per-row projection, so the same
fitted model serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.schema import CATEGORICAL_FIELDS

INDEXED = [f"{c}_index" for c in CATEGORICAL_FIELDS]

# The ten model features, in vector order.
MODEL_FEATURES = [
    "age",
    "total_spend",
    "items_purchased",
    "discount_applied",
    "average_rating",
    "days_since_last_purchase",
    "gender_index",
    "city_index",
    "membership_type_index",
    "satisfaction_level_index",
]


def preprocessing_pipeline(
    features: list[str] = MODEL_FEATURES,
    categoricals: list[str] = CATEGORICAL_FIELDS,
    features_col: str = "features",
    scaled_col: str = "scaled_features",
) -> Pipeline:
    """Indexes categoricals (most frequent first, ties by text; unseen values
    get the label count), assembles ``features`` (booleans as 0/1) and divides
    each by its sample standard deviation without centring."""
    indexer = StringIndexer(
        inputCols=categoricals,
        outputCols=[f"{c}_index" for c in categoricals],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    assembler = VectorAssembler(inputCols=features, outputCol=features_col)
    scaler = StandardScaler(inputCol=features_col, outputCol=scaled_col, withMean=False, withStd=True)
    return Pipeline(stages=[indexer, assembler, scaler])


def fit_preprocessing(train: DataFrame, **kwargs) -> PipelineModel:
    """Fits the preprocessing pipeline on ``train``."""
    return preprocessing_pipeline(**kwargs).fit(train)


def save_model(model, path: str, overwrite: bool = False) -> None:
    """Saves a fitted model; an existing one is replaced only when asked."""
    w = model.write()
    if overwrite:
        w = w.overwrite()
    w.save(path)


def load_preprocessing(path: str) -> PipelineModel:
    """Reads a saved preprocessing fit."""
    return PipelineModel.load(path)


def as_arrays(df: DataFrame, *vector_cols: str) -> DataFrame:
    """Replaces vector columns with ``array<double>`` ones."""
    for c in vector_cols:
        df = df.withColumn(c, vector_to_array(F.col(c)))
    return df


def standardize_without_centring(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Divides each element by its sample standard deviation over ``df``."""
    model = StandardScaler(inputCol=input_col, outputCol=output_col, withMean=False, withStd=True).fit(df)
    return model.transform(df)
