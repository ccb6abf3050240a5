"""Shared helpers for feature engineering and model persistence."""

from __future__ import annotations

from typing import TypeVar

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, zeroifnull

from clipmill.sources.folders import glob_paths
from clipmill.sources.tables import Warehouse

SEED = 7

FittedModel = TypeVar("FittedModel", bound=Model)


def build_feature_vector(*features: Column) -> Column:
    """Build a vector with nulls imputed as 0 and a missing-value indicator for each feature."""
    values = [zeroifnull(feature.cast("double")) for feature in features]
    missing_flags = [feature.isNull().cast("double") for feature in features]
    return array_to_vector(array(*values, *missing_flags))


def save_and_reload_model(
    warehouse: Warehouse, name: str, model: FittedModel
) -> FittedModel:
    """Save a model as the next version under ``name`` and return the reloaded copy."""
    model_dir = warehouse.path(f"models/{name}")
    latest_version = max(
        map(int, glob_paths(warehouse.spark, model_dir, "[0-9]*")), default=0
    )
    model.save(f"{model_dir}/{latest_version + 1}")
    return type(model).load(f"{model_dir}/{latest_version + 1}")
