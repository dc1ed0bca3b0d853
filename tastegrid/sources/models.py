"""Model persistence: both factor tables and the parameters are saved as one atomic version."""

from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession

from tastegrid.model import AlsParams, CheckpointFn, Model
from tastegrid.sources.versions import Version, VersionStore


def save_model(model: Model, path: str, **metadata: Any) -> Version:
    """Save the model as a new version under ``path``, with optional JSON metadata."""
    tables = {"user_factors": model.user_factors, "item_factors": model.item_factors}
    metadata = {**metadata, "params": asdict(model.params), "mean": model.mean}
    return VersionStore(model.user_factors.sparkSession, path).add(tables, metadata)


def load_model_from_version(version: Version) -> Model:
    """Load the model stored in the given version."""
    return Model(
        version.read("user_factors"),
        version.read("item_factors"),
        AlsParams(**version.notes["params"]),
        version.notes["mean"],
    )


def make_model_saver(path: str) -> CheckpointFn:
    """Return a callback that saves a model directly to ``path``, skipping a separate checkpoint."""
    return lambda model: load_model_from_version(save_model(model, path))


def load_model(
    spark: SparkSession, path: str, version_number: int | None = None
) -> Model:
    """Load a model from ``path``, defaulting to the latest version."""
    return load_model_from_version(VersionStore(spark, path).get(version_number))


class ModelRegistry:
    """Stores model versions and tracks which one is active.

    Promotion writes a single small file, so the active user and item factors always belong to the
    same version, even if a job is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._models = f"{path}/models"
        self._promotions = VersionStore(spark, f"{path}/current")

    def add(self, model: Model) -> int:
        """Register a model without promoting it, and return its version number."""
        return save_model(model, self._models).number

    def load(self, version_number: int) -> Model:
        """Load a registered model version."""
        return load_model(self._spark, self._models, version_number)

    def promote(self, version_number: int, **metadata: Any) -> None:
        """Make a registered version the active model. Promote an older version to roll back."""
        version = VersionStore(self._spark, self._models).get(version_number)
        self._promotions.add({}, {**metadata, "model": version.number})

    def current_number(self) -> int | None:
        """Return the active model's version number, or ``None`` if none has been promoted."""
        return (
            self._promotions.get().notes["model"]
            if self._promotions.last_number()
            else None
        )
