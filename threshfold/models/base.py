"""Base transformer and persistence helpers for fitted stages of a standard ``PipelineModel``."""

from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import SparkSession

from threshfold.sources import files


class JsonStateTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A transformer that stores its entire fitted state as a single JSON document."""

    fitted = Param(Params._dummy(), "fitted", "the fitted state")

    def __init__(self, **state: Any) -> None:
        super().__init__()
        self._set(fitted=state)

    @property
    def state(self) -> dict[str, Any]:
        """The keyword arguments passed to the constructor, preserved across save and load."""
        return self.getOrDefault(self.fitted)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved model, including its preprocessing stages."""
    return PipelineModel.load(files.require_path(spark, path))


def save_and_reload(
    spark: SparkSession, model: PipelineModel, path: str
) -> PipelineModel:
    """Save ``model`` and return the reloaded copy, so that evaluation uses the same artifact as serving."""
    model.save(path)
    return load_model(spark, path)
