"""A small neural network classifier for decoded images, packaged with its preprocessing and class names."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.functions.columns import nested_literal
from threshfold.functions.pixels import image_tensor
from threshfold.models.base import JsonStateTransformer
from threshfold.models.classifiers import (
    ClassNames,
    Perceptron,
    Problem,
    fit_on_features,
)
from threshfold.operators.batches import limit_arrow_batch_bytes
from threshfold.scratch import checkpoint


class PixelFeaturizer(JsonStateTransformer):
    """Replaces ``image`` with a ``features`` vector of its pixels, resized to ``size`` x ``size`` and scaled to [-1, 1]."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        limit_arrow_batch_bytes(dataset.sparkSession)
        return dataset.withColumn(
            "features", array_to_vector(image_tensor("image", self.state["size"]))
        ).drop("image")


def with_subject_label(images_df: DataFrame, subjects: list[str]) -> DataFrame:
    """Add ``label``, the zero-based index of ``subject`` in ``subjects``."""
    return images_df.withColumn(
        "label",
        F.array_position(nested_literal(subjects, "array<string>"), F.col("subject"))
        - 1,
    )


def fit_image_classifier(
    train_df: DataFrame,
    subjects: list[str],
    image_size: int,
    hidden_size: int,
    max_iter: int,
    seed: int,
) -> tuple[PipelineModel, list[float]]:
    """Fit an image classifier and return the pipeline model and its loss per iteration.

    The model reads ``image`` and outputs ``probabilities``, ``predicted`` and ``predicted_subject``.
    """
    featurizer = PixelFeaturizer(size=image_size)
    features_df = checkpoint(
        featurizer.transform(with_subject_label(train_df, subjects))
    )
    problem = Problem(["photo_id"], "label", max(len(subjects), 1), seed=seed)
    (stages,) = fit_on_features(
        features_df, problem, [Perceptron(3 * image_size**2, hidden_size, max_iter)]
    )
    losses = stages[0].summary().objectiveHistory if len(stages) > 1 else []
    return (
        PipelineModel(
            [
                featurizer,
                *stages,
                ClassNames(names=subjects, output="predicted_subject"),
            ]
        ),
        losses,
    )
