"""Persisted id encoders, such as the towers of a two-tower retrieval model.

An encoder is a directory with one tower per entity type. Each tower consists of a Parquet embedding table of ``values``
per ``entity_id`` and dense layers with ReLU between them. The table grows with the number of ids, so it is only accessed
through joins. The layers take an id's embedding concatenated with its side features.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.functions.arrays import l2_normalize, require_unit_length
from threshfold.models.scoring import apply_to_vectors
from threshfold.operators.joins import join_materialized_lookup
from threshfold.sources import files

LAYERS_FILE = "layers.json"
VALUES_TABLE = "values"
NORM_EPSILON = 1e-12

# A weight matrix of shape (inputs, outputs) and a bias vector of shape (outputs,).
Layer = tuple[ArrayLike, ArrayLike]


def save_tower(
    encoder_path: str,
    entity: str,
    embeddings_df: DataFrame,
    embedding_dim: int,
    layers: Sequence[Layer] = (),
) -> None:
    """Save a tower under ``encoder_path``. First-layer inputs beyond ``embedding_dim`` are side features."""
    typed_df = embeddings_df.select(
        F.col("entity_id").cast("long"), F.col("values").cast("array<double>")
    )
    typed_df.write.parquet(f"{encoder_path}/{entity}/{VALUES_TABLE}")
    tower_spec = {
        "n_values": embedding_dim,
        "layers": [[np.asarray(param).tolist() for param in layer] for layer in layers],
    }
    files.write_json(
        embeddings_df.sparkSession, f"{encoder_path}/{entity}/{LAYERS_FILE}", tower_spec
    )


def list_towers(spark: SparkSession, encoder_path: str) -> list[str]:
    """List the entity types that have a tower in the encoder. Raises ``FileNotFoundError`` if there are none."""
    pattern = files.require_path(spark, f"{encoder_path}/*/{LAYERS_FILE}")
    return [path.split("/")[-2] for path in files.glob_paths(spark, pattern)]


def with_normalized_embeddings(
    ids_df: DataFrame, encoder_path: str, entity: str
) -> DataFrame:
    """Add ``known`` (whether the tower contains the ``entity_id``) and ``unit_vector`` (null for unknown ids).

    Side features are read from the ``traits`` array. They default to 0 if the column is missing, or if the array or an
    element is null.
    """
    spark = ids_df.sparkSession
    tower_path = f"{encoder_path}/{entity}"
    tower_spec = files.read_json(spark, f"{tower_path}/{LAYERS_FILE}")
    layers = [tuple(map(np.array, layer)) for layer in tower_spec["layers"]]
    embedding_dim = tower_spec["n_values"]
    n_side_features = len(layers[0][0]) - embedding_dim if layers else 0
    side_features_sql = (
        "transform(traits, x -> nvl(double(x), 0))"
        if n_side_features and "traits" in ids_df.columns
        else "NULL"
    )
    inputs = F.expr(
        f"nvl(_values, array_repeat(0D, {embedding_dim})) || nvl({side_features_sql}, array_repeat(0D, {n_side_features}))"
    )
    size_error = F.raise_error(
        f"The {entity} tower takes {embedding_dim} stored values and {n_side_features} side features"
    )
    inputs = F.when(
        F.size(inputs) == embedding_dim + n_side_features, inputs
    ).otherwise(size_error)

    embeddings_df = spark.read.parquet(f"{tower_path}/{VALUES_TABLE}").select(
        "entity_id", F.col("values").alias("_values")
    )
    joined_df = join_materialized_lookup(
        ids_df.withColumn("entity_id", F.col("entity_id").cast("long")),
        embeddings_df,
        ["entity_id"],
        "left",
    )
    encoded_df = joined_df.withColumn(
        "_encoded", apply_to_vectors(partial(_forward_pass, layers), inputs)
    )
    is_known = F.col("_values").isNotNull()
    normalized_df = encoded_df.withColumns(
        {"known": is_known, "unit_vector": l2_normalize("_encoded", NORM_EPSILON)}
    )
    validated_vector = F.when(is_known, require_unit_length("unit_vector"))
    return normalized_df.withColumn("unit_vector", validated_vector).drop(
        "_values", "_encoded"
    )


def _forward_pass(layers: Sequence[Layer], rows: np.ndarray) -> np.ndarray:
    for layer_index, (weights, biases) in enumerate(layers):
        rows = (np.maximum(rows, 0) if layer_index else rows) @ weights + biases
    return rows
