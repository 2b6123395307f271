"""Test that large rows are sent to Python workers in Arrow batches of bounded byte size."""

import numpy as np
import pyarrow as pa
import pytest
from threshfold.models.pictures import PixelFeaturizer
from threshfold.operators.batches import (
    BATCH_BYTES_CONFIG,
    MAX_BATCH_BYTES,
    limit_arrow_batch_bytes,
)
from threshfold.operators.sequences import pack_sequences
from threshfold.operators.tokenizers import tokenize_bytes

GREY_IMAGE_EXPR = (
    "struct(100 AS height, 100 AS width, binary(repeat('x', 30000)) AS rgb) AS image"
)


@pytest.fixture
def rows(spark):
    """Yield a single-partition DataFrame with the session's Arrow batch byte limit unset."""
    spark.conf.unset(BATCH_BYTES_CONFIG)
    yield spark.range(300, numPartitions=1)
    spark.conf.unset(BATCH_BYTES_CONFIG)


def assert_small_batches(df):
    batch_sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    max_bytes, total_bytes = batch_sizes_df.selectExpr("max(n)", "sum(n)").first()
    assert max_bytes < 1.1 * MAX_BATCH_BYTES and total_bytes > 3 * MAX_BATCH_BYTES


def test_configured_batch_byte_limit_is_not_overridden(spark, rows):
    spark.conf.set(BATCH_BYTES_CONFIG, "32m")
    limit_arrow_batch_bytes(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG) == "32m"


def test_pack_sequences_limits_batch_bytes(rows):
    docs = rows.selectExpr("id", "repeat('x', 4000) AS text")
    assert_small_batches(pack_sequences(docs, ["id"], tokenize_bytes("text")))


def test_pixel_featurizer_limits_batch_bytes(rows):
    images_df = rows.selectExpr(GREY_IMAGE_EXPR).selectExpr("*", "image AS kept")
    assert_small_batches(PixelFeaturizer(size=8).transform(images_df).drop("features"))
