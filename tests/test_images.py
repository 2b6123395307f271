import base64
import colorsys
import hashlib

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests.support import to_sorted_pandas, get_tables_dir
from threshfold.jobs.pictures import prepare_diffusion_examples, prepare_image_folder
from threshfold.sources.tables import read_table


@pytest.fixture
def picture(random):
    return random.integers(0, 256, (11, 14, 3), dtype=np.uint8)


def sample(image, x, y):
    """Return the bilinearly interpolated pixel at (x, y), with zero padding outside the image."""
    row_weights, col_weights = (
        np.maximum(0, 1 - np.abs(np.arange(n) - coord))
        for n, coord in zip(image.shape, (y, x))
    )
    return np.einsum("i,j,ijc->c", row_weights, col_weights, image)


def reference_resize(image, size):
    ys, xs = (
        np.clip((np.arange(size) + 0.5) * n / size - 0.5, 0, n - 1)
        for n in image.shape[:2]
    )
    return np.array([[sample(image, x, y) for x in xs] for y in ys])


def as_rgb(pixels):
    return (
        (
            pixels[..., :3]
            if pixels.shape[2] >= 3
            else np.repeat(pixels[..., :1], 3, axis=2)
        )
        .ravel()
        .tolist()
    )


@pytest.fixture
def encoder(spark, tmp_path):
    """Save an identity encoder that outputs its input pixels unchanged, and return its path."""
    PipelineModel(
        [SQLTransformer(statement="SELECT *, tensor AS encoded FROM __THIS__")]
    ).save(f"{tmp_path}/encoder")
    return f"{tmp_path}/encoder"


def test_diffusion_examples_mix_pixels_with_standard_normal_noise(spark, tmp_path):
    photos_df = read_table(spark, get_tables_dir("sf0.001"), "photos")
    run = prepare_diffusion_examples(photos_df, str(tmp_path))
    examples = to_sorted_pandas(run.table("examples"), "photo_id")
    assert (
        len(examples) + run.table("rejected").count()
        == photos_df.count()
        > len(examples)
    )
    np.testing.assert_allclose(
        examples.alpha_bar,
        np.cumprod(1 - np.linspace(1e-4, 0.02, 1000))[examples.timestep],
    )
    for row in examples.itertuples():
        expected = (
            np.sqrt(row.alpha_bar) * row.pixels + np.sqrt(1 - row.alpha_bar) * row.noise
        )
        np.testing.assert_allclose(row.noised, expected, atol=1e-5)
    noise = np.concatenate(examples.noise)
    assert (
        abs(noise.mean()) < 0.02
        and abs(noise.var() - 1) < 0.03
        and examples.noise.str[0].is_unique
    )
    assert (
        examples.split.tolist().index("validation")
        == len(examples) - len(examples) // 10
    )
