"""Image processing and classification queries over the photos table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import repartition_small_scan
from threshfold.functions.pixels import pixel_values
from threshfold.jobs.pictures import (
    diagnose_pictures,
    prepare_diffusion_examples,
    train_image_network,
)
from threshfold.operators import images
from threshfold.scratch import new_scratch_path
from threshfold.sources.images import decodable_images
from threshfold.sources.tables import read_table


def _read_album(spark: SparkSession, data_dir: str, album: str) -> DataFrame:
    return read_table(spark, data_dir, "photos").filter(F.col("album") == album)


def _filter_decodable_photos(photos: DataFrame, *columns: str) -> DataFrame:
    return decodable_images(
        repartition_small_scan(photos.select("photo_id", *columns, "file_bytes")),
        "file_bytes",
    )


def image_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate two deterministic 32 x 32 augmentations of each leaf image, as pixel values in HWC order."""
    leaf_images = _filter_decodable_photos(
        _read_album(spark, data_dir, "leaf"), "subject"
    )
    augmented_df = images.augment_images(leaf_images, ["photo_id"], copies=2, size=32)
    return augmented_df.select(
        "photo_id", "copy_no", "subject", pixel_values("image").alias("pixels")
    )


def landmark_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rotation, scale and translation that map each face's landmarks to the template."""
    transforms_df = images.with_landmark_transform(
        _read_album(spark, data_dir, "face").select("photo_id", "landmarks")
    )
    return transforms_df.drop("landmarks", "spread")


def face_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each face to a 28 x 28 template and return its pixel values in HWC order."""
    aligned_df = images.align_faces(
        _filter_decodable_photos(_read_album(spark, data_dir, "face"), "landmarks"),
        size=28,
    )
    return aligned_df.select("photo_id", pixel_values("image").alias("pixels"))


def face_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liveness signals that indicate a print or replay attack in each face image."""
    return images.liveness(
        _filter_decodable_photos(_read_album(spark, data_dir, "face"))
    )


def image_network_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the condition of every labelled leaf with a small neural network trained on 80% of them."""
    run = train_image_network(
        repartition_small_scan(_read_album(spark, data_dir, "leaf")),
        new_scratch_path(spark, "network"),
    )
    return run.table("predictions").drop("label")


def leaf_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the condition of every new or unlabelled leaf.

    Uses a saved neural network trained on the labelled photos taken before October 2024.
    """
    leaf_images = _read_album(spark, data_dir, "leaf")
    is_train = F.expr(
        "coalesce(subject IS NOT NULL AND taken_at < TIMESTAMP_NTZ'2024-10-01', false)"
    )
    training_run = train_image_network(
        repartition_small_scan(leaf_images.filter(is_train)),
        new_scratch_path(spark, "network"),
        test_share=0,
    )
    inference_df = repartition_small_scan(leaf_images.filter(~is_train))
    output_path = new_scratch_path(spark, "diagnoses")
    return diagnose_pictures(
        inference_df, training_run.path("model"), output_path
    ).table("diagnoses")


def diffusion_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each leaf image to a noised training example for a denoising diffusion model."""
    leaf_images = repartition_small_scan(_read_album(spark, data_dir, "leaf"))
    return prepare_diffusion_examples(
        leaf_images, new_scratch_path(spark, "diffusion")
    ).table("examples")
