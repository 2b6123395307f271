"""Preprocess labelled images for image models, and train a small image classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import (
    collect_single_record,
    collect_records,
    require_columns,
    create_local_df,
    repartition_by_keys,
)
from threshfold.functions.pixels import IMAGENET_SCALING, image_tensor
from threshfold.functions.randomness import DEFAULT_SEED
from threshfold.models.base import load_model, save_and_reload
from threshfold.models.pictures import fit_image_classifier, with_subject_label
from threshfold.operators.classification import compute_multiclass_metrics
from threshfold.operators.images import signal_shares, with_label_index, with_noise
from threshfold.operators.splits import hold_out_tail, random_split
from threshfold.scratch import checkpoint
from threshfold.sources.images import (
    decode_images,
    read_decoded_folder,
    separate_undecodable,
)
from threshfold.sources.runs import Run, new_run

CROP_MARGIN = 32


def prepare_image_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    image_size: int = 224,
    test_share: float = 0.15,
    validation_share: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Convert PNG and JPEG files, stored in one folder per label, to resized, centre-cropped and normalised tensors.

    Writes the ``manifest``, the ``tensors`` partitioned by split, and the ``rejected`` files with a rejection reason.
    """
    key_columns = ["label", "file_name"]
    # Files are read folder by folder, so repartition to mix the labels in every tensor file.
    files_df = checkpoint(
        repartition_by_keys(read_decoded_folder(spark, folder), *key_columns)
    )
    images_df = random_split(
        files_df.filter("reason IS NULL"),
        key_columns,
        test_share,
        validation_share,
        ["label"],
        seed,
    )
    labelled_df = with_label_index(images_df.drop("reason"), "label").selectExpr(
        "*", "image.height", "image.width"
    )
    tensors_df = labelled_df.withColumn(
        "tensor", image_tensor("image", image_size, CROP_MARGIN, IMAGENET_SCALING)
    )
    with new_run(spark, output) as run:
        rejected_df = files_df.filter("reason IS NOT NULL").drop("image")
        run.write_tables(
            {
                "manifest": lambda: labelled_df.drop("image"),
                "rejected": lambda: rejected_df,
            }
        )
        run.write_table(
            "tensors", tensors_df.drop("image", "path"), partition_by=["split"]
        )
    return run


def train_image_network(
    photos: DataFrame,
    output: str,
    hidden_width: int = 64,
    passes: int = 100,
    image_size: int = 24,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Train a network with two hidden layers to predict each photo's ``subject`` from the image in ``file_bytes``.

    Writes the ``model`` with its preprocessing and class names, the reloaded model's ``predictions``, the
    ``rejected`` photos, the training ``losses`` per pass, and ``report.json`` with top-1 and top-3 accuracy.
    A ``test_share`` of 0 trains on all photos.
    """
    require_columns(photos, ["photo_id", "subject", "file_bytes"])
    spark = photos.sparkSession
    images_df, rejected_df = _decode_photos(
        photos.filter("subject IS NOT NULL"), "subject"
    )
    subjects = sorted(
        row["subject"]
        for row in collect_records(images_df.select("subject").distinct())
    )
    split_df = random_split(
        images_df, ["photo_id"], test_share, strata=["subject"], seed=seed
    )
    model, losses = fit_image_classifier(
        split_df.filter("split = 'train'"),
        subjects,
        image_size,
        hidden_width,
        passes,
        seed,
    )
    with new_run(spark, output) as run:
        scored_df = save_and_reload(spark, model, run.path("model")).transform(
            with_subject_label(split_df, subjects)
        )
        predictions_df = run.write_table(
            "predictions", scored_df.drop("features", "predicted")
        )
        if (
            not model.transform(split_df)
            .join(predictions_df, ["photo_id", "predicted_subject"], "left_anti")
            .isEmpty()
        ):
            raise RuntimeError("The saved model does not reproduce its predictions")
        run.write_table("rejected", rejected_df)
        run.write_table(
            "losses",
            create_local_df(
                spark, enumerate(losses), "pass_no int, loss double"
            ).coalesce(1),
        )
        settings = {
            "hidden_width": hidden_width,
            "passes": passes,
            "image_size": image_size,
            "seed": seed,
        }
        test_metrics = collect_single_record(
            compute_multiclass_metrics(
                predictions_df.filter("split = 'test'"), "label", "probabilities"
            )
        )
        run.write_report(
            {"settings": settings, "subjects": subjects, "test": test_metrics}
        )
    return run


def diagnose_pictures(photos: DataFrame, model_path: str, output: str) -> Run:
    """Classify photos with a model saved by ``train_image_network``. An optional ``subject`` is passed through.

    Writes ``diagnoses``, whose ``status`` is ok, undecodable or no_model, and the ``rejected`` photos with reasons.
    """
    require_columns(photos, ["photo_id", "file_bytes"])
    model = load_model(photos.sparkSession, model_path)
    passthrough_columns = [name for name in photos.columns if name == "subject"]
    images_df, rejected_df = _decode_photos(photos, *passthrough_columns)
    has_classes = F.lit(bool(model.stages[-1].state["names"]))
    output_columns = ("probabilities", "predicted", "predicted_subject")
    prediction_exprs = [
        F.when(has_classes, F.col(name)).alias(name) for name in output_columns
    ]
    status = F.when(has_classes, "ok").otherwise("no_model").alias("status")
    predictions_df = model.transform(images_df).select(
        "photo_id", *passthrough_columns, status, *prediction_exprs
    )
    undecodable_df = rejected_df.select(
        "photo_id", *passthrough_columns, F.lit("undecodable").alias("status")
    )
    with new_run(photos.sparkSession, output) as run:
        diagnoses_df = predictions_df.unionByName(
            undecodable_df, allowMissingColumns=True
        )
        run.write_tables(
            {"diagnoses": lambda: diagnoses_df, "rejected": lambda: rejected_df}
        )
    return run


def prepare_diffusion_examples(
    photos: DataFrame,
    output: str,
    steps: int = 1000,
    schedule: str = "linear",
    seed: int = DEFAULT_SEED,
) -> Run:
    """Add forward diffusion noise to every decodable photo at a random time step.

    Writes ``examples`` partitioned by split, with the highest ids held out for validation, and the ``rejected`` photos.
    """
    signal_fractions = signal_shares(steps, schedule)
    images_df, rejected_df = _decode_photos(photos, "subject")
    split_df = repartition_by_keys(hold_out_tail(images_df, ["photo_id"]), "photo_id")
    pixels_df = split_df.withColumn("pixels", image_tensor("image")).drop("image")
    with new_run(photos.sparkSession, output) as run:
        run.write_table(
            "examples",
            with_noise(pixels_df, ["photo_id"], "pixels", signal_fractions, seed),
            ["split"],
        )
        run.write_table("rejected", rejected_df)
        run.write_report(
            {"settings": {"steps": steps, "schedule": schedule, "seed": seed}}
        )
    return run


def _decode_photos(photos: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    decoded_df = decode_images(
        photos.select("photo_id", *columns, "file_bytes"), "file_bytes"
    )
    return separate_undecodable(checkpoint(decoded_df))
