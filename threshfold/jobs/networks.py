"""Run batch inference with pretrained neural networks to classify texts and embed entity IDs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.frames import collect_records, require_columns, repartition_small_scan
from threshfold.functions.arrays import argmax, softmax
from threshfold.functions.text import normalize_text
from threshfold.jobs.reviews import SENTIMENTS
from threshfold.models.classifiers import ClassNames
from threshfold.models.scoring import onnx_token_logits
from threshfold.models.towers import list_towers, with_normalized_embeddings
from threshfold.operators.tokenizers import BYTE_TOKENIZER, with_token_inputs
from threshfold.sources.runs import Run, new_run


def score_texts(
    texts: DataFrame,
    model_path: str,
    output: str,
    tokenizer: str = BYTE_TOKENIZER,
    input_length: int = 128,
    key: str = "review_id",
    text: str = "body",
    class_names: Sequence[str] = SENTIMENTS,
) -> Run:
    """Normalize texts and classify them with an ONNX model that takes ``input_ids`` and an ``attention_mask``.

    ``tokenizer`` is ``bytes`` or the path to a tokenizer JSON file. Writes ``scores``: whether each text was
    ``truncated`` to the input length, its ``predicted_label``, and a probability ``p_<name>`` per class.
    """
    require_columns(texts, [key, text])
    spark = texts.sparkSession
    n_classes = len(class_names)
    inputs_df = with_token_inputs(
        repartition_small_scan(texts.select(key, text)),
        normalize_text(text),
        tokenizer,
        input_length,
    )
    logits_df = inputs_df.select(
        key, "truncated", onnx_token_logits(spark, model_path).alias("logits")
    )
    shape_error = F.raise_error(
        f"The model must give a logit for each of {n_classes} classes"
    )
    scores_df = logits_df.withColumn(
        "chances",
        F.when(F.size("logits") == n_classes, softmax("logits")).otherwise(shape_error),
    )
    label_decoder = ClassNames(names=list(class_names), output="predicted_label")
    predictions_df = label_decoder.transform(
        scores_df.withColumn("predicted", argmax("chances"))
    )
    probability_cols = [
        F.get("chances", index).alias(f"p_{name}")
        for index, name in enumerate(class_names)
    ]
    with new_run(spark, output) as run:
        run.write_table(
            "scores",
            predictions_df.select(
                key, "truncated", "predicted_label", *probability_cols
            ),
        )
        run.write_report(
            {
                "settings": {
                    "model_path": model_path,
                    "tokenizer": tokenizer,
                    "input_length": input_length,
                }
            }
        )
    return run


def embed_ids(ids: DataFrame, encoder_path: str, output: str) -> Run:
    """Compute L2-normalized retrieval embeddings for entity IDs using a saved encoder, without refitting.

    ``ids`` has the ``entity`` type (such as user or item), the ``entity_id`` and an optional ``traits`` array of side
    features. Writes ``vectors``, partitioned by entity, and ``report.json`` with counts of total and ``known`` IDs.
    """
    require_columns(ids, ["entity", "entity_id"])
    towers = list_towers(ids.sparkSession, encoder_path)
    if (
        unmatched_row := ids.filter(
            ~F.coalesce(F.col("entity").isin(towers), F.lit(False))
        )
        .select("entity")
        .first()
    ):
        raise ValueError(
            f"The encoder has towers for {', '.join(towers)}, but none for {unmatched_row.entity}"
        )
    embedding_dfs = [
        with_normalized_embeddings(
            ids.filter(F.col("entity") == name), encoder_path, name
        )
        for name in towers
    ]
    vectors_df = reduce(DataFrame.union, embedding_dfs).select(
        "entity", "entity_id", "known", "unit_vector"
    )
    with new_run(ids.sparkSession, output) as run:
        saved_df = run.write_table("vectors", vectors_df, partition_by=["entity"])
        counts_df = saved_df.groupBy("entity").agg(
            F.count("*").alias("n_ids"), F.count_if("known").alias("n_known")
        )
        run.write_report(
            {
                "encoder_path": encoder_path,
                "entities": collect_records(counts_df.orderBy("entity")),
            }
        )
    return run
