"""Toxicity scoring with a factorization machine over hashed terms.

A linear model cannot distinguish "these people are vermin" from separate texts about pest control and about those
people. A factorization machine also learns pairwise term interactions, so an insult can carry more weight when it
co-occurs with the mention of a group.

The features are the hash buckets most predictive of the label on their own, plus the most frequent buckets, which may
contribute only through interactions. All labelled documents are used for feature selection and training. Model size is
bounded by the configuration, and scoring requires no shuffle.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import require_columns, repartition_small_scan
from threshfold.functions.columns import ColumnOrName
from threshfold.functions.randomness import DEFAULT_SEED, seeded_hash
from threshfold.llm.factorization import (
    FactorizationMachine,
    FactorizationMachineSettings,
    SparseRows,
    fit_factorization_machine,
)
from threshfold.llm.shuffles import materialize
from threshfold.llm.terms import NUM_HASH_BUCKETS, compute_log_term_frequencies
from threshfold.llm.texts import Texts, iter_bounded_slices, sanitize_text
from threshfold.operators.joins import join_lookup
from threshfold.sources import files

DEFAULT_THRESHOLD = 0.7

_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class FeatureSelectionConfig:
    """Settings for selecting hash buckets as features.

    Up to ``max_telling`` predictive buckets are selected, each with a likelihood-ratio (G-test) statistic of at least
    ``min_evidence``; the default corresponds to a p-value of 0.001. Up to ``max_common`` frequent buckets are added,
    at most one per ``examples_per_common`` minority-class documents, to avoid overfitting when labels are scarce.
    """

    max_telling: int = 8192
    max_common: int = 2048
    min_evidence: float = 10.83
    examples_per_common: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the hash ``buckets`` it uses as features."""

    buckets: np.ndarray
    machine: FactorizationMachine

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is toxic. Text is not truncated, and null is treated as empty."""

        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunks in _featurize_batches(batches, self.buckets):
                yield pa.array(
                    np.concatenate(
                        [self.machine.probabilities(features) for features in chunks]
                    )
                )

        # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
        return F.arrow_udf(scores, "double").asNondeterministic()(sanitize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single ``.npz`` file."""
        buffer = io.BytesIO()
        np.savez(buffer, buckets=self.buckets, parameters=self.machine.parameters)
        files.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        arrays = np.load(io.BytesIO(files.read_bytes(spark, path)))
        return cls(arrays["buckets"], FactorizationMachine(arrays["parameters"]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    selection_config: FeatureSelectionConfig = FeatureSelectionConfig(),
    settings: FactorizationMachineSettings = FactorizationMachineSettings(),
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit a toxicity model on all ``docs`` whose ``doc_id`` has a ``toxic`` value in ``labels``.

    Any nonzero label is toxic, and conflicting labels resolve to toxic. Null labels and null or unmatched ids are
    ignored. Null text is treated as empty, and documents are not deduplicated. With no training examples, every score
    is 0.5. Other columns in both DataFrames are ignored.
    """
    require_columns(docs, ["doc_id", "text"])
    require_columns(labels, ["doc_id", "toxic"])
    doc_labels = labels.selectExpr("doc_id", "int(boolean(toxic)) AS label").na.drop()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    labelled_df = join_lookup(
        repartition_small_scan(docs).select("doc_id", sanitize_text().alias("text")),
        doc_labels,
        ["doc_id"],
    )
    buckets = _select_feature_buckets(
        labelled_df.select("text", "label"), selection_config
    )

    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.concat_arrays(list(map(_sparse_rows_to_arrow, chunks)))
            for chunks in _featurize_batches(batches, buckets)
        )

    features = F.arrow_udf(featurize, "inputs array<int>, values array<float>")(
        "text"
    ).alias("terms")
    examples = labelled_df.select(
        seeded_hash(["text"], seed, "toxicity").alias("draw"), "label", features
    )
    examples = materialize(
        examples.select("draw", "label", "terms.*"), "toxicity-examples"
    )
    return ToxicityModel(
        buckets, fit_factorization_machine(examples, len(buckets), settings, seed)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` column and a ``predicted`` column, which is 1 when the score is at least ``threshold``.

    The score depends only on the text, so duplicate rows get identical scores. Null and empty texts are scored as
    having no terms, and long texts are not truncated. Empty input produces empty output. Existing ``score`` and
    ``predicted`` columns are overwritten; all other columns are preserved.
    """
    require_columns(docs, ["text"])
    scored_df = repartition_small_scan(docs).withColumn("score", model.score())
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _featurize_batches(
    batches: Iterator[pa.Array], buckets: np.ndarray
) -> Iterator[Iterator[SparseRows]]:
    """Yield an iterator of sparse features for each batch, processing a few megabytes of text at a time."""
    bucket_to_feature = np.full(NUM_HASH_BUCKETS, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))
    for texts in batches:
        yield (
            compute_log_term_frequencies(texts[row_slice], bucket_to_feature)
            for row_slice in iter_bounded_slices(Texts.of(texts).offsets, _SLICE_BYTES)
        )


def _sparse_rows_to_arrow(rows: SparseRows) -> pa.StructArray:
    list_arrays = [
        pa.ListArray.from_arrays(rows.offsets, column)
        for column in (rows.inputs, rows.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["inputs", "values"])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's clean and toxic documents per bucket. Sentinel bucket ``NUM_HASH_BUCKETS`` holds totals."""
    counts = np.zeros((NUM_HASH_BUCKETS + 1, 2), np.int32)
    for batch in batches:
        for row_slice in iter_bounded_slices(
            Texts.of(batch["text"]).offsets, _SLICE_BYTES
        ):
            rows = compute_log_term_frequencies(batch["text"][row_slice])
            labels = batch["label"][row_slice].to_numpy()
            np.add.at(
                counts.ravel(),
                2 * rows.inputs + np.repeat(labels, np.diff(rows.offsets)),
                np.int32(1),
            )
            counts[NUM_HASH_BUCKETS] += np.bincount(labels, minlength=2)
    nonempty = np.flatnonzero(counts[:, 0] + counts[:, 1])
    yield pa.record_batch(
        {"bucket": nonempty, "clean": counts[nonempty, 0], "toxic": counts[nonempty, 1]}
    )


def _select_feature_buckets(
    labelled_df: DataFrame, config: FeatureSelectionConfig
) -> np.ndarray:
    by_bucket = labelled_df.mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    ).groupBy("bucket")
    counts = materialize(
        by_bucket.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")),
        "term-counts",
    )
    _, n_clean, n_toxic = counts.filter(
        F.col("bucket") == NUM_HASH_BUCKETS
    ).first() or (0, 0, 0)

    def weighted_entropy(*class_counts: Column) -> Column:
        """Return the label entropy multiplied by the document count."""
        return sum(
            F.when(count > 0, count * F.log(sum(class_counts) / count)).otherwise(0)
            for count in class_counts
        )

    clean, toxic = F.col("clean"), F.col("toxic")
    conditional_entropy = weighted_entropy(clean, toxic) + weighted_entropy(
        n_clean - clean, n_toxic - toxic
    )
    g_statistic = 2 * (
        weighted_entropy(F.lit(n_clean), F.lit(n_toxic)) - conditional_entropy
    )
    terms = counts.filter(F.col("bucket") < NUM_HASH_BUCKETS)
    predictive_df = (
        terms.filter(g_statistic >= config.min_evidence)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(config.max_telling)
    )
    n_frequent = min(
        config.max_common, min(n_clean, n_toxic) // config.examples_per_common
    )
    frequent_df = terms.orderBy((clean + toxic).desc(), "bucket").limit(n_frequent)
    return np.unique(predictive_df.union(frequent_df).toArrow()["bucket"].to_numpy())
