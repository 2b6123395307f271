"""Pipeline that converts raw documents to token ids in training order.

Each stage consumes the previous stage's output. All stages except the last preserve their input columns, regardless of
name. Every stage handles long texts without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.llm.mixing import (
    sort_by_mix_order,
    schedule_mix,
    count_rows_by_source,
    compute_tempered_weights,
    with_stored_position,
)
from threshfold.llm.near_duplicates import drop_near_duplicates
from threshfold.llm.pseudonyms import pseudonymize
from threshfold.llm.quality import drop_low_quality
from threshfold.llm.queries import (
    get_default_rank_file,
    get_pseudonym_key,
    get_source_boosts,
)
from threshfold.llm.shuffles import materialize
from threshfold.llm.tokens import ByteTokenizer
from threshfold.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null and empty texts), repetitive, or not prose in any language.

    Each row is evaluated independently on its full text, so duplicate rows are either all kept or all dropped. Other
    columns pass through, including one named ``quality``. Empty input yields an empty result.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicate documents (five-word shingle similarity of at least 0.8).

    Full texts are compared, and the document with the smallest id in each group is kept. Null and empty texts never
    match other documents and are kept. Other columns pass through regardless of name. Empty input yields an empty result.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII throughout each text and recompute ``n_chars`` if that column exists.

    No rows are dropped: null and empty texts are unchanged, and duplicate rows remain identical. Other columns pass
    through regardless of name. Empty input yields an empty result.
    """
    pseudonymized_df = pseudonymize(docs, get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymized_df
    return pseudonymized_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weights, downsampling large sources and using each document at most once.

    Null is treated as a separate source, and text content is ignored. Duplicate rows and ids are scheduled individually.
    Other columns pass through regardless of name. Empty input yields an empty result.
    """
    return sort_by_mix_order(
        schedule_mix(
            docs,
            compute_tempered_weights(
                count_rows_by_source(docs), boosts=get_source_boosts(spark)
            ),
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's contiguous position in the mix, its full text's token ids, and whether they decode losslessly.

    Null and empty texts have no tokens, and duplicate rows each get their own position. Extra columns are dropped
    regardless of name. Empty input yields an empty result.
    """
    tokens = (
        ByteTokenizer(spark, get_default_rank_file()).round_trip("text").alias("tokens")
    )
    checksum = F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias(
        "checksum"
    )
    positioned_df = with_stored_position(
        docs.select("doc_id", "lang", "source", "text")
    )
    return positioned_df.select(
        "doc_id", "position", "lang", "source", checksum, tokens
    ).select(
        "doc_id",
        "position",
        "lang",
        "source",
        "tokens.token_ids",
        F.size("tokens.token_ids").cast("long").alias("n_tokens"),
        (F.xxhash64("tokens.decoded") == F.col("checksum")).alias("is_lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
