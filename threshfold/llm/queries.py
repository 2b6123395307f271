"""Predefined queries that apply each corpus operator to the full ``documents`` or ``pages`` table in a directory."""

import json
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threshfold.frames import repartition_small_scan
from threshfold.llm.captures import archive_pages
from threshfold.llm.collocations import select_top_collocations, mine_collocations
from threshfold.llm.mixing import (
    schedule_mix,
    count_rows_by_source,
    compute_tempered_weights,
)
from threshfold.llm.near_duplicates import find_near_duplicate_groups
from threshfold.llm.packing import pack_documents
from threshfold.llm.pseudonyms import pseudonymize_column
from threshfold.llm.quality import evaluate_quality
from threshfold.llm.repeats import remove_repeats
from threshfold.llm.sharding import assign_shards, build_group_edges
from threshfold.llm.shuffles import materialize
from threshfold.llm.texts import to_utf8_bytes
from threshfold.llm.tokens import ByteTokenizer
from threshfold.llm.toxicity import fit_toxicity, score_toxicity
from threshfold.scratch import new_scratch_path
from threshfold.sources.tables import read_table

logger = logging.getLogger(__name__)

RANK_FILE_NAME = "byte_bpe_multi_50k.tiktoken"
PSEUDONYM_KEY_SETTING = "spark.threshfold.pseudonym.secret"
BOOSTS_SETTING = "spark.threshfold.mix.boosts"
EXAMPLE_PSEUDONYM_KEY = "example key, known to everyone"
# Multipliers that upweight or downweight sources relative to their size-based weights.
DEFAULT_SOURCE_BOOSTS = {"src1": 2.0, "src2": 1.5, "src3": 0.5}


def get_default_rank_file() -> str:
    """Return the path of the multilingual rank file in the directory set by the ``TOKENIZER_DIR`` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE_NAME}")
    return f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE_NAME}"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If unset, log a warning and use the publicly known example key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can reverse these pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    return key or EXAMPLE_PSEUDONYM_KEY


def get_source_boosts(spark: SparkSession) -> dict[str, float]:
    """Return the session's source weight multipliers (JSON such as ``{"books": 2}``), or ``DEFAULT_SOURCE_BOOSTS``."""
    boosts_json = spark.conf.get(BOOSTS_SETTING, None)
    return json.loads(boosts_json) if boosts_json else DEFAULT_SOURCE_BOOSTS


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its distances to the nearest language reference, and whether it is kept."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "quality.*"
    )


def pfair_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slots in a data mix with temperature-scaled source weights and at most two epochs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    weights = compute_tempered_weights(
        count_rows_by_source(docs), max_epochs=2, boosts=DEFAULT_SOURCE_BOOSTS
    )
    schedule = schedule_mix(docs, weights, max_epochs=2)
    return schedule.select(
        "row.*", "weight", "epoch", "block_no", "release", "deadline", "slot"
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    tokens = (
        ByteTokenizer(spark, get_default_rank_file()).round_trip("text").alias("tokens")
    )
    return (
        repartition_small_scan(read_table(spark, data_dir, "documents"))
        .select("doc_id", tokens)
        .select(
            "doc_id",
            F.size("tokens.token_ids").cast("long").alias("n_tokens"),
            F.sha2(
                F.array_join(F.col("tokens.token_ids").cast("array<string>"), ","), 256
            ).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def capture_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to web archives and return each record as read back, with its position in the merged index."""
    index = archive_pages(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "web-archive")
    ).table("index")
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *record_columns, "url_key", "timestamp", "capture_no", "index_position"
    )


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as packed token matrices and return the layout of each sequence."""
    docs = read_table(spark, data_dir, "documents")
    output_path = new_scratch_path(spark, "packed-tokens")
    return (
        pack_documents(docs, get_default_rank_file(), output_path)
        .table("sequences")
        .drop("file")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes repeated from earlier documents; return removal counts and a digest of the rest."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def feistel_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the PII kinds of the replaced values."""
    result = pseudonymize_column("text", get_pseudonym_key(spark))
    texts = read_table(spark, data_dir, "documents").select(
        "doc_id", F.inline(F.array(result))
    )
    return texts.withColumn("n_replaced", F.size("kinds").cast("long"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 16 shards with equal row counts, co-locating duplicate texts where they fit."""
    text = to_utf8_bytes()
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    doc_metadata = materialize(doc_metadata, "document-digests")
    return assign_shards(
        doc_metadata.drop("digest"),
        build_group_edges(doc_metadata, "digest"),
        n_shards=16,
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def chosen_path_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=80
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations among those that occur at least ten times."""
    return select_top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents")), per_language=2000
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the labels of the ``held_out`` third."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out)))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
