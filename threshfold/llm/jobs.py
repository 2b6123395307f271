"""Jobs that run the corpus operators and publish their tables to an output directory. Each is also a CLI command."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from threshfold.frames import repartition_small_scan
from threshfold.llm.captures import archive_pages
from threshfold.llm.collocations import select_top_collocations, mine_collocations
from threshfold.llm.fingerprints import fingerprint
from threshfold.llm.mixing import sort_by_mix_order, schedule_mix
from threshfold.llm.near_duplicates import find_near_duplicate_groups
from threshfold.llm.packing import pack_documents
from threshfold.llm.prefix_trie import prefix_trie
from threshfold.llm.pseudonyms import pseudonymize
from threshfold.llm.quality import fit_references, evaluate_quality
from threshfold.llm.repeats import remove_repeats
from threshfold.llm.sharding import assign_shards
from threshfold.llm.tokens import ByteTokenizer
from threshfold.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from threshfold.sources import files
from threshfold.sources.runs import Run, new_run


def judge_documents(docs: DataFrame, trusted: DataFrame, output: str) -> Run:
    """Evaluate document quality against language references fitted on ``trusted``, which may be ``docs`` itself."""
    return _write_output(
        output, "documents", evaluate_quality(docs, fit_references(trusted))
    )


def group_near_duplicates(
    docs: DataFrame, output: str, shingle_words: int = 5, percent: int = 80
) -> Run:
    """Group near-duplicate documents. Writes ``groups``, with one row per document."""
    return _write_output(
        output, "groups", find_near_duplicate_groups(docs, shingle_words, percent)
    )


def cut_repeats(docs: DataFrame, output: str, min_bytes: int = 50) -> Run:
    """Remove substrings found in an earlier document. Writes the removed ranges and kept bytes as ``documents``."""
    return _write_output(output, "documents", remove_repeats(docs, min_bytes))


def fingerprint_documents(docs: DataFrame, output: str) -> Run:
    """Split texts into content-defined chunks. Writes their digests as ``fingerprints``."""
    return _write_output(
        output,
        "fingerprints",
        repartition_small_scan(docs).select("doc_id", fingerprint().alias("chunks")),
    )


def pseudonymize_documents(
    docs: DataFrame, key_file: str, output: str, reverse: bool = False
) -> Run:
    """Pseudonymize PII with the key in ``key_file``, or restore it if ``reverse`` is set. Writes ``documents``."""
    key = files.read_bytes(docs.sparkSession, key_file).decode().strip()
    return _write_output(output, "documents", pseudonymize(docs, key, reverse=reverse))


def mix_documents(
    docs: DataFrame, weights: Mapping[str, float], output: str, max_epochs: int = 1
) -> Run:
    """Interleave sources according to their weights. Writes the sampled ``documents`` in mix order."""
    float_weights = {source: float(weight) for source, weight in weights.items()}
    return _write_output(
        output,
        "documents",
        sort_by_mix_order(schedule_mix(docs, float_weights, max_epochs=max_epochs)),
    )


def shard_documents(
    docs: DataFrame, links: DataFrame, output: str, n_shards: int = 16
) -> Run:
    """Assign documents to balanced shards with few cross-shard links. Writes ``documents`` partitioned by shard."""
    sharded = assign_shards(docs, links, n_shards).repartitionByRange("shard", "slot")
    return _write_output(
        output, "documents", sharded.sortWithinPartitions("shard", "slot"), "shard"
    )


def encode_documents(docs: DataFrame, rank_file: str, output: str) -> Run:
    """Tokenize texts using a tiktoken rank file. Writes ``tokens``."""
    token_ids = ByteTokenizer(docs.sparkSession, rank_file).encode().alias("token_ids")
    return _write_output(
        output, "tokens", repartition_small_scan(docs).select("doc_id", token_ids)
    )


def build_prefix_trie(turns: DataFrame, output: str) -> Run:
    """Build a trie of shared conversation prefixes. Writes the trie's ``nodes`` and the conversations' ``ends``."""
    trie = prefix_trie(turns)
    with new_run(turns.sparkSession, output) as run:
        run.write_tables({"nodes": lambda: trie.nodes, "ends": lambda: trie.ends})
    return run


def mine_phrases(
    docs: DataFrame,
    output: str,
    max_words: int = 3,
    min_count: int = 10,
    per_language: int = 2000,
) -> Run:
    """Mine collocations. Writes all of them as ``collocations`` and the top ones per language as ``best``."""
    with new_run(docs.sparkSession, output) as run:
        collocations = run.write_table(
            "collocations", mine_collocations(docs, max_words, min_count)
        )
        run.write_table("best", select_top_collocations(collocations, per_language))
    return run


def learn_toxicity(docs: DataFrame, labels: DataFrame, output: str) -> Run:
    """Train a toxicity classifier on the ``toxic`` column of ``labels``. Writes ``model.npz``."""
    with new_run(docs.sparkSession, output) as run:
        fit_toxicity(docs, labels).save(run.spark, run.path("model.npz"))
    return run


def flag_toxic_documents(
    docs: DataFrame, model_file: str, output: str, threshold: float = DEFAULT_THRESHOLD
) -> Run:
    """Score texts with a model trained by ``learn_toxicity``. Writes ``documents`` with their scores."""
    model = ToxicityModel.load(docs.sparkSession, model_file)
    return _write_output(output, "documents", score_toxicity(docs, model, threshold))


def _write_output(
    output: str, table_name: str, df: DataFrame, *partition_by: str
) -> Run:
    with new_run(df.sparkSession, output) as run:
        run.write_table(table_name, df, partition_by)
    return run


JOBS = (
    judge_documents,
    group_near_duplicates,
    cut_repeats,
    fingerprint_documents,
    pseudonymize_documents,
    mix_documents,
    shard_documents,
    encode_documents,
    pack_documents,
    archive_pages,
    build_prefix_trie,
    mine_phrases,
    learn_toxicity,
    flag_toxic_documents,
)
