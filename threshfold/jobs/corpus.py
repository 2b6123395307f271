"""Prepare a text corpus for next-token training."""

from pyspark.sql import DataFrame, SparkSession

from threshfold.frames import create_local_df
from threshfold.operators.sequences import pack_sequences
from threshfold.operators.subwords import Vocabulary, encode, learn_vocabulary
from threshfold.sources.runs import Run, new_run
from threshfold.sources.text import LINE_ORDER_COLUMNS, read_lines

VOCABULARY_FILE = "vocabulary.json"

# Word-start markers make up at most half of all symbols, so this covers at least 98% of the actual characters.
_VOCABULARY_COVERAGE = 0.99


def train_tokenizer(
    texts: DataFrame, output: str, text: str = "text", vocabulary_size: int = 500
) -> Run:
    """Learn a byte-pair encoding vocabulary from a text column. Writes ``vocabulary.json`` and the ``merges`` table."""
    spark = texts.sparkSession
    vocabulary = learn_vocabulary(texts, text, vocabulary_size)
    merges = [(rank, *merge) for rank, merge in enumerate(vocabulary.merges, 1)]
    schema = "merge_no int, left_piece string, right_piece string, pair_count long"
    with new_run(spark, output) as run:
        vocabulary.save(spark, run.path(VOCABULARY_FILE))
        run.write_table("merges", create_local_df(spark, merges, schema).coalesce(1))
    return run


def prepare_corpus(
    spark: SparkSession,
    corpus: str,
    output: str,
    vocabulary_size: int = 500,
    sequence_length: int = 64,
) -> Run:
    """Learn a vocabulary from text files, tokenize their lines in order and pack the tokens into sequences.

    Writes ``vocabulary.json`` and ``sequences``, partitioned by split. Token IDs come from the saved vocabulary.
    """
    lines_df = read_lines(spark, corpus)
    with new_run(spark, output) as run:
        learn_vocabulary(lines_df, "text", vocabulary_size, _VOCABULARY_COVERAGE).save(
            spark, run.path(VOCABULARY_FILE)
        )
        token_ids = encode("text", Vocabulary.load(spark, run.path(VOCABULARY_FILE)))
        run.write_table(
            "sequences",
            pack_sequences(lines_df, LINE_ORDER_COLUMNS, token_ids, sequence_length),
            ["split"],
        )
    return run
