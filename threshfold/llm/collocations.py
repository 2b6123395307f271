"""Mine collocations: phrases whose words co-occur far more often than their individual frequencies would suggest.

Collocations serve as multi-word vocabulary entries and help detect boilerplate. ``occurrences`` finds the frequent
n-grams; this module resolves them to text, then scores and ranks them.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threshfold.frames import require_columns
from threshfold.llm.occurrences import CHUNK_BYTES, find_frequent_ngrams
from threshfold.llm.shuffles import salted_join, get_shuffle_partitions, materialize
from threshfold.llm.texts import to_utf8_bytes
from threshfold.operators.ordering import top_k_per_group

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs_df: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return, per ``lang``, every ``phrase`` of 2 to ``max_words`` words that occurs ``a`` >= ``min_count`` times.

    ASCII letters are lowercased, and phrases never span sentence punctuation or a line break. Each way of splitting a
    phrase in two gives the counts ``l`` and ``r`` of its parts, and the symmetric conditional probability
    a^2 / (l * r). ``score`` is the minimum over all splits, in millionths, rounded down exactly; ties go to the earlier
    split. ``n`` is the language's total word count. A phrase is dropped if a single longer frequent phrase accounts for
    at least ``subsumption_percent`` of its occurrences.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated, and duplicate rows are all
    counted. Empty input gives an empty result. Other columns are ignored, regardless of their names.
    """
    require_columns(docs_df, ["text", "lang"])
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2 and min_count at least 1")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).cast(
        "binary"
    )
    texts_df = docs_df.select(lang.alias("lang"), to_utf8_bytes().alias("text"))
    unigrams_df, *ngram_dfs = find_frequent_ngrams(
        texts_df, max_words, min_count, chunk_bytes
    )
    unigrams_df = unigrams_df.selectExpr(
        "id", "string(head) AS lang", "string(tail) AS phrase", "n"
    )
    phrases_df = unigrams_df.filter("phrase != ''").selectExpr(
        "*", "array(n) AS prefix_counts", "array(n) AS suffix_counts"
    )
    collocation_dfs = []
    for ngrams_df, longer_df in zip(ngram_dfs, [*ngram_dfs[1:], None]):
        phrases_df = materialize(_resolve_phrases(ngrams_df, phrases_df), "phrases")
        collocation_dfs.append(
            phrases_df
            if longer_df is None
            else _drop_subsumed_phrases(phrases_df, longer_df, subsumption_percent)
        )
    word_totals_df = unigrams_df.filter("phrase = ''").select("lang", "n")
    return salted_join(
        _score_phrases(reduce(DataFrame.unionByName, collocation_dfs)),
        word_totals_df,
        "lang",
        ["phrase"],
    ).select("lang", "phrase", "a", "l", "r", "n", "score")


def select_top_collocations(collocations_df: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top phrases with a 1-based ``rank``, by descending score and count, then byte order."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted_df = collocations_df.withColumn(
        "_salt",
        F.pmod(F.xxhash64("phrase"), F.lit(get_shuffle_partitions(collocations_df))),
    )
    partial_top_df = top_k_per_group(
        salted_df, ["lang", "_salt"], order, per_language, "rank"
    )
    top_df = top_k_per_group(partial_top_df, ["lang"], order, per_language, "rank")
    return top_df.select(
        "lang", F.col("rank").cast("long"), *collocations_df.drop("lang").columns
    )


def _resolve_phrases(ngrams_df: DataFrame, shorter_df: DataFrame) -> DataFrame:
    """Add each n-gram's language and text, and the counts of its prefixes and suffixes, including the full phrase."""
    prefixes_df = shorter_df.selectExpr(
        "id AS head", "lang", "phrase AS beginning", "prefix_counts"
    )
    suffixes_df = shorter_df.selectExpr(
        "id AS tail", "substring_index(phrase, ' ', -1) AS last_word", "suffix_counts"
    )
    with_prefix_df = salted_join(
        ngrams_df.select("id", "head", "n"), prefixes_df, "head", ["id"]
    )
    with_suffix_df = salted_join(
        ngrams_df.select("id", "tail"), suffixes_df, "tail", ["id"]
    )
    return with_prefix_df.join(with_suffix_df.hint("merge"), "id").selectExpr(
        "id",
        "lang",
        "concat(beginning, ' ', last_word) AS phrase",
        "n",
        "prefix_counts || array(n) AS prefix_counts",
        "array(n) || suffix_counts AS suffix_counts",
    )


def _drop_subsumed_phrases(
    phrases_df: DataFrame, longer_df: DataFrame, percent: int
) -> DataFrame:
    """Drop phrases for which a single longer phrase accounts for at least ``percent`` of the occurrences.

    A phrase is never more frequent than its subphrases, so only phrases with one more word need to be checked.
    """
    extension_counts_df = (
        longer_df.selectExpr("explode(array(head, tail)) AS id", "n")
        .groupBy("id")
        .agg(F.max("n").alias("n_around"))
    )
    return (
        phrases_df.join(extension_counts_df, "id", "left")
        .filter(f"nvl(100 * n_around < {percent} * n, true)")
        .drop("n_around")
    )


def _score_phrases(phrases_df: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split. 38-digit decimals keep the products exact for counts below 10^15."""
    a, left, right = (
        f"CAST({count} AS DECIMAL(15))"
        for count in ("n", "prefix_counts[k - 1]", "suffix_counts[k]")
    )
    score_expr = f"({a} * {a} * {SCORE_SCALE}) div ({left} * {right})"
    split_expr = f"named_struct('score', {score_expr}, 'k', k, 'l', prefix_counts[k - 1], 'r', suffix_counts[k])"
    min_split_expr = f"array_min(transform(sequence(1, size(prefix_counts) - 1), k -> {split_expr})) AS cut"
    return phrases_df.selectExpr("lang", "phrase", "n AS a", min_split_expr).select(
        "lang", "phrase", "a", "cut.*"
    )
