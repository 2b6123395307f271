import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.support import to_sorted_pandas
from threshfold.frames import create_local_df
from threshfold.jobs.corpus import VOCABULARY_FILE, prepare_corpus
from threshfold.operators import subwords
from threshfold.operators.sequences import pack_sequences, pad_and_mask


def make_text_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "id long, text string")


def generate_synthetic_lines(rng, n):
    """Generate ``n`` lines of random words built from synthetic syllables."""
    syllables = ["a", "aa", "ka", "ri", "ab", "ba", "मा", "न", "t"]
    return [
        " ".join("".join(rng.choice(syllables, rng.integers(1, 5))) for _ in range(6))
        for _ in range(n)
    ]


def reference_bpe_merges(lines, alphabet, max_merges):
    tokenized_words = [list("▁" + word) for line in lines for word in line.split()]
    merges = []
    for _ in range(max_merges):
        pair_counts = Counter(
            pair
            for word in tokenized_words
            for pair in pairwise(word)
            if set("".join(pair)) <= set(alphabet)
        )
        if not pair_counts:
            break
        best_pair = min(pair_counts, key=lambda pair: (-pair_counts[pair], pair))
        merges.append((*best_pair, pair_counts[best_pair]))
        for word in tokenized_words:
            for i in range(len(word)):
                if tuple(word[i : i + 2]) == best_pair:
                    word[i : i + 2] = ["".join(best_pair)]
    return merges, tokenized_words


@pytest.mark.parametrize("common_words, size", [(10_000, 1000), (150, 60), (0, 22)])
def test_bpe_merges_match_reference_for_any_common_word_limit(
    spark, random, many_bands, common_words, size
):
    lines = [*generate_synthetic_lines(random, 60), "aaaaaaa aQa", "ka" * 50]
    corpus_df = make_text_df(spark, [*lines, None, " "])
    vocabulary = subwords.learn_vocabulary(
        corpus_df, "text", size, common_words=common_words
    )
    merges, tokenized_words = reference_bpe_merges(
        lines, vocabulary.alphabet, size - 3 - len(vocabulary.alphabet)
    )
    assert "Q" not in vocabulary.alphabet and vocabulary.merges == merges
    token_ids = {token: token_id for token_id, token in enumerate(vocabulary.pieces, 3)}
    encoded = to_sorted_pandas(
        corpus_df.select("id", subwords.encode("text", vocabulary).alias("ids")), "id"
    ).ids
    assert np.concatenate(encoded).tolist() == [
        token_ids.get(token, 0) for word in tokenized_words for token in word
    ]


@pytest.mark.parametrize(
    "sizes", [[0], [3], [7, 0, 0, 30, 1, 1, 1, 2, 55, 0, 9], [1] * 40, [39]]
)
def test_pack_sequences_matches_chunking_concatenated_tokens(
    spark, random, many_bands, sizes
):
    documents = [random.integers(3, 99, size).tolist() for size in sizes]
    all_tokens = [token for document in documents for token in [*document, 2]]
    split_index = len(all_tokens) - max(1, len(all_tokens) // 10)
    expected = []
    for split, split_tokens in (
        ("train", all_tokens[:split_index]),
        ("validation", all_tokens[split_index:]),
    ):
        padded = split_tokens + [0] * 5
        chunk_indices = range(max(1, len(split_tokens) // 4) if split_tokens else 0)
        expected += [
            (split, c, padded[4 * c : 4 * c + 4], padded[4 * c + 1 : 4 * c + 5])
            for c in chunk_indices
        ]
    df = create_local_df(spark, enumerate(documents), "id long, tokens array<int>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        assert (
            sorted(pack_sequences(df, ["id"], "tokens", length=4).collect()) == expected
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_padding_and_masks(spark):
    df = create_local_df(
        spark, [(None,), ([7, 8, 9],), ([7, 8, 9, 10],)], "tokens array<int>"
    )
    assert pad_and_mask(df, "tokens", length=5).collect() == [
        ([1, 2, 0, 0, 0], [1, 1, 0, 0, 0], False),
        ([1, 7, 8, 9, 2], [1] * 5, False),
        ([1, 7, 8, 9, 2], [1] * 5, True),
    ]


def test_packed_corpus_decodes_to_original_lines(spark, random, tmp_path):
    lines = generate_synthetic_lines(random, 200)
    (tmp_path / "corpus.txt").write_text("\n".join(lines), encoding="utf-8")
    run = prepare_corpus(
        spark,
        str(tmp_path / "corpus.txt"),
        str(tmp_path / "out"),
        80,
        sequence_length=8,
    )
    vocabulary = subwords.Vocabulary.load(spark, run.path(VOCABULARY_FILE))
    train_df = (
        run.table("sequences")
        .where("split = 'train'")
        .withColumn("text", subwords.decode("input_ids", vocabulary))
    )
    decoded = "".join(to_sorted_pandas(train_df, "chunk_no").text)
    original = "".join(f" {line}\n" for line in lines)
    assert (
        original.startswith(decoded)
        and len(decoded) > 0.85 * len(original)
        and len(decoded) > 2 * 8 * train_df.count()
    )
