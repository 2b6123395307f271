"""Hashed bag-of-words features (the hashing trick), for classifiers that need no vocabulary.

A term is a lowercased word or a short prefix of one. Prefixes serve as language-independent stems.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threshfold.functions.randomness import splitmix64_mix
from threshfold.llm.factorization import SparseRows
from threshfold.llm.texts import (
    Texts,
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segmented_arange,
)

NUM_HASH_BUCKETS = 1 << 22
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Term frequency is measured in occurrences per this many words. Shorter texts are treated as having this length.
TERM_FREQUENCY_SCALE = 100

_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def compute_log_term_frequencies(
    texts: pa.Array, bucket_to_feature: np.ndarray | None = None
) -> SparseRows:
    """Return one sparse row per text, holding ``log1p(term frequency)`` for each hash bucket in ascending order.

    ``bucket_to_feature`` optionally maps buckets to feature indices. Buckets mapped to -1 are dropped.
    """
    tokens = Words.of(Texts.of(texts))
    # Lowercase, split on punctuation and hash each distinct whitespace-delimited token only once.
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary.cast(pa.large_string())), _NON_WORD_PATTERN, " "
    )
    words = Words.of(Texts.of(normalized))
    terms = _hash_words_to_buckets(words.vocabulary)
    terms = (
        terms
        if bucket_to_feature is None
        else np.where(terms < 0, -1, bucket_to_feature[terms])
    )[words.ids]
    term_offsets = sizes_to_offsets((terms >= 0).sum(axis=1))[words.offsets]
    n_terms = np.diff(term_offsets)[tokens.ids]
    text_indices = offsets_to_segment_ids(tokens.offsets)
    term_occurrences = terms[terms >= 0][
        np.repeat(term_offsets[tokens.ids], n_terms) + segmented_arange(n_terms)
    ]
    flat_indices, counts = np.unique(
        np.repeat(text_indices * NUM_HASH_BUCKETS, n_terms) + term_occurrences,
        return_counts=True,
    )
    row_indices, feature_indices = np.divmod(flat_indices, NUM_HASH_BUCKETS)
    n_words = np.bincount(text_indices, np.diff(words.offsets)[tokens.ids], len(texts))
    values = np.log1p(
        counts
        * TERM_FREQUENCY_SCALE
        / np.maximum(n_words, TERM_FREQUENCY_SCALE)[row_indices]
    )
    return SparseRows(
        np.searchsorted(row_indices, range(len(texts) + 1)),
        feature_indices.astype(np.int32),
        values.astype(np.float32),
    )


def _hash_words_to_buckets(words: pa.Array) -> np.ndarray:
    """Return the hash buckets of each word's stems and then of the full word, with -1 for stems longer than the word."""
    lengths = pc.utf8_length(words.cast(pa.large_string())).to_numpy()
    code_points = np.frombuffer(
        Texts.of(words).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(splitmix64_mix(segmented_arange(lengths) << 32 | code_points)),
    )
    starts = sizes_to_offsets(lengths)[:-1, None]
    lengths = lengths[:, None]
    stem_hashes = (
        prefix_sums[starts + np.minimum(STEM_LENGTHS, lengths)] - prefix_sums[starts]
    )
    hashes = np.hstack(
        [
            stem_hashes,
            splitmix64_mix(prefix_sums[starts + lengths] - prefix_sums[starts]),
        ]
    )
    return np.where(
        lengths >= (*STEM_LENGTHS, 1), (hashes % NUM_HASH_BUCKETS).astype(np.int64), -1
    )
