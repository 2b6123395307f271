"""Task-local tree construction for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

A document is a set of word shingles, summarised by its MinHash tokens. Each tree node samples ``1 / threshold`` token
positions on average, and routes every member to the child keyed by its token at each position. A pair at the threshold
therefore shares one child in expectation, while less similar pairs are quickly separated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash

from threshfold.functions.randomness import splitmix64_mix
from threshfold.llm.texts import (
    Texts,
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segmented_arange,
    find_run_offsets,
    iter_bounded_slices,
)

N_TOKENS = 128
MAX_DEPTH = 8
# A node is compared by brute force once that takes at most this many comparisons per member.
LEAF_COMPARISONS = 32
_PARITY_BITS_PER_SHINGLE = 6
_PAIR_BATCH_SIZE = 1 << 16
_SHINGLE_BATCH_SIZE = 1024
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def compute_shingle_sets(
    column: pa.Array | pa.ChunkedArray, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer words has a single shingle containing all of them, and a text without words has none.
    """
    for batch_slice in iter_bounded_slices(Texts.of(column).offsets):
        texts = Texts.of(column[batch_slice])
        words = Words.of(Texts(_LOWERCASE_TABLE[texts.data], texts.offsets))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.ids]
        shingles = hashes
        words_remaining = words.offsets[1:][
            offsets_to_segment_ids(words.offsets)
        ] - np.arange(len(hashes))
        for step in range(1, shingle_size):
            shingles = np.where(
                words_remaining > step,
                splitmix64_mix(shingles) + np.roll(hashes, -step),
                shingles,
            )
        shingles = splitmix64_mix(shingles)
        for start, stop in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            sorted_shingles = np.sort(
                shingles[start:stop][: max(1, stop - start - shingle_size + 1)]
            )
            yield np.concatenate(
                [
                    sorted_shingles[:1],
                    sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
                ]
            )


class SimilarityLinker:
    """Links non-empty shingle sets by exact Jaccard similarity, skipping pairs already in the same component."""

    def __init__(
        self, shingle_sets: list[np.ndarray], labels: np.ndarray, percent: int
    ) -> None:
        self.sets = shingle_sets
        self.percent = percent
        self.sizes = np.array(list(map(len, shingle_sets)))
        self.component = np.unique(labels, return_inverse=True)[1]
        self.links: list[tuple[int, int]] = []
        self._members = [[] for _ in shingle_sets]
        for doc_index, component in enumerate(self.component.tolist()):
            self._members[component].append(doc_index)
        self._widths = 2 ** np.ceil(
            np.log2(np.ceil(self.sizes * _PARITY_BITS_PER_SHINGLE / 64))
        ).astype(np.int64)
        self._parities: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self._refuted: set[tuple[int, int]] = set()

    def compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the pairs whose Jaccard similarity is at least ``percent``."""
        min_sizes, max_sizes = (
            func(self.sizes[left], self.sizes[right])
            for func in (np.minimum, np.maximum)
        )
        is_candidate = (self.component[left] != self.component[right]) & (
            100 * min_sizes >= self.percent * max_sizes
        )
        left, right = left[is_candidate], right[is_candidate]
        max_scaled_difference = (100 - self.percent) * (min_sizes + max_sizes)[
            is_candidate
        ]
        passes_filter = (100 + self.percent) * self._least_difference(
            left, right
        ) <= max_scaled_difference
        for pair in zip(
            *np.sort([left[passes_filter], right[passes_filter]], axis=0).tolist()
        ):
            if (
                self.component[pair[0]] != self.component[pair[1]]
                and pair not in self._refuted
            ):
                self._confirm(*pair)

    def _confirm(self, left: int, right: int) -> None:
        left_set = self.sets[left]
        right_set = self.sets[right]
        n_shared = np.count_nonzero(
            right_set.take(np.searchsorted(right_set, left_set), mode="clip")
            == left_set
        )
        if 100 * n_shared < self.percent * (len(left_set) + len(right_set) - n_shared):
            self._refuted.add((left, right))
            return
        self.links.append((left, right))
        smaller, larger = sorted(
            self.component[[left, right]],
            key=lambda component: len(self._members[component]),
        )
        self.component[self._members[smaller]] = larger
        self._members[larger] += self._members[smaller]

    def _least_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a close lower bound on the size of each pair's symmetric difference (Sandes et al., 2020).

        Every shingle flips one bit of its set's bitmap, so shared shingles cancel out under XOR.
        """
        widths = np.minimum(self._widths[left], self._widths[right])
        bounds = np.zeros(len(left), np.int64)
        for width in np.unique(widths).tolist():
            (bitmap_index, bitmaps), pair_mask = self._bitmaps(width), widths == width
            differences = bitmaps.take(
                bitmap_index[left[pair_mask]], axis=0
            ) ^ bitmaps.take(bitmap_index[right[pair_mask]], axis=0)
            bounds[pair_mask] = np.bitwise_count(differences).sum(axis=1)
        return bounds

    def _bitmaps(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        if width not in self._parities:
            is_needed = (self._widths == width) | (self._widths == 2 * width)
            bit_positions = (
                self.sets[doc_index].view(np.int64) % (64 * width)
                for doc_index in np.flatnonzero(is_needed)
            )
            bitmaps = [
                np.packbits(np.bincount(positions, minlength=64 * width) & 1).view(
                    np.uint64
                )
                for positions in bit_positions
            ]
            self._parities[width] = np.cumsum(is_needed) - 1, np.stack(bitmaps)
        return self._parities[width]


@dataclass(frozen=True)
class Forest:
    """A set of independent Chosen Path trees, sized to reach the target recall for pairs at the threshold."""

    percent: int
    n_trees: int
    min_shared_roots: int
    seed: int

    @classmethod
    def for_recall(cls, percent: int, recall: float, seed: int) -> "Forest":
        """Size a forest, allocating 75% of the false-negative budget to the trees and 25% to ``min_shared_roots``.

        The trees share their tokens, so the miss probability is averaged over the number of tokens a pair agrees on.
        """
        min_branches, extra_branch_prob = divmod(100 / percent, 1)
        extinction_prob = np.zeros(N_TOKENS + 1)
        for _ in range(MAX_DEPTH):
            branch_miss_prob = 1 - np.linspace(0, 1, N_TOKENS + 1) * (
                1 - extinction_prob
            )
            extinction_prob = branch_miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        n_trees = 1
        agreement_pmf = _binomial_pmf(N_TOKENS, percent / 100)
        while agreement_pmf @ extinction_prob**n_trees > 0.75 * (1 - recall):
            n_trees += 1
        forest = cls(percent, n_trees, 1, seed)
        shared_roots_cdf = np.cumsum(
            _binomial_pmf(len(np.unique(forest.root_positions())), percent / 100)
        )
        return replace(
            forest,
            min_shared_roots=max(
                1, int(np.searchsorted(shared_roots_cdf, 0.25 * (1 - recall)))
            ),
        )

    def root_positions(self) -> np.ndarray:
        """Return the token position of every root-level branch."""
        roots = splitmix64_mix(
            splitmix64_mix(np.full(self.n_trees, self.seed))
            + np.arange(self.n_trees, dtype=np.uint64)
        )
        return self._branches(roots)[1] % N_TOKENS

    def tokens(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return a non-empty set's MinHash tokens: its minimum shingle under each permutation in ``multipliers``."""
        while True:
            batches = np.split(
                shingles, range(_SHINGLE_BATCH_SIZE, len(shingles), _SHINGLE_BATCH_SIZE)
            )
            batch_minima = [
                batch[(multipliers * batch.astype(np.uint32)).argmin(axis=1)]
                for batch in batches
            ]
            if len(batch_minima) == 1:
                return batch_minima[0]
            shingles = np.concatenate(batch_minima)

    def summarize(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's first-level nodes and its sketch, which holds one byte per token."""
        token_seeds = splitmix64_mix(
            splitmix64_mix(np.arange(N_TOKENS)) ^ splitmix64_mix(np.array([self.seed]))
        )
        multipliers = (token_seeds.astype(np.uint32) | 1)[:, None]
        zero_tokens = np.zeros(N_TOKENS, np.uint64)
        tokens = np.stack(
            [
                self.tokens(shingles, multipliers) if len(shingles) else zero_tokens
                for shingles in shingle_sets
            ]
        )
        positions = self.root_positions()
        nodes = splitmix64_mix(
            tokens[:, positions] + splitmix64_mix(np.arange(len(positions)))
        )
        return nodes.view(np.int64), splitmix64_mix(tokens + token_seeds).astype(
            np.uint8
        )

    def children(
        self, nodes: np.ndarray, sketches: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route members, given by node and row of ``sketches``, down one level. Returns (member, child) pairs."""
        members, branch_hashes = self._branches(nodes)
        return members, splitmix64_mix(
            branch_hashes + sketches[rows[members], branch_hashes % N_TOKENS]
        ).view(np.int64)

    def grow(
        self,
        nodes: np.ndarray,
        depths: np.ndarray,
        rows: np.ndarray,
        sketches: np.ndarray,
        linker: SimilarityLinker,
    ) -> None:
        """Split complete nodes until they are small, and compare the members of every leaf with ``linker``.

        Each member is first compared with its node's oldest member, which tends to be the original. This resolves most
        of a large duplicate cluster with one comparison per member, and a fully linked node needs no further work.
        """
        order = np.lexsort([rows, nodes])
        node_offsets = find_run_offsets(nodes[order])
        linker.compare(
            rows[order],
            rows[order][node_offsets[:-1]][offsets_to_segment_ids(node_offsets)],
        )
        while len(rows):
            order = np.lexsort([linker.component[rows], nodes])
            nodes = nodes[order]
            depths = depths[order]
            rows = rows[order]
            node_offsets = find_run_offsets(nodes)
            component_offsets = find_run_offsets(nodes, linker.component[rows])
            node_index = offsets_to_segment_ids(node_offsets)
            first_candidate = component_offsets[1:][
                offsets_to_segment_ids(component_offsets)
            ]
            n_candidates = node_offsets[1:][node_index] - first_candidate
            is_small = np.add.reduceat(
                n_candidates, node_offsets[:-1]
            ) <= LEAF_COMPARISONS * np.diff(node_offsets)
            should_split = ~is_small[node_index] & (depths < MAX_DEPTH)
            n_candidates[should_split] = 0
            for batch_slice in iter_bounded_slices(
                sizes_to_offsets(n_candidates), _PAIR_BATCH_SIZE
            ):
                counts = n_candidates[batch_slice]
                candidates = np.repeat(
                    first_candidate[batch_slice], counts
                ) + segmented_arange(counts)
                linker.compare(np.repeat(rows[batch_slice], counts), rows[candidates])
            members, nodes = self.children(
                nodes[should_split], sketches, rows[should_split]
            )
            depths = depths[should_split][members] + 1
            rows = rows[should_split][members]

    def _branches(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent index and hash of every branch of ``nodes``. A node's branch hashes depend only on that node."""
        node_hashes = splitmix64_mix(nodes)
        branch_counts = ((100 + node_hashes % self.percent) // self.percent).astype(
            np.int64
        )
        parents = offsets_to_segment_ids(sizes_to_offsets(branch_counts))
        return parents, splitmix64_mix(
            node_hashes[parents] + segmented_arange(branch_counts).astype(np.uint64)
        )


def _binomial_pmf(n: int, p: float) -> np.ndarray:
    return np.array([math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])
