"""A run-length Burrows-Wheeler index of the passages in one task (the r-index; Gagie, Navarro and Prezza, 2020).

The Burrows-Wheeler transform (BWT) of repetitive text has few runs of equal symbols. The index stores a few integers
per run instead of the full suffix array, sampling text positions only at run boundaries. Matching statistics are
computed right to left, as in MONI (Rossi et al., 2022), vectorized across all passages.
"""

from dataclasses import dataclass

import numpy as np

from threshfold.llm.texts import (
    Texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)

# Two ranks and a position are packed into one 64-bit sort key.
_INDEX_BITS = 21
MAX_SYMBOLS = 1 << _INDEX_BITS


@dataclass(frozen=True)
class RunLengthIndex:
    """An index over concatenated passages, each terminated by a separator.

    Two-row arrays hold values for the preceding (row 0) and following (row 1) suffix in sorted order.
    """

    run_starts: np.ndarray  # First row of each run, followed by the total row count.
    run_targets: np.ndarray  # LF mapping of each run's first row.
    sampled_neighbours: (
        np.ndarray
    )  # Text positions of the suffixes adjacent to each run's LF-mapped first and last rows.
    sampled_lengths: (
        np.ndarray
    )  # Longest common prefix (LCP) lengths with those adjacent suffixes.
    offsets: np.ndarray  # Start offset of each passage in the text.
    end_rows: np.ndarray  # Row of each passage's separator.
    end_neighbours: (
        np.ndarray
    )  # Text positions of the suffixes adjacent to each separator row.

    @classmethod
    def build(cls, passages: Texts) -> "RunLengthIndex":
        """Build the index. The passages must total fewer than ``MAX_SYMBOLS`` bytes, including separators."""
        byte_to_symbol = (
            np.cumsum(np.bincount(passages.data, minlength=256) > 0) + 1
        ).astype(np.uint16)
        text = np.append(
            np.insert(byte_to_symbol[passages.data], passages.offsets[1:], 1),
            np.uint16(0),
        )
        if len(text) > MAX_SYMBOLS:
            raise ValueError(f"One index holds at most {MAX_SYMBOLS} symbols")
        prefixes = _PackedPrefixes(text)
        suffix_array, inverse_suffix_array = prefixes.sort_suffixes()
        bwt = text[suffix_array - 1]
        run_starts = find_run_offsets(bwt)

        lf_order = np.argsort(bwt[run_starts[:-1]], kind="stable")
        run_targets = np.empty(len(lf_order), np.int64)
        run_targets[lf_order] = sizes_to_offsets(np.diff(run_starts)[lf_order])[:-1]
        first_samples, last_samples = (
            (suffix_array[rows][lf_order] - 1) % len(text)
            for rows in (run_starts[:-1], run_starts[1:] - 1)
        )
        neighbours, lengths = np.zeros((2, 2, len(run_targets)), np.int32)
        neighbours[0, lf_order[1:]], neighbours[1, lf_order[:-1]] = (
            last_samples[:-1],
            first_samples[1:],
        )
        lengths[0, lf_order[1:]] = lengths[1, lf_order[:-1]] = prefixes.common_lengths(
            last_samples[:-1], first_samples[1:]
        )

        offsets = passages.offsets + np.arange(len(passages) + 1)
        end_rows = inverse_suffix_array[offsets[1:] - 1]
        end_neighbours = suffix_array.take([end_rows - 1, end_rows + 1], mode="wrap")
        return cls(
            run_starts,
            run_targets,
            neighbours,
            lengths,
            offsets,
            end_rows,
            end_neighbours,
        )

    def matching_statistics(self, ranks: np.ndarray, min_length: int) -> np.ndarray:
        """Return the length of the longest match starting at each text position against any lower-ranked passage.

        Lengths below ``min_length`` are reported as 0.
        """
        rank_by_position = np.append(
            ranks[offsets_to_segment_ids(self.offsets)], ranks.max()
        )
        match_lengths = [
            _find_nearest_lower_rank(*direction, rank_by_position, min_length)
            for direction in zip(*self._stream_neighbours())
        ]
        longest = np.maximum(*match_lengths)[:-1]
        return np.where(longest >= min_length, longest, 0)

    def _stream_neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's two adjacent suffixes in sorted order, and their LCP lengths capped at passage ends.

        Within a run, the LF mapping keeps rows adjacent, so a match extends one symbol to the left. At a run
        boundary, the match is reset to that boundary's sample.
        """
        sizes = np.diff(self.offsets) - 1
        order = np.argsort(-sizes)
        row = self.end_rows[order]
        position = self.offsets[1:][order] - 1
        neighbour = self.end_neighbours[:, order]
        length = np.zeros((2, len(order)), np.int32)
        row_to_run = offsets_to_segment_ids(self.run_starts)
        run_bounds = np.stack([self.run_starts[:-1], self.run_starts[1:] - 1])
        neighbours, lengths = np.zeros((2, 2, len(row_to_run)), np.int32)
        for n_active in np.searchsorted(-sizes[order], -np.arange(sizes.max())):
            row = row[:n_active]
            position = position[:n_active] - 1
            run = row_to_run[row]
            bounds = run_bounds.take(run, axis=1)
            is_boundary = bounds == row
            neighbour = np.where(
                is_boundary,
                self.sampled_neighbours.take(run, axis=1),
                neighbour[:, :n_active] - 1,
            )
            length = np.where(
                is_boundary,
                self.sampled_lengths.take(run, axis=1),
                length[:, :n_active] + 1,
            )
            row = self.run_targets[run] + row - bounds[0]
            neighbours[:, position], lengths[:, position] = neighbour, length
        separator_distance = np.append(
            np.repeat(self.offsets[1:] - 1, sizes + 1) - np.arange(self.offsets[-1]), 0
        )
        return neighbours, np.minimum(lengths, separator_distance)


def _find_nearest_lower_rank(
    neighbour: np.ndarray, length: np.ndarray, rank: np.ndarray, min_length: int
) -> np.ndarray:
    """Follow neighbours in one direction, by pointer jumping, until one has a lower rank or the match is too short."""
    active = np.flatnonzero(length >= min_length)
    while len(
        active := active[
            (length[active] >= min_length) & (rank[neighbour[active]] >= rank[active])
        ]
    ):
        skipped = neighbour[active]
        length[active], neighbour[active] = (
            np.minimum(length[active], length[skipped]),
            neighbour[skipped],
        )
    return length


class _PackedPrefixes:
    """A fixed-width prefix of every suffix, bit-packed into one integer. The text must end in a unique 0 sentinel."""

    def __init__(self, text: np.ndarray) -> None:
        self.bits = int(text.max()).bit_length()
        self.width = 2 * _INDEX_BITS // self.bits
        padded = np.append(text, np.zeros(self.width, text.dtype))
        self.packed = np.zeros(len(text), np.int64)
        for shift in range(self.width):
            self.packed = self.packed << self.bits | padded[shift : shift + len(text)]

    def sort_suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and its inverse, using prefix doubling on the groups that are still tied."""
        suffix_array = np.arange(len(self.packed))
        tied = np.arange(len(self.packed))
        ranks = np.empty(len(suffix_array), np.int32)
        keys = self.packed
        depth = self.width
        while len(tied):
            sorted_keys = np.sort(keys << _INDEX_BITS | suffix_array[tied])
            suffix_array[tied] = positions = sorted_keys & (MAX_SYMBOLS - 1)
            group_offsets = find_run_offsets(sorted_keys >> _INDEX_BITS)
            sizes = np.diff(group_offsets)
            ranks[positions] = group_ranks = np.repeat(tied[group_offsets[:-1]], sizes)
            is_tied = np.repeat(sizes > 1, sizes)
            tied = tied[is_tied]
            keys = (
                group_ranks[is_tied] << _INDEX_BITS | ranks[positions[is_tied] + depth]
            )
            depth *= 2
        return suffix_array, ranks

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair of suffixes. The two in a pair must be different."""
        lengths = np.empty(len(left), np.int64)
        active = np.arange(len(left))
        depth = 0
        while len(active):
            diff_bits = (
                self.packed[left[active] + depth] ^ self.packed[right[active] + depth]
            )
            lengths[active] = (
                depth + (self.width * self.bits - np.frexp(diff_bits)[1]) // self.bits
            )
            active = active[diff_bits == 0]
            depth = depth + self.width
        return lengths
