"""Prefix-free parsing of texts, and suffix sorting based on the parse.

A window is a substring of `min_bytes` bytes. A trigger is a shorter substring with a low rolling
hash. Each window is assigned to its first trigger or, if it has none, to its minimum-hash
substring, so identical windows get identical triggers regardless of position. A phrase spans from
a trigger's first window to the end of that trigger. Every window is a suffix of its phrase
followed by a prefix of the remaining parse (Boucher et al., 2019).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfwise.llm import arrays

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BLOCK = 2**15


class Phrases(NamedTuple):
    """Parallel arrays of each phrase's text index, byte range, window count and trigger hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    windows: np.ndarray
    trigger: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Phrases:
        """Return the selected phrases."""
        return Phrases(*(column[selection] for column in self))


def _padded_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row of `width` bytes per start offset, zero-padded past the end of `data`."""
    min_start = starts.min()
    padded = np.pad(data[min_start : starts.max() + width], (0, width))
    return sliding_window_view(padded, width)[starts - min_start]


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract short, possibly overlapping slices of `data` as a binary array."""
    lengths = ends - starts
    width = max(1, lengths.max())
    mask = np.arange(width) < lengths[:, None]
    return arrays.from_bytes(
        _padded_rows(data, starts, width)[mask], arrays.lengths_to_offsets(lengths)
    )


def _dense_ranks(values: pa.Array) -> np.ndarray:
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)


@dataclass(frozen=True)
class PrefixFreeParser:
    """A prefix-free parser. `min_bytes` is the match length; other settings only affect performance."""

    min_bytes: int = 100
    trigger_bytes: int = 32
    bytes_per_trigger: int = 128

    def __post_init__(self) -> None:
        if (
            self.trigger_bytes.bit_count() != 1
            or not 0 < self.trigger_bytes <= self.min_bytes
        ):
            raise ValueError(
                "trigger_bytes must be a power of two and at most min_bytes"
            )

    def _rolling_hashes(self, data: np.ndarray) -> np.ndarray:
        hashes = data.astype(np.uint64) * _HASH_BASE
        width = 1
        while width < self.trigger_bytes:
            hashes = hashes[:-width] * pow(_HASH_BASE, width, 2**64) + hashes[width:]
            width *= 2
        return hashes

    def _triggers(self, data: np.ndarray, block_start: int) -> np.ndarray:
        """Return the first window, position and hash of each trigger that has windows in a block."""
        hashes = self._rolling_hashes(
            data[block_start : block_start + _WINDOWS_PER_BLOCK + self.min_bytes - 1]
        )
        priority = np.maximum(hashes >> 32, 2**32 // self.bytes_per_trigger - 1)
        minima = priority << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        num_candidates = self.min_bytes - self.trigger_bytes + 1
        while step := min(covered, num_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        first_windows = arrays.run_offsets(minima)[:-1]
        positions = (minima[first_windows] & 0xFFFFFFFF).astype(np.int64)
        return np.stack(
            [
                block_start + first_windows,
                block_start + positions,
                hashes[positions].view(np.int64),
            ]
        )

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse a ragged array of texts into phrases. Windows never cross text boundaries."""
        block_starts = range(0, len(data) - self.min_bytes + 1, _WINDOWS_PER_BLOCK)
        triggers = np.hstack(
            [
                np.zeros((3, 0), np.int64),
                *(self._triggers(data, i) for i in block_starts),
            ]
        )
        first_windows, positions, hashes = triggers[
            :, arrays.run_offsets(triggers[1])[:-1]
        ]

        window_ends = np.maximum(offsets[1:] - self.min_bytes + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([first_windows, offsets, window_ends]))
        boundaries = boundaries[arrays.run_offsets(boundaries)[:-1]]
        rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        in_bounds = boundaries[:-1] < window_ends[rows]
        starts = boundaries[:-1][in_bounds]
        trigger_indices = np.searchsorted(first_windows, starts, side="right") - 1
        ends = positions[trigger_indices] + self.trigger_bytes
        return Phrases(
            rows[in_bounds],
            starts,
            ends,
            np.diff(boundaries)[in_bounds],
            hashes[trigger_indices],
        )

    def window_counts(self, phrases: pa.Array, lookahead: pa.Array) -> np.ndarray:
        """Count the windows in each parse entry: a phrase plus the following bytes its windows cover."""
        lengths = pc.add(pc.binary_length(phrases), pc.binary_length(lookahead))
        return lengths.to_numpy().astype(np.int64) - self.min_bytes + 1

    def first_windows(self, phrases: pa.Array, lookahead: pa.Array) -> np.ndarray:
        """Flag the first occurrence of each distinct window, given parse entries in corpus order.

        The dictionary's suffix array sorts windows up to the end of their phrase, and the parse's
        suffix array sorts the remainder. Together they make identical windows adjacent.
        """
        encoded = phrases.dictionary_encode()
        data, offsets = arrays.to_bytes(encoded.dictionary)
        suffix_counts = np.diff(offsets) - self.trigger_bytes + 1
        starts = arrays.concat_ranges(offsets[:-1], suffix_counts)
        ends = np.repeat(offsets[1:], suffix_counts)
        dictionary_rank = _dense_ranks(substrings(data, starts, ends))
        parse_rank = _dense_ranks(lookahead)

        counts = self.window_counts(phrases, lookahead)
        entry_ids = np.repeat(np.arange(len(phrases)), counts)
        suffix_ids = arrays.concat_ranges(
            arrays.lengths_to_offsets(suffix_counts)[encoded.indices.to_numpy()], counts
        )
        order = np.argsort(
            dictionary_rank[suffix_ids] * (len(phrases) + 1) + parse_rank[entry_ids]
        )
        entry_ids = entry_ids[order]
        suffix_ids = suffix_ids[order]

        ties = np.flatnonzero(np.diff(dictionary_rank[suffix_ids]) == 0)
        lookahead_bytes, lookahead_offsets = arrays.to_bytes(lookahead)
        lookahead_bytes = _padded_rows(
            lookahead_bytes,
            lookahead_offsets[:-1],
            self.min_bytes - self.trigger_bytes + 1,
        )
        mismatches = (
            lookahead_bytes[entry_ids[ties]] != lookahead_bytes[entry_ids[ties + 1]]
        )
        mismatches[:, -1] = True
        common_prefix_lengths = (ends - starts)[suffix_ids[ties]] + mismatches.argmax(
            axis=1
        )
        group_starts = np.delete(
            np.arange(len(order)), ties[common_prefix_lengths >= self.min_bytes] + 1
        )

        is_first = np.zeros(len(order), bool)
        is_first[np.minimum.reduceat(order, group_starts)] = True
        return is_first
