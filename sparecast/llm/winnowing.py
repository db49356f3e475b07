"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) over texts concatenated into a single array.

A window's fingerprint is the minimum hash of its n-grams. It depends only on the window's content, so equal
windows have equal fingerprints regardless of position, and adjacent windows usually share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from sparecast.llm.arrays import concat_ranges, run_starts, mix64

# Windows processed per block, small enough for the working arrays to fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
# One odd hash multiplier for each doubling of the n-gram length.
_MULTIPLIERS = mix64(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


class Runs(NamedTuple):
    """Runs of consecutive windows with the same `text` index and `label`, with start offsets in [`start`, `end`)."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray

    def take(self, selector: np.ndarray) -> Runs:
        """Select runs by boolean mask or index array."""
        return Runs(*(column[selector] for column in self))

    def joined(self, force_boundary: np.ndarray | bool = False) -> Runs:
        """Merge consecutive runs that touch or overlap and have the same text and label. Ends must be non-decreasing."""
        segment_ids = np.cumsum((self.start > np.roll(self.end, 1)) | force_boundary)
        group_starts = run_starts(self.text, self.label, segment_ids)
        return self.take(group_starts)._replace(
            end=self.end[np.roll(group_starts, -1) - 1]
        )

    def cut(self, max_windows: int) -> Runs:
        """Split each run into the fewest possible near-equal parts of at most `max_windows` windows."""
        lengths = self.end - self.start
        counts = -(-lengths // max_windows)
        run_idx = np.repeat(np.arange(len(counts)), counts)
        part_idx = concat_ranges(np.zeros_like(counts), counts)
        parent_runs = self.take(run_idx)
        length = lengths[run_idx]
        count = counts[run_idx]
        start, end = (
            parent_runs.start + idx * length // count
            for idx in (part_idx, part_idx + 1)
        )
        return parent_runs._replace(start=start, end=end)


def winnow(
    symbols: np.ndarray, bounds: np.ndarray, ngram_size: int, window_size: int
) -> Runs:
    """Return all windows of `window_size` symbols within each text, as runs labelled by their n-gram fingerprint."""
    window_count = max(len(symbols) - window_size + 1, 0)
    limits = bounds[1:] - window_size + 1
    breakpoints = np.union1d(bounds, limits)
    starts = [np.empty(0, np.int64)]
    labels = [np.empty(0, np.uint64)]
    for offset in range(0, window_count, _BLOCK_SIZE):
        minima = _window_minima(
            symbols[offset : offset + _BLOCK_SIZE + window_size - 1],
            ngram_size,
            window_size,
        )
        is_run_start = np.append(True, minima[1:] != minima[:-1])
        is_run_start[
            breakpoints[
                slice(*np.searchsorted(breakpoints, [offset, offset + len(minima)]))
            ]
            - offset
        ] = True
        local_starts = np.flatnonzero(is_run_start)
        starts.append(local_starts + offset)
        labels.append(mix64(minima[local_starts]))
    start = np.concatenate(starts)
    text_idx = np.repeat(
        np.arange(len(limits)), np.diff(np.searchsorted(start, bounds))
    )
    return Runs(
        text_idx, start, np.append(start, window_count)[1:], np.concatenate(labels)
    ).take(start < limits[text_idx])


def _window_minima(
    symbols: np.ndarray, ngram_size: int, window_size: int
) -> np.ndarray:
    hashes = symbols.astype(np.uint64) * _MULTIPLIERS[-1]
    for multiplier, step in zip(_MULTIPLIERS, _doubling_steps(ngram_size)):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    for step in _doubling_steps(window_size - ngram_size + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each element covers `width` input elements."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
