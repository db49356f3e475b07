"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array for a collection of short strings.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the longest common prefix (LCP) extension of Cox,
Garofalo, Rosone and Sciortino (2016). The transform has one row per suffix, in sorted order, holding the preceding
symbol and the LCP length with the previous row. Each pass prepends one symbol to every string: it reads the previous
pass's file sequentially, merges in one new row per string, and writes the next file. During a pass, only one block
of rows and a few values per string are held in memory.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sparecast.llm.arrays import lengths_to_offsets
from sparecast.llm.task_files import private_folder

# LCP lengths are stored in one byte, with 255 reserved as the sentinel for the minimum of an empty range.
MAX_LENGTH = 254
_UNLIMITED = 255
_ALPHABET = np.arange(256, dtype=np.uint8)
_BLOCK_ROWS = 1 << 16


class BurrowsWheelerTransform(NamedTuple):
    """Each sorted suffix's preceding `symbol` (byte value plus one, or zero if none) and LCP length (`common`)."""

    symbol: np.ndarray
    common: np.ndarray


class _Insertions(NamedTuple):
    """Suffixes to insert in one pass, sorted by `row`, with their string index and LCP with the rows above and below."""

    row: np.ndarray
    string: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_transform(
    data: np.ndarray, offsets: np.ndarray, temp_dir: str, block_rows: int = _BLOCK_ROWS
) -> BurrowsWheelerTransform:
    """Build the BWT of concatenated UTF-8 strings, sorted longest first, using temporary files under `temp_dir`.

    Each string is added in the pass whose column equals its length, which keeps the files small for as long as
    possible. The empty suffix of string `i` is row `i`.
    """
    lengths = np.diff(offsets)
    insertions = _Insertions(
        *(np.empty(0, dtype) for dtype in (np.int64, np.int64, np.uint8, np.uint8))
    )
    num_rows = 0
    with private_folder(temp_dir) as (fs, task_dir):
        reader = pa.BufferReader(b"")
        for column in range(lengths.max(initial=0), -1, -1):
            new_strings = np.arange(
                len(insertions.row), np.count_nonzero(lengths >= column)
            )
            zero_lcp = np.zeros(len(new_strings), np.uint8)
            shifted = insertions._replace(
                row=insertions.row + len(insertions.row) + len(new_strings)
            )
            insertions = _Insertions(
                *map(
                    np.concatenate,
                    zip((new_strings, new_strings, zero_lcp, zero_lcp), shifted),
                )
            )
            symbols = (
                data[offsets[insertions.string] + column - 1] + 1
                if column
                else np.zeros(len(lengths), np.uint8)
            )
            num_rows += len(insertions.row)
            with reader, fs.open_output_stream(f"{task_dir}/{column}") as writer:
                insertions = _insert_column(
                    reader, writer, num_rows, insertions, symbols, block_rows
                )
            if column < lengths.max(initial=0):
                fs.delete_file(f"{task_dir}/{column + 1}")
            reader = fs.open_input_stream(f"{task_dir}/{column}")
        with reader:
            return _decode(np.frombuffer(reader.read(2 * num_rows), np.uint16))


def prefix_classes(
    transform: BurrowsWheelerTransform, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Assign a class ID to each window of `width` symbols, in string order. IDs match if and only if the windows do.

    Equal windows are prefixes of adjacent sorted suffixes. Traversing each string backward with the LF mapping finds
    the row of each suffix, giving the inverse suffix array. Every string must be at least `width` symbols long.
    """
    row_classes = np.cumsum(transform.common < width, dtype=np.int32)
    lf_mapping = np.empty(len(row_classes), np.int32)
    lf_mapping[np.argsort(transform.symbol, kind="stable")] = np.arange(
        len(row_classes), dtype=np.int32
    )
    window_offsets = lengths_to_offsets(lengths - width + 1)
    classes = np.empty(window_offsets[-1], np.int32)
    rows = np.arange(len(lengths))
    for length in range(1, lengths.max(initial=0) + 1):
        rows = lf_mapping[rows[: np.count_nonzero(lengths >= length)]]
        if length >= width:
            classes[window_offsets[1 : len(rows) + 1] - 1 - (length - width)] = (
                row_classes[rows]
            )
    return classes


def _decode(records: np.ndarray) -> BurrowsWheelerTransform:
    return BurrowsWheelerTransform(
        records.astype(np.uint8), (records >> 8).astype(np.uint8)
    )


def _insert_column(
    reader: pa.NativeFile,
    writer: pa.NativeFile,
    num_rows: int,
    insertions: _Insertions,
    symbols: np.ndarray,
    block_rows: int,
) -> _Insertions:
    """Merge the new rows into the transform and compute the next pass's insertions in the same scan."""
    scan = _InsertionScan(len(symbols))
    for start in range(0, num_rows, block_rows):
        end = min(start + block_rows, num_rows)
        insert_slice = slice(*np.searchsorted(insertions.row, [start, end]))
        predecessor_slice = slice(
            *np.searchsorted(insertions.row, [start - 1, end - 1])
        )
        insert_rows = insertions.row[insert_slice] - start
        is_existing = np.ones(end - start, bool)
        is_existing[insert_rows] = False
        records = np.empty(end - start, np.uint16)
        records[is_existing] = np.frombuffer(
            reader.read(2 * (len(records) - len(insert_rows))), np.uint16
        )
        block = _decode(records)
        block.common[insertions.row[predecessor_slice] + 1 - start] = insertions.below[
            predecessor_slice
        ]
        block.symbol[insert_rows], block.common[insert_rows] = (
            symbols[insert_slice],
            insertions.above[insert_slice],
        )
        writer.write(block.common.astype(np.uint16) << 8 | block.symbol)
        scan.advance(block, ~is_existing, insert_rows, insert_slice)
    order = np.argsort(symbols, kind="stable")
    next_rows = lengths_to_offsets(scan.seen)[symbols] + scan.rank
    lcp_above, lcp_below = (
        (lcp[order] + 1).astype(np.uint8) for lcp in (scan.above, scan.below)
    )
    return _Insertions(next_rows[order], insertions.string[order], lcp_above, lcp_below)


class _InsertionScan:
    """Computes the rank and LCP minima of each newly inserted symbol in one sequential scan.

    A symbol's `rank` among equal symbols determines the row of the suffix it starts. That suffix's neighbours come
    from the nearest equal symbols `above` and `below`, and its LCP with each is the minimum LCP in between plus one.
    If there is no such symbol, the minimum is -1.
    """

    def __init__(self, num_strings: int):
        self.rank = np.empty(num_strings, np.int64)
        self.above = np.empty(num_strings, np.int16)
        self.below = np.empty(num_strings, np.int16)
        self.seen = np.zeros(len(_ALPHABET), np.int64)
        self._since_last = np.full(len(_ALPHABET), -1, np.int16)
        self._awaiting_next = np.full(len(_ALPHABET), -1, np.int64)

    def advance(
        self,
        block: BurrowsWheelerTransform,
        is_new: np.ndarray,
        insert_rows: np.ndarray,
        insert_slice: slice,
    ) -> None:
        """Process the next block. `insert_rows` holds the block-relative rows of the insertions in `insert_slice`."""
        order = np.argsort(block.symbol, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(block.symbol, _ALPHABET, sorter=order), len(order)
        )
        present_symbols = np.flatnonzero(np.diff(bucket_offsets))
        lcp = np.append(block.common, np.full(2, _UNLIMITED, np.uint8))

        # Minimum LCP between each symbol's last occurrence in earlier blocks and its first in this block.
        cross_block_min = np.minimum(self._since_last, block.common.min())
        prefix_min = _range_minima(
            lcp, np.zeros_like(present_symbols), order[bucket_offsets[present_symbols]]
        )
        cross_block_min[present_symbols] = np.minimum(
            self._since_last[present_symbols], prefix_min
        )
        resolved_symbols = present_symbols[self._awaiting_next[present_symbols] >= 0]
        self.below[self._awaiting_next[resolved_symbols]] = cross_block_min[
            resolved_symbols
        ]

        symbols = block.symbol[insert_rows]
        sorted_idx = np.empty(len(insert_rows), np.int64)
        sorted_idx[np.argsort(symbols, kind="stable")] = np.flatnonzero(
            is_new.take(order)
        )
        symbols = symbols.astype(np.int64)
        rank = sorted_idx - bucket_offsets[symbols]
        is_first = rank == 0
        is_last = sorted_idx + 1 == bucket_offsets[symbols + 1]
        prev_rows = order[sorted_idx - ~is_first]
        next_rows = order[sorted_idx + ~is_last]
        self.rank[insert_slice] = self.seen[symbols] + rank
        self.above[insert_slice] = np.where(
            is_first,
            cross_block_min[symbols],
            _range_minima(lcp, prev_rows + 1, insert_rows),
        )
        self.below[insert_slice] = np.where(
            is_last, np.int16(-1), _range_minima(lcp, insert_rows + 1, next_rows)
        )

        self.seen += np.diff(bucket_offsets)
        self._awaiting_next[present_symbols] = -1
        self._awaiting_next[symbols[is_last]] = insert_slice.start + np.flatnonzero(
            is_last
        )
        self._since_last = cross_block_min
        last_rows = order[bucket_offsets[present_symbols + 1] - 1]
        self._since_last[present_symbols] = _range_minima(
            lcp, last_rows + 1, np.full_like(present_symbols, len(order))
        )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range. Reversing the ranges keeps `reduceat` from also scanning the gaps."""
    indices = np.empty(2 * len(starts), np.int64)
    indices[::2], indices[1::2] = starts[::-1], ends[::-1] + 1
    return np.minimum.reduceat(values, indices)[-2::-2]
