"""NumPy and Arrow helpers for work inside tasks, where many texts lie end to end in one array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_texts(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that hold no null, and the bounds between them: text `i` is `bounds[i]:bounds[i + 1]`."""
    wide = texts.cast(pa.large_binary())
    wide = wide.combine_chunks() if isinstance(wide, pa.ChunkedArray) else wide
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds between consecutive stretches of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def as_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of `end_to_end`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def gather_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Stretches of the bytes, which may overlap. A few are gathered at a time, as an index takes eight bytes."""
    lengths, step = ends - starts, 4096
    parts = (
        data[concat_ranges(starts[at : at + step], lengths[at : at + step])]
        for at in range(0, len(starts), step)
    )
    return as_binary(np.concatenate([data[:0], *parts]), lengths_to_offsets(lengths))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def group_items_by_row(
    row_of_item: np.ndarray, rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """One list of structs for each row, from items that are in order of their rows."""
    items = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_of_item, np.arange(rows + 1)).astype(np.int32), items
    )


def pack_by_key(address: str, addresses: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """One row of arrays for each address. Small records cross a shuffle far cheaper that way than as rows."""
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    starts = run_starts(addresses[order])
    bounds = np.append(starts, len(order)).astype(np.int32)
    lists = {
        name: pa.ListArray.from_arrays(bounds, pa.array(values[order]))
        for name, values in fields.items()
    }
    return pa.table({address: addresses[order[starts]].astype(np.int32), **lists})


def unpack(lists: ArrowColumn) -> np.ndarray:
    """The items of all lists; a null list has none."""
    return pc.list_flatten(lists).to_numpy()


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `max_bytes` of `text` besides its last row."""
    for batch in batches:
        before = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        starts = run_starts(before // max_bytes)
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def group_aligned_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str], min_rows: int
) -> Iterator[pa.Table]:
    """Regroup rows sorted by `keys` into tables of about `min_rows` rows or more that split no group."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group = run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if last_group and sum(map(len, waiting)) + last_group >= min_rows:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last_group)])
            waiting, batch = [], batch.slice(last_group)
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values over all bits, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
