"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022): move the middle of a document to its end.

Each batch of texts is stored in one contiguous byte buffer and processed without slicing out individual texts. All
bytes of a prefix, middle or suffix shift by the same amount, so a difference array needs only one entry per part. Its
cumulative sum gives the shift of every byte, and a single scatter writes all outputs. A gather with the same shifts
restores the original texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import (
    as_binary,
    bounded_batches,
    lengths_to_offsets,
    flatten_texts,
)
from sparecast.llm.expressions import sanitized_text
from sparecast.llm.frames import unique_column_name

FORMS = ("plain", "psm", "spm")
UNITS = ("code_point", "word", "line")
# Output order of the prefix (0), middle (1) and suffix (2) for each form.
_PART_ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])
_PLAIN_FORM = 0
# Bytes copied per chunk. Each needs a temporary 8-byte index, so chunking bounds index memory for any text length.
_CHUNK_SIZE = 1 << 18
_OUTPUT_FIELDS = dict(
    n_code_points="long",
    form="string",
    prefix_chars="long",
    middle_chars="long",
    output="string",
)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of each part.

    To prevent accidental matches, no token may contain another or end with a proper prefix of any token.
    """

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        pairs = product(tokens, repeat=2)
        if nested or any(
            first.endswith(second[:size])
            for first, second in pairs
            for size in range(1, len(second))
        ):
            raise ValueError(
                f"the sentinels {tokens} could not be told apart in an output"
            )


def fill_in_middle(
    docs: DataFrame,
    rate_percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
    unit: str = "code_point",
) -> DataFrame:
    """Split about `rate_percent` of the texts at two points and reorder the parts, each preceded by its sentinel.

    Split points are sampled uniformly from the `unit` boundaries. A `word` includes its trailing ASCII whitespace and
    a `line` its line feed, so these units train a model to infill whole words or lines. The end of the text is always
    a boundary.

    Adds or replaces `n_code_points`, `form`, `prefix_chars`, `middle_chars` and `output`. The `psm` form is ordered
    prefix, suffix, middle; `spm`, used for about `spm_percent` of the split texts, puts the suffix first. The `plain`
    form is the original text, with null part lengths. Split points and form are derived from the SHA-256 of
    `seed:doc_id`, so they are independent of row order and partitioning, and duplicate rows get the same result. Equal
    split points produce an empty middle.

    Null texts are treated as empty. Empty texts, texts containing a sentinel and rows with a null id stay plain. Texts
    are never truncated, other columns pass through unchanged, and empty input returns no rows.
    """
    if not (0 <= rate_percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("rate_percent and spm_percent must be from 0 to 100")
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}, got {unit!r}")

    @F.arrow_udf(
        ", ".join(f"{field} {data_type}" for field, data_type in _OUTPUT_FIELDS.items())
    )
    def rearrange(
        texts: pa.Array, forms: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        rows = pa.record_batch(
            {"text": texts, "form": forms, "first": first_draw, "second": second_draw}
        )
        return pa.concat_arrays(
            [_rearrange(batch, sentinels, unit) for batch in bounded_batches([rows])]
        )

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    first_draw, second_draw, fim_draw, spm_draw = (
        F.conv(F.substring(digest, i, 8), 16, 10).cast("long") for i in (1, 9, 17, 25)
    )
    form = F.when(
        fim_draw % 100 < rate_percent,
        F.when(spm_draw % 100 < spm_percent, "spm").otherwise("psm"),
    )
    name = unique_column_name(docs, "infill")
    result = rearrange(
        sanitized_text(),
        form.otherwise("plain"),
        F.zeroifnull(first_draw),
        F.zeroifnull(second_draw),
    )
    return (
        docs.withColumn(name, result)
        .withColumns({field: F.col(name)[field] for field in _OUTPUT_FIELDS})
        .drop(name)
    )


def restored_text(
    output: str = "output", form: str = "form", sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the text passed to `fill_in_middle` using only its output and form.

    Null outputs are treated as empty. Returns null if the form is unknown or the output does not match it.
    """

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = pa.record_batch({"text": outputs, "form": forms})
        return pa.concat_arrays(
            [_restore(batch, sentinels) for batch in bounded_batches([rows])]
        )

    return restore(sanitized_text(output), form)


class _PartLayout(NamedTuple):
    """Byte lengths (`sizes`) and output offsets (`places`) of each text's prefix, middle and suffix."""

    sizes: np.ndarray
    places: np.ndarray

    def moves(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a slice for each consecutive chunk of the text buffer, with the output offset of each of its bytes."""
        bounds = lengths_to_offsets(self.sizes.ravel())
        starts, total = bounds[:-1], bounds[-1]
        deltas = np.diff(self.places.ravel() - starts, prepend=0)
        shift = 0
        for begin in range(0, total, _CHUNK_SIZE):
            end = min(begin + _CHUNK_SIZE, total)
            chunk_parts = slice(*np.searchsorted(starts, [begin, end]))
            differences = np.zeros(end - begin, np.int64)
            differences[0] = shift
            # An empty part has the same start as the next one, so accumulate the deltas instead of assigning them.
            np.add.at(differences, starts[chunk_parts] - begin, deltas[chunk_parts])
            shifts = differences.cumsum()
            shift = shifts[-1]
            yield slice(begin, end), shifts + np.arange(begin, end)


def _rearrange(batch: pa.RecordBatch, sentinels: Sentinels, unit: str) -> pa.Array:
    data, bounds = flatten_texts(batch["text"])
    draws = np.column_stack([batch["first"].to_numpy(), batch["second"].to_numpy()])
    lengths, char_splits, byte_splits = _scan_cuts(data, bounds, draws, unit)
    tokens = _encode_sentinels(sentinels)
    has_sentinel = np.any(
        [_find_sentinel(token, data, bounds)[0] for token in tokens], axis=0
    )
    forms = np.where(has_sentinel | (lengths == 0), _PLAIN_FORM, _form_indices(batch))
    is_plain = forms == _PLAIN_FORM
    order = _PART_ORDERS[forms]

    sizes = np.diff(np.column_stack([bounds[:-1], byte_splits, bounds[1:]]))
    output_sizes = sizes + np.outer(~is_plain, [len(token) for token in tokens])
    ends = np.empty_like(sizes)
    np.put_along_axis(
        ends,
        order,
        np.take_along_axis(output_sizes, order, axis=1).cumsum().reshape(-1, 3),
        axis=1,
    )
    layout = _PartLayout(sizes, ends - sizes)
    outputs = np.empty(output_sizes.sum(), np.uint8)
    for chunk, offsets in layout.moves():
        outputs[offsets] = data[chunk]
    for token, offsets in zip(tokens, layout.places[~is_plain].T):
        outputs[offsets[:, None] + np.arange(-len(token), 0)] = token

    columns = [
        pa.array(lengths),
        pa.array(FORMS).take(forms),
        pa.array(char_splits[:, 0], mask=is_plain),
        pa.array(char_splits[:, 1] - char_splits[:, 0], mask=is_plain),
        as_binary(outputs, lengths_to_offsets(output_sizes.sum(axis=1))).cast(
            pa.string()
        ),
    ]
    return pa.StructArray.from_arrays(columns, list(_OUTPUT_FIELDS))


def _restore(batch: pa.RecordBatch, sentinels: Sentinels) -> pa.Array:
    outputs, bounds = flatten_texts(batch["text"])
    forms = _form_indices(batch)
    tokens = _encode_sentinels(sentinels)
    is_plain = forms == _PLAIN_FORM
    order = _PART_ORDERS[forms]
    counts, token_offsets = np.stack(
        [_find_sentinel(token, outputs, bounds) for token in tokens], axis=-1
    )
    # Treat a plain text as a suffix with an empty prefix and middle.
    starts = np.where(is_plain[:, None], bounds[:-1, None], token_offsets)
    edges = np.column_stack([np.take_along_axis(starts, order, axis=1), bounds[1:]])
    in_order = (edges[:, 0] == bounds[:-1]) & (np.diff(edges) > 0).all(axis=1)
    is_valid = is_plain | ((forms >= 0) & (counts == 1).all(axis=1) & in_order)

    offsets = starts + np.outer(~is_plain, [len(token) for token in tokens])
    ends = np.empty_like(starts)
    np.put_along_axis(ends, order, edges[:, 1:], axis=1)
    layout = _PartLayout((ends - offsets) * is_valid[:, None], offsets)
    data = np.empty(layout.sizes.sum(), np.uint8)
    for chunk, offsets in layout.moves():
        data[chunk] = outputs[offsets]
    return pc.if_else(
        is_valid,
        as_binary(data, lengths_to_offsets(layout.sizes.sum(axis=1))).cast(pa.string()),
        None,
    )


def _scan_cuts(
    data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, unit: str
) -> tuple[np.ndarray, ...]:
    """Return each text's length and two split points in code points, and the split points as batch byte offsets."""

    def sample_splits(unit_bounds: np.ndarray) -> np.ndarray:
        return unit_bounds[:-1, None] + np.sort(
            draws % (np.diff(unit_bounds)[:, None] + 1), axis=1
        )

    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    char_bounds = bounds - np.searchsorted(continuations, bounds)
    if unit == "code_point":
        char_splits = sample_splits(char_bounds)
        chars_started = continuations - np.arange(len(continuations))
        byte_splits = char_splits + np.searchsorted(
            chars_started, char_splits, side="right"
        )
    else:
        edges = np.union1d(bounds, _unit_ends(data, unit))
        byte_splits = edges[sample_splits(np.searchsorted(edges, bounds))]
        char_splits = byte_splits - np.searchsorted(continuations, byte_splits)
    return np.diff(char_bounds), char_splits - char_bounds[:-1, None], byte_splits


def _unit_ends(data: np.ndarray, unit: str) -> np.ndarray:
    """Return the byte offset after each line feed if `unit` is `line`, otherwise after each run of whitespace."""
    if unit == "line":
        return np.flatnonzero(data == ord("\n")) + 1
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1


def _find_sentinel(
    token: np.ndarray, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the number of occurrences of `token` in each text, and the batch byte offset of one of them."""
    offsets = np.flatnonzero(data[: max(len(data) - len(token) + 1, 0)] == token[0])
    for i in range(1, len(token)):
        offsets = offsets[data[offsets + i] == token[i]]
    text_indices = np.searchsorted(bounds, offsets, side="right") - 1
    in_bounds = offsets + len(token) <= bounds[text_indices + 1]
    token_offsets = np.zeros(len(bounds) - 1, np.int64)
    token_offsets[text_indices[in_bounds]] = offsets[in_bounds]
    return np.stack(
        [
            np.bincount(text_indices[in_bounds], minlength=len(token_offsets)),
            token_offsets,
        ]
    )


def _form_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Return the index of each row's form in `FORMS`, or -1 if it is unknown."""
    return pc.index_in(batch["form"], pa.array(FORMS)).fill_null(-1).to_numpy()


def _encode_sentinels(sentinels: Sentinels) -> list[np.ndarray]:
    return [np.frombuffer(token.encode(), np.uint8) for token in astuple(sentinels)]
