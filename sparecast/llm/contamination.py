"""Benchmark decontamination: use winnowing to find word sequences shared by training documents and benchmark items.

Both sides select the minimum n-gram hash in each window of words, so a shared window is guaranteed to produce a shared
fingerprint. After joining on fingerprint, each candidate match is expanded to its full windows, which are compared
exactly. A size-capped Bloom filter drops most training fingerprints before the shuffle. It has no false negatives, so
the benchmark can be any size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import (
    bounded_batches,
    flatten_texts,
    gather_slices,
    group_items_by_row,
    mix64,
)
from sparecast.llm.expressions import let, sanitized_text
from sparecast.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    join_document_results,
    keyed_texts,
    enable_skew_join,
    stored,
)
from sparecast.llm.winnowing import Runs, winnow
from sparecast.sizing import ensure_min_parallelism

# Words are runs of ASCII letters, digits and non-ASCII characters. All other bytes are mapped to a space.
_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# The Bloom filter uses one 64-bit word per benchmark fingerprint, capped at 64 MB.
_MIN_BITMAP_WORDS = 1 << 16
_MAX_BITMAP_WORDS = 1 << 23

_FINGERPRINTS_SCHEMA = "n_words long, selected array<struct<fingerprint: long, width: int, start: int, passage: string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 8,
    min_percent: int = 5,
) -> DataFrame:
    """Flag the words in each document that are part of a match with `window` consecutive words of a benchmark item.

    `benchmark` must have `item_id` and `text` columns. Items shorter than the window must match in full. Matching
    ignores ASCII case and punctuation. `gram` is the n-gram size: it trades off fingerprint count against false
    positive candidates and does not affect the result.

    Returns one row per input row with `doc_id`, `text_hash`, `n_words`, `n_hit`, the maximal `spans` of matched words
    (zero-based, end exclusive), the sorted `item_ids`, and `contaminated`, which is true if there is a match and at
    least `min_percent` of the words are matched.

    Null or empty texts on either side have no words. Rows with null or duplicate ids are evaluated on their own text.
    Items with the same id count as one, and items with a null id match words but are not listed. An empty benchmark
    flags nothing, and empty input returns no rows. Texts are never truncated, and other columns are ignored.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be from 1 to window")
    items = benchmark.select("item_id", sanitized_text().alias("text"))
    test = stored(
        _select_fingerprints(items, window, gram).select(
            "item_id", F.inline("selected")
        ),
        "test-prints",
    )
    widths, num_fingerprints = test.agg(F.collect_set("width"), F.count("*")).first()
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(test, num_fingerprints)
    )
    texts = ensure_min_parallelism(keyed_texts(docs))
    training = stored(
        _select_fingerprints(texts, window, gram, widths, bitmap), "training-prints"
    )

    candidates = training.select(*DOCUMENT_KEY, F.inline("selected"))
    hits = candidates.join(
        enable_skew_join(test.select("fingerprint").distinct()),
        "fingerprint",
        "left_semi",
    )
    # Aggregate items that share a window into one row so that a common preamble does not fan out the join.
    item_ids = F.sort_array(F.collect_set("item_id")).alias("ids")
    test_windows = (
        _expand_to_windows(test).groupBy("fingerprint", "words").agg(item_ids)
    )
    matches = _expand_to_windows(hits).join(
        enable_skew_join(test_windows), ["fingerprint", "words"]
    )
    windows = F.collect_set(F.struct("start", "width"))
    indices = F.flatten(
        F.transform(
            windows,
            lambda hit: F.sequence(hit["start"], hit["start"] + hit["width"] - 1),
        )
    )
    doc_matches = matches.groupBy(F.struct(*DOCUMENT_KEY).alias("document")).agg(
        let(F.sort_array(F.array_distinct(indices)), _collapse_to_spans).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("ids")))).alias(
            "item_ids"
        ),
    )

    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    stats = training.join(
        enable_skew_join(doc_matches),
        F.struct(*DOCUMENT_KEY) == F.col("document"),
        "left",
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    meets_threshold = 100 * F.col("n_hit") >= min_percent * F.col("n_words")
    return stats.withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows that `find_contamination` flags with the same options, leaving other rows unchanged."""
    flagged = (
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return join_document_results(
        docs, broadcast_if_small(stored(flagged, "contaminated")), "left_anti"
    )[0]


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window in which it is the minimum hash, with the window's `words`."""
    tokenized = fingerprints.withColumn("passage", F.split("passage", " "))
    shifted = tokenized.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.size("passage") - F.col("width")))
    )
    words = F.array_join(F.slice("passage", F.col("shift") + 1, "width"), " ")
    return shifted.withColumns(
        {"start": F.col("start") + F.col("shift"), "words": words}
    ).drop("passage", "shift")


def _collapse_to_spans(numbers: Column) -> Column:
    """Collapse sorted, distinct integers into half-open ranges of consecutive values."""
    successors = F.transform(numbers, lambda number: number + 1)
    starts = F.array_except(numbers, successors)
    ends = F.array_except(successors, numbers)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _build_bloom_filter(test: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a Bloom filter that sets two bits in a single 64-bit word for each fingerprint."""
    size = min(max(num_fingerprints, _MIN_BITMAP_WORDS), _MAX_BITMAP_WORDS)
    word_index = F.pmod(F.shiftright("fingerprint", 12), F.lit(size)).alias("word")
    bits = F.expr(
        "bit_or(shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(shiftright(fingerprint, 6) & 63)))"
    )
    nonzero_words = test.groupBy(word_index).agg(bits.alias("bits")).toArrow()
    bitmap = np.zeros(size, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _might_contain(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    words = bitmap[(fingerprints >> 12) % len(bitmap)]
    return (words >> (fingerprints & 63)) & (words >> (fingerprints >> 6 & 63)) & 1 == 1


def _select_fingerprints(
    texts: DataFrame,
    window: int,
    gram: int,
    widths: Sequence[int] = (),
    bitmap: Broadcast | None = None,
) -> DataFrame:
    """Replace `text` with `n_words` and the `selected` fingerprints, each with the passage its windows cover.

    Without `bitmap`, the texts are benchmark items, and the window width is capped at each item's word count. With it,
    they are training documents, which are winnowed at each of the items' `widths` and pruned by the Bloom filter.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            data, word_bounds, text_bounds = _tokenize_words(batch["text"])
            hashes = _word_hashes(data, word_bounds)
            n_words = np.diff(text_bounds)
            text_widths = np.minimum(n_words, window)
            target_widths = (
                np.unique(text_widths[text_widths > 0]).tolist()
                if bitmap is None
                else widths
            )
            runs_by_width = {}
            for width in target_widths or [window]:
                runs = winnow(hashes, text_bounds, min(gram, width), width)
                runs = runs._replace(label=runs.label.view(np.int64) ^ width)
                mask = (
                    text_widths[runs.text] == width
                    if bitmap is None
                    else _might_contain(bitmap.value, runs.label)
                )
                runs_by_width[width] = runs.take(mask).cut(window)
            runs = Runs(*map(np.concatenate, zip(*runs_by_width.values())))
            width = np.repeat(
                list(runs_by_width), [len(part.text) for part in runs_by_width.values()]
            )
            order = np.argsort(runs.text, kind="stable")
            runs, width = runs.take(order), width[order]
            selected = group_items_by_row(
                runs.text,
                batch.num_rows,
                fingerprint=runs.label,
                width=width.astype(np.int32),
                start=(runs.start - text_bounds[runs.text]).astype(np.int32),
                passage=gather_slices(
                    data, word_bounds[runs.start], word_bounds[runs.end + width - 1] - 1
                ).cast("string"),
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(n_words)
            )
            yield with_counts.append_column("selected", selected)

    return texts.mapInArrow(
        fingerprint_batches,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {_FINGERPRINTS_SCHEMA}",
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of normalized, space-terminated words, the words' byte offsets and the texts' word offsets."""
    raw, bounds = flatten_texts(texts)
    normalized = np.frombuffer(
        np.insert(raw, bounds[1:], _SPACE).tobytes().translate(_NORMALIZATION_TABLE),
        np.uint8,
    )
    in_word = normalized != _SPACE
    after_word = np.append(False, in_word[:-1])
    edges = np.flatnonzero(in_word != after_word)
    starts, ends = edges[::2], edges[1::2]
    word_bounds = np.append(0, np.cumsum(ends - starts + 1))
    return (
        normalized[in_word | after_word],
        word_bounds,
        np.searchsorted(starts, bounds + np.arange(len(bounds))),
    )


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes. Candidate matches are compared in full later."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    starts, lengths = bounds[:-1], np.diff(bounds)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    head = uint64_view[starts] << excess_bits
    tail = uint64_view[np.maximum(bounds[1:] - 8, starts)] << excess_bits
    return mix64(mix64(head + lengths.astype(np.uint64)) + tail)
