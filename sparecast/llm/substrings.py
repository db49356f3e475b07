"""Suffix-array deduplication: remove every substring that already occurs in an earlier document.

A *window* is a substring of `min_bytes` bytes. Sorting suffixes makes equal windows adjacent, which identifies the
first document containing each one. The sort uses the column-wise construction in `bwt`, which needs many short strings
in the same task. Documents are converted to that form without losing any matches:

1. Hash-partition texts into *chunks* of a few megabytes. Winnowing assigns each window an *anchor*, a fingerprint
   shared by equal windows.
2. Aggregate anchors to find those in multiple documents; only their windows can be duplicates. Assign each a *route*,
   a shuffle key derived from its locations, so that long runs of a duplicated passage go to the same partition.
3. Split these runs at content-defined boundaries into short overlapping fragments (*pieces*) and deduplicate them,
   keeping the earliest. A route's size therefore depends on the number of distinct contexts around its anchors, not on
   the number of duplicates. Step 2 estimates this cardinality with a sketch. Where it is high, such as at the edges of
   a common line, the anchor is widened until only two bytes of a window can vary.
4. Group the pieces of a few routes into a collection and use its Burrows-Wheeler transform (BWT) to find the first
   occurrence of each window.
5. In each source chunk, remove every routed window that is not a first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    flatten_texts,
    gather_slices,
    group_items_by_row,
    pack_by_key,
    concat_ranges,
    run_starts,
    mix64,
    unpack,
    group_aligned_batches,
)
from sparecast.llm.bwt import MAX_LENGTH, build_transform, prefix_classes
from sparecast.llm.expressions import sanitized_text
from sparecast.llm.frames import DOCUMENT_KEY, with_duplicate_index, enable_skew_join
from sparecast.llm.winnowing import Runs, winnow
from sparecast.operators.keys import null_safe_join
from sparecast.sizing import task_count
from sparecast.sources.files import Folder
from sparecast.sources.scratch import new_scratch_path

# (min, max) bytes of text per chunk and per anchor bucket. These bound task memory and do not affect results.
CHUNK_BYTES = (256 << 10, 8 << 20)
BUCKET_BYTES = (1 << 20, 32 << 20)
COLLECTION_PIECES = 40_000
# Size of the document region whose anchors share a route.
_PLACE_BYTES = 512
# A piece starts at each anchor that is a local minimum within this many anchors on either side.
_CUT_REACH = 5
# Number of window bytes not covered by a widened anchor, and the sentinel route that marks an anchor for widening.
_FREE_BYTES = 2
_WIDEN = -1
# Cardinality sketch: one in `_SKETCHED` contexts sets one of its anchor's seven bits, so a few hundred distinct contexts
# set them all. The eighth bit flags an anchor that occurs in multiple documents within one chunk.
_SKETCHED = 16
_VARIETY, _IN_SEVERAL = 0x7F, 0x80
# Anchors in over `_WIDESPREAD_CHUNKS` chunks get odd routes, which are pre-deduplicated per `_CHUNKS_PER_STOP` chunks.
_WIDESPREAD_CHUNKS, _CHUNKS_PER_STOP = 16, 1024

_ANCHOR_SCHEMA = (
    "bucket int, keys array<int>, lots array<byte>, marks array<byte>, chunk int"
)
_ROUTE_SCHEMA = "chunk int, keys array<int>, routes array<int>, bucket int"
_FRAGMENT_SCHEMA = "route int, piece binary, doc_id long, chunk int, starts array<int>"
_FIRST_OCCURRENCE_SCHEMA = "chunk int, starts array<long>, ends array<long>"
_RESULT_SCHEMA = "doc_id long, text_hash long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, work_folder: str | None = None
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal `removed` byte ranges (end exclusive) and the
    `kept` bytes, which may start or end mid-character. Matches are computed on the input, not on the remaining text.

    Null text is treated as empty. Duplicates within a document or between rows with the same id are kept, since neither
    occurrence is earlier. Rows with identical id and text are processed only once. Rows with a null id are excluded
    from matching: they are left unchanged and cause no removals elsewhere. Long texts are split into pieces like any
    other, empty input returns no rows, and other columns are ignored.

    BWT files are written under `work_folder`, which defaults to a path in the shared scratch folder.
    """
    if not 1 <= min_bytes <= MAX_LENGTH:
        raise ValueError(f"min_bytes must be from 1 to {MAX_LENGTH}")
    indexed = with_duplicate_index(
        docs.select(F.col("doc_id").cast("long"), "text"), "copy"
    )
    hashed = indexed.withColumn(
        "text_hash", F.when(F.col("copy").isNotNull(), F.xxhash64("text"))
    )
    cleaned = _clean_distinct(
        hashed.filter(F.zeroifnull("copy") == 0), min_bytes, work_folder
    )
    originals = enable_skew_join(cleaned.filter("text_hash IS NOT NULL"))
    duplicates = null_safe_join(
        hashed.filter("copy > 0").select(*DOCUMENT_KEY),
        originals,
        DOCUMENT_KEY,
        "inner",
    )
    return cleaned.unionByName(duplicates).drop("text_hash")


def _clean_distinct(
    docs: DataFrame, min_bytes: int, work_folder: str | None
) -> DataFrame:
    """Run the five deduplication steps on rows with distinct (id, text) pairs, preserving `text_hash`."""
    spark = docs.sparkSession
    tasks = task_count(spark)
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk_count = _clamp_partition_count(total_bytes, 4 * tasks, *CHUNK_BYTES)
    bucket_count = _clamp_partition_count(total_bytes, tasks, *BUCKET_BYTES)
    folder = Folder(
        spark, work_folder or new_scratch_path(spark, "transforms")
    ).qualified_path()
    stages = _DedupStages(min_bytes, bucket_count, folder)

    chunk = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunk_count))
        .cast("int")
        .alias("chunk")
    )
    texts = docs.select(
        chunk, *DOCUMENT_KEY, sanitized_text().cast("binary").alias("text")
    )
    # Texts are read three times and routes twice, but each is shuffled only once because Spark reuses the exchange.
    chunks = texts.repartition(tasks, "chunk").groupBy("chunk")

    anchors = chunks.applyInArrow(
        lambda rows: stages.list_anchors(rows), _ANCHOR_SCHEMA
    )
    bucket_routes = anchors.groupBy("bucket").applyInArrow(
        lambda entries: stages.route(entries), _ROUTE_SCHEMA
    )
    routes = bucket_routes.repartition(tasks, "chunk")
    with_routes = chunks.cogroup(routes.groupBy("chunk"))
    pieces = with_routes.applyInArrow(
        lambda rows, lookup: stages.cut_pieces(rows, lookup), _FRAGMENT_SCHEMA
    )
    collections = _by_route(pieces, tasks).sortWithinPartitions("route")
    first_occurrences = collections.mapInArrow(
        stages.find_firsts, _FIRST_OCCURRENCE_SCHEMA
    ).repartition(tasks, "chunk")
    with_occurrences = chunks.cogroup(
        routes.unionByName(first_occurrences, allowMissingColumns=True).groupBy("chunk")
    )
    return with_occurrences.applyInArrow(
        lambda rows, lookup: stages.remove_others(rows, lookup), _RESULT_SCHEMA
    )


def _clamp_partition_count(
    total_bytes: int, target_count: int, min_size: int, max_size: int
) -> int:
    """Return the partition count closest to `target_count` that keeps partition sizes within the limits."""
    return max(min(target_count, total_bytes // min_size), total_bytes // max_size, 1)


def _by_route(pieces: DataFrame, tasks: int) -> DataFrame:
    """Deduplicate pieces, keeping the rows with the smallest document id, and partition them by route.

    A route that received a row from every chunk would grow with the corpus, so pieces on hot routes are first
    deduplicated under an intermediate shuffle key. All other pieces are shuffled directly by route.
    """

    def deduplicate_by(shuffle_key: Column, rows: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy("stop", "piece").orderBy("doc_id"))
        partitioned = rows.withColumn("stop", shuffle_key).repartition(tasks, "stop")
        return (
            partitioned.withColumn("rank", rank).filter("rank = 1").drop("stop", "rank")
        )

    route = F.col("route")
    is_hot = F.col("route") % 2 == 1
    intermediate_key = F.hash("piece", F.expr(f"chunk div {_CHUNKS_PER_STOP}"))
    deduplicated = deduplicate_by(
        F.when(is_hot, intermediate_key).otherwise(route), pieces
    )
    return deduplicated.filter(~is_hot).unionByName(
        deduplicate_by(route, deduplicated.filter(is_hot))
    )


@dataclass(frozen=True)
class _Chunk:
    """A chunk's texts in deterministic order, so offsets are stable across stages and task retries."""

    ids: pa.ChunkedArray
    hashes: pa.ChunkedArray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Chunk:
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            sorted_rows["doc_id"],
            sorted_rows["text_hash"],
            *flatten_texts(sorted_rows["text"]),
        )

    def ids_of(self, runs: Runs) -> np.ndarray:
        return self.ids.fill_null(0).to_numpy()[runs.text]


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side stages, each processing one chunk, anchor bucket or collection at a time."""

    width: int
    buckets: int
    folder: str

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a chunk's distinct anchors with their minimum location hash (`lots`) and bit flags (`marks`)."""
        chunk = _Chunk.of(rows)
        runs = self._anchored(chunk)
        order = np.argsort(runs.label)
        anchors = runs.label[order]
        ids = chunk.ids_of(runs)[order]
        group_starts = run_starts(anchors)
        is_shared = np.minimum.reduceat(ids, group_starts) < np.maximum.reduceat(
            ids, group_starts
        )
        flags = (
            np.bitwise_or.reduceat(self._variety_bits(chunk, runs)[order], group_starts)
            | is_shared * _IN_SEVERAL
        )
        locations = (
            ids << 20 ^ ((runs.start - chunk.bounds[runs.text]) // _PLACE_BYTES)[order]
        )
        min_hashes = np.minimum.reduceat(
            mix64(locations.view(np.uint64)).astype(np.int8), group_starts
        )
        distinct = anchors[group_starts]
        packed = pack_by_key(
            "bucket",
            distinct >> 32,
            keys=distinct.astype(np.int32),
            lots=min_hashes,
            marks=flags.astype(np.int8),
        )
        return packed.append_column(
            "chunk", pa.repeat(rows["chunk"][0], packed.num_rows)
        )

    def route(self, entries: pa.Table) -> pa.Table:
        """Assign routes to this bucket's anchors that occur in multiple documents, and group them by chunk."""
        keys = unpack(entries["keys"])
        order = np.argsort(keys)
        keys = keys[order]
        chunks = _repeat_per_key(entries, "chunk")[order]
        group_starts = run_starts(keys)
        flags = np.bitwise_or.reduceat(
            unpack(entries["marks"])[order].view(np.uint8), group_starts
        )
        route_seeds = np.minimum.reduceat(
            unpack(entries["lots"])[order].astype(np.int64) << 32 | chunks, group_starts
        )
        counts = np.diff(group_starts, append=len(keys))
        base_routes = (mix64(route_seeds.view(np.uint64)) >> 34).astype(
            np.int32
        ) << 1 | (counts > _WIDESPREAD_CHUNKS)
        routes = np.where(flags & _VARIETY == _VARIETY, _WIDEN, base_routes)
        is_shared = np.repeat((counts > 1) | (flags >= _IN_SEVERAL), counts)
        packed = pack_by_key(
            "chunk",
            chunks[is_shared],
            keys=keys[is_shared],
            routes=np.repeat(routes, counts)[is_shared],
        )
        return packed.append_column(
            "bucket", pa.repeat(entries["bucket"][0], packed.num_rows)
        )

    def cut_pieces(self, rows: pa.Table, lookup: pa.Table) -> pa.Table:
        """Split a chunk's routed windows into distinct pieces, with their offsets (`starts`) for the earliest document."""
        chunk = _Chunk.of(rows)
        # Longer pieces overlap less, but each extra byte costs another pass over the BWT files.
        max_length = min(3 * self.width, MAX_LENGTH)
        runs = self._widened(chunk, self._routed(chunk, lookup)).cut(
            max_length - self.width + 1
        )
        pieces = gather_slices(chunk.data, runs.start, runs.end + self.width - 1)
        ids = chunk.ids_of(runs)
        keys = {
            "route": runs.label,
            "piece": pieces,
            "doc_id": ids,
            "chunk": pa.repeat(rows["chunk"][0], len(ids)),
        }
        table = pa.table({**keys, "start": runs.start.astype(np.int32)})
        earliest = table.filter(
            _is_min_id_in_class(pieces.dictionary_encode().indices.to_numpy(), ids)
        )
        distinct = earliest.group_by([*keys], use_threads=False).aggregate(
            [("start", "list")]
        )
        return distinct.rename_columns({"start_list": "starts"})

    def find_firsts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of each collection and yield the runs of windows that occur in no earlier document."""
        for rows in group_aligned_batches(batches, ["route"], COLLECTION_PIECES):
            rows = rows.take(
                np.argsort(-pc.binary_length(rows["piece"]).to_numpy(), kind="stable")
            )
            pieces = rows["piece"].combine_chunks().dictionary_encode()
            data, bounds = flatten_texts(pieces.dictionary)
            lengths = np.diff(bounds)
            piece_idx = pieces.indices.to_numpy()
            classes = prefix_classes(
                build_transform(data, bounds, self.folder), lengths, self.width
            )

            starts = unpack(rows["starts"])
            parent_idx = pc.list_parent_indices(rows["starts"].combine_chunks())
            rows = rows.select(["doc_id", "chunk"]).take(parent_idx)
            piece_idx = piece_idx[parent_idx.to_numpy()]
            counts = (lengths - self.width + 1)[piece_idx]
            windows = concat_ranges(
                lengths_to_offsets(lengths - self.width + 1)[piece_idx], counts
            )
            row_idx = np.repeat(np.arange(rows.num_rows), counts)
            is_first = _is_min_id_in_class(
                classes[windows], rows["doc_id"].to_numpy()[row_idx]
            )
            offsets = run_starts(row_idx, is_first)
            runs = Runs(
                row_idx[offsets],
                offsets,
                np.append(offsets[1:], len(row_idx)),
                is_first[offsets],
            ).take(is_first[offsets])
            shift = (starts - lengths_to_offsets(counts)[:-1])[runs.text]
            chunks = rows["chunk"].to_numpy()[runs.text]
            yield from pack_by_key(
                "chunk", chunks, starts=runs.start + shift, ends=runs.end + shift
            ).to_batches()

    def remove_others(self, rows: pa.Table, lookup: pa.Table) -> pa.Table:
        """Remove the bytes of all routed windows that are not first occurrences."""
        chunk = _Chunk.of(rows)
        routed = self._routed(chunk, lookup)
        # First occurrences are subranges of the routed runs, so swapping their starts and ends gives the complement.
        start = np.sort(np.concatenate([routed.start, unpack(lookup["ends"])]))
        end = np.sort(np.concatenate([routed.end, unpack(lookup["starts"])]))
        text_idx = np.searchsorted(chunk.bounds, start, side="right") - 1
        spans = (
            Runs(text_idx, start, end + self.width - 1, text_idx)
            .take(start < end)
            .joined()
        )

        segment_lengths = np.diff(
            np.column_stack([spans.start, spans.end]).ravel(),
            prepend=0,
            append=len(chunk.data),
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_before = lengths_to_offsets(spans.end - spans.start)[
            np.searchsorted(spans.start, chunk.bounds)
        ]
        doc_start = chunk.bounds[spans.text]
        return pa.table(
            {
                "doc_id": chunk.ids,
                "text_hash": chunk.hashes,
                "n_bytes": np.diff(chunk.bounds),
                "removed": group_items_by_row(
                    spans.text,
                    rows.num_rows,
                    start=spans.start - doc_start,
                    end=spans.end - doc_start,
                ),
                "kept": as_binary(chunk.data[keep_mask], chunk.bounds - removed_before),
            }
        )

    def _anchored(self, chunk: _Chunk) -> Runs:
        """Label windows by anchor (bucket plus 32-bit key), skipping null ids. Hash collisions only add work."""
        runs = winnow(
            chunk.data, chunk.bounds, max(1, 2 * self.width // 3 - 1), self.width
        )
        runs = (
            runs.take(chunk.ids.is_valid().to_numpy()[runs.text])
            if chunk.ids.null_count
            else runs
        )
        return runs._replace(
            label=(runs.label % np.uint64(self.buckets << 32)).view(np.int64)
        )

    def _routed(self, chunk: _Chunk, lookup: pa.Table) -> Runs:
        """Label windows with shared anchors by route. Boundaries are content-defined, so duplicates split identically."""
        runs = self._anchored(chunk)
        anchors = _repeat_per_key(lookup, "bucket").astype(np.int64) << 32 | unpack(
            lookup["keys"]
        ).view(np.uint32)
        match_idx = (
            pc.index_in(pa.array(runs.label), pa.array(anchors))
            .fill_null(-1)
            .to_numpy()
        )
        is_boundary = np.ones(len(match_idx), bool)
        for step in range(1, _CUT_REACH + 1):
            is_boundary &= (runs.label < np.roll(runs.label, step)) & (
                runs.label < np.roll(runs.label, -step)
            )
        shared = np.flatnonzero(match_idx >= 0)
        return (
            runs.take(shared)
            ._replace(label=unpack(lookup["routes"])[match_idx[shared]])
            .joined(is_boundary[shared])
        )

    def _variety_bits(self, chunk: _Chunk, runs: Runs) -> np.ndarray:
        """Return the cardinality sketch bit, if any, for each run, chosen by hashing a sum over its byte bigrams."""
        sums = chunk.data.astype(np.uint32)
        sums[1:] |= sums[:-1] << 8
        sums *= sums + 1
        np.cumsum(sums, out=sums)
        context_hashes = mix64(
            (sums[runs.end + self.width - 2] - sums[runs.start]).astype(np.uint64)
        )
        bits = np.zeros(7 * _SKETCHED, np.uint8)
        bits[:7] = 1 << np.arange(7)
        return bits[context_hashes % np.uint64(len(bits))]

    def _widened(self, chunk: _Chunk, routed: Runs) -> Runs:
        """Reroute windows whose anchor has many distinct contexts, using an n-gram nearly as long as the window."""
        to_widen = routed.take(routed.label == _WIDEN)
        data, bounds = flatten_texts(
            gather_slices(chunk.data, to_widen.start, to_widen.end + self.width - 1)
        )
        runs = winnow(data, bounds, max(1, self.width - _FREE_BYTES), self.width)
        shift = (to_widen.start - bounds[:-1])[runs.text]
        routes = (runs.label >> 33).astype(np.int32) | 1
        widened = Runs(
            to_widen.text[runs.text], runs.start + shift, runs.end + shift, routes
        )
        return Runs(
            *map(np.concatenate, zip(routed.take(routed.label != _WIDEN), widened))
        )


def _repeat_per_key(packed: pa.Table, column: str) -> np.ndarray:
    """Repeat each row's `column` value once per element of its `keys` array."""
    lengths = pc.list_value_length(packed["keys"]).fill_null(0)
    return np.repeat(packed[column].fill_null(0).to_numpy(), lengths.to_numpy())


def _is_min_id_in_class(classes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that are the smallest in their equivalence class."""
    min_ids = np.full(classes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, classes, ids)
    return min_ids[classes] == ids
