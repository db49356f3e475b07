"""Near-duplicate detection using SimHash (Charikar, 2002), with a grid range join over segment bit counts.

Each fingerprint is embedded as a point by splitting it into segments and using each segment's popcount as a coordinate.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance of their fingerprints. The join finds all points within range, then compares fingerprints exactly.

A single grid over all axes would have far too many cells within range. Instead, a few grids each use a subset of the
axes, chosen so that points within range are at most two steps apart in at least one grid. Each point is replicated to
its own cell and the adjacent cells in every grid, so any two such points share a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparecast.concurrency import run_concurrently
from sparecast.llm.arrays import run_starts, group_aligned_batches
from sparecast.llm.components import connected_components, unconnected_pairs, union_sets
from sparecast.llm.frames import (
    DOCUMENT_KEY,
    broadcast_if_small,
    id_sort_key,
    join_document_results,
    keyed_texts,
    unique_column_name,
    enable_skew_join,
    stored,
)
from sparecast.sizing import task_count, ensure_min_parallelism

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# More grids would allow more axes per grid, but every point is shuffled for each grid.
_MAX_GRIDS = 3
# Each point fans out to about a hundred cells, so a task gets far fewer points than a file split holds.
_POINTS_PER_TASK = 20_000
# Cell sizes are estimated from a sample with about this many points per full block.
_SAMPLES_PER_BLOCK = 32
# Larger tiles start with short passes; _SHORT_PASSES sets the number of comparisons per point in each pass.
_LARGE_TILE = 64
_SHORT_PASSES = (4, 4, 4, 4)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components of fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` (the group's smallest id),
    and `is_first`, which marks the group's first document.

    Null, empty and blank texts have fingerprint zero and are matched normally. Rows with a null id are also matched and
    sort last in their group; a group of only such rows has a null `component_id`. Different texts sharing an id are
    separate documents, ordered by hash. Texts are read in full, empty input gives empty output, and other columns are
    ignored.
    """
    return group_fingerprints(
        stored(compute_fingerprints(docs, shingle_words), "simhash"), max_distance
    )


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Compute `near_duplicate_groups` from the materialized output of `compute_fingerprints`."""
    # Deduplicate fingerprints so that any number of exact duplicates becomes a single point.
    points = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_sort_key(*DOCUMENT_KEY)).alias("first")
        ),
        "simhash-points",
    )
    roots = connected_components(link_fingerprints(points, CountGrids(max_distance)))
    points_with_roots = points.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = points_with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = members.groupBy("root").agg(F.min("first").alias("first"))
    groups = members.drop("first").join(enable_skew_join(representatives), "root")
    return fingerprints.join(groups, "fingerprint").select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (id_sort_key(*DOCUMENT_KEY) == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    former_prints: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one unchanged row per group of `near_duplicate_groups`, even if its first row is duplicated.

    Editing a document can hide that it was a near-duplicate. `former_prints` maps documents (`doc_id`, `text_hash`) to
    an extra `fingerprint`, such as that of the original text; a document is then kept only if it is first under each.

    Only the keys of rows to drop are joined back, so text is not shuffled unless very many rows are dropped.
    """
    sources = (
        df
        for df in (compute_fingerprints(docs, shingle_words), former_prints)
        if df is not None
    )
    current, *previous = run_concurrently(
        docs.sparkSession, *(partial(stored, df, "simhash") for df in sources)
    )
    fingerprints = current.unionByName(*previous) if previous else current
    near_dups = (
        group_fingerprints(fingerprints, max_distance)
        .filter("NOT is_first")
        .selectExpr(*DOCUMENT_KEY, "true AS is_later")
    )
    exact_dups = (
        current.groupBy(*DOCUMENT_KEY)
        .count()
        .filter("count > 1")
        .selectExpr(*DOCUMENT_KEY, "false AS is_later")
    )
    dup_flags = (
        near_dups.unionByName(exact_dups)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max("is_later").alias("is_later"))
    )
    flagged = stored(dup_flags, "near-copies")
    unique_docs, _ = join_document_results(
        docs, broadcast_if_small(flagged.select(*DOCUMENT_KEY)), "left_anti"
    )
    keys_to_dedupe = flagged.filter("NOT is_later").select(*DOCUMENT_KEY)
    if keys_to_dedupe.isEmpty():
        return unique_docs
    return unique_docs.union(
        _drop_exact_duplicates(
            join_document_results(
                docs, broadcast_if_small(keys_to_dedupe), "left_semi"
            )[0]
        )
    )


def _drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text, keeping the row whose other columns sort first."""
    hash_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "copy")
    keyed = docs.withColumns(
        {
            hash_col: F.xxhash64("text"),
            rank_col: F.struct("*").dropFields("text").cast("string"),
        }
    )
    ranked = keyed.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy("doc_id", hash_col).orderBy(rank_col)),
    )
    return ranked.filter(F.col(rank_col) == 1).drop(hash_col, rank_col)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute a 64-bit SimHash `fingerprint` for each row.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles, counting duplicates. Text is split
    on ASCII whitespace and only A to Z are lowercased. A text of fewer than `shingle_words` words forms one shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        width = max(min(shingle_words, len(words)), 1)
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
        bit_counts = np.zeros(64, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bit_counts += (
                np.unpackbits(np.frombuffer(digests, np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = b"".join(
                compute_simhash(text.as_py())
                for text in batch["text"].cast(pa.large_binary())
            )
            fingerprints = pa.array(np.frombuffer(packed, ">i8").astype(np.int64))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    return ensure_min_parallelism(keyed_texts(docs)).mapInArrow(
        hash_batches, "doc_id long, text_hash long, fingerprint long"
    )


@dataclass(frozen=True)
class CountGrids:
    """The popcount embedding and its grids. Narrower segments tighten the bound but do not change which points link."""

    max_distance: int = 4
    segment_bits: int = 2

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8)
            or not 0 <= self.max_distance < 3 * 64 // self.segment_bits
        ):
            raise ValueError(
                "segment_bits must be 2, 4 or 8, and max_distance from 0 to under three per segment"
            )

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the popcount of each segment, with one row per fingerprint."""
        segments = fingerprints.view(np.uint64)[:, None] >> self._shifts() & np.uint64(
            2**self.segment_bits - 1
        )
        return np.bitwise_count(segments).astype(np.int8)

    def grid_axes(self) -> list[np.ndarray]:
        """Return each grid's axes: every combination of `k` of `num_groups` equal groups, maximizing axes per grid.

        For example, a distance of four splits over three groups as 2, 1 and 1 in the worst case, so the distance is
        two in the grid that omits the group contributing the most.
        """

        def is_valid_split(num_groups: int, k: int) -> bool:
            worst_case_distances = [
                (self.max_distance + group) // num_groups for group in range(num_groups)
            ]
            return sum(worst_case_distances[:k]) <= 2 and (
                k == 1 or comb(num_groups, k) <= _MAX_GRIDS
            )

        axes = np.arange(64 // self.segment_bits)
        splits = (
            (num_groups, k)
            for num_groups in range(1, len(axes) + 1)
            for k in range(1, num_groups + 1)
        )
        num_groups, k = max(
            (split for split in splits if is_valid_split(*split)),
            key=lambda split: split[1] / split[0],
        )
        return [
            np.concatenate(groups)
            for groups in combinations(np.array_split(axes, num_groups), k)
        ]

    def enter_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each fingerprint once for every `cell` that contains or is adjacent to its point."""
        grids = self.grid_axes()
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            points = self.embed(fingerprints)
            for grid_idx, counts in enumerate(points[:, axes] for axes in grids):
                strides = len(grids) * (self.segment_bits + 1) ** np.arange(
                    counts.shape[1]
                )
                cells = (counts @ strides + grid_idx)[:, None] + np.concatenate(
                    [[0], -strides, strides]
                )
                valid = np.column_stack(
                    [
                        np.ones(len(fingerprints), bool),
                        counts > 0,
                        counts < self.segment_bits,
                    ]
                )
                yield pa.record_batch(
                    {
                        "cell": cells[valid],
                        "fingerprint": np.repeat(fingerprints, valid.sum(axis=1)),
                    }
                )

    def link_in_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare the points in each tile and emit just enough edges to connect those within range.

        In a large tile, a few short passes connect most of a near-duplicate group. The final pass checks all pairs
        that are still unconnected, so no match is missed while the cost of a dense group stays roughly linear.
        """
        for batch in group_aligned_batches(batches, ["cell", "tile"], 5_000):
            sizes = np.diff(
                run_starts(batch["cell"].to_numpy(), batch["tile"].to_numpy()),
                append=batch.num_rows,
            )
            non_singleton = np.repeat(sizes > 1, sizes)
            sizes = sizes[sizes > 1]
            fingerprints, point_idx = np.unique(
                batch["fingerprint"].to_numpy()[non_singleton], return_inverse=True
            )
            unary = self._tallies(fingerprints)
            bits = fingerprints.view(np.uint64)
            roots = np.arange(len(fingerprints))
            tile_idx = np.repeat(np.arange(len(sizes)), sizes)
            for max_rounds in (*_SHORT_PASSES, None):
                active = sizes[tile_idx] > (_LARGE_TILE if max_rounds else 0)
                for pairs in islice(
                    unconnected_pairs(tile_idx[active], point_idx[active], roots),
                    max_rounds,
                ):
                    pairs = pairs[
                        :,
                        np.bitwise_count(unary[pairs[0]] ^ unary[pairs[1]])
                        <= self.max_distance,
                    ]
                    union_sets(
                        roots,
                        *pairs[
                            :,
                            np.bitwise_count(bits[pairs[0]] ^ bits[pairs[1]])
                            <= self.max_distance,
                        ],
                    )
            non_root = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"high": fingerprints[non_root], "low": fingerprints[roots[non_root]]}
            )

    def _tallies(self, fingerprints: np.ndarray) -> np.ndarray:
        """Encode popcounts in unary, so that the Hamming distance of two codes is their points' Manhattan distance."""
        unary_segments = (
            np.uint64(1) << self.embed(fingerprints).astype(np.uint64)
        ) - np.uint64(1)
        return np.bitwise_or.reduce(unary_segments << self._shifts(), axis=1)

    def _shifts(self) -> np.ndarray:
        return np.arange(0, 64, self.segment_bits, dtype=np.uint64)


def link_fingerprints(
    points: DataFrame, grids: CountGrids, block_size: int = 1000
) -> DataFrame:
    """Return edges (`high`, `low`) between distinct fingerprints with the same connectivity as all pairs within range.

    To handle skew, a cell with more than `block_size` points is hashed into blocks of about that size, and each pair
    of blocks forms a tile. This spreads hot cells across tasks without dropping any points. The number of blocks is
    estimated from a sample, which does not affect connectivity.
    """
    num_partitions = task_count(points.sparkSession)
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_points = points.count()
    stride = max(block_size // _SAMPLES_PER_BLOCK, 1)

    def assign_cells(sample_stride: int) -> DataFrame:
        sampled = points.select("fingerprint").filter(
            F.hash("fingerprint") % sample_stride == 0
        )
        repartitioned = sampled.repartition(
            max(parallelism, num_points // sample_stride // _POINTS_PER_TASK)
        )
        return repartitioned.mapInArrow(
            grids.enter_cells, "cell long, fingerprint long"
        )

    assignments = assign_cells(1)
    block_counts = (
        assign_cells(stride)
        .groupBy("cell")
        .agg(F.ceil(F.count("*") * stride / block_size).alias("blocks"))
    )
    hot_cells = broadcast_if_small(
        stored(block_counts.filter("blocks > 1"), "crowded-cells")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    other_block = F.col("other_block")
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    replicated = assignments.join(hot_cells, "cell", "left").withColumn(
        "other_block", all_blocks
    )
    tiles = replicated.select(
        "cell",
        (
            F.least(block, other_block) * num_blocks + F.greatest(block, other_block)
        ).alias("tile"),
        "fingerprint",
    )
    sorted_tiles = tiles.repartition(
        num_partitions, "cell", "tile"
    ).sortWithinPartitions("cell", "tile")
    return sorted_tiles.mapInArrow(grids.link_in_tiles, "high long, low long")
