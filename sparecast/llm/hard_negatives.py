"""Hard negative mining for contrastive training: find rows of another label that score nearly as high as a positive.

Rows above the score window are often mislabelled true matches, and rows below it provide little training signal.

Vectors are indexed with STR-packed R-trees. Spark performs the first packing step by range partitioning into *shards*
of bounded size, and each task tiles its shard further. Anchors are hash partitioned into *blocks*, also of bounded
size. Each task searches one shard for one block, and Spark merges the per-shard results. Shards are searched in waves
of increasing size, and each wave prunes using the results of earlier waves, so most shards return very few candidates.
The search is exact and tolerates skew: a label or vector covering a third of the table spans a third of the shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import unpack
from sparecast.llm.frames import stored
from sparecast.llm.rtree import (
    FANOUT,
    LEAF_CAPACITY,
    NO_SCORE,
    Points,
    TopKCandidates,
    build_tree,
    search_tree,
    sort_tile_order,
)
from sparecast.operators.ranking import top_n_per_group
from sparecast.sizing import task_count

# Approximate maximum number of 8-byte cells per shard or block. Bounds task memory without affecting results.
TASK_CELLS = 1 << 22
# Exclusive upper bound on the score of two vectors whose squared norms are both below this value.
SCORE_LIMIT = 1 << 62
# Per-row overhead in 8-byte cells, excluding the vector.
_ROW_CELLS = 16
_PROBES_PER_QUEUE = 256
# Approximate factor by which each wave increases the number of shards searched.
_WAVE_GROWTH = 8
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["probe_id", "window", "vec_id", "score"], pa.int64())
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """Build training triplets from rows with an integer `vec_id`, an `embedding` and an integer `label`.

    Each component x is quantized to floor(`scale` * x), and a row's score is its integer inner product with the anchor.
    Rows are ranked by descending score, then ascending id. An anchor's positives are the top `positives` other rows
    with the same label. For each positive, the negatives are the top `negatives` rows with a different label whose
    score is within `window_percent` of the positive's score, inclusive; a positive that scores below zero therefore has
    none. Returns `anchor_id`, `positive_id`, a one-based `rank`, `negative_id`, `positive_score` and `negative_score`.

    A row is excluded if its id, label, vector or any component is null or not finite, or if its squared norm reaches
    `SCORE_LIMIT`. Vectors are never truncated, and shorter or empty ones are zero-padded. Rows are deduplicated by id,
    keeping the smallest label and vector. Empty input returns no rows, and other columns are only read by `is_anchor`.
    """
    min_percent, max_percent = window_percent
    if (
        min(positives, negatives, scale) < 1
        or not 0 <= min_percent <= max_percent <= 100
    ):
        raise ValueError(
            "positives, negatives and scale must be positive, and window_percent ascend from 0 to 100"
        )
    points = stored(_prepare_points(embeddings, is_anchor, scale), "vectors")
    row_count, anchor_count, dimensions = points.selectExpr(
        "count(*)", "count_if(is_anchor)", "max(size(vector))"
    ).first()
    rows_per_task = max(TASK_CELLS // ((dimensions or 0) + _ROW_CELLS), 1)
    parallelism = min(
        points.sparkSession.sparkContext.defaultParallelism,
        row_count // (LEAF_CAPACITY * FANOUT),
    )
    index = VectorIndex.build(
        points, shards=max(ceil(row_count / rows_per_task), parallelism, 1)
    )
    anchors = points.filter("is_anchor")
    blocks = max(ceil(anchor_count / rows_per_task), 1)

    unbounded_probes = anchors.withColumns(
        {"floors": F.lit([-SCORE_LIMIT]), "ceilings": F.lit([SCORE_LIMIT])}
    )
    positive_pairs = index.search(
        unbounded_probes, positives, same_label=True, blocks=blocks
    ).selectExpr(
        "probe_id",
        "position - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    one_percent = F.col("positive_score").cast("decimal(20, 0)") / 100
    bounds = F.struct(
        "window",
        F.ceil(one_percent * min_percent).alias("floor"),
        F.floor(one_percent * max_percent).alias("ceiling"),
    )
    sorted_bounds = F.sort_array(F.collect_list(bounds))
    score_windows = positive_pairs.groupBy(F.col("probe_id").alias("vec_id")).agg(
        sorted_bounds["floor"].cast("array<long>").alias("floors"),
        sorted_bounds["ceiling"].cast("array<long>").alias("ceilings"),
    )
    hard_negatives = index.search(
        anchors.join(score_windows, "vec_id"),
        negatives,
        same_label=False,
        blocks=blocks,
    )
    return hard_negatives.join(positive_pairs, ["probe_id", "window"]).selectExpr(
        "probe_id AS anchor_id",
        "positive_id",
        "position AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class VectorIndex:
    """Materialized points (`vec_id`, `label`, integer `vector`), each with a `shard` and a `slot` in that shard's R-tree."""

    points: DataFrame
    shards: int

    @classmethod
    def build(cls, points: DataFrame, shards: int) -> VectorIndex:
        """Index points with unique ids. Range partition by label first, so that most shards contain few labels."""

        def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if shard_batches := [batch for batch in batches if batch.num_rows]:
                rows = pa.Table.from_batches(shard_batches)
                slots = np.argsort(
                    sort_tile_order(_as_points(rows, _dimensions(rows)).vectors)
                )
                yield from rows.append_column("slot", pa.array(slots)).to_batches()

        partitioned = points.select("vec_id", "label", "vector").repartitionByRange(
            shards, "label", F.get("vector", 0), "vec_id"
        )
        sharded = partitioned.withColumn("shard", F.spark_partition_id())
        packed = sharded.mapInArrow(
            assign_slots,
            "vec_id long, label long, vector array<long>, shard int, slot long",
        )
        # Range boundaries are sampled, so materialize the shards before anything depends on them.
        indexed_points = stored(packed, "r-trees")
        return cls(
            indexed_points,
            indexed_points.agg(F.zeroifnull(F.max("shard")) + 1).first()[0],
        )

    def search(
        self, probes: DataFrame, size: int, same_label: bool, blocks: int = 1
    ) -> DataFrame:
        """Find the top `size` points per probe and score window, with the probe's label if `same_label`, else any other.

        A probe is a query point with `floors` and `ceilings` arrays. Returns `probe_id`, a zero-based `window`,
        `vec_id`, `score` and a one-based `position`. Probes are hash partitioned into `blocks` blocks, and the index is
        shuffled once per block.
        """
        top_k = None
        for wave in self._waves():
            wave_probes = (
                probes
                if top_k is None
                else _tighten_score_bounds(
                    probes, top_k.filter(F.col("position") == size)
                )
            )
            wave_results = self._search_wave(
                wave, wave_probes, size, same_label, blocks
            )
            candidates = (
                wave_results
                if top_k is None
                else wave_results.unionByName(top_k.drop("position"))
            )
            top_k = stored(
                top_n_per_group(
                    candidates,
                    ["probe_id", "window"],
                    [F.desc("score"), F.col("vec_id")],
                    size,
                ),
                "nearest",
            )
        return top_k

    def _waves(self) -> Iterator[Column]:
        """Split the shard ids into one array per wave. Each wave takes evenly spaced shards to span the label range."""
        strides = [1]
        while strides[0] * _WAVE_GROWTH < self.shards:
            strides.insert(0, strides[0] * _WAVE_GROWTH)
        cumulative_shards = [
            F.sequence(F.lit(0), F.lit(self.shards - 1), F.lit(stride))
            for stride in strides
        ]
        return (
            F.array_except(current, previous)
            for previous, current in pairwise([F.array(), *cumulative_shards])
        )

    def _search_wave(
        self, wave: Column, probes: DataFrame, size: int, same_label: bool, blocks: int
    ) -> DataFrame:
        def search_shard(rows: pa.Table, probe_rows: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_shard(rows, probe_rows, size, same_label), _RESULT_SCHEMA
            )

        points = self.points.filter(F.array_contains(wave, F.col("shard")))
        block = F.pmod(F.xxhash64("vec_id"), blocks)
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        bucketed_probes = probes.select(
            "vec_id", "label", "vector", "floors", "ceilings", block.alias("block")
        )
        if same_label:
            label_shards = (
                points.select("label", "shard")
                .distinct()
                .withColumn("block", all_blocks)
            )
            routed_probes = bucketed_probes.join(label_shards, ["label", "block"])
        else:
            routed_probes = bucketed_probes.withColumn("shard", F.explode(wave))
        num_partitions = task_count(probes.sparkSession)
        tile = F.col("shard").cast("long") * blocks + F.col("block")
        grouped_points, grouped_probes = (
            df.withColumn("tile", tile)
            .drop("shard", "block")
            .repartition(num_partitions, "tile")
            .groupBy("tile")
            for df in (points.withColumn("block", all_blocks), routed_probes)
        )
        return grouped_points.cogroup(grouped_probes).applyInArrow(
            search_shard, ", ".join(f"{name} long" for name in _RESULT_SCHEMA.names)
        )


def _prepare_points(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Drop invalid rows and deduplicate by id, returning `vec_id`, `label`, the quantized `vector` and `is_anchor`."""
    components = F.col("embedding").cast("array<double>")
    # A null component makes the norm null, and a NaN or infinite one makes it exceed any limit.
    squared_norm = (
        F.aggregate(components, F.lit(0.0), lambda acc, x: acc + x * x) * scale**2
    )
    valid = embeddings.filter("vec_id IS NOT NULL AND label IS NOT NULL").filter(
        squared_norm < SCORE_LIMIT
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    point = F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))
    rows = valid.select(
        F.col("vec_id").cast("long"), point.alias("point"), is_anchor.alias("is_anchor")
    )
    deduplicated = rows.groupBy("vec_id").agg(
        F.min("point").alias("point"), F.max("is_anchor").alias("is_anchor")
    )
    return deduplicated.select("vec_id", "point.*", "is_anchor")


def _tighten_score_bounds(probes: DataFrame, kth_results: DataFrame) -> DataFrame:
    """Raise each full window's lower bound to its k-th best score, inclusive because a smaller id can still win a tie."""
    scores = F.map_from_entries(
        F.collect_list(F.struct(F.col("window").cast("int"), "score"))
    ).alias("last_scores")
    joined = probes.join(
        kth_results.groupBy(F.col("probe_id").alias("vec_id")).agg(scores),
        "vec_id",
        "left",
    )
    floors = F.transform(
        "floors",
        lambda floor, window: F.greatest(
            floor, F.try_element_at("last_scores", window)
        ),
    )
    return joined.withColumn("floors", floors)


def _search_shard(
    rows: pa.Table, probe_rows: pa.Table, size: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Search one shard for one block of probes. Nearby probes share a queue, as they visit the same bounding boxes."""
    if not rows.num_rows or not probe_rows.num_rows:
        return
    dimensions = max(_dimensions(rows), _dimensions(probe_rows))
    points = _as_points(rows, dimensions).take(np.argsort(rows["slot"].to_numpy()))
    root = build_tree(points)
    probes = _as_points(probe_rows, dimensions)
    num_windows = pc.max(pc.list_value_length(probe_rows["floors"])).as_py()
    floors = _to_padded_matrix(probe_rows["floors"], num_windows, ~NO_SCORE)
    ceilings = _to_padded_matrix(probe_rows["ceilings"], num_windows, NO_SCORE)
    order = sort_tile_order(probes.vectors, _PROBES_PER_QUEUE)
    for start in range(0, len(order), _PROBES_PER_QUEUE):
        group = order[start : start + _PROBES_PER_QUEUE]
        top_k = TopKCandidates(floors[group], ceilings[group], size)
        search_tree(root, points, probes.take(group), top_k, same_label)
        has_score = top_k.scores != NO_SCORE
        probe, window = np.divmod(np.nonzero(has_score)[0], num_windows)
        yield pa.record_batch(
            [
                probes.ids[group][probe],
                window,
                top_k.ids[has_score],
                top_k.scores[has_score],
            ],
            _RESULT_SCHEMA,
        )


def _dimensions(rows: pa.Table) -> int:
    return max(pc.max(pc.list_value_length(rows["vector"])).as_py(), 1)


def _as_points(rows: pa.Table, dimensions: int) -> Points:
    return Points(
        rows["vec_id"].to_numpy(),
        rows["label"].to_numpy(),
        _to_padded_matrix(rows["vector"], dimensions, 0),
    )


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int
) -> np.ndarray:
    """Convert integer lists to matrix rows, padded to `width` with `fill_value`."""
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = unpack(
        lists
    )
    return matrix
