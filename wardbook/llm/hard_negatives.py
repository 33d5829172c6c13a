"""Exact hard-negative mining over Hilbert-ordered blocks with zone maps.

Vectors are quantised to integers, sorted along a Hilbert curve and written as Parquet blocks. Each
block has a *zone map* with the min and max of every dimension. Interval arithmetic on the zone map
bounds an anchor's score against any row in the block. A *window* is a score range in which to find
an anchor's top-k rows. Blocks whose bounds do not overlap the window are pruned.

A *stripe* is a partition directory of adjacent blocks, and a *lane* is a size-limited batch of
adjacent anchors. Each lane is broadcast to a scan of its candidate stripes, so blocks are never
shuffled. Each window keeps a running top-k across blocks and raises its lower bound once full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from wardbook.functions.values import integer_divide
from wardbook.llm.buffers import to_binary_array, to_byte_buffers, concat_ranges
from wardbook.llm.cluster import Batches, add_columns, column, map_batches, store
from wardbook.operators.ordering import partition_offset
from wardbook.sources.scratch import new_scratch_path, scratch_scope

ROWS_PER_TASK = 2**20
ZONES_PER_TASK = 2**12
LANE_VALUES = 2**23

_ANCHORS_PER_BATCH = 256
_SEED_BLOCKS = 16
_HILBERT_BITS = 16
_SCORE_INFINITY = 2**62
_NO_SCORE = -(2**63)

_ZONE_MAP_COLUMNS = ("low", "high", "least_label", "most_label")
_BLOCK_SCHEMA = (
    "stripe bigint, block int, ids array<bigint>, labels array<bigint>, is_anchor array<boolean>,"
    " vectors binary, low binary, high binary, least_label bigint, most_label bigint"
)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    **index_options: int,
) -> DataFrame:
    """Return the top hard negatives for each anchor and each of its top positives.

    Each component x is quantised to `floor(scale * x)`, and scores are inner products of the
    quantised vectors. Rows are ranked by descending score, then ascending id. Positives have the
    anchor's label. Negatives have a different label and a score within `percent_range` (inclusive)
    of the positive's score. The output columns are `anchor_id`, `positive_id`, `rank`,
    `negative_id`, `positive_score` and `negative_score`.

    Ids and labels are integers. Rows with a null id, label or vector, or with a null or non-finite
    component, are dropped. Short or empty vectors are zero-padded. Rows are not deduplicated, but
    a row with the anchor's id is never its positive or negative. Other columns are ignored,
    regardless of name. Empty input gives empty output. Raises `ValueError` if a score could exceed
    62 bits. `index_options` are passed to `BlockIndex`.
    """
    values = column(vector_column).cast("array<double>")
    rows = vectors.filter(forall(values, lambda x: F.abs(x) < float("inf"))).select(
        column(id_column).cast("bigint").alias("id"),
        column(label_column).cast("bigint").alias("label"),
        transform(values, lambda x: floor(x * scale)).alias("values"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    index = BlockIndex(rows.dropna(subset=["id", "label"]), **index_options)

    def percent_of(score: Column, percent: int) -> Column:
        """Compute `floor(score * percent / 100)` without intermediate overflow."""
        remainder = pmod(score, lit(100))
        return integer_divide(score - remainder, 100) * percent + integer_divide(
            remainder * percent, 100
        )

    with scratch_scope(vectors.sparkSession):
        anchors = index.anchors(positives)
        positives_df = index.search(anchors, positives, same_label=True)
        ranked_positives = sort_array(
            collect_list(struct("rank", "id", "score"))
        ).alias("positives")
        min_percent, max_percent = percent_range
        windows = anchors.join(
            positives_df.groupBy("anchor").agg(ranked_positives), "anchor"
        ).withColumns(
            {
                "floors": transform(
                    "positives.score", lambda score: -percent_of(-score, min_percent)
                ),
                "ceilings": transform(
                    "positives.score", lambda score: percent_of(score, max_percent)
                ),
            }
        )
        windows = store(windows, "windows")
        anchor_positives = windows.select(
            "anchor", col("id").alias("anchor_id"), "positives"
        )
        positive = col("positives")[col("window")]
        triplets = (
            index.search(windows.drop("positives"), negatives, same_label=False)
            .join(anchor_positives, "anchor")
            .select(
                "anchor_id",
                positive["id"].alias("positive_id"),
                "rank",
                col("id").alias("negative_id"),
                positive["score"].alias("positive_score"),
                col("score").alias("negative_score"),
            )
        )
        return store(triplets, "negatives", lasting=True)


class _VectorBounds(NamedTuple):
    """The number of dimensions, and a value range that includes zero and every component."""

    width: int
    low: int
    high: int

    @property
    def reach(self) -> int:
        return max(-self.low, self.high)

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(-self.reach - 1)

    def matrix(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode packed vectors into a matrix: float64 if inner products stay exact, else int64."""
        packed = (
            packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
        )
        exact_dtype = np.float64 if self.width * self.reach**2 < 2**53 else np.int64
        return (
            to_byte_buffers(packed)[0]
            .view(self.dtype)
            .reshape(-1, self.width)
            .astype(exact_dtype)
        )

    def place(self, values: pa.Array) -> Sequence:
        """Return the Hilbert key and packed binary encoding of each vector."""
        lengths = values.value_lengths().to_numpy()
        vectors = np.zeros((len(values), self.width), np.int64)
        vectors[
            np.repeat(np.arange(len(lengths)), lengths), concat_ranges(0, lengths)
        ] = values.flatten()
        bits = max((self.high - self.low).bit_length(), 1)
        key_bits = min(bits, _HILBERT_BITS)
        # Centre the values so that the curve's first split of each dimension is balanced.
        centred = vectors - (self.low + self.high + 1) // 2 + (1 << bits - 1)
        return _rows(hilbert_keys(centred >> bits - key_bits, key_bits)), _rows(
            vectors.astype(self.dtype)
        )


class BlockIndex:
    """A block-based index over rows of `id`, `label`, integer `values` and `is_anchor`.

    Args:
        block_rows: Maximum number of rows per block. Each block has one zone map.
        stripe_values: Approximate number of vector components per stripe. A task holds a whole
            stripe in memory.
        lane_anchors: Maximum number of anchors per broadcast. Reduced for high-dimensional vectors
            so that a lane has at most `LANE_VALUES` components.
    """

    def __init__(
        self,
        rows: DataFrame,
        block_rows: int = 1024,
        stripe_values: int = 2**23,
        lane_anchors: int = 2**14,
    ):
        spark = rows.sparkSession
        bounds_aggs = (
            F.max(F.size("values")),
            F.min(array_min("values")),
            F.max(array_max("values")),
        )
        row_count, anchor_count, width, low, high = rows.agg(
            count("*"), count_if("is_anchor"), *bounds_aggs
        ).first()
        self._grid = bounds = _VectorBounds(
            width or 1, min(low or 0, 0), max(high or 0, 0)
        )
        if bounds.width * bounds.reach**2 >= _SCORE_INFINITY:
            raise ValueError(f"scores of components up to {bounds.reach} may overflow")
        self._stripe_blocks = stripe_blocks = max(
            stripe_values // (block_rows * bounds.width), 1
        )
        self._lane_anchors = max(min(lane_anchors, LANE_VALUES // bounds.width), 1)
        self._lanes = max(anchor_count - 1, 0) // self._lane_anchors + 1
        self._shelves = row_count // (block_rows * ZONES_PER_TASK) + 1

        def build_blocks(batches: Batches) -> Iterator[Sequence]:
            first_stripe = TaskContext.get().partitionId() << 32
            for block_index, block in enumerate(_rebatch(batches, block_rows)):
                vectors = bounds.matrix(block["vector"]).astype(bounds.dtype)
                labels, (stripe, position) = block["label"].to_numpy(), divmod(
                    block_index, stripe_blocks
                )
                array_fields = (
                    block["id"].to_numpy(),
                    labels,
                    np.array(block["is_anchor"]),
                )
                binary_fields = (
                    array.tobytes()
                    for array in (vectors, vectors.min(0), vectors.max(0))
                )
                row = (
                    first_stripe + stripe,
                    position,
                    *array_fields,
                    *binary_fields,
                    labels.min(),
                    labels.max(),
                )
                yield [[value] for value in row]

        min_partitions = min(
            spark.sparkContext.defaultParallelism, row_count // block_rows
        )
        sorted_df = (
            add_columns(
                rows, bounds.place, [col("values")], "key binary, vector binary", 2**19
            )
            .drop("values")
            .repartitionByRange(
                max(min_partitions, row_count // ROWS_PER_TASK + 1), "key", "id"
            )
            .sortWithinPartitions("key", "id")
        )
        path = new_scratch_path(spark, "blocks")
        map_batches(
            sorted_df.drop("key"), build_blocks, _BLOCK_SCHEMA
        ).write.partitionBy("stripe").parquet(path)
        self.blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)

    def anchors(self, k: int) -> DataFrame:
        """Return each `anchor` with its lane and one window containing its top `k` same-label rows.

        The window's lower bound is the `k`-th highest same-label score in the anchor's own and
        nearby blocks.
        """
        bounds = self._grid

        def seed_windows(batches: Batches) -> Iterator[Sequence]:
            for seed_blocks in _rebatch(batches, _SEED_BLOCKS):
                rows = _VectorRows(
                    *map(np.concatenate, zip(*_iter_blocks(seed_blocks, bounds)))
                )
                anchor_indices = np.flatnonzero(seed_blocks["is_anchor"].flatten())
                for start in range(0, len(anchor_indices), _ANCHORS_PER_BATCH):
                    anchors = rows.take(
                        anchor_indices[start : start + _ANCHORS_PER_BATCH]
                    )
                    scores = _scores(anchors, rows, same_label=True)
                    padded = np.hstack(
                        [scores, np.full((len(scores), k), -_SCORE_INFINITY)]
                    )
                    packed = _rows(anchors.vectors.astype(bounds.dtype))
                    yield anchors.ids, anchors.labels, packed, np.partition(padded, -k)[
                        :, -k
                    ]

        schema = "id bigint, label bigint, vector binary, floor bigint"
        windows = (
            map_batches(self.blocks.drop(*_ZONE_MAP_COLUMNS), seed_windows, schema)
            .withColumn("anchor", monotonically_increasing_id())
            .withColumn("task", spark_partition_id())
            .withColumns(
                {"floors": F.array("floor"), "ceilings": F.array(lit(_SCORE_INFINITY))}
            )
        )
        windows = store(windows.drop("floor"), "anchors")
        # Anchors are numbered stripe by stripe, so consecutive indices are close on the curve.
        partition_sizes = dict(windows.groupBy("task").count().collect())
        anchor_index = partition_offset(partition_sizes, "task") + col("anchor") % 2**33
        lanes = windows.withColumn(
            "lane", integer_divide(anchor_index, self._lane_anchors)
        )
        return store(lanes.drop("task"), "lanes")

    def choose(self, lane: DataFrame, same_label: bool) -> DataFrame:
        """Return the `stripe` and `block` of a lane's candidate blocks, using only the zone maps."""
        bounds = self._grid

        def prune_blocks(zone_table: pa.Table, windows: pa.Table) -> pa.Table:
            is_candidate = np.zeros(len(zone_table), bool)
            zone_maps = _ZoneMaps.of(zone_table, bounds)
            for batch in _ScoreWindows.of(windows, bounds):
                is_candidate |= (
                    batch.best_possible(zone_maps, same_label) >= batch.floors[:, None]
                ).any(0)
            return zone_table.select(["stripe", "block"]).filter(is_candidate)

        bucket = pmod(F.hash("stripe", "block"), lit(self._shelves))
        all_buckets = explode(sequence(lit(0), lit(self._shelves - 1)))
        return (
            self.blocks.select(
                bucket.alias("shelf"), "stripe", "block", *_ZONE_MAP_COLUMNS
            )
            .groupBy("shelf")
            .cogroup(lane.withColumn("shelf", all_buckets).groupBy("shelf"))
            .applyInArrow(prune_blocks, "stripe bigint, block int")
        )

    def search(self, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the `rank`, `id` and `score` of the top `k` rows for each `anchor` and `window`.

        `windows` is a materialised table with the schema returned by `anchors` and arbitrary
        `floors` and `ceilings`. Lanes run sequentially, so only one is in memory at a time.
        """
        lanes = (
            windows.filter(col("lane") == lane_id) for lane_id in range(self._lanes)
        )
        return reduce(
            DataFrame.union, (self._search_lane(lane, k, same_label) for lane in lanes)
        )

    def _search_lane(self, lane: DataFrame, k: int, same_label: bool) -> DataFrame:
        bounds = self._grid
        stripe_blocks = self._stripe_blocks
        lane_bc = lane.sparkSession.sparkContext.broadcast(lane.toArrow())

        def search_partition(batches: Batches) -> Iterator[Sequence]:
            states = [
                (windows, _WindowTopK(len(windows.owner), k))
                for windows in _ScoreWindows.of(lane_bc.value, bounds)
            ]
            for stripe in _rebatch(batches, stripe_blocks):
                blocks = list(_iter_blocks(stripe, bounds))
                zone_maps = _ZoneMaps.of(stripe, bounds)
                for windows, top in states:
                    windows.read(blocks, zone_maps, top, same_label)
            return (windows.listed(top) for windows, top in states)

        (stripes,) = self.choose(lane, same_label).agg(collect_set("stripe")).first()
        blocks_df = self.blocks.filter(col("stripe").isin(stripes)).drop("is_anchor")
        hits_df = map_batches(
            blocks_df,
            search_partition,
            "anchor bigint, window int, id bigint, score bigint",
        )
        rank_spec = Window.partitionBy("anchor", "window").orderBy(desc("score"), "id")
        ranked_df = hits_df.withColumn("rank", row_number().over(rank_spec))
        try:
            return store(ranked_df.filter(col("rank") <= k), "found")
        finally:
            lane_bc.destroy()


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's Hilbert curve index in a cube of side `2**bits`, as big-endian bytes.

    See Skilling, "Programming the Hilbert curve", AIP Conference Proceedings 707, 2004.
    """
    axes = np.array(cells.T, np.uint16, order="C")
    levels = [(bit, np.uint16((1 << bit) - 1)) for bit in range(bits - 1, 0, -1)]
    for bit, low_mask in levels:
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for bit, low_mask in levels:
        axes ^= (last_axis >> bit & 1) * low_mask
    bit_planes = [(axes >> bit & 1).astype(np.uint8) for bit in reversed(range(bits))]
    return np.packbits(np.concatenate(bit_planes).T, axis=1)


class _VectorRows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray) -> _VectorRows:
        return _VectorRows(*(field[indices] for field in self))


class _ZoneMaps(NamedTuple):
    low: np.ndarray
    high: np.ndarray
    least_label: np.ndarray
    most_label: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, bounds: _VectorBounds) -> _ZoneMaps:
        low, high, *labels = (table[name] for name in _ZONE_MAP_COLUMNS)
        return cls(
            bounds.matrix(low),
            bounds.matrix(high),
            *(values.to_numpy() for values in labels),
        )


class _ScoreWindows(NamedTuple):
    """A batch of anchors and their flattened windows. `owner` holds each window's anchor index."""

    keys: np.ndarray
    anchors: _VectorRows
    owner: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray

    @classmethod
    def of(cls, lane: pa.Table, bounds: _VectorBounds) -> Iterator[_ScoreWindows]:
        for batch in lane.sort_by("anchor").to_batches(_ANCHORS_PER_BATCH):
            keys, ids, labels = (
                batch[name].to_numpy() for name in ("anchor", "id", "label")
            )
            owner = np.repeat(np.arange(len(batch)), batch["floors"].value_lengths())
            score_limits = (
                batch[name].flatten().to_numpy() for name in ("floors", "ceilings")
            )
            yield cls(
                keys,
                _VectorRows(ids, labels, bounds.matrix(batch["vector"])),
                owner,
                *score_limits,
            )

    def best_possible(self, zone_maps: _ZoneMaps, same_label: bool) -> np.ndarray:
        """Return an upper bound on eligible scores per window and block, capped at the ceiling."""
        vectors = self.anchors.vectors
        label = self.anchors.labels[self.owner, None]
        pos_part = np.maximum(vectors, 0)
        neg_part = np.minimum(vectors, 0)
        upper = (pos_part @ zone_maps.high.T + neg_part @ zone_maps.low.T).astype(
            np.int64
        )[self.owner]
        lower = (pos_part @ zone_maps.low.T + neg_part @ zone_maps.high.T).astype(
            np.int64
        )[self.owner]
        if same_label:
            may_match = (zone_maps.least_label <= label) & (
                label <= zone_maps.most_label
            )
        else:
            may_match = (zone_maps.least_label != label) | (
                zone_maps.most_label != label
            )
        ceilings = self.ceilings[:, None]
        return np.where(
            may_match & (lower <= ceilings), np.minimum(upper, ceilings), _NO_SCORE
        )

    def read(
        self,
        blocks: Sequence[_VectorRows],
        zone_maps: _ZoneMaps,
        top: _WindowTopK,
        same_label: bool,
    ) -> None:
        """Update `top` with matching rows. A full window uses its k-th score as its lower bound."""
        upper_bounds = self.best_possible(zone_maps, same_label)
        for block_index in np.argsort(upper_bounds.max(0))[::-1]:
            floors = np.maximum(self.floors, top.scores[:, -1])
            if len(active := np.flatnonzero(upper_bounds[:, block_index] >= floors)):
                top.offer(*self._hits(blocks[block_index], active, floors, same_label))

    def _hits(
        self,
        block: _VectorRows,
        active: np.ndarray,
        floors: np.ndarray,
        same_label: bool,
    ) -> tuple:
        """Return the window, score and id of each row that matches one of the `active` windows.

        Scores are prefiltered by the overall range of the anchor's windows. Few pass, and only
        those are checked against each window.
        """
        active_anchors, starts, counts = np.unique(
            self.owner[active], return_index=True, return_counts=True
        )
        anchors = self.anchors.take(active_anchors)
        products = anchors.vectors @ block.vectors.T
        min_scores = np.minimum.reduceat(floors[active], starts).astype(products.dtype)[
            :, None
        ]
        max_scores = np.maximum.reduceat(self.ceilings[active], starts).astype(
            products.dtype
        )[:, None]
        candidates = np.flatnonzero((products >= min_scores) & (products <= max_scores))
        anchor_idx, row_idx = np.divmod(candidates, len(block.ids))
        is_eligible = (
            anchors.labels[anchor_idx] == block.labels[row_idx]
        ) == same_label
        is_eligible &= anchors.ids[anchor_idx] != block.ids[row_idx]
        anchor_idx = anchor_idx[is_eligible]
        row_idx = row_idx[is_eligible]

        window = active[concat_ranges(starts[anchor_idx], counts[anchor_idx])]
        scores = np.repeat(
            products[anchor_idx, row_idx].astype(np.int64), counts[anchor_idx]
        )
        is_hit = (scores >= floors[window]) & (scores <= self.ceilings[window])
        return (
            window[is_hit],
            scores[is_hit],
            np.repeat(block.ids[row_idx], counts[anchor_idx])[is_hit],
        )

    def listed(self, top: _WindowTopK) -> Sequence[np.ndarray]:
        """Return the anchor, window, id and score of every row in `top`."""
        window, _ = filled_slots = np.nonzero(top.scores != _NO_SCORE)
        owner = self.owner[window]
        window_ordinal = (window - np.searchsorted(self.owner, owner)).astype(np.int32)
        return (
            self.keys[owner],
            window_ordinal,
            top.ids[filled_slots],
            top.scores[filled_slots],
        )


class _WindowTopK:
    """The running top `k` rows for each window."""

    def __init__(self, num_windows: int, k: int):
        self.scores, self.ids = np.full((2, num_windows, k), _NO_SCORE)

    def offer(self, window: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge rows into the top k. Each must score at least its window's current k-th score."""
        is_better = (scores > self.scores[window, -1]) | (ids < self.ids[window, -1])
        updated_windows = np.unique(window[is_better])
        k = self.scores.shape[1]
        window = np.append(np.repeat(updated_windows, k), window[is_better])
        scores = np.append(self.scores[updated_windows], scores[is_better])
        ids = np.append(self.ids[updated_windows], ids[is_better])
        order = np.lexsort((ids, ~scores, window))
        top_indices = order[
            np.searchsorted(window[order], updated_windows)[:, None] + np.arange(k)
        ]
        self.scores[updated_windows], self.ids[updated_windows] = (
            scores[top_indices],
            ids[top_indices],
        )


def _scores(anchors: _VectorRows, block: _VectorRows, same_label: bool) -> np.ndarray:
    """Return the anchor-by-row score matrix, with `_NO_SCORE` for ineligible pairs.

    Eligible rows are candidate positives if `same_label` is true, and candidate negatives otherwise.
    """
    is_eligible = (anchors.labels[:, None] == block.labels) == same_label
    is_eligible &= anchors.ids[:, None] != block.ids
    return np.where(
        is_eligible, (anchors.vectors @ block.vectors.T).astype(np.int64), _NO_SCORE
    )


def _iter_blocks(
    table: pa.Table | pa.RecordBatch, bounds: _VectorBounds
) -> Iterator[_VectorRows]:
    for i in range(len(table)):
        ids, labels = (table[name][i].values.to_numpy() for name in ("ids", "labels"))
        yield _VectorRows(ids, labels, bounds.matrix(table["vectors"][i : i + 1]))


def _rows(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _rebatch(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Regroup a stream into batches of `size` rows. The last batch may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *full_batches, last_batch = (
            batch[start : start + size] for start in range(0, len(batch), size)
        )
        yield from full_batches
        pending = [last_batch]
    yield from pending
