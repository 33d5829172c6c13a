"""Approximate nearest neighbour search by inner product, using a random-projection forest.

The forest is fitted on a bounded sample and broadcast, and every row is assigned to one leaf per
tree. The trees share their top-level splits, so all leaves of a row fall in the same subtree
(identified by the `bough` column), and the row is shuffled once regardless of the number of trees.
A query selects leaves from a priority queue shared by all trees, and probes each of their subtrees
once, with a bitmask of the selected leaves. Exact inner products are computed for the rows in those
leaves, and the per-subtree results are then merged into each query's top k.

The number of leaves to probe depends on the data, so it is tuned: a sample of the queries is
answered by brute force, and every query probes as many leaves as that sample needs to reach the
target recall.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from heapq import heappop, heappush
from itertools import groupby, islice, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    exists,
    explode,
    forall,
    inline,
    lit,
    sqrt,
)

from wardbook.llm.buffers import (
    to_binary_array,
    to_byte_buffers,
    group_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wardbook.llm.cluster import (
    Batches,
    add_columns,
    column,
    salted_join_groups,
    map_batches,
    store,
    tiles_of_column,
    tiles_of_row,
    hash_to_unit_interval,
)
from wardbook.sources.scratch import scratch_scope

_EXPANSION_FACTOR = 4
_FIRST_WALK = 2**12
_PRODUCTS_PER_BATCH = 2**17
_MAX_BUFFERED_CANDIDATES = 2**20
_TILE_VALUES = 2**23
_CANDIDATE_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"
_PROBE_SCHEMA = "visits array<struct<bough: bigint, wanted: binary>>"

_SAMPLES_PER_SPLIT = 16


class VectorIndex:
    """An index of a table's valid vectors, persisted to shared storage with their leaf assignments.

    A row is skipped, both when indexing and as a query, if its integer id is null or its vector is
    null, zero or contains a null or non-finite component. Shorter vectors are zero-padded. Rows
    with the same id are deduplicated in the results, keeping the highest score. Other columns are
    ignored regardless of their names, and an empty table returns no results.

    The trees are fitted on at most `sample_rows` vectors, and their depth grows with the row count
    to target `leaf_rows` rows per leaf. They differ only in their last `bough_depth` levels.
    Subtrees are never truncated: each is searched in tiles of up to about `tile_rows` rows by
    `tile_rows` queries.
    """

    def __init__(
        self,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        trees: int = 8,
        leaf_rows: int = 512,
        sample_rows: int = 2**15,
        tile_rows: int = 2**17,
        seed: int = 0,
        bough_depth: int = 7,
    ):
        self._columns = (id_column, vector_column)
        self._seed = seed
        self._context = vectors.sparkSession.sparkContext
        valid_df = _filter_valid_vectors(vectors, *self._columns)
        squared_norm = aggregate(
            "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        stats = valid_df.agg(
            F.count("*"), F.max(F.size("vector")), F.max(sqrt(squared_norm))
        ).first()
        count = stats[0]
        self._dimension = stats[1] or 1
        max_norm = stats[2]

        # A tile's rows are held in memory, so shrink tiles for long vectors or to avoid idle cores.
        rows_per_core = max(ceil(count / self._context.defaultParallelism), leaf_rows)
        self._tile = (
            min(tile_rows, rows_per_core, ceil(_TILE_VALUES / self._dimension)),
            tile_rows,
        )

        sample = _to_matrix(
            _sample_deterministic(valid_df, count, sample_rows, seed)["vector"],
            self._dimension,
        )
        depth = max(ceil(count / leaf_rows) - 1, 0).bit_length()
        self._forest = ProjectionForest(
            sample, max_norm, trees, depth, seed, bough_depth
        )
        self._shared_forest = self._context.broadcast(self._forest)

        assign_leaves = partial(_assign_leaves, self._shared_forest)
        indexed_df = add_columns(
            valid_df,
            assign_leaves,
            [col("vector")],
            "bough bigint, leaves array<bigint>",
        )
        self._rows = store(indexed_df, "vectors")
        self._bough_sizes = store(self._rows.groupBy("bough").count(), "boughs")

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        tuning_queries: int = 200,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id`, `score`.

        A query never matches its own id, and gets all other rows if there are at most `k`. The
        score is the double-precision inner product, summed sequentially; ties go to the smaller id.
        The target `recall` is met on a sample of `tuning_queries` queries searched by brute force.
        """
        queries = store(_filter_valid_vectors(queries, *self._columns), "queries")
        tuning_sample = _sample_deterministic(
            queries, queries.count(), tuning_queries, self._seed
        )
        num_leaves = self._leaves_needed(tuning_sample, k, recall)
        results = []
        while True:
            neighbours_df = self._search_leaves(queries, num_leaves, k)
            completed_df = neighbours_df.filter(col("rank") == k).select("query_id")
            queries = store(
                queries.join(completed_df.toDF("id"), "id", "left_anti"), "queries"
            )
            if num_leaves >= self._forest.leaf_count or queries.isEmpty():
                return reduce(DataFrame.union, results, neighbours_df)
            # Retry the few queries that found fewer than `k` rows, probing more leaves.
            results.append(neighbours_df.join(completed_df, "query_id", "left_semi"))
            num_leaves *= _EXPANSION_FACTOR

    def _search_leaves(self, queries: DataFrame, leaves: int, k: int) -> DataFrame:
        """Find and persist each query's top `k` rows in its `leaves` highest-priority leaves."""
        probe = partial(_probe_leaves, self._shared_forest, leaves=leaves)
        rerank = partial(_rerank_tiles, forest=self._shared_forest, k=k)
        # Traversal costs far more than reading a query, so file size is a poor guide to task count.
        num_partitions = max(
            self._context.defaultParallelism, queries.count() * leaves // 2**24
        )
        batch_size = ceil(_MAX_BUFFERED_CANDIDATES / leaves) * self._dimension
        probes_df = queries.repartition(num_partitions, "id", "vector")
        probes_df = add_columns(
            probes_df, probe, [col("vector")], _PROBE_SCHEMA, batch_size
        )
        with scratch_scope(queries.sparkSession):
            tiles_df = self._tiles(
                store(probes_df, "probes").select("id", "vector", inline("visits"))
            )
            top_k_df = _merge_top_k(map_batches(tiles_df, rerank, _CANDIDATE_SCHEMA), k)
            return store(top_k_df, "neighbours", lasting=True)

    def _tiles(self, visits: DataFrame) -> DataFrame:
        """Partition each probed subtree into tiles, with indexed rows sorted before queries."""
        query_counts_df = visits.groupBy("bough").agg(F.count("*").alias("queries"))
        grids_df = store(query_counts_df.join(self._bough_sizes, "bough"), "grids")
        grid_shape = [
            F.ceil(col(name) / max_size)
            for name, max_size in zip(("count", "queries"), self._tile)
        ]

        def assign_tiles(
            df: DataFrame, tiles_fn: Callable, is_query: bool
        ) -> DataFrame:
            sizes_df = grids_df.withColumn(
                "size", col("queries" if is_query else "count")
            )
            tile = explode(tiles_fn("id", *grid_shape)).alias("tile")
            columns = *df.columns, tile, lit(is_query).alias("is_query")
            return salted_join_groups(df, sizes_df, "bough", ["id"]).select(*columns)

        rows_df = assign_tiles(self._rows, tiles_of_row, False)
        queries_df = assign_tiles(visits, tiles_of_column, True)
        combined_df = rows_df.unionByName(queries_df, allowMissingColumns=True)
        # Tiles are few and expensive, so assign them round-robin; hash collisions would cause skew.
        num_partitions = (
            grids_df.agg(F.sum(grid_shape[0] * grid_shape[1])).first()[0] or 0
        ) | 1
        partition_id = (
            col("tile") * self._forest.bough_count + col("bough")
        ) % num_partitions
        partitioned_df = combined_df.repartitionById(
            num_partitions, partition_id.cast("int")
        )
        return partitioned_df.sortWithinPartitions("bough", "tile", "is_query")

    def _leaves_needed(self, queries: pa.RecordBatch, k: int, recall: float) -> int:
        """Return the minimum number of leaves to probe for these queries to reach `recall`."""
        broadcast_queries = self._context.broadcast(queries)
        forest = self._shared_forest
        exact_search = partial(
            _brute_force_search,
            queries=broadcast_queries,
            dimension=self._dimension,
            k=k,
        )
        exact_df = _merge_top_k(
            map_batches(
                self._rows.select("id", "vector"), exact_search, _CANDIDATE_SCHEMA
            ),
            k,
        )
        ground_truth_df = broadcast(
            exact_df.select("query_id", col("vec_id").alias("id"))
        )
        neighbours = self._rows.join(ground_truth_df, "id").groupBy("query_id", "id")
        neighbours = neighbours.agg(F.min("leaves").alias("leaves"))
        leaves_df = neighbours.groupBy("query_id").agg(
            collect_list("leaves").alias("homes")
        )
        leaves_df = store(
            leaves_df.repartition(self._context.defaultParallelism, "query_id"), "homes"
        )

        limit = _FIRST_WALK
        while True:
            count_probes = partial(
                _count_probes_to_neighbours,
                queries=broadcast_queries,
                forest=forest,
                limit=limit,
            )
            probe_counts = sorted(
                row.steps
                for row in map_batches(
                    leaves_df, count_probes, "steps bigint"
                ).collect()
            )
            required_leaves = max(
                [self._forest.trees, *probe_counts[: ceil(recall * len(probe_counts))]]
            )
            if required_leaves <= limit:
                return required_leaves
            limit *= _EXPANSION_FACTOR


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        column(id_column).cast("bigint").alias("id"),
        column(vector_column).alias("vector"),
    )

    def is_finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))

    is_nonzero = exists("vector", lambda x: x != 0)
    return vectors_df.filter(
        col("id").isNotNull() & forall("vector", is_finite) & is_nonzero
    )


def _sample_deterministic(
    rows: DataFrame, count: int, size: int, seed: int
) -> pa.RecordBatch:
    """Sample at most `size` of the `count` rows, independently of how they are partitioned."""
    sample_key = hash_to_unit_interval(lit(seed), col("id"), col("vector"))
    table = (
        rows.filter(sample_key < 2 * size / max(count, 1))
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )
    return pa.record_batch(
        [values.combine_chunks() for values in table.columns], table.schema
    )


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to `dimension`.

    Truncating a query is safe because its extra components would only be multiplied by zeros.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().cast(pa.float64()).to_numpy()
    if (lengths == dimension).all():
        return values.reshape(-1, dimension)
    matrix = np.zeros((len(vectors), dimension))
    clipped_lengths = np.minimum(lengths, dimension)
    matrix[np.arange(dimension) < clipped_lengths[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return matrix


def _assign_leaves(forest: Broadcast[ProjectionForest], vectors: pa.Array) -> Sequence:
    leaves = forest.value.leaves_of(_to_matrix(vectors, forest.value.dimension))
    offsets = np.arange(0, leaves.size + 1, forest.value.trees)
    return forest.value.locate(leaves[:, 0])[0], pa.ListArray.from_arrays(
        offsets, leaves.ravel()
    )


def _probe_leaves(
    shared: Broadcast[ProjectionForest], vectors: pa.Array, leaves: int
) -> Sequence:
    """Return each query's first `leaves` leaves as a list of (subtree, leaf bitmask) probes."""
    forest = shared.value
    leaf_iterators = map(forest.leaves_near, _to_matrix(vectors, forest.dimension))
    leaf_ids = np.array(
        [list(islice(leaf_iter, leaves)) for leaf_iter in leaf_iterators]
    )
    subtrees, bits = forest.locate(leaf_ids)
    order = np.argsort(subtrees)
    subtrees, bits = (
        np.take_along_axis(values, order, 1).ravel() for values in (subtrees, bits)
    )
    probe_offsets = group_offsets(
        np.arange(leaf_ids.size) // leaf_ids.shape[1], subtrees
    )

    masks = np.zeros((len(probe_offsets) - 1, ceil(forest.bough_leaves / 8)), np.uint8)
    np.bitwise_or.at(
        masks,
        (offsets_to_segment_ids(probe_offsets), bits // 8),
        (1 << bits % 8).astype(np.uint8),
    )
    mask_array = to_binary_array(
        masks.ravel(), np.arange(len(probe_offsets)) * masks.shape[1]
    ).cast(pa.binary())
    probes = pa.StructArray.from_arrays(
        [subtrees[probe_offsets[:-1]], mask_array], ["bough", "wanted"]
    )
    query_offsets = np.searchsorted(
        probe_offsets, np.arange(len(leaf_ids) + 1) * leaf_ids.shape[1]
    )
    return [pa.ListArray.from_arrays(query_offsets, probes)]


def _count_probes_to_neighbours(
    batches: Batches,
    queries: Broadcast,
    forest: Broadcast[ProjectionForest],
    limit: int,
) -> Iterator[Sequence]:
    """Count the leaves a query probes to reach each true neighbour, capped at `limit + 1`."""
    matrix = _to_matrix(queries.value["vector"], forest.value.dimension)
    vectors_by_id = dict(zip(queries.value["id"].to_pylist(), matrix))
    for query in (row for batch in batches for row in batch.to_pylist()):
        neighbours_by_leaf, probe_counts = defaultdict(list), {}
        for neighbour, leaves in enumerate(query["homes"]):
            for leaf in leaves:
                neighbours_by_leaf[leaf].append(neighbour)
        leaf_iter = forest.value.leaves_near(vectors_by_id[query["query_id"]])
        for num_probes, leaf in enumerate(islice(leaf_iter, limit), 1):
            for neighbour in neighbours_by_leaf.get(leaf, ()):
                probe_counts.setdefault(neighbour, num_probes)
            if len(probe_counts) == len(query["homes"]):
                break
        yield [
            [
                probe_counts.get(neighbour, limit + 1)
                for neighbour in range(len(query["homes"]))
            ]
        ]


def _brute_force_search(
    batches: Batches, queries: Broadcast, dimension: int, k: int
) -> Iterator[Sequence]:
    accumulator = _TopKAccumulator(queries.value, dimension, k)
    for batch in filter(len, batches):
        query_indices = np.arange(len(queries.value))
        accumulator.offer(
            query_indices,
            batch["id"].to_numpy(),
            _to_matrix(batch["vector"], dimension),
        )
    yield accumulator.shortlists()


def _rerank_tiles(
    batches: Batches, forest: Broadcast[ProjectionForest], k: int
) -> Iterator[Sequence]:
    """Load one tile's rows into memory at a time, and score its queries batch by batch."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = (np.array(batch[name]) for name in ("bough", "tile", "is_query"))
            yield from (
                batch[start:stop] for start, stop in pairwise(group_offsets(*keys))
            )

    for _, tile_batches in groupby(
        split_batches(), lambda batch: (batch["bough"][0], batch["tile"][0])
    ):
        tile = None
        for is_query, group in groupby(
            tile_batches, lambda batch: batch["is_query"][0].as_py()
        ):
            if not is_query:
                tile = _Tile(group, forest.value)
            elif tile:
                yield from (tile.search(queries, k) for queries in group)


class _Tile:
    """A block of rows from one subtree, indexed by leaf."""

    def __init__(self, parts: Iterable[pa.RecordBatch], forest: ProjectionForest):
        rows = pa.concat_batches(list(parts))
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], forest.dimension)
        _, bits = forest.locate(rows["leaves"].flatten().to_numpy())
        order = np.argsort(bits, kind="stable")
        leaf_groups = np.split(order, group_offsets(bits[order])[1:-1])
        self._members = {
            int(bits[group[0]]): group // forest.trees for group in leaf_groups
        }

    def search(self, queries: pa.RecordBatch, k: int) -> Sequence:
        """Return each query's top `k` candidates from the leaves set in its `wanted` bitmask."""
        accumulator = _TopKAccumulator(queries, self._vectors.shape[1], k)
        masks = to_byte_buffers(queries["wanted"])[0].reshape(len(queries), -1).T.copy()
        for bit, row_indices in self._members.items():
            if len(query_indices := np.flatnonzero(masks[bit // 8] & 1 << bit % 8)):
                accumulator.offer(
                    query_indices, self._ids[row_indices], self._vectors[row_indices]
                )
        return accumulator.shortlists()


class _TopKAccumulator:
    """Tracks the top `k` distinct ids seen so far for each query in a batch.

    `_floors` holds a lower bound on each query's k-th best score, and rows below it are pruned.
    Rounding in a matrix product varies with position, which would make tie-breaking inconsistent.
    The product is therefore only a prefilter: rows that could reach the lower bound within the
    rounding error are rescored with a sequential sum.
    """

    def __init__(self, queries: pa.RecordBatch, dimension: int, k: int):
        self._ids, self._k = queries["id"].to_numpy(), k
        self._vectors = _to_matrix(queries["vector"], dimension)
        self._errors = (
            4 * dimension * np.finfo(float).eps * np.abs(self._vectors).sum(axis=1)
        )
        self._floors = np.full(len(queries), -np.inf)
        self._finds = [(self._ids[:0], self._ids[:0], self._floors[:0])]
        self._unsettled = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score these rows against the queries at `query_indices` and buffer the candidates."""
        max_abs = np.abs(vectors).max()
        for chunk in _iter_chunks(query_indices, _PRODUCTS_PER_BATCH // len(ids)):
            approx_scores = self._vectors[chunk] @ vectors.T
            tolerance = self._errors[chunk] * max_abs
            unbounded = np.flatnonzero(self._floors[chunk] == -np.inf)
            if len(unbounded) and (kth := len(np.unique(ids)) - self._k) >= 0:
                masked_scores = np.where(
                    self._ids[chunk[unbounded], None] == ids,
                    -np.inf,
                    approx_scores[unbounded],
                )
                self._floors[chunk[unbounded]] = (
                    np.partition(masked_scores, kth)[:, kth] - tolerance[unbounded]
                )
            candidates = np.flatnonzero(
                ~(approx_scores < (self._floors[chunk] - tolerance)[:, None])
            )
            for flat_indices in _iter_chunks(
                candidates, _PRODUCTS_PER_BATCH // vectors.shape[1]
            ):
                queries = chunk[flat_indices // len(ids)]
                rows = flat_indices % len(ids)
                scores = (
                    np.cumsum(self._vectors[queries] * vectors[rows], axis=1)[:, -1]
                    + 0.0
                )
                not_self = self._ids[queries] != ids[rows]
                self._finds.append(
                    (queries[not_self], ids[rows[not_self]], scores[not_self])
                )
            self._unsettled += len(candidates)
            if self._unsettled > min(
                2 * self._k * len(self._ids), _MAX_BUFFERED_CANDIDATES
            ):
                self._settle()

    def shortlists(self) -> Sequence:
        """Return each query's top `k` candidates as columns matching `_CANDIDATE_SCHEMA`."""
        queries, ids, scores = self._settle()
        offsets = group_offsets(queries)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values) for values in (ids, scores)
        )
        return self._ids[queries[offsets[:-1]]], *list_arrays

    def _settle(self) -> Sequence[np.ndarray]:
        queries, ranks, ids, scores = _select_top_k(
            *map(np.concatenate, zip(*self._finds)), self._k
        )
        self._floors[queries[ranks == self._k]] = scores[ranks == self._k]
        self._finds, self._unsettled = [(queries, ids, scores)], 0
        return self._finds[0]


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    size = max(size, 1)
    return (values[start : start + size] for start in range(0, len(values), size))


def _select_top_k(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> Sequence[np.ndarray]:
    """Return (query, rank, id, score) arrays for each query's top `k` distinct ids."""
    order = np.lexsort((ids, queries))
    starts = group_offsets(queries[order], ids[order])[:-1]
    scores = np.maximum.reduceat(scores[order], starts)
    queries = queries[order[starts]]
    ids = ids[order[starts]]
    ranks = concat_ranges(1, np.diff(group_offsets(queries)))
    order = np.lexsort((-scores, queries))[ranks <= k]
    return queries[order], ranks[ranks <= k], ids[order], scores[order]


def _merge_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    def merge_partition(batches: Batches) -> Iterator[Sequence]:
        """Merge candidate lists, carrying only the last query's top `k` over to the next batch."""
        pending = [
            np.empty(0, dtype) for dtype in (np.int64, np.int64, np.int64, float)
        ]
        for batch in filter(len, batches):
            lengths = batch["ids"].value_lengths().to_numpy()
            query_ids = np.repeat(batch["query_id"].to_numpy(), lengths)
            top_k = _select_top_k(
                np.concatenate([pending[0], query_ids]),
                np.concatenate([pending[2], batch["ids"].flatten()]),
                np.concatenate([pending[3], batch["scores"].flatten()]),
                k,
            )
            is_complete = top_k[0] != query_ids[-1]
            yield [values[is_complete] for values in top_k]
            pending = [values[~is_complete] for values in top_k]
        yield pending

    sorted_df = candidates_df.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(
        sorted_df,
        merge_partition,
        "query_id bigint, rank int, vec_id bigint, score double",
    )


class ProjectionForest:
    """Random-projection trees that split a sample at its median along one direction per level.

    Vectors are augmented with one coordinate that gives them all the same norm. This reduces
    maximum inner product search to nearest neighbour search (Neyshabur and Srebro, 2015), which
    trees support. Nodes use 1-based heap numbering, and leaf ids are consecutive across trees.

    A tree may be much deeper than its sample can be split. Beyond that depth, all nodes on a level
    that share an ancestor use the median of that ancestor's sample. The forest's size is therefore
    bounded by the sample size, while its leaves stay small for any number of rows.

    Above their last `bough_depth` levels, all trees share the splits of the first tree.
    """

    def __init__(
        self,
        sample: np.ndarray,
        max_norm: float,
        trees: int,
        depth: int,
        seed: int,
        bough_depth: int = 7,
    ):
        self.dimension = sample.shape[1]
        self.trees = trees
        self.depth = depth
        self._largest_norm = max_norm or 1.0
        self._bough_depth = min(bough_depth, depth)
        self._trunk = depth - self._bough_depth
        directions = np.random.default_rng(seed).normal(
            size=(trees, self.dimension + 1, depth)
        )
        directions[:, :, : self._trunk] = directions[0, :, : self._trunk]
        directions = (
            np.linalg.qr(directions).Q if 0 < depth <= self.dimension else directions
        )
        self._directions = directions / np.linalg.norm(
            directions, axis=1, keepdims=True
        )
        self._fitted = max(len(sample) // _SAMPLES_PER_SPLIT, 1).bit_length() - 1
        self._cuts = np.zeros((trees, depth, 1 << min(self._fitted, depth)))
        for thresholds, projections in zip(self._cuts, self._projected(sample)):
            nodes = np.ones(len(sample), np.int64)
            for level, values in enumerate(projections.T):
                slots = self._slot(nodes, level)
                order = np.lexsort((values, slots))
                offsets = group_offsets(slots[order])
                twice_midpoint = offsets[:-1] + offsets[1:]
                lower_mid = order[(twice_midpoint - 1) // 2]
                upper_mid = order[twice_midpoint // 2]
                thresholds[level, slots[lower_mid]] = (
                    values[lower_mid] + values[upper_mid]
                ) / 2
                nodes = 2 * nodes + (values > thresholds[level, slots])

    @property
    def leaf_count(self) -> int:
        return self.trees << self.depth

    @property
    def bough_count(self) -> int:
        return 1 << self._trunk

    @property
    def bough_leaves(self) -> int:
        return self.trees << self._bough_depth

    def locate(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each leaf's subtree id and its index among that subtree's leaves in all trees."""
        tree, path = np.divmod(leaves, 1 << self.depth)
        subtree, leaf_offset = np.divmod(path, 1 << self._bough_depth)
        return subtree, (tree << self._bough_depth) + leaf_offset

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector (rows) in each tree (columns)."""
        projections = self._projected(vectors)
        tree = np.arange(self.trees)[:, None]
        nodes = np.ones((self.trees, len(vectors)), np.int64)
        for level in range(self.depth):
            thresholds = self._cuts[tree, level, self._slot(nodes, level)]
            nodes = 2 * nodes + (projections[:, :, level] > thresholds)
        return (nodes + (tree - 1 << self.depth)).T

    def leaves_near(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees in best-first order.

        One priority queue holds the unexplored branches of every tree. A branch's cost is the sum
        of the squared margins of the splits that separate it from the query.
        """
        query = query / np.abs(query).max()
        projections = (
            query / np.linalg.norm(query) @ self._directions[:, :-1]
        ).tolist()
        queue = [(0.0, tree, 1) for tree in range(self.trees)]
        depth = self.depth
        get_threshold = self._cuts.item
        get_slot = self._slot
        while queue:
            cost, tree, node = heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                margin = projections[tree][level] - get_threshold(
                    tree, level, get_slot(node, level)
                )
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1 << depth)

    def _slot(self, nodes: np.ndarray | int, level: int) -> np.ndarray | int:
        """Return the index of each node's split threshold within its level."""
        return nodes - (1 << level) >> max(level - self._fitted, 0)

    def _projected(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._largest_norm
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        projections = augmented @ self._directions
        # Reuse the first tree's values so rounding cannot send a borderline row to two subtrees.
        projections[:, :, : self._trunk] = projections[0, :, : self._trunk]
        return projections
