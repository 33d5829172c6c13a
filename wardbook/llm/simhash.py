"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and anchor points.

The similarity join follows Afrati et al., "Anchor-points algorithms for Hamming and edit distances
using MapReduce" (2014). The anchors are the codewords of a covering code. Every fingerprint has a
*home* anchor within the covering radius and probes the anchors within that radius plus the
distance threshold, so it is compared with each neighbour at that neighbour's home anchor.

A code over all 64 bits would replicate each fingerprint to about 130,000 anchors, so each half is
covered separately by the Hamming code (radius 1, 2**27 anchors). Fingerprints within 4 bits are
within 2 in the low half or within 1 in the high half, which requires 188 probes. Half of those are
skipped, since two neighbours only need to be compared at the larger of their home anchors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    floor,
    lit,
    shiftleft,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from wardbook.llm.buffers import (
    to_byte_buffers,
    group_offsets,
    find_segment_ids,
    slice_by_size,
    concat_ranges,
    find_true_runs,
    rebatch_by_group,
)
from wardbook.llm.cluster import (
    ROW_KEY,
    Batches,
    add_columns,
    column,
    salted_join_groups,
    map_batches,
    row_key_columns,
    store,
    tiles_of_column,
    tiles_of_row,
    hash_to_unit_interval,
    temp_column_name,
)
from wardbook.operators.components import connected_components
from wardbook.session import get_shuffle_partitions

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**17

# _BYTE_TO_BITS[value] lists the bits of a byte, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)

COVERING_RADIUS = 1
MAX_HAMMING_DISTANCE = 7

_HALF_BITS = 32
_HALF_MASK = 2**_HALF_BITS - 1
# Bit layout, from low to high: codeword, half index (together the anchor), then tile number.
_TILE_SHIFT = _HALF_BITS + 1

# A skewed anchor's tile grid takes about 50 bytes in a hash table, so this is roughly 50 MB.
MOST_BROADCAST_ANCHORS = 2**20

_SAMPLES_PER_TILE = 32
_BLOCK_ROWS = 2**15
_BLOCK_PAIRS = 2**19


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits as a bigint) and `component_id` for each input row.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A fingerprint bit is set
    if it is set in more than half of the XXH64 hashes of the text's shingles. A text with fewer
    than `shingle_words` words is a single shingle, and a null or blank text has fingerprint 0.
    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id`
    is the smallest id in the connected component. It is null only if all those ids are null.
    Identical fingerprints are deduplicated before the search, however many there are. Each text is
    processed in one task, without truncation. Other columns are ignored, regardless of their names,
    and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    groups = _groups(fingerprints, max_distance, tile_rows)
    labelled = salted_join_groups(fingerprints, groups, "fingerprint", ROW_KEY)
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `simhash_groups`.

    The row with the smallest integer id is kept. Null ids sort last, and ties are broken by a hash
    of the text and then by the other columns.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words, id_column, text_column)
    key_columns = [temp_column_name() for _ in ROW_KEY]
    rank_column = temp_column_name()
    groups = _groups(fingerprints, max_distance, tile_rows)
    retained_keys = groups.filter(col("is_first")).select("first.*").toDF(*key_columns)
    keyed_docs = docs.withColumns(
        dict(zip(key_columns, row_key_columns(id_column, text_column)))
    )
    tiebreakers = [
        column(name).cast("string") for name in docs.columns if name != text_column
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*tiebreakers)
    )
    # Duplicate rows are dropped before the shuffle. A semi join would be pushed below that step.
    deduplicated = keyed_docs.withColumn(rank_column, row_number).filter(
        col(rank_column) == 1
    )
    return deduplicated.join(retained_keys, key_columns).drop(rank_column, *key_columns)


def _compute_fingerprints(
    docs: DataFrame, width: int, id_column: str, text_column: str
) -> DataFrame:
    if width < 1:
        raise ValueError("shingle_words must be at least 1")
    input_columns = column(id_column).alias("doc_id"), column(text_column).alias("text")
    df = docs.select(*input_columns, *row_key_columns(id_column, text_column))
    df = add_columns(
        df, partial(_simhash, width=width), [col("text")], "fingerprint bigint"
    )
    return store(df.drop("text"), "fingerprints")


def _groups(fingerprints: DataFrame, distance: int, tile_rows: int) -> DataFrame:
    """Return the row count (`size`), `component_id` and `first` row key of each `fingerprint`.

    `is_first` is true if that row is also the first in its connected component.
    """
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("rows"),
        F.min("doc_id").alias("least_id"),
        F.min(struct(*ROW_KEY)).alias("first"),
    )
    distinct_fingerprints = store(distinct_fingerprints, "classes")
    assignments = connected_components(
        find_spanning_edges(distinct_fingerprints, distance, tile_rows), "a", "b"
    )
    assignments = assignments.select(col("node").alias("fingerprint"), "component")
    distinct_fingerprints = distinct_fingerprints.join(
        assignments, "fingerprint", "left"
    )
    component = coalesce("component", "fingerprint")
    distinct_fingerprints = store(
        distinct_fingerprints.withColumn("component", component), "linked"
    )

    components = distinct_fingerprints.groupBy("component").agg(
        count("*").alias("size"),
        F.min("least_id").alias("component_id"),
        F.min("first").alias("leader"),
    )
    labelled = salted_join_groups(
        distinct_fingerprints,
        store(components, "components"),
        "component",
        ["fingerprint"],
    )
    groups = labelled.select(
        "fingerprint",
        col("rows").alias("size"),
        "component_id",
        "first",
        (col("first") == col("leader")).alias("is_first"),
    )
    return store(groups, "groups")


def _simhash(texts: pa.Array, width: int) -> Sequence:
    data, offsets = to_byte_buffers(texts)
    # Normalise whitespace to one space after each word, so every shingle is a contiguous slice.
    data = np.insert(data, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    is_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = find_true_runs(is_word, offsets)
    data[ends], is_word[ends] = ord(" "), True
    normalized = data[is_word].tobytes().lower()
    normalized_ends = np.cumsum(ends - starts + 1)

    text_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(text_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    first_words = concat_ranges(text_offsets[:-1], shingle_counts)
    text_ids = find_segment_ids(text_offsets, first_words)
    shingle_starts = normalized_ends[first_words] - (ends - starts + 1)[first_words]
    shingle_ends = (
        normalized_ends[first_words + np.minimum(word_counts, width)[text_ids] - 1] - 1
    )

    bit_counts = np.zeros((len(word_counts), 8, 8))
    for chunk in slice_by_size(
        np.ones(len(first_words), np.int64), _SHINGLE_BATCH_SIZE
    ):
        bounds = zip(shingle_starts[chunk].tolist(), shingle_ends[chunk].tolist())
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], _SEED) for start, end in bounds],
            "<u8",
        )
        low = text_ids[chunk.start]
        high = text_ids[chunk.stop - 1] + 1
        bin_offsets = (text_ids[chunk] - low) * 256
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(bin_offsets + values, minlength=(high - low) * 256)
            bit_counts[low:high, byte_index] += (
                histogram.reshape(-1, 256).astype(float) @ _BYTE_TO_BITS
            )
    is_set = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return [np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()]


def find_spanning_edges(
    fingerprints: DataFrame, distance: int, tile_rows: int = 1024
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `distance` bits.

    `fingerprints` must be a materialised table of distinct bigints in the column `fingerprint`.
    Each anchor emits a spanning forest of its matches rather than all pairs. A skewed anchor is
    split into tiles of about `tile_rows` home fingerprints by `tile_rows` probes, which together
    cover all of its pairs.
    """
    if not 0 <= distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_HAMMING_DISTANCE}")

    def build_probes(df: DataFrame) -> DataFrame:
        schema = "anchor bigint, fingerprint bigint, is_home boolean"
        return map_batches(
            df.select("fingerprint"),
            partial(_generate_probes, distance=distance),
            schema,
        )

    # Tiling does not affect the result, so a sample is enough to detect skewed anchors.
    sample_fraction = min(_SAMPLES_PER_TILE / tile_rows, 1.0)
    sampled_probes = build_probes(
        fingerprints.filter(hash_to_unit_interval(col("fingerprint")) < sample_fraction)
    )
    grids = sampled_probes.groupBy("anchor").agg(
        (floor(count_if("is_home") / (sample_fraction * tile_rows)) + 1).alias("rows"),
        (floor(count("*") / (sample_fraction * tile_rows)) + 1).alias("columns"),
    )
    skewed_anchors = store(grids.filter(col("columns") > 1), "crowded")

    grid_args = "fingerprint", col("rows"), col("columns")
    tiles = when(
        col("is_home"),
        array_union(tiles_of_row(*grid_args), tiles_of_column(*grid_args)),
    )
    tile = explode_outer(tiles.otherwise(tiles_of_column(*grid_args)))
    # Repartition first: probing expands a file's rows about 100x, which is too many for one task.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    tiled_probes = _with_tile_grids(
        build_probes(repartitioned), skewed_anchors
    ).withColumn("tile", tile)
    group = col("anchor") + shiftleft(coalesce("tile", lit(0)), _TILE_SHIFT)
    groups = tiled_probes.select(group.alias("group"), "fingerprint")
    groups = groups.repartition("group").sortWithinPartitions("group")
    return map_batches(
        groups, partial(_compare_candidates, distance=distance), "a bigint, b bigint"
    )


def _with_tile_grids(probes: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Join the tile grids of skewed anchors without shuffling an anchor's probes to one task."""
    if skewed_anchors.count() <= MOST_BROADCAST_ANCHORS:
        return probes.join(broadcast(skewed_anchors), "anchor", "left")
    anchors_with_size = skewed_anchors.withColumn("size", col("columns"))
    return salted_join_groups(
        probes, anchors_with_size, "anchor", ["fingerprint"], "left"
    )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the XOR of the positions of each word's set bits. Codewords have syndrome 0."""
    masks = (
        sum(1 << position for position in range(_HALF_BITS) if position >> bit & 1)
        for bit in range(5)
    )
    parities = (np.bitwise_count(words & mask).astype(np.int64) & 1 for mask in masks)
    return sum(parity << bit for bit, parity in enumerate(parities))


def _extract_tagged_half(
    fingerprints: np.ndarray, half: np.ndarray | int
) -> np.ndarray:
    return (fingerprints >> _HALF_BITS * half & _HALF_MASK) | half << _HALF_BITS


def _nearest_codewords(words: np.ndarray) -> np.ndarray:
    """Return each word's nearest codeword by flipping the bit that its syndrome identifies."""
    return words ^ (1 << _compute_syndromes(words) & ~1)


@cache
def _error_patterns(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all masks of up to `radius` bits, sorted by syndrome, and each syndrome's offset."""
    bit_combinations = (
        bits for n in range(radius + 1) for bits in combinations(range(_HALF_BITS), n)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    patterns = patterns[np.argsort(_compute_syndromes(patterns))]
    return patterns, np.searchsorted(
        _compute_syndromes(patterns), np.arange(_HALF_BITS + 1)
    )


def _generate_probes(batches: Batches, distance: int) -> Iterator[Sequence]:
    thresholds = [limit for limit in (distance // 2, (distance - 1) // 2) if limit >= 0]
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for half, threshold in enumerate(thresholds):
            patterns, offsets = _error_patterns(COVERING_RADIUS + threshold)
            words = _extract_tagged_half(fingerprints, half)
            syndromes = _compute_syndromes(words)
            home_anchors = _nearest_codewords(words)
            counts = np.diff(offsets)[syndromes]
            for chunk in slice_by_size(counts, _BLOCK_PAIRS):
                rows = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
                anchors = (
                    words[rows]
                    ^ patterns[concat_ranges(offsets[syndromes[chunk]], counts[chunk])]
                )
                is_needed = anchors >= home_anchors[rows]
                anchors = anchors[is_needed]
                rows = rows[is_needed]
                yield anchors, fingerprints[rows], anchors == home_anchors[rows]


def _compare_candidates(batches: Batches, distance: int) -> Iterator[Sequence]:
    """Compare each anchor's home fingerprints with its probes; yield a star graph per component."""
    for block in rebatch_by_group(batches, ["group"], _BLOCK_ROWS):
        groups = block["group"].to_numpy()
        fingerprints = block["fingerprint"].to_numpy()
        anchors = groups & 2**_TILE_SHIFT - 1
        offsets = group_offsets(groups)
        home_rows = np.flatnonzero(
            _nearest_codewords(
                _extract_tagged_half(fingerprints, anchors >> _HALF_BITS)
            )
            == anchors
        )
        group_ids = find_segment_ids(offsets, home_rows)
        starts = offsets[group_ids]
        sizes = np.diff(offsets)[group_ids]
        roots = np.arange(len(block))
        for chunk in slice_by_size(sizes, _BLOCK_PAIRS):
            left = np.repeat(home_rows[chunk], sizes[chunk])
            right = concat_ranges(starts[chunk], sizes[chunk])
            hamming_distances = np.bitwise_count(
                (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            )
            _union_components(
                roots,
                left[hamming_distances <= distance],
                right[hamming_distances <= distance],
            )
        non_root_rows = np.flatnonzero(roots != np.arange(len(roots)))
        yield fingerprints[roots[non_root_rows]], fingerprints[non_root_rows]


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into `roots`, which maps each node to its component's smallest node."""
    while (needs_union := roots[left] != roots[right]).any():
        left = roots[left[needs_union]]
        right = roots[right[needs_union]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
