"""Substring deduplication using suffix arrays and longest previous factors.

A *window* is a substring of `min_length` bytes within one text. A suffix array over the whole
corpus would not fit in one task, so suffixes are partitioned to co-locate equal windows:

1. Consecutive windows with the same minimizer form a *segment*. Only its location is shuffled.
2. A segment whose minimizer occurs once contains no duplicate. The remaining segments are
   extracted from their texts and grouped by minimizer.
3. Each task sorts the suffixes of a block of groups. A window duplicates an earlier one if its
   longest previous factor is as long as the window.
4. A skewed group that is too large for a block, such as that of a line shared by a third of all
   documents, is split into subgroups. The first occurrences within each subgroup go through these
   steps again, with minimizers of longer substrings, which break the group up.

Hashes are used only for partitioning. Every match is found by comparing the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wardbook.llm.buffers import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    SPANS_TYPE,
    build_coverage_mask,
    sliding_uint64,
    to_byte_buffers,
    group_offsets,
    find_segment_ids,
    slice_by_size,
    concat_ranges,
    spans_to_mask,
    find_true_runs,
    mask_to_spans,
    extract_substrings,
    rebatch_by_group,
    remove_masked_bytes,
)
from wardbook.llm.cluster import (
    ROW_KEY,
    Batches,
    add_columns,
    join_by_row_key,
    column,
    salted_join_groups,
    map_batches,
    row_key_columns,
    store,
    temp_column_name,
)
from wardbook.sources.scratch import scratch_scope

# A fragment holds the `bytes` at offset `origin` of its document. Initially it is the whole text.
_FRAGMENT_KEY = [*ROW_KEY, "origin"]
_ROW_KEY_SCHEMA = "row_id bigint, variant bigint"

_SCAN_BYTES = 2**16
_MAX_WINDOWS_PER_SEGMENT = 512
_SEGMENTS_PER_BLOCK = 1024


def remove_repeats(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    whole_characters: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_pieces: int = 1024,
) -> DataFrame:
    """Add `removed`, the maximal spans of repeated UTF-8 bytes, and `kept`, the remaining bytes.

    A byte is removed if it lies in a substring of `min_length` bytes that also occurs elsewhere, in
    the same text or another. Overlapping occurrences count, substrings never cross texts, and all
    matches are evaluated against the original input. With `keep_first`, the other occurrence must
    be earlier, by integer id and then by offset, so that one copy is always retained. With
    `whole_characters`, spans exclude partially covered characters, so that `kept` can be cast to a
    string.

    A null text is treated as empty. Null ids sort last, and rows that share an id are ordered by a
    hash of their text. Among rows with the same id and text, none counts as earlier. Every input
    row is returned, empty input gives empty output, and column name conflicts are handled by
    `rename_conflicting_columns`. Texts are never truncated, and each must fit in one task.
    `group_pieces` is the size threshold for splitting a group; it bounds memory use and does not
    affect the result.
    """
    if min_length < 1 or group_pieces < 2:
        raise ValueError("min_length must be at least 1 and group_pieces at least 2")
    text = column(text_column).cast("binary")
    fragment_columns = lit(0).cast("bigint").alias("origin"), text.alias("bytes")
    fragments = docs.select(*row_key_columns(id_column, text_column), *fragment_columns)
    repeated_spans = _find_repeated_spans(
        fragments, min_length, keep_first, group_pieces
    )

    spans_column = temp_column_name()
    spans_by_row = repeated_spans.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias(spans_column)
    )
    docs_with_spans = join_by_row_key(
        docs, spans_by_row, id_column, text_column, spans_column
    )
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    inputs = [text, col(spans_column)]
    return add_columns(
        docs_with_spans, remove_spans, inputs, f"removed {SPANS_TYPE}, kept binary"
    ).drop(spans_column)


def _find_repeated_spans(
    fragments: DataFrame, window: int, keep_first: bool, group_pieces: int
) -> DataFrame:
    """Return the spans to remove from each document. Spans may overlap."""
    choices, pass_results = window - window // 4, []
    find_duplicates = partial(_judge, window=window, keep_first=keep_first)
    while not pass_results or not fragments.isEmpty():
        with scratch_scope(fragments.sparkSession):
            segments = _find_candidate_segments(
                fragments, window, choices, group_pieces
            )
            grouped = segments.repartition("group").sortWithinPartitions("group")
            result = map_batches(
                grouped,
                find_duplicates,
                f"{_ROW_KEY_SCHEMA}, start bigint, end bigint, bytes binary",
            )
            pass_results.append(store(result, "repeats", lasting=True))
        unresolved = pass_results[-1].filter(col("bytes").isNotNull())
        fragments = unresolved.select(*ROW_KEY, col("start").alias("origin"), "bytes")
        choices = max(choices // 10, 1)
    return reduce(DataFrame.union, pass_results).filter(col("bytes").isNull())


def _find_candidate_segments(
    fragments: DataFrame, window: int, choices: int, group_pieces: int
) -> DataFrame:
    """Return the segments whose minimizer occurs more than once, with their `group` and `bytes`."""
    fragments = fragments.filter(octet_length("bytes") >= window)
    locate_segments = partial(_locate_segments, window=window, choices=choices)
    schema = f"{_ROW_KEY_SCHEMA}, origin bigint, start int, length int, minimizer bigint, uses int"
    locations = store(map_batches(fragments, locate_segments, schema), "places")
    minimizer_counts = locations.groupBy("minimizer").agg(F.sum("uses").alias("size"))
    minimizer_counts = store(minimizer_counts.filter(col("size") > 1), "sizes")
    segment_key = [*_FRAGMENT_KEY, "start"]
    candidates = salted_join_groups(
        locations, minimizer_counts, "minimizer", segment_key
    )

    num_subgroups = ceil(col("size") / group_pieces)
    group = xxhash64("minimizer", pmod(xxhash64(*segment_key), num_subgroups))
    location = struct(
        "start", "length", group.alias("group"), (num_subgroups > 1).alias("is_split")
    )
    locations_by_fragment = candidates.groupBy(*_FRAGMENT_KEY).agg(
        collect_set(location).alias("places")
    )
    schema = (
        f"{_ROW_KEY_SCHEMA}, start bigint, group bigint, is_split boolean, bytes binary"
    )
    return map_batches(
        fragments.join(store(locations_by_fragment, "wanted"), _FRAGMENT_KEY),
        _extract_segments,
        schema,
    )


def _locate_segments(batches: Batches, window: int, choices: int) -> Iterator[Sequence]:
    """Yield each segment's location and minimizer. `uses` is 2 if it may repeat within itself."""
    for batch in filter(len, batches):
        data, offsets = to_byte_buffers(batch["bytes"])
        changes, minimizers, ends_with_minimizer = _find_minimizer_changes(
            data, window, choices
        )
        starts = np.union1d(changes, offsets[:-1])
        rows = find_segment_ids(offsets, starts)
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - window + 1
        )
        # Periodic text produces long runs with one minimizer, so split them into several segments.
        segment_counts = np.maximum(-((starts - ends) // _MAX_WINDOWS_PER_SEGMENT), 0)
        starts = (
            np.repeat(starts, segment_counts)
            + concat_ranges(0, segment_counts) * _MAX_WINDOWS_PER_SEGMENT
        )
        window_counts = np.minimum(
            np.repeat(ends, segment_counts) - starts, _MAX_WINDOWS_PER_SEGMENT
        )
        rows = np.repeat(rows, segment_counts)
        ends_with_minimizer[starts] = False
        bounds = np.column_stack([starts, starts + window_counts]).ravel()
        uses = 1 + np.logical_or.reduceat(ends_with_minimizer, bounds)[::2]
        keys = batch.select(_FRAGMENT_KEY).take(rows).columns
        relative_starts = starts - offsets[rows]
        yield *keys, relative_starts, window_counts + window - 1, minimizers[
            find_segment_ids(changes, starts)
        ], uses


def _find_minimizer_changes(
    data: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Return where the minimizer changes, its new values, and a mask of windows ending with it."""
    positions = []
    values = []
    ends_with_minimizer = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data) - window + 1, _SCAN_BYTES):
        minimizers, is_last = compute_minimizers(
            data[start : start + _SCAN_BYTES + window - 1], window, choices
        )
        ends_with_minimizer[start : start + len(minimizers)] = is_last
        changes = group_offsets(minimizers)[:-1]
        positions.append(start + changes)
        values.append(minimizers[changes])
    positions = np.concatenate(positions)
    values = np.concatenate(values)
    changes = group_offsets(values)[:-1]
    return positions[changes], values[changes], ends_with_minimizer


def _limit_to_two_copies(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two rows per fragment key.

    Rows with the same id and text get the same result, and two are enough to detect the duplicate.
    """
    keys = [fragments[name].to_numpy() for name in _FRAGMENT_KEY]
    order = np.lexsort(keys)
    copy_counts = np.diff(group_offsets(*(key[order] for key in keys)))
    return (
        fragments.take(order[concat_ranges(0, copy_counts) < 2])
        if (copy_counts > 2).any()
        else fragments
    )


def _extract_segments(batches: Batches) -> Iterator[Sequence]:
    for batch in map(_limit_to_two_copies, batches):
        data, offsets = to_byte_buffers(batch["bytes"])
        parent_rows = np.repeat(
            np.arange(len(batch)), batch["places"].value_lengths().to_numpy()
        )
        start, length, group, is_split = batch["places"].flatten().flatten()
        start = start.to_numpy()
        length = length.to_numpy()
        origin = batch["origin"].to_numpy()
        for chunk in slice_by_size(length, 2**22):
            rows = parent_rows[chunk]
            buffer_starts = offsets[rows] + start[chunk]
            segments = extract_substrings(
                data, buffer_starts, buffer_starts + length[chunk]
            )
            keys = batch.select(ROW_KEY).take(rows).columns
            yield *keys, origin[rows] + start[chunk], group[chunk], is_split[
                chunk
            ], segments


def _judge(batches: Batches, window: int, keep_first: bool) -> Iterator[Sequence]:
    """Yield spans to remove (null `bytes`) and fragments for the next pass (non-null `bytes`)."""
    sort_columns = [*ROW_KEY, "start"]
    for block in rebatch_by_group(batches, ["group"], _SEGMENTS_PER_BLOCK):
        block = block.sort_by([(name, "ascending") for name in sort_columns])
        row_id, variant, start = (block[name].to_numpy() for name in sort_columns)
        is_split = block["is_split"].to_numpy(zero_copy_only=False)

        # Deduplicate segments so each is sorted once. First-occurrence order is corpus order.
        encoded = block["bytes"].dictionary_encode()
        segment_ids = encoded.indices.to_numpy()
        _, first_rows, copy_counts = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        text, offsets = to_byte_buffers(encoded.dictionary)
        lengths = np.diff(offsets)
        window_starts = concat_ranges(offsets[:-1], lengths - window + 1)
        suffix_array = SuffixArray(text, window_starts, window)
        has_earlier_match = suffix_array.has_previous_factor()

        if keep_first:
            should_remove = has_earlier_match
            is_duplicate = np.any(
                [
                    key != key[first_rows[segment_ids]]
                    for key in (row_id, variant, start)
                ],
                axis=0,
            )
        else:
            should_remove = has_earlier_match | suffix_array.has_next_factor()
            is_duplicate = copy_counts[segment_ids] > 1
        rows = np.flatnonzero(is_duplicate)
        ends = start[rows] + lengths[segment_ids[rows]]
        yield row_id[rows], variant[rows], start[rows], ends, pa.nulls(len(rows))

        is_unresolved = ~has_earlier_match & np.repeat(
            is_split[first_rows], lengths - window + 1
        )
        for window_mask, include_bytes in (
            (should_remove, False),
            (is_unresolved, True),
        ):
            is_start = np.zeros(len(text), bool)
            is_start[window_starts[window_mask]] = True
            span_starts, span_ends = find_true_runs(is_start, offsets)
            span_ends = span_ends + window - 1
            span_segments = find_segment_ids(offsets, span_starts)
            content = (
                extract_substrings(text, span_starts, span_ends)
                if include_bytes
                else pa.nulls(len(span_starts))
            )
            rows = first_rows[span_segments]
            shift = start[rows] - offsets[span_segments]
            yield row_id[rows], variant[
                rows
            ], span_starts + shift, span_ends + shift, content


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> Sequence:
    data, offsets = to_byte_buffers(texts)
    removal_mask = spans_to_mask(spans, offsets)
    if whole_characters:
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        is_continuation[offsets] = False
        starts, ends = find_true_runs(removal_mask, offsets)
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
        removal_mask = build_coverage_mask(
            starts[starts < ends], ends[starts < ends], len(data)
        )
    return mask_to_spans(removal_mask, offsets), remove_masked_bytes(
        data, offsets, removal_mask
    )


class SuffixArray:
    """A sparse suffix array, sorted lexicographically on at least the first `depth` bytes.

    Built by prefix doubling (Manber and Myers, 1993). `starts` must be ascending, each with at
    least `depth` bytes remaining. `order` lists their indexes in suffix order, and `common[i]` is
    the length of the longest common prefix (LCP) of suffixes `order[i]` and `order[i + 1]`, capped
    at `depth`.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        self._depth = depth
        packed_bytes = sliding_uint64(text)[: len(text)]
        # ranks[n] holds the rank of the 2**n-byte substring that starts at each position.
        ranks = [
            (packed_bytes.byteswap() >> 64 - 8 * size).astype(np.uint32)
            for size in (1, 2, 4)
        ]
        while (size := 1 << len(ranks) - 1) < depth:
            ranks.append(_double_prefix_ranks(ranks[-1], size))
        self.order = np.argsort(ranks[-1][starts])

        left = starts[self.order[:-1]]
        right = starts[self.order[1:]]
        self.common = np.zeros(len(left), np.int64)
        for level in reversed(range(len(ranks))):
            extendable = np.flatnonzero(self.common + (1 << level) <= depth)
            lcp = self.common[extendable]
            is_equal = (
                ranks[level][left[extendable] + lcp]
                == ranks[level][right[extendable] + lcp]
            )
            self.common[extendable[is_equal]] += 1 << level

    def has_previous_factor(self) -> np.ndarray:
        """Return, for each start, whether its longest previous factor reaches `depth` bytes."""
        return self._longest_factors(self.order) >= self._depth

    def has_next_factor(self) -> np.ndarray:
        """Return, for each start, whether its first `depth` bytes occur again at a later start."""
        return self._longest_factors(-self.order) >= self._depth

    def _longest_factors(self, positions: np.ndarray) -> np.ndarray:
        """Return each suffix's longest match at a smaller position, or 0 if shorter than `depth`.

        The longest such match is at the previous or the next smaller position in suffix order
        (Crochemore and Ilie, 2008).
        """
        previous_lcp = self._match_with_previous_smaller(positions, self.common)
        next_lcp = self._match_with_previous_smaller(
            positions[::-1], self.common[::-1]
        )[::-1]
        factors = np.empty(len(positions), np.int64)
        factors[self.order] = np.maximum(previous_lcp, next_lcp)
        return factors

    def _match_with_previous_smaller(
        self, positions: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's LCP with its previous smaller position, using pointer jumping.

        A jump never lengthens a match, so a search stops and returns 0 once it falls below `depth`.
        """
        previous = np.arange(len(positions)) - 1
        match_lengths = np.concatenate([[0], lcp])[: len(positions)]
        active = np.flatnonzero(match_lengths >= self._depth)
        while len(active := active[positions[previous[active]] > positions[active]]):
            match_lengths[active] = np.minimum(
                match_lengths[active], match_lengths[previous[active]]
            )
            previous[active] = previous[previous[active]]
            active = active[match_lengths[active] >= self._depth]
        return np.where(match_lengths >= self._depth, match_lengths, 0)


def _double_prefix_ranks(ranks: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return the ranks of substrings of twice `prefix_length`, zero-padding the end of the text."""
    pairs = ranks.astype(np.uint64) << 32
    pairs[:-prefix_length] |= ranks[prefix_length:]
    return np.unique(pairs, return_inverse=True)[1].astype(np.uint32)


def compute_minimizers(
    data: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum k-gram hash, and whether its last k-gram has that hash.

    Each window of `window` bytes contains `choices` k-grams, so k is `window - choices + 1`. Equal
    windows have equal minimizers, and adjacent windows usually share one (Schleimer, Wilkerson and
    Aiken, "Winnowing", 2003).
    """
    kgram_length = window - choices + 1
    size = min(kgram_length, 8)
    hashes = _mix_hash(
        sliding_uint64(data)[: len(data) - size + 1] & LOW_BYTE_MASKS[size]
    )
    while step := min(size, kgram_length - size):
        hashes = _mix_hash(hashes[:-step] * HASH_MULTIPLIER + hashes[step:])
        size = size + step
    size, last_kgram_hashes = 1, hashes[choices - 1 :]
    while step := min(size, choices - size):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        size = size + step
    return hashes.view(np.int64), hashes == last_kgram_hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values *= HASH_MULTIPLIER
    values ^= values >> 29
    return values
