"""NumPy and Arrow helpers used inside tasks, including reading, merging and removing byte spans.

A batch of texts is stored as a flat array plus `offsets`: text i is `[offsets[i], offsets[i+1])`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio. It is odd and mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Spans are half-open ranges of UTF-8 byte offsets into the input text.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying `data`; the inverse of `to_byte_buffers`.

    Offsets are measured in elements of `data`.
    """
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(data.itemsize)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the id of the segment that contains each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy the given byte ranges, which may overlap, into a binary array."""
    # Pass bytes because Arrow never releases a memoryview, which would leak every batch.
    view = memoryview(data)
    bounds = zip(starts.tolist(), ends.tolist())
    return pa.array([view[a:b].tobytes() for a, b in bounds], pa.binary())


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of True, split at text boundaries."""
    is_first, is_last = mask.copy(), mask.copy()
    is_first[1:] &= ~mask[:-1]
    is_last[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_first[boundaries], is_last[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    return np.flatnonzero(is_first), np.flatnonzero(is_last) + 1


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed `limit` by at most one item's size."""
    bounds = group_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return (slice(a, b) for a, b in pairwise(bounds.tolist()))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a sorted stream to about `rows` rows per batch, keeping equal keys together."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        offsets = group_offsets(*(batch[key].to_numpy() for key in keys))
        blocks = [
            batch[offsets[s.start] : offsets[s.stop]]
            for s in slice_by_size(np.diff(offsets), rows)
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any span. Spans may overlap."""
    max_ends = np.zeros(size, np.int32)
    np.maximum.at(max_ends, starts, ends.astype(np.int32))
    return np.maximum.accumulate(max_ends) > np.arange(size, dtype=np.int32)


def spans_to_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert a `SPANS_TYPE` column to a mask over the batch's bytes, treating nulls as empty."""
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        column.to_numpy() + text_starts for column in spans.flatten().flatten()
    )
    return build_coverage_mask(starts, ends, offsets[-1])


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a byte mask to a `SPANS_TYPE` column of each text's maximal masked runs."""
    starts, ends = find_true_runs(mask, offsets)
    text_starts = offsets[find_segment_ids(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)


def remove_masked_bytes(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.Array:
    """Return each text with its masked bytes removed."""
    starts, ends = find_true_runs(mask, offsets)
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(data[~mask], offsets - removed_before)
