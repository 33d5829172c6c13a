"""Exact token counts using a two-tier map-side lookup.

Text is split into pre-tokens before each space that follows a non-whitespace character. No token
crosses these boundaries, so a text's token count is the sum over its pre-tokens. Counts for
frequent pre-tokens come from a broadcast hash table. The rest come from a cache in each Python
worker, which calls the tokenizer on a miss. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardbook.llm.buffers import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    to_binary_array,
    sliding_uint64,
    to_byte_buffers,
    lengths_to_offsets,
)
from wardbook.llm.cluster import Batches, add_columns, column, map_batches

# Non-ASCII whitespace, plus the marker that SentencePiece treats as a space.
_UNICODE_SPACES = [chr(c) for c in range(0x80, 0x3001) if chr(c).isspace()] + ["▁"]

# Whitespace edge cases, used to check that a tokenizer's count equals the sum over pre-tokens.
_PROBE_TEXT = " It's one of the  best,\n isn't it \t 12 345   é ▁ in the end. "

_MAX_SAMPLE_TEXT_LENGTH = 2**14
_MAX_CACHED_LENGTH = 64


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    table_entries: int = 2**17,
    sample_documents: int = 4000,
    cache_entries: int = 2**18,
) -> DataFrame:
    """Add `n_tokens`, the count the tokenizer library would return for the full text.

    The tokenizer is a SentencePiece `.model` or Hugging Face `.json` file, needed only on the
    driver. No BOS or EOS token is added and nothing is truncated. Null or empty text has 0 tokens.
    All rows are preserved, including duplicates, and empty input gives empty output. Each text is
    counted in full in a single task, regardless of length. Conflicting columns are preserved as
    described in `rename_conflicting_columns`.

    The lookup table holds the `table_entries` most frequent pre-tokens from a sample of about
    `sample_documents` texts of up to 16 KiB. This only affects performance: both tiers are exact.
    """
    tokenizer = _Tokenizer(tokenizer_path)
    texts = docs.select(column(text_column).alias("text"))
    frequent = _frequent_pre_tokens(texts, sample_documents, table_entries)
    table = TokenCountTable(frequent, tokenizer.inner_lengths(frequent.to_pylist()))

    probe_counts = _CachedTokenCounter(tokenizer, table, cache_entries).count(
        pa.array([_PROBE_TEXT])
    )
    if probe_counts.tolist() != tokenizer.lengths([_PROBE_TEXT.encode()]):
        raise ValueError(f"{tokenizer_path} has tokens that span words")

    counter = docs.sparkSession.sparkContext.broadcast(
        _CachedTokenCounter(tokenizer, table, cache_entries)
    )
    return add_columns(
        docs,
        lambda texts: [counter.value.count(texts)],
        [column(text_column)],
        "n_tokens bigint",
    )


def pre_token_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the pre-token boundaries in a batch of texts."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    prev_bytes = sum(
        data[np.maximum(after_non_ascii - 1 - n, 0)].astype(int) << 8 * n
        for n in range(3)
    )
    spaces = [int.from_bytes(space.encode()) for space in _UNICODE_SPACES]
    is_boundary[after_non_ascii] = ~(
        np.isin(prev_bytes, spaces) | np.isin(prev_bytes & 0xFFFF, spaces)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class TokenCountTable:
    """Open-addressing hash table of token counts for short pre-tokens, using 17 bytes per slot.

    Keys pack the pre-token's bytes and length into two integers, so there are no false positives.
    """

    LONGEST = 15

    def __init__(self, pre_tokens: pa.Array, lengths: Sequence[int]):
        self._bits = (2 * len(pre_tokens)).bit_length() + 1
        self._low, self._high = np.zeros((2, 1 << self._bits), np.uint64)
        self._lengths = np.full(1 << self._bits, -1, np.int8)
        low, high, slots = self._keys(*to_byte_buffers(pre_tokens))
        lengths = np.asarray(lengths, np.int64)
        pending = np.flatnonzero(lengths <= np.iinfo(np.int8).max)
        while len(pending):
            insertable = pending[self._lengths[slots[pending]] < 0]
            target_slots, first_indices = np.unique(
                slots[insertable], return_index=True
            )
            inserted = insertable[first_indices]
            self._low[target_slots], self._high[target_slots] = (
                low[inserted],
                high[inserted],
            )
            self._lengths[target_slots] = lengths[inserted]
            pending = np.setdiff1d(pending, inserted, assume_unique=True)
            slots[pending] = (slots[pending] + 1) % len(self._lengths)

    def lookup(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        low, high, slots = self._keys(data, offsets)
        counts = np.full(len(slots), -1)
        pending = np.arange(len(slots))
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = (self._low[slots] == low) & (self._high[slots] == high)
            counts[pending[is_hit]] = lengths[is_hit]
            collisions = np.flatnonzero(~is_hit & (lengths >= 0))
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = (slots[collisions] + 1) % len(self._lengths)
        return counts

    def _keys(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        windows = sliding_uint64(data)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), self.LONGEST + 1)
        low = windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        high = windows[starts + 8] & LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        high |= sizes.astype(np.uint64) << 56
        slots = ((low * HASH_MULTIPLIER ^ high) * HASH_MULTIPLIER) >> (64 - self._bits)
        return low, high, slots.astype(np.int64)


class _Tokenizer:
    """Common interface for counting tokens with SentencePiece or Hugging Face tokenizers."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            self._library = SentencePieceProcessor(model_file=path)
        elif path.endswith(".json"):
            self._library = Tokenizer.from_file(path)
            self._library.no_truncation()
            self._library.no_padding()
        else:
            raise ValueError(f"expected a .model or .json tokenizer, not {path}")

    def lengths(self, texts: list[bytes]) -> list[int]:
        """Return the token count of each text, encoded independently."""
        encode = self._library.encode
        if isinstance(self._library, SentencePieceProcessor):
            return list(map(len, encode(texts, num_threads=1)))
        return [
            len(encode(t.decode(errors="replace"), add_special_tokens=False))
            for t in texts
        ]

    def inner_lengths(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the token count of each pre-token when it follows another word."""
        prefix_length, *total_lengths = self.lengths(
            [b"a", *(b"a" + pre_token for pre_token in pre_tokens)]
        )
        return [length - prefix_length for length in total_lengths]


class _CachedTokenCounter:
    """Token counter backed by the lookup table and a per-worker cache.

    Workers reuse their copy of the broadcast value, so the cache persists across tasks.
    """

    def __init__(
        self, tokenizer: _Tokenizer, table: TokenCountTable, cache_entries: int
    ):
        self._tokenizer = tokenizer
        self._table = table
        self._capacity = cache_entries
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_byte_buffers(texts)
        boundaries = pre_token_offsets(data, offsets)
        pre_tokens = to_binary_array(data, boundaries)
        lengths = self._table.lookup(data, boundaries)
        # Encode each text's first pre-token separately, as the tokenizer may prepend a space to it.
        text_boundaries = np.searchsorted(boundaries, offsets)
        first_indices = np.unique(text_boundaries)[:-1]
        lengths[first_indices] = self._tokenizer.lengths(
            pre_tokens.take(first_indices).to_pylist()
        )
        misses = np.flatnonzero(lengths < 0)
        distinct = pre_tokens.take(misses).dictionary_encode()
        lengths[misses] = self._cached(distinct.dictionary.to_pylist())[
            distinct.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(lengths)[text_boundaries])

    def _cached(self, pre_tokens: list[bytes]) -> np.ndarray:
        recent, older = self._recent, self._older
        lengths = np.array(
            [recent.get(p) or older.get(p, -1) for p in pre_tokens], np.int64
        )
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self._tokenizer.inner_lengths(
            [pre_tokens[i] for i in misses.tolist()]
        )
        recent.update(
            e
            for e in zip(pre_tokens, lengths.tolist())
            if len(e[0]) <= _MAX_CACHED_LENGTH
        )
        if len(recent) > self._capacity:
            self._recent, self._older = {}, recent
        return lengths


def _frequent_pre_tokens(
    texts: DataFrame, sample_documents: int, max_entries: int
) -> pa.Array:
    def count_pre_tokens(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            data, offsets = to_byte_buffers(batch["text"])
            boundaries = pre_token_offsets(data, offsets)
            pre_tokens = to_binary_array(data, boundaries).filter(
                np.diff(boundaries) <= TokenCountTable.LONGEST
            )
            yield pc.value_counts(pre_tokens).flatten()

    sample = texts.sample(
        sample_documents / max(texts.count(), sample_documents, 1), seed=0
    )
    sample = sample.filter(octet_length("text") <= _MAX_SAMPLE_TEXT_LENGTH)
    counts = map_batches(
        sample, count_pre_tokens, "pre_token binary, n bigint"
    ).toArrow()
    totals = counts.group_by("pre_token").aggregate([("n", "sum")])
    return totals.sort_by([("n_sum", "descending")])["pre_token"][
        :max_entries
    ].combine_chunks()
