"""Benchmark decontamination using a generalised suffix automaton (Blumer, 1985).

Documents and benchmark items are normalised the same way: A to Z are lower-cased, and a word is a
run of ASCII letters, digits and non-ASCII characters. Each task builds the automaton for one shard
of the items. The automata are broadcast and the documents are streamed through them, so matching
does not shuffle the corpus.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from wardbook.llm.automaton import UNKNOWN_WORD_ID, SuffixAutomaton
from wardbook.llm.buffers import (
    SPANS_TYPE,
    to_binary_array,
    build_coverage_mask,
    to_byte_buffers,
    lengths_to_offsets,
    find_segment_ids,
    slice_by_size,
    concat_ranges,
    spans_to_mask,
    find_true_runs,
    mask_to_spans,
    remove_masked_bytes,
)
from wardbook.llm.cluster import (
    add_columns,
    column,
    salted_join_groups,
    ship_package,
    store,
    temp_column_name,
)

# Maps each byte to its normalised value, or to 0 if it is a word separator.
_BYTE_NORMALISATION_TABLE = np.array(
    [b if b >= 0x80 else ord(chr(b).lower()) * chr(b).isalnum() for b in range(256)],
    np.uint8,
)
_PAIRS_PER_BATCH = 2**20

_SHARD_SCHEMA = "shard bigint, items bigint, size bigint, matcher binary"
_MATCHES_TYPE = f"struct<removed: {SPANS_TYPE}, item_ids: array<string>>"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, removed {SPANS_TYPE}, kept binary"

# Pairs of (text index within the batch, id of the matched item).
_Hits = Iterator[tuple[int, str | None]]


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    max_words: int = 10,
    max_coverage: float = 1.0,
    text_column: str = "text",
    shard_bytes: int = 2**22,
    broadcast_bytes: int = 2**29,
) -> DataFrame:
    """Find and remove word sequences that documents share with benchmark `items`.

    A matching span is removed if it reaches `max_words` words, or the fraction `max_coverage` of
    the item's words. `items` must have `item_id` and `text` columns. Adds these columns:

    - `n_words` and `n_hit`: the total word count and the number of words in removed spans.
    - `item_ids`: the distinct ids of the matched items, as sorted strings.
    - `removed` and `kept`: the removed byte spans and the remaining text.

    A null or empty document has zero words and an empty `kept`. Items without words never match.
    Matches against an item with a null id are removed, but the id is not listed. All rows are
    returned, including duplicates, and empty input gives empty output. Each text is scanned whole,
    using about 20 times its size in memory. Conflicting input columns are preserved as described
    in `rename_conflicting_columns`.

    Each automaton covers about `shard_bytes` of items and uses about 10 times that in memory, or
    100 times while it is being built. Each scan broadcasts up to `broadcast_bytes` of automata,
    which by default fits a benchmark of about 50 MB. Larger benchmarks need additional scans,
    which give the same result and materialise only their matches.
    """
    if max_words < 1 or not 0 < max_coverage <= 1:
        raise ValueError("max_words must be at least 1 and max_coverage within (0, 1]")
    text = column(text_column)
    join_key = temp_column_name()
    prior_matches_name = temp_column_name()
    text_hash = unhex(sha2(text.cast("binary"), 256))
    empty_matches = struct(array(), array()).cast(_MATCHES_TYPE)
    build_matcher = partial(
        _build_matcher_table, max_words=max_words, max_coverage=max_coverage
    )
    shards, (*initial_scans, final_scan) = _build_shards(
        items, build_matcher, shard_bytes, broadcast_bytes
    )

    def run_scan(
        df: DataFrame, matchers: Sequence[Broadcast], prior_matches: Column
    ) -> DataFrame:
        inputs = [text, prior_matches["removed"], prior_matches["item_ids"]]
        return add_columns(df, partial(_scan, matchers), inputs, _RESULT_SCHEMA)

    match_dfs = []
    for shard_ids in initial_scans:
        matchers = _broadcast_matchers(shards, shard_ids)
        hits_df = run_scan(
            docs.select(text, text_hash.alias(join_key)), matchers, empty_matches
        )
        hits_df = (
            hits_df.filter(col("n_hit") > 0)
            .groupBy(join_key, "removed", "item_ids")
            .count()
        )
        match_dfs.append(store(hits_df, "findings"))
        for matcher in matchers:
            matcher.destroy()
    prior_matches = empty_matches
    if match_dfs:
        merged_cols = (flatten(collect_list(name)) for name in ("removed", "item_ids"))
        matches = reduce(DataFrame.union, match_dfs).groupBy(join_key)
        matches = matches.agg(
            F.max("count").alias("size"), struct(*merged_cols).alias(prior_matches_name)
        )
        keyed_df = docs.select(text_hash.alias(join_key), struct("*").alias("row"))
        keyed_df = keyed_df.withColumn("spread", xxhash64(col("row").cast("string")))
        joined_df = salted_join_groups(
            keyed_df, store(matches, "findings"), join_key, ["spread"], "left"
        )
        docs = joined_df.select("row.*", prior_matches_name)
        prior_matches = coalesce(
            col(prior_matches_name).cast(_MATCHES_TYPE), empty_matches
        )
    result_df = run_scan(
        docs, _broadcast_matchers(shards, final_scan), prior_matches
    ).drop(prior_matches_name)
    return result_df.withColumn("kept", col("kept").cast("string"))


def _build_shards(
    items: DataFrame,
    build_matcher: Callable[[pa.Table], pa.Table],
    shard_bytes: int,
    scan_bytes: int,
) -> tuple[DataFrame, list[list[int]]]:
    """Return a materialised table with one `matcher` per `shard`, and the shard ids for each scan.

    There is always at least one scan.
    """
    items = items.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = store(items.filter(octet_length("text") > 0).distinct(), "items")
    missing, total_bytes = items.agg(count("*"), F.sum(octet_length("text"))).first()
    shard = pmod(
        xxhash64("item_id", "text"), lit((total_bytes or 0) // shard_bytes + 1)
    )
    ship_package(items.sparkSession)
    items_by_shard = items.withColumn("shard", shard).groupBy("shard")
    shards = store(
        items_by_shard.applyInArrow(lambda table: build_matcher(table), _SHARD_SCHEMA),
        "automata",
    )

    scans, remaining_bytes = [[]], scan_bytes
    for shard_id, item_count, matcher_bytes in sorted(shards.drop("matcher").collect()):
        if scans[-1] and matcher_bytes > remaining_bytes:
            scans.append([])
            remaining_bytes = scan_bytes
        scans[-1].append(shard_id)
        remaining_bytes = remaining_bytes - matcher_bytes
        missing = missing - item_count
    if missing:
        raise RuntimeError(f"{missing} benchmark items were lost while they were read")
    return shards, scans


def _build_matcher_table(
    items: pa.Table, max_words: int, max_coverage: float
) -> pa.Table:
    pickled = pickle.dumps(_ShardMatcher(items, max_words, max_coverage))
    metadata = {
        "shard": items["shard"][:1],
        "items": [len(items)],
        "size": [len(pickled)],
    }
    return pa.table(metadata | {"matcher": [pickled]})


def _broadcast_matchers(
    shards: DataFrame, shard_ids: Sequence[int]
) -> list[Broadcast[_ShardMatcher]]:
    """Collect and broadcast the matchers for the given shards, one at a time."""
    payloads = (
        shards.filter(col("shard") == shard_id).collect()[0].matcher
        for shard_id in shard_ids
    )
    return [
        shards.sparkSession.sparkContext.broadcast(pickle.loads(payload))
        for payload in payloads
    ]


class _TokenizedBatch:
    """The dictionary-encoded, normalised words of a batch of texts, with their byte offsets."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        normalised = _BYTE_NORMALISATION_TABLE[data]
        is_word_byte = normalised != 0
        self.starts, self.ends = find_true_runs(is_word_byte, offsets)
        words = to_binary_array(
            normalised[is_word_byte], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.offsets = np.searchsorted(self.starts, offsets)


class _ShardMatcher:
    """The vocabulary and suffix automaton for one benchmark shard."""

    def __init__(self, items: pa.Table, max_words: int, max_coverage: float):
        words = _TokenizedBatch(*to_byte_buffers(items["text"].combine_chunks()))
        word_ids = words.numbers.tolist()
        sequences = [
            word_ids[start:end] for start, end in pairwise(words.offsets.tolist())
        ]
        widths = [
            min(max_words, ceil(round(max_coverage * len(seq), 9)) or 1)
            for seq in sequences
        ]
        self._vocabulary = words.vocabulary
        self._ids = items["item_id"].combine_chunks()
        self._automaton = SuffixAutomaton(sequences, widths)
        self._narrowest = min(widths)

    def match(self, words: _TokenizedBatch) -> tuple[np.ndarray, _Hits]:
        """Return a mask of the matched words, and the matching (text index, item id) pairs."""
        vocab_map = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(UNKNOWN_WORD_ID)
            .to_numpy()
        )
        word_ids = vocab_map[words.numbers]
        # An unknown word resets the automaton, so skip runs of known words too short for a window.
        starts, ends = find_true_runs(word_ids != UNKNOWN_WORD_ID, words.offsets)
        is_long_enough = ends - starts >= self._narrowest
        lengths = (ends - starts)[is_long_enough] + 1
        positions = concat_ranges(starts[is_long_enough] - 1, lengths)
        stream = word_ids[positions]
        stream[lengths_to_offsets(lengths)[:-1]] = UNKNOWN_WORD_ID

        last_indices, windows = self._automaton.occurrences(stream)
        hit_ends = positions[last_indices] + 1
        is_hit = build_coverage_mask(
            hit_ends - self._automaton.widths[windows], hit_ends, len(word_ids)
        )
        texts, windows = _distinct_pairs(
            find_segment_ids(words.offsets, hit_ends - 1), windows
        )
        return is_hit, self._items_hit(texts, windows)

    def _items_hit(self, texts: np.ndarray, windows: np.ndarray) -> _Hits:
        """Yield (text index, item id) pairs in chunks, as thousands of items may share a window."""
        item_counts = self._automaton.holder_counts(windows)
        for chunk in slice_by_size(item_counts, _PAIRS_PER_BATCH):
            window_items = self._automaton.holders(windows[chunk])
            text_indices, item_indices = _distinct_pairs(
                np.repeat(texts[chunk], item_counts[chunk]), window_items
            )
            yield from zip(
                text_indices.tolist(), self._ids.take(item_indices).to_pylist()
            )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 2**32)


def _scan(
    matchers: Sequence[Broadcast[_ShardMatcher]],
    texts: pa.Array,
    removed: pa.Array,
    item_ids: pa.Array,
) -> Sequence:
    """Match a batch of texts against the given shards and merge in the matches from earlier scans."""
    data, offsets = to_byte_buffers(texts)
    words = _TokenizedBatch(data, offsets)
    new_ids = defaultdict(set)
    is_hit = spans_to_mask(removed, offsets)[words.starts]
    for matcher in matchers:
        shard_mask, pairs = matcher.value.match(words)
        is_hit |= shard_mask
        for text_index, item_id in pairs:
            new_ids[text_index].add(item_id)
    merged_ids = item_ids.to_pylist()
    for text_index in {*new_ids, *np.flatnonzero(item_ids.value_lengths()).tolist()}:
        merged_ids[text_index] = sorted(
            new_ids[text_index].union(merged_ids[text_index]) - {None}
        )
    run_starts, run_ends = find_true_runs(is_hit, words.offsets)
    is_removed = build_coverage_mask(
        words.starts[run_starts], words.ends[run_ends - 1], len(data)
    )
    counts = np.diff(words.offsets), np.diff(lengths_to_offsets(is_hit)[words.offsets])
    return (
        *counts,
        merged_ids,
        mask_to_spans(is_removed, offsets),
        remove_masked_bytes(data, offsets, is_removed),
    )
