"""Align the tokens that two tokenizers, A and B, produce for the same text.

Byte offsets at which both tokenizers end a token split the two token sequences into *groups* that
decode to the same bytes. A group's *link* is the pair of its last A token and its last B token.

Each text is split into byte chunks, and each chunk yields a `Fragment`: an open prefix, closed
groups and an open suffix. Fragment composition is associative, so the chunks of a long document are
tokenized in separate tasks and merged by a tree reduction. Single-chunk texts are never shuffled.

Tokens are packed group by group as 32-bit integers: first the A token ids, then the bitwise
complements of the B token ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardbook.llm.buffers import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    slice_by_size,
)
from wardbook.llm.cluster import (
    Batches,
    add_columns,
    column,
    rename_conflicting_columns,
    map_batches,
    store,
    temp_column_name,
)
from wardbook.llm.token_counts import pre_token_offsets
from wardbook.session import get_shuffle_partitions
from wardbook.sources.scratch import materialize_with_metrics, scratch_scope

ALIGNMENT_COLUMN = "alignment"

_CODE_DTYPE = np.dtype("<i4")
_FRAGMENT_SCHEMA = "prefix binary, closed binary, suffix binary"
_CHUNK_BYTES_PER_TASK = 2**25
_BATCH_BYTES = 2**21
_WORDS_PER_CALL = 64

# Whitespace edge cases. A tokenizer must produce the same tokens for this text whether it is
# encoded whole or word by word.
_PROBE_TEXT = " It's one of the  best,\n isn't it \t 12 345   é in the end. "


def align_tokens(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    text_column: str = "text",
    keep_text: bool = True,
    chunk_bytes: int = 2**15,
    fan_in: int = 16,
) -> DataFrame:
    """Add an `alignment` column of packed token groups and materialize the result.

    Each text is prefixed with a space before tokenization. Each tokenizer is a byte-level `.json`
    or a SentencePiece `.model` file. No special tokens are added, and special-token strings in the
    input are treated as plain text. The other functions in this module only need the new column, so
    `keep_text` can be disabled.

    The alignment is empty if the text is null or empty, or if either tokenizer fails to round-trip
    it byte for byte. All rows are preserved, including duplicates, and empty input produces empty
    output. Texts can be of any length, but a single word is always tokenized in one piece. Column
    name conflicts are handled by `rename_conflicting_columns`. `chunk_bytes` and `fan_in` do not
    affect the result.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError(
            "chunks need at least one byte, and the tree a fan-in of at least two"
        )
    spark = docs.sparkSession
    join_key = temp_column_name()
    aligner = spark.sparkContext.broadcast(
        _Aligner(_Vocabulary(a_path), _Vocabulary(b_path))
    )
    text = column(text_column)
    prefixed_text = (
        when(text != "", concat(lit(" "), text)).otherwise("").cast("binary")
    )
    text_size = coalesce(octet_length(text), lit(0)) + 1

    def align_short_texts(texts: pa.Array) -> Sequence:
        lengths = pc.binary_length(texts).to_pylist()
        text_fragments = aligner.value.fragments(texts, [0] * len(lengths), lengths)
        return [
            [
                fragment.prefix + fragment.closed if fragment else b""
                for fragment in text_fragments
            ]
        ]

    short_docs = docs.filter(text_size <= chunk_bytes)
    aligned = add_columns(
        short_docs,
        align_short_texts,
        [prefixed_text],
        f"{ALIGNMENT_COLUMN} binary",
        _BATCH_BYTES,
    )
    with scratch_scope(spark):
        long_docs = docs.filter(text_size > chunk_bytes).withColumn(
            join_key, monotonically_increasing_id()
        )
        long_docs, metrics = materialize_with_metrics(
            long_docs, "long", total=F.sum(text_size), most=F.max(text_size)
        )
        if metrics.get("total"):
            num_partitions = max(
                get_shuffle_partitions(spark), metrics["total"] // _CHUNK_BYTES_PER_TASK
            )
            chunks = _split_into_chunks(
                long_docs.select(join_key, prefixed_text).toDF("doc", "text"),
                chunk_bytes,
            )
            fragments = _align_chunks(
                chunks.repartition(num_partitions, "doc", "index"), aligner
            )
            alignments = _tree_reduce_fragments(
                fragments, -(-metrics["most"] // chunk_bytes), fan_in
            )
            joined = rename_conflicting_columns(long_docs, [ALIGNMENT_COLUMN]).join(
                alignments.toDF(join_key, ALIGNMENT_COLUMN).hint("merge"), join_key
            )
            aligned = aligned.unionByName(joined.drop(join_key))
        return store(
            aligned if keep_text else aligned.drop(text_column), "aligned", lasting=True
        )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the `count` of links for each (`a_id`, `b_id`) pair across all rows.

    One token of a link is always a suffix of the other, so there are at most a few distinct pairs
    per byte of the two vocabularies, regardless of corpus size.
    """

    def count_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch[0]).to_numpy(), _BATCH_BYTES
            ):
                pairs, counts = np.unique(
                    _AlignmentGroups(batch[0][row_slice]).links(), return_counts=True
                )
                yield pairs >> 32, pairs & 0xFFFFFFFF, counts

    partial_counts = map_batches(
        aligned.select(ALIGNMENT_COLUMN),
        count_partition,
        "a_id int, b_id int, count bigint",
    )
    return partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))


def add_link_stats(aligned: DataFrame) -> DataFrame:
    """Add per-row token, group and link counts, along with link frequency statistics.

    `count_sum` is the sum of the `count_links` counts of the row's links. `n_best` is the number of
    links whose pair is the most frequent one for its B token, including ties. `groups` formats the
    token ids as `a1,a2|b1;a3|b2,b3`. Rows without tokens get zeros and an empty string.
    """
    link_counts = store(count_links(aligned), "links").toArrow()
    a_ids, b_ids, counts = (
        values.to_numpy().astype(np.int64) for values in link_counts.columns
    )
    max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, b_ids, counts)
    link_lookup = aligned.sparkSession.sparkContext.broadcast(
        (pa.array(a_ids << 32 | b_ids), counts, counts == max_counts[b_ids])
    )

    def compute_stats(packed: pa.Array) -> Sequence:
        groups, (pairs, pair_counts, is_best) = (
            _AlignmentGroups(packed),
            link_lookup.value,
        )
        pair_indices = pc.index_in(groups.links(), pairs).to_numpy()
        per_group = (
            groups.a_sizes,
            groups.b_sizes,
            is_best[pair_indices],
            pair_counts[pair_indices],
        )
        n_a, n_b, n_best, count_sum = (
            np.diff(lengths_to_offsets(v)[groups.rows]) for v in per_group
        )
        n_groups = np.diff(groups.rows)
        return n_a, n_b, n_groups, n_groups, n_best, count_sum, groups.spelled()

    stat_columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    schema = ", ".join([*(f"{name} bigint" for name in stat_columns), "groups string"])
    return add_columns(
        aligned, compute_stats, [col(ALIGNMENT_COLUMN)], schema, _BATCH_BYTES
    )


def unpack_groups(aligned: DataFrame) -> DataFrame:
    """Add a `token_groups` column holding each group's token ids in two arrays, `a` and `b`."""
    schema = "token_groups array<struct<a: array<int>, b: array<int>>>"
    return add_columns(
        aligned,
        lambda packed: [_AlignmentGroups(packed).nested()],
        [col(ALIGNMENT_COLUMN)],
        schema,
    )


class Fragment(NamedTuple):
    """The packed tokens that end within a byte range.

    Attributes:
        prefix: Tokens up to the first shared token boundary. Their group may start before the
            range. Empty only if the range contains no shared boundary.
        closed: The complete groups that follow the prefix.
        suffix: Tokens after the last shared boundary. Their group continues past the range.
    """

    prefix: bytes = b""
    closed: bytes = b""
    suffix: bytes = b""


def compose(left: Fragment | None, right: Fragment | None) -> Fragment | None:
    """Merge the fragments of two adjacent ranges.

    `Fragment()` is the identity element. `None` marks a failure and propagates to the result.
    """
    if left is None or right is None:
        return None
    if not right.prefix:
        return left._replace(
            suffix=_merge_into_single_group(left.suffix + right.suffix)
        )
    boundary_group = _merge_into_single_group(left.suffix + right.prefix)
    if not left.prefix:
        return right._replace(prefix=boundary_group)
    return Fragment(
        left.prefix, left.closed + boundary_group + right.closed, right.suffix
    )


def _merge_into_single_group(packed: bytes) -> bytes:
    codes = np.frombuffer(packed, _CODE_DTYPE)
    return codes[codes >= 0].tobytes() + codes[codes < 0].tobytes()


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split texts into chunks, each a `[start, end)` range in a `context` of the words it overlaps."""

    def split_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for row, doc_id in enumerate(batch["doc"].to_pylist()):
                data, offsets = to_byte_buffers(batch["text"][row : row + 1])
                word_offsets = pre_token_offsets(data, offsets)
                # Split each word at most once, or a very long word would be retokenized per chunk.
                split_points = np.arange(chunk_bytes, len(data), chunk_bytes)
                _, first_indices = np.unique(
                    np.searchsorted(word_offsets, split_points), return_index=True
                )
                starts = np.append(0, split_points[first_indices])
                ends = np.append(split_points[first_indices], len(data))
                context_starts = word_offsets[
                    np.searchsorted(word_offsets, starts, "right") - 1
                ]
                context_ends = word_offsets[np.searchsorted(word_offsets, ends)]
                contexts = [
                    data[a:b].tobytes() for a, b in zip(context_starts, context_ends)
                ]
                n = len(starts)
                yield [doc_id] * n, np.arange(n), [
                    n
                ] * n, contexts, starts - context_starts, ends - context_starts

    schema = "doc bigint, index bigint, parts bigint, context binary, start bigint, end bigint"
    return map_batches(texts, split_partition, schema)


def _columns(fragments: Sequence[Fragment | None]) -> Sequence:
    return [
        [fragment[i] if fragment else None for fragment in fragments] for i in range(3)
    ]


def _align_chunks(chunks: DataFrame, aligner: Broadcast) -> DataFrame:
    def tokenize(contexts: pa.Array, starts: pa.Array, ends: pa.Array) -> Sequence:
        return _columns(
            aligner.value.fragments(contexts, starts.to_pylist(), ends.to_pylist())
        )

    inputs = ["context", "start", "end"]
    fragments = add_columns(
        chunks, tokenize, list(map(col, inputs)), _FRAGMENT_SCHEMA, _BATCH_BYTES
    )
    return fragments.drop(*inputs)


def _tree_reduce_fragments(
    fragments: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Tree-reduce the fragments to one row of packed groups per document.

    A document skips the remaining levels once it has been reduced to a single part.
    """

    def merge_siblings(siblings: pa.Array) -> Sequence:
        def to_fragment(part: dict) -> Fragment | None:
            return (
                None
                if part["closed"] is None
                else Fragment(*map(part.get, Fragment._fields))
            )

        return _columns(
            [reduce(compose, map(to_fragment, parts)) for parts in siblings.to_pylist()]
        )

    def parent_index(index: Column) -> Column:
        return floor(index / fan_in)

    completed_dfs, num_parts = [], col("parts")
    while max_parts > 1:
        grouped = fragments.groupBy(
            "doc",
            parent_index(col("index")).alias("index"),
            (parent_index(num_parts - 1) + 1).alias("parts"),
        ).agg(
            sort_array(collect_list(struct("index", *Fragment._fields))).alias(
                "siblings"
            )
        )
        merged = add_columns(
            grouped, merge_siblings, [col("siblings")], _FRAGMENT_SCHEMA, fan_in
        ).drop("siblings")
        max_parts = -(-max_parts // fan_in)
        merged = store(merged, "fragments") if max_parts > 1 else merged
        completed_dfs.append(merged.filter(num_parts == 1))
        fragments = merged.filter(num_parts > 1)
    packed = coalesce(concat("prefix", "closed"), lit(b""))
    return reduce(DataFrame.unionByName, completed_dfs).select("doc", packed)


class _AlignmentGroups:
    """A view of the token groups in a batch of packed alignments."""

    def __init__(self, packed: pa.Array):
        data, offsets = to_byte_buffers(packed)
        self._codes = data.view(_CODE_DTYPE)
        self._offsets = offsets // _CODE_DTYPE.itemsize
        sign_changes = np.flatnonzero(np.diff(self._codes < 0, append=False))
        self._last_a = sign_changes[::2]
        self._last_b = sign_changes[1::2]
        run_lengths = np.diff(sign_changes, prepend=-1)
        self.a_sizes = run_lengths[::2]
        self.b_sizes = run_lengths[1::2]
        self.rows = np.searchsorted(self._last_b, self._offsets)

    def links(self) -> np.ndarray:
        """Return each group's link as a 64-bit integer, with the A token id in the high 32 bits."""
        return (
            self._codes[self._last_a].astype(np.int64) << 32
            | ~self._codes[self._last_b]
        )

    def nested(self) -> pa.Array:
        a = pa.ListArray.from_arrays(
            lengths_to_offsets(self.a_sizes), self._codes[self._codes >= 0]
        )
        b = pa.ListArray.from_arrays(
            lengths_to_offsets(self.b_sizes), ~self._codes[self._codes < 0]
        )
        return pa.ListArray.from_arrays(
            self.rows, pa.StructArray.from_arrays([a, b], ["a", "b"])
        )

    def spelled(self) -> pa.Array:
        """Return each row's groups as a string, formatting each (id, delimiter) pair only once."""
        delimiters = pa.array([",", "|", ";", ""])
        keys = np.maximum(self._codes, ~self._codes) * 4
        keys[self._last_a] += 1
        keys[self._last_b] += 2
        keys[self._offsets[self._offsets > 0] - 1] |= 3
        encoded = pa.array(keys).dictionary_encode()
        ids, delimiter_indices = np.divmod(encoded.dictionary.to_numpy(), 4)
        formatted = pc.binary_join_element_wise(
            pa.array(ids).cast(pa.string()), delimiters.take(delimiter_indices), ""
        )
        data, offsets = to_byte_buffers(formatted.take(encoded.indices))
        return to_binary_array(data, offsets[self._offsets]).cast(pa.string())


class _Vocabulary:
    """A SentencePiece or Hugging Face tokenizer, with the bytes that each token decodes to."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            self._library = SentencePieceProcessor(model_file=path)
            token_bytes = [self._piece_bytes(i) for i in range(len(self._library))]
        elif path.endswith(".json"):
            self._library = Tokenizer.from_file(path)
            self._library.no_truncation()
            self._library.no_padding()
            token_bytes = self._entry_bytes()
        else:
            raise ValueError(f"expected a .model or .json tokenizer, not {path}")
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self.sizes = np.array([len(token) for token in token_bytes], np.int32)

        data, offsets = to_byte_buffers(pa.array([_PROBE_TEXT]))
        full_text_ids = self._encode_each(to_binary_array(data, offsets))
        per_word_ids = self._encode_each(
            to_binary_array(data, pre_token_offsets(data, offsets))
        )
        if (
            full_text_ids.null_count
            or full_text_ids.flatten() != per_word_ids.flatten()
        ):
            raise ValueError(f"{path} changes the text, or has tokens that span words")

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, or null for words that do not round-trip.

        Words are passed to the tokenizer in concatenated runs. A run ends wherever a token could
        otherwise span a word boundary.
        """
        data, offsets = to_byte_buffers(words)
        is_run_boundary = ~np.isin(offsets, pre_token_offsets(data, offsets[:1]))
        is_run_boundary[::_WORDS_PER_CALL] = True
        encoded_runs = self._encode_each(
            to_binary_array(data, offsets[is_run_boundary])
        )
        if encoded_runs.null_count:
            return self._encode_each(words)
        ids = encoded_runs.flatten().to_numpy()
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(self.sizes[ids]).searchsorted(offsets), ids
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        if isinstance(self._library, SentencePieceProcessor):
            # SentencePiece prepends a space to its input, so add a dummy word to absorb it.
            texts = [b"a" + word for word in (b"", *words.to_pylist())]
            prefix_ids, *id_lists = self._library.encode(texts, num_threads=1)
            id_lists = [ids[len(prefix_ids) :] for ids in id_lists]
        else:
            self._library.encode_special_tokens = True
            texts = (word.decode(errors="replace") for word in words.to_pylist())
            id_lists = [
                self._library.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
        ids = np.fromiter(chain.from_iterable(id_lists), _CODE_DTYPE)
        offsets = lengths_to_offsets(list(map(len, id_lists)))
        data, byte_offsets = to_byte_buffers(self._spellings.take(ids))
        is_mismatch = pc.not_equal(to_binary_array(data, byte_offsets[offsets]), words)
        return pa.LargeListArray.from_arrays(offsets, ids, mask=is_mismatch)

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._library.id_to_piece(token_id)
        if self._library.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()

    def _entry_bytes(self) -> list[bytes]:
        """Decode each token of a byte-level vocabulary to raw bytes.

        Visible bytes represent themselves; all others are mapped to code points from U+0100 up.
        """
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
        tokens = map(
            self._library.id_to_token,
            range(max(self._library.get_vocab().values()) + 1),
        )
        return [
            (token or "").translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]


class _Aligner:
    """Aligns tokens word by word and caches the results.

    Workers reuse their broadcast copy, so the cache persists across tasks.
    """

    def __init__(self, a: _Vocabulary, b: _Vocabulary, cache_bytes: int = 2**25):
        self._a = a
        self._b = b
        self._capacity = cache_bytes
        # B's sizes are reversed so that a complemented id works directly as a negative index.
        self._sizes = np.concatenate([a.sizes, b.sizes[::-1]])
        self._words = self._groups = pa.array([], pa.large_binary())

    def fragments(
        self, contexts: pa.Array, starts: Sequence[int], ends: Sequence[int]
    ) -> list[Fragment | None]:
        """Return the fragment for each context's range, or `None` if a word fails to round-trip."""
        data, offsets = to_byte_buffers(contexts)
        word_offsets = pre_token_offsets(data, offsets)
        tokens, token_offsets = to_byte_buffers(
            self._cached(to_binary_array(data, word_offsets))
        )
        context_bounds = np.searchsorted(word_offsets, offsets)
        failure_counts = np.diff(
            np.flatnonzero(token_offsets[1:] == token_offsets[:-1]).searchsorted(
                context_bounds
            )
        )
        return [
            (
                None
                if failed
                else self._fragment(tokens[a:b].view(_CODE_DTYPE), start, end)
            )
            for (a, b), start, end, failed in zip(
                pairwise(token_offsets[context_bounds]), starts, ends, failure_counts
            )
        ]

    def _fragment(self, codes: np.ndarray, start: int, end: int) -> Fragment:
        is_b, sizes = codes < 0, self._sizes[codes]
        b_ends = np.cumsum(sizes * is_b)
        ends = np.where(is_b, b_ends, np.cumsum(sizes) - b_ends)
        in_range = (ends > start) & (ends <= end)
        is_group_end = is_b & np.append(~is_b[1:], True)
        group_ends = np.flatnonzero(is_group_end[in_range]) + 1
        codes = codes[in_range]
        parts = np.split(
            codes, (group_ends[0], group_ends[-1]) if len(group_ends) else (0, 0)
        )
        return Fragment(*(part.tobytes() for part in parts))

    def _cached(self, words: pa.Array) -> pa.Array:
        """Return each word's packed groups, computing and caching any cache misses.

        The hash table is built on the input words and probed with the cached ones, so it does not
        grow with the cache.
        """
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._groups = pa.concat_arrays([self._groups, self._packed(cache_misses)])
        self._words = pa.concat_arrays([self._words, cache_misses])
        groups = self._groups.take(cache_indices)
        if self._words.nbytes + self._groups.nbytes > self._capacity:
            self._words, self._groups = encoded.dictionary, groups
        return groups.take(encoded.indices)

    def _packed(self, words: pa.Array) -> pa.Array:
        """Return each word's packed groups, empty if either tokenizer fails to round-trip it."""
        a = self._a.encode(words)
        b = self._b.encode(words)
        is_valid = pc.and_(a.is_valid(), b.is_valid())
        a_ids, b_ids = (
            encoded.filter(is_valid).flatten().to_numpy() for encoded in (a, b)
        )
        a_ends = np.cumsum(self._a.sizes[a_ids])
        b_ends = np.cumsum(self._b.sizes[b_ids])
        shared_ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        group_ids = np.searchsorted(shared_ends, np.concatenate([a_ends, b_ends]))
        codes = np.concatenate([a_ids, ~b_ids])[np.argsort(group_ids, kind="stable")]
        counts = pc.add(a.value_lengths(), b.value_lengths()).fill_null(0).to_numpy()
        return to_binary_array(codes, lengths_to_offsets(counts))
