"""SentencePiece encoding and decoding of whole documents, without a shuffle.

Each task splits a batch of several megabytes of text into words with boundary markers, segments
each distinct word once, in sorted order (see `PieceModel.segment`), and concatenates the words'
token ids to encode each document.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from sentencepiece import SentencePieceProcessor

from wardbook.llm.buffers import (
    to_binary_array,
    to_byte_buffers,
    group_offsets,
    lengths_to_offsets,
    find_segment_ids,
    slice_by_size,
)
from wardbook.llm.cluster import add_columns, column

# Larger batches have a lower proportion of distinct words, and those words share more prefixes.
_BATCH_BYTES = 2**23

# The other steps do not benefit from large batches, so they hold one slice in memory at a time.
_SLICE_BYTES = 2**19
_SLICE_WORDS = 2**12
_SLICE_IDS = 2**16

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and model types in SentencePiece's model file, a protocol buffer.
_PIECE, _TRAINER_SPEC = 1, 2
_PIECE_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5

_UNKNOWN_PENALTY = 10.0
_MEMO_ENTRIES = 2**18


def encode_pieces(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip`, which is true if the ids decode to the text.

    The ids match the `sentencepiece` library's, without BOS or EOS tokens. A null or empty text has
    no tokens. A round trip fails only where the model is lossy: it treats a literal `▁`
    as a space, and may normalise characters or lack them in its vocabulary. Every input row is
    returned, including duplicates, and empty input gives empty output. Each text is encoded in one
    task, without truncation. Column name conflicts are handled by `rename_conflicting_columns`.
    The model file is needed only on the driver.
    """
    codec = docs.sparkSession.sparkContext.broadcast(_SentencePieceCodec(model_path))

    def encode(texts: pa.Array) -> Sequence:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ids = codec.value.encode(texts)
        return (
            ids,
            ids.value_lengths().to_numpy(),
            pc.equal(codec.value.decode(ids), texts),
        )

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return add_columns(docs, encode, [column(text_column)], schema, _BATCH_BYTES)


def decode_pieces(
    encoded: DataFrame, model_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the text for each array of token ids, or null for a null array.

    BOS and EOS tokens produce no text. A null or out-of-vocabulary id decodes as the unknown piece.
    Each byte piece that is not part of a valid character decodes as U+FFFD. Rows, empty input and
    column name conflicts are handled as in `encode_pieces`.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(_SentencePieceCodec(model_path))

    def decode(ids: pa.Array) -> Sequence:
        raw_texts = codec.value.decode(ids).to_pylist()
        texts = (data.decode(errors="surrogateescape") for data in raw_texts)
        return [[re.sub("[\udc80-\udcff]", "�", text) for text in texts]]

    decoded = add_columns(encoded, decode, [column(ids_column)], "decoded string")
    return decoded.withColumn(
        "decoded", when(column(ids_column).isNotNull(), col("decoded"))
    )


class _SentencePieceCodec:
    """A serialized model whose lookup tables are built lazily and cached on each worker."""

    def __init__(self, model_path: str):
        self._proto = Path(model_path).read_bytes()

    @cached_property
    def _model(self) -> PieceModel:
        return PieceModel(self._proto)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of every id in mid-text, followed by those at the start of a text."""
        processor = self._model.library
        inner_forms = []
        initial_forms = []
        for piece_id, piece in enumerate(self._model.pieces):
            if processor.is_byte(piece_id):
                initial = inner = bytes.fromhex(piece[3:5])
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                initial = inner = processor.decode([piece_id]).encode()
            else:
                initial = processor.decode([piece_id]).encode()
                inner = piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            inner_forms.append(inner)
            initial_forms.append(initial)
        return pa.array(inner_forms + initial_forms, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), _SLICE_BYTES)
        word_chunks, offset_chunks = zip(*(self._words(texts[rows]) for rows in slices))
        word_chunks = pa.chunked_array(word_chunks).unify_dictionaries().chunks
        ids_by_word = self._segmented(word_chunks[0].dictionary)
        id_lists = []
        for words, text_offsets in zip(word_chunks, offset_chunks):
            ids = ids_by_word.take(words.indices)
            id_lists.append(
                pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)
            )
        return pa.concat_arrays(id_lists)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _SLICE_IDS
        )
        return _joined(
            (self._spelled(id_lists[rows]) for rows in slices), pa.large_binary()
        )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the normalised words of all texts, and each text's offset into those words."""
        normalized = map(self._model.library.normalize, texts.to_pylist())
        data, offsets = to_byte_buffers(pa.array(normalized, pa.large_binary()))
        word_offsets = _word_offsets(data, offsets)
        return to_binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
            word_offsets, offsets
        )

    def _segmented(self, words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order).cast(pa.large_string())
        slices = (
            words[start : start + _SLICE_WORDS]
            for start in range(0, len(words), _SLICE_WORDS)
        )
        ids = (list(self._model.segment(chunk.to_pylist())) for chunk in slices)
        return _joined(ids, pa.list_(pa.int32())).take(np.argsort(order))

    def _spelled(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._model.pieces)
        unk_id = self._model.library.unk_id()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)

        is_empty = (pc.binary_length(self._surfaces).to_numpy() == 0)[ids]
        start_candidates = np.union1d(offsets, np.flatnonzero(is_empty) + 1)[:-1]
        start_candidates = start_candidates[~is_empty[start_candidates]]
        ids[
            start_candidates[
                group_offsets(find_segment_ids(offsets, start_candidates))[:-1]
            ]
        ] += vocab_size
        pieces = pa.ListArray.from_arrays(offsets, self._surfaces.take(ids))
        return pc.binary_join(pieces, b"").cast(pa.large_binary())


def _joined(slices: Iterable[Sequence], kind: pa.DataType) -> pa.Array:
    """Concatenate slices into one Arrow array.

    Slices are converted one at a time, so their Python objects can be freed along the way.
    """
    return pa.chunked_array(
        [pa.array(values, kind) for values in slices], kind
    ).combine_chunks()


def _word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word offsets. A word begins at the start of a text or of a run of boundary markers."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-3] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary[3:] &= ~is_boundary[:-3]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class PieceModel:
    """Segments normalised words into the same pieces as the `sentencepiece` library.

    For a unigram model, the best path has the highest total score. A BPE model's scores are merge
    ranks, which cannot be summed. However, the BPE segmentation is the only one in which every pair
    of adjacent pieces is also the BPE segmentation of their concatenation, so the same search finds
    it, using that check as the transition score.
    """

    def __init__(self, proto: bytes):
        self.library = SentencePieceProcessor(model_proto=proto)
        fields = list(_fields(proto))
        piece_types = [
            dict(_fields(value)).get(_PIECE_TYPE_FIELD, _NORMAL)
            for key, value in fields
            if key == _PIECE
        ]
        trainer_spec = dict(
            _fields(b"".join(value for key, value in fields if key == _TRAINER_SPEC))
        )
        model_type = trainer_spec.get(_PIECE_TYPE_FIELD, _UNIGRAM)
        self.pieces = self.library.id_to_piece(list(range(len(piece_types))))
        self._ids = {
            piece: i for i, piece in enumerate(self.pieces) if piece_types[i] == _NORMAL
        }
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
            piece_types
        ):
            raise ValueError(
                "expected unigram or BPE, without user-defined or unused pieces"
            )
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._ids
        ):
            raise ValueError("the model has pieces that span words")

        self._scores = {
            piece: self.library.get_score(i) for piece, i in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:n] for piece in self._ids for n in range(len(piece) + 1)
        }
        self._byte_ids = [
            self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._has_bytes = self.library.is_byte(self._byte_ids[0])
        self._choose = (
            self._choose_by_merges if model_type == _BPE else self._choose_by_scores
        )
        self._advance = lru_cache(_MEMO_ENTRIES)(self._advance)
        # Cache of `_can_follow` results, nested by right and then left piece to avoid tuple keys.
        self._follows: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._verdicts = 0

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word's best path.

        Iterating over sorted words is a depth-first traversal of their trie. `path` holds one
        Viterbi lattice column per node from the root down: the forward score, the best last piece,
        and the longest suffix that is a prefix of some piece. Columns for the prefix shared with
        the previous word are reused.
        """
        path, previous_word = [(0.0, "", "")], ""
        advance, choose = self._advance, self._choose
        for word in words:
            prefix_length = 0
            for current_char, previous_char in zip(word, previous_word):
                if current_char != previous_char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            suffix, previous_word = path[-1][2], word
            for character in word[prefix_length:]:
                suffix, candidates = advance(suffix, character)
                path.append(choose(path, candidates, suffix))
            yield self._trace_back(path)

    def _advance(self, suffix: str, character: str) -> tuple[str, tuple[str, ...]]:
        """Return the next extendable suffix and the pieces ending at `character`, longest first."""
        text = suffix + character
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = tuple(
            sys.intern(s) for s in suffixes if s in self._ids or len(s) == 1
        )
        return next(sys.intern(s) for s in suffixes if s in self._prefixes), candidates

    def _choose_by_scores(
        self, path: list, candidates: tuple[str, ...], suffix: str
    ) -> tuple:
        path_scores = [
            path[-len(p)][0] + self._scores.get(p, self._unknown_score)
            for p in candidates
        ]
        best_score = max(path_scores)
        return best_score, candidates[path_scores.index(best_score)], suffix

    def _choose_by_merges(
        self, path: list, candidates: tuple[str, ...], suffix: str
    ) -> tuple:
        for piece in candidates:
            if len(piece) == 1:
                break
            left = path[-len(piece)][1]
            can_follow = self._follows[piece].get(left)
            if can_follow or (can_follow is None and self._judge(left, piece)):
                break
        return 0.0, piece, suffix

    def _judge(self, left: str, right: str) -> bool:
        """Compute and cache the result of `_can_follow`, clearing the cache first if it is full."""
        if self._verdicts == _MEMO_ENTRIES:
            self._follows.clear()
            self._verdicts = 0
        self._verdicts += 1
        self._follows[right][left] = can_follow = self._can_follow(left, right)
        return can_follow

    def _can_follow(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to `left + right` yields exactly these two pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        merge_scores = [get_score(a + b, -inf) for a, b in pairwise(symbols)]
        boundary = len(left) - 1
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            index = merge_scores.index(best_score)
            if index == boundary:
                return False
            boundary -= index < boundary
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            for neighbor in range(max(index - 1, 0), min(index + 1, len(merge_scores))):
                merge_scores[neighbor] = get_score(
                    symbols[neighbor] + symbols[neighbor + 1], -inf
                )
        return symbols[-1] == right

    def _trace_back(self, path: list) -> list[int]:
        ids, end, vocab = [], len(path) - 1, self._ids
        while end:
            piece = path[end][1]
            end -= len(piece)
            if piece in vocab:
                ids.append(vocab[piece])
            elif self._has_bytes:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self.library.unk_id()]:
                ids.append(self.library.unk_id())
        ids.reverse()
        return ids


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protocol buffer message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
