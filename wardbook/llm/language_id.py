"""Language identification for documents and for segments of code-switched documents.

A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) assigns a language to
each word. A word's emission score is the sum of its feature weights: hashed prefixes, suffixes and
character n-grams, plus lexicon membership. Learned transition weights model how likely the language
is to switch between adjacent words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from wardbook.llm.buffers import (
    HASH_MULTIPLIER,
    to_binary_array,
    to_byte_buffers,
    group_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_true_runs,
)
from wardbook.llm.cluster import add_columns, column, hash_to_unit_interval

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang_pred string, score double, n_words bigint,"
    " segments array<struct<start: bigint, end: bigint, lang: string>>, familiarity double"
)

_BLOCK_WORDS = 256
_CONVERGENCE_TOLERANCE = 1e-5

# Inference batch budget: bytes of text per batch multiplied by the number of languages.
_BATCH_CELLS = 2**22

_HASH_BITS = 18
_MAX_AFFIX_LENGTH = 4
_MAX_NGRAM_LENGTH = 3
_LEXICON_SIZE = 500

_TRAINING_EPOCHS = 2
_MIN_TRAINING_STEPS = 40
_WORDS_PER_STEP = 8192
_TRAINING_CHAIN_WORDS = 32
_MEAN_SEGMENT_WORDS = 24
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 1.0

_OTHER, _MARK, _LETTER = range(3)


def train_language_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_language: int = 500,
    max_excerpt_chars: int = 1000,
    seed: int = 0,
    most_languages: int = 256,
) -> LanguageModel:
    """Fit a conditional random field on a bounded sample of the labelled texts.

    Samples up to `texts_per_language` distinct texts per label and takes an excerpt of up to
    `max_excerpt_chars` from each. Both the sample and the excerpt offsets are hash-based, so the
    model is independent of row order and partitioning. Rows with a null label or a null or empty
    text are not used for training; if no other rows exist, the model has no languages.

    The model uses 1.25 MiB per language, so training is limited to the `most_languages` most
    frequent labels. Ties are broken by label in ascending order.
    """
    text = make_valid_utf8(column(text_column)).alias("text")
    examples_df = labelled_df.select(
        column(label_column).cast("string").alias("label"), text
    )
    examples_df = examples_df.filter(col("label").isNotNull())
    label_counts = (
        examples_df.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(most_languages)
    )
    if not label_counts:
        return LanguageModel(pa.array([], pa.string()), [])

    sample_fractions = [
        lit(v) for label, n in label_counts for v in (label, 2 * texts_per_language / n)
    ]
    max_offset = greatest(length("text") - max_excerpt_chars, lit(0))
    excerpt_start = (pmod(xxhash64("text"), max_offset + 1) + 1).cast("int")
    ranked_df = (
        examples_df.withColumn("draw", hash_to_unit_interval(lit(seed), col("text")))
        .filter(
            (col("draw") < create_map(*sample_fractions)[col("label")])
            & (col("text") != "")
        )
        .withColumn("text", substring("text", excerpt_start, max_excerpt_chars))
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
    )
    sample = ranked_df.filter(col("rank") <= texts_per_language).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    return LanguageModel(
        sample["text"].combine_chunks(), sample["label"].to_pylist(), seed
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Label each word with forward-backward inference, using only the text, and add these columns:

    - `lang_pred` and `score`: the language with the largest expected fraction of the words, and
      that fraction. Ties are broken by language in ascending order.
    - `n_words` and `segments`: the word count, and the character spans of consecutive words in the
      same language.
    - `familiarity`, from 0 to 1: the number of character trigrams seen in training for their word's
      language, relative to the number expected in new text of that language. Unknown scripts and
      noise are still assigned a language, but have low familiarity.

    Null texts and texts without letters get `und`, a score of 0 and no segments, as do all texts if
    the model has no languages. All rows are preserved, including duplicates, and empty input gives
    empty output. Each text is a single chain regardless of length, and needs about ten bytes of
    memory per input byte per language. Conflicting columns are preserved as described in
    `rename_conflicting_columns`. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    text = make_valid_utf8(column(text_column))
    batch_bytes = _BATCH_CELLS // max(len(model.languages), 4)
    return add_columns(
        docs,
        lambda texts: _identify_batch(broadcast_model.value, texts),
        [text],
        _RESULT_SCHEMA,
        batch_bytes,
    )


def _identify_batch(model: LanguageModel, texts: pa.Array) -> Sequence:
    words = TokenizedBatch(texts)
    num_texts = len(texts)
    word_counts = np.diff(words.offsets)
    text_ids = offsets_to_segment_ids(words.offsets)
    if not model.languages or not len(text_ids):
        return (
            [UNDETERMINED] * num_texts,
            np.zeros(num_texts),
            word_counts,
            [[]] * num_texts,
            np.zeros(num_texts),
        )

    marginals = model.marginals(words)
    language_names = pa.array([*model.languages, UNDETERMINED])
    fractions = np.array(
        [np.bincount(text_ids, row, num_texts) for row in marginals]
    ) / np.maximum(word_counts, 1)
    predicted_ids = np.where(
        word_counts > 0, fractions.argmax(axis=0), len(model.languages)
    )

    labels = marginals.argmax(axis=0)
    segment_offsets = group_offsets(text_ids, labels)
    first_words = segment_offsets[:-1]
    last_words = segment_offsets[1:] - 1
    fields = [
        words.starts[first_words],
        words.ends[last_words],
        language_names.take(labels[first_words]),
    ]
    segments = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    segments_per_text = pa.ListArray.from_arrays(
        np.searchsorted(first_words, words.offsets), segments
    )
    familiarity = model.familiarity(words, labels)
    return (
        language_names.take(predicted_ids),
        fractions.max(axis=0).clip(0, 1),
        word_counts,
        segments_per_text,
        familiarity,
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for character class (letter, mark or other) and lowercase."""
    lowercase_table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    class_table = np.where(
        np.strings.isalpha(lowercase_table.view("<U1")), _LETTER, _OTHER
    ).astype(np.uint8)
    class_table[
        [c for c in range(0x20000) if unicodedata.category(chr(c))[0] == "M"]
    ] = _MARK
    capitals = np.flatnonzero(np.strings.istitle(lowercase_table.view("<U1")))
    lowercase_table[capitals] = [ord(chr(c).lower()[0]) for c in capitals]
    return class_table, lowercase_table


class TokenizedBatch:
    """A batch of texts tokenized into lowercase words.

    A word is a run of letters and combining marks containing at least one letter. `values` holds
    the words in UTF-32, `offsets` delimits the words of each text, and `starts` and `ends` are
    character offsets within the text.
    """

    def __init__(self, texts: pa.Array):
        utf32_bytes = to_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, np.uint32)
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
        class_table, lowercase_table = _build_character_tables()
        char_classes = class_table[code_points]
        starts, ends = find_true_runs(char_classes != _OTHER, text_offsets)
        self.values = to_binary_array(
            lowercase_table[code_points[char_classes != _OTHER]],
            lengths_to_offsets(ends - starts),
        )
        if (char_classes[starts] == _MARK).any():
            has_letter = np.maximum.reduceat(char_classes, starts) == _LETTER
            self.values = self.values.filter(has_letter)
            starts = starts[has_letter]
            ends = ends[has_letter]
        self.offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(self.offsets))
        self.starts = starts - text_starts
        self.ends = ends - text_starts

    @cached_property
    def distinct(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()


def compute_chain_lengths(word_counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return the lengths that split each text evenly into the fewest chains within `max_length`."""
    chain_counts = -(-word_counts // max_length)
    total_words = np.repeat(word_counts, chain_counts)
    num_chains = np.repeat(chain_counts, chain_counts)
    return (total_words + concat_ranges(0, chain_counts)) // num_chains


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts.

    `scores` has one row per label and one column per word, with the chains concatenated. To
    vectorize across chains, columns are regrouped by position in the chain, longest chains first.
    """
    chain_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = concat_ranges(0, lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(chain_ranks, lengths)
    source_indices = np.empty_like(packed_indices)
    source_indices[packed_indices] = np.arange(len(packed_indices))
    emissions = np.exp(scores - scores.max(axis=0)).take(source_indices, axis=1)
    potentials = np.exp(transitions - transitions.max())

    steps = [slice(a, b) for a, b in pairwise(step_offsets.tolist())]
    step_pairs = [
        (slice(a.start, a.start + b.stop - b.start), b) for a, b in pairwise(steps)
    ]
    forward = emissions / emissions.sum(axis=0)
    for previous, current in step_pairs:
        incoming = potentials.T @ forward[:, previous]
        emissions[:, current] /= (emissions[:, current] * incoming).sum(axis=0)
        forward[:, current] = emissions[:, current] * incoming
    backward = np.ones_like(forward)
    pair_sums = np.zeros_like(potentials)
    for previous, current in reversed(step_pairs):
        weighted_backward = emissions[:, current] * backward[:, current]
        backward[:, previous] = potentials @ weighted_backward
        pair_sums += forward[:, previous] @ weighted_backward.T
    return (forward * backward).take(packed_indices, axis=1), pair_sums * potentials


def chain_marginals(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute `forward_backward` marginals for whole texts using blockwise message passing.

    Texts are split into blocks that are processed together, which avoids one sequential step per
    word of the longest text. Forward and backward messages are passed across each block boundary,
    and a block is recomputed until its incoming messages converge.
    """
    lengths = compute_chain_lengths(np.diff(offsets), _BLOCK_WORDS)
    starts = lengths_to_offsets(lengths)[:-1]
    continuation_blocks = np.flatnonzero(~np.isin(starts, offsets))
    boundaries = starts[continuation_blocks]
    potentials = np.exp(transitions - transitions.max()).astype(float)
    messages = np.ones((2, len(scores), len(continuation_blocks)))
    marginals = np.empty_like(scores)
    stale_blocks = np.arange(len(lengths))
    while len(stale_blocks):
        adjusted_scores = scores.copy()
        word_indices = concat_ranges(starts[stale_blocks], lengths[stale_blocks])
        adjusted_scores[:, boundaries] += np.log(messages[0])
        adjusted_scores[:, boundaries - 1] += np.log(messages[1])
        marginals[:, word_indices] = forward_backward(
            adjusted_scores[:, word_indices], transitions, lengths[stale_blocks]
        )[0]
        forward_messages = potentials.T @ (marginals[:, boundaries - 1] / messages[1])
        new_messages = np.stack(
            [forward_messages, potentials @ (marginals[:, boundaries] / messages[0])]
        )
        new_messages /= new_messages.max(axis=1, keepdims=True)
        has_changed = (
            np.abs(new_messages / messages - 1).max(axis=1) > _CONVERGENCE_TOLERANCE
        )
        messages = np.where(has_changed[:, None], new_messages, messages)
        stale_blocks = np.union1d(
            continuation_blocks[has_changed[0]], continuation_blocks[has_changed[1]] - 1
        )
    return marginals


class LanguageModel:
    """The lexicons, feature weights and transition weights learned from labelled texts.

    Labels are per text, so language switches are learned from synthetic chains that concatenate
    segments of differently labelled texts. Training maximises the conditional likelihood with
    AdaGrad. `languages` is the sorted list of labels that have at least one word.
    """

    def __init__(self, texts: pa.Array, labels: Sequence[str], seed: int = 0):
        words = TokenizedBatch(texts)
        word_counts = np.diff(words.offsets)
        self.languages = sorted(
            {label for label, count in zip(labels, word_counts) if count}
        )
        language_to_id = {language: i for i, language in enumerate(self.languages)}
        word_labels = np.repeat(
            np.array([language_to_id.get(label, 0) for label in labels], np.int64),
            word_counts,
        )
        num_languages = len(self.languages)
        self._lexicons = [
            _most_frequent_words(words.values.filter(word_labels == i))
            for i in range(num_languages)
        ]
        self._weights = np.zeros(
            (num_languages, (1 << _HASH_BITS) + num_languages), np.float32
        )
        self.transitions = np.zeros((num_languages, num_languages), np.float32)
        self._is_seen = np.zeros((num_languages, 1 << _HASH_BITS), bool)
        self._coverage = np.zeros(num_languages)
        for i in range(num_languages):
            _, buckets = _hash_trigrams(words.values.filter(word_labels == i))
            seen_buckets, frequencies = np.unique(buckets, return_counts=True)
            self._is_seen[i, seen_buckets] = True
            # Good-Turing estimate: unseen trigrams have about the probability mass of singletons.
            self._coverage[i] = 1 - (frequencies == 1).sum() / frequencies.sum()
        if num_languages > 1:
            self._fit(words.values, word_labels, np.random.default_rng(seed))

    def marginals(self, words: TokenizedBatch) -> np.ndarray:
        """Return the probability of each language (rows) per word (columns), given its text."""
        return chain_marginals(self.scores(words), self.transitions, words.offsets)

    def scores(self, words: TokenizedBatch) -> np.ndarray:
        """Return each word's emission score for each language, ignoring context."""
        return self._scores(words.distinct, *self._features(words.distinct.dictionary))

    def familiarity(self, words: TokenizedBatch, labels: np.ndarray) -> np.ndarray:
        """Return each text's observed-to-expected ratio of trigrams known in their word's language."""
        dictionary = words.distinct.dictionary
        indices = words.distinct.indices.to_numpy()
        (word_ids, buckets), text_ids, num_offsets = (
            _hash_trigrams(dictionary),
            offsets_to_segment_ids(words.offsets),
            len(words.offsets),
        )
        known_counts = np.array(
            [np.bincount(word_ids, row[buckets]) for row in self._is_seen]
        )
        observed = np.bincount(text_ids, known_counts[labels, indices], num_offsets - 1)
        expected = np.bincount(
            text_ids,
            np.bincount(word_ids)[indices] * self._coverage[labels],
            num_offsets - 1,
        )
        return np.where(
            np.diff(words.offsets) > 0,
            np.minimum((observed + 1) / (expected + 1), 1),
            0,
        )

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Extract sparse features as parallel arrays of word indices and weight column indices."""
        data, offsets = to_byte_buffers(words)
        code_points = data.view(np.uint32).astype(np.uint64)
        offsets = offsets // 4
        word_ids = offsets_to_segment_ids(offsets)
        lengths = np.diff(offsets)
        remaining_chars = offsets[word_ids + 1] - np.arange(len(word_ids))

        def hash_to_buckets(ngram_hashes: np.ndarray, feature_type: int) -> np.ndarray:
            return (
                (ngram_hashes + np.uint64(feature_type)) * HASH_MULTIPLIER
                >> 64 - _HASH_BITS
            ).view(np.int64)

        features, ngram_hashes = [], np.zeros(len(code_points), np.uint64)
        for n in range(1, _MAX_AFFIX_LENGTH + 1):
            ngram_hashes = (
                ngram_hashes + np.roll(code_points, 1 - n)
            ) * HASH_MULTIPLIER
            eligible_ids = np.flatnonzero(lengths >= n)
            features.append(
                (eligible_ids, hash_to_buckets(ngram_hashes[offsets[eligible_ids]], 1))
            )
            features.append(
                (
                    eligible_ids,
                    hash_to_buckets(ngram_hashes[offsets[eligible_ids + 1] - n], 2),
                )
            )
            if n <= _MAX_NGRAM_LENGTH:
                features.append(
                    (
                        word_ids[remaining_chars >= n],
                        hash_to_buckets(ngram_hashes[remaining_chars >= n], 3),
                    )
                )
        for language_id, lexicon in enumerate(self._lexicons):
            matched_ids = np.flatnonzero(
                pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            )
            features.append(
                (
                    matched_ids,
                    np.full(len(matched_ids), (1 << _HASH_BITS) + language_id),
                )
            )
        return tuple(map(np.concatenate, zip(*features)))

    def _scores(
        self, words: pa.DictionaryArray, word_ids: np.ndarray, feature_ids: np.ndarray
    ) -> np.ndarray:
        weight_sums = [
            np.bincount(word_ids, row[feature_ids], len(words.dictionary))
            for row in self._weights
        ]
        return np.array(weight_sums, np.float32).take(words.indices.to_numpy(), axis=1)

    def _fit(
        self, words: pa.Array, word_labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        num_languages, num_features = self._weights.shape
        weight_accumulator = np.ones_like(self._weights)
        transition_accumulator = np.ones_like(self.transitions)
        for _ in range(
            max(
                _MIN_TRAINING_STEPS,
                _TRAINING_EPOCHS * len(word_labels) // _WORDS_PER_STEP,
            )
        ):
            starts = rng.integers(
                len(word_labels), size=_WORDS_PER_STEP // _MEAN_SEGMENT_WORDS
            )
            segment_lengths = rng.geometric(1 / _MEAN_SEGMENT_WORDS, len(starts))
            batch_indices = concat_ranges(starts, segment_lengths) % len(word_labels)
            chain_lengths = compute_chain_lengths(
                np.array([len(batch_indices)]), _TRAINING_CHAIN_WORDS
            )
            labels, encoded_words = (
                word_labels[batch_indices],
                words.take(batch_indices).dictionary_encode(),
            )
            word_ids, feature_ids = self._features(encoded_words.dictionary)
            scores = self._scores(encoded_words, word_ids, feature_ids)
            marginals, expected_counts = forward_backward(
                scores, self.transitions, chain_lengths
            )

            errors = (labels == np.arange(num_languages)[:, None]) - marginals
            word_errors = [
                np.bincount(encoded_words.indices.to_numpy(), row) for row in errors
            ]
            gradient = np.array(
                [
                    np.bincount(feature_ids, row[word_ids], num_features)
                    for row in word_errors
                ],
                np.float32,
            )
            weight_accumulator += gradient**2
            self._weights += _LEARNING_RATE * gradient / np.sqrt(weight_accumulator)

            transition_ids = np.delete(
                labels[:-1] * num_languages + labels[1:],
                lengths_to_offsets(chain_lengths)[1:-1] - 1,
            )
            gradient = (
                np.bincount(
                    transition_ids, minlength=num_languages * num_languages
                ).reshape(num_languages, num_languages)
                - expected_counts
            )
            transition_accumulator += gradient**2
            self.transitions += (
                _TRANSITION_LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
            )


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and trigram hashes; shorter words are hashed whole."""
    data, offsets = to_byte_buffers(words)
    code_points = data.view(np.uint32)
    offsets = offsets // 4
    trigram_counts = np.maximum(np.diff(offsets) - 2, 1)
    word_ids = offsets_to_segment_ids(lengths_to_offsets(trigram_counts))
    starts = concat_ranges(offsets[:-1], trigram_counts)
    hashes = np.uint64(0)
    for step in range(3):
        hashes = (
            hashes + code_points[np.minimum(starts + step, offsets[word_ids + 1] - 1)]
        ) * HASH_MULTIPLIER
    return word_ids, (hashes >> 64 - _HASH_BITS).view(np.int64)


def _most_frequent_words(words: pa.Array) -> pa.Array:
    values, counts = pc.value_counts(words).flatten()
    top_indices = np.argsort(-counts.to_numpy(), kind="stable")[:_LEXICON_SIZE]
    return values.take(top_indices[counts.to_numpy()[top_indices] > 1])
