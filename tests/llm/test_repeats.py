"""Tests for suffix-array deduplication, validated against brute-force sliding-window counts."""

from __future__ import annotations

import random
import weakref
from collections import Counter
from functools import partial
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import records
from tests.llm.conftest import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
)
from wardbook.llm import queries
from wardbook.llm.buffers import extract_substrings
from wardbook.llm.repeats import SuffixArray, compute_minimizers, remove_repeats

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\0ab"), min_size=20, max_size=90).map(
    bytes
)


def reference_remove_repeats(
    texts: list, length: int, keep_first: bool
) -> list[tuple[list, bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        b[i : i + length] for b in encoded_texts for i in range(len(b) - length + 1)
    )
    seen, results = set(), []
    for data in encoded_texts:
        removal_mask = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen if keep_first else window_counts[window] > 1:
                removal_mask[i : i + length] = [True] * length
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def corpus() -> list:
    """Return edge cases, exact and near duplicates, and periodic text; a third of the texts share a passage."""
    rng = random.Random(1)
    passage = generate_text(1, 12)
    original = generate_text(2, 60)
    texts = [*EDGE_CASE_TEXTS, "ab" * 900, generate_text(3, 9) * 3, *[original] * 12]
    texts += [original[:i] + "#" + original[i + 1 :] for i in range(0, 300, 37)]
    texts += [
        f"{generate_text(i, 10)} {passage} {generate_text(-i - 1000, 10)}"
        for i in range(100, 130)
    ]
    texts += [generate_text(i, 30) for i in range(200, 225)]
    rng.shuffle(texts)
    return texts


@given(SMALL_ALPHABET_BYTES, st.integers(1, 20))
@settings(deadline=None)
def test_suffix_array_detects_previous_and_next_occurrences(data, depth):
    windows = [data[i : i + depth] for i in range(len(data) - depth + 1)]
    suffix_array = SuffixArray(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    assert [windows[i] for i in suffix_array.order] == sorted(windows)
    assert list(suffix_array.has_previous_factor()) == [
        w in windows[:i] for i, w in enumerate(windows)
    ]
    occurs_later = [w in windows[i + 1 :] for i, w in enumerate(windows)]
    assert list(suffix_array.has_next_factor()) == occurs_later


@given(SMALL_ALPHABET_BYTES, st.integers(1, 20), st.integers(1, 20))
@settings(deadline=None)
def test_minimizer_depends_only_on_its_window(data, window_size, num_candidates):
    data, num_candidates = np.frombuffer(data, np.uint8), min(
        num_candidates, window_size
    )
    windows = np.lib.stride_tricks.sliding_window_view(data, window_size)
    expected = [
        compute_minimizers(window, window_size, num_candidates)[0].item()
        for window in windows
    ]
    assert compute_minimizers(data, window_size, num_candidates)[0].tolist() == expected


def test_extract_substrings_does_not_retain_source_batch():
    batch = np.arange(9, dtype=np.uint8)
    substrings = extract_substrings(batch, np.array([0, 1]), np.array([2, 3]))
    batch_ref = weakref.ref(batch)
    del batch
    assert batch_ref() is None and substrings.to_pylist() == [b"\0\1", b"\1\2"]


def check_removal(documents, keep_first, length, group_pieces) -> None:
    texts = corpus()
    deduplicated_df = remove_repeats(
        documents(texts), length, keep_first, False, group_pieces=group_pieces
    )
    actual = collect_by_id(deduplicated_df)
    expected = reference_remove_repeats(texts, length, keep_first)
    assert [
        (actual[i]["removed"], actual[i]["kept"]) for i in range(len(texts))
    ] == expected


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(("length", "group_pieces"), [(40, 1024), (40, 4), (7, 16)])
def test_remove_repeats_matches_brute_force(
    documents, keep_first, length, group_pieces, side_by_side
):
    side_by_side(partial(check_removal, documents))


def test_repeated_passages_query_matches_brute_force(spark, small):
    docs = collect_by_id(spark.read.parquet(f"{small}/documents.parquet"))
    actual = collect_by_id(queries.repeated_passages(spark, small))
    expected = reference_remove_repeats(
        [row["text"] for row in docs.values()], 200, keep_first=False
    )
    for (doc_id, row), (spans, retained_bytes) in zip(docs.items(), expected):
        size = len(row["text"].encode())
        expected_row = [
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        ]
        assert list(actual[doc_id].values()) == expected_row


def test_detects_repeat_at_end_of_long_text(documents):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 60_000)
    actual = collect_by_id(
        remove_repeats(documents([f"{long_text}<{passage}>", f"[{passage}]"]))
    )
    assert (actual[0]["removed"], actual[1]["kept"]) == ([], b"[]")


def test_partially_matching_multibyte_characters_are_not_split(documents):
    # In UTF-8, "é" shares its last byte with "ĩ" and its first byte with "è".
    actual = collect_by_id(remove_repeats(documents(["éabcdefghé", "ĩabcdefghè"]), 6))
    assert actual[1]["kept"].decode() == "ĩè"


def test_null_ids_sort_last_and_duplicate_rows_tie(frame):
    rows = [(None, "abcdefgh!"), (5, "abcdefgh?"), (5, "abcdefgh?"), (5, "12345678")]
    actual = records(remove_repeats(frame(DOCUMENT_SCHEMA, rows), 8))
    assert sorted(row["kept"] for row in actual) == [
        b"!",
        b"12345678",
        b"abcdefgh?",
        b"abcdefgh?",
    ]


def test_many_rows_with_same_id_and_text_get_same_result(frame):
    duplicate_text = generate_text(1, 80)
    unique_text = generate_text(2, 80)
    docs_df = frame(
        DOCUMENT_SCHEMA, [(None, duplicate_text)] * 3000 + [(1, unique_text)]
    )
    for keep_first, expected_text in ((True, duplicate_text), (False, "")):
        deduplicated_df = remove_repeats(docs_df, keep_first=keep_first).selectExpr(
            "string(kept) AS kept"
        )
        assert dict(deduplicated_df.groupBy("kept").count().collect()) == {
            expected_text: 3000,
            unique_text: 1,
        }
