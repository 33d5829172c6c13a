"""Tests for benchmark decontamination, using a brute-force sliding-window search as reference."""

from __future__ import annotations

import pickle
import random
import re
from collections import defaultdict
from hashlib import sha256
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import udf

from tests.compare import assert_matches_sql, assert_rows, records
from tests.llm.conftest import EDGE_CASE_TEXTS, collect_by_id, generate_text
from wardbook.llm import queries, queries_sql
from wardbook.llm.automaton import UNKNOWN_WORD_ID, SuffixAutomaton
from wardbook.llm.cluster import SHUFFLE_CLEANUP_CONF
from wardbook.llm.decontamination import decontaminate

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_decontaminate(
    text: str | None, items: list, max_words: int, coverage: float
) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        width = min(max_words, ceil(coverage * len(item_words)))
        windows = [
            item_words[i : i + width] for i in range(len(item_words) - width + 1)
        ]
        for start in (i for i in range(len(words)) if words[i : i + width] in windows):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    remaining_words = [word for i, word in enumerate(words) if i not in hit_positions]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        remaining_words,
    )


@pytest.mark.parametrize(
    ("max_words", "coverage", "sizes"),
    [
        (10, 1.0, {}),
        (6, 0.5, {}),
        (7, 1.0, {"shard_bytes": 200}),
        (5, 1.0, {"shard_bytes": 200, "broadcast_bytes": 1}),
    ],
)
def test_decontaminate_matches_brute_force(
    documents, frame, max_words, coverage, sizes
):
    rng = random.Random(max_words)

    def make_random_text(num_words: int, vocabulary: list[str]) -> str:
        return "".join(
            rng.choice(vocabulary) + rng.choice(" ,\n_") for _ in range(num_words)
        )

    items = [
        (i, make_random_text(rng.randint(4, 16), ["a", "B", "é"])) for i in range(25)
    ]
    items += [(30, None), (31, "?!"), (None, "x1 É"), (3, "zero byte")]
    items += [(32, items[0][1]), (33, "far")]
    texts = [
        make_random_text(rng.randint(0, 80), [*"aAbbé"] * 6 + ["É", "x1", "zz"])
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, *(f"zz {text} zz" for _, text in items)]
    docs = documents(texts)
    benchmark_df = frame(ITEM_SCHEMA, items)
    cleaned_df = decontaminate(docs, benchmark_df, max_words, coverage, **sizes)
    for i, row in collect_by_id(cleaned_df).items():
        actual = (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            tokenize_words(row["kept"]),
        )
        assert actual == reference_decontaminate(texts[i], items, max_words, coverage)


def test_removes_passage_at_end_of_long_text(documents, frame):
    item = "What is the Capital of Freedonia"
    long_text = generate_text(1, 100_000)
    docs = documents(
        [
            f"{long_text}. WHAT is, the capital\nof freedonia? End",
            "what is the capital of",
        ]
    )
    results = collect_by_id(decontaminate(docs, frame(ITEM_SCHEMA, [(7, item)])))
    assert (results[0]["kept"], results[0]["item_ids"]) == (
        f"{long_text}. ? End",
        ["7"],
    )
    assert (results[1]["kept"], results[1]["removed"]) == ("what is the capital of", [])


def test_windows_do_not_cross_document_boundaries(frame):
    docs = frame("doc_id int, text string", [(0, "one two"), (1, "three")]).coalesce(1)
    results = collect_by_id(
        decontaminate(docs, frame(ITEM_SCHEMA, [(1, "one two three")]))
    )
    assert [row["n_hit"] for row in results.values()] == [0, 0]


def test_empty_benchmark_removes_nothing(documents, frame):
    assert (
        collect_by_id(decontaminate(documents(["a b"]), frame(ITEM_SCHEMA)))[0]["kept"]
        == "a b"
    )


def test_query_matches_sql(spark, small):
    overlap_df = queries.benchmark_overlap(spark, small)
    assert_matches_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP, small)


def test_query_matches_python_reference(spark, small):
    item_ids_by_window = defaultdict(set)
    expected = []
    for item in records(spark.read.parquet(f"{small}/benchmark.parquet")):
        if words := tokenize_words(item["text"]):
            for start in range(max(len(words) - 9, 1)):
                item_ids_by_window[tuple(words[start : start + 10])].add(
                    str(item["item_id"])
                )
    widths = set(map(len, item_ids_by_window))
    for doc in records(spark.read.parquet(f"{small}/documents.parquet")):
        words = tokenize_words(doc["text"])
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, small), expected)


def test_no_items_are_lost_with_shuffle_cleanup_enabled(frame, documents, configure):
    configure(SHUFFLE_CLEANUP_CONF)
    benchmark_df = frame(
        "item_id bigint, text string", [(1, "two words"), (2, "three more words")]
    )
    docs = documents(["just two words", "and three more words here"])
    results = collect_by_id(decontaminate(docs, benchmark_df.repartition(2)))
    assert [results[i]["item_ids"] for i in (0, 1)] == [["1"], ["2"]]


def test_corpus_is_scanned_once_for_multiple_shards(spark, frame):
    items = [(i, generate_text(i, 12)) for i in range(40)]
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def read_and_count(index):
        read_count.add(1)
        return items[index][1]

    docs = spark.range(len(items)).withColumn(
        "text", read_and_count.asNondeterministic()("id")
    )
    results = collect_by_id(
        decontaminate(docs, frame(ITEM_SCHEMA, items), shard_bytes=500), "id"
    )
    assert {i: row["item_ids"] for i, row in results.items()} == {
        i: [str(i)] for i, _ in items
    }
    assert read_count.value == len(items)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.randoms(use_true_random=True), st.integers(1, 4), st.sampled_from([3, 12, 90])
)
def test_automaton_finds_all_windows_across_lanes(rng, vocab_size, max_item_length):
    items = [
        rng.choices(range(vocab_size), k=rng.randint(1, max_item_length))
        for _ in range(5)
    ]
    items.append(list(range(vocab_size)))
    widths = [rng.randint(1, len(item)) for item in items]
    segments = [*items, *(item[1:] for item in items), [UNKNOWN_WORD_ID]]
    words = [
        word
        for segment in rng.choices(segments, k=rng.randint(0, 12))
        for word in segment
    ]
    expected = set()
    for item_index, (item, width) in enumerate(zip(items, widths)):
        windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)}
        starts = (
            i for i in range(len(words)) if tuple(words[i : i + width]) in windows
        )
        expected.update((start + width - 1, width, item_index) for start in starts)

    automaton = SuffixAutomaton(items, widths)
    end_positions, windows = automaton.occurrences(np.array(words, np.int32))
    counts = automaton.holder_counts(windows)
    match_ends = np.repeat(end_positions, counts)
    match_widths = np.repeat(automaton.widths[windows], counts)
    assert sorted(zip(match_ends, match_widths, automaton.holders(windows))) == sorted(
        expected
    )


def test_pickled_automaton_uses_under_100_bytes_per_word():
    words = np.random.default_rng(0).permutation(np.arange(20_000) % 300)
    automaton = SuffixAutomaton(words.reshape(-1, 50).tolist(), [10] * 400)
    assert len(pickle.dumps(automaton)) < 100 * len(words)
