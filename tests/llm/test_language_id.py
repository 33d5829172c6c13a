"""Tests for language identification: exact inference, held-out accuracy and code switching."""

from __future__ import annotations

from base64 import b64encode
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import collect_by_id, generate_text
from wardbook.llm import queries
from wardbook.llm.language_id import (
    TokenizedBatch,
    compute_chain_lengths,
    chain_marginals,
    forward_backward,
    identify_languages,
    train_language_model,
)

LABELLED_SCHEMA = "text string, lang string"

# Three synthetic languages, two of which share some syllables.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "tu"],
    "bb": ["ka", "sch", "ör", "ne", "ip"],
    "cc": [*"語文字"],
}


@pytest.fixture
def labelled(frame):
    rows = [
        (generate_text(i, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(20)
    ]
    return frame(
        LABELLED_SCHEMA,
        [*rows, *rows[:5], (None, "aa"), ("123", "zz"), ("ka lo", None)],
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 4, 1, 4, 3])
    scores = rng.normal(size=(3, lengths.sum()))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise([0, *lengths.cumsum()]):
        paths, positions = list(product(range(3), repeat=end - start)), np.arange(
            start, end
        )
        path_scores = [
            scores[p, positions].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        weights = np.exp(path_scores)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[path, positions] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(scores, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_chain_lengths_cover_all_words():
    assert compute_chain_lengths(np.array([0, 3, 4, 5, 9]), 4).tolist() == [
        3,
        4,
        2,
        3,
        3,
        3,
        3,
    ]


def test_classifies_held_out_documents_accurately(spark, small):
    ground_truth = collect_by_id(spark.read.parquet(f"{small}/documents.parquet"))
    results = collect_by_id(queries.document_languages(spark, small))
    held_out_ids = [i for i in ground_truth if crc32(str(i).encode()) % 3 == 1]
    assert {i for i, row in results.items() if row["held_out"]} == set(held_out_ids)
    assert (
        np.mean(
            [results[i]["lang_pred"] == ground_truth[i]["lang"] for i in held_out_ids]
        )
        >= 0.97
    )
    assert results.keys() == ground_truth.keys() and all(
        0 <= row["score"] <= 1 for row in results.values()
    )


def test_segments_code_switched_text_by_language(documents, labelled):
    segment_specs = [("aa", 30), ("bb", 12), ("cc", 6), ("aa", 40), ("bb", 25)] * 60
    segments = [
        (lang, generate_text(100 + i, n, SYLLABLES[lang]) + ". ")
        for i, (lang, n) in enumerate(segment_specs)
    ]
    model = train_language_model(labelled)
    row = collect_by_id(
        identify_languages(documents(["".join(text for _, text in segments)]), model)
    )[0]
    char_labels = [lang for lang, text in segments for _ in text]
    is_correct = [
        char_labels[i] == s["lang"]
        for s in row["segments"]
        for i in range(s["start"], s["end"])
    ]
    assert np.mean(is_correct) > 0.98 and row["n_words"] == 113 * 60
    assert row["lang_pred"] == "aa" and row["score"] == pytest.approx(
        70 / 113, abs=0.03
    )
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_only_texts_without_letters_are_undetermined(documents, labelled):
    texts = [
        None,
        "",
        " \n",
        "12 ... ½ Ⅷ 🙂",
        "\u0301",
        "ζ",
        "1SCHÖRIP",
        "\u0301mi",
        "x" * 50_000,
    ]
    results = collect_by_id(
        identify_languages(documents(texts), train_language_model(labelled))
    )
    assert [(results[i]["lang_pred"], results[i]["score"]) for i in range(5)] == [
        ("und", 0)
    ] * 5
    assert {results[i]["lang_pred"] for i in range(5, 9)} <= SYLLABLES.keys()
    assert results[6]["segments"] == [{"start": 1, "end": 8, "lang": "bb"}]


def test_model_is_independent_of_partitioning(labelled):
    dfs = labelled.repartition(1), labelled.repartition(5)
    model_a, model_b = (train_language_model(df, texts_per_language=6) for df in dfs)
    assert np.array_equal(model_a.transitions, model_b.transitions)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("1", "aa")], "und"), ([("ka", "aa")], "aa")]
)
def test_model_with_zero_or_one_language(documents, frame, rows, expected):
    model = train_language_model(frame(LABELLED_SCHEMA, rows))
    assert (
        collect_by_id(identify_languages(documents(["word"]), model))[0]["lang_pred"]
        == expected
    )


def test_long_text_marginals_match_unsplit_chain(labelled):
    model = train_language_model(labelled)
    mixed_text = " ".join(
        generate_text(i, 25, [["ka", "ne"], *SYLLABLES.values()][i % 4])
        for i in range(200)
    )
    batch = TokenizedBatch(pa.array([mixed_text, "", "ka", mixed_text[:3000]]))
    expected, _ = forward_backward(
        model.scores(batch), model.transitions, np.diff(batch.offsets)
    )
    assert np.allclose(model.marginals(batch), expected, atol=1e-4)

    # Only the first word is informative, and its evidence must propagate through the last block.
    scores = np.zeros((2, 3000))
    sticky_transitions = np.eye(2) * 12
    scores[0, 0] = 5
    expected, _ = forward_backward(scores, sticky_transitions, np.array([3000]))
    assert expected[0, -1] > 0.9
    assert np.allclose(
        chain_marginals(scores, sticky_transitions, np.array([0, 3000])),
        expected,
        atol=1e-4,
    )


def test_unknown_scripts_and_noise_have_low_familiarity(spark, small, documents):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = train_language_model(docs.filter("doc_id % 2 = 0"))
    unknown_texts = [
        "Это совсем другой язык",
        "هذه لغة أخرى تماما",
        "asdf jkl qwer uiop zxcv bnm hjkl",
    ]
    unknown_texts.append(b64encode(np.random.default_rng(0).bytes(300)).decode())
    unknown_rows = identify_languages(documents(unknown_texts), model).collect()
    assert max(row.familiarity for row in unknown_rows) < 0.3
    held_out_rows = identify_languages(docs.filter("doc_id % 2 = 1"), model).collect()
    assert np.mean([row.familiarity > 0.7 for row in held_out_rows]) > 0.95


def test_ignores_rare_labels_beyond_language_limit(labelled, frame):
    noisy_df = labelled.union(
        frame(LABELLED_SCHEMA, [("ka", f"typo {i}") for i in range(300)])
    )
    assert train_language_model(noisy_df, most_languages=3).languages == list(SYLLABLES)
