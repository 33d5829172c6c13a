"""Tests for token counts and SentencePiece IDs, validated against the reference tokenizer libraries."""

from __future__ import annotations

import os
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.conftest import EDGE_CASE_TEXTS, collect_by_id, generate_text
from wardbook.llm import queries, sentence_pieces
from wardbook.llm.buffers import to_byte_buffers
from wardbook.llm.sentence_pieces import (
    WORD_BOUNDARY_MARKER,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from wardbook.llm.token_counts import TokenCountTable, count_tokens


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(3)
    fragments = [
        *"   \n\t\r;.'1é文▁\u00a0\u2003",
        "the",
        "ing",
        "s",
        "A",
        "🙂",
        "'ll",
        "\u0301",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(count)]


TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_random_texts(400),
    generate_text(1, 300),
    generate_text(1, 300),
    generate_text(2, 30_000),
]


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def model(piece_model):
    return PieceModel(Path(piece_model).read_bytes())


@pytest.mark.parametrize("tiers", [{}, {"table_entries": 0, "cache_entries": 5}])
def test_counts_match_sentencepiece_for_every_cache_tier(
    documents, piece_model, library, tiers
):
    actual = collect_by_id(count_tokens(documents(TEXTS), piece_model, **tiers))
    expected = [len(library.encode(text or "")) for text in TEXTS]
    assert [actual[i]["n_tokens"] for i in range(len(TEXTS))] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_match_huggingface_tokenizers(documents, tokenizers, name):
    path = os.path.join(tokenizers, name)
    actual = collect_by_id(count_tokens(documents(TEXTS), path))
    tokenizer = Tokenizer.from_file(path)
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]
    assert [actual[i]["n_tokens"] for i in range(len(TEXTS))] == expected


@given(
    st.sets(st.binary(min_size=1, max_size=15)),
    st.lists(st.binary(min_size=1, max_size=20)),
)
@settings(deadline=None)
def test_token_count_table_matches_only_exact_keys(keys, other_keys):
    token_counts = {key: 1 + i % 9 for i, key in enumerate(keys)}
    table = TokenCountTable(
        pa.array(token_counts.keys(), pa.binary()), list(token_counts.values())
    )
    lookup_keys = [*keys, *other_keys, *(key + b"\0" for key in keys)]
    actual = table.lookup(*to_byte_buffers(pa.array(lookup_keys, pa.binary())))
    assert actual.tolist() == [token_counts.get(key, -1) for key in lookup_keys]


def test_counting_and_encoding_do_not_shuffle(spark, small):
    for query in (queries.token_counts, queries.piece_ids):
        assert (
            "Exchange"
            not in query(spark, small)._jdf.queryExecution().executedPlan().toString()
        )


def test_token_counts_and_piece_ids_queries_match_sentencepiece(spark, small, library):
    counts = collect_by_id(queries.token_counts(spark, small))
    ids = collect_by_id(queries.piece_ids(spark, small))
    for doc_id, row in collect_by_id(
        spark.read.parquet(f"{small}/documents.parquet")
    ).items():
        expected_ids = library.encode(row["text"])
        expected_row = [
            doc_id,
            len(row["text"].encode()),
            len(expected_ids),
            len(expected_ids) > 4096,
        ]
        assert list(counts[doc_id].values()) == expected_row
        assert ids[doc_id]["token_ids"] == expected_ids and ids[doc_id]["round_trip"]


def test_token_ids_match_sentencepiece_and_round_trip(documents, piece_model, library):
    actual = collect_by_id(
        decode_pieces(encode_pieces(documents(TEXTS), piece_model), piece_model)
    )
    for i, text in enumerate(text or "" for text in TEXTS):
        assert actual[i]["token_ids"] == library.encode(text)
        assert actual[i]["n_tokens"] == len(actual[i]["token_ids"])
        assert actual[i]["decoded"] == text.replace(WORD_BOUNDARY_MARKER, " ")
        assert actual[i]["round_trip"] == (WORD_BOUNDARY_MARKER not in text)


@given(
    st.lists(st.text("aeinrst.=é\n", min_size=1, max_size=30), max_size=30),
    st.integers(0, 40),
)
@settings(deadline=None)
def test_shared_prefixes_do_not_change_segmentation(model, library, words, num_spaces):
    words = sorted(words)
    actual = model.segment(
        WORD_BOUNDARY_MARKER * (num_spaces + 1) + word for word in words
    )
    assert list(actual) == [library.encode(" " * num_spaces + word) for word in words]


def test_unigram_model_selects_highest_scoring_segmentation(piece_model):
    # Appending a second trainer spec overrides the model type without changing pieces or scores.
    model = PieceModel(Path(piece_model).read_bytes() + b"\x12\x02\x18\x01")
    words = sorted(
        set(generate_text(5, 500, ["in", "ter", "na", "tion", "al", "s"]).split())
    )
    assert list(
        model.segment(WORD_BOUNDARY_MARKER + word for word in words)
    ) == model.library.encode(words)


def test_decode_handles_special_null_and_out_of_range_ids(frame, piece_model, library):
    id_lists = [[], [1, 264, 2], [1, 2], [0, 264], [35, 264], [229, 153, 264]]
    id_lists += [[259, 264], [264, 1, 264]]
    rows = list(enumerate([*id_lists, None, [None, 264, -1, 10**6]]))
    actual = collect_by_id(
        decode_pieces(frame("doc_id int, token_ids array<int>", rows), piece_model)
    )
    expected = [*map(library.decode, id_lists), None, library.decode([0, 264, 0, 0])]
    assert [actual[i]["decoded"] for i in range(len(rows))] == expected


def test_codec_peak_memory_is_bounded_for_many_distinct_words(piece_model, library):
    texts = [
        " ".join(map(str, range(n, n + 100))) for n in range(10**6, 10**6 + 60_000, 100)
    ]
    codec = sentence_pieces._SentencePieceCodec(piece_model)
    text_array = pa.array(texts, pa.large_binary())
    codec.decode(codec.encode(text_array[:1]))
    tracemalloc.start()
    try:
        ids = codec.encode(text_array)
        decoded, (_, peak_bytes) = codec.decode(ids), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids.to_pylist() == library.encode(texts) and decoded == text_array
    assert peak_bytes < 8 * text_array.nbytes


def test_small_slices_and_full_cache_do_not_change_token_ids(
    piece_model, library, monkeypatch
):
    for limit_name in ("_SLICE_BYTES", "_SLICE_WORDS", "_SLICE_IDS", "_MEMO_ENTRIES"):
        monkeypatch.setattr(sentence_pieces, limit_name, 7)
    codec = sentence_pieces._SentencePieceCodec(piece_model)
    for texts in (
        [""],
        ["", ""],
        [*EDGE_CASE_TEXTS[1:], *generate_random_texts(100), generate_text(1, 300), ""],
    ):
        ids = codec.encode(pa.array(texts, pa.large_binary()))
        assert ids.to_pylist() == library.encode(texts)
        assert codec.decode(ids).to_pylist() == [
            t.replace(WORD_BOUNDARY_MARKER, " ").encode() for t in texts
        ]
