"""Tests for cross-tokenizer alignment, using both libraries on unchunked texts as the reference."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import cache, reduce
from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows, records
from tests.llm.conftest import EDGE_CASE_TEXTS, collect_by_id, generate_text
from wardbook.llm import alignment, queries
from wardbook.llm.alignment import Fragment, align_tokens, compose

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(b): b for b in PRINTABLE_BYTES} | {
    chr(256 + i): b for i, b in enumerate(NON_PRINTABLE_BYTES)
}


def paths() -> tuple[str, str]:
    return (
        queries.default_tokenizer(queries.BYTE_TOKENIZER),
        queries.default_tokenizer(),
    )


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    tokenizer_a = Tokenizer.from_file(paths()[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths()[1])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, tokenizer_b


def plain_groups(text: str | None) -> list[dict]:
    if not text:
        return []
    tokenizer_a, tokenizer_b = libraries()
    a_ids = tokenizer_a.encode(" " + text, add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, tokenizer_a.id_to_token(i))) for i in a_ids]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_ends, b_ends = (
        {end: i for i, end in enumerate(accumulate(map(len, tokens), initial=0))}
        for tokens in (a_bytes, b_bytes)
    )
    spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
    return [
        {"a": a_ids[a_ends[s] : a_ends[e]], "b": b_ids[b_ends[s] : b_ends[e]]}
        for s, e in spans
    ]


def reference_alignment_stats(texts: dict[int, str | None]) -> list[tuple]:
    groups = {doc_id: plain_groups(text) for doc_id, text in texts.items()}
    links = {
        doc_id: [(g["a"][-1], g["b"][-1]) for g in doc_groups]
        for doc_id, doc_groups in groups.items()
    }
    counts = Counter(link for doc_links in links.values() for link in doc_links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)

    def build_row(doc_id: int) -> tuple:
        doc_groups = groups[doc_id]
        serialized = ";".join(
            "|".join(",".join(map(str, g[side])) for side in "ab") for g in doc_groups
        )
        return (
            doc_id,
            *(sum(len(g[side]) for g in doc_groups) for side in "ab"),
            len(doc_groups),
            len(links[doc_id]),
            sum(counts[link] == max_counts[link[1]] for link in links[doc_id]),
            sum(counts[link] for link in links[doc_id]),
            serialized and sha256(serialized.encode()).hexdigest(),
        )

    return list(map(build_row, texts))


def test_query_matches_reference_on_corpus_with_edge_cases(spark, small, tmp_path):
    corpus_texts = pq.read_table(f"{small}/documents.parquet")["text"].to_pylist()
    texts = dict(
        enumerate(
            [
                *corpus_texts,
                *EDGE_CASE_TEXTS * 2,
                generate_text(1, 120_000),
                "文" * 40_000,
            ]
        )
    )
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    assert_rows(
        queries.token_alignments(spark, str(tmp_path)), reference_alignment_stats(texts)
    )


@pytest.mark.parametrize(("chunk_bytes", "fan_in"), [(1, 16), (37, 4)])
def test_deep_merge_tree_over_small_chunks_matches_reference(
    documents, chunk_bytes, fan_in
):
    # The last text does not round-trip, and only one of its many chunks can detect that.
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 200),
        f"{generate_text(3, 50)} ▁ {generate_text(4, 50)}",
    ]
    aligned_df = align_tokens(
        documents(texts), *paths(), chunk_bytes=chunk_bytes, fan_in=fan_in
    )
    results = collect_by_id(alignment.unpack_groups(aligned_df))
    assert [results[i]["token_groups"] for i in sorted(results)] == list(
        map(plain_groups, texts)
    )


@cache
def aligner() -> alignment._Aligner:
    return alignment._Aligner(*map(alignment._Vocabulary, paths()), cache_bytes=1000)


@settings(deadline=None, max_examples=200)
@given(st.text("ab e'\n é文😀1.", min_size=1, max_size=40), st.data())
def test_fragment_composition_is_associative_for_any_split(text, data):
    context = f" {text}".encode()
    split_points = data.draw(
        st.lists(st.integers(0, len(context)), min_size=2, max_size=6)
    )
    boundaries = [0, *sorted(split_points), len(context)]
    full_fragment, *parts = aligner().fragments(
        pa.array([context] * len(boundaries)),
        [0, *boundaries[:-1]],
        [len(context), *boundaries[1:]],
    )
    assert reduce(compose, parts, Fragment()) == full_fragment
    assert (
        reduce(lambda right, left: compose(left, right), reversed(parts), Fragment())
        == full_fragment
    )
    closed_groups = alignment._AlignmentGroups(
        pa.array([full_fragment.prefix + full_fragment.closed])
    ).nested()
    assert (closed_groups.to_pylist(), full_fragment.suffix) == (
        [plain_groups(text)],
        b"",
    )


def test_counts_duplicate_rows_and_preserves_conflicting_columns(frame):
    rows = [(None, "one two three", "mine", "mine")] * 2
    docs = frame("doc_id long, text string, alignment string, n_a string", rows)
    results = records(
        alignment.add_link_stats(align_tokens(docs, *paths(), chunk_bytes=5))
    )
    columns = "alignment_in", "n_a_in", "n_a", "count_sum"
    assert [tuple(map(row.get, columns)) for row in results] == [
        ("mine", "mine", 3, 6)
    ] * 2


def test_rejects_tokenizer_that_modifies_text(documents, tokenizers):
    with pytest.raises(ValueError, match="changes the text"):
        align_tokens(
            documents(["a"]), os.path.join(tokenizers, "word_bpe_49k.json"), paths()[1]
        )
