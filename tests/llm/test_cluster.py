"""Tests for shared operator utilities: column conflicts, concurrent writes and worker memory."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import records
from wardbook.llm import cluster
from wardbook.llm.decontamination import decontaminate
from wardbook.llm.language_id import identify_languages, train_language_model
from wardbook.llm.queries import default_tokenizer
from wardbook.llm.repeats import remove_repeats
from wardbook.llm.sentence_pieces import decode_pieces, encode_pieces
from wardbook.llm.token_counts import count_tokens
from wardbook.llm.url_filter import filter_urls

OPERATORS = {
    "count": lambda docs: count_tokens(docs, default_tokenizer()),
    "encode": lambda docs: encode_pieces(docs, default_tokenizer()),
    "decode": lambda docs: decode_pieces(docs, default_tokenizer(), "ids"),
    "repeats": remove_repeats,
    "benchmark": lambda docs: decontaminate(
        docs, docs, shard_bytes=5, broadcast_bytes=1
    ),
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
    "urls": filter_urls,
}


def check_clashes(frame, name) -> None:
    schema = "doc_id long, item_id long, text string, lang string, url string, ids array<int>"
    docs = frame(
        schema, [(i, i, f"some words {i}", "en", "http://a/b", [500]) for i in (1, 2)]
    )
    baseline = records(OPERATORS[name](docs).orderBy("doc_id"))
    added_cols = baseline[0].keys() - docs.columns
    conflicting_df = docs.withColumns(dict.fromkeys(added_cols, lit("mine")))
    renamed_values = {f"{column}_in": "mine" for column in added_cols}
    assert records(OPERATORS[name](conflicting_df).orderBy("doc_id")) == [
        row | renamed_values for row in baseline
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_conflicting_input_columns(frame, name, side_by_side):
    side_by_side(partial(check_clashes, frame))


def test_conflict_renaming_is_case_insensitive_and_skips_existing_names(frame):
    conflicting_df = frame("Score int, score_in int, `a.b` int")
    assert cluster.rename_conflicting_columns(conflicting_df, ["score"]).columns == [
        "Score_in_in",
        "score_in",
        "a.b",
    ]


def test_last_concurrent_writer_restores_shuffle_cleanup_conf(spark):
    (conf_key,) = cluster.SHUFFLE_CLEANUP_CONF
    first, second = (cluster._materialization_conf(spark) for _ in range(2))
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(conf_key) == "false"


def resident_bytes(pid: int) -> int:
    pages = Path(f"/proc/{pid}/statm").read_text().split()[1]
    return int(pages) * os.sysconf("SC_PAGE_SIZE")


@pytest.mark.parametrize("streamed", [False, True])
def test_idle_worker_releases_most_freed_memory(frame, streamed):
    def allocate_and_measure(_) -> list:
        blocks = [pa.repeat(1, 2**17) for _ in range(200)]
        return [
            [os.getpid()],
            [resident_bytes(os.getpid())],
            [sum(b.nbytes for b in blocks)],
        ]

    input_df = frame("text string", [("a",)]).coalesce(1)
    schema = "worker int, busy long, freed long"
    if streamed:
        metrics_df = cluster.map_batches(
            input_df, partial(map, allocate_and_measure), schema
        )
    else:
        metrics_df = cluster.add_columns(
            input_df, allocate_and_measure, [col("text")], schema
        )
    (metrics,) = metrics_df.collect()
    assert resident_bytes(metrics.worker) < metrics.busy - 0.75 * metrics.freed
