"""Tests for the corpus pipeline on synthetic cases, and for every query on edge-case and empty tables."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.conftest import EDGE_CASE_TEXTS, collect_by_id, generate_text
from wardbook.llm import queries

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Added to every table to check for collisions with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    *("score", "kept", "removed", "n_words", "row_id", "size", "fingerprint", "others"),
    *("bytes", "host", "rank", "id", "a.b"),
]

QUERY_INPUT_TABLES = {
    queries.token_counts: "documents",
    queries.repeated_passages: "documents",
    queries.benchmark_overlap: "documents",
    queries.document_languages: "documents",
    queries.piece_ids: "documents",
    queries.near_duplicate_groups: "documents",
    queries.document_licenses: "documents",
    queries.token_alignments: "documents",
    queries.url_verdicts: "pages",
    queries.archived_pages: "pages",
    queries.nearest_embeddings: None,
    queries.training_triples: None,
    corpus_pipeline.run: None,
}

IDS = [*range(len(EDGE_CASE_TEXTS) - 2), None, 3]
EDGE_CASE_TABLES = {
    "documents": [
        (i, text, text and "en", None, None) for i, text in zip(IDS, EDGE_CASE_TEXTS)
    ]
    * 2,
    "benchmark": [(None, "one"), (1, None), (1, "far"), (1, "far")],
    "pages": [(i, text, text) for i, text in zip(IDS, EDGE_CASE_TEXTS)] * 2,
    "labels": [(i, None, 1) for i in IDS] + [(3, None, None)],
    "embeddings": [
        *[(0, [1.0], 0), (0, [1.0], 0), (None, [2.0], 1), (1, None, 1)],
        *[(2, [1.0, 1.0], 1), (3, [0.5], 2), (4, [0.5], None)],
    ],
}


def write_corpus(folder, tables: dict) -> str:
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["mine"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpora(spark, tmp_path_factory) -> dict[str, str]:
    tables_by_kind = {"odd": EDGE_CASE_TABLES, "empty": {}}
    return {
        kind: write_corpus(tmp_path_factory.mktemp(kind), tables_by_kind[kind])
        for kind in tables_by_kind
    }


def check_query(spark, corpora, query, kind) -> None:
    row_count = query(spark, corpora[kind]).toArrow().num_rows
    if kind == "empty":
        assert row_count == 0
    else:
        assert (
            row_count == len(EDGE_CASE_TABLES[QUERY_INPUT_TABLES[query]])
            if QUERY_INPUT_TABLES[query]
            else row_count > 0
        )


@pytest.mark.parametrize("kind", ["odd", "empty"])
@pytest.mark.parametrize("query", QUERY_INPUT_TABLES)
def test_queries_return_expected_row_counts(spark, corpora, query, kind, side_by_side):
    side_by_side(partial(check_query, spark, corpora))


def check_stage(spark, folder, stage) -> None:
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert result_df.columns == docs_df.columns or stage is corpus_pipeline.tokenize
    assert {
        row[name] for row in result_df.collect() for name in CONFLICTING_COLUMNS
    } == {"mine"}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES).values())
def test_each_stage_preserves_input_columns_on_edge_cases(
    spark, corpora, stage, side_by_side
):
    side_by_side(partial(check_stage, spark, corpora["odd"]))


def test_pipeline_removes_dirty_content_and_keeps_clean_documents(
    spark, tmp_path, piece_model
):
    clean_texts = [generate_text(i, 900) for i in range(12)]
    passage = generate_text(50, 55)
    benchmark_item = generate_text(51, 15)
    dirty_cases = {
        "1234 !!!": None,
        clean_texts[0]: None,
        clean_texts[1].replace(" ", "  ") + " end": None,
        f"{generate_text(60, 80)}.{passage}!": f"{generate_text(60, 80)}.{passage}!",
        f"{generate_text(61, 80)},{passage}?": f"{generate_text(61, 80)},?",
        f"{generate_text(62, 80)} ({benchmark_item})": f"{generate_text(62, 80)} ()",
        f"{benchmark_item}.": None,
    }
    rows = [
        (i, text, "xx", "web", len(text))
        for i, text in enumerate([*clean_texts, *dirty_cases])
    ]
    folder = write_corpus(
        tmp_path, {"documents": rows, "benchmark": [(1, benchmark_item)]}
    )
    actual = collect_by_id(corpus_pipeline.run(spark, folder))

    expected = {
        i: text for i, text in enumerate([*clean_texts, *dirty_cases.values()]) if text
    }
    assert {i: row["text"] for i, row in actual.items()} == expected
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    for row in actual.values():
        assert (row["n_chars"], row["token_ids"]) == (
            len(row["text"]),
            tokenizer.encode(row["text"]),
        )
