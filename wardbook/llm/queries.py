"""Queries that run each operator with production settings on a full table in a corpus folder.

The folder contains `documents`, `benchmark`, `pages` and `embeddings` as `<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    when,
)

from wardbook.llm.alignment import align_tokens, add_link_stats
from wardbook.llm.cluster import store
from wardbook.llm.decontamination import decontaminate
from wardbook.llm.hard_negatives import mine_hard_negatives
from wardbook.llm.language_id import identify_languages, train_language_model
from wardbook.llm.licenses import scan_licenses
from wardbook.llm.neighbours import VectorIndex
from wardbook.llm.repeats import remove_repeats
from wardbook.llm.sentence_pieces import encode_pieces
from wardbook.llm.simhash import simhash_groups
from wardbook.llm.token_counts import count_tokens
from wardbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    ExplicitRule,
    filter_urls,
    mine_rules,
    match_explicit_rule,
)
from wardbook.llm.warc import read_warc, write_warc
from wardbook.sources.scratch import new_scratch_path

TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
REPEAT_BYTES = 200
BENCHMARK_WINDOW_WORDS = 10
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
QUERY_ID_STEP, NEIGHBOURS = 20, 20
REVISIT_THRESHOLD_BYTES = 1000
ANCHOR_ID_STEP = 100
RELABEL_ID_STEP = 7
LABELS = 10

URL_RULES = (
    ExplicitRule(ALLOW, "com", "/"),
    ExplicitRule(BLOCK, "example.com", "/en/"),
    ExplicitRule(ALLOW, "www.example.com", "/en/"),
    ExplicitRule(BLOCK, "net", "/es/"),
    ExplicitRule(BLOCK, "net", "/fr/"),
)


def default_tokenizer(name: str = TOKENIZER) -> str:
    """Return the path of a production tokenizer model under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs_df, tokenizer or default_tokenizer()).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate passages, including first occurrences, and summarise each document."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    deduplicated_df = remove_repeats(
        docs_df, REPEAT_BYTES, keep_first=False, whole_characters=False
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items match."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate(docs_df, benchmark_df, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 3
    docs_df = docs_df.withColumn("held_out", fold == 1)
    model = train_language_model(docs_df.filter(~col("held_out")))
    predictions_df = identify_languages(docs_df, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "segments")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to rules mined from their verdicts.

    Pages that match an explicit rule serve as labelled data, so the mined rules generalise the
    explicit policy to the pages it does not cover.
    """
    pages_df = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    is_blocked = match_explicit_rule(col("url"), URL_RULES)["verdict"] == BLOCK
    verdicts_df = filter_urls(
        pages_df, URL_RULES, mine_rules(pages_df.withColumn("blocked", is_blocked))
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to its text."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    encoded_df = encode_pieces(docs_df, model or default_tokenizer())
    return encoded_df.select("doc_id", "n_tokens", "round_trip", "token_ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    groups_df = simhash_groups(docs_df, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licences that match a whole document or one of its paragraphs or lines."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    vectors_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return VectorIndex(vectors_df).search(queries_df, NEIGHBOURS)


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and return the record metadata."""
    output = output or new_scratch_path(spark, "warc")
    pages_df = spark.read.parquet(f"{folder}/pages.parquet")
    write_warc(pages_df, output, revisit_bytes=REVISIT_THRESHOLD_BYTES)
    records_df = read_warc(spark, output, payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def training_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Mine hard negatives for each embedding whose id is a multiple of 100.

    Every seventh id is reassigned to the next label, so that some negatives lie among the positives.
    """
    vec_id = col("vec_id")
    label = col("label").cast("bigint")
    label = when(vec_id % RELABEL_ID_STEP == 0, (label + 1) % LABELS).otherwise(label)
    vectors_df = spark.read.parquet(f"{folder}/embeddings.parquet").withColumn(
        "label", label
    )
    return mine_hard_negatives(vectors_df, is_anchor=vec_id % ANCHOR_ID_STEP == 0)


def token_alignments(
    spark: SparkSession, folder: str, a: str | None = None, b: str | None = None
) -> DataFrame:
    """Summarise the alignment between each document's byte-level and SentencePiece tokens."""
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    tokenizers = a or default_tokenizer(BYTE_TOKENIZER), b or default_tokenizer()
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    stats_df = add_link_stats(
        align_tokens(docs_df, *tokenizers, keep_text=False)
    ).select(
        *("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
        digest.alias("groups_sha256"),
    )
    return store(stats_df, "alignments")
