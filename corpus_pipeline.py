"""Five-stage pipeline from raw documents to token ids. Each stage consumes the previous output.

A stage takes the Spark session, the documents and the corpus directory. All stages except the last
preserve the input columns, regardless of their names. Every stage processes texts of any length
without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from wardbook.llm import queries
from wardbook.llm.cluster import column, store
from wardbook.llm.decontamination import decontaminate
from wardbook.llm.language_id import identify_languages, train_language_model
from wardbook.llm.repeats import remove_repeats
from wardbook.llm.sentence_pieces import encode_pieces
from wardbook.llm.simhash import drop_near_duplicates

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SHARE = 0.5

# Minimum familiarity score for a document to count as written in a known language.
MIN_FAMILIARITY = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not predominantly in one known language.

    The model is trained on the input's `lang` column. If it learns no languages, only documents
    without letters (including null and empty texts) are dropped. Duplicate rows are either all kept
    or all dropped.
    """
    model = train_language_model(docs)
    is_known = (col("score") >= MIN_LANGUAGE_SHARE) & (
        col("familiarity") >= MIN_FAMILIARITY
    )
    scored_df = identify_languages(_packed(docs), model)
    return _unpack_documents(
        scored_df.filter(is_known if model.languages else col("n_words") > 0), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts count as duplicates of each other. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long passage.

    Documents left without words are dropped. Null and empty texts pass through unchanged.
    """
    return _apply_cleaned_text(
        remove_repeats(_packed(docs), queries.REPEAT_BYTES), docs
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap with the benchmark in `sf_dir`.

    Documents left without words are dropped. Null and empty texts pass through unchanged, and
    duplicate rows are cleaned identically.
    """
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _apply_cleaned_text(
        decontaminate(_packed(docs), benchmark_df, queries.BENCHMARK_WINDOW_WORDS), docs
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text).

    All rows are preserved, and null or empty texts have no tokens. Input columns that conflict with
    these names are renamed with the suffix `_in`.
    """
    return encode_pieces(docs, queries.default_tokenizer())


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `sf_dir`, materializing each stage as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting non-text columns in a struct to avoid name collisions."""
    passthrough_cols = [column(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(*passthrough_cols).alias("others"))


def _unpack_documents(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    output_cols = (
        col("text") if name == "text" else col("others")[name] for name in docs.columns
    )
    return packed_df.select(*output_cols).toDF(*docs.columns)


def _apply_cleaned_text(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Replace `text` with the operator's `kept` column and update `n_chars` to match."""
    has_removals = size("removed") > 0
    cleaned_text = col("kept").cast("string")
    updates = {"text": when(has_removals, cleaned_text).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        length = F.length(cleaned_text).cast(docs.schema["n_chars"].dataType)
        length = when(has_removals, length).otherwise(col("others.n_chars"))
        updates["others"] = col("others").withField("n_chars", length)
    return _unpack_documents(
        cleaned_df.filter(
            ~has_removals | cleaned_text.rlike(r"[\p{L}\p{N}]")
        ).withColumns(updates),
        docs,
    )
