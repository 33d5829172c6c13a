"""License detection by hashing canonicalized text, using only built-in Spark functions.

Texts are canonicalized based on the SPDX matching guidelines, hashed, and joined to the digests of
known licenses. Only exact matches count, so a modified license is never mistaken for the original.

A license embedded in a longer text can span any number of lines. When a line starts with a known
license's prefix and a line ends exactly that license's length later, the *passage* between those
positions is also hashed.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from wardbook.llm.arrays import count_below, let, prefix_scan
from wardbook.llm.cluster import column, store
from wardbook.llm.license_texts import iter_license_variants
from wardbook.sources.frames import create_report_df

# Maps spelling variants to their canonical form. Replacements also apply inside words.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Each catalogue row takes about 150 bytes in a hash table, so this caps the broadcast near 30 MB.
MOST_BROADCAST_DIGESTS = 200_000

_PREFIX_BYTES = 32

# Words that start the license body after a copyright statement, possibly on the same line.
LICENSE_START_WORDS = (
    "all",
    "distributed",
    "everyone",
    "licen[cs]ed",
    "permission",
    "redistribution",
    "this",
)

# A copyright statement must include a year or the copyright symbol, which excludes phrases such as
# "the above copyright notice". The holder is limited to a few words and ends at any punctuation
# except the period after an initial, so the rest of the line is preserved.
_YEAR_PATTERN = r"(?:[\s,:-]*+[\[<{]?(?:\d{4}|year|yyyy|present)[\]>}]?)"
_COPYRIGHT_MARKER_PATTERN = rf"(?:copyright\s*+(?:\(c\)|©)|(?:copyright|\(c\)){_YEAR_PATTERN}|©){_YEAR_PATTERN}*+"
_NAME_PATTERN = rf"(?!(?:{'|'.join(LICENSE_START_WORDS)})\b)(?:\p{{L}}\.(?= )|[^\s.,;:!]++(?:[.:][^\s.,;:!]++)*+)"
_HOLDER_PATTERN = (
    rf",?(?:[ \t]++{_NAME_PATTERN}){{0,6}}+(?:, (?:inc|llc|ltd)\b)?\.?(?: <[^>\s]++>)?"
)
_COPYRIGHT_PATTERN = rf"{_COPYRIGHT_MARKER_PATTERN}{_HOLDER_PATTERN}(?:[^\p{{L}}\p{{N}}]*+all\s++rights\s++reserved)?"
_LIST_MARKER_PATTERN = (
    r"((?:\A|\n)[^\p{L}\p{N}\n(\x01-\x04]*+)(\(?(?:\d{1,2}|[a-z])[.)](?=[ \t]))"
)
_COPYRIGHT_OWNER_PATTERN = r"(copyright[^\p{L}\p{N}]+)owner"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, one row per variant: `license` (SPDX identifier) and `text`."""
    rows = [
        {"license": spdx_id, "text": text} for spdx_id, text in iter_license_variants()
    ]
    return create_report_df(spark, rows, "license string, text string")


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of `<license>.txt` files, such as the SPDX license list."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(license_id.alias("license"), col("value").alias("text"))


def canonical_forms(text: Column) -> Column:
    """Return the text's canonical forms: lowercase alphanumeric lines with normalized spelling.

    The first form strips list markers and copyright statements, including any trailing "All rights
    reserved". Detecting these depends on line wrapping, so if the text contains any, additional
    forms retain the list markers, and then the copyright statements as well.
    """

    def apply_replacement(value: Column, replacement: tuple[str, str]) -> Column:
        return replace(value, *map(lit, replacement))

    def normalize_spelling(value: Column) -> Column:
        # A single regex check lets most texts skip the per-variant replacement passes.
        normalized = reduce(apply_replacement, EQUIVALENT_SPELLINGS.items(), value)
        return when(value.rlike("|".join(EQUIVALENT_SPELLINGS)), normalized).otherwise(
            value
        )

    def build_forms(tagged_text: Column) -> Column:
        statement = r"\x01[^\x02]*+"
        list_marker = r"\x03[^\x04]*+"
        delimiter = r"[\x01-\x04]"
        patterns = (
            f"{statement}|{list_marker}|{delimiter}",
            f"{statement}|{delimiter}",
            delimiter,
        )
        distinct_forms = array_distinct(
            array(*(regexp_replace(tagged_text, p, "") for p in patterns))
        )
        has_optional_spans = tagged_text.contains("\x01") | tagged_text.contains("\x03")
        return when(has_optional_spans, distinct_forms).otherwise(array(tagged_text))

    # Delimit optional spans with control characters so the text is only cleaned once.
    lines = lower(make_valid_utf8(coalesce(text, lit(""))))
    lines = reduce(apply_replacement, ((chr(code), " ") for code in range(1, 5)), lines)
    lines = regexp_replace(lines, _COPYRIGHT_PATTERN, "\x01$0\x02")
    lines = regexp_replace(lines, _LIST_MARKER_PATTERN, "$1\x03$2\x04")
    lines = let(
        regexp_replace(lines, _COPYRIGHT_OWNER_PATTERN, "$1holder"), normalize_spelling
    )
    lines = regexp_replace(replace(lines, lit(" ")), r"[^\p{L}\p{N}\n\x01-\x04]+", "")
    return let(lines, build_forms)


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    passage_bytes: int | None = 200,
) -> DataFrame:
    """Match each document against the license `catalogue`, returning one row per input row.

    - `doc_id` and `digest`: the document ID and the SHA-256 of the full canonical text.
    - `license`: the license matching the full text, or null.
    - `licenses`: all licenses matching the full text, a whole paragraph or a whole line, sorted.
      Variants of at least `passage_bytes` canonical bytes can also match any run of whole lines.

    Null text is treated as empty, and empty text matches nothing. Null and duplicate IDs are
    preserved. The catalogue must have `license` and `text` columns; if several licenses have the
    same text, the first by name is used. The join is broadcast for up to `MOST_BROADCAST_DIGESTS`
    variants and shuffled above that. Document text is never shuffled, but each text is loaded in
    full and needs about ten times its size in memory. Other columns are ignored regardless of their
    names, and empty input gives empty output.

    Passage matching sends the prefix hash and length of each long variant to every task. Raises
    `ValueError` if there are more than `MOST_BROADCAST_DIGESTS` such pairs, unless `passage_bytes`
    is None.
    """
    catalogue = known_licenses(docs.sparkSession) if catalogue is None else catalogue
    lookup_df = catalogue.select(
        "license", explode(canonical_forms(col("text"))).alias("form")
    )
    flat_text = _flatten_lines(col("form"))
    key_columns = {
        "part": _digest(col("form")),
        "opening": _opening(flat_text, 0),
        "length": F.length(flat_text),
    }
    lookup_df = (
        lookup_df.withColumns(key_columns)
        .dropna()
        .filter(col("length") > 0)
        .groupBy(*key_columns)
    )
    lookup_df = store(lookup_df.agg(F.min("license").alias("license")), "licenses")
    lengths_by_prefix = (
        {}
        if passage_bytes is None
        else _collect_lengths_by_prefix(lookup_df, passage_bytes)
    )
    lookup_df = lookup_df.select("part", "license")
    if lookup_df.count() <= MOST_BROADCAST_DIGESTS:
        lookup_df = broadcast(lookup_df)

    forms = canonical_forms(column(text_column)).alias("forms")
    text = col("forms")[0]
    paragraphs_and_lines = concat(split(text, "\n\n+"), split(text, "\n"))
    passages = flatten(
        transform("forms", lambda form: _passage_digests(form, lengths_by_prefix))
    )
    candidates = posexplode(
        concat("forms", "passages", array_remove(paragraphs_and_lines, text))
    )
    candidates_df = (
        docs.select(column(id_column).alias("doc_id"), forms)
        .withColumns(
            {"digest": _digest(text), "wholes": size("forms"), "passages": passages}
        )
        .withColumn("last_passage", col("wholes") + size("passages") - 1)
        .select(
            "doc_id",
            "digest",
            "wholes",
            "last_passage",
            candidates.alias("place", "piece"),
        )
    )
    is_first = col("place") == 0
    join_key = (
        when(is_first, col("digest"))
        .when(col("place").between(col("wholes"), col("last_passage")), col("piece"))
        .otherwise(_digest(col("piece")))
    )
    joined_df = (
        candidates_df.withColumn("part", join_key)
        .drop("piece")
        .join(lookup_df, "part", "left")
    )

    grouped_by_doc = joined_df.filter(is_first | col("license").isNotNull()).groupBy(
        "doc_id", "digest"
    )
    result_df = grouped_by_doc.agg(
        F.min(when(col("place") < col("wholes"), col("license"))).alias("license"),
        array_sort(collect_set("license")).alias("licenses"),
        count_if(is_first).alias("rows"),
    )
    return result_df.withColumn("rows", explode(sequence(lit(1), "rows"))).drop("rows")


def _collect_lengths_by_prefix(
    lookup_df: DataFrame, min_bytes: int
) -> dict[int, list[int]]:
    long_variants_df = lookup_df.filter(
        col("length") >= max(min_bytes, _PREFIX_BYTES)
    ).select("opening", "length")
    if long_variants_df.distinct().count() > MOST_BROADCAST_DIGESTS:
        raise ValueError(
            "the catalogue has too many long wordings; pass passage_bytes=None"
        )
    return dict(
        long_variants_df.groupBy("opening").agg(collect_set("length")).collect()
    )


def _passage_digests(form: Column, lengths_by_prefix: dict[int, list[int]]) -> Column:
    """Return the digest of each run of lines whose prefix hash and length match a known variant."""
    length_lookup = from_json(
        lit(json.dumps(lengths_by_prefix)), "map<string, array<int>>"
    )

    def hash_passages(flat_text: Column, line_ends: Column) -> Column:
        def hash_passages_at(start: Column) -> Column:
            def ends_at_line_boundary(length: Column) -> Column:
                return (
                    get(line_ends, count_below(line_ends, start + length))
                    == start + length
                )

            lengths = F.filter(
                length_lookup[_opening(flat_text, start).cast("string")],
                ends_at_line_boundary,
            )
            return transform(
                lengths,
                lambda length: sha2(substring(flat_text, start + 1, length), 256),
            )

        starts = F.filter(
            array_prepend(line_ends, 0),
            lambda offset: _opening(flat_text, offset).isin(*lengths_by_prefix),
        )
        return flatten(transform(array_distinct(starts), hash_passages_at))

    line_ends = prefix_scan(
        transform(split(form, "\n"), lambda line: octet_length(line))
    )
    return let(
        _flatten_lines(form),
        lambda flat_text: let(
            line_ends, lambda offsets: hash_passages(flat_text, offsets)
        ),
    )


def _flatten_lines(lines: Column) -> Column:
    return replace(lines, lit("\n")).cast("binary")


def _opening(flat_text: Column, start: Column | int) -> Column:
    return xxhash64(substring(flat_text, start + 1, _PREFIX_BYTES))


def _digest(lines: Column) -> Column:
    return sha2(_flatten_lines(lines), 256)
