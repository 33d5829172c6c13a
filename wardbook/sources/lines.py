"""Line-level access to the CSV files of one batch: ordering, headers and fingerprinting.

Spark divides the files into *splits* and numbers the lines within each. An initial scan aggregates
each split into one summary row, and anything that depends on global line order is derived from those
rows. There are only as many of them as the file splits Spark already lists to plan a scan.
"""

from __future__ import annotations

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, lru_cache, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from wardbook.errors import MalformedFileError
from wardbook.functions.values import numeric_array_literal
from wardbook.sources.files import Location
from wardbook.sources.frames import create_empty_df

# The contents of a quoted field. A quote anywhere else in a field is a literal character.
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'

_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)

_COLUMN_NAME_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,\r\n]*+'
_HEADER_PATTERN = re.compile(
    rf"[\r\n]*+({_COLUMN_NAME_PATTERN}(?:,{_COLUMN_NAME_PATTERN})*+)(\r*+\n|\r|\Z)"
)
_HEADER_READ_SIZES = (2**12, 2**20)
_MAX_CONCURRENT_FILES = 32

# The prime moduli and the base of the fingerprint's polynomial hash.
_HASH_PRIMES = (2_147_483_647, 2_147_483_629)
_HASH_BASE = 1_000_003

_LINES_SCHEMA = "uri string, start bigint, line string, line_end string"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


class Fingerprint(NamedTuple):
    """A batch's row or line count, and a content digest for change detection."""

    size: int
    digest: str


class CsvFile(NamedTuple):
    """CSV file metadata. `path` is relative to the batch directory; empty files have no header."""

    uri: str
    path: str
    header: tuple[str, ...]
    line_end: str
    version: tuple[int, int]


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line that starts outside quotes ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES_PATTERN)


class CsvLines:
    """The lines of a CSV file, or of all files in a directory tree, ordered by path.

    With `natural_order`, numbers in paths are compared numerically, so `part-9` sorts before
    `part-10`. Otherwise paths sort by code point. Each file's line ending is detected from its
    header: either a bare CR, or an LF optionally preceded by a CR.
    """

    def __init__(self, spark: SparkSession, path: str, natural_order: bool = True):
        root = Location(spark, path)
        root.require()
        self.spark, self.path = spark, path
        uris = spark.read.text(path, recursiveFileLookup=True).inputFiles()
        root_uri = root.uri()
        with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
            files = list(pool.map(lambda uri: _open(spark, uri, root_uri), uris))
        files.sort(
            key=lambda file: (
                _natural_sort_key(file.path) if natural_order else (),
                file.path,
            )
        )
        self.files = {file.uri: file for file in files}

    @cached_property
    def lines(self) -> DataFrame:
        """Every `line` with its `split` ID and `place`, a consecutive line index within the split.

        Both are stable across scans, even if the cluster or the session configuration changes.
        """
        scan_dfs = [create_empty_df(self.spark, _LINES_SCHEMA)]
        read_session = _get_fixed_split_session(self.spark)
        for line_end in sorted({file.line_end for file in self.files.values()}):
            paths = [
                _escape_glob(f.uri)
                for f in self.files.values()
                if f.line_end == line_end
            ]
            paths = self.path if len(paths) == len(self.files) else paths
            text_df = read_session.read.text(
                paths, lineSep=line_end, recursiveFileLookup=True
            )
            split_cols = input_file_name(), input_file_block_start()
            scan_dfs.append(text_df.select(*split_cols, "value", lit(line_end)))
        return reduce(DataFrame.union, scan_dfs).withColumns(
            {
                "split": xxhash64("uri", "start"),
                "place": monotonically_increasing_id() % 2**33,
            }
        )

    @cached_property
    def splits(self) -> list[Row]:
        """Ordered split summaries: `first` line index, `size` in lines, line flags and hash sums."""
        line = col("line")
        summary_df = self.lines.groupBy("split", "uri", "start").agg(
            F.min("place").alias("first"),
            count("*").alias("size"),
            bool_or(ends_inside_quotes(line)).alias("has_open_quote"),
            bool_or(is_blank(line)).alias("has_blank"),
            array(*(F.sum(_weighted_hash(prime)) for prime in _HASH_PRIMES)).alias(
                "sums"
            ),
        )
        splits = summary_df.collect()
        file_order = {uri: index for index, uri in enumerate(self.files)}
        if any(split.uri not in file_order for split in splits):
            raise MalformedFileError(f"{self.path} changed while it was being read")
        return sorted(splits, key=lambda split: (file_order[split.uri], split.start))

    def require_unchanged(self) -> None:
        """Raise `MalformedFileError` if any file has been modified or deleted since it was opened.

        Headers, the fingerprint and the records come from separate reads. Call this after the last
        one to verify that all saw the same content. Only sizes and modification times are compared.
        """

        def check_unchanged(file: CsvFile) -> None:
            location = Location(self.spark, unquote(file.uri))
            if not location.exists() or location.version() != file.version:
                raise MalformedFileError(
                    f"{location.text} changed while it was being read"
                )

        with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
            list(pool.map(check_unchanged, self.files.values()))

    def fingerprint(self) -> Fingerprint:
        """Compute an order-sensitive polynomial hash of all lines, independent of split boundaries.

        Each line's hash is weighted by the base raised to its line index, so multiplying a split's
        sum by another power of the base shifts all its lines to their global positions. Identical
        lines can parse into different records depending on file boundaries and line endings, so a
        marker on each file's first line encodes both.
        """
        line_count = 0
        totals = dict.fromkeys(_HASH_PRIMES, 0)
        for split in self.splits:
            has_cr_endings = self.files[split.uri].line_end == "\r"
            file_marker = (
                (line_count > 0) + 2 * has_cr_endings if split.start == 0 else 0
            )
            for prime, partial_sum in zip(_HASH_PRIMES, split.sums):
                totals[prime] += partial_sum * pow(
                    _HASH_BASE, line_count - split.first, prime
                )
                totals[prime] += file_marker * pow(_HASH_BASE, line_count, prime)
            line_count += split.size
        return Fingerprint(
            line_count, "".join(f"{total % p:08x}" for p, total in totals.items())
        )


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or holds only the CR or LF left over from a CRLF."""
    return line.isin("", "\r", "\n")


def _weighted_hash(prime: int) -> Column:
    """Compute `hash(line) * base**place % prime`, processing the exponent one byte at a time."""
    product = pmod(xxhash64("line"), lit(prime))
    for shift in (0, 8, 16, 24):
        powers = numeric_array_literal(
            (pow(_HASH_BASE, byte << shift, prime) for byte in range(256)), "bigint"
        )
        product = product * powers[shiftright("place", shift).bitwiseAND(255)] % prime
    return product


def _open(spark: SparkSession, uri: str, root_uri: str) -> CsvFile:
    """Load a file's metadata, reading only the start of the file to parse its header."""
    file = Location(spark, unquote(uri))
    path = file.uri().removeprefix(root_uri).lstrip("/") or root_uri.rpartition("/")[2]
    version = file.version()
    for read_size in _HEADER_READ_SIZES:
        head = file.read_head(read_size)
        text = head.decode("utf-8-sig", "replace")
        if (match := _HEADER_PATTERN.match(text)) and (
            len(head) < read_size or match.end() < len(text)
        ):
            header = tuple(next(csv.reader([match[1]])))
            return CsvFile(
                uri, path, header, "\r" if match[2] == "\r" else "\n", version
            )
    raise MalformedFileError(f"the header of {file.text} does not end")


def _natural_sort_key(path: str) -> list:
    return [
        int(part) if i % 2 else part
        for i, part in enumerate(re.split("([0-9]+)", path))
    ]


def _escape_glob(uri: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _get_fixed_split_session(spark: SparkSession) -> SparkSession:
    """Return a session with deterministic file split boundaries.

    By default, Spark recomputes split sizes for each job from the number of cores then available.
    """
    settings = {_MIN_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
    settings |= spark.conf.getAll
    file_settings = (
        item
        for item in settings.items()
        if item[0].startswith(("spark.sql.files.", "fs."))
    )
    return _create_session_with_conf(spark, frozenset(file_settings))


@lru_cache(maxsize=8)
def _create_session_with_conf(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings:
        session.conf.set(key, value)
    return session
