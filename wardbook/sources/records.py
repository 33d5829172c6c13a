"""Parse CSV lines into numbered records in parallel, including multiline quoted fields.

Spark's built-in reader either splits a file at every line break or reads it in a single task. Here
each split receives its record offset and the range of lines that form complete records, so it can
merge and number them locally. Only records that span a split boundary are shuffled.

If every line is a record, the offsets follow from the split sizes. Otherwise each line is checked
for whether it ends inside quotes, assuming it starts outside them (`after0`) or inside them
(`after1`). These state transitions are propagated through each split for both initial states, and
then across splits to resolve the actual state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    raise_error,
    sort_array,
    struct,
    when,
)

from wardbook.errors import MalformedFileError
from wardbook.sources.lines import CsvLines, ends_inside_quotes, is_blank

RECORD = "record"

# Columns for a record's position in the batch, its source file, and its position in that file.
POSITION = "position"
PATH = "_path"
FILE_POSITION = "_file_position"

# Column for the caller-assigned layout ID of the source file's header.
LAYOUT = "_layout"

# Broadcast threshold for the split offsets table (about half a million splits).
MOST_BROADCAST_BYTES = 2**26

_POSITION_COLUMNS = (POSITION, PATH, FILE_POSITION, LAYOUT)

_SPLIT_OFFSETS_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("split", "order", "first", "size", "lead", "tail")
        ),
        *((name, pa.int64()) for name in ("records", "in_file", "before_file")),
        (LAYOUT, pa.int32()),
        (PATH, pa.string()),
    ]
)


def read_records(source: CsvLines, layouts: Mapping[tuple[str, ...], int]) -> DataFrame:
    """Return the text of each `record` with its positions, source `PATH` and header `LAYOUT`.

    Positions are 1-based and exclude headers and blank lines. Raises `MalformedFileError` if a file
    ends inside quotes. Only the offsets table (one row per split) is broadcast. If it exceeds
    `MOST_BROADCAST_BYTES`, a shuffle hash join is used instead, with the same result.
    """
    line, line_index = col("line"), col("place")
    if one_record_per_line := not any(
        split.has_open_quote or split.has_blank for split in source.splits
    ):
        summaries = {s.split: [(s.size, False, s.first, None)] for s in source.splits}
    else:
        summaries = _summarize_splits(source.lines)
    offsets_table = _compute_split_offsets(source, summaries, layouts)
    can_broadcast = offsets_table.nbytes <= MOST_BROADCAST_BYTES
    offsets_df = source.spark.createDataFrame(offsets_table)
    offsets_df = offsets_df.hint("broadcast" if can_broadcast else "shuffle_hash")
    lines_df = source.lines.join(offsets_df, "split", "left")
    line_number = line_index - col("first") + 1

    def with_bounds_check(value: Column) -> Column:
        source_changed_error = raise_error(
            f"{source.path} changed while it was being read"
        )
        return when(line_number.between(1, col("size")), value).otherwise(
            source_changed_error
        )

    in_complete_record = (line_index >= col("lead")) & (line_index < col("tail"))
    if one_record_per_line:
        records_df = _add_record_positions(lines_df, with_bounds_check(line_number))
    else:
        complete_df = lines_df.filter(with_bounds_check(in_complete_record))
        merged_df = _merge_multiline_records(
            complete_df
            if can_broadcast
            else complete_df.sortWithinPartitions("split", "place")
        )
        records_df = _add_record_positions(
            merged_df.join(offsets_df, "split"), col("begun")
        )
    records_df = records_df.select(*_POSITION_COLUMNS, "line")
    if offsets_table["lead"] != offsets_table["first"]:
        record_number = when(line_index < col("lead"), 0).otherwise(col("records"))
        fragments_df = _add_record_positions(
            lines_df.filter(with_bounds_check(~in_complete_record)), record_number
        )
        fragment = when(line_index == col("tail"), line).otherwise(
            concat("line_end", line)
        )
        sorted_fragments = sort_array(
            collect_list(struct("order", "place", fragment.alias("text")))
        )
        records_df = records_df.union(
            fragments_df.groupBy(*_POSITION_COLUMNS).agg(
                array_join(sorted_fragments["text"], "")
            )
        )
    text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return records_df.select(*_POSITION_COLUMNS, text.alias(RECORD))


def _add_record_positions(rows: DataFrame, record_number: Column) -> DataFrame:
    """Add file and batch positions from the split-relative `record_number`, and drop headers."""
    return (
        rows.withColumn(FILE_POSITION, col("in_file") + record_number - 1)
        .withColumn(POSITION, col("before_file") + col(FILE_POSITION))
        .filter(col(FILE_POSITION) > 0)
    )


def _map_with_quote_state(
    lines_df: DataFrame, kernel: Callable, schema: str, *passthrough_cols: str
) -> DataFrame:
    """Stream chunks of consecutive lines, each from one split, to `kernel` with their quote states.

    For both initial states of the split, these give whether each line starts inside quotes, whether
    it ends inside them, and the running count of records started. A window would require a shuffle.
    """

    def track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current_split = None
        for batch in filter(len, batches):
            split_ids = batch["split"].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(split_ids)]
            ):
                if split_ids[start] != current_split:
                    current_split = split_ids[start]
                    in_quotes = np.array([[False], [True]])
                    record_count = 0
                chunk = batch[start:stop]
                after0, after1, blank = (
                    np.array(chunk[c]) for c in ("after0", "after1", "blank")
                )
                # Each line preserves the quote state, toggles it, or resets it to a fixed value. The
                # state is therefore the value at the last reset XOR the parity of toggles since then.
                toggle_parity = np.logical_xor.accumulate(after0 & ~after1)
                last_reset = np.maximum.accumulate(
                    np.where(after0 == after1, np.arange(len(chunk)), -1)
                )
                ends_in_quotes = (
                    np.where(
                        last_reset < 0, in_quotes, (after0 ^ toggle_parity)[last_reset]
                    )
                    ^ toggle_parity
                )
                starts_in_quotes = np.hstack([in_quotes, ends_in_quotes[:, :-1]])
                record_numbers = record_count + np.cumsum(
                    ~starts_in_quotes & ~blank, axis=1
                )
                in_quotes = ends_in_quotes[:, -1:]
                record_count = record_numbers[:, -1:]
                yield chunk, starts_in_quotes, ends_in_quotes, record_numbers

    line = col("line")
    transitions_df = lines_df.select(
        "split",
        *passthrough_cols,
        ends_inside_quotes(line).alias("after0"),
        (~line.contains('"') | ends_inside_quotes(concat(lit('"'), line))).alias(
            "after1"
        ),
        is_blank(line).alias("blank"),
    )
    return transitions_df.mapInArrow(
        lambda batches: kernel(track_quote_state(batches)), schema
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into one `line` per record. Each split's input must start and end outside quotes."""

    def merge_lines(chunks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        pending_lines = []
        for chunk, _, ends_in_quotes, record_numbers in chunks:
            pending_lines.append(chunk["line"])
            if len(end_indices := np.flatnonzero(~ends_in_quotes[0])):
                fragments = pa.concat_arrays(pending_lines)
                end_rows = chunk.take(end_indices)
                offsets = np.append(0, end_indices + 1 + len(fragments) - len(chunk))
                grouped_lines = pa.ListArray.from_arrays(offsets, fragments)
                texts = pc.binary_join(grouped_lines, end_rows["line_end"])
                records = {
                    "split": end_rows["split"],
                    "begun": record_numbers[0, end_indices],
                    "line": texts,
                }
                yield pa.record_batch(records).filter(pc.invert(end_rows["blank"]))
                pending_lines = [fragments[offsets[-1] :]]

    return _map_with_quote_state(
        lines_df, merge_lines, "split long, begun long, line string", "line", "line_end"
    )


def _summarize_splits(lines_df: DataFrame) -> dict[int, list[tuple]]:
    """Return each split's count of records started and final quote state, for both initial states.

    Each summary also has the indices of the first and last lines that start outside quotes, if any.
    """

    def summarize(chunks: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        for split_id, split_chunks in groupby(
            chunks, lambda item: item[0]["split"][0].as_py()
        ):
            boundaries_by_state = [[], []]
            for chunk, starts_in_quotes, ends_in_quotes, record_numbers in split_chunks:
                for boundaries, in_quotes in zip(boundaries_by_state, starts_in_quotes):
                    unquoted_starts = chunk["place"].to_numpy()[~in_quotes]
                    boundaries += [*unquoted_starts[:1], *unquoted_starts[-1:]]
            columns = {
                "split": [split_id] * 2,
                "begun": record_numbers[:, -1],
                "is_open": ends_in_quotes[:, -1],
            }
            for name, agg_func in (("first", min), ("last", max)):
                columns[name] = pa.array(
                    [
                        agg_func(boundaries, default=None)
                        for boundaries in boundaries_by_state
                    ],
                    pa.int64(),
                )
            yield pa.record_batch(columns)

    schema = "split long, begun long, is_open boolean, first long, last long"
    summaries = {}
    for split_id, *summary in _map_with_quote_state(
        lines_df, summarize, schema, "place"
    ).collect():
        summaries.setdefault(split_id, []).append(summary)
    return summaries


def _compute_split_offsets(
    source: CsvLines, summaries: Mapping, layouts: Mapping
) -> pa.Table:
    """Compute the `records` started in each split and the preceding counts in its file and earlier files.

    Lines from index `lead` (inclusive) to `tail` (exclusive) form complete records within the split.
    """
    offset_rows, records_before_file = [], 0
    for uri, splits in groupby(source.splits, lambda split: split.uri):
        file = source.files[uri]
        records_in_file = 0
        in_quotes = False
        for split in splits:
            record_count, in_quotes, first_boundary, last_boundary = summaries[
                split.split
            ][in_quotes]
            end = split.first + split.size
            complete_range = (
                (end, end)
                if first_boundary is None
                else (first_boundary, last_boundary if in_quotes else end)
            )
            split_fields = (
                split.split,
                len(offset_rows),
                split.first,
                split.size,
                *complete_range,
                record_count,
            )
            offset_rows.append(
                (
                    *split_fields,
                    records_in_file,
                    records_before_file,
                    layouts.get(file.header),
                    file.path,
                )
            )
            records_in_file += record_count
        if in_quotes:
            raise MalformedFileError(f"{uri} ends inside a quoted field")
        records_before_file += max(records_in_file - 1, 0)
    return pa.Table.from_pylist(
        [dict(zip(_SPLIT_OFFSETS_SCHEMA.names, row)) for row in offset_rows],
        _SPLIT_OFFSETS_SCHEMA,
    )
