"""Seeded synthetic test tables of any size, defined by one generator per column.

Every value is a function of the seed, the column name and the row index, so the output does not
depend on partitioning, and unique columns need no coordination between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from math import gcd, prod
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    date_add,
    lit,
    lpad,
    substring,
    timestamp_add,
)

from wardbook.functions.draws import (
    DEFAULT_SEED,
    random_int_below,
    random_choice,
    random_number,
)
from wardbook.functions.values import quoted, integer_divide
from wardbook.model import TIMESTAMP_TYPE
from wardbook.operators.keys import KeyPool

_INDEX = "_index"


@dataclass(frozen=True)
class GeneratorContext:
    """The inputs to a column generator that are the same for every row."""

    seed: int
    tag: str
    rows: int

    def below(self, size: int | Column) -> Column:
        return random_int_below(size, self.seed, self.tag, _INDEX)


# A column is defined by either a generator function or a `KeyPool` to sample from.
ColumnGenerator = Callable[[GeneratorContext], Column]


def serial() -> ColumnGenerator:
    """Generate sequential integers starting at 1."""
    return lambda ctx: F.col(_INDEX) + 1


def serial_code() -> ColumnGenerator:
    """Generate the `serial` sequence as uppercase base-36 strings."""
    return lambda ctx: conv(F.col(_INDEX) + 1, 10, 36)


def unique_within(column: str) -> ColumnGenerator:
    """Generate integers from 1 to the row count that are unique within each value of `column`.

    The row index is shifted by a random offset derived from that value, modulo the row count.
    """

    def generate(ctx: GeneratorContext) -> Column:
        size = max(ctx.rows, 1)
        return (
            F.col(_INDEX) + random_int_below(size, ctx.seed, ctx.tag, column)
        ) % size + 1

    return generate


def one_of(choices: Sequence[str]) -> ColumnGenerator:
    """Generate values sampled uniformly from `choices`."""
    return lambda ctx: random_choice(choices, ctx.seed, ctx.tag, _INDEX)


def whole(
    low: int | Column, high: int | Column, sql_type: str = "int"
) -> ColumnGenerator:
    """Generate integers within inclusive bounds, which may be expressions over earlier columns."""
    return lambda ctx: (low + ctx.below(high - low + 1)).cast(sql_type)


def decimal(
    low: int | Decimal, high: int | Decimal, precision: int, scale: int = 2
) -> ColumnGenerator:
    """Generate decimals within inclusive bounds."""
    sql_type = f"decimal({precision},{scale})"
    return lambda ctx: random_number(low, high, scale, ctx.seed, ctx.tag, _INDEX).cast(
        sql_type
    )


def date_between(start: date, end: date) -> ColumnGenerator:
    """Generate dates within inclusive bounds."""
    return lambda ctx: date_add(
        lit(start), ctx.below((end - start).days + 1).cast("int")
    )


def timestamp_between(start: datetime, end: datetime) -> ColumnGenerator:
    """Generate timestamps with second precision within inclusive bounds."""
    seconds = int((end - start).total_seconds()) + 1
    return lambda ctx: timestamp_add(
        "SECOND", ctx.below(seconds), lit(str(start)).cast(TIMESTAMP_TYPE)
    )


def concat_parts(*parts: str | ColumnGenerator) -> ColumnGenerator:
    """Concatenate string literals and independently generated values."""

    def generate(ctx: GeneratorContext) -> Column:
        part_cols = (
            (
                lit(p)
                if isinstance(p, str)
                else p(GeneratorContext(ctx.seed, f"{ctx.tag} {i}", ctx.rows))
            )
            for i, p in enumerate(parts)
        )
        return concat(*(col.cast("string") for col in part_cols))

    return generate


def pattern(template: str, unique: bool = False) -> ColumnGenerator:
    """Generate strings by replacing each `#` with a digit and each `?` with an uppercase letter."""
    tokens = re.findall(r"#+|.", template, re.DOTALL)
    cardinality = prod(map(_count_variants, tokens))
    if cardinality >= 2**63:
        raise ValueError(f"{template!r} has too many places to fill from one draw")

    def generate(ctx: GeneratorContext) -> Column:
        if unique and ctx.rows > cardinality:
            raise ValueError(
                f"{template!r} has only {cardinality} values for {ctx.rows} rows"
            )
        value_index = (
            _shuffled_index(ctx, cardinality) if unique else ctx.below(cardinality)
        )
        token_cols, place_value = [], cardinality
        for token in tokens:
            place_value //= _count_variants(token)
            token_cols.append(
                _render_variant(
                    token,
                    integer_divide(value_index, place_value) % _count_variants(token),
                )
            )
        return concat(*token_cols)

    return generate


def _count_variants(part: str) -> int:
    return 10 ** part.count("#") * len(ascii_uppercase) ** part.count("?")


def _render_variant(part: str, variant: Column) -> Column:
    if part == "?":
        return substring(lit(ascii_uppercase), variant.cast("int") + 1, 1)
    return lpad(variant, len(part), "0") if "#" in part else lit(part)


def _shuffled_index(ctx: GeneratorContext, cardinality: int) -> Column:
    """Permute the row index over `[0, cardinality)`, using a stride coprime to `cardinality`."""
    stride = next(
        s
        for s in range(cardinality * 5 // 13 + 1, 2 * cardinality + 1)
        if gcd(s, cardinality) == 1
    )
    offset = random_int_below(cardinality, ctx.seed, ctx.tag, lit(0))
    return ((F.col(_INDEX).cast("decimal(19,0)") * stride + offset) % cardinality).cast(
        "bigint"
    )


def generate_table(
    spark: SparkSession,
    columns: Mapping[str, ColumnGenerator | KeyPool],
    rows: int,
    seed: int = DEFAULT_SEED,
    rows_per_task: int = 2_000_000,
    name: str = "",
) -> DataFrame:
    """Generate `rows` rows of the given columns. Distinct table names give independent values."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-rows // rows_per_task)
    )
    df = spark.range(rows, numPartitions=num_partitions).toDF(_INDEX)
    for column, spec in columns.items():
        if isinstance(spec, KeyPool):
            df = spec.with_key(df, spec.drawn_slot(name + column, seed, _INDEX), column)
        else:
            df = df.withColumn(
                column, spec(GeneratorContext(seed, name + column, rows))
            )
    return df.select(*map(quoted, columns))
