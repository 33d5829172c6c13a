"""Handing out free numbers within groups.

A *slot* is a whole number from 0 that one member of a group can hold: the suffix of a name, the
digits of a phone number, or the place of a department among all departments. `taken` frames list
the held slots as the group's columns and `slot`, each once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from wardbook.functions.draws import random_int_below
from wardbook.functions.values import integer_divide
from wardbook.operators.ordering import with_prefix_sums
from wardbook.operators.sieve import apply_bloom_filter
from wardbook.session import get_shuffle_partitions
from wardbook.sources.scratch import materialize_with_metrics

# Slots are handled in blocks of this many, which bounds every list however large a group is.
BLOCK = 8192

DRAWS_PER_PASS = 4


def nth_free_slot(
    requests: DataFrame, taken: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Adds `slot` to each request: the `nth` lowest free slot of its group.

    The requests of a group have `nth` 0, 1, 2 and so on. A running total over one count per block
    tells how many free slots precede each block. The free slots are then spelled out block by
    block, on all cores, and only as far as the requests reach.
    """
    start, stop = col("start"), col("stop")
    held = taken.select(
        *by, (integer_divide(col("slot"), BLOCK) * BLOCK).alias("start"), "slot"
    )
    wanted = requests.select(*by, lit(0).cast("bigint").alias("start"))
    in_order = Window.partitionBy(*by).orderBy("start")
    # A span runs from a block with taken slots up to the next one, and may be long.
    spans = (
        held.unionByName(wanted, allowMissingColumns=True)
        .groupBy(*by, "start")
        .agg(count("slot").alias("n"), count("*").alias("needed"))
        .select(
            "*",
            F.sum("n").over(in_order).alias("held_so_far"),
            least(F.sum("needed").over(in_order), lead("start").over(in_order)).alias(
                "stop"
            ),
        )
    )
    block_start = explode(sequence(start, stop - 1, lit(BLOCK))).alias("start")
    blocks = spans.filter(stop > start + col("n")).select(
        *by, "held_so_far", "stop", block_start
    )
    unheld = array_except(sequence(start, least(start + BLOCK, stop) - 1), "held")
    free_before = start - col("held_so_far") + F.size("held")
    free = (
        blocks.unionByName(held, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(requests.sparkSession), *by, "start")
        .groupBy(*by, "start")
        .agg(
            collect_list("slot").alias("held"),
            F.max("held_so_far").alias("held_so_far"),
            F.max("stop").alias("stop"),
        )
        .filter(stop.isNotNull())
        .select(*by, free_before.alias("before"), unheld.alias("unheld"))
        .select(*by, "before", posexplode("unheld").alias("i", "slot"))
        .select(*by, (col("before") + col("i")).alias("nth"), "slot")
    )
    # The size of an exploded frame is estimated far too low, so it must not be broadcast on trust.
    return requests.join(free.hint("merge"), [*by, "nth"])


def draw_free_slots(
    requests: DataFrame,
    taken: DataFrame,
    by: Sequence[str],
    order: str,
    capacity: int,
    seed: int,
    tag: str,
    among: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, int]:
    """Gives each request a random free slot below `capacity`, no two in a group the same.

    Requests draw a few candidates at a time, for as long as each pass serves at least half of
    those waiting. What is left then belongs to crowded groups, whose free slots are counted out
    exactly, so a request goes without only if its group is full.

    `among` may cut `taken` down to a part that holds all of it that is among some candidates.
    Returns the requests' `by` and `order` columns with `slot`, and the number of null slots.
    """
    columns = [*by, order]
    waiting, served = requests.select(*columns), []

    def with_served(held: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.union, (part.select(*by, "slot") for part in (held, *served))
        )

    while True:
        tags = (f"{tag} {len(served)} {i}" for i in range(DRAWS_PER_PASS))
        draws = array(*(random_int_below(capacity, seed, own, order) for own in tags))
        candidates = waiting.select("*", posexplode(draws).alias("draw", "slot"))
        held = with_served(among(candidates.select(*by, "slot")) if among else taken)
        drawn, counts = materialize_with_metrics(
            waiting.join(
                _select_winning_draws(candidates, held, by, order), order, "left"
            ),
            "draws",
            served=count("slot"),
            waiting=count_if(col("slot").isNull()),
        )
        served.append(drawn.filter(col("slot").isNotNull()))
        if not counts["waiting"]:
            return reduce(DataFrame.unionByName, served), 0
        waiting = drawn.filter(col("slot").isNull()).select(*columns)
        if counts["waiting"] > counts["served"]:
            break
    held = with_served(apply_bloom_filter(taken, waiting, by, counts["waiting"]))
    rest, counts = materialize_with_metrics(
        _assign_remaining_slots(waiting, held, by, order, capacity, seed, tag),
        "leftovers",
        unserved=count_if(col("slot").isNull()),
    )
    return reduce(DataFrame.unionByName, [*served, rest]), counts["unserved"]


def _select_winning_draws(
    candidates: DataFrame, taken: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """A free slot goes to its earliest draw, and a request keeps the first draw that it won."""
    return (
        candidates.groupBy(*by, "slot")
        .agg(F.min(struct("draw", order)).alias("winner"))
        .join(taken, [*by, "slot"], "left_anti")
        .select("winner.*", "slot")
        .groupBy(order)
        .agg(min_by("slot", "draw").alias("slot"))
    )


def _assign_remaining_slots(
    waiting: DataFrame,
    taken: DataFrame,
    by: Sequence[str],
    order: str,
    capacity: int,
    seed: int,
    tag: str,
) -> DataFrame:
    """Hands out a group's free slots in source order, going on from a random place."""
    slot = col("slot")
    size = lit(capacity)
    start = random_int_below(capacity, seed, tag, *by)
    queue = with_prefix_sums(waiting, by, order, {"nth": lit(1)})
    rotated = taken.withColumn("slot", pmod(slot - start, size))
    return (
        nth_free_slot(queue, rotated, by)
        .withColumn("slot", when(slot < size, pmod(slot + start, size)))
        .drop("nth")
    )
