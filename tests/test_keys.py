"""Tests for deduplication, row numbering, and primary and foreign key repair."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, lower

from tests.compare import assert_rows, assert_uniform
from tests.plain_rules import reserve_unique_name
from wardbook.model import PATIENTS
from wardbook.operators import constraints, dedup, ordering, repair, slots
from wardbook.operators.collisions import fill_unique_phones, redraw_pair_collisions
from wardbook.operators.components import connected_components
from wardbook.operators.conflicts import find_sequential_conflicts
from wardbook.operators.keys import KeyPool, nullify_orphans, reassign_fk, remap_orphans
from wardbook.operators.suffixes import suffix_duplicates


def generate_sparse_row_numbers(rng: Random, size: int) -> list[int]:
    """Return ascending row numbers with dense runs, large gaps and the bigint min and max."""
    row_numbers = {-(2**63), 2**63 - 1, 2**63 - 2}
    while len(row_numbers) < size:
        row_numbers.add(
            rng.choice([rng.randrange(size), rng.randrange(-(2**62), 2**62)])
        )
    return sorted(row_numbers)


def test_dedup_keeps_whole_rows_including_nulls(frame):
    df = frame(
        "k int, v string, row_seq long",
        [(1, "b", 2), (1, None, 1), (None, "c", 3), (None, "d", 4)],
    )
    assert_rows(dedup.dedup_keep_first(df, ["k"]), [(1, None, 1), (None, "c", 3)])
    assert_rows(dedup.dedup_keep_last(df, ["k"]), [(1, "b", 2), (None, "d", 4)])
    assert_rows(
        dedup.dedup_non_null_keys(df, ["k"]),
        [(1, None, 1), (None, "c", 3), (None, "d", 4)],
    )


def test_alternate_keys_are_checked_in_order(frame):
    batch = [
        (1, 1, "Gout"),
        (2, 2, "Gout"),
        (3, 3, "gout"),
        (4, 4, "FLU"),
        (5, 5, "GOUT"),
    ]
    df = frame("row_seq long, id long, name string", batch)
    existing_df = frame("id long, name string", [(1, "Flu")])
    assert_rows(
        dedup.dedup_alternate_keys(df, existing_df, "id", "name"), [(3, 3, "gout")]
    )


def test_unique_check_includes_existing_keys_and_ignores_nulls(frame):
    df = frame(
        "row_seq long, k string",
        [(1, "a"), (2, "A"), (3, "b"), (4, None), (5, None), (6, "c")],
    )
    duplicates_df = constraints.check_unique(
        df, [lower("k")], existing=frame("k string", [("B",), (None,)])
    )
    assert_rows(duplicates_df, [(2, 1, False), (3, 3, True)])


def test_each_constraint_check_reports_only_its_own_violations(frame):
    schema = "row_seq long, patient_id long, " + ", ".join(
        f"{c} string" for c in PATIENTS.columns[1:]
    )
    df = frame(
        schema,
        [
            (1, 1, "A", "", " M", "120", None, "x", None, None, "0"),
            (2, None, "A" * 51, "B", "U", "121", "1000", "0", None, None, "1.5"),
        ],
    )
    expected_by_check = {
        constraints.check_not_null: {
            "patient_id": "required",
            "visits_count": "required",
        },
        constraints.check_rules: {
            "gender": "listed",
            "age": "range",
            "weight_kg": "range",
        },
        constraints.check_type_bounds: {
            "first_name": "length",
            "height_cm": "oversize",
        },
    }
    for check, violations in expected_by_check.items():
        assert_rows(
            check(df, PATIENTS), [(2, *violation) for violation in violations.items()]
        )


def test_ordering_operators_match_sequential_reference(frame):
    rng = Random(1)
    rows = [
        (
            row_seq,
            rng.choice([1, 1, 2, None]),
            rng.randrange(4),
            date(2023, 1, 1) + timedelta(rng.randrange(3)),
        )
        for row_seq in generate_sparse_row_numbers(rng, 600)
    ]
    df = frame("place long, g int, w int, day date", rows).repartition(5)

    numbered_df = ordering.number_rows(df, "place", "n")
    assert_rows(numbered_df, [(*row, n) for n, row in enumerate(rows, start=1)])

    totals, expected = Counter(), []
    for row in rows:
        expected.append((*row, totals[row[1]]))
        totals[row[1]] += row[2]
    assert_rows(
        ordering.with_prefix_sums(df, ["g"], "place", {"before": col("w")}), expected
    )

    previous_by_group, expected = {}, []
    for row_seq, group, _, _ in sorted(rows, key=lambda row: (row[3], row[0])):
        expected.append((row_seq, previous_by_group.get(group)))
        previous_by_group[group] = row_seq
    lagged_df = ordering.with_previous_row(df, ["g"], "day", "place", ["place"])
    assert_rows(lagged_df.select("place", "previous.place"), expected)


def test_new_ids_start_above_existing_ids(frame):
    existing_df = frame("id long", [(1,), (2,), (None,)])
    df = frame(
        "row_seq long, id long, code string", [(9, 1, "B"), (5, 3, "A"), (11, 2, None)]
    )
    renumbered_df = repair.assign_sequential_ids(
        df, existing_df, "id", code_column="code"
    )
    assert_rows(renumbered_df, [(5, 3, "A_3"), (9, 4, "B_4"), (11, 5, None)])
    rekeyed_df = repair.rekey_collisions(df.drop("code"), existing_df, "id")
    assert_rows(rekeyed_df, [(5, 3, False), (9, 4, True), (11, 5, True)])


def test_imputation_is_uniform_and_preserves_valid_values(spark):
    df = spark.range(6000).selectExpr(
        "id AS row_seq",
        "int(nullif(id % 3 - 1, 1)) AS n",
        "IF(id % 3 = 1, 'a', 'z') AS c",
    )
    df = repair.impute_category(
        repair.impute_numeric(df, "n", 10, 14), "c", ["a", "b"], flag="drawn"
    )
    assert_rows(
        df.filter("row_seq % 3 = 1").drop("row_seq").distinct(),
        [(0, "a", False, False)],
    )
    imputed_rows = df.filter("imputed AND drawn").collect()
    assert len(imputed_rows) == 4000
    assert_uniform(
        [(row.n, row.c) for row in imputed_rows], set(product(range(10, 15), "ab"))
    )


def test_reassigned_keys_are_uniform_and_independent_of_partitioning(
    spark, frame, configure
):
    parent_df = frame("k long", [(None,), *[(7,)] * 50, *((k,) for k in range(-3, 20))])
    df = spark.range(5000).selectExpr("id AS row_seq", "id AS k")
    baseline = reassign_fk(df, "k", KeyPool.of(parent_df, "k")).collect()
    assert_uniform([row.k for row in baseline], set(range(-3, 20)))

    configure({"spark.sql.shuffle.partitions": "3"})
    pool = KeyPool.of(parent_df.repartition(4), "k")
    assert_rows(
        reassign_fk(df.repartition(7), "k", pool), [tuple(row) for row in baseline]
    )
    assert set(reassign_fk(df, "k", pool, seed=1).collect()) != set(baseline)


def test_orphan_repairs_modify_only_orphans(frame):
    df = frame("row_seq long, k long", [(1, 5), (2, 6), (3, None)])
    pool = KeyPool.of(frame("k long", [(5,), (5,)]), "k")
    empty_pool = KeyPool.of(frame("k long"), "k")
    assert_rows(
        remap_orphans(df, {"k": pool}), [(1, 5, False), (2, 5, True), (3, None, False)]
    )
    assert_rows(
        remap_orphans(df, {"k": empty_pool}),
        [(1, None, True), (2, None, True), (3, None, False)],
    )
    assert_rows(
        nullify_orphans(df, "k", pool.keys),
        [(1, 5, False), (2, None, True), (3, None, False)],
    )
    filled_df = remap_orphans(df, {"k": pool}, nulls_too=["k"], only_changed=True)
    assert_rows(filled_df, [(2, 5, True), (3, 5, True)])
    nullified_df = remap_orphans(df, {"k": pool}, clears=["k"], only_changed=True)
    assert_rows(nullified_df, [(2, None, True)])
    assert_rows(reassign_fk(df, "k", pool, only_null=True), [(1, 5), (2, 6), (3, 5)])
    assert_rows(reassign_fk(df, "k", empty_pool), [(1, 5), (2, 6), (3, None)])


def assert_suffixes_match_reference(frame, existing, incoming):
    used_names = defaultdict(set)
    for parent, name in existing:
        used_names[parent].add(name)
    rows = [
        (row_seq, *pair)
        for row_seq, pair in zip(
            generate_sparse_row_numbers(Random(0), len(incoming)), incoming
        )
    ]
    expected = [
        (
            row_seq,
            parent,
            (
                None
                if None in (parent, name)
                else reserve_unique_name(name, used_names[parent])
            ),
        )
        for row_seq, parent, name in rows
    ]
    df = frame("row_seq long, p long, name string", rows)
    existing_df = frame("p long, name string", existing)
    assert_rows(
        suffix_duplicates(df.repartition(3), existing_df, "p", "name"), expected
    )


def test_suffixes_match_sequential_reference_for_many_small_groups(frame):
    rng = Random(2)
    names = ["X"] * 6 + [
        "X_1",
        "X_1",
        "X_2",
        "X_3",
        "X_5",
        "X_1_1",
        "X_1_2",
        "X_2_1",
        "X_1_1_1",
    ]
    names += ["X_0", "X_01", "x", "", "_1", "X_", "X\n_1", f"X_{10**17}", f"X_{10**30}"]
    existing = [(rng.randrange(200), rng.choice(names)) for _ in range(400)]
    incoming = [(rng.randrange(200), rng.choice(names)) for _ in range(4000)]
    assert_suffixes_match_reference(
        frame, existing, [*incoming, (None, "X"), (1, None)]
    )


def test_suffixes_match_sequential_reference_across_blocks(frame, monkeypatch):
    monkeypatch.setattr(slots, "BLOCK", 16)
    rng = Random(3)
    # Force collisions: within each parent, already-suffixed names arrive at about the point
    # where duplicates of the base name would be assigned the same suffixes.
    incoming = [
        (parent, rng.choice(["X", f"X_{max(1, i * 2 // 3 + rng.randint(-3, 5))}"]))
        for i in range(90)
        for parent in range(12)
    ]
    existing = [
        (parent, f"X_{rng.randint(1, 90)}")
        for parent in range(12)
        for _ in range(parent)
    ]
    existing += [(99, f"X_{k}") for k in range(16, 32)]
    assert_suffixes_match_reference(frame, existing, incoming + [(99, "X")] * 100)


@pytest.mark.parametrize("arriving", [4, 9, 20])
def test_pair_collisions_redraw_second_key_then_both_until_exhausted(frame, arriving):
    pools = {
        "a": KeyPool.of(frame("k long", [(1,), (2,), (3,)]), "k"),
        "b": KeyPool.of(frame("k long", [(k,) for k in range(10, 15)]), "k"),
    }
    existing = [(1, 11), (2, 12)]
    df = frame("row_seq long, a long, b long", [(i, 1, 10) for i in range(arriving)])
    resolved_rows = sorted(
        redraw_pair_collisions(
            df, frame("a long, b long", existing), "a", "b", pools
        ).collect()
    )

    pairs = [(row.a, row.b) for row in resolved_rows if row.a is not None]
    assert len(resolved_rows) == arriving and pairs[0] == (1, 10)
    assert len(set(pairs)) == len(pairs) == min(arriving, 13)
    assert set(pairs) <= set(product((1, 2, 3), range(10, 15))) - set(existing)
    assert sum(a == 1 for a, _ in pairs) == 4


def test_free_slots_are_sampled_uniformly(spark):
    requests_df = spark.range(3000).selectExpr("id AS g", "id AS row_seq")
    occupied_df = requests_df.selectExpr("g", "explode(array(0L, 1L, 2L)) AS slot")
    assigned_df, num_unassigned = slots.draw_free_slots(
        requests_df, occupied_df, ["g"], "row_seq", 10, seed=1, tag="t"
    )
    assert num_unassigned == 0
    assert_uniform([row.slot for row in assigned_df.collect()], set(range(3, 10)))


def test_generated_phone_avoids_collision_with_existing_number(frame):
    schema = "owner long, phone string"
    df = frame(f"row_seq long, {schema}", [(1, 1, None)])
    first = fill_unique_phones(df, frame(schema), "owner", "phone").first().phone
    second = (
        fill_unique_phones(df, frame(schema, [(1, first)]), "owner", "phone")
        .first()
        .phone
    )
    assert first != second and len(second) == 11 and second.startswith("01")


def test_connected_components_handles_long_chains_and_star_graphs(frame):
    chain = Random(4).sample(range(1000, 2000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    components = [chain, [500, *range(100, 400)], [8, 9]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_rows(
        connected_components(frame("x long, y long", edges), "x", "y"), expected
    )


def test_rejected_row_does_not_reserve_its_other_key_in_a_conflict_chain(frame):
    # Each row in the chain shares one key with the previous row; the first row's id already exists.
    rows = [(i, (i + 1) // 2, f"name {i // 2}") for i in range(7)] + [
        (7, 8, None),
        (8, 9, None),
    ]
    existing_df = frame("id long, name string", [(0, None)])
    incoming_df = frame("row_seq long, id long, name string", rows)
    rejected_df = find_sequential_conflicts(
        incoming_df, existing_df, [["id"], ["name"]]
    )
    assert_rows(rejected_df, [(0, 0), (2, 0), (4, 0), (6, 0)])
