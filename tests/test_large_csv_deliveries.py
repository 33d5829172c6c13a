"""Test that the load report for a large CSV delivery shuffles only records with missing fields."""

from __future__ import annotations

from tests.compare import assert_rows
from tests.meters import measure_shuffle_bytes
from wardbook.plans.loads.database import load_csv_delivery


def test_outcomes_include_positions_without_a_full_shuffle(
    spark, as_if_large, tmp_path
):
    positions = range(1, 20_001)
    table = "chronic_diseases"
    lines = (f"{n}.0,disease {n}" if n % 1000 else f"{n}.0" for n in positions)
    (tmp_path / f"{table}.csv").write_text(
        "\n".join(["disease_id,disease_name", *lines])
    )
    outcomes_df = load_csv_delivery(
        spark, str(tmp_path), f"{tmp_path}/database", tables=[table]
    )
    expected = [
        (
            (table, 1, n, False, "inserted", n)
            if n % 1000
            else (table, 1, n, True, "dropped", None)
        )
        for n in positions
    ]
    assert (
        measure_shuffle_bytes(spark, lambda: assert_rows(outcomes_df, expected))
        < 50_000
    )
