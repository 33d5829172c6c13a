"""End-to-end CLI tests, from generated CSV files to a report on the loaded database."""

from __future__ import annotations

import pytest

from tests.compare import records
from wardbook import cli
from wardbook.model import ID_TYPE, TABLES, Field
from wardbook.sources.csv import scan_csv

GENERATED_ROW_COUNTS = dict.fromkeys(TABLES, 200)


def make_valid_value(field: Field, row_index: int) -> str:
    """Return a value that meets the field's constraints and is unique for potential key columns."""
    if field.listed:
        return field.listed[row_index % len(field.listed)]
    if field.type in (ID_TYPE, "string"):
        return f"{row_index:011}"
    return (
        "1"
        if field.is_number or field.type == "boolean"
        else f"2023-{row_index % 12 + 1:02}-01"
    )


def test_every_job_has_a_help_page(capsys):
    parser = cli.build_parser()
    assert "monthly_revenue" in parser.format_help()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--save" in capsys.readouterr().out


@pytest.fixture(scope="module")
def generated(spark, tmp_path_factory):
    """Load 200 generated rows per table into catalog database `generated`; return the directory."""
    base_dir = tmp_path_factory.mktemp("generated")
    (base_dir / "files").mkdir()
    for name, table in TABLES.items():
        rows = (
            [make_valid_value(field, row_index) for field in table.fields]
            for row_index in range(200)
        )
        (base_dir / f"files/{name}.csv").write_text(
            "\n".join(map(",".join, [table.columns, *rows]))
        )
    target_args = ["--target", f"{base_dir}/database", "--database", "generated"]
    cli.main(
        [
            "load_database",
            f"{base_dir}/files",
            *target_args,
            "--save",
            f"{base_dir}/audit",
        ],
        spark,
    )
    return base_dir


def test_loads_all_generated_rows_and_runs_report(spark, generated, tmp_path):
    audit_rows = records(spark.read.parquet(f"{generated}/audit"))
    assert {
        row["table_name"]: row["rows_stored"] for row in audit_rows
    } == GENERATED_ROW_COUNTS

    options = ["--k", "3", "--save", str(tmp_path / "top"), "--format", "csv"]
    cli.main(["top_rated_doctors", "catalog:generated", *options], spark)
    top_doctors = scan_csv(spark, str(tmp_path / "top")).collect()
    assert [row.position for row in top_doctors] == ["1", "2", "3"]


def test_load_database_requires_target(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["load_database", "files"])
    assert "required: --target" in capsys.readouterr().err


def test_results_can_be_appended_to_a_catalog_table(spark, small, tmp_path):
    spark.sql(f"CREATE DATABASE history LOCATION '{tmp_path}'")
    for _ in range(2):
        cli.main(["payment_summary", small, "--append-to", "history.summaries"], spark)
    assert spark.table("history.summaries").count() == 2


def test_missing_input_exits_with_clear_error_message(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="monthly_revenue: input not found: no table payments"
    ):
        cli.main(["monthly_revenue", str(tmp_path)], spark)
