"""Test physical plan properties that affect performance at scale but not query results."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from tests.compare import assert_matches_sql
from tests.meters import get_total_shuffle_bytes
from wardbook.operators import joins
from wardbook.operators.components import connected_components
from wardbook.operators.constraints import check_unique
from wardbook.operators.dedup import dedup_keep_first
from wardbook.operators.joins import lookup_join, new_rows_only
from wardbook.plans import (
    capacity,
    dashboard,
    doctors,
    finance,
    operations,
    patients,
    patients_sql,
    quality,
    quality_sql,
    repairs,
    samples,
    stays,
    wide_table,
    wide_table_sql,
)
from wardbook.plans.loads import database, database_sql, single
from wardbook.sources.tables import Folder

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        capacity.earliest_free_appointments,
        capacity.double_bookings,
        stays.daily_patient_turnover,
        stays.stay_length_and_readmissions,
        dashboard.dashboard_treatment_kpis,
        doctors.doctor_scorecard,
        doctors.salary_box_stats,
        operations.patient_flow,
        patients.patient_summary,
        patients.visit_frequency,
        quality.check_unique_keys,
        repairs.assign_sequential_ids,
        repairs.reassign_payment_departments,
        repairs.suffix_duplicate_names,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(spark, small, job):
    forbidden = "Python|InPandas|Cartesian|NestedLoop|SinglePartition"
    assert not re.findall(forbidden, get_executed_plan(job(spark, small)))


def test_revenue_plan_pushes_down_filters_and_prunes_columns(spark, small, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(finance.payment_method_summary(spark, small))
    assert "PushedFilters: [IsNotNull(payment_id), IsNotNull(patient_id)]" in plan
    assert "transaction_id" not in plan
    assert plan.count("as timestamp_ntz") == 1
    assert "SortAggregate" not in plan and "partial_min_by" in plan


def test_preview_limits_each_partition_before_shuffle(spark, small):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(samples.preview_rows(spark, small)),
    )


def test_lookup_join_splits_hot_key_with_aqe_skew_join(spark, configure):
    configure(NO_BROADCAST)
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    range_df = spark.range(60_000, numPartitions=8)
    facts = range_df.selectExpr(
        "id AS row_seq", "IF(id % 2 = 0, 1, id) AS k", "xxhash64(id) AS x"
    )
    dim = dedup_keep_first(
        range_df.selectExpr("id AS row_seq", "id AS k", "-id AS v"), ["k"]
    )
    joined = lookup_join(facts, dim, "k", ["v"])
    assert joined.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined)


def test_lookup_join_salts_hot_and_null_keys_without_aqe(spark, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "32"})
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    facts = spark.range(30_000).selectExpr("id AS row_seq", key_expr)
    dim = spark.range(30_000).selectExpr("nullif(id, 8) AS k", "id AS v")
    hot_keys = joins.find_hot_keys(facts, ["k"])["k"]
    assert list(hot_keys) == [7] and hot_keys[7] == pytest.approx(
        joins.piece_count(spark) / 3, rel=0.1
    )

    joined = lookup_join(facts, dim, "k", hot=hot_keys).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = joined.collect()
    assert len(rows) == 30_000 and all(row.v == row.k for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 3000


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (wide_table.build_wide_table, wide_table_sql.WIDE_TABLE),
        (quality.orphan_rows, quality_sql.ORPHAN_ROWS),
        (patients.shared_phone_groups, patients_sql.SHARED_PHONE_GROUPS),
        (database.load_report, database_sql.VISIT_LOAD_REPORT),
    ],
    ids=["lookups", "orphans", "phones", "load"],
)
def test_salting_nearly_every_key_preserves_results(
    spark, messy, monkeypatch, job, statement
):
    monkeypatch.setattr(joins, "piece_count", lambda spark: 1000)
    assert_matches_sql(job(spark, messy), statement, messy)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: check_unique(df, ["n", lower("name")]),
        lambda df: new_rows_only(df, df.where("n > 29000"), ["n", "name"]),
    ],
    ids=["check_unique", "new_rows_only"],
)
def test_hot_composite_key_spreads_across_partitions_without_aqe(
    spark, configure, operator
):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(30_000).selectExpr(
        "id AS row_seq", "IF(id % 3 = 0, 0, id) n", "'a' name"
    )
    rows = operator(df).selectExpr("row_seq", "spark_partition_id() AS task").collect()
    partition_counts = Counter(row.task for row in rows if row.row_seq % 3 == 0)
    assert partition_counts.total() >= 9_999 and max(partition_counts.values()) < 2000


def test_giant_component_spreads_across_partitions_without_aqe(spark, configure):
    configure(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "32"})
    edges = spark.range(1, 20_001).selectExpr("id AS a", "IF(id % 2 = 0, 0, -id) AS b")
    nodes = connected_components(edges, "a", "b").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    partition_counts = Counter(
        row.task for row in nodes.collect() if row.component == 0
    )
    assert partition_counts.total() == 10_001 and max(partition_counts.values()) < 2000


def test_orphan_check_does_not_broadcast_parent_keys(spark, small):
    orphans = quality.orphan_rows(spark, small)
    assert orphans.collect()
    assert "Broadcast" not in get_executed_plan(orphans)


def test_salary_box_stats_uses_single_join(spark, small):
    assert get_executed_plan(doctors.salary_box_stats(spark, small)).count("Join ") == 1


def test_top_diseases_are_limited_before_shuffle(spark, small):
    plan = get_executed_plan(dashboard.dashboard_treatment_charts(spark, small))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


# SQL expressions over a sequential `id` that generate valid rows for the tables that grow daily.
DAILY_ROW_EXPRS = {
    "payments": (
        *(
            "id AS payment_id",
            "'cash' AS method",
            "'1' AS amount",
            "'2023-01-01' AS payment_date",
        ),
        *("'failed' AS payment_status", "md5(string(id)) AS transaction_id"),
    ),
    "visits": ("id AS visit_id", "'2023-01-01' AS visit_date"),
    "appointments": (
        "id AS appointment_id",
        "'2023-01-01' AS appointment_date",
        "'' AS notes",
    ),
    "medical_records": (
        *("shiftrightunsigned(xxhash64(id), 12) AS record_id", "'flu' AS diagnosis"),
        *(
            "'low' AS severity_level",
            "'1' AS prescription_cost",
            "'2023-01-01' AS record_date",
        ),
    ),
    "doctor_phones": ("lpad(id * 7919, 11, '0') AS entry",),
    "patient_phones": ("lpad(id * 7919, 11, '0') AS entry",),
    "doctor_workplaces": ("md5(string(id)) AS entry",),
    "department_equipment": ("concat('Pump_', id) AS equipment_name",),
}


@pytest.mark.parametrize("table", DAILY_ROW_EXPRS)
def test_small_batch_does_not_shuffle_stored_table(spark, small, tmp_path, table):
    tables = Folder(spark, small)
    load = getattr(single, f"load_{table}")
    parents_by_key = {
        f"{name}_id": tables[f"{name}s"] for name in ("patient", "doctor", "department")
    }
    foreign_key_exprs = [
        f"{df.dropna().first()[key]}L AS {key}" for key, df in parents_by_key.items()
    ]

    def make_source(num_rows: int) -> dict:
        order_exprs = "id AS row_seq", "IF(id < 200000, 1, 2) AS batch_no"
        return {
            **tables,
            table: spark.range(num_rows).selectExpr(
                *order_exprs, *foreign_key_exprs, *DAILY_ROW_EXPRS[table]
            ),
        }

    bytes_at_start = get_total_shuffle_bytes(spark)
    load(spark, make_source(200_000), str(tmp_path))
    bytes_after_initial_load = get_total_shuffle_bytes(spark)
    outcomes = load(spark, make_source(200_010), str(tmp_path))
    assert (
        get_total_shuffle_bytes(spark) - bytes_after_initial_load
        < (bytes_after_initial_load - bytes_at_start) / 100
    )
    assert outcomes.where("outcome = 'inserted'").count() == 200_010
