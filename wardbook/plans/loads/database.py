"""Creates the hospital database and loads all thirteen of its tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
)

from wardbook.functions.draws import DEFAULT_SEED
from wardbook.functions.values import quoted
from wardbook.model import BATCH_NO, ROW_SEQ, TABLES
from wardbook.operators.constraints import unique_keys
from wardbook.operators.joins import sparse_join
from wardbook.operators.keys import KeyPool
from wardbook.operators.profile import union_with_label
from wardbook.plans.loads import catalogues, events, links, strict
from wardbook.plans.loads.loaded_table import LoadedTable
from wardbook.plans.loads.policy import (
    ABORTED,
    DROPPED,
    INSERTED,
    SKIPPED,
    Delivery,
    flag_rows,
)
from wardbook.plans.loads.single import build_parent_key_pools, load_table
from wardbook.session import submit
from wardbook.sources.catalog import LOAD, add_load_partitions, create_tables
from wardbook.sources.csv import SURPLUS_FIELDS
from wardbook.sources.files import Location
from wardbook.sources.frames import create_empty_df
from wardbook.sources.records import FILE_POSITION, PATH, POSITION
from wardbook.sources.scratch import new_scratch_path, scratch_scope
from wardbook.sources.tables import (
    ROWS_PER_BATCH,
    CsvTreeSource,
    Folder,
    Source,
    get_batch_fingerprints,
    get_feed_rows,
    resolve_source_table,
    open_source,
    read_batches,
)

log = logging.getLogger(__name__)

RECORD_OUTCOMES_SCHEMA = (
    f"table_name string, {BATCH_NO} int, {POSITION} bigint, padded boolean, outcome string,"
    " stored_id bigint"
)

POLICIES = {
    policy.table.name: policy
    for policy in (
        strict.DOCTORS_POLICY,
        strict.PATIENTS_POLICY,
        catalogues.CHRONIC_DISEASES,
        catalogues.DEPARTMENTS_POLICY,
        strict.APPOINTMENTS_POLICY,
        events.VISITS_POLICY,
        events.MEDICAL_RECORDS_POLICY,
        events.PAYMENTS_POLICY,
        links.DOCTOR_DEPARTMENTS_POLICY,
        links.DOCTOR_PHONES_POLICY,
        links.PATIENT_PHONES_POLICY,
        links.DOCTOR_WORKPLACES_POLICY,
        links.DEPARTMENT_EQUIPMENT_POLICY,
    )
}

_TABLE_INDEXES = {name: index for index, name in enumerate(TABLES)}


class Database:
    """The loaded tables stored under one folder.

    With `repair` disabled, loads never generate values or ids; invalid rows are quarantined instead.
    """

    def __init__(self, spark: SparkSession, path: str, repair: bool = True):
        self.spark = spark
        self.path = Location(spark, path).uri()
        policies = (
            POLICIES
            if repair
            else {n: strict.build_quarantine_policy(t) for n, t in TABLES.items()}
        )
        self.loaded = {
            n: LoadedTable(spark, policies[n], f"{self.path}/{n}") for n in TABLES
        }

    def load(
        self,
        source: Source,
        seed: int = DEFAULT_SEED,
        names: Collection[str] = TABLES,
        parents: Source | None = None,
    ) -> dict[str, list[int]]:
        """Loads new and changed batches of the given tables and returns their batch numbers.

        Foreign keys are validated against the stored parent tables, or against `parents` if given.
        Each table starts as soon as its parents finish, so independent tables load concurrently.
        A failure stops that table and its descendants, and is raised once the others finish.
        """
        _validate_table_names(names)
        tables = open_source(self.spark, source)
        futures = {}
        pool_lock = Lock()
        sampled_tables = {
            name for loaded in self.loaded.values() for name in loaded.policy.draws_from
        }
        open_pool = cache(lambda name: self.loaded[name].key_pool())

        def get_shared_pool(name: str) -> KeyPool:
            with pool_lock:
                return open_pool(name)

        def get_parent_pools(loaded: LoadedTable) -> dict[str, KeyPool]:
            if parents is not None:
                table_path = f"{self.path}/{loaded.table.name}"
                return build_parent_key_pools(
                    self.spark, parents, loaded.policy, table_path
                )
            for name in set(names).intersection(loaded.table.parents):
                futures[name].result()
            return {name: get_shared_pool(name) for name in loaded.table.parents}

        def load_pending_batches(loaded: LoadedTable) -> list[int]:
            batches = loaded.pending(get_batch_fingerprints(tables, loaded.table))
            if batches:
                rows = read_batches(tables, loaded.table, list(batches))
                delivery = Delivery.of(
                    loaded.policy, rows, batches, get_parent_pools(loaded), seed
                )
                loaded.load(delivery, list(batches))
                if loaded.table.name in sampled_tables:
                    get_shared_pool(loaded.table.name).number()
            return list(batches)

        with scratch_scope(self.spark), ThreadPoolExecutor(
            len(self.loaded)
        ) as thread_pool:
            for name in (name for name in TABLES if name in names):
                futures[name] = submit(
                    self.spark, thread_pool, load_pending_batches, self.loaded[name]
                )
        return {name: future.result() for name, future in futures.items()}

    def publish(self, name: str) -> None:
        """Registers the partitions of all committed batches in the catalog database's tables."""
        for table, loaded in self.loaded.items():
            add_load_partitions(self.spark, name, table, loaded.folders())

    def tables(self) -> dict[str, DataFrame]:
        """Returns the typed tables by name, for use as the source of any report."""
        return {name: loaded.rows() for name, loaded in self.loaded.items()}

    def report(self) -> DataFrame:
        """Returns the load report for every table and batch."""
        return reduce(
            DataFrame.unionByName, (loaded.report() for loaded in self.loaded.values())
        )

    def audit(self) -> DataFrame:
        """Counts each table's rows read, dropped and stored, and key violations in stored rows."""
        tables = self.tables()
        report_df = self.report().select(
            "table_name",
            "rows_read",
            (col(DROPPED) + col(ABORTED)).alias("rows_dropped"),
        )
        count_columns = (
            "rows_read",
            "rows_dropped",
            "rows_stored",
            "broken_references",
            "repeated_keys",
        )
        table_names_df = self.spark.range(1).select(
            explode(lit(list(TABLES))).alias("table_name")
        )
        return (
            table_names_df.unionByName(report_df, allowMissingColumns=True)
            .unionByName(
                _count_rows_and_duplicate_keys(tables), allowMissingColumns=True
            )
            .unionByName(
                _count_foreign_key_violations(tables), allowMissingColumns=True
            )
            .groupBy("table_name")
            .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns))
        )


def _validate_table_names(names: Collection[str]) -> None:
    if unknown := set(names) - TABLES.keys():
        raise ValueError(f"no such tables: {', '.join(sorted(unknown))}")


def _numbered(dfs: dict[str, DataFrame], label: str) -> DataFrame:
    """Like `union_with_label`, but uses the table index, which is cheaper to shuffle than its name."""
    labeled_dfs = (
        df.select(lit(_TABLE_INDEXES[name]).alias(label), "*")
        for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def _sum_counts_by_table(counts: DataFrame, *names: str) -> DataFrame:
    totals = counts.groupBy("table_no").agg(
        *(F.sum(name).alias(name) for name in names)
    )
    return totals.select(
        lit(list(_TABLE_INDEXES))[col("table_no")].alias("table_name"), *names
    )


def _count_rows_and_duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts stored rows and duplicate keys per table.

    Keys have at most two columns, so all tables share one shuffle. Stored keys are rarely
    duplicated, so partial aggregation before the shuffle would not help.
    """

    def select_keys(name: str) -> DataFrame:
        first, second, *_ = *unique_keys(TABLES[name])[0], lit(None)
        return tables[name].select(
            first.alias("id"), second.cast("string").alias("rest")
        )

    group_columns = "id", "table_no", "rest"
    counts = (
        _numbered({name: select_keys(name) for name in TABLES}, "table_no")
        .repartition(*group_columns)
        .groupBy(*group_columns)
        .agg(count("*").alias("rows_stored"), (count("*") - 1).alias("repeated_keys"))
    )
    return _sum_counts_by_table(counts, "rows_stored", "repeated_keys")


def _count_foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts foreign key violations per table.

    Foreign keys are aggregated by value before the join to avoid skew from hot keys. The id is the
    first join key because sorting is fastest when the leading key has high cardinality.
    """

    def explode_foreign_keys(name: str) -> DataFrame:
        pairs = (
            struct(
                lit(_TABLE_INDEXES[field.parent]).alias("parent"),
                col(field.name).alias("id"),
            )
            for field in TABLES[name].foreign_keys
        )
        return tables[name].select(inline(array(*pairs)))

    child_keys = {
        name: explode_foreign_keys(name)
        for name, table in TABLES.items()
        if table.foreign_keys
    }
    parents = sorted({name for table in TABLES.values() for name in table.parents})
    parent_keys = {
        name: tables[name].select(col(TABLES[name].key[0]).alias("id"))
        for name in parents
    }
    violations_df = (
        _numbered(child_keys, "table_no")
        .filter(col("id").isNotNull())
        .groupBy("id", "parent", "table_no")
        .agg(count("*").alias("broken_references"))
        .join(
            _numbered(parent_keys, "parent").hint("merge"),
            ["id", "parent"],
            "left_anti",
        )
    )
    return _sum_counts_by_table(violations_df, "broken_references")


def load_database(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
    seed: int = DEFAULT_SEED,
    repair: bool = True,
) -> DataFrame:
    """Creates the hospital database, runs all loads in dependency order and audits the result.

    Args:
        source: Source tables, or a folder of Parquet or CSV files.
        target: The database folder. Defaults to the catalog location of `database` if given, or a
            scratch path otherwise. Rerunning with the same target resumes an interrupted load.
        database: The catalog database to register the tables in. Derived from `target` by default.
    """
    with _sync_catalog(spark, target, database, repair) as hospital_db:
        hospital_db.load(source, seed)
    return hospital_db.audit()


def load_csv_delivery(
    spark: SparkSession,
    folder: str,
    target: str,
    database: str | None = None,
    seed: int = DEFAULT_SEED,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Loads the CSV files that landed in a folder since the last run, in dependency order.

    Each table is read from `<table>.csv`, which the next delivery may overwrite. Tables with a
    missing or unchanged file are not modified. Returns one row per newly read record: its position,
    whether it was `padded` for missing fields, its outcome and, for tables with a single-column
    primary key, its `stored_id`.

    If `tables` is given, only those tables are loaded, a missing file is an error, and records from
    a file that was redelivered unchanged are returned as `skipped`.
    """
    _validate_table_names(tables)
    Location(spark, folder).require()
    source = Folder(spark, folder)
    names = tables or [
        n
        for n, table in TABLES.items()
        if source.csv_path(resolve_source_table(source, table))
    ]
    if not tables and (missing := [name for name in TABLES if name not in names]):
        log.warning("%s has no file for %s", folder, ", ".join(missing))
    with _sync_catalog(spark, target, database) as hospital_db:
        loaded_batches = hospital_db.load(source, seed, names)

    def get_table_outcomes(name: str) -> DataFrame:
        key = TABLES[name].key
        return _get_record_outcomes_with_padding(
            source, hospital_db.loaded[name], loaded_batches[name]
        ).select(
            lit(name).alias("table_name"),
            BATCH_NO,
            POSITION,
            "padded",
            "outcome",
            (col(key[0]) if len(key) == 1 else lit(None))
            .cast("bigint")
            .alias("stored_id"),
        )

    outcome_dfs = (
        get_table_outcomes(name) for name in names if tables or loaded_batches[name]
    )
    return reduce(
        DataFrame.unionByName,
        [create_empty_df(spark, RECORD_OUTCOMES_SCHEMA), *outcome_dfs],
    )


def load_csv_tree(
    spark: SparkSession,
    path: str,
    table: str,
    target: str,
    database: str | None = None,
    source: Source | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Loads a CSV file, or all files under a folder recursively, into one table as one delivery.

    Files may share a name and differ in column order and line endings. They are ordered by path, in
    code point order. Foreign keys are validated against the database, or against `source` if given.

    Returns one row per record: its file's relative `path`, its `position` in that file, its outcome
    and its stored values. If the files are unchanged since the last load, every record is `skipped`.
    """
    _validate_table_names([table])
    tree_source = CsvTreeSource(spark, path, table)
    with _sync_catalog(spark, target, database) as hospital_db:
        loaded_batches = hospital_db.load(tree_source, seed, [table], parents=source)
    loaded = hospital_db.loaded[table]
    return _get_record_outcomes(tree_source, loaded, loaded_batches[table]).select(
        col(PATH).alias("path"),
        col(FILE_POSITION).alias(POSITION),
        "outcome",
        *(column.name for column in loaded.policy.reported),
    )


def _get_record_positions(
    source: Folder, loaded: LoadedTable, batches: Sequence[int]
) -> DataFrame:
    source_table = resolve_source_table(source, loaded.table)
    records = get_feed_rows(
        {source_table: source.records(source_table, batches)}, loaded.table
    )
    return records.select(
        ROW_SEQ, BATCH_NO, POSITION, PATH, FILE_POSITION, SURPLUS_FIELDS
    )


def _get_record_outcomes(
    source: Folder, loaded: LoadedTable, batches: Sequence[int]
) -> DataFrame:
    """Returns record positions and outcomes for `batches`; if it is empty, all are `skipped`."""
    outcomes = loaded.outcomes() if batches else loaded.outcomes().limit(0)
    return (
        _get_record_positions(source, loaded, batches)
        .join(outcomes, ROW_SEQ, "left")
        .fillna({"outcome": SKIPPED})
    )


def _get_record_outcomes_with_padding(
    source: Folder, loaded: LoadedTable, batches: Sequence[int]
) -> DataFrame:
    """Like `_get_record_outcomes`, but adds `padded` and locates records only by batch and `position`.

    The position is derived from `row_seq`, so only records with missing fields need to be joined.
    """
    has_missing_fields = col(SURPLUS_FIELDS) < 0
    if not batches:
        return _get_record_outcomes(source, loaded, batches).withColumn(
            "padded", has_missing_fields
        )
    fingerprints = get_batch_fingerprints(source, loaded.table)
    padded_df = flag_rows(
        _get_record_positions(source, loaded, batches).filter(has_missing_fields),
        "padded",
    )
    outcomes = loaded.outcomes(BATCH_NO).filter(col(BATCH_NO).isin(*batches))
    return (
        sparse_join(
            outcomes,
            [padded_df],
            ROW_SEQ,
            sum(fingerprints[batch_no].size for batch_no in batches),
        )
        .withColumn(
            POSITION, col(ROW_SEQ) - (col(BATCH_NO) - 1).cast("bigint") * ROWS_PER_BATCH
        )
        .fillna({"padded": False})
    )


def load_without_repairs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
    tables: Sequence[str] = tuple(TABLES),
) -> DataFrame:
    """Loads tables, quarantining invalid rows instead of resampling, renumbering or aborting.

    Returns one row per source row, with all of its error types in `reasons`. A foreign key must
    match a parent row accepted in this run or, for a parent not in `tables`, in an earlier run.
    """
    with _sync_catalog(spark, target, database, repair=False) as hospital_db:
        hospital_db.load(source, names=tables)
    is_accepted = col("outcome") == INSERTED
    result_columns = (
        ROW_SEQ,
        is_accepted.alias("accepted"),
        strict.extract_error_types("reason").alias("reasons"),
    )
    outcomes = {name: hospital_db.loaded[name].outcomes("reason") for name in tables}
    return union_with_label(
        {name: rows.select(*result_columns) for name, rows in outcomes.items()}
    )


@contextmanager
def _sync_catalog(
    spark: SparkSession, target: str | None, database: str | None, repair: bool = True
) -> Iterator[Database]:
    """Creates the catalog tables on entry and publishes all committed batches on exit."""
    if database and not target:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        target = spark.catalog.getDatabase(database).locationUri
    hospital_db = Database(spark, target or new_scratch_path(spark, "database"), repair)
    database = (
        database
        or f"hospital_{uuid.uuid5(uuid.NAMESPACE_URL, hospital_db.path).hex[:12]}"
    )
    create_tables(spark, database, TABLES.values(), hospital_db.path)
    try:
        yield hospital_db
    finally:
        hospital_db.publish(database)


def load_report(
    spark: SparkSession, source: Source, table: str = "visits", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Dry-runs a table load in scratch space and reports the row outcomes per batch."""
    return load_table(spark, source, POLICIES[table], seed=seed).report().drop(LOAD)
