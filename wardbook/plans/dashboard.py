"""KPIs and chart data for the dashboard's three tabs: overview, treatment and finance.

Averages and percentages are computed over wide table rows, not distinct people. Each KPI set and
chart can also be called directly, as in `top_diseases(wide, {"severity_level": "high"})`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from wardbook.functions.values import month_key
from wardbook.model import MONEY_TOTAL_TYPE
from wardbook.operators.clean import ALL, matches_selection, filter_by_selection
from wardbook.operators.dedup import distinct_values
from wardbook.operators.profile import table_shapes
from wardbook.plans.wide_table import (
    WIDE_TABLE_SCHEMA,
    dashboard_typed_table,
    read_wide_table,
    convert_csv_export,
)
from wardbook.session import run_concurrently
from wardbook.sources.commits import CommitLog
from wardbook.sources.frames import create_report_df
from wardbook.sources.lines import CsvLines
from wardbook.sources.tables import Source

Selection = Mapping[str, str | None]


@dataclass(frozen=True)
class Kpi:
    """A single-column KPI that can be rolled up from partial aggregates.

    Its `kind` is one of:

        distinct    the number of distinct non-null values
        mode        the most frequent non-null value, with ties broken by the smallest value
        total       the monetary sum: 0 if every value is null, and null if there are no rows
        mean        the mean of the non-null values
        percent     the percentage of all rows, including nulls, where the column equals `value`
    """

    kind: str
    column: str
    value: str | None = None

    def parts(self) -> dict[str, Column]:
        """Return the additive partial aggregates needed to compute this KPI."""
        name = self.column
        if self.kind in ("total", "mean"):
            return {f"{name}_sum": F.sum(name), f"{name}_count": count(name)}
        if self.kind == "percent":
            match_count = count_if(col(name) == self.value)
            return {f"{name}_hits": match_count, "all_lines": count("*")}
        return {}

    def rolled_up(self) -> Column:
        """Return the expression that computes the final KPI from pre-aggregated rows.

        Expects one row per value, with the `lines` row count and the partial aggregate columns.
        """
        name = self.column
        value = col(f"{self.column}_value")
        if self.kind == "distinct":
            return count(value)
        if self.kind == "mode":
            sort_key = struct((-col("lines")).alias("rank"), value.alias("value"))
            return F.min(when(value.isNotNull(), sort_key))["value"]
        if self.kind == "total":
            return F.sum(coalesce(f"{name}_sum", lit(0))).cast(MONEY_TOTAL_TYPE)
        if self.kind == "mean":
            return try_divide(
                F.sum(f"{name}_sum").cast("double"), F.sum(f"{name}_count")
            )
        return try_divide(100 * F.sum(f"{name}_hits"), F.sum("all_lines"))


@dataclass(frozen=True)
class KpiSet:
    """A set of named KPIs. At least one must be a distinct count or a mode."""

    figures: Mapping[str, Kpi]

    def __call__(
        self, lines: DataFrame, selection: Selection | None = None
    ) -> DataFrame:
        """Return one row of KPIs for a filter selection, even if no rows match."""
        return self.for_every_selection(
            filter_by_selection(lines, selection or {}), filters=()
        )

    def for_every_selection(
        self, lines: DataFrame, filters: Sequence[str]
    ) -> DataFrame:
        """Return one KPI row per combination of filter values, including `All`, that has data.

        Rows are pre-aggregated before being exploded to their matching selections. Distinct counts
        and modes use one aggregate row per value, so no task collects a selection's set of values.
        """
        kpis = self.figures.values()
        grouping_names = (
            kpi.column for kpi in kpis if kpi.kind in ("distinct", "mode")
        )
        value_cols = {f"{name}_value": col(name) for name in grouping_names}
        partial_aggs = {name: agg for kpi in kpis for name, agg in kpi.parts().items()}
        # Each grouping set covers all rows, so only the first emits partial aggregates to avoid
        # double counting.
        is_first_set = grouping(next(iter(value_cols))) == 0
        partial_df = (
            lines.withColumns(value_cols)
            .groupingSets(
                [[*filters, name] for name in value_cols], *filters, *value_cols
            )
            .agg(
                count("*").alias("lines"),
                *(
                    when(is_first_set, agg).alias(name)
                    for name, agg in partial_aggs.items()
                ),
            )
        )
        for name in filters:
            matches = when(col(name) != ALL, array(lit(ALL), name)).otherwise(
                lit([ALL])
            )
            partial_df = partial_df.withColumn(name, explode(matches))
        return (
            partial_df.groupBy(*filters, *value_cols)
            .agg(*(F.sum(name).alias(name) for name in ("lines", *partial_aggs)))
            .groupBy(*filters)
            .agg(*(kpi.rolled_up().alias(name) for name, kpi in self.figures.items()))
        )


@dataclass(frozen=True)
class Chart:
    """A chart with one data point per non-null value of column `label`, or per month if `monthly`.

    The measure is the row count, unless `mean` or `total` names a column to average or sum.
    `shares` adds each label's percentage of the total, and `top` keeps only the top N labels.
    """

    name: str
    label: str
    mean: str | None = None
    total: str | None = None
    shares: bool = False
    top: int | None = None
    monthly: bool = False

    def __call__(
        self, lines: DataFrame, selection: Selection | None = None
    ) -> DataFrame:
        """Return this chart's data, sorted by descending value for counts and by label otherwise."""
        chart_df = compute_chart_data(lines, [self], {"": selection or {}}).select(
            "label", "value", "pct"
        )
        count_order = [] if self.mean or self.total else [desc("value")]
        return chart_df.orderBy(*count_order, "label")


def compute_chart_data(
    lines: DataFrame, charts: Sequence[Chart], selections: Mapping[str, Selection]
) -> DataFrame:
    """Return `selection`, `chart`, `label`, `value` and `pct` for each chart and named selection."""

    def build_point_struct(chart: Chart) -> Column:
        label = col(chart.label)
        measure = chart.mean or chart.total
        return struct(
            lit(chart.name).alias("chart"),
            (month_key(label) if chart.monthly else label).alias("label"),
            (col(measure) if measure else lit(None)).alias("x"),
        )

    def build_agg(chart: Chart) -> Column:
        if chart.mean:
            return try_divide(F.sum("x").cast("double"), count("x"))
        return (coalesce(F.sum("x"), lit(0)) if chart.total else count("*")).cast(
            "double"
        )

    chart_col = col("chart")
    matched_keys = array(
        *(
            when(matches_selection(selection), key)
            for key, selection in selections.items()
        )
    )
    chart_df = (
        lines.withColumn("selection", explode(matched_keys))
        .filter(col("selection").isNotNull())
        .select("selection", inline(array(*map(build_point_struct, charts))))
        .filter(col("label").isNotNull())
        .groupBy("selection", "chart", "label")
        .agg(
            coalesce(*(when(chart_col == c.name, build_agg(c)) for c in charts)).alias(
                "value"
            )
        )
    )

    def build_window(chart_names: Collection[str]) -> WindowSpec:
        """Partition by selection and chart, and also by label for charts not in `chart_names`."""
        return Window.partitionBy(
            "selection", chart_col, when(~chart_col.isin(*chart_names), col("label"))
        )

    if limits := {chart.name: chart.top for chart in charts if chart.top}:
        chart_limit = coalesce(
            *(when(chart_col == name, limit) for name, limit in limits.items()), lit(1)
        )
        rank = row_number().over(build_window(limits).orderBy(desc("value"), "label"))
        # The literal bound lets Spark apply the limit to each partition before the shuffle.
        is_within_limit = (col("rank") <= max(limits.values())) & (
            col("rank") <= chart_limit
        )
        chart_df = (
            chart_df.withColumn("rank", rank).filter(is_within_limit).drop("rank")
        )
    pct = lit(None).cast("double")
    if pct_charts := [chart.name for chart in charts if chart.shares]:
        total = F.sum("value").over(build_window(pct_charts))
        pct = when(chart_col.isin(*pct_charts), try_divide(100 * col("value"), total))
    return chart_df.withColumn("pct", pct)


overview_kpis = KpiSet(
    {
        "employees": Kpi("distinct", "doctor_id"),
        "avg_salary": Kpi("mean", "salary"),
        "departments": Kpi("distinct", "department_name"),
        "female_pct": Kpi("percent", "gender", "female"),
    }
)
rows_by_department = Chart("rows_by_department", "department_name")
gender_distribution = Chart("gender_distribution", "gender", shares=True)
avg_salary_by_department = Chart(
    "avg_salary_by_department", "department_name", mean="salary"
)

treatment_kpis = KpiSet(
    {
        "patients": Kpi("distinct", "patient_id"),
        "top_disease": Kpi("mode", "disease_name"),
        "avg_cost": Kpi("mean", "prescription_cost"),
        "devices": Kpi("distinct", "equipment_name"),
    }
)
top_diseases = Chart("top_diseases", "disease_name", top=10)
severity_distribution = Chart("severity_distribution", "severity_level", shares=True)
avg_cost_by_disease = Chart(
    "avg_cost_by_disease", "disease_name", mean="prescription_cost"
)

finance_kpis = KpiSet(
    {
        "total_revenue": Kpi("total", "amount"),
        "avg_transaction": Kpi("mean", "amount"),
        "completed_pct": Kpi("percent", "payment_status", "completed"),
        "top_method": Kpi("mode", "method"),
    }
)
payment_status_distribution = Chart(
    "status_distribution", "payment_status", shares=True
)
payment_method_distribution = Chart("method_distribution", "method", shares=True)
revenue_by_month = Chart(
    "revenue_by_month", "payment_date", total="amount", monthly=True
)


@dataclass(frozen=True)
class Tab:
    """A dashboard tab's filter columns, additional input columns, KPIs and charts."""

    filters: tuple[str, ...]
    reads: tuple[str, ...]
    figures: KpiSet
    charts: tuple[Chart, ...]

    def lines(self, spark: SparkSession, source: Source) -> DataFrame:
        return read_wide_table(spark, source, *self.filters, *self.reads)

    def all_figures(self, spark: SparkSession, source: Source) -> DataFrame:
        return self.figures.for_every_selection(self.lines(spark, source), self.filters)

    def all_charts(
        self, spark: SparkSession, source: Source, *choices: str
    ) -> DataFrame:
        selection = dict(zip(self.filters, choices, strict=True))
        return compute_chart_data(
            self.lines(spark, source), self.charts, {"all": {}, "filtered": selection}
        )


OVERVIEW = Tab(
    filters=("department_name", "gender", "country"),
    reads=("doctor_id", "salary"),
    figures=overview_kpis,
    charts=(rows_by_department, gender_distribution, avg_salary_by_department),
)
TREATMENT = Tab(
    filters=("disease_name", "severity_level"),
    reads=("patient_id", "prescription_cost", "equipment_name"),
    figures=treatment_kpis,
    charts=(top_diseases, severity_distribution, avg_cost_by_disease),
)
FINANCE = Tab(
    filters=("payment_status", "method"),
    reads=("amount", "payment_date"),
    figures=finance_kpis,
    charts=(payment_status_distribution, payment_method_distribution, revenue_by_month),
)

TABS = {"overview": OVERVIEW, "treatment": TREATMENT, "finance": FINANCE}

_PANEL_SCHEMA = "panel string, label string, value double, text_value string"


def dashboard_filter_options(spark: SparkSession, source: Source) -> DataFrame:
    """Return the options for each of the seven filters: `All` plus the column's distinct values."""
    filters = [*OVERVIEW.filters, *TREATMENT.filters, *FINANCE.filters]
    distinct_df = distinct_values(read_wide_table(spark, source, *filters), filters)
    default_options = [{"filter_name": name, "choice": ALL} for name in filters]
    return create_report_df(
        spark, default_options, "filter_name string, choice string"
    ).union(distinct_df.filter(col("value") != ALL))


def dashboard_overview_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return doctor and department counts, mean salary and female share per filter combination."""
    return OVERVIEW.all_figures(spark, source)


def dashboard_treatment_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return patient and device counts, top disease and mean cost per filter combination."""
    return TREATMENT.all_figures(spark, source)


def dashboard_finance_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, mean payment, completion rate and top method per filter combination."""
    return FINANCE.all_figures(spark, source)


def dashboard_overview_charts(
    spark: SparkSession,
    source: Source,
    department: str = ALL,
    gender: str = ALL,
    country: str = "Veldoria",
) -> DataFrame:
    """Return overview chart data for `all` rows and for rows `filtered` by the arguments."""
    return OVERVIEW.all_charts(spark, source, department, gender, country)


def dashboard_treatment_charts(
    spark: SparkSession, source: Source, disease: str = ALL, severity: str = "high"
) -> DataFrame:
    """Return treatment chart data for `all` rows and for rows `filtered` by the arguments."""
    return TREATMENT.all_charts(spark, source, disease, severity)


def dashboard_finance_charts(
    spark: SparkSession,
    source: Source,
    status: str = "completed",
    method: str = "insurance",
) -> DataFrame:
    """Return finance chart data for `all` rows and for rows `filtered` by the arguments."""
    return FINANCE.all_charts(spark, source, status, method)


def publish_dashboard(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Convert the export to a typed table once, then write all three tabs' tables to `target`.

    KPIs are precomputed so that a front end can look them up for any filter combination. Returns
    the shape of each written table.
    """
    dashboard_typed_table(spark, source, target)
    results = {"filter_options": dashboard_filter_options(spark, target)}
    for name, tab in TABS.items():
        results[f"{name}_kpis"] = tab.all_figures(spark, target)
        results[f"{name}_charts"] = compute_chart_data(
            tab.lines(spark, target), tab.charts, {"all": {}}
        )
    return table_shapes(_save_tables(spark, results, target))


def run_dashboard(
    spark: SparkSession,
    file: str,
    output: str,
    department: str = ALL,
    gender: str = ALL,
    country: str = ALL,
    disease: str = ALL,
    severity: str = ALL,
    status: str = ALL,
    method: str = ALL,
) -> DataFrame:
    """Read the wide CSV file and compute all three tabs with the given filters.

    The typed table, filter options and each tab's KPIs and charts are written to `output`,
    superseding the previous run in a single commit. If the file's fingerprint is unchanged, parsing
    is skipped and only the tabs are recomputed. Returns `dashboard_panels` for `output`.
    """
    export = CsvLines(spark, file)
    commit_log = CommitLog(spark, output)
    previous_run = [{}, *commit_log.commits()][-1]
    fingerprint = list(export.fingerprint())
    run = commit_log.draft() | {"fingerprint": fingerprint}
    run["reused"] = previous_run.get("fingerprint") == fingerprint
    if run["reused"]:
        wide_df, run["counts"] = (
            _load_run_tables(commit_log, previous_run, [WIDE_TABLE_SCHEMA.name])[
                WIDE_TABLE_SCHEMA.name
            ],
            previous_run["counts"],
        )
        saved_tables, results = {}, {}
    else:
        wide_df, run["counts"] = convert_csv_export(export, commit_log.folder(run))
        saved_tables = {WIDE_TABLE_SCHEMA.name: wide_df}
        results = {"filter_options": dashboard_filter_options(spark, saved_tables)}

    filters = (name for tab in TABS.values() for name in tab.filters)
    filter_values = dict(
        zip(filters, (department, gender, country, disease, severity, status, method))
    )
    for name, tab in TABS.items():
        selection = {column: filter_values[column] for column in tab.filters}
        results[f"{name}_kpis"] = tab.figures(wide_df, selection)
        results[f"{name}_charts"] = compute_chart_data(
            wide_df, tab.charts, {"": selection}
        ).drop("selection")
    saved_tables |= _save_tables(spark, results, commit_log.folder(run))
    table_metadata = {
        name: [run["folder"], df.schema.jsonValue()]
        for name, df in saved_tables.items()
    }
    commit_log.publish(
        run
        | {
            "filters": filter_values,
            "tables": previous_run.get("tables", {}) | table_metadata,
        }
    )
    return dashboard_panels(spark, output)


def open_dashboard(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Load the latest `run_dashboard` tables from `output`, usable as the source for any tab."""
    commit_log = CommitLog(spark, output)
    run = _get_latest_run(commit_log)
    return _load_run_tables(commit_log, run, run["tables"])


def dashboard_panels(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest `run_dashboard` results in `output`, with one row per `panel` and `label`.

    There is one panel per chart, plus `kpi` for the KPIs and `file` for counts of CSV records that
    were kept, were too long or too short, or had multiline notes. If no records were kept, `file` is
    the only panel. `reused` indicates whether the run reused an earlier run's typed table.
    """
    commit_log = CommitLog(spark, output)
    run = _get_latest_run(commit_log)
    record_counts = [
        {"panel": "file", "label": label, "value": n}
        for label, n in run["counts"].items()
    ]
    panels = [create_report_df(spark, record_counts, _PANEL_SCHEMA)]
    for name in TABS if run["counts"]["kept"] else ():
        chart_df, kpi_df = _load_run_tables(
            commit_log, run, [f"{name}_charts", f"{name}_kpis"]
        ).values()
        points_df = chart_df.select(col("chart").alias("panel"), "label", "value")
        panels.append(points_df.withColumn("text_value", lit(None).cast("string")))
        panels.append(_build_kpi_panel(kpi_df))
    return reduce(DataFrame.unionByName, panels).withColumn(
        "reused", lit(run["reused"])
    )


def _get_latest_run(commit_log: CommitLog) -> dict:
    if not (commits := commit_log.commits()):
        raise FileNotFoundError(
            f"input not found: no dashboard has been run into {commit_log.path}"
        )
    return commits[-1]


def _load_run_tables(
    commit_log: CommitLog, run: dict, names: Collection[str]
) -> dict[str, DataFrame]:
    def load_table(name: str) -> DataFrame:
        folder, schema = run["tables"][name]
        reader = commit_log.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(f"{commit_log.path}/{folder}/{name}.parquet")

    return {name: load_table(name) for name in names}


def _build_kpi_panel(figures: DataFrame) -> DataFrame:
    kpi_structs = (
        struct(
            lit(name).alias("label"),
            (lit(None) if dtype == "string" else col(name))
            .cast("double")
            .alias("value"),
            (col(name) if dtype == "string" else lit(None))
            .cast("string")
            .alias("text_value"),
        )
        for name, dtype in figures.dtypes
    )
    return figures.select(lit("kpi").alias("panel"), inline(array(*kpi_structs)))


def _save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict:
    def save_table(name: str) -> DataFrame:
        path = f"{folder}/{name}.parquet"
        tables[name].write.parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    return dict(zip(tables, run_concurrently(spark, save_table, tables)))
