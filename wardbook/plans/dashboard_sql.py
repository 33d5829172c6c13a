"""DuckDB SQL queries for the dashboard's filter options, KPIs and charts."""

from wardbook.plans.wide_table_sql import TYPED_LINES

_LINES_CTE = f"WITH lines AS MATERIALIZED ({TYPED_LINES})"


def _build_kpi_query(filters: list[str], kpi_exprs: str) -> str:
    filter_cols = ", ".join(
        f"if(grouping(l.{name}) = 1, 'All', l.{name}) AS {name}" for name in filters
    )
    having_condition = " AND ".join(
        f"(grouping(l.{name}) = 1 OR l.{name} <> 'All')" for name in filters
    )
    cube_cols = ", ".join(f"l.{name}" for name in filters)
    return f"""{_LINES_CTE} SELECT {filter_cols}, {kpi_exprs} FROM lines l
        GROUP BY CUBE ({cube_cols}) HAVING count(*) > 0 AND {having_condition}"""


def _mode_expr(column: str) -> str:
    sort_keys = f"[{{rank: -e.value::BIGINT, label: e.key}} FOR e IN map_entries(histogram({column}))]"
    return f"list_min({sort_keys}).label"


def _build_chart_select(
    name: str, label: str, value_expr: str = "count(*)", shares=False, top=None
) -> str:
    pct_expr = (
        "100 * count(*) / sum(count(*)) OVER (PARTITION BY selection)"
        if shares
        else "NULL"
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY selection ORDER BY count(*) DESC, {label})"
    )
    return f"""
        SELECT selection, '{name}' AS chart, {label} AS label, ({value_expr})::DOUBLE AS value,
               ({pct_expr})::DOUBLE AS pct
        FROM selected WHERE {label} IS NOT NULL GROUP BY selection, {label}
        {f"QUALIFY {rank_expr} <= {top}" if top else ""}"""


def _charts(condition: str, *chart_selects: str) -> str:
    return f"""{_LINES_CTE}, selected AS (
        SELECT 'all' AS selection, * FROM lines
        UNION ALL SELECT 'filtered', * FROM lines WHERE {condition})
        {" UNION ALL ".join(chart_selects)}"""


FILTER_OPTIONS = _LINES_CTE + " UNION ".join(
    f"""
    SELECT '{name}' AS filter_name, {name} AS choice FROM lines WHERE {name} IS NOT NULL
    UNION SELECT '{name}', 'All'"""
    for name in (
        "department_name gender country disease_name severity_level payment_status method".split()
    )
)

OVERVIEW_KPIS = _build_kpi_query(
    ["department_name", "gender", "country"],
    """count(DISTINCT doctor_id) AS employees, avg(salary) AS avg_salary,
    count(DISTINCT l.department_name) AS departments,
    100 * count(*) FILTER (l.gender = 'female') / count(*) AS female_pct""",
)

TREATMENT_KPIS = _build_kpi_query(
    ["disease_name", "severity_level"],
    f"""count(DISTINCT patient_id) AS patients, {_mode_expr("l.disease_name")} AS top_disease,
    avg(prescription_cost) AS avg_cost, count(DISTINCT equipment_name) AS devices""",
)

FINANCE_KPIS = _build_kpi_query(
    ["payment_status", "method"],
    f"""coalesce(sum(amount), 0)::DECIMAL(20,2) AS total_revenue, avg(amount) AS avg_transaction,
    100 * count(*) FILTER (l.payment_status = 'completed') / count(*) AS completed_pct,
    {_mode_expr("l.method")} AS top_method""",
)

OVERVIEW_CHARTS = _charts(
    "country = 'Veldoria'",
    _build_chart_select("rows_by_department", "department_name"),
    _build_chart_select("gender_distribution", "gender", shares=True),
    _build_chart_select("avg_salary_by_department", "department_name", "avg(salary)"),
)

TREATMENT_CHARTS = _charts(
    "severity_level = 'high'",
    _build_chart_select("top_diseases", "disease_name", top=10),
    _build_chart_select("severity_distribution", "severity_level", shares=True),
    _build_chart_select(
        "avg_cost_by_disease", "disease_name", "avg(prescription_cost)"
    ),
)

FINANCE_CHARTS = _charts(
    "payment_status = 'completed' AND method = 'insurance'",
    _build_chart_select("status_distribution", "payment_status", shares=True),
    _build_chart_select("method_distribution", "method", shares=True),
    _build_chart_select("revenue_by_month", "month_year", "coalesce(sum(amount), 0)"),
)
