"""DuckDB reference queries that recompute the final output of each warehouse job from scratch."""

from tillbook.plans.analysis import REPORTS
from tillbook.quality.sql import TABLE_ROW_COUNTS_SQL
from tillbook.reports import sql as reports_sql
from tillbook.schema import CUSTOMER_ATTRIBUTES
from tillbook.sources.sql import PLAIN_SALES_COLUMNS, WITH_RECORDS
from tillbook.star.sql import WITH_STAR, select_order_lines, with_rounded_amounts

LOAD_SALES_CSV_SQL = f"{WITH_RECORDS} SELECT {PLAIN_SALES_COLUMNS} FROM loaded"

CSV_REJECTED_RECORDS_SQL = f"""{WITH_RECORDS}
    SELECT file_id, record_no, reason, octet_length(content) AS bytes
    FROM judged WHERE reason IS NOT NULL"""

_REPORT_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}', 'report', count(*) FROM ({getattr(reports_sql, f'{name.upper()}_SQL')})"
    for name in REPORTS
)

ANALYSIS_OUTPUTS_SQL = f"""{WITH_RECORDS},
    sales_raw AS MATERIALIZED (SELECT * FROM loaded)
    SELECT tbl AS output, 'table' AS kind, rows FROM ({TABLE_ROW_COUNTS_SQL})
    UNION ALL {_REPORT_COUNTS}"""

_WITH_CORRECTED = f"""{WITH_STAR},
    winners AS (
        SELECT * FROM sales_corrections WHERE change_type IN ('upsert', 'delete')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC)),
    added AS (
        SELECT * EXCLUDE (change_id, changed_at, change_type)
        FROM winners WHERE change_type = 'upsert'),
    corrected AS (
        SELECT * FROM sales_raw ANTI JOIN winners USING (row_id)
        UNION ALL BY NAME SELECT * FROM added),
    both_stages AS (
        SELECT *, false AS is_new FROM order_lines
        UNION ALL SELECT *, true FROM ({select_order_lines("corrected")}))"""

MERGE_CORRECTIONS_SQL = f"{_WITH_CORRECTED} SELECT {PLAIN_SALES_COLUMNS} FROM corrected"

_SALES_COLUMN_BY_REPORT = {}
_REPORT_TOTALS = " UNION ALL ".join(f"""SELECT '{name}', count(*),
            sum({_SALES_COLUMN_BY_REPORT.get(name, "total_sales")}::DECIMAL(18, 2))::DOUBLE
        FROM ({getattr(reports_sql, f"{name.upper()}_SQL")})""" for name in REPORTS)
_OUTPUT_TOTALS = f"""
    SELECT tbl AS output, rows, CASE tbl
        WHEN 'sales_raw' THEN (SELECT sum(sales)::DOUBLE FROM sales_raw)
        WHEN 'order_lines' THEN (SELECT sum(sales)::DOUBLE FROM ({select_order_lines("sales_raw")}))
    END AS sales
    FROM ({TABLE_ROW_COUNTS_SQL}) UNION ALL {_REPORT_TOTALS}"""

REFRESH_SALES_ANALYSIS_SQL = f"""
    WITH delivered AS MATERIALIZED (
        SELECT * FROM sales_raw UNION ALL BY NAME SELECT * FROM sales_feed),
    refreshed AS MATERIALIZED (
        WITH sales_raw AS (SELECT * FROM delivered)
        SELECT * FROM ({_WITH_CORRECTED} SELECT * FROM corrected)),
    later AS (WITH sales_raw AS (SELECT * FROM refreshed) SELECT * FROM ({_OUTPUT_TOTALS}))
    SELECT output, earlier.rows AS rows_before, later.rows AS rows_after,
        earlier.sales AS sales_before, later.sales AS sales_after
    FROM ({_OUTPUT_TOTALS}) AS earlier JOIN later USING (output)"""

REFRESH_CUSTOMER_TOTALS_SQL = f"""{_WITH_CORRECTED}
    SELECT customer_id,
        coalesce(sum(sales) FILTER (NOT is_new), 0)::DOUBLE AS old_sales,
        coalesce(sum(sales) FILTER (is_new), 0)::DOUBLE AS new_sales,
        count(DISTINCT order_id) FILTER (NOT is_new) AS old_orders,
        count(DISTINCT order_id) FILTER (is_new) AS new_orders
    FROM both_stages WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING old_sales <> new_sales OR old_orders <> new_orders"""

REBUILD_CHANGED_MONTHS_SQL = f"""{_WITH_CORRECTED},
    touched AS (
        SELECT order_date FROM sales_raw SEMI JOIN winners USING (row_id)
        UNION SELECT order_date FROM added),
    months AS (
        SELECT date_trunc('month', order_date)::DATE AS order_month,
            count(*) FILTER (NOT is_new) AS lines_before, count(*) FILTER (is_new) AS lines_after,
            sum(sales) FILTER (is_new)::DOUBLE AS sales_after
        FROM both_stages GROUP BY 1)
    SELECT *, EXISTS (
        SELECT 1 FROM touched WHERE date_trunc('month', order_date) IS NOT DISTINCT FROM order_month
    ) AS rewritten
    FROM months"""

APPEND_NEW_LINES_SQL = f"""{WITH_STAR},
    arrivals AS (
        SELECT *, date_trunc('month', received_at)::DATE AS load_month
        FROM ({with_rounded_amounts("sales_feed")})),
    first_arrivals AS (
        SELECT min(load_month) AS load_month
        FROM (SELECT * FROM arrivals UNION ALL BY NAME SELECT * FROM order_lines)
        GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales,
            quantity, discount, profit
        HAVING count(delivery_id) = count(*))
    SELECT load_month, delivered, coalesce(added, 0) AS inserted,
        ((SELECT count(*) FROM order_lines) + sum(inserted) OVER (ORDER BY load_month))::BIGINT
            AS table_rows
    FROM (SELECT load_month, count(*) AS delivered FROM arrivals GROUP BY ALL)
    LEFT JOIN (SELECT load_month, count(*) AS added FROM first_arrivals GROUP BY ALL)
        USING (load_month)"""

_ATTRIBUTES = ", ".join(CUSTOMER_ATTRIBUTES)

UPSERT_CUSTOMERS_SQL = f"""{WITH_STAR},
    latest AS (
        SELECT customer_id, {_ATTRIBUTES} FROM sales_feed WHERE customer_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id ORDER BY placed_at DESC, delivery_id DESC)),
    changed AS (SELECT * FROM latest EXCEPT SELECT * FROM keyed_customers)
    SELECT *, 'unchanged' AS status FROM keyed_customers ANTI JOIN changed USING (customer_id)
    UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN keyed_customers USING (customer_id)
    UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN keyed_customers USING (customer_id)"""
