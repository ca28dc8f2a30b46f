"""DuckDB reference queries for the data profiles, audits and row validation."""

from tillbook.schema import SALES_COLUMNS
from tillbook.sources.sql import cast_to_column_type
from tillbook.star.sql import WITH_STAR, with_rounded_amounts

TABLE_ROW_COUNTS_SQL = f"""{WITH_STAR}
    SELECT tbl, rows FROM (
        SELECT (SELECT count(*) FROM sales_raw) AS sales_raw,
            (SELECT count(*) FROM customer_rows) AS customers,
            (SELECT count(*) FROM product_rows) AS products,
            (SELECT count(*) FROM order_lines) AS order_lines
    ) UNPIVOT (rows FOR tbl IN (sales_raw, customers, products, order_lines))"""

DATASET_PROFILE_SQL = """
    SELECT count(*) AS row_count, count(DISTINCT customer_id) AS customers,
        count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
        count(DISTINCT category) AS categories, count(DISTINCT region) AS regions,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM sales_raw"""

COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count(present) AS missing,
        count(present) - count({cast_to_column_type(name, "present")}) AS unparsable,
        count(DISTINCT present) AS distinct_values, max(length(present)) AS max_length
    FROM (SELECT if(trim({name}, ' ') <> '', {name}, NULL) AS present FROM sales_text)"""
    for name in SALES_COLUMNS
)

DIMENSION_KEY_AUDIT_SQL = f"""{WITH_STAR},
    keys AS (
        SELECT 'customers' AS tbl, customer_id AS id, count(*) AS n FROM customer_rows GROUP BY ALL
        UNION ALL SELECT 'products', product_id, count(*) FROM product_rows GROUP BY ALL
        UNION ALL VALUES ('customers', NULL, 0), ('products', NULL, 0))
    SELECT tbl, sum(n)::BIGINT AS rows, count(id) AS distinct_keys,
        max(if(id IS NULL, 0, n)) AS max_rows_per_key
    FROM keys GROUP BY tbl"""

MERGED_LINES_AUDIT_SQL = f"""
    SELECT order_id, customer_id, product_id, sales::DOUBLE AS sales, count(*) AS raw_rows,
        count(DISTINCT row_id) AS row_ids, min(row_id) AS first_row_id,
        (sum(rounded.sales) - rounded.sales)::DOUBLE AS dropped_sales
    FROM ({with_rounded_amounts("sales_raw")}) AS rounded
    GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, product_id, quantity,
        rounded.sales, discount, profit
    HAVING count(*) > 1"""

ORDER_CONFLICTS_SQL = """
    SELECT order_id, count(*) AS raw_rows, count(DISTINCT customer_id) AS customers,
        count(DISTINCT order_date) AS order_dates, count(DISTINCT ship_mode) AS ship_modes
    FROM sales_raw WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING greatest(customers, order_dates, ship_modes) > 1"""

JOIN_INFLATION_AUDIT_SQL = f"""{WITH_STAR}
    SELECT customer_id, count(*) AS dimension_rows, total::DOUBLE AS true_sales,
        sum(total)::DOUBLE AS inflated_sales, rank() OVER (ORDER BY total DESC) AS true_rank,
        rank() OVER (ORDER BY sum(total) DESC) AS inflated_rank
    FROM spend JOIN customer_rows USING (customer_id)
    WHERE total IS NOT NULL GROUP BY customer_id, total"""

VALIDATE_SALES_ROWS_SQL = """
    SELECT row_id, order_id, concat_ws(',',
        if(order_id IS NULL OR customer_id IS NULL OR product_id IS NULL, 'missing_id', NULL),
        if(order_date IS NULL, 'missing_date', NULL),
        if(sales IS NULL OR quantity IS NULL OR discount IS NULL OR profit IS NULL,
            'missing_measure', NULL),
        if(ship_date < order_date, 'shipped_early', NULL),
        if(discount < 0 OR discount > 1, 'bad_discount', NULL),
        if(row_id IN (
            SELECT row_id FROM (SELECT DISTINCT * FROM sales_raw) GROUP BY ALL HAVING count(*) > 1
        ), 'row_id_conflict', NULL)) AS reasons
    FROM sales_raw WHERE reasons <> ''"""
