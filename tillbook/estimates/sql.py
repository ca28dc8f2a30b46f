"""DuckDB reference queries that compute the exact results used to validate the estimates."""

from tillbook.star.sql import WITH_STAR

EXACT_DISTINCT_COUNTS_SQL = """
    SELECT grouping(region, year) AS level, region, year, count(*) AS raw_rows,
        count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
        count(DISTINCT product_id) AS products
    FROM (SELECT *, year(order_date) AS year FROM sales_raw) GROUP BY CUBE (region, year)"""

LIFETIME_SALES_SQL = f"""{WITH_STAR}
    SELECT customer_id, total::DOUBLE AS total_sales FROM spend WHERE total IS NOT NULL"""

SORTED_LINE_SALES_SQL = f"""{WITH_STAR}
    SELECT sub_category, list(sales::DOUBLE ORDER BY sales) AS amounts
    FROM order_lines JOIN keyed_products USING (product_id) WHERE sales IS NOT NULL GROUP BY 1"""

DOMINANT_IDS_SQL = """
    SELECT kind, id, count(*) AS estimated_rows, (SELECT count(*) FROM sales_raw) AS total_rows
    FROM (SELECT customer_id AS customer, product_id AS product FROM sales_raw)
    UNPIVOT (id FOR kind IN (customer, product))
    GROUP BY kind, id HAVING estimated_rows >= 0.004 * total_rows"""
