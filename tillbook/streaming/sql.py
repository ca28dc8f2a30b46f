"""DuckDB batch queries that compute each stream's expected final output over the full feed."""

from tillbook.star.sql import (
    PLAIN_AMOUNTS,
    WITH_STAR,
    select_order_lines,
    with_rounded_amounts,
)

_WITH_FEED = f"{WITH_STAR}, feed_lines AS ({select_order_lines('sales_feed')})"

STREAM_STAR_SCHEMA_SQL = (
    f"{_WITH_FEED} SELECT * REPLACE ({PLAIN_AMOUNTS}) FROM feed_lines"
)

STREAM_CUSTOMER_TOTALS_SQL = f"""{_WITH_FEED}
    SELECT customer_id, count(*) AS lines, count(DISTINCT order_id) AS total_orders,
        sum(sales)::DOUBLE AS total_sales, sum(profit)::DOUBLE AS total_profit,
        max(order_date) AS last_order_date
    FROM feed_lines WHERE customer_id IS NOT NULL GROUP BY customer_id"""

STREAM_DAILY_REGION_SALES_SQL = f"""
    WITH on_time AS (
        SELECT DISTINCT placed_at, region, order_id, order_date, ship_date, ship_mode, customer_id,
            product_id, sales, quantity, discount, profit
        FROM ({with_rounded_amounts("sales_feed")})
        WHERE received_at <= placed_at + INTERVAL 48 HOUR)
    SELECT placed_at::DATE AS day, region, count(*) AS lines, sum(sales)::DOUBLE AS total_sales,
        sum(profit)::DOUBLE AS total_profit
    FROM on_time GROUP BY ALL"""

STREAM_TOP_CUSTOMERS_SQL = f"""{_WITH_FEED},
    monthly AS (
        SELECT date_trunc('month', order_date)::DATE AS month, customer_id, sum(sales) AS total
        FROM feed_lines
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL GROUP BY ALL)
    SELECT month, customer_id, total::DOUBLE AS total_sales,
        rank() OVER (PARTITION BY month ORDER BY total DESC) AS rank
    FROM monthly
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY total DESC, customer_id) <= 5"""

STREAM_LARGE_LINE_ALERTS_SQL = f"""{_WITH_FEED},
    new_lines AS (SELECT * FROM feed_lines EXCEPT SELECT * FROM order_lines),
    bests AS (SELECT customer_id, max(sales) AS best FROM order_lines GROUP BY customer_id)
    SELECT order_id, customer_id, product_id, sales::DOUBLE AS sales, best::DOUBLE AS previous_best,
        coalesce(new_lines.sales > best, false) AS is_record
    FROM new_lines LEFT JOIN bests USING (customer_id)
    WHERE new_lines.sales * (SELECT count(sales) FROM order_lines)
        > (SELECT sum(sales) FROM order_lines)"""

STREAM_SECOND_PURCHASE_SQL = """
    WITH watched AS (
        SELECT customer_id, min(order_id) AS first_order_id, min(order_date) AS first_order_date
        FROM sales_raw WHERE order_id IS NOT NULL
        GROUP BY customer_id HAVING count(DISTINCT order_id) = 1)
    SELECT customer_id, first_order_id, first_order_date, order_id AS second_order_id,
        placed_at AS second_placed_at, placed_at::DATE - first_order_date AS days_between
    FROM sales_feed JOIN watched USING (customer_id)
    WHERE placed_at IS NOT NULL AND order_id <> first_order_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY placed_at, order_id) = 1"""
