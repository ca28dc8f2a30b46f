"""DuckDB reference queries for each model's scored rows and ground truth, without predictions."""

from tillbook.star.sql import WITH_STAR

_WITH_RECENCY = f"""{WITH_STAR},
    aged AS (
        SELECT *, (SELECT max(order_date) FROM sales_raw) - order_date AS age
        FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    purchases AS (
        SELECT customer_id, product_id, max(age) >= 180 AS known
        FROM aged WHERE product_id IS NOT NULL GROUP BY ALL)"""

SEGMENTED_CUSTOMERS_SQL = f"""{WITH_STAR}
    SELECT customer_id, (SELECT max(order_date) FROM sales_raw) - last_date AS recency_days,
        order_count AS orders, total::DOUBLE AS total_sales
    FROM spend WHERE total > 0 AND last_date IS NOT NULL"""

RETURNS_AFTER_CUTOFF_SQL = f"""{_WITH_RECENCY}
    SELECT customer_id, min(age) FILTER (age >= 180) - 180 AS recency_days,
        min(age) < 180 AS returned
    FROM aged GROUP BY customer_id HAVING max(age) >= 180"""

SALES_AROUND_CUTOFF_SQL = f"""{_WITH_RECENCY}
    SELECT customer_id,
        coalesce(sum(sales) FILTER (age BETWEEN 365 AND 729), 0)::DOUBLE AS previous_sales,
        coalesce(sum(sales) FILTER (age < 365), 0)::DOUBLE AS actual_sales
    FROM aged GROUP BY customer_id HAVING max(age) >= 365"""

LATEST_YEAR_LINES_SQL = f"""{WITH_STAR}
    SELECT order_id, product_id, sales::DOUBLE AS sales, discount::DOUBLE AS discount,
        profit::DOUBLE AS profit
    FROM order_lines WHERE sales IS NOT NULL
    QUALIFY year(order_date) = max(year(order_date)) OVER ()"""

PURCHASES_SQL = f"{_WITH_RECENCY} SELECT * FROM purchases"

RECOMMENDATION_POSITIONS_SQL = f"""{_WITH_RECENCY}
    SELECT customer_id, unnest(generate_series(1, least(
        5, (SELECT count(DISTINCT product_id) FROM purchases WHERE known) - count(*)
    ))) AS position
    FROM purchases WHERE known GROUP BY customer_id"""

HELD_OUT_MONTHS_SQL = f"""{WITH_STAR},
    counted AS (
        SELECT sub_category, sales, date_trunc('month', order_date) AS ordered,
            max(ordered) OVER () AS latest
        FROM order_lines JOIN keyed_products USING (product_id)
        WHERE sub_category IS NOT NULL AND order_date IS NOT NULL)
    SELECT sub_category, (latest - to_months(back))::DATE AS month,
        coalesce(sum(sales) FILTER (ordered = latest - to_months(back)), 0)::DOUBLE AS actual_sales
    FROM (SELECT *, unnest(range(6)) AS back FROM counted) GROUP BY 1, 2"""
