"""The star schema tables in plain DuckDB SQL, and SQL fragments shared with other packages.

Each package's ``sql`` module is a reference implementation, written for clarity rather than scale.
The tests compare the output of the Spark jobs against it.
"""


def select_order_lines(source: str) -> str:
    """Return SQL selecting the distinct, rounded order lines from a flat sales table."""
    return f"""
        SELECT DISTINCT order_id, order_date, ship_date, ship_mode, customer_id, product_id,
            sales, quantity, discount, profit
        FROM ({with_rounded_amounts(source)})"""


def with_rounded_amounts(source: str) -> str:
    """Return SQL selecting ``source`` with sales, discount and profit rounded to the cent."""
    return f"""
        SELECT * REPLACE (
            round(sales, 2) AS sales, round(discount, 2) AS discount, round(profit, 2) AS profit)
        FROM {source}"""


def ratio(dividend: str, divisor: str, places: int = 2) -> str:
    """Return SQL for a quotient rounded once. Uses integers, as DuckDB divides in floating point."""
    numerator = f"(({dividend})::DECIMAL(34, 2) * 100)::HUGEINT"
    denominator = f"nullif((({divisor})::DECIMAL(34, 2) * 100)::HUGEINT, 0)"
    scaled = f"(abs({numerator}) * {2 * 10**places} + abs({denominator})) // (2 * abs({denominator}))"
    return (
        f"(sign({numerator}) * sign({denominator}) * ({scaled}))::DOUBLE / {10**places}"
    )


def percent(part: str, total: str) -> str:
    """Return SQL for ``part`` as a percentage of ``total``, rounded to one decimal place."""
    return ratio(f"({part}) * 100", total, places=1)


WITH_STAR = f"""
WITH order_lines AS ({select_order_lines("sales_raw")}),
customer_rows AS (
    SELECT customer_id, customer_name, segment, city, state, region, country
    FROM sales_raw GROUP BY ALL),
product_rows AS (
    SELECT product_id, product_name, category, sub_category FROM sales_raw GROUP BY ALL),
keyed_customers AS (
    SELECT customer_id, customer_name, segment, city, state, region, country
    FROM sales_raw WHERE customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id
        ORDER BY order_date, order_id, customer_name, segment, city, state, region, country)),
keyed_products AS (
    SELECT * FROM product_rows WHERE product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id
        ORDER BY product_name, category, sub_category)),
spend AS (
    SELECT customer_id, sum(sales) AS total, count(DISTINCT order_id) AS order_count,
        max(order_date) AS last_date
    FROM order_lines WHERE customer_id IS NOT NULL GROUP BY ALL)"""

CUSTOMERS_SQL = f"{WITH_STAR} SELECT * FROM customer_rows"

PRODUCTS_SQL = f"{WITH_STAR} SELECT * FROM product_rows"

PLAIN_AMOUNTS = (
    "sales::DOUBLE AS sales, discount::DOUBLE AS discount, profit::DOUBLE AS profit"
)

ORDER_LINES_SQL = f"{WITH_STAR} SELECT * REPLACE ({PLAIN_AMOUNTS}) FROM order_lines"

KEYED_CUSTOMERS_SQL = f"{WITH_STAR} SELECT * FROM keyed_customers"

KEYED_PRODUCTS_SQL = f"{WITH_STAR} SELECT * FROM keyed_products"
