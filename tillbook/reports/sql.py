"""DuckDB SQL versions of the reports. DuckDB sorts nulls last in both directions, as reports do.

Reports with both a keyed and an as-written variant are built by functions that take the name of
the dimension table to join.
"""

from tillbook.star.sql import WITH_STAR, percent, ratio


def _with_totals(customers: str, *attributes: str) -> str:
    """Build CTEs that aggregate order lines by customer ID and ``attributes`` and rank the totals."""
    order_by = "ORDER BY customer_name, segment, region"
    return f"""{WITH_STAR},
    totals AS (
        SELECT customer_id,
            first(customer_name {order_by}) AS customer_name,
            first(segment {order_by}) AS segment,
            first(region {order_by}) AS region,
            sum(sales) AS total, sum(profit) AS profit, count(sales) AS priced_lines,
            count(DISTINCT order_id) AS order_count
        FROM order_lines JOIN {customers} AS c USING (customer_id)
        GROUP BY {", ".join(["customer_id", *[f"c.{name}" for name in attributes]])}),
    ranked AS (
        SELECT *, total::DOUBLE AS total_sales, profit::DOUBLE AS total_profit,
            rank() OVER (ORDER BY total DESC) AS place,
            ntile(4) OVER (ORDER BY total DESC, customer_id, region, customer_name, segment)
                AS band,
            total * count(total) OVER () > sum(total) OVER () AS above_mean,
            {ratio("sum(total) OVER ()", "count(total) OVER ()")} AS mean
        FROM totals)"""


_WITH_LINE_MEAN = f"""{WITH_STAR},
    compared_lines AS (
        SELECT *, sales * count(sales) OVER () > sum(sales) OVER () AS above_mean,
            {ratio("sum(sales) OVER ()", "count(sales) OVER ()")} AS avg_sales
        FROM order_lines)"""

_WITH_ORDERS = f"""{WITH_STAR},
    whole_orders AS (
        SELECT customer_id, order_id, min(order_date) AS order_date, count(*) AS lines,
            sum(sales) AS total, first(product_id ORDER BY sales DESC, product_id) AS top_product_id
        FROM order_lines WHERE customer_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL),
    best_orders AS (
        SELECT * FROM whole_orders
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, order_id) = 1)"""


def _lines_above_average(customers: str, products: str) -> str:
    return f"""{_WITH_LINE_MEAN}
    SELECT order_id, customer_name, product_name, sales::DOUBLE AS sales, avg_sales
    FROM compared_lines JOIN {customers} USING (customer_id) JOIN {products} USING (product_id)
    WHERE above_mean"""


def _customer_running_sales(customers: str) -> str:
    return f"""{WITH_STAR},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id
            ORDER BY order_date, order_id, product_id, sales, customer_name) AS order_sequence
        FROM order_lines JOIN {customers} USING (customer_id))
    SELECT customer_id, customer_name, order_id, order_date, sales::DOUBLE AS sales, order_sequence,
        sum(sales) OVER (PARTITION BY customer_id ORDER BY order_sequence)::DOUBLE AS running_total
    FROM numbered"""


def _customer_totals(customers: str) -> str:
    return f"""{_with_totals(customers, "customer_name", "segment")}
    SELECT customer_id, customer_name, segment, total_sales, order_count AS total_orders
    FROM ranked"""


def _customers_above_average(customers: str) -> str:
    return f"""{_with_totals(customers, "customer_name", "segment")}
    SELECT customer_id, customer_name, segment, total_sales, mean AS avg_total_sales
    FROM ranked WHERE above_mean"""


def _customer_ranking(customers: str) -> str:
    return f"""{_with_totals(customers, "customer_name", "segment", "region")}
    SELECT customer_id, customer_name, segment, region, total_sales, place AS sales_rank,
        dense_rank() OVER (ORDER BY place) AS dense_rank, band AS quartile
    FROM ranked"""


def _top_ranked_customers(customers: str) -> str:
    return f"""{_with_totals(customers, "customer_name", "segment")}
    SELECT customer_id, customer_name, segment, order_count AS total_orders, total_sales,
        place AS rank
    FROM ranked WHERE place <= 3"""


def _customer_scorecard(customers: str) -> str:
    return f"""{_with_totals(customers, "customer_name", "segment", "region")}
    SELECT customer_id, customer_name, segment, region, order_count AS total_orders,
        {ratio("total", "priced_lines")} AS avg_order_value, total_sales, total_profit,
        place AS sales_rank, rank() OVER (ORDER BY profit DESC) AS profit_rank,
        band AS sales_quartile
    FROM ranked"""


def _top_customers(customers: str) -> str:
    return f"""{_with_totals(customers)}
    SELECT customer_id, customer_name, segment, region, order_count AS orders, total_sales,
        total_profit, place AS rank
    FROM ranked ORDER BY place, customer_id LIMIT 5"""


def _bottom_customers(customers: str) -> str:
    return f"""{_with_totals(customers)}
    SELECT customer_id, customer_name, segment, order_count AS orders, total_sales,
        rank() OVER (ORDER BY total) AS rank_from_bottom
    FROM ranked WHERE total IS NOT NULL ORDER BY total, customer_id LIMIT 5"""


def _customer_excess_over_average(customers: str) -> str:
    return f"""{_with_totals(customers)}
    SELECT customer_id, customer_name, segment, total_sales, mean AS avg_customer_sales,
        (total - mean::DECIMAL(30, 2))::DOUBLE AS above_avg_by, place AS rank
    FROM ranked WHERE total > mean::DECIMAL(30, 2)"""


def _category_profitability(products: str) -> str:
    return f"""{WITH_STAR}
    SELECT category, sub_category, count(DISTINCT order_id) AS orders,
        sum(quantity)::BIGINT AS units_sold, sum(sales)::DOUBLE AS total_sales,
        sum(profit)::DOUBLE AS total_profit,
        {percent("sum(profit)", "sum(sales)")} AS profit_margin_pct
    FROM order_lines JOIN {products} USING (product_id) GROUP BY ALL"""


def _regional_performance(customers: str) -> str:
    return f"""{WITH_STAR}
    SELECT region, count(DISTINCT customer_id) AS customer_count,
        count(DISTINCT order_id) AS order_count, sum(sales)::DOUBLE AS total_sales,
        sum(profit)::DOUBLE AS total_profit, rank() OVER (ORDER BY sum(sales) DESC) AS region_rank
    FROM order_lines JOIN {customers} USING (customer_id) GROUP BY region"""


LINES_ABOVE_AVERAGE_SQL = _lines_above_average("keyed_customers", "keyed_products")
CUSTOMER_RUNNING_SALES_SQL = _customer_running_sales("keyed_customers")
CUSTOMER_TOTALS_SQL = _customer_totals("keyed_customers")
CUSTOMERS_ABOVE_AVERAGE_SQL = _customers_above_average("keyed_customers")
CUSTOMER_RANKING_SQL = _customer_ranking("keyed_customers")
TOP_RANKED_CUSTOMERS_SQL = _top_ranked_customers("keyed_customers")
CUSTOMER_SCORECARD_SQL = _customer_scorecard("keyed_customers")
TOP_CUSTOMERS_SQL = _top_customers("keyed_customers")
BOTTOM_CUSTOMERS_SQL = _bottom_customers("keyed_customers")
CUSTOMER_EXCESS_OVER_AVERAGE_SQL = _customer_excess_over_average("keyed_customers")
CATEGORY_PROFITABILITY_SQL = _category_profitability("keyed_products")
REGIONAL_PERFORMANCE_SQL = _regional_performance("keyed_customers")

LINES_ABOVE_AVERAGE_AS_WRITTEN_SQL = _lines_above_average(
    "customer_rows", "product_rows"
)
CUSTOMER_RUNNING_SALES_AS_WRITTEN_SQL = _customer_running_sales("customer_rows")
CUSTOMER_TOTALS_AS_WRITTEN_SQL = _customer_totals("customer_rows")
CUSTOMERS_ABOVE_AVERAGE_AS_WRITTEN_SQL = _customers_above_average("customer_rows")
CUSTOMER_RANKING_AS_WRITTEN_SQL = _customer_ranking("customer_rows")
TOP_RANKED_CUSTOMERS_AS_WRITTEN_SQL = _top_ranked_customers("customer_rows")
CUSTOMER_SCORECARD_AS_WRITTEN_SQL = _customer_scorecard("customer_rows")
TOP_CUSTOMERS_AS_WRITTEN_SQL = _top_customers("customer_rows")
BOTTOM_CUSTOMERS_AS_WRITTEN_SQL = _bottom_customers("customer_rows")
CUSTOMER_EXCESS_OVER_AVERAGE_AS_WRITTEN_SQL = _customer_excess_over_average(
    "customer_rows"
)
CATEGORY_PROFITABILITY_AS_WRITTEN_SQL = _category_profitability("product_rows")
REGIONAL_PERFORMANCE_AS_WRITTEN_SQL = _regional_performance("customer_rows")

CUSTOMER_SHORTLISTS_AS_WRITTEN_SQL = f"""
    SELECT * FROM (
        SELECT 'above_average' AS list, customer_id, total_sales,
            rank() OVER (ORDER BY total_sales DESC) AS rank
        FROM ({CUSTOMERS_ABOVE_AVERAGE_AS_WRITTEN_SQL})
        UNION ALL SELECT 'top_ranked', customer_id, total_sales, rank
        FROM ({TOP_RANKED_CUSTOMERS_AS_WRITTEN_SQL})
        UNION ALL SELECT 'excess', customer_id, total_sales, rank
        FROM ({CUSTOMER_EXCESS_OVER_AVERAGE_AS_WRITTEN_SQL})
        UNION ALL SELECT 'top', customer_id, total_sales, rank
        FROM ({TOP_CUSTOMERS_AS_WRITTEN_SQL})
        UNION ALL SELECT 'bottom', customer_id, total_sales, rank_from_bottom
        FROM ({BOTTOM_CUSTOMERS_AS_WRITTEN_SQL}))
    WHERE total_sales IS NOT NULL"""

SINGLE_ORDER_CUSTOMERS_SQL = f"""{_with_totals("keyed_customers")}
    SELECT customer_id, customer_name, segment, region, order_count, total_sales
    FROM ranked WHERE order_count = 1"""

TOP_LINE_PER_CUSTOMER_SQL = f"""{WITH_STAR}
    SELECT customer_id, customer_name, order_id, sales::DOUBLE AS highest_order_sales
    FROM order_lines JOIN keyed_customers USING (customer_id) WHERE sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sales DESC, order_id) = 1"""

TOP_ORDER_PER_CUSTOMER_SQL = f"""{_WITH_ORDERS}
    SELECT customer_id, customer_name, segment, order_id AS best_order_id,
        total::DOUBLE AS highest_order_value
    FROM best_orders JOIN keyed_customers USING (customer_id)"""

CUSTOMER_ORDER_HISTORY_SQL = f"""{_WITH_ORDERS}
    SELECT customer_id, order_id, order_date, lines, total::DOUBLE AS order_total,
        row_number() OVER history AS order_number,
        order_date - lag(order_date) OVER history AS days_since_previous,
        sum(total) OVER history::DOUBLE AS running_total
    FROM whole_orders WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)"""

YEARLY_SALES_SQL = f"""{WITH_STAR}
    SELECT printf('%04d', year(order_date)) AS year, count(DISTINCT order_id) AS orders,
        sum(sales)::DOUBLE AS total_sales, {ratio("sum(sales)", "count(sales)")} AS avg_order_sales,
        sum(profit)::DOUBLE AS total_profit
    FROM order_lines GROUP BY 1"""

YEARLY_GROWTH_SQL = f"""{WITH_STAR},
    yearly AS (
        SELECT region, category, year(order_date) AS year, sum(sales) AS total
        FROM order_lines
        JOIN keyed_customers USING (customer_id) JOIN keyed_products USING (product_id)
        WHERE order_date IS NOT NULL GROUP BY ALL)
    SELECT this.region, this.category, this.year, this.total::DOUBLE AS total_sales,
        past.total::DOUBLE AS previous_sales,
        if(past.total > 0, {percent("this.total - past.total", "past.total")}, NULL) AS growth_pct
    FROM yearly AS this LEFT JOIN yearly AS past
        ON past.year = this.year - 1 AND past.region IS NOT DISTINCT FROM this.region
        AND past.category IS NOT DISTINCT FROM this.category"""

MONTHLY_SALES_TREND_SQL = f"""{WITH_STAR},
    monthly AS (
        SELECT sub_category, date_trunc('month', order_date)::DATE AS month, sum(sales) AS total
        FROM order_lines JOIN keyed_products USING (product_id)
        WHERE order_date IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT sub_category, unnest((
            SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM monthly
        ))::DATE AS month
        FROM (SELECT DISTINCT sub_category FROM monthly)),
    series AS (
        SELECT grid.*, coalesce(total, 0) AS total
        FROM grid LEFT JOIN monthly
            ON grid.month = monthly.month
            AND grid.sub_category IS NOT DISTINCT FROM monthly.sub_category)
    SELECT sub_category, month, total::DOUBLE AS total_sales,
        {ratio("sum(total) OVER recent", "count(*) OVER recent")} AS moving_avg,
        sum(total) OVER (PARTITION BY sub_category, year(month) ORDER BY month)::DOUBLE
            AS year_to_date
    FROM series WINDOW recent AS (PARTITION BY sub_category ORDER BY month ROWS 2 PRECEDING)"""

SHIPPING_DELAYS_SQL = f"""
    WITH shipments AS (
        SELECT DISTINCT order_id, order_date, ship_mode, ship_date - order_date AS days
        FROM sales_raw WHERE order_id IS NOT NULL AND ship_date >= order_date)
    SELECT ship_mode, year(order_date) AS year, count(*) AS shipments,
        {ratio("sum(days)", "count(*)")} AS avg_days,
        list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_days,
        list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_days, max(days) AS max_days
    FROM shipments GROUP BY ALL"""

TOP_PRODUCTS_PER_REGION_SQL = f"""{WITH_STAR}
    SELECT region, category, product_id, product_name, sum(quantity)::BIGINT AS units_sold,
        sum(sales)::DOUBLE AS total_sales,
        rank() OVER (PARTITION BY region, category ORDER BY sum(sales) DESC) AS rank
    FROM order_lines JOIN keyed_customers USING (customer_id) JOIN keyed_products USING (product_id)
    WHERE sales IS NOT NULL GROUP BY region, category, product_id, product_name QUALIFY rank <= 3"""

DISCOUNT_PROFITABILITY_SQL = f"""{WITH_STAR}
    SELECT sub_category, (discount::DECIMAL(30, 2) * 100)::BIGINT AS discount_pct,
        count(*) AS lines, count(*) FILTER (profit < 0) AS loss_lines,
        sum(sales)::DOUBLE AS total_sales, sum(profit)::DOUBLE AS total_profit,
        {percent("sum(profit)", "sum(sales)")} AS profit_margin_pct
    FROM order_lines JOIN keyed_products USING (product_id)
    WHERE sales IS NOT NULL AND profit IS NOT NULL GROUP BY ALL"""

SALES_CUBE_SQL = f"""{WITH_STAR}
    SELECT grouping(region, segment, category, year) AS level, region, segment, category, year,
        count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
        sum(sales)::DOUBLE AS total_sales, sum(profit)::DOUBLE AS total_profit
    FROM (SELECT *, year(order_date) AS year FROM order_lines)
    LEFT JOIN keyed_customers USING (customer_id) LEFT JOIN keyed_products USING (product_id)
    GROUP BY CUBE (region, segment, category, year) HAVING count(*) > 0"""

LINE_SALES_SUMMARY_SQL = f"""{_WITH_LINE_MEAN}
    SELECT count(*) AS lines, max(avg_sales) AS avg_sales,
        count(*) FILTER (above_mean) AS lines_above,
        {percent("count(*) FILTER (above_mean)", "count(*)")} AS pct_above
    FROM compared_lines"""

LARGEST_LINE_GAP_SQL = f"""{WITH_STAR},
    largest AS (
        SELECT *, lead(sales) OVER by_size AS runner_up FROM order_lines WHERE sales IS NOT NULL
        WINDOW by_size AS (ORDER BY sales DESC, order_id, customer_id)
        QUALIFY row_number() OVER by_size = 1)
    SELECT customer_name, order_id, sales::DOUBLE AS sales, runner_up::DOUBLE AS next_sales,
        {ratio("largest.sales", "runner_up")} AS ratio
    FROM largest LEFT JOIN keyed_customers USING (customer_id)"""

CUSTOMER_VALUE_SUMMARY_SQL = f"""{WITH_STAR}
    SELECT count(*) AS customers, {ratio("sum(total)", "count(total)")} AS avg_total,
        median(total::DECIMAL(32, 3))::DOUBLE AS median_total, max(total)::DOUBLE AS top_total,
        {ratio("max(total) * count(total)", "sum(total)")} AS top_to_avg,
        count(*) FILTER (order_count = 1) AS single_order_customers
    FROM spend"""

REVENUE_CONCENTRATION_SQL = f"""{_with_totals("keyed_customers")}
    SELECT count(*) FILTER (above_mean) AS customers_above,
        {percent("count(*) FILTER (above_mean)", "count(total)")} AS pct_customers,
        {percent("sum(if(above_mean, total, 0))", "sum(total)")} AS pct_revenue
    FROM ranked"""

TOP_ORDERS_CATEGORY_MIX_SQL = f"""{_WITH_ORDERS},
    largest AS (
        SELECT customer_id, order_id FROM best_orders
        ORDER BY total DESC, order_id, customer_id LIMIT 5)
    SELECT category, sub_category, sum(sales)::DOUBLE AS total_sales,
        {percent("sum(sales)", "sum(sum(sales)) OVER ()")} AS pct_sales
    FROM order_lines
    JOIN largest USING (customer_id, order_id) JOIN keyed_products USING (product_id)
    GROUP BY category, sub_category"""

KEY_FINDINGS_SQL = f"""
    WITH contenders (finding, subject, value) AS (
        SELECT unnest(['top_customer', 'bottom_customer']), customer_id, total_sales
        FROM ({CUSTOMER_TOTALS_SQL})
        UNION ALL SELECT 'largest_order', best_order_id, highest_order_value
        FROM ({TOP_ORDER_PER_CUSTOMER_SQL})
        UNION ALL SELECT 'top_category_in_largest_orders', category, round(sum(total_sales), 2)
        FROM ({TOP_ORDERS_CATEGORY_MIX_SQL}) GROUP BY category
        UNION ALL SELECT 'top_region', region, total_sales FROM ({REGIONAL_PERFORMANCE_SQL}))
    SELECT * FROM contenders WHERE value IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY finding ORDER BY if(finding = 'bottom_customer', value, -value), subject)
    UNION ALL
    SELECT unnest(['average_customer_value', 'median_customer_value', 'single_order_customers']),
        NULL, unnest([avg_total, median_total, single_order_customers])
    FROM ({CUSTOMER_VALUE_SUMMARY_SQL})
    UNION ALL
    SELECT unnest(['pct_customers_above_average', 'pct_revenue_from_above_average']),
        NULL, unnest([pct_customers, pct_revenue])
    FROM ({REVENUE_CONCENTRATION_SQL})"""

CUSTOMER_PARETO_SQL = f"""{WITH_STAR}
    SELECT customer_id, total::DOUBLE AS total_sales, row_number() OVER best_first AS position,
        sum(total) OVER best_first::DOUBLE AS cumulative_sales,
        sum(total) OVER best_first::DOUBLE / sum(total) OVER ()::DOUBLE AS cumulative_share,
        (sum(total) OVER best_first - total) * 5 < sum(total) OVER () * 4 AS in_top_80
    FROM spend WHERE total > 0 WINDOW best_first AS (ORDER BY total DESC, customer_id)"""

RFM_SCORES_SQL = f"""{WITH_STAR}
    SELECT customer_id, (SELECT max(order_date) FROM sales_raw) - last_date AS recency_days,
        order_count AS orders, total::DOUBLE AS total_sales,
        1 + 4 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS r_score,
        1 + 4 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS f_score,
        1 + 4 * (rank() OVER (ORDER BY total) - 1) // count(*) OVER () AS m_score
    FROM spend WHERE last_date IS NOT NULL AND total IS NOT NULL"""

CUSTOMER_VALUE_TIERS_SQL = f"""
    WITH RECURSIVE reached AS (
        SELECT customer_id, total, 1::BIGINT AS tier
        FROM ({WITH_STAR} SELECT * FROM spend) WHERE total IS NOT NULL
        UNION ALL
        SELECT customer_id, total, tier + 1 FROM reached
        QUALIFY total * count(*) OVER () > sum(total) OVER ())
    SELECT customer_id, total::DOUBLE AS total_sales, tier,
        {ratio("sum(total) OVER contenders", "count(*) OVER contenders")} AS tier_mean
    FROM reached WINDOW contenders AS (PARTITION BY tier)
    QUALIFY tier = max(tier) OVER (PARTITION BY customer_id)"""

WINBACK_CANDIDATES_SQL = f"""{_WITH_ORDERS}
    SELECT customer_id, customer_name, segment, region, order_id, order_date,
        total::DOUBLE AS order_total, top_product_id,
        (SELECT max(order_date) FROM sales_raw) - order_date AS days_inactive
    FROM whole_orders AS own JOIN keyed_customers USING (customer_id)
    WHERE customer_id IN (SELECT customer_id FROM spend WHERE order_count = 1)
        AND NOT EXISTS (
            SELECT 1 FROM sales_feed AS later
            WHERE later.customer_id = own.customer_id AND later.order_id <> own.order_id)"""

COHORT_RETENTION_SQL = f"""{WITH_STAR},
    dated AS (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
            AS cohort_month
        FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    cohorts AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, order_date) AS months_since, cohort_size,
        count(DISTINCT customer_id) AS active_customers,
        {percent("count(DISTINCT customer_id)", "cohort_size")} AS retention_pct,
        sum(sales)::DOUBLE AS total_sales
    FROM dated JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3"""

QUARTILE_MIGRATION_SQL = f"""{WITH_STAR},
    banded AS (
        SELECT customer_id, year,
            ntile(4) OVER (PARTITION BY year ORDER BY sum(sales) DESC, customer_id) AS quartile
        FROM (SELECT *, year(order_date) AS year FROM order_lines)
        WHERE customer_id IS NOT NULL AND year IS NOT NULL AND sales IS NOT NULL
        GROUP BY customer_id, year)
    SELECT year, coalesce(past.quartile, 0) AS from_quartile,
        coalesce(banded.quartile, 0) AS to_quartile, count(*) AS customers
    FROM banded
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM banded) AS past USING (customer_id, year)
    WHERE year > (SELECT min(year) FROM banded) AND year <= (SELECT max(year) FROM banded)
    GROUP BY 1, 2, 3"""

ROLLING_ACTIVE_CUSTOMERS_SQL = """
    WITH visits AS (
        SELECT DISTINCT customer_id, order_date,
            min(order_date) OVER (PARTITION BY customer_id) AS first_date
        FROM sales_raw WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    calendar AS (
        SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
            AS day
        FROM visits)
    SELECT day, count(DISTINCT customer_id) FILTER (first_date = day) AS new_customers,
        count(DISTINCT customer_id) FILTER (order_date = day) AS active_1,
        count(DISTINCT customer_id) FILTER (order_date > day - 30) AS active_30,
        count(DISTINCT customer_id) AS active_365
    FROM calendar LEFT JOIN visits ON order_date BETWEEN day - 364 AND day GROUP BY day"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
    WITH days AS (
        SELECT customer_id, order_date, city, state, region, country
        FROM sales_raw WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, order_date ORDER BY city, state, region, country)),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date)
            - row_number() OVER (
                PARTITION BY customer_id, city, state, region, country ORDER BY order_date
            ) AS island
        FROM days)
    SELECT customer_id, row_number() OVER history AS version, city, state, region, country,
        min(order_date) AS valid_from, lead(min(order_date)) OVER history AS valid_to,
        count(*) AS order_days
    FROM islands GROUP BY customer_id, city, state, region, country, island
    WINDOW history AS (PARTITION BY customer_id ORDER BY min(order_date))"""
