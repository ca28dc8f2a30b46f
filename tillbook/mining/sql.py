"""Brute-force implementations of basket analysis and identity clustering in plain DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase


def _members(item_col: str) -> str:
    return f"""members AS (
        SELECT DISTINCT order_id, {item_col} AS item
        FROM sales_raw WHERE order_id IS NOT NULL AND {item_col} IS NOT NULL)"""


PRODUCT_PAIRS_SQL = f"""
    WITH {_members("product_id")},
    counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS orders FROM members)
    SELECT a.item AS product_a, b.item AS product_b, count(*) AS orders_both,
        a.orders AS orders_a, b.orders AS orders_b,
        count(*) / a.orders AS confidence_ab, count(*) / b.orders AS confidence_ba,
        count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
    FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.item < b.item
    GROUP BY a.item, b.item, a.orders, b.orders HAVING count(*) >= 3"""

FREQUENT_SUBCATEGORY_SETS_SQL = f"""
    WITH RECURSIVE {_members("sub_category")},
    baskets AS (SELECT count(DISTINCT order_id) AS n FROM members),
    subsets AS (
        SELECT DISTINCT order_id, []::VARCHAR[] AS items FROM members
        UNION ALL
        SELECT order_id, list_append(items, item) FROM subsets JOIN members USING (order_id)
        WHERE len(items) = 0 OR item > items[-1]
        QUALIFY 1000 * count(*) OVER (PARTITION BY items, item)
            >= greatest(5000, (SELECT n FROM baskets)))
    SELECT array_to_string(items, '|') AS members, len(items) AS size, count(*) AS orders,
        count(*) / (SELECT n FROM baskets) AS support
    FROM subsets WHERE len(items) > 0 GROUP BY items"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE registrations AS (
        SELECT DISTINCT customer_id, postal_code,
            translate(customer_name, '{ascii_uppercase} ' || chr(160), '{ascii_lowercase}') AS name
        FROM sales_raw WHERE customer_id IS NOT NULL),
    links AS (
        SELECT DISTINCT a.customer_id, b.customer_id AS other_id
        FROM registrations AS a JOIN registrations AS b USING (name, postal_code)
        WHERE name <> '' AND postal_code <> ''),
    reachable AS (
        SELECT customer_id, customer_id AS origin FROM registrations
        UNION
        SELECT other_id, origin FROM reachable JOIN links USING (customer_id))
    SELECT customer_id, min(origin) AS master_id, count(*) AS cluster_size
    FROM reachable GROUP BY customer_id"""
