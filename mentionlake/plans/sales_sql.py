"""The retail sales reports stated as plain SQL over the raw tables.

Each constant computes the same rows as the function of the same name in
:mod:`mentionlake.plans.sales`, written in the DuckDB dialect over views named
``purchases`` and ``product_nomenclature``. They serve as an independent
statement of each report for checking the Spark jobs.
"""

# Purchase lines with their sale day: the date text read strictly as
# day/month/four-digit year, null for any other form or an impossible day.
_SALE_DAYS = r"""
sale_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT ends_with(date, '/0000')
             THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS sale_day,
        CAST(prod_price * prod_qty AS DECIMAL(38, 2)) AS amount
    FROM purchases
)"""

_TYPED = """
typed AS (
    SELECT l.*, n.product_type
    FROM sale_lines l JOIN product_nomenclature n ON l.prod_id = n.product_id
)"""

PURCHASES_IN_DATE_RANGE_SQL = f"""
WITH {_SALE_DAYS}
SELECT date, client_id, prod_id, prod_price, prod_qty, sale_day
FROM sale_lines WHERE sale_day BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
"""

PURCHASES_WITH_PRODUCT_TYPE_SQL = """
SELECT p.date, p.client_id, p.prod_id, p.prod_price, p.prod_qty, n.product_type
FROM purchases p JOIN product_nomenclature n ON p.prod_id = n.product_id
"""

DAILY_SALES_2019_SQL = f"""
WITH {_SALE_DAYS}
SELECT sale_day AS date, CAST(SUM(amount) AS DECIMAL(38, 2)) AS ventes
FROM sale_lines WHERE sale_day BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
GROUP BY sale_day ORDER BY sale_day
"""

CLIENT_MEUBLE_DECO_SALES_2020_SQL = f"""
WITH {_SALE_DAYS}, {_TYPED}
SELECT client_id,
    CAST(SUM(CASE WHEN product_type = 'MEUBLE' THEN amount ELSE 0 END) AS DECIMAL(38, 2)) AS ventes_meuble,
    CAST(SUM(CASE WHEN product_type = 'DECO' THEN amount ELSE 0 END) AS DECIMAL(38, 2)) AS ventes_deco
FROM typed WHERE sale_day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
GROUP BY client_id
"""

DAILY_SALES_BY_TYPE_2019_SQL = f"""
WITH {_SALE_DAYS}, {_TYPED}
SELECT sale_day AS date, product_type, CAST(SUM(amount) AS DECIMAL(38, 2)) AS ventes, COUNT(*) AS lines
FROM typed WHERE sale_day BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
GROUP BY sale_day, product_type
"""

CLIENT_SALES_BY_TYPE_2020_SQL = f"""
WITH {_SALE_DAYS}, {_TYPED}
SELECT client_id, product_type, CAST(SUM(amount) AS DECIMAL(38, 2)) AS ventes
FROM typed WHERE sale_day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
GROUP BY client_id, product_type
"""

MONTHLY_SALES_ROLLUP_SQL = f"""
WITH {_SALE_DAYS}
SELECT CAST(year(sale_day) AS INTEGER) AS year, CAST(month(sale_day) AS INTEGER) AS month,
    CAST(SUM(amount) AS DECIMAL(38, 2)) AS ventes, COUNT(*) AS lines
FROM sale_lines WHERE sale_day IS NOT NULL
GROUP BY ROLLUP (year(sale_day), month(sale_day))
"""

TOP_CLIENTS_2020_SQL = f"""
WITH {_SALE_DAYS},
per_client AS (
    SELECT client_id, CAST(SUM(amount) AS DECIMAL(38, 2)) AS ventes
    FROM sale_lines WHERE sale_day BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
    GROUP BY client_id
),
ranked AS (
    SELECT client_id, ventes, CAST(RANK() OVER (ORDER BY ventes DESC) AS INTEGER) AS rank
    FROM per_client WHERE ventes IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
"""

ORPHAN_PURCHASE_PRODUCTS_SQL = """
SELECT prod_id, COUNT(*) AS lines, CAST(SUM(CAST(prod_price * prod_qty AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS ventes
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM product_nomenclature n WHERE n.product_id = p.prod_id)
GROUP BY prod_id
"""

PRODUCT_TYPE_CONFLICTS_SQL = """
WITH per_product AS (
    SELECT product_id,
        list_sort(list(DISTINCT product_type) FILTER (WHERE product_type IS NOT NULL)) AS types,
        bool_or(product_type IS NULL) AS has_null,
        COUNT(*) AS listings
    FROM product_nomenclature GROUP BY product_id
)
SELECT product_id, types, has_null, listings FROM per_product
WHERE len(types) + CAST(has_null AS INTEGER) >= 2
"""

REPEATED_PURCHASE_LINES_SQL = """
SELECT date, client_id, prod_id, prod_price, prod_qty, COUNT(*) AS copies
FROM purchases GROUP BY date, client_id, prod_id, prod_price, prod_qty HAVING COUNT(*) >= 2
"""

CLIENT_RETENTION_SQL = f"""
WITH {_SALE_DAYS},
active AS (
    SELECT DISTINCT client_id, CAST(date_trunc('month', sale_day) AS DATE) AS month
    FROM sale_lines WHERE sale_day IS NOT NULL AND prod_qty > 0
),
firsts AS (SELECT client_id, MIN(month) AS cohort FROM active GROUP BY client_id),
cohorts AS (SELECT cohort, COUNT(*) AS clients FROM firsts GROUP BY cohort),
months AS (
    SELECT CAST(unnest(generate_series((SELECT MIN(month) FROM active), (SELECT MAX(month) FROM active), INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_since, c.clients,
    COUNT(a.client_id) AS active_clients, COUNT(a.client_id) / c.clients AS retention
FROM cohorts c JOIN months m ON m.month >= c.cohort
    JOIN firsts f ON f.cohort = c.cohort LEFT JOIN active a ON a.client_id = f.client_id AND a.month = m.month
GROUP BY c.cohort, m.month, c.clients
"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""
WITH {_SALE_DAYS},
items AS (SELECT DISTINCT client_id, sale_day, prod_id FROM sale_lines WHERE sale_day IS NOT NULL AND prod_qty > 0),
total AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT client_id, sale_day FROM items)),
shares AS (SELECT prod_id, COUNT(*) / (SELECT n FROM total) AS share FROM items GROUP BY prod_id),
pairs AS (
    SELECT a.prod_id AS prod_a, b.prod_id AS prod_b, COUNT(*) AS baskets
    FROM items a JOIN items b ON a.client_id = b.client_id AND a.sale_day = b.sale_day AND a.prod_id < b.prod_id
    GROUP BY a.prod_id, b.prod_id
)
SELECT prod_a, prod_b, baskets, baskets / n AS share, baskets / n / (a.share * b.share) AS lift
FROM pairs, total, shares a, shares b
WHERE baskets * 2000 >= n AND a.prod_id = prod_a AND b.prod_id = prod_b
"""

# Report name -> SQL, for every sales report stated here.
SALES_REPORT_SQL = {
    "purchases_in_date_range": PURCHASES_IN_DATE_RANGE_SQL,
    "purchases_with_product_type": PURCHASES_WITH_PRODUCT_TYPE_SQL,
    "daily_sales_2019": DAILY_SALES_2019_SQL,
    "client_meuble_deco_sales_2020": CLIENT_MEUBLE_DECO_SALES_2020_SQL,
    "daily_sales_by_type_2019": DAILY_SALES_BY_TYPE_2019_SQL,
    "client_sales_by_type_2020": CLIENT_SALES_BY_TYPE_2020_SQL,
    "monthly_sales_rollup": MONTHLY_SALES_ROLLUP_SQL,
    "top_clients_2020": TOP_CLIENTS_2020_SQL,
    "orphan_purchase_products": ORPHAN_PURCHASE_PRODUCTS_SQL,
    "product_type_conflicts": PRODUCT_TYPE_CONFLICTS_SQL,
    "repeated_purchase_lines": REPEATED_PURCHASE_LINES_SQL,
    "client_retention": CLIENT_RETENTION_SQL,
    "frequent_product_pairs": FREQUENT_PRODUCT_PAIRS_SQL,
}
