"""Reference SQL (DuckDB dialect) for the dictionary jobs."""

SERIES_ITEMS = """
si AS (SELECT DISTINCT item_nbr FROM sales_history
       WHERE date BETWEEN DATE '2016-12-26' AND DATE '2017-08-15'),
fitted AS (SELECT p.item_nbr, p.family FROM products p JOIN si USING (item_nbr)),
fam AS (SELECT family, CAST(dense_rank() OVER (ORDER BY family) - 1 AS INTEGER) AS code,
               n_items FROM (SELECT family, count(*) AS n_items FROM fitted GROUP BY family))"""

FAMILY_CODES = f"WITH {SERIES_ITEMS} SELECT family, code, n_items FROM fam"

STORE_CODES = """
sc AS (SELECT store_nbr,
  CAST(dense_rank() OVER (ORDER BY city) - 1 AS INTEGER) AS city_code,
  CAST(dense_rank() OVER (ORDER BY state) - 1 AS INTEGER) AS state_code,
  CAST(dense_rank() OVER (ORDER BY type) - 1 AS INTEGER) AS type_code,
  CAST(dense_rank() OVER (ORDER BY cluster) - 1 AS INTEGER) AS cluster_code
  FROM stores)"""

STORE_ATTRIBUTE_CODES = f"WITH {STORE_CODES} SELECT * FROM sc"

ITEM_CODE_DICTIONARY = """
SELECT item_nbr, CAST(dense_rank() OVER (ORDER BY item_nbr) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT item_nbr FROM products)"""

ITEM_CODE_RANGE = """
SELECT count(*) AS n_codes, CAST(0 AS INTEGER) AS min_code,
       CAST(count(*) - 1 AS INTEGER) AS max_code
FROM (SELECT DISTINCT item_nbr FROM products)"""

SHARED_ITEM_CODES = """
WITH v AS (SELECT item_nbr FROM sales_history UNION SELECT item_nbr FROM forecast_requests)
SELECT item_nbr, CAST(dense_rank() OVER (ORDER BY item_nbr) - 1 AS INTEGER) AS code,
  item_nbr IN (SELECT item_nbr FROM sales_history) AS in_sales,
  item_nbr IN (SELECT item_nbr FROM forecast_requests) AS in_requests
FROM v"""

SERIES_ATTRIBUTES = f"""WITH {SERIES_ITEMS}, {STORE_CODES},
series AS (SELECT DISTINCT store_nbr, item_nbr FROM sales_history
           WHERE date BETWEEN DATE '2016-12-26' AND DATE '2017-08-15')
SELECT s.store_nbr, s.item_nbr, fam.code AS family_code, p.class, p.perishable,
       sc.city_code, sc.state_code, sc.type_code, sc.cluster_code,
       CAST(CASE WHEN p.perishable = 1 THEN 1.25 ELSE 1.0 END AS DOUBLE) AS weight
FROM series s LEFT JOIN products p ON p.item_nbr = s.item_nbr
LEFT JOIN fam ON fam.family = p.family
LEFT JOIN sc ON sc.store_nbr = s.store_nbr"""
