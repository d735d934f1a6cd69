"""Reference SQL (DuckDB dialect) for the panel, scan and validation jobs."""

from panelcast.plans.feature_sql import BASE

LOG_SALES_TARGET = """
SELECT DISTINCT id, date, store_nbr, item_nbr,
       CASE WHEN unit_sales > 0 THEN ln(1 + unit_sales) ELSE 0 END AS y,
       coalesce(onpromotion, FALSE) AS onpromotion
FROM sales_history WHERE date >= DATE '2016-01-01'"""

ACTIVE_ITEMS = """
SELECT DISTINCT item_nbr FROM sales_history WHERE date > DATE '2017-08-10'"""

SERIES_UNIVERSE = """
SELECT store_nbr, item_nbr, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_days
FROM sales_history WHERE date BETWEEN DATE '2016-12-26' AND DATE '2017-08-15'
GROUP BY store_nbr, item_nbr"""

DENSE_SALES_PANEL = f"""WITH {BASE},
cal AS (SELECT CAST(x AS DATE) AS date
        FROM range(DATE '2016-12-26', DATE '2017-08-16', INTERVAL 1 DAY) t(x))
SELECT s.store_nbr, s.item_nbr, c.date, coalesce(d.y, 0) AS y, coalesce(d.p, 0) AS promo
FROM series s CROSS JOIN cal c
LEFT JOIN days d ON d.store_nbr = s.store_nbr AND d.item_nbr = s.item_nbr AND d.date = c.date"""

PROMO_TIMELINE = f"""WITH {BASE},
cal AS (SELECT CAST(x AS DATE) AS date
        FROM range(DATE '2016-12-26', DATE '2017-09-01', INTERVAL 1 DAY) t(x)),
req AS (SELECT store_nbr, item_nbr, date, max(CASE WHEN onpromotion THEN 1 ELSE 0 END) AS p
        FROM forecast_requests GROUP BY store_nbr, item_nbr, date)
SELECT s.store_nbr, s.item_nbr, c.date,
       CASE WHEN c.date <= DATE '2017-08-15' THEN coalesce(d.p, 0) ELSE coalesce(r.p, 0) END AS promo,
       c.date >= DATE '2017-08-16' AS planned
FROM series s CROSS JOIN cal c
LEFT JOIN days d ON d.store_nbr = s.store_nbr AND d.item_nbr = s.item_nbr AND d.date = c.date
LEFT JOIN req r ON r.store_nbr = s.store_nbr AND r.item_nbr = s.item_nbr AND r.date = c.date"""

SALES_KEY_VALIDATION = """
SELECT store_nbr, item_nbr, date, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(id) AS first_id, max(id) AS last_id, count(DISTINCT unit_sales) AS n_values
FROM sales_history GROUP BY store_nbr, item_nbr, date HAVING count(DISTINCT id) >= 2"""

REQUEST_KEY_VALIDATION = """
WITH k AS (SELECT store_nbr, item_nbr, date, count(*) AS n FROM forecast_requests
           GROUP BY store_nbr, item_nbr, date),
x AS (SELECT r.id, r.store_nbr, r.item_nbr, r.date,
        CASE WHEN k.n > 1 THEN 'repeated_key'
             WHEN r.store_nbr NOT IN (SELECT store_nbr FROM stores) THEN 'unknown_store'
             WHEN r.date NOT BETWEEN DATE '2017-08-16' AND DATE '2017-08-31' THEN 'outside_period'
        END AS problem
      FROM forecast_requests r
      JOIN k ON k.store_nbr = r.store_nbr AND k.item_nbr = r.item_nbr AND k.date = r.date)
SELECT * FROM x WHERE problem IS NOT NULL"""

REQUEST_SERIES_STATUS = """
SELECT r.id, r.date, r.store_nbr, r.item_nbr, r.onpromotion,
  EXISTS (SELECT 1 FROM sales_history s WHERE s.store_nbr = r.store_nbr
          AND s.item_nbr = r.item_nbr
          AND s.date BETWEEN DATE '2016-12-26' AND DATE '2017-08-15') AS known_series,
  EXISTS (SELECT 1 FROM sales_history s WHERE s.item_nbr = r.item_nbr
          AND s.date > DATE '2017-08-10') AS active_item,
  EXISTS (SELECT 1 FROM products p WHERE p.item_nbr = r.item_nbr) AS listed
FROM forecast_requests r"""
