"""Reference SQL (DuckDB dialect) of the jobs on sales history alone."""

_LATEST = """latest AS (
  SELECT store_nbr, item_nbr, date, arg_max(coalesce(unit_sales, 0), id) AS u,
         arg_max(coalesce(CAST(onpromotion AS INT), -1), id) AS promoted
  FROM sales_history GROUP BY store_nbr, item_nbr, date)"""

PROMOTION_UPLIFT = f"""
WITH {_LATEST},
series AS (SELECT store_nbr, item_nbr, avg(ln(1 + u)) FILTER (promoted = 1)
                  - avg(ln(1 + u)) FILTER (promoted = 0) AS uplift
           FROM latest WHERE u > 0 AND promoted >= 0 GROUP BY store_nbr, item_nbr)
SELECT upper(trim(family)) AS family, count(*) AS n_series, avg(uplift) AS mean_uplift,
       median(uplift) AS median_uplift
FROM series JOIN (SELECT DISTINCT ON (item_nbr) * FROM products) USING (item_nbr)
WHERE uplift IS NOT NULL GROUP BY 1
"""

_MEANS = ", ".join(f"CASE WHEN date >= DATE '2016-12-26' + {n} THEN coalesce(sum(y) OVER "
                   f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING), 0) / {n} END AS mean_{n}"
                   for n in (3, 5, 7, 14, 15, 30, 140))
_PROMOS = ", ".join(f"CAST(CASE WHEN date >= DATE '2016-12-26' + {n} THEN sum(p) OVER "
                    f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS INT) AS promo_{n}"
                    for n in (5, 14, 30, 60, 140))

DAILY_TRAILING_FEATURES = f"""
WITH {_LATEST},
series AS (SELECT DISTINCT store_nbr, item_nbr FROM latest
           WHERE date BETWEEN DATE '2016-12-26' AND DATE '2017-08-15'),
days AS (SELECT CAST(d AS DATE) AS date
         FROM generate_series(DATE '2016-12-26', DATE '2017-08-16', INTERVAL 1 DAY) t(d)),
panel AS (SELECT s.*, d.date, CASE WHEN u > 0 THEN ln(1 + u) ELSE 0 END AS y,
                 CASE WHEN promoted = 1 THEN 1 ELSE 0 END AS p
          FROM series s CROSS JOIN days d LEFT JOIN latest USING (store_nbr, item_nbr, date))
SELECT store_nbr, item_nbr, date, {_MEANS}, {_PROMOS} FROM panel
WINDOW w AS (PARTITION BY store_nbr, item_nbr ORDER BY date)
"""
