"""Reference SQL (DuckDB dialect) for the baseline forecast and error jobs."""

from panelcast.plans.feature_sql import BASE, dense


def _baseline(cutoff: str) -> str:
    """Weekday-mean predictions and labels of every series at one cutoff."""
    return f"""{dense(28, f"SELECT DATE '{cutoff}' AS cutoff")},
hz AS (SELECT CAST(h AS INTEGER) AS h FROM range(16) t(h)),
pred AS (SELECT d.store_nbr, d.item_nbr, hz.h,
                sum(d.y) FILTER (WHERE (d.lag + hz.h % 7) % 7 = 0
                                 AND d.lag BETWEEN 7 - hz.h % 7 AND 28 - hz.h % 7) / 4 AS log_pred
         FROM dense d CROSS JOIN hz GROUP BY d.store_nbr, d.item_nbr, hz.h),
lab AS (SELECT p.*, coalesce(dy.y, 0) AS label,
               CAST(DATE '{cutoff}' + p.h AS DATE) AS date
        FROM pred p LEFT JOIN days dy ON dy.store_nbr = p.store_nbr
         AND dy.item_nbr = p.item_nbr AND dy.date = DATE '{cutoff}' + p.h)"""


FORECAST_ROWS_LONG = f"""WITH {BASE}, {_baseline('2017-08-16')}
SELECT store_nbr, item_nbr, date, h, log_pred,
       least(greatest(exp(log_pred) - 1, 0), 10000) AS unit_sales
FROM lab"""

BASELINE_FORECAST_OUTPUT = f"""WITH {BASE}, {_baseline('2017-08-16')},
active AS (SELECT DISTINCT item_nbr FROM sales_history WHERE date > DATE '2017-08-10')
SELECT r.id,
  CASE WHEN r.item_nbr IN (SELECT item_nbr FROM active) AND l.log_pred IS NOT NULL
       THEN round(least(greatest(exp(l.log_pred) - 1, 0), 10000), 4) ELSE 0 END AS unit_sales
FROM forecast_requests r LEFT JOIN lab l
  ON l.store_nbr = r.store_nbr AND l.item_nbr = r.item_nbr AND l.date = r.date"""

_ERRORS = f"""WITH {BASE}, {_baseline('2017-07-26')},
e AS (SELECT l.h, l.log_pred - l.label AS err,
             CASE WHEN p.perishable = 1 THEN 1.25 ELSE 1.0 END AS w
      FROM lab l LEFT JOIN products p ON p.item_nbr = l.item_nbr)"""

FORECAST_ERROR_BY_HORIZON = _ERRORS + """
SELECT h, count(*) AS n_rows, avg(err * err) AS mse, sqrt(avg(err * err)) AS rmse
FROM e GROUP BY h
UNION ALL
SELECT NULL, count(*), avg(err * err), sqrt(avg(err * err)) FROM e"""

WEIGHTED_FORECAST_ERROR = _ERRORS + """
SELECT h, CAST(sum(w) AS DOUBLE) AS sum_w, sqrt(sum(w * err * err) / sum(w)) AS weighted_rmse
FROM e GROUP BY h
UNION ALL
SELECT NULL, CAST(sum(w) AS DOUBLE), sqrt(sum(w * err * err) / sum(w)) FROM e"""
