"""Reference SQL (DuckDB dialect) of the jobs on side tables."""

OIL_AND_HOLIDAY_CALENDAR = """
WITH off AS (SELECT * FROM holidays WHERE type IN ('Holiday', 'Transfer', 'Additional', 'Bridge')
             AND NOT transferred),
days AS (SELECT CAST(d AS DATE) AS date
         FROM generate_series(DATE '2016-12-26', DATE '2017-08-31', INTERVAL 1 DAY) t(d))
SELECT s.store_nbr, d.date,
  (SELECT max_by(dcoilwtico, o.date) FROM oil_prices o
   WHERE o.date <= d.date AND dcoilwtico IS NOT NULL) AS oil_price,
  EXISTS (SELECT 1 FROM off WHERE off.date = d.date AND locale = 'National') AS national_holiday,
  EXISTS (SELECT 1 FROM off WHERE off.date = d.date AND locale = 'Regional'
          AND locale_name = s.state) AS regional_holiday,
  EXISTS (SELECT 1 FROM off WHERE off.date = d.date AND locale = 'Local'
          AND locale_name = s.city) AS local_holiday
FROM (SELECT DISTINCT ON (store_nbr) * FROM stores) s CROSS JOIN days d
"""

_RECEIPTS = ", ".join(f"avg(transactions) FILTER (date >= cutoff - {n}) AS receipts_{n}" for n in (7, 14, 30))
_RATIOS = ", ".join(
    f"sum(units) FILTER (date >= cutoff - {n}) / nullif(sum(transactions) FILTER (date >= cutoff - {n}), 0) "
    f"AS units_per_receipt_{n}" for n in (7, 14, 30))

STORE_TRANSACTIONS_FEATURES = f"""
WITH cutoffs AS (
  SELECT CAST(d AS DATE) AS cutoff, 'train' AS role
  FROM generate_series(DATE '2017-06-07', DATE '2017-07-12', INTERVAL 7 DAY) t(d)
  UNION ALL SELECT DATE '2017-07-26', 'validation' UNION ALL SELECT DATE '2017-08-16', 'forecast'),
latest AS (SELECT store_nbr, date, arg_max(coalesce(unit_sales, 0), id) AS u
           FROM sales_history GROUP BY store_nbr, item_nbr, date),
sold AS (SELECT store_nbr, date, sum(u) AS units FROM latest WHERE u > 0 GROUP BY ALL),
days AS (SELECT DISTINCT t.store_nbr, t.date, transactions, coalesce(units, 0) AS units
         FROM store_transactions t LEFT JOIN sold USING (store_nbr, date))
SELECT s.store_nbr, c.cutoff, c.role, {_RECEIPTS}, {_RATIOS}
FROM (SELECT DISTINCT store_nbr FROM stores) s CROSS JOIN cutoffs c
LEFT JOIN days d ON d.store_nbr = s.store_nbr AND d.date < c.cutoff AND d.date >= c.cutoff - 30
GROUP BY s.store_nbr, c.cutoff, c.role
"""
