"""Reference SQL (DuckDB dialect) of the forecast checks."""

_ROWS = """rows AS (
  SELECT line_id, CAST(split_part(line, ',', 1) AS BIGINT) AS id,
         CAST(split_part(line, ',', 2) AS DOUBLE) AS units
  FROM forecast_files WHERE line_nbr > 1 AND regexp_full_match(line, '[0-9]{1,18},[0-9]+[.][0-9]{4}'))"""

FORECAST_SCAN_ROUNDTRIP = f"""
WITH {_ROWS}
SELECT 'bad_header' AS problem, line_id, NULL AS id FROM forecast_files
WHERE line_nbr = 1 AND line <> 'id,unit_sales'
UNION ALL SELECT 'bad_line', line_id, NULL FROM forecast_files
WHERE line_nbr > 1 AND line_id NOT IN (SELECT line_id FROM rows)
UNION ALL SELECT 'unknown_id', line_id, id FROM rows WHERE id NOT IN (SELECT id FROM forecast_requests)
UNION ALL SELECT 'repeated_id', line_id, id FROM rows r WHERE id IN (SELECT id FROM forecast_requests)
AND line_id > (SELECT min(line_id) FROM rows WHERE rows.id = r.id)
UNION ALL SELECT 'missing_id', NULL, id FROM forecast_requests WHERE id NOT IN (SELECT id FROM rows)
"""

FORECAST_PLAUSIBILITY = f"""
WITH {_ROWS},
chosen AS (SELECT id, arg_min(units, line_id) AS units FROM rows GROUP BY id),
items AS (SELECT DISTINCT ON (item_nbr) item_nbr, upper(trim(family)) AS family FROM products),
latest AS (SELECT store_nbr, item_nbr, arg_max(coalesce(unit_sales, 0), id) AS u FROM sales_history
           WHERE date BETWEEN DATE '2017-07-31' AND DATE '2017-08-15' GROUP BY store_nbr, item_nbr, date),
sold AS (SELECT store_nbr, family, sum(u) AS units FROM latest JOIN items USING (item_nbr)
         WHERE u > 0 GROUP BY ALL),
asked AS (SELECT store_nbr, family, round(sum(coalesce(units, 0)), 4) AS forecast_units
          FROM forecast_requests JOIN items USING (item_nbr) LEFT JOIN chosen USING (id) GROUP BY ALL)
SELECT store_nbr, family, forecast_units, coalesce(units, 0) AS recent_units,
       CASE WHEN units > 0 THEN forecast_units / units END AS ratio
FROM asked LEFT JOIN sold USING (store_nbr, family)
"""
