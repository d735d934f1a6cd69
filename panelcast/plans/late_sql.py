"""Reference SQL for the merge of late sales."""

LATE_SALES_REFRESH = """
WITH fields AS (
  SELECT line_id, string_split(replace(line, '"', ''), ',') AS f FROM sales_files
  WHERE line_nbr > 1 AND regexp_full_match(line,
    '([0-9]+|"[0-9]+"),([0-9]{4}-[0-9]{2}-[0-9]{2}|"[0-9]{4}-[0-9]{2}-[0-9]{2}"),([0-9]+|"[0-9]+"),([0-9]+|"[0-9]+"),'
    || '((-?[0-9]+([.][0-9]+)?)?|"(-?[0-9]+([.][0-9]+)?)?"),((?i:true|false)?|"(?i:true|false)?")')),
late AS (
  SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS id, TRY_CAST(f[2] AS DATE) AS date, TRY_CAST(f[3] AS INT) AS store_nbr,
         TRY_CAST(f[4] AS BIGINT) AS item_nbr, TRY_CAST(nullif(f[5], '') AS DOUBLE) AS unit_sales,
         lower(f[6]) = 'true' AS onpromotion FROM fields),
valid AS (SELECT * FROM late WHERE id + store_nbr + item_nbr IS NOT NULL AND date IS NOT NULL),
every AS (
  SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion, -1 AS line_id FROM sales_history UNION ALL
  SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion, line_id FROM valid),
won AS (
  SELECT *, CASE WHEN unit_sales > 0 THEN ln(1 + unit_sales) ELSE 0 END AS y, DATE '2017-08-16' - date AS ago FROM every
  QUALIFY row_number() OVER (PARTITION BY store_nbr, item_nbr, date ORDER BY id DESC, line_id) = 1)
SELECT store_nbr, item_nbr, count(*) FILTER (line_id >= 0) AS late_days,
       coalesce(sum(y) FILTER (ago BETWEEN 1 AND 7), 0) / 7 AS mean_7,
       coalesce(sum(y) FILTER (ago BETWEEN 1 AND 140), 0) / 140 AS mean_140,
       CAST(count(*) FILTER (onpromotion AND ago BETWEEN 1 AND 14) AS INT) AS promo_14
FROM won SEMI JOIN valid USING (store_nbr, item_nbr) GROUP BY store_nbr, item_nbr
"""
