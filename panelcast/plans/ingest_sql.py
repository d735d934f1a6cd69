"""Reference SQL (DuckDB dialect) for the ingest, streaming and wifi jobs."""

SIDE_TABLE_INGEST = """
SELECT 'products' AS table_name, count(*) AS n_rows,
  CAST(count(*) FILTER (WHERE item_nbr IS NULL) + count(*) FILTER (WHERE family IS NULL)
     + count(*) FILTER (WHERE class IS NULL) + count(*) FILTER (WHERE perishable IS NULL) AS BIGINT)
     AS n_null_cells, count(DISTINCT item_nbr) AS n_distinct_first FROM products
UNION ALL
SELECT 'stores', count(*),
  CAST(count(*) FILTER (WHERE store_nbr IS NULL) + count(*) FILTER (WHERE city IS NULL)
     + count(*) FILTER (WHERE state IS NULL) + count(*) FILTER (WHERE type IS NULL)
     + count(*) FILTER (WHERE cluster IS NULL) AS BIGINT), count(DISTINCT store_nbr) FROM stores
UNION ALL
SELECT 'store_transactions', count(*),
  CAST(count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE store_nbr IS NULL)
     + count(*) FILTER (WHERE transactions IS NULL) AS BIGINT), count(DISTINCT date)
FROM store_transactions
UNION ALL
SELECT 'oil_prices', count(*),
  CAST(count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE dcoilwtico IS NULL) AS BIGINT),
  count(DISTINCT date) FROM oil_prices
UNION ALL
SELECT 'holidays', count(*),
  CAST(count(*) FILTER (WHERE date IS NULL) + count(*) FILTER (WHERE type IS NULL)
     + count(*) FILTER (WHERE locale IS NULL) + count(*) FILTER (WHERE locale_name IS NULL)
     + count(*) FILTER (WHERE description IS NULL) + count(*) FILTER (WHERE transferred IS NULL)
     AS BIGINT), count(DISTINCT date) FROM holidays"""

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, item_nbr, date ORDER BY id DESC) AS rn
    FROM sales_history) WHERE rn = 1)"""

INGEST_COMPACT_SALES = f"""WITH {_LATEST},
dict AS (SELECT item_nbr, CAST(dense_rank() OVER (ORDER BY item_nbr) - 1 AS INTEGER) AS code
         FROM (SELECT DISTINCT item_nbr FROM products))
SELECT l.id, l.date, CAST(l.store_nbr AS SMALLINT) AS store_nbr, d.code AS item_code,
       CAST(l.unit_sales AS FLOAT) AS unit_sales, coalesce(l.onpromotion, FALSE) AS onpromotion
FROM latest l JOIN dict d ON d.item_nbr = l.item_nbr
WHERE l.unit_sales IS NOT NULL"""

SALES_STREAM_UPSERT = f"""WITH {_LATEST}
SELECT store_nbr, item_nbr, date, id, unit_sales, onpromotion FROM latest"""

WIFI_CALENDAR_PARTS = """
WITH p AS (
  SELECT scan_id, wifi_infos,
    CAST(split_part(split_part(time_stamp, ' ', 1), '-', 1) AS INTEGER) AS year,
    CAST(split_part(split_part(time_stamp, ' ', 1), '-', 2) AS INTEGER) AS month,
    CAST(split_part(split_part(time_stamp, ' ', 1), '-', 3) AS INTEGER) AS day,
    CAST(split_part(split_part(time_stamp, ' ', 2), ':', 1) AS INTEGER) AS hh,
    CAST(split_part(split_part(time_stamp, ' ', 2), ':', 2) AS INTEGER) AS mi
  FROM wifi_scans)
SELECT scan_id, wifi_infos, year, month,
  CAST(isodow(make_date(year, month, day)) - 1 AS INTEGER) AS weekday, day,
  hh + mi / 60.0 AS hour
FROM p"""

WIFI_CONNECTED_TOKEN = r"""
WITH m AS (SELECT scan_id, time_stamp,
             nullif(regexp_extract(wifi_infos, 'b_[0-9]+\|-[0-9]+\|true'), '') AS tok
           FROM wifi_scans)
SELECT scan_id, time_stamp, split_part(tok, '|', 1) AS ssid, split_part(tok, '|', 2) AS intensity,
       CASE WHEN tok IS NULL THEN 0 ELSE 1 END AS wifi
FROM m"""

STREAM_UPSERT_RESTART_REPORT = """
WITH bounds AS (SELECT min(id) AS a, max(id) AS b FROM sales_history),
rows AS (SELECT *, CAST((8 * (id - a)) // (b - a + 1) AS INT) AS epoch FROM sales_history, bounds),
keys AS (SELECT epoch, store_nbr, item_nbr, date FROM rows GROUP BY ALL),
marked AS (SELECT epoch, epoch = min(epoch) OVER (PARTITION BY store_nbr, item_nbr, date) AS new FROM keys)
SELECT epoch, CASE WHEN epoch < 4 THEN 1 ELSE 2 END AS run, r.n AS rows_delivered,
       count(*) FILTER (new) AS keys_inserted, count(*) FILTER (NOT new) AS keys_replaced
FROM marked JOIN (SELECT epoch, count(*) AS n FROM rows GROUP BY epoch) r USING (epoch) GROUP BY epoch, r.n
"""
