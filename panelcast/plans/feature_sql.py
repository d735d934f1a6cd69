"""Reference SQL (DuckDB dialect) for the per-series feature jobs.

Written over a dense calendar (every series on every lag), so it checks the
sparse conditional aggregates of the Spark jobs independently. The tables
are views named like the input tables.
"""

# Latest delivery per key, log target, promotion flag and the series set.
BASE = """
latest AS (
  SELECT store_nbr, item_nbr, date, id, unit_sales, onpromotion FROM (
    SELECT *, row_number() OVER (PARTITION BY store_nbr, item_nbr, date ORDER BY id DESC) AS rn
    FROM sales_history) WHERE rn = 1),
days AS (
  SELECT store_nbr, item_nbr, date,
         CASE WHEN unit_sales > 0 THEN ln(1 + unit_sales) ELSE 0 END AS y,
         CASE WHEN onpromotion THEN 1 ELSE 0 END AS p
  FROM latest),
series AS (
  SELECT DISTINCT store_nbr, item_nbr FROM sales_history
  WHERE date BETWEEN DATE '2016-12-26' AND DATE '2017-08-15')"""


def dense(max_lag: int, cutoffs: str = "SELECT DATE '2017-08-16' AS cutoff") -> str:
    """Every series at every cutoff and lag 1..max_lag with y and p (0 when absent)."""
    return f"""
cuts AS ({cutoffs}),
grid AS (
  SELECT s.store_nbr, s.item_nbr, c.cutoff, CAST(g.lag AS INTEGER) AS lag,
         CAST(c.cutoff - CAST(g.lag AS INTEGER) AS DATE) AS date
  FROM series s CROSS JOIN cuts c CROSS JOIN range(1, {max_lag + 1}) g(lag)),
dense AS (
  SELECT grid.*, coalesce(d.y, 0) AS y, coalesce(d.p, 0) AS p
  FROM grid LEFT JOIN days d USING (store_nbr, item_nbr, date))"""


def _means(ns):
    return ",\n  ".join(f"sum(y) FILTER (WHERE lag <= {n}) / {n} AS mean_{n}" for n in ns)


def _promos(ns):
    return ",\n  ".join(f"CAST(sum(p) FILTER (WHERE lag <= {n}) AS INTEGER) AS promo_{n}"
                        for n in ns)


def _zeros(ns):
    return ",\n  ".join(f"count(*) FILTER (WHERE lag <= {n} AND y = 0) / {n} AS zero_rate_{n}"
                        for n in ns)


TRAILING_MEANS = f"""WITH {BASE}, {dense(140)}
SELECT store_nbr, item_nbr,
  {_means((3, 5, 7, 14, 15, 30, 140))}
FROM dense GROUP BY store_nbr, item_nbr"""

TRAILING_PROMO_COUNTS = f"""WITH {BASE}, {dense(140)}
SELECT store_nbr, item_nbr,
  {_promos((5, 14, 30, 60, 140))}
FROM dense GROUP BY store_nbr, item_nbr"""

NO_SALES_RATES = f"""WITH {BASE}, {dense(140)}
SELECT store_nbr, item_nbr,
  {_zeros((7, 14, 30, 60, 140))}
FROM dense GROUP BY store_nbr, item_nbr"""

DISTINCT_SALES_VALUES = f"""WITH {BASE}, {dense(140)}
SELECT store_nbr, item_nbr, CAST(count(DISTINCT y) AS INTEGER) AS unique_140
FROM dense GROUP BY store_nbr, item_nbr"""

FORECAST_CUTOFF_SLICE = f"""WITH {BASE}, {dense(140)}
SELECT store_nbr, item_nbr, {_means((7, 140))}, {_promos((14,))}, {_zeros((30,))}
FROM dense GROUP BY store_nbr, item_nbr"""

ROLLING_CUTOFFS = """
  SELECT * FROM (VALUES
    (DATE '2017-06-07', 'train'), (DATE '2017-06-14', 'train'), (DATE '2017-06-21', 'train'),
    (DATE '2017-06-28', 'train'), (DATE '2017-07-05', 'train'), (DATE '2017-07-12', 'train'),
    (DATE '2017-07-26', 'validation'), (DATE '2017-08-16', 'forecast')) v(cutoff, role)"""

ROLLING_SLICE_SNAPSHOTS = f"""WITH {BASE}, {dense(140, ROLLING_CUTOFFS)}
SELECT store_nbr, item_nbr, dense.cutoff, cuts.role,
  {_means((7, 140))}, {_promos((14,))}, {_zeros((30,))}
FROM dense JOIN cuts USING (cutoff)
GROUP BY store_nbr, item_nbr, dense.cutoff, cuts.role"""

WEEKDAY_MEANS = f"""WITH {BASE}, {dense(140)},
slots AS (SELECT CAST(a.i AS INTEGER) AS i, b.k FROM range(7) a(i),
          (VALUES (4), (13), (20)) b(k))
SELECT d.store_nbr, d.item_nbr, s.i, s.k, sum(d.y) / s.k AS mean
FROM dense d JOIN slots s
  ON (d.lag + s.i) % 7 = 0 AND d.lag BETWEEN 7 - s.i AND 7 * s.k - s.i
GROUP BY d.store_nbr, d.item_nbr, s.i, s.k"""

SINCE_ANCHOR_MEANS = f"""WITH {BASE}, {dense(140)},
slots AS (SELECT CAST(i AS INTEGER) AS i, CAST(7 - i AS INTEGER) AS g FROM range(1, 7) a(i))
SELECT d.store_nbr, d.item_nbr, s.i,
  sum(d.y) FILTER (WHERE d.lag <= s.g) / s.g AS ahead0,
  sum(d.y) FILTER (WHERE d.lag <= s.g + 7) / (s.g + 7) AS ahead7
FROM dense d CROSS JOIN slots s
GROUP BY d.store_nbr, d.item_nbr, s.i, s.g"""

ANCHOR_LAGS = f"""WITH {BASE}, {dense(20)},
slots AS (SELECT CAST(i AS INTEGER) AS i, CAST((7 - i) % 7 AS INTEGER) AS g FROM range(7) a(i))
SELECT d.store_nbr, d.item_nbr, s.i,
  sum(d.y) FILTER (WHERE d.lag = s.g + 1) AS day_1,
  sum(d.y) FILTER (WHERE d.lag = s.g + 8) AS day_8
FROM dense d CROSS JOIN slots s
GROUP BY d.store_nbr, d.item_nbr, s.i"""

ANCHOR_MEANS = f"""WITH {BASE}, {dense(153)},
slots AS (SELECT CAST(a.i AS INTEGER) AS i, CAST((7 - a.i) % 7 AS INTEGER) AS g, b.m
          FROM range(7) a(i), (VALUES (3), (7), (14), (30), (60), (140)) b(m))
SELECT d.store_nbr, d.item_nbr, s.i, s.m,
  sum(d.y) FILTER (WHERE d.lag BETWEEN s.g + 1 AND s.g + s.m) / s.m AS mean_1,
  sum(d.y) FILTER (WHERE d.lag BETWEEN s.g + 8 AND s.g + 7 + s.m) / s.m AS mean_2
FROM dense d CROSS JOIN slots s
GROUP BY d.store_nbr, d.item_nbr, s.i, s.m"""

HORIZON_LABELS = f"""WITH {BASE},
cuts AS (SELECT * FROM (VALUES (DATE '2017-06-07'), (DATE '2017-06-14'), (DATE '2017-06-21'),
         (DATE '2017-06-28'), (DATE '2017-07-05'), (DATE '2017-07-12'), (DATE '2017-07-26')) v(cutoff)),
grid AS (SELECT s.store_nbr, s.item_nbr, c.cutoff, CAST(h.h AS INTEGER) AS h,
                CAST(c.cutoff + CAST(h.h AS INTEGER) AS DATE) AS label_date
         FROM series s CROSS JOIN cuts c CROSS JOIN range(16) h(h))
SELECT g.store_nbr, g.item_nbr, g.cutoff, g.h, g.label_date, coalesce(d.y, 0) AS label
FROM grid g LEFT JOIN days d
  ON d.store_nbr = g.store_nbr AND d.item_nbr = g.item_nbr AND d.date = g.label_date"""

# Planned flag per series and horizon from the request table.
PLANNED = """
planned AS (
  SELECT s.store_nbr, s.item_nbr, CAST(h.h AS INTEGER) AS h,
         coalesce(max(CASE WHEN r.onpromotion THEN 1 ELSE 0 END), 0) AS f
  FROM series s CROSS JOIN range(16) h(h)
  LEFT JOIN forecast_requests r
    ON r.store_nbr = s.store_nbr AND r.item_nbr = s.item_nbr
   AND r.date = DATE '2017-08-16' + CAST(h.h AS INTEGER)
  GROUP BY s.store_nbr, s.item_nbr, h.h)"""

FUTURE_PROMO_FLAGS = f"""WITH {BASE}, {PLANNED}
SELECT store_nbr, item_nbr,
  {", ".join(f"CAST(sum(f) FILTER (WHERE h = {h}) AS INTEGER) AS promo_h{h}" for h in range(16))},
  CAST(15 - sum(f) FILTER (WHERE h >= 1) AS INTEGER) AS unpromo_15
FROM planned GROUP BY store_nbr, item_nbr"""

AFTER_PROMO_COUNTS = f"""WITH {BASE}, {dense(140)}, {PLANNED},
counts AS (SELECT store_nbr, item_nbr, CAST(n.n AS INTEGER) AS n,
                  sum(p) FILTER (WHERE lag <= n.n) AS promo_n
           FROM dense CROSS JOIN (VALUES (14), (60), (140)) n(n)
           GROUP BY store_nbr, item_nbr, n.n)
SELECT c.store_nbr, c.item_nbr, pl.h, c.n, CAST(255 * (1 - pl.f) * c.promo_n AS INTEGER) AS aft_promo
FROM counts c JOIN planned pl USING (store_nbr, item_nbr)"""

BEFORE_NONPROMO_SHARES = f"""WITH {BASE}, {PLANNED}
SELECT a.store_nbr, a.item_nbr, a.h,
  CASE WHEN a.h = 15 THEN 0.0
       ELSE a.f * (SELECT count(*) FROM planned b
                   WHERE b.store_nbr = a.store_nbr AND b.item_nbr = a.item_nbr
                     AND b.h > a.h AND b.f = 0) / (15 - a.h) END AS bf_unpromo
FROM planned a"""

WEEKDAY_ANCHOR_DATES = """WITH d AS (SELECT DISTINCT date FROM forecast_requests),
cand AS (SELECT d.date, CAST(d.date - 7 * CAST(j.j AS INTEGER) AS DATE) AS anchor
         FROM d CROSS JOIN range(21) j(j))
SELECT d.date, max(c.anchor) AS anchor, CAST(DATE '2017-08-16' - max(c.anchor) AS INTEGER) AS g
FROM d LEFT JOIN cand c ON c.date = d.date AND c.anchor <= DATE '2017-08-16'
GROUP BY d.date"""
