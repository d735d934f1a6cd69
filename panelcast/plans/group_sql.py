"""Reference SQL (DuckDB dialect) for the group statistics jobs."""

from panelcast.plans.feature_sql import BASE, dense


def _group_daily(level_expr: str, level_name: str) -> str:
    """Daily group means over lags 1..31 with the group's series count."""
    return f"""
lv AS (SELECT s.store_nbr, s.item_nbr, {level_expr} AS {level_name}
       FROM series s LEFT JOIN stores st ON st.store_nbr = s.store_nbr),
gd AS (SELECT d.item_nbr, lv.{level_name}, d.lag, d.date, count(*) AS n_series,
              sum(d.y) / count(*) AS mean_y
       FROM dense d JOIN lv ON lv.store_nbr = d.store_nbr AND lv.item_nbr = d.item_nbr
       GROUP BY d.item_nbr, lv.{level_name}, d.lag, d.date),
wins AS (SELECT * FROM (VALUES (7), (14), (31)) w(n))"""


GROUP_DAILY_MEAN = f"""WITH {BASE}, {dense(31)}, {_group_daily("st.city", "city")}
SELECT item_nbr, city, date, n_series, mean_y FROM gd"""


def _plain_stats(keys: str) -> str:
    return f"""
SELECT {keys}, w.n, avg(gd.mean_y) AS mean, median(gd.mean_y) AS median,
       stddev_samp(gd.mean_y) AS std
FROM gd JOIN wins w ON gd.lag <= w.n
GROUP BY {keys}, w.n"""


GROUP_WINDOW_STATS = (f"WITH {BASE}, {dense(31)}, {_group_daily('st.city', 'city')}"
                      + _plain_stats("gd.item_nbr, gd.city"))

ITEM_WINDOW_STATS = (f"WITH {BASE}, {dense(31)}, {_group_daily('NULL', 'nolevel')}"
                     + _plain_stats("gd.item_nbr"))

GROUP_WINDOW_STATS_CHAINED = f"""WITH {BASE}, {dense(31)}, {_group_daily("st.city", "city")},
vals AS (SELECT gd.item_nbr, gd.city, w.n, gd.mean_y AS v FROM gd JOIN wins w ON gd.lag <= w.n),
m AS (SELECT item_nbr, city, n, avg(v) AS mean FROM vals GROUP BY item_nbr, city, n),
md AS (SELECT item_nbr, city, n, median(v) AS median FROM (
         SELECT item_nbr, city, n, v FROM vals
         UNION ALL SELECT item_nbr, city, n, mean FROM m) GROUP BY item_nbr, city, n),
sd AS (SELECT item_nbr, city, n, stddev_samp(v) AS std FROM (
         SELECT item_nbr, city, n, v FROM vals
         UNION ALL SELECT item_nbr, city, n, mean FROM m
         UNION ALL SELECT item_nbr, city, n, median FROM md) GROUP BY item_nbr, city, n)
SELECT m.item_nbr, m.city, m.n, m.mean, md.median, sd.std
FROM m JOIN md ON md.item_nbr = m.item_nbr AND md.city IS NOT DISTINCT FROM m.city AND md.n = m.n
       JOIN sd ON sd.item_nbr = m.item_nbr AND sd.city IS NOT DISTINCT FROM m.city AND sd.n = m.n"""


def _level_stats(level: str, expr: str) -> str:
    return f"""
SELECT '{level}' AS level, gd.lvl AS level_value, gd.item_nbr, w.n, avg(gd.mean_y) AS mean,
       median(gd.mean_y) AS median, stddev_samp(gd.mean_y) AS std
FROM (SELECT d.item_nbr, {expr} AS lvl, d.lag, sum(d.y) / count(*) AS mean_y
      FROM dense d LEFT JOIN stores st ON st.store_nbr = d.store_nbr
      GROUP BY d.item_nbr, {expr}, d.lag) gd
JOIN (VALUES (7), (14), (31)) w(n) ON gd.lag <= w.n
GROUP BY gd.item_nbr, gd.lvl, w.n"""


STORE_GROUP_WINDOW_STATS = (
    f"WITH {BASE}, {dense(31)}"
    + _level_stats("state", "st.state") + "\nUNION ALL"
    + _level_stats("type", "st.type") + "\nUNION ALL"
    + _level_stats("cluster", "CAST(st.cluster AS VARCHAR)"))


def _wide(prefix: str, src: str, keys: str) -> str:
    cols = []
    for n in (7, 14, 31):
        cols += [f"max(mean) FILTER (WHERE n = {n}) AS {prefix}_mean_{n}",
                 f"max(median) FILTER (WHERE n = {n}) AS {prefix}_median_{n}",
                 f"max(std) FILTER (WHERE n = {n}) AS {prefix}_std_{n}"]
    return f"SELECT {keys}, {', '.join(cols)} FROM {src} GROUP BY {keys}"


SERIES_GROUP_FEATURES = f"""WITH {BASE}, {dense(140)},
lv AS (SELECT s.store_nbr, s.item_nbr, st.city FROM series s
       LEFT JOIN stores st ON st.store_nbr = s.store_nbr),
cd AS (SELECT d.item_nbr, lv.city, d.lag, sum(d.y) / count(*) AS mean_y
       FROM dense d JOIN lv USING (store_nbr, item_nbr) WHERE d.lag <= 31
       GROUP BY d.item_nbr, lv.city, d.lag),
idy AS (SELECT item_nbr, lag, sum(y) / count(*) AS mean_y FROM dense WHERE lag <= 31
        GROUP BY item_nbr, lag),
wins AS (SELECT * FROM (VALUES (7), (14), (31)) w(n)),
cs AS (SELECT cd.item_nbr, cd.city, w.n, avg(mean_y) AS mean, median(mean_y) AS median,
              stddev_samp(mean_y) AS std FROM cd JOIN wins w ON cd.lag <= w.n
       GROUP BY cd.item_nbr, cd.city, w.n),
isx AS (SELECT idy.item_nbr, w.n, avg(mean_y) AS mean, median(mean_y) AS median,
               stddev_samp(mean_y) AS std FROM idy JOIN wins w ON idy.lag <= w.n
        GROUP BY idy.item_nbr, w.n),
cw AS ({_wide("city", "cs", "item_nbr, city")}),
iw AS ({_wide("item", "isx", "item_nbr")}),
per AS (SELECT store_nbr, item_nbr, CAST(count(DISTINCT y) AS INTEGER) AS unique_140,
          {", ".join(f"count(*) FILTER (WHERE lag <= {n} AND y = 0) / {n} AS zero_rate_{n}"
                     for n in (7, 14, 30, 60, 140))}
        FROM dense GROUP BY store_nbr, item_nbr)
SELECT per.store_nbr, per.item_nbr,
  {", ".join(f"cw.city_{s}_{n}" for n in (7, 14, 31) for s in ("mean", "median", "std"))},
  {", ".join(f"iw.item_{s}_{n}" for n in (7, 14, 31) for s in ("mean", "median", "std"))},
  per.unique_140, per.zero_rate_7, per.zero_rate_14, per.zero_rate_30, per.zero_rate_60,
  per.zero_rate_140
FROM per JOIN lv USING (store_nbr, item_nbr)
LEFT JOIN cw ON cw.item_nbr = per.item_nbr AND cw.city IS NOT DISTINCT FROM lv.city
LEFT JOIN iw ON iw.item_nbr = per.item_nbr"""
