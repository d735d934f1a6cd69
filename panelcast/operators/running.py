"""Window features from running sums: a window is the difference of two entries.

Each series becomes one row with its days, and a batch of series one dense table. Its running
sums are taken once, over all days and over every seventh day, and serve all windows of all
cutoffs. No sales row is repeated for a cutoff.

:class:`Running` has a method for each feature family of :mod:`panelcast.operators.windows`, with
the same names and meaning, so a preset can be computed from either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.clean import SERIES_KEYS
from panelcast.operators.windows import Cutoff, anchor_gap

STEPS = 2.0**40  # per unit of log sales: sums of such steps are exact, so silent windows give 0
BLOCK = 500  # series whose dense days and features are held at once
Values = list[tuple[str, np.ndarray]]


class Running:
    """Features of a batch of series at a cutoff, from dense days that start at ``first``."""

    def __init__(self, first: date, y: np.ndarray, p: np.ndarray):
        self.first, self.y, self.p = first, y, p
        steps = np.rint(y * STEPS) / STEPS
        self.sums, self.promos, self.positive = (
            np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (steps, p, y > 0))
        weeks = -(-y.shape[1] // 7)
        padded = np.pad(steps, ((0, 0), (0, 7 * weeks - y.shape[1])))
        self.weekly = np.pad(padded.reshape(-1, weeks, 7).cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))
        self.cutoff, self.at = first, 0

    def move(self, cutoff: date) -> Running:
        self.cutoff, self.at = cutoff, (cutoff - self.first).days
        return self

    def _over(self, sums: np.ndarray, lo: int, hi: int) -> np.ndarray:
        """Sum over lags ``lo..hi``; days before the first one count as 0."""
        return sums[:, max(0, self.at - lo + 1)] - sums[:, max(0, self.at - hi)]

    def _mean(self, lo: int, hi: int) -> np.ndarray:
        return self._over(self.sums, lo, hi) / (hi - lo + 1)

    def _day(self, values: np.ndarray, lag: int) -> np.ndarray:
        day = self.at - lag
        return values[:, day] if 0 <= day < values.shape[1] else np.zeros_like(values[:, 0])

    def _flags(self, horizons: int) -> np.ndarray:
        return np.stack([self._day(self.p, -h) for h in range(horizons)], axis=1)

    def _promo(self, n: int) -> np.ndarray:
        return self._over(self.promos, 1, n).astype(np.int32)

    def trailing_means(self, ns) -> Values:
        return [(f"mean_{n}", self._mean(1, n)) for n in ns]

    def trailing_promo_counts(self, ns) -> Values:
        return [(f"promo_{n}", self._promo(n)) for n in ns]

    def zero_rates(self, ns) -> Values:
        return [(f"zero_rate_{n}", (n - self._over(self.positive, 1, n)) / n) for n in ns]

    def distinct_values(self, n: int) -> tuple[str, np.ndarray]:
        days = np.zeros((len(self.y), n))
        known = self.y[:, max(0, self.at - n):self.at]
        days[:, n - known.shape[1]:] = known
        days.sort(axis=1)
        return f"unique_{n}", (1 + (np.diff(days, axis=1) != 0).sum(axis=1)).astype(np.int32)

    def future_promo_flags(self, horizons: int = 16) -> Values:
        return [(f"promo_h{h}", flag) for h, flag in enumerate(self._flags(horizons).T)]

    def future_nonpromo_days(self, horizons: int = 16) -> tuple[str, np.ndarray]:
        left = horizons - 1 - self._flags(horizons)[:, 1:].sum(axis=1)
        return f"unpromo_{horizons - 1}", left.astype(np.int32)

    def after_promo(self, ns, horizons: int = 16, scale: int = 255) -> Values:
        return [(f"aft_promo_h{h}_{n}", scale * (1 - flag) * self._promo(n))
                for h, flag in enumerate(self._flags(horizons).T) for n in ns]

    def before_nonpromo(self, horizons: int = 16) -> Values:
        flags = self._flags(horizons)
        later = np.cumsum((1 - flags)[:, ::-1], axis=1)[:, ::-1] - (1 - flags)
        return [(f"bf_unpromo_h{h}", flags[:, h] * later[:, h] / max(1, horizons - 1 - h))
                for h in range(horizons)]

    def weekday_means(self, ks, name: str = "dow{k}_{i}") -> Values:
        out = []
        for k in ks:
            for i in range(7):
                week, day = divmod(self.at - 7 + i, 7)
                total = self.weekly[:, max(0, week + 1), day] - self.weekly[:, max(0, week + 1 - k), day]
                out.append((name.format(k=k, i=i), total / k))
        return out

    def since_anchor_means(self) -> Values:
        return [(f"ahead{more}_{i}", self._mean(1, anchor_gap(i) + more))
                for i in range(1, 7) for more in (0, 7)]

    def anchor_lags(self, second: bool = True) -> Values:
        return [(f"day_{lag}_{i}", self._day(self.y, anchor_gap(i) + lag))
                for i in range(7) for lag in ((1, 8) if second else (1,))]

    def anchor_means(self, ms) -> Values:
        return [(f"mean_{m}_a{i}_{k}", self._mean(anchor_gap(i) + lag, anchor_gap(i) + lag - 1 + m))
                for i in range(7) for m in ms for k, lag in ((1, 1), (2, 8))]

    def daily_values(self, n: int) -> Values:
        return [(f"d_{lag}", self._day(self.y, lag)) for lag in range(1, n + 1)]

    def horizon_labels(self, hist_end: date, horizons: int = 16) -> Values:
        """Days after the history are not a number here, and null in the table."""
        known = (hist_end - self.cutoff).days
        return [(f"y_{h}", self._day(self.y, -h) if h <= known else np.full(len(self.y), np.nan))
                for h in range(horizons)]


def no_series(first: date, days: int) -> Running:
    """Features without values, which still have their names and types."""
    return Running(first, np.zeros((0, days)), np.zeros((0, days), np.int32))


def series_days(panel: DataFrame, first: date) -> DataFrame:
    """One row per series with a history row: its keys and all its days, counted from ``first``.

    ``panel`` is partitioned by item already, so its rows meet without another shuffle.
    """
    day = F.struct(F.datediff("date", F.lit(first)).alias("day"), F.coalesce("y", F.lit(0.0)).alias("y"),
                   F.col("p").cast("int").alias("p"))
    return (panel.groupBy(*SERIES_KEYS).agg(F.max("hist").alias("hist"), F.collect_list(day).alias("days"))
            .where("hist").select(*SERIES_KEYS, "days"))


def dense(days: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Log sales and promotion flags of a batch of series, a column per day; missing days are 0."""
    line = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    place, *values = (x.to_numpy() for x in days.flatten().flatten())
    out = np.zeros((len(days), length)), np.zeros((len(days), length), np.int32)
    for table, value in zip(out, values):
        table[line, place] = value
    return out


def running_snapshot(panel: DataFrame, cutoffs: list[Cutoff], first: date, last: date,
                     features: Callable[[Running], Values]) -> DataFrame:
    """One row per series and cutoff with all ``features``; a series needs a history row.

    ``panel`` holds days from ``first`` to ``last``.
    """
    series, length = series_days(panel, first), (last - first).days + 1
    kinds = [f"{name} {'double' if v.dtype == np.float64 else 'int'}"
             for name, v in features(no_series(first, length))]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, BLOCK) for b in batches for k in range(0, b.num_rows, BLOCK)):
            running = Running(first, *dense(batch.column(2), length))
            for cutoff in cutoffs:
                found = dict(features(running.move(cutoff.date)))
                fixed = [pa.repeat(pa.scalar(x), batch.num_rows) for x in (cutoff.date, cutoff.role)]
                yield pa.record_batch(
                    [*batch.columns[:2], *fixed, *[pa.array(v, from_pandas=True) for v in found.values()]],
                    names=[*SERIES_KEYS, "cutoff", "role", *found])

    keys = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in SERIES_KEYS)
    return series.mapInArrow(compute, f"{keys}, cutoff date, role string, {', '.join(kinds)}")
