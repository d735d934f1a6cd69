"""Window features as conditional aggregates over ``lag = datediff(cutoff, date)``.

Every cutoff of a run is attached to every panel row by a generator (no
join), then one ``groupBy(store, item, cutoff)`` evaluates all features
together. History features read ``lag >= 1`` only; horizon ``h`` is
``lag = -h``. Sums are taken over the sparse rows and divided by the window
length, never by the number of rows present, so an absent day counts as 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.clean import SERIES_KEYS



def _lag() -> Column:
    return F.col("lag")


def _y() -> Column:
    return F.col("y")


def _p() -> Column:
    return F.col("p")


@dataclass(frozen=True)
class Cutoff:
    """A forecast cutoff (the first forecast day) and its role in a run."""

    date: date
    role: str


def _cutoff_table(cutoffs: list[Cutoff]) -> Column:
    return F.array(*[F.struct(F.lit(c.date).alias("cutoff"), F.lit(c.role).alias("role"))
                     for c in cutoffs])


def attach_cutoffs(panel: DataFrame, cutoffs: list[Cutoff]) -> DataFrame:
    """Repeat every panel row once per cutoff and add its lag in days."""
    return (panel.select("*", F.inline(_cutoff_table(cutoffs)))
            .withColumn("lag", F.datediff(F.col("cutoff"), F.col("date"))))


def snapshot(panel: DataFrame, cutoffs: list[Cutoff], features: list[Column],
             lags: tuple[int, int] | None = None) -> DataFrame:
    """One row per series and cutoff, with every aggregate in ``features``.

    A series exists at every cutoff once it has a history row (``hist``),
    even if it is silent in all of that cutoff's windows.

    ``lags`` (lowest, deepest), when the features read no lag outside it,
    drops the repeated rows no window reads before they reach the aggregate.
    The earliest history row of each series is kept at every cutoff as a
    marker, so every series stays present; its lag lies outside all windows
    when it would have been dropped, so it adds to no feature. The marker
    window is partitioned by series, which the panel's item partitioning
    already satisfies: a sort within partitions, no shuffle.
    """
    if lags is None:
        x = attach_cutoffs(panel, cutoffs)
    else:
        first = F.row_number().over(
            Window.partitionBy(*SERIES_KEYS).orderBy(F.col("hist").desc(), "date")) == 1
        x = attach_cutoffs(panel.withColumn("_mark", first & F.col("hist")), cutoffs)
        x = x.where(F.col("lag").between(*lags) | F.col("_mark")).drop("_mark")
    return (x.groupBy(*SERIES_KEYS, "cutoff", "role")
            .agg(F.max("hist").alias("_hist"), *features)
            .where("_hist").drop("_hist"))


def _window(lo: int, hi: int, step: int = 1) -> Column:
    cond = _lag().between(lo, hi)
    if step > 1:
        cond = cond & (F.pmod(_lag() - F.lit(lo), F.lit(step)) == 0)
    return cond


def _days(lo: int, hi: int, step: int = 1) -> int:
    return (hi - lo) // step + 1


def y_sum(lo: int, hi: int, step: int = 1) -> Column:
    """Sum of ``y`` over lags ``lo..hi`` (every ``step`` days); 0 when silent."""
    return F.coalesce(F.sum(F.when(_window(lo, hi, step), _y())), F.lit(0.0))


def y_mean(lo: int, hi: int, step: int = 1) -> Column:
    """Mean of ``y`` over the window, absent days counted as 0."""
    return y_sum(lo, hi, step) / F.lit(float(_days(lo, hi, step)))


def p_sum(lo: int, hi: int) -> Column:
    """Promoted days over lags ``lo..hi``."""
    return F.coalesce(F.sum(F.when(_window(lo, hi), _p())), F.lit(0)).cast("int")


def y_at(lag: int) -> Column:
    """``y`` on one day (0 without a row)."""
    return F.coalesce(F.max(F.when(_lag() == lag, _y())), F.lit(0.0))


def p_at(lag: int) -> Column:
    """Promotion flag on one day (0 without a row)."""
    return F.coalesce(F.max(F.when(_lag() == lag, _p())), F.lit(0)).cast("int")


def positive_days(lo: int, hi: int) -> Column:
    return F.count(F.when(_window(lo, hi) & (_y() > 0), F.lit(1)))


# ---------------------------------------------------------------- families


def trailing_means(ns) -> list[Column]:
    """``mean_n``: mean log sales over lags 1..n."""
    return [y_mean(1, n).alias(f"mean_{n}") for n in ns]


def trailing_promo_counts(ns) -> list[Column]:
    """``promo_n``: promoted days over lags 1..n."""
    return [p_sum(1, n).alias(f"promo_{n}") for n in ns]


def zero_rates(ns) -> list[Column]:
    """``zero_rate_n``: share of lags 1..n without positive sales."""
    return [((F.lit(n) - positive_days(1, n)) / F.lit(float(n))).alias(f"zero_rate_{n}")
            for n in ns]


def distinct_values(n: int) -> Column:
    """``unique_n``: distinct daily ``y`` over lags 1..n, 0 counted as a value.

    Positive values are gathered as a set (at most n per group); zero adds
    one more value whenever some day of the window is not positive.
    """
    pos = F.size(F.collect_set(F.when(_window(1, n) & (_y() > 0), _y())))
    has_zero = F.when(positive_days(1, n) < n, F.lit(1)).otherwise(F.lit(0))
    return (pos + has_zero).cast("int").alias(f"unique_{n}")


def future_promo_flags(horizons: int = 16) -> list[Column]:
    """``promo_hH``: promotion flag of day ``t + H`` (planned at a forecast cutoff)."""
    return [p_at(-h).alias(f"promo_h{h}") for h in range(horizons)]


def future_nonpromo_days(horizons: int = 16) -> Column:
    """``unpromo_15``: unpromoted days among ``t+1 .. t+horizons-1``."""
    later = horizons - 1
    total = sum((p_at(-h) for h in range(1, horizons)), F.lit(0))
    return (F.lit(later) - total).cast("int").alias(f"unpromo_{later}")


def after_promo(ns, horizons: int = 16, scale: int = 255) -> list[Column]:
    """``aft_promo_hH_n``: past promotion count on days that are not promoted.

    ``scale`` reproduces an unsigned 8-bit wrap of ``flag - 1`` (255);
    1 gives the plain count. Tree splits do not depend on it.
    """
    return [(F.lit(scale) * (F.lit(1) - p_at(-h)) * p_sum(1, n)).cast("int")
            .alias(f"aft_promo_h{h}_{n}")
            for h in range(horizons) for n in ns]


def before_nonpromo(horizons: int = 16) -> list[Column]:
    """``bf_unpromo_hH``: on a promoted day, the share of later days without promotion."""
    last = horizons - 1
    out = []
    for h in range(horizons):
        if h == last:
            out.append(F.lit(0.0).alias(f"bf_unpromo_h{h}"))
            continue
        unpromoted = sum((F.lit(1) - p_at(-d) for d in range(h + 1, horizons)), F.lit(0))
        out.append((p_at(-h) * unpromoted / F.lit(float(last - h))).alias(f"bf_unpromo_h{h}"))
    return out


def anchor_gap(i: int) -> int:
    """Days from the weekday anchor of slot ``i`` back from the cutoff: ``(7 - i) % 7``."""
    return (7 - i) % 7


def weekday_means(ks, name: str = "dow{k}_{i}") -> list[Column]:
    """Mean ``y`` over lags ``7m - i``, m = 1..k: the k latest days with the weekday of ``t + i``."""
    return [y_mean(7 - i, 7 * k - i, 7).alias(name.format(k=k, i=i))
            for k in ks for i in range(7)]


def since_anchor_means() -> list[Column]:
    """``ahead0_i`` / ``ahead7_i``: mean from the anchor (and a week before it) to ``t-1``."""
    out = []
    for i in range(1, 7):
        g = anchor_gap(i)
        out.append(y_mean(1, g).alias(f"ahead0_{i}"))
        out.append(y_mean(1, g + 7).alias(f"ahead7_{i}"))
    return out


def anchor_lags(second: bool = True) -> list[Column]:
    """``day_1_i`` / ``day_8_i``: ``y`` one day before the anchor, and a week earlier."""
    out = []
    for i in range(7):
        g = anchor_gap(i)
        out.append(y_at(g + 1).alias(f"day_1_{i}"))
        if second:
            out.append(y_at(g + 8).alias(f"day_8_{i}"))
    return out


def anchor_means(ms) -> list[Column]:
    """``mean_m_a{i}_1`` / ``_2``: mean of the m days before the anchor, and a week earlier."""
    out = []
    for i in range(7):
        g = anchor_gap(i)
        for m in ms:
            out.append(y_mean(g + 1, g + m).alias(f"mean_{m}_a{i}_1"))
            out.append(y_mean(g + 8, g + 7 + m).alias(f"mean_{m}_a{i}_2"))
    return out


def daily_values(n: int) -> list[Column]:
    """``d_L``: ``y`` at lag L for L = 1..n (group statistics sum these)."""
    return [y_at(lag).alias(f"d_{lag}") for lag in range(1, n + 1)]


def horizon_labels(hist_end: date, horizons: int = 16) -> list[Column]:
    """``y_h``: ``y`` on ``t + h``; null when that day lies after the history."""
    cutoff = F.col("cutoff")
    return [F.when(F.date_add(cutoff, h) <= F.lit(hist_end), y_at(-h)).alias(f"y_{h}")
            for h in range(horizons)]
