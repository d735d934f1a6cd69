"""Feature-table and model configurations, one per forecasting pipeline.

A preset fixes the history span, the cutoffs with their roles, the feature
families and the boosting parameters; the dataset builder and the model
trainer are shared. Feature order is part of a preset because importance
ties are broken by position.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from panelcast.operators import windows
from panelcast.operators.windows import Cutoff
from panelcast.plans.calendar import (FORECAST_CUTOFF, FULL_HISTORY_START, HISTORY_END,
                                      HORIZONS, VALIDATION_CUTOFF, weekly)


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted tree settings."""

    max_depth: int = 5
    min_instances_per_node: int = 200
    step_size: float = 0.1
    max_rounds: int = 500
    feature_fraction: float = 0.8
    row_fraction: float = 0.8
    patience: int = 50
    seeds: tuple[int, ...] = (0,)
    horizons: int = HORIZONS
    output_cap: float = 10000.0


@dataclass(frozen=True)
class Preset:
    name: str
    history_start: date
    cutoffs: tuple[Cutoff, ...]
    boosting: Boosting
    uses_plans: bool = False
    attributes: bool = False
    group_stats: bool = False
    zero_inactive: bool = True

    def cutoffs_with(self, *roles: str) -> list[Cutoff]:
        return [c for c in self.cutoffs if c.role in roles]


def _roles(train: list[date], validation: date | None, holdout: date | None = None,
           forecast: date | None = FORECAST_CUTOFF) -> tuple[Cutoff, ...]:
    out = [Cutoff(d, "train") for d in train]
    if validation:
        out.append(Cutoff(validation, "validation"))
    if holdout:
        out.append(Cutoff(holdout, "holdout"))
    if forecast:
        out.append(Cutoff(forecast, "forecast"))
    return tuple(out)


FULL = Preset(
    name="full",
    history_start=FULL_HISTORY_START,
    cutoffs=_roles(weekly(date(2017, 6, 7), 6), VALIDATION_CUTOFF),
    boosting=Boosting(max_depth=7, min_instances_per_node=200, step_size=0.02,
                      max_rounds=4000, seeds=(0, 1, 2, 3, 4), output_cap=10000.0),
    uses_plans=True, attributes=True, group_stats=True, zero_inactive=True,
)

MEDIUM = Preset(
    name="medium",
    history_start=date(2017, 1, 1),
    cutoffs=_roles(weekly(date(2017, 6, 8), 6), VALIDATION_CUTOFF, forecast=None),
    boosting=Boosting(max_depth=5, min_instances_per_node=200, step_size=0.1,
                      max_rounds=500, seeds=(0,), output_cap=10000.0),
    uses_plans=True, zero_inactive=False,
)

HOLDOUT = Preset(
    name="holdout",
    history_start=date(2017, 1, 1),
    cutoffs=_roles(weekly(date(2017, 5, 31), 6), date(2017, 7, 6), date(2017, 7, 26)),
    boosting=Boosting(max_depth=5, min_instances_per_node=200, step_size=0.1,
                      max_rounds=500, seeds=(0,)),
)

STARTER = Preset(
    name="starter",
    history_start=date(2017, 5, 31),
    cutoffs=_roles(weekly(date(2017, 6, 21), 4), VALIDATION_CUTOFF),
    boosting=Boosting(max_depth=8, min_instances_per_node=50, step_size=0.05,
                      max_rounds=1000, feature_fraction=0.75, row_fraction=0.75,
                      seeds=(0,), output_cap=1000.0),
    uses_plans=True, zero_inactive=False,
)

ATTRIBUTE_COLUMNS = ["family_code", "class", "perishable", "item_nbr", "store_nbr"]
STORE_CODE_COLUMNS = ["city_code", "state_code", "type_code", "cluster_code"]


def _promo_block(W, horizons: int) -> tuple[list, list[str]]:
    """Past promotion counts, planned flags and their derived features."""
    cols = W.trailing_promo_counts((14, 60, 140)) + [W.future_nonpromo_days(horizons)]
    cols += W.future_promo_flags(horizons) + W.after_promo((14, 60, 140), horizons, 255)
    cols += W.before_nonpromo(horizons)
    order = ["promo_14", "promo_60", "promo_140", f"unpromo_{horizons - 1}"]
    for h in range(horizons):
        order += [f"promo_h{h}"] + [f"aft_promo_h{h}_{n}" for n in (14, 60, 140)]
        order += [f"bf_unpromo_h{h}"]
    return cols, order


def _weekday_block(W, dow_weeks, anchor_ms, second_lag: bool) -> tuple[list, list[str]]:
    cols = W.weekday_means(dow_weeks) + W.since_anchor_means()
    cols += W.anchor_lags(second_lag) + W.anchor_means(anchor_ms)
    order = []
    for i in range(7):
        order += [f"dow{k}_{i}" for k in dow_weeks]
        if i:
            order += [f"ahead0_{i}", f"ahead7_{i}"]
        order += [f"day_1_{i}"] + ([f"day_8_{i}"] if second_lag else [])
        for m in anchor_ms:
            order += [f"mean_{m}_a{i}_1", f"mean_{m}_a{i}_2"]
    return cols, order


def series_features(preset: Preset, W=windows) -> tuple[list, list[str]]:
    """Per-series features of a preset and the order of its feature columns.

    ``W`` computes the feature families: :mod:`panelcast.operators.windows` gives aggregates
    over repeated rows, :class:`panelcast.operators.running.Running` gives values.
    Attribute and group columns (added after the aggregate) are part of the
    returned order; they are not computed here.
    """
    h = preset.boosting.horizons
    if preset.name == "full":
        pcols, porder = _promo_block(W, h)
        wcols, worder = _weekday_block(W, (4, 20), (3, 7, 14, 30, 60, 140), True)
        extra = [W.distinct_values(140)] + W.zero_rates((7, 14, 30, 60, 140))
        group = [f"{g}_{s}_{n}" for g in ("city", "item") for n in (7, 14, 31)
                 for s in ("mean", "median", "std")]
        order = (ATTRIBUTE_COLUMNS + porder + worder + STORE_CODE_COLUMNS + group
                 + ["unique_140"] + [f"zero_rate_{n}" for n in (7, 14, 30, 60, 140)])
        return pcols + wcols + extra, order
    if preset.name == "medium":
        pcols, porder = _promo_block(W, h)
        wcols, worder = _weekday_block(W, (20,), (3, 7, 30, 140), False)
        return pcols + wcols, porder + worder
    if preset.name == "holdout":
        cols = (W.trailing_means((5, 14, 30)) + W.trailing_promo_counts((5, 14, 30))
                + W.weekday_means((13,), name="dow_{i}"))
        order = ["mean_5", "mean_14", "mean_30", "promo_5", "promo_14", "promo_30"]
        order += [f"dow_{i}" for i in range(7)]
        return cols, order
    if preset.name == "starter":
        cols = (W.trailing_means((3, 7, 15)) + W.trailing_promo_counts((14,))
                + W.future_promo_flags(h))
        order = ["mean_3", "mean_7", "mean_15", "promo_14"] + [f"promo_h{k}" for k in range(h)]
        return cols, order
    raise ValueError(f"unknown preset {preset.name}")


def deepest_lag(preset: Preset) -> int:
    """Deepest history lag the preset's features read."""
    return {"full": 153, "medium": 153, "holdout": 91, "starter": 15}[preset.name]
