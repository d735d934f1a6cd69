"""Scalar column expressions: targets, flags, clipping, calendar parts, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_target(unit_sales: Column | str) -> Column:
    """``ln(1 + u)`` for positive sales, else 0: returns, zeros and nulls all give 0."""
    u = F.col(unit_sales) if isinstance(unit_sales, str) else unit_sales
    return F.when(u > 0, F.log1p(u)).otherwise(F.lit(0.0))


def promo_flag(onpromotion: Column | str) -> Column:
    """1 when the flag is true, else 0 (false or null)."""
    p = F.col(onpromotion) if isinstance(onpromotion, str) else onpromotion
    return F.when(p, F.lit(1)).otherwise(F.lit(0))


def inverse_target(log_pred: Column | str, cap: float) -> Column:
    """Back from log space to units, clipped to ``[0, cap]``."""
    x = F.col(log_pred) if isinstance(log_pred, str) else log_pred
    return F.least(F.greatest(F.expm1(x), F.lit(0.0)), F.lit(float(cap)))


def perishable_weight(perishable: Column | str, boost: float = 0.25) -> Column:
    """Training weight: ``1 + boost`` for perishable items, 1 otherwise (null included)."""
    p = F.col(perishable) if isinstance(perishable, str) else perishable
    return F.when(p == 1, F.lit(1.0 + boost)).otherwise(F.lit(1.0))


def parse_minute_timestamp(text: Column | str) -> Column:
    """Parse ``year-month-day hour:minute`` (leading zeros optional) as a zone-free timestamp.

    A null stays null; non-null text that does not parse raises an error
    under ANSI mode, so bad input fails the job instead of becoming null.
    """
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.to_timestamp_ntz(c, F.lit("y-M-d H:m"))
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable time_stamp: "), c)))
    )


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, weekday (Monday = 0), day of month and fractional hour."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "weekday": F.weekday(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts) + F.minute(ts) / F.lit(60.0),
    }


# The connected-network token of a wifi scan: network id, signal strength and
# the literal "true" marker, separated by bars.
CONNECTED_TOKEN_PATTERN = r"b_[0-9]+\|-[0-9]+\|true"


def first_match(text: Column, pattern: str) -> Column:
    """Leftmost substring matching ``pattern``, or null when there is none."""
    return F.regexp_substr(text, F.lit(pattern))


def split_part(text: Column, sep: str, k: int) -> Column:
    """The ``k``-th (0-based) piece of ``text`` split on the literal ``sep``."""
    return F.split_part(text, F.lit(sep), F.lit(k + 1))
