"""Scalar column helpers.

Time arithmetic is done on epoch numbers rather than with calendar functions, so
every bucket is a UTC bucket whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

#: Vendor of a model, by case-sensitive name prefix, checked in this order.
PROVIDER_PREFIXES = (
    (("gpt", "o1"), "openai"),
    (("claude",), "anthropic"),
    (("grok",), "xai"),
    (("llama", "mixtral", "gemma"), "groq"),
)
UNKNOWN_PROVIDER = "unknown"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_seconds(event_ts: str = "event_ts") -> Column:
    """Whole epoch seconds of an epoch-millisecond column (``event_ts div 1000``)."""
    return F.expr(f"`{event_ts}` div 1000")


def epoch_seconds_to_hour(secs: Column) -> Column:
    """Start of the UTC hour holding ``secs``, as a timestamp."""
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_HOUR)))


def epoch_seconds_to_day(secs: Column) -> Column:
    """UTC midnight of the day holding ``secs``, as a timestamp."""
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(SECONDS_PER_DAY)))


def epoch_day_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def normalize_dimension(c: Column | str) -> Column:
    """Trim U+0020 spaces at both ends, then lower-case (Unicode-aware). NULL stays NULL."""
    return F.lower(F.trim(col_of(c)))


def provider_of(model: Column | str) -> Column:
    """Vendor of a model name by case-sensitive prefix; anything else is 'unknown'."""
    m = col_of(model)
    expr = None
    for prefixes, vendor in PROVIDER_PREFIXES:
        cond = None
        for p in prefixes:
            c = m.startswith(p)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(vendor)) if expr is None else expr.when(cond, F.lit(vendor))
    return expr.otherwise(F.lit(UNKNOWN_PROVIDER))


def header_value(headers: Column | str, name: str) -> Column:
    """Value of a request header, matching the name ignoring ASCII case.

    When several entries match, the last one in the map's stored order wins; a
    missing header gives NULL.  ``map_filter`` avoids ``transform_keys``, which
    fails when two keys collide after case folding.
    """
    wanted = name.lower()
    matches = F.map_values(
        F.map_filter(col_of(headers), lambda k, v: F.translate(k, _UPPER, _LOWER) == F.lit(wanted))
    )
    return F.try_element_at(matches, F.lit(-1))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the divisor is 0 or NULL (SQL ``x / nullif(y, 0)``)."""
    return F.try_divide(num, den)


#: Exact accumulator for USD amounts: 18 decimals, up to 10^20 USD.
MONEY = "decimal(38,18)"


def money(c: Column | str) -> Column:
    """A USD amount as an exact decimal (its shortest decimal form); NULL where it has none (see ``usd_sum``)."""
    return col_of(c).try_cast(MONEY)


def usd_sum(c: Column | str, over: WindowSpec | None = None, digits: int | None = None) -> Column:
    """Exact, order-independent sum of USD amounts, returned as a double; NULL when all inputs are NULL.

    With ``over`` it is a window sum; ``digits`` rounds the exact sum half away from
    zero.  NaN, infinity and amounts of 10^20 or more have no exact form; they show in
    the sum instead of being skipped.
    """
    amount = col_of(c)
    exact = F.sum(money(amount))
    beyond = F.sum(F.when(~(F.abs(amount) < F.lit(1e20)), amount.cast("double")))
    if over is not None:
        exact, beyond = exact.over(over), beyond.over(over)
    total = (exact if digits is None else F.round(exact, digits)).cast("double")
    return F.when(beyond.isNull(), total).otherwise(beyond + F.coalesce(total, F.lit(0.0)))
